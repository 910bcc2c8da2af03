"""Parse numbers and codes from feature text, and round values for reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, replace, rint, when

UNKNOWN_GENDER = -1

_PLAIN_NUMBER_PATTERN = r"\A[0-9]++[.]?[0-9]*+\z"
_DECIMAL_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def plain_number(text: Column) -> Column:
    """Parse ASCII digits with an optional decimal point (`60.` but not `.5`); otherwise return null."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and padding; return null for other text, including `nan`."""
    return when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def gender_code(text: Column) -> Column:
    """Encode gender case-insensitively as 1 for male, 0 for female and -1 for anything else."""
    return (
        when(text.rlike(r"(?i)\Amale\z"), 1)
        .when(text.rlike(r"(?i)\Afemale\z"), 0)
        .otherwise(UNKNOWN_GENDER)
    )


def symptom_name(text: Column | str) -> Column:
    """Lowercase `text` and replace each space with an underscore, without trimming or collapsing spaces."""
    return replace(lower(text), lit(" "), lit("_"))


def has_text(text: Column) -> Column:
    """Check whether `text` contains anything but whitespace and separator control characters; null for null."""
    return text.rlike(_NON_WHITESPACE_PATTERN)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places, with ties rounded to even (banker's rounding).

    Floating-point noise is removed first, so a mean that falls on a tie rounds the same way on
    every run, regardless of summation order.
    """
    scale = 10.0**decimals
    return rint(F.round(value * scale, 9)) / scale


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert `timestamp` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat(' ')}'")
