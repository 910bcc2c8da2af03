"""Serialize strings as ASCII-only JSON in the canonical format used by note documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    to_json,
    transform,
    when,
)

# Matches a run of \uXXXX escapes, any other escape, or a run of unescaped characters.
_SEGMENT_PATTERN = r"(?:\\u....)++|\\.|[^\\]++"


def to_ascii_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string or `null`, escaping UTF-16 units beyond printable ASCII in lowercase hex."""

    def normalize_escapes(json_array: Column) -> Column:
        quoted = replace(
            substring(json_array, 2, octet_length(json_array) - 2),
            lit("\x7f"),
            lit(r"\u007f"),
        )
        tokens = regexp_extract_all(quoted, lit(_SEGMENT_PATTERN), 0)
        normalized = transform(
            tokens,
            lambda token: when(token.startswith(r"\u"), lower(token)).otherwise(token),
        )
        return when(json_array.contains(r"\u"), array_join(normalized, "")).otherwise(
            quoted
        )

    # Spark writes uppercase hex digits and does not escape DEL. Using `transform` evaluates the JSON only once.
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    return transform(array(json_array), normalize_escapes)[0]
