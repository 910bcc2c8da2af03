"""Build and parse note object names, and derive IDs from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_format,
    format_string,
    lit,
    md5,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substring,
    substring_index,
    when,
    xxhash64,
)

from carestrata.schema import ID_LENGTH

STORE_URI = "store://notes/"

# Note objects are named clinical_notes/<customer>_note_<yyyyMMdd>.json.
NOTE_FOLDER = "clinical_notes/"
NOTE_SEPARATOR = "_note_"
NOTE_SUFFIX = ".json"
CUSTOMER_ID_FORMAT = "CUST_%06d"
# The truncated ID that `extract_customer_part` returns for a legacy name with an ID in this format.
LEGACY_CUSTOMER_ID = "CUST"

FIRST_NOTE_DATE = date(2018, 1, 1)
LAST_NOTE_DATE = date(2023, 12, 31)


def stable_id(*parts: Column | str) -> Column:
    """Return the first 20 hex digits of the MD5 hash of the non-null `parts` joined by underscores."""
    return substring(md5(concat_ws("_", *parts)), 1, ID_LENGTH)


def numbered_customer(number: Column | str) -> Column:
    """Format a customer ID as `CUST_` plus `number`, zero-padded to six digits and never truncated."""
    return format_string(CUSTOMER_ID_FORMAT, number)


def seeded_random_date(
    key: Column | str,
    seed: int,
    start_date: date = FIRST_NOTE_DATE,
    end_date: date = LAST_NOTE_DATE,
) -> Column:
    """Sample a date uniformly from `start_date` to `end_date` inclusive, determined only by `key` and `seed`."""
    offset = pmod(xxhash64(lit(seed), key), lit((end_date - start_date).days + 1))
    return date_add(lit(start_date), offset.cast("int"))


def note_object_name(customer_id: Column | str, note_date: Column | str) -> Column:
    pattern = f"{NOTE_FOLDER}%s{NOTE_SEPARATOR}%s{NOTE_SUFFIX}"
    return format_string(pattern, customer_id, date_format(note_date, "yyyyMMdd"))


def object_uri(object_name: Column | str, store_uri: str = STORE_URI) -> Column:
    return concat(lit(store_uri), object_name)


def is_note_object(object_name: Column, prefix: str = NOTE_FOLDER) -> Column:
    return object_name.startswith(prefix) & object_name.endswith(NOTE_SUFFIX)


def base_name(object_name: Column | str) -> Column:
    return substring_index(object_name, "/", -1)


def stem(file_name: Column | str) -> Column:
    """Remove every occurrence of `.json` from the file name, not just the suffix."""
    return replace(file_name, lit(NOTE_SUFFIX))


def is_standard_name(name_stem: Column) -> Column:
    """Check whether the name contains the separator. Legacy names such as `CUST_000007_20200115` do not."""
    return name_stem.contains(NOTE_SEPARATOR)


def extract_customer_part(name_stem: Column) -> Column:
    """Return the text before the separator, or before the first underscore in a legacy name."""
    standard_part = substring_index(name_stem, NOTE_SEPARATOR, 1)
    return when(is_standard_name(name_stem), standard_part).otherwise(
        substring_index(name_stem, "_", 1)
    )


def extract_date_part(name_stem: Column) -> Column:
    """Return the text after the separator, or after the last underscore in a legacy name; otherwise null."""
    standard_part = split_part(name_stem, lit(NOTE_SEPARATOR), lit(2))
    legacy_part = substring_index(name_stem, "_", -1)
    return when(is_standard_name(name_stem), standard_part).when(
        name_stem.contains("_"), legacy_part
    )


def parse_date(text: Column | str) -> Column:
    """Parse a `yyyyMMdd` or `yyyy-M-d` date, returning null for other formats and invalid dates."""
    normalized = regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    full_match = regexp_extract(
        normalized, r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", 0
    )
    return full_match.try_cast("date")


def size_kb(size_bytes: Column | str) -> Column:
    """Convert bytes to KB (1024 bytes). A size of zero means unknown and returns null."""
    return nullif(size_bytes, lit(0)) / 1024.0
