"""Strict, type-preserving JSON parsing that runs entirely in the JVM.

`from_json` alone is too lenient for model output: it ignores trailing text, and reading values as
strings makes `0` and `"0"` indistinguishable. Two preprocessing steps address this:

* Every string in the document is prefixed with an apostrophe. The first character of a value read
  as text, called a *marked value* here, then identifies its JSON type.
* The document is wrapped in an array followed by a sentinel, which is the second element only if the
  document is exactly one value. A document cannot spoof the sentinel, since its own keys are marked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_STRING_MARKER = "'"
# The closing quote is optional so that the pattern never backtracks, even on a truncated document.
_STRING_BODY_PATTERN = r'([^"\\]*(?:\\.[^"\\]*)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}
_CANONICAL_NUMBER_PATTERN = r"\A[0-9]{1,9}+(?:\.[0-9]{0,3}[1-9])?\z"
_FALSY_VALUE_PATTERN = r"\A(?:false|\[\s*\]|\{\s*\}|-?0(?:\.0+)?(?:[eE].*)?)\z"


def parse_object_fields(document: Column | str, keys: Sequence[str]) -> Column:
    """Parse `keys` into a struct of marked values, or null unless `document` is one strict JSON object.

    Keys are case-sensitive and the last duplicate wins. The result is a single-row generator
    expression, to be aliased in a `select`. Catalyst does not inline a generator into downstream
    filters, so each document is parsed once no matter how often the struct is referenced.
    """
    marked = regexp_replace(
        document, f'"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    wrapped = concat(lit('{"items":['), marked, lit(',{"closed":true}]}'))
    marked_fields = ", ".join(f"`{_STRING_MARKER}{key}`: STRING" for key in keys)
    schema = f"items ARRAY<STRUCT<{marked_fields}, closed: BOOLEAN>>, corrupt STRING"
    output_fields = ", ".join(f"`{key}`: STRING" for key in keys)

    def unwrap_document(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["corrupt"].isNull() & get(items, 1)["closed"]
        return when(
            is_valid, get(items, 0).cast(f"STRUCT<{output_fields}, _closed: BOOLEAN>")
        )

    return explode(
        transform(
            array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_document
        )
    )


def object_entries(value: Column) -> Column:
    """Return the `(key, value)` entries of a marked object sorted by key, or an empty array for other values.

    Keys are returned as plain text and values stay marked. For duplicate keys, the last one wins.
    """
    parsed_map = from_json(
        when(is_object(value), value), "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS
    )
    indexed_entries = transform(
        map_entries(parsed_map),
        lambda entry, index: struct(
            _strip_marker(entry["key"]).alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        ),
    )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(get(entries, i + 1)["key"]),
        )

    deduplicated = flatten(
        transform(array(sort_array(indexed_entries)), keep_last_per_key)
    )
    return coalesce(deduplicated, array())


def is_string(value: Column) -> Column:
    return value.startswith(_STRING_MARKER)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_container(value: Column) -> Column:
    return value.rlike(r"\A[\[{]")


def is_truthy(value: Column) -> Column:
    """Return false for `false`, numeric zero, `""`, `[]` and `{}`, and null for null. `"0"` is truthy."""
    return when(is_string(value), value != _STRING_MARKER).otherwise(
        ~value.rlike(_FALSY_VALUE_PATTERN)
    )


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(is_string(value), _strip_marker(value))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(~is_string(value), value.try_cast("double"))


def as_text(value: Column) -> Column:
    """Convert a marked value to the canonical text that feature IDs are hashed from.

    Strings are unchanged, booleans become `True` and `False`, containers become compact JSON, and
    numbers use their shortest form: `0.80` becomes `0.8`, while `1` and `1.0` remain distinct.
    """
    return (
        when(is_string(value), _strip_marker(value))
        .when(value.rlike(_CANONICAL_NUMBER_PATTERN), value)
        .when(value.rlike(r"\A-?[0-9]+[.eE]"), _format_float(value.try_cast("double")))
        .when(value == "true", "True")
        .when(value == "false", "False")
        .otherwise(
            regexp_replace(value, f'"{_STRING_MARKER}{_STRING_BODY_PATTERN}', '"$1')
        )
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(2))


def _format_float(number: Column) -> Column:
    """Format a double like Python's `repr`, using fixed-point notation from 1e-4 up to 1e16."""
    text = number.cast("string")
    fixed_point = regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<!\.)0+\z", ""
    )
    scientific = format_string(
        "%se%+03d",
        regexp_replace(text, r"(\.0)?E.*", ""),
        substring_index(text, "E", -1).try_cast("int"),
    )
    return (
        when(~text.contains("E"), text)
        .when(text.rlike(r"E(-4|[0-9]|1[0-5])\z"), fixed_point)
        .otherwise(scientific)
    )
