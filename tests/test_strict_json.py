"""Tests that the Spark-native JSON parser matches Python's strict parser. All documents are synthetic."""

import json
import random
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, repeat

from carestrata.functions import strict_json
from carestrata.sources.tables import create_local_df

SCALARS = st.none() | st.booleans() | st.integers() | st.text() | st.floats(-1e15, 1e15)
KEYS = st.sampled_from(["a", "A", "b", "closed", "'a"]) | st.text(max_size=3)
MEMBERS = (
    SCALARS | st.lists(SCALARS, max_size=2) | st.dictionaries(KEYS, SCALARS, max_size=2)
)
VALUES = MEMBERS | st.dictionaries(KEYS, MEMBERS, max_size=4)


def read(spark, documents):
    value_col = col("members.a")
    parsed_df = create_local_df(
        spark, enumerate(documents), "n INT, document STRING"
    ).select("n", strict_json.parse_object_fields("document", ["a"]).alias("members"))
    result_df = parsed_df.select(
        "n",
        isnotnull("members").alias("valid"),
        strict_json.as_text(value_col).alias("text"),
        strict_json.is_truthy(value_col).alias("content"),
        strict_json.object_entries(value_col)["key"].alias("keys"),
    )
    return sorted(result_df.collect())


def parsed(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def assert_matches_reference_parser(spark, documents):
    for document, row in zip(documents, read(spark, documents)):
        expected = parsed(document)
        assert row.valid == (expected is not None), document
        value = (expected or {}).get("a")
        assert bool(row.content) == bool(value), document
        assert row["keys"] == (
            sorted(value) if isinstance(value, dict) else []
        ), document
        if isinstance(value, (list, dict)):
            assert json.loads(row.text) == value, document
        elif isinstance(value, float) and "e" in str(value):
            assert float(row.text) == value, document
        else:
            assert row.text == (None if value is None else str(value)), document


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(VALUES, st.booleans()), min_size=40, max_size=40))
def test_arbitrary_values_match_python_parser(spark, values):
    assert_matches_reference_parser(
        spark, [json.dumps({"a": v}, ensure_ascii=escape) for v, escape in values]
    )


def test_corrupted_documents_match_python_parser(spark):
    rng = random.Random(1)
    valid_json = '{"b": [1, {"c": "x\\"y"}], "a": {"k": 0.50, "k": "\\\\", "j": null}, "d": true}'
    documents = []
    for _ in range(4000):
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices("{}[]\",:\\ \t\n'01-.", k=rng.randrange(3)))
        documents.append(
            valid_json[:start]
            + noise
            + valid_json[start + rng.choice([0, 0, 1, 2, 99]) :]
        )
    assert_matches_reference_parser(spark, documents)


def test_rejects_documents_that_escape_json_wrapper(spark):
    injection_payloads = [
        '{"a":1}]}',
        '{"a":1},{"closed":true}]}',
        '{"a":1},{"a":2}',
        '{"a":1}],"items":[{}',
    ]
    assert not any(row.valid for row in read(spark, injection_payloads))


def test_floats_use_shortest_representation(spark):
    rng = random.Random(2)
    numbers = [
        rng.uniform(1, 10) * 10.0**exponent
        for exponent in range(-4, 16)
        for _ in range(100)
    ]
    numbers += [
        float(f"{digits}e{exponent}")
        for digits in (1, 2, 25)
        for exponent in range(-7, 18)
    ]
    numbers += [struct.unpack("f", struct.pack("f", n / 100))[0] for n in range(101)]
    rows = read(spark, [f'{{"a": {number:.17e}}}' for number in numbers])
    assert [row.text for row in rows] == [str(number) for number in numbers]


@pytest.mark.parametrize("piece, decoded_length", [("word ", 5), ('\\"', 1)])
def test_very_long_strings_are_not_truncated(spark, piece, decoded_length):
    document = concat(lit('{"a": "'), repeat(lit(piece), 5_000_000), lit('"}'))
    parsed_df = spark.range(1).select(
        strict_json.parse_object_fields(document, ["a"]).alias("members")
    )
    length = parsed_df.select(
        F.length(strict_json.as_string(col("members.a")))
    ).collect()[0][0]
    assert length == 5_000_000 * decoded_length
