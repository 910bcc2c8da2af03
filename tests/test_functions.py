"""Tests for the name, ID, number and date column functions against hand-computed values."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, lit, struct

from carestrata.functions import names, values
from carestrata.sources.tables import create_local_df
from tests.helpers import settings


def assert_maps(spark, column_fn, expected, input_type="STRING"):
    df = create_local_df(spark, [(key,) for key in expected], f"x {input_type}")
    assert dict(df.select("x", column_fn(col("x"))).collect()) == expected


def test_parses_customer_and_date_from_file_name(spark):
    def parse(file_name):
        stem = names.stem(file_name)
        return struct(
            names.extract_customer_part(stem),
            names.parse_date(names.extract_date_part(stem)),
        )

    note_date = date(2020, 1, 15)
    expected = {
        "CUST_000007_note_20200115.json": ("CUST_000007", note_date),
        "CUST_000007_note_2020-1-5.json": ("CUST_000007", date(2020, 1, 5)),
        "CUST_000007_note_20200230.json": ("CUST_000007", None),
        "CUST_000007_note_2020-01-15T10.json": ("CUST_000007", None),
        "CUST_000007_note_２０２００１１５.json": ("CUST_000007", None),
        "CUST_000007_20200115.json": ("CUST", note_date),
        "A_note_20200115_note_x.json": ("A", note_date),
        "A.json_note_20200115.json": ("A", note_date),
        "20200115.json": ("20200115", None),
        "_20200115.json": ("", note_date),
    }
    assert_maps(spark, parse, expected)


def test_ids_are_md5_prefixes(spark):
    path = "file:/data/clinical_notes/CUST_000007_note_20200115.json"
    assert_maps(spark, names.stable_id, {path: "cc463bea868b3750e38d"})
    parts = [lit(part) for part in ("cc463bea868b3750e38d", "demographic", "age")]
    assert_maps(
        spark,
        lambda value: names.stable_id(*parts, value),
        {"45": "2a820bccdf8fea74edac"},
    )


def test_customer_numbers_are_zero_padded_without_truncation(spark):
    expected = {0: "CUST_000000", 1234567: "CUST_1234567", 10**12: "CUST_1000000000000"}
    assert_maps(spark, names.numbered_customer, expected, "BIGINT")


def test_seeded_random_dates_are_uniform_and_include_both_bounds(spark):
    key = col("id").cast("string")
    rows = (
        spark.range(60_000)
        .select(names.seeded_random_date(key, 1), names.seeded_random_date(key, 2))
        .collect()
    )
    dates = [row[0] for row in rows]
    assert (min(dates), max(dates)) == (date(2018, 1, 1), date(2023, 12, 31))
    assert all(
        9_500 < count < 10_500 for count in Counter(day.year for day in dates).values()
    )
    assert sum(seed1_date == seed2_date for seed1_date, seed2_date in rows) < 100


def test_zero_and_unknown_sizes_are_null(spark):
    assert_maps(spark, names.size_kb, {0: None, None: None, 512: 0.5}, "BIGINT")


def test_parses_plain_numbers(spark):
    invalid_inputs = [
        "45 years",
        ".5",
        "-1",
        "1e-05",
        " 45",
        "45\n",
        "６０",
        "",
        "nan",
        None,
    ]
    expected = {"45": 45.0, "60.": 60.0, "0.80": 0.8} | dict.fromkeys(invalid_inputs)
    assert_maps(spark, values.plain_number, expected)


def test_parses_decimal_numbers(spark):
    invalid_inputs = ["nan", "inf", "high", "", ".", "0,5", "1d", "0x10", "1e", None]
    expected = {".5": 0.5, "5.": 5.0, " -1 ": -1.0, "+1E-2": 0.01} | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, values.decimal_number, expected)


def test_encodes_gender(spark):
    expected = {"MALE": 1, "Female": 0, "M": -1, "male ": -1, "male\n": -1, None: -1}
    assert_maps(spark, values.gender_code, expected)


def test_normalizes_symptom_names(spark):
    texts = ["Chest Pain", " two  spaces", "DÉJÀ VU", "ΟΔΟΣ", "tab\tstays"]
    assert_maps(
        spark, values.symptom_name, {t: t.lower().replace(" ", "_") for t in texts}
    )


def test_blank_text_detection_matches_python_strip(spark):
    assert_maps(
        spark, values.has_text, {chr(c): bool(chr(c).strip()) for c in range(0x3100)}
    )


def test_rounds_half_to_even(spark):
    expected = {
        0.125: 0.12,
        0.135: 0.14,
        0.285: 0.28,
        1.005: 1.0,
        -0.125: -0.12,
        0.1251: 0.13,
    }
    assert_maps(spark, lambda x: values.round_half_even(x, 2), expected, "DOUBLE")


def test_timestamp_literal_ignores_session_time_zone(spark):
    run_time = datetime(2024, 6, 1, 11, 5, tzinfo=timezone(timedelta(hours=2)))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert spark.range(1).select(values.timestamp_literal(run_time)).first()[
            0
        ] == datetime(2024, 6, 1, 9, 5)
