"""Tests that check reports and audits on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from carestrata.operators import audits, cohorts, department_reports, records, sketches
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.tables import create_local_df
from tests.helpers import frame, tuples


def test_department_with_three_points_is_excluded_from_box_plot_and_risk_values(spark):
    rows = [
        (f"h{n}", department, n % 2, n / 10)
        for n, department in enumerate([*"AAAABBB", None])
    ]
    points_df = create_local_df(
        spark,
        rows,
        "health_data_id STRING, department STRING, cluster INT, risk_score DOUBLE",
    )
    values = tuples(
        department_reports.get_risk_values(points_df),
        "department",
        "cluster_label",
        "risk_score",
    )
    assert values == [
        ("A", "Cluster 0", 0),
        ("A", "Cluster 0", 0.2),
        ("A", "Cluster 1", 0.1),
        ("A", "Cluster 1", 0.3),
    ]
    assert (
        tuples(department_reports.risk_box(points_df), "department", "records")
        == [("A", 2)] * 2
    )


def test_coder_agreement_normalizes_both_sides_and_counts_only_model_values(spark):
    coded_rows = [
        {"health_data_id": "h1", "age": 45, "sex": "M", "diagnosis": "Gout"},
        {"health_data_id": "h2"},
    ]
    values_by_feature = {
        "gender": ["M", " Male", "female", "Unknown", None],
        "age": ["45", "45 years", "45-year-old", "45.9", "46", "45 months"],
        "primary_diagnosis": ["GOUT ", "Angina"],
    }
    feature_rows = [
        {
            "health_data_id": record_id,
            "feature_name": name,
            "feature_value": value,
            "extraction_method": method,
        }
        for name in values_by_feature
        for value in values_by_feature[name]
        for record_id, method in (
            ("h1", "hosted-llm"),
            ("h1", "manual-entry"),
            ("h2", "hosted-llm"),
        )
    ]
    result_df = audits.compute_coder_agreement(
        frame(spark, RECORDS, coded_rows), frame(spark, FEATURES, feature_rows)
    )
    assert tuples(result_df) == [
        ("age", 5, 4, 1, 0.8),
        ("diagnosis", 2, 1, 0, 0.5),
        ("gender", 3, 2, 2, 2 / 3),
    ]


@pytest.mark.parametrize("patients", [5_000, 400_000])
def test_duplicate_mentions_do_not_change_distinct_patient_estimate(spark, patients):
    records_df = spark.range(patients).selectExpr(
        "id AS health_data_id", "string(id) AS customer_id"
    )

    def estimate_count(num_mentions, num_partitions):
        features_df = spark.range(0, num_mentions, 1, num_partitions).selectExpr(
            f"id % {patients} AS health_data_id",
            "'symptom' AS feature_type",
            "'pain' AS feature_name",
        )
        return (
            sketches.estimate_patients_per_symptom(records_df, features_df)
            .first()
            .patients
        )

    assert (
        estimate_count(patients, 1)
        == estimate_count(2 * patients + 17, 7)
        == pytest.approx(patients, rel=0.015)
    )


def test_risk_trend_weights_records_equally(spark):
    visits = [
        ("a", 1, "0.3"),
        ("a", 1, "0.1"),
        ("a", 11, "0.4"),
        ("a", 21, "high"),
        ("b", 1, "0.5"),
    ]
    visits += [("b", 1, "0.6"), *(("c", day, "0.1") for day in (1, 2, 9))]
    record_rows = [
        {
            "health_data_id": f"h{n}",
            "customer_id": customer_id,
            "collection_date": date(2020, 1, day),
        }
        for n, (customer_id, day, _) in enumerate(visits)
    ]
    risk_rows = [
        {"health_data_id": f"h{n}", "feature_name": "risk_score", "feature_value": risk}
        for n, (_, _, risk) in enumerate(visits)
    ]
    assert tuples(
        cohorts.compute_risk_trends(
            frame(spark, RECORDS, record_rows), frame(spark, FEATURES, risk_rows)
        )
    ) == [
        (
            "a",
            3,
            date(2020, 1, 1),
            date(2020, 1, 11),
            0.3,
            0.4,
            0.4,
            pytest.approx(0.02 * 365.25),
        ),
        ("c", 3, date(2020, 1, 1), date(2020, 1, 9), 0.1, 0.1, 0.1, 0.0),
    ]


def test_hot_key_pages_are_bounded_distributed_and_complete(spark, large_data):
    parents = create_local_df(spark, [("hot",), ("cold",), ("bare",)], "key STRING")
    items = spark.range(4_003).selectExpr(
        "CASE id WHEN 0 THEN 'cold' WHEN 1 THEN 'stray' ELSE 'hot' END AS key", "id"
    )
    pages = records.paginate(
        parents, items.toDF("key", "item"), ["key"], 20
    ).withColumn("task", spark_partition_id())
    empty_page, cold_page, *hot_pages = tuples(
        pages, "key", "page_number", "item_count", "page_count", "items", "task"
    )
    assert (empty_page[:5], cold_page[:5]) == (
        ("bare", 1, 0, 1, []),
        ("cold", 1, 1, 1, [0]),
    )
    assert [page[:4] for page in hot_pages] == [
        ("hot", page_number, 4_001, 201) for page_number in range(1, 202)
    ]
    assert [page[4] for page in hot_pages] == [
        list(range(2, 4_003))[start : start + 20] for start in range(0, 4_001, 20)
    ]
    assert len({page[5] for page in hot_pages}) >= 6
