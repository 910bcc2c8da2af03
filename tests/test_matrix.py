"""Test pivots, summaries and scaling on five records against hand-computed results."""

import pytest

from carestrata.operators import (
    department_reports,
    matrix,
    notes,
    scaling,
    segments,
    summary,
)
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.tables import create_local_df
from tests.helpers import assert_same_rows, frame, tuples

CUSTOMER_ID_BY_RECORD = {"h1": "c1", "h2": "c1", "h3": "c2", "h4": "c2", "h5": "c3"}
FEATURE_ROWS = [
    ("h1", "demographic", "age", "45"),
    ("h1", "demographic", "age", "9"),
    ("h1", "demographic", "gender", "MALE"),
    ("h1", "risk", "risk_score", "0.8"),
    ("h1", "category", "medical_department", "Cardiology"),
    ("h1", "symptom", "fever", "0.3"),
    ("h1", "symptom", "cough", "0.1"),
    ("h2", "demographic", "age", "45 years"),
    ("h2", "demographic", "gender", "F"),
    ("h2", "risk", "risk_score", "0.2"),
    ("h3", "demographic", "age", "60."),
    ("h3", "risk", "risk_score", "0.0"),
    ("h3", "category", "medical_department", None),
    ("h4", "symptom", "fever", "0.5"),
]


@pytest.fixture
def tables(spark):
    records = [
        {
            "health_data_id": record_id,
            "customer_id": customer_id,
            "data_type": "clinical_note",
        }
        for record_id, customer_id in CUSTOMER_ID_BY_RECORD.items()
    ]
    features = [
        dict(zip(FEATURES.columns, (f"f{n}", *row)))
        for n, row in enumerate(FEATURE_ROWS)
    ]
    return frame(spark, RECORDS, records), frame(spark, FEATURES, features)


def test_pivot_uses_numeric_max_and_keeps_records_without_measures(tables):
    assert tuples(matrix.build_feature_matrix(*tables).drop("disease_category")) == [
        ("h1", 45.0, 0.8, 1),
        ("h2", None, 0.2, -1),
        ("h3", 60.0, 0.0, None),
        ("h4", None, None, None),
    ]


def test_department_matrix_keeps_null_department_feature(tables):
    actual = tuples(
        matrix.build_department_matrix(*tables), "health_data_id", "department"
    )
    assert actual == [("h1", "Cardiology"), ("h3", None)]


def test_clustering_cases_fill_defaults(tables):
    actual = tuples(
        segments.get_clustering_cases(*tables),
        "health_data_id",
        "gender_encoded",
        "disease_category",
    )
    assert actual == [("h1", 1, "Unknown"), ("h3", -1, "Unknown")]


def test_only_notes_without_features_are_pending(tables):
    assert tuples(notes.find_pending_notes(*tables)) == [("h5", None)]


def test_summary_keeps_customers_without_features(tables):
    actual = tuples(
        summary.summarize(*tables), "customer_id", "symptom_count", "avg_risk_score"
    )
    assert actual == [("c1", 2, 0.5), ("c2", 1, 0.0), ("c3", 0, None)]


def test_categories_are_encoded_in_code_point_order(spark, either_route):
    cases_df = create_local_df(
        spark, zip(["b", "Unknown", "A", "a", "b"]), "disease_category STRING"
    )
    assert dict(scaling.build_category_codes(cases_df).collect()) == {
        "A": 0,
        "Unknown": 1,
        "a": 2,
        "b": 3,
    }


def test_z_scores_use_population_stddev_and_are_zero_for_constant_column(spark):
    df = spark.range(0, 300, 1, 7).selectExpr("id % 3 + 1 AS x", "0.1D AS constant")
    scores_df = (
        scaling.standardize(df, {"z": "x", "flat": "constant"})
        .select("z", "flat")
        .distinct()
    )
    assert_same_rows(
        tuples(scores_df), [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)]
    )


def test_department_summary_returns_unweighted_and_weighted_means(spark):
    rows = (
        [("A", 0, 50.0, 0.9)]
        + [("A", 1, 50.0, 0.1)] * 9
        + [("too small", 0, 50.0, 0.5)] * 3
    )
    points_df = create_local_df(
        spark, rows, "department STRING, cluster INT, age DOUBLE, risk_score DOUBLE"
    )
    summary_df = department_reports.summary(department_reports.cluster_stats(points_df))
    assert_same_rows(
        tuples(summary_df, "records", "avg_risk", "weighted_risk"), [(10, 0.5, 0.18)]
    )
