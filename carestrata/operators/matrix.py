"""Pivot the long-format feature store into one row of measures per record.

Features are aggregated by record before being joined to the catalog. The aggregation combines on the
map side, so a record with a very large number of features causes no skew, and the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from carestrata.functions.values import UNKNOWN_GENDER, gender_code, plain_number
from carestrata.operators.joins import join_group_summary
from carestrata.operators.sizing import materialize_if_large

NUM_SEGMENTS = 4
CLUSTERED = "CLUSTERED"
UNKNOWN_CATEGORY = "Unknown"

# Maps each measure to its feature name and parser. If a record has several values, the maximum is used.
_MEASURES = {
    "age": ("age", plain_number),
    "risk_score": ("risk_score", plain_number),
    "gender_encoded": ("gender", gender_code),
    "department": ("medical_department", None),
    "extracted_diagnosis": ("primary_diagnosis", None),
}


def measure(name: str) -> Column:
    """Return the aggregate expression that computes measure `name` from a record's feature rows."""
    feature_name, parser = _MEASURES[name]
    value = col("feature_value")
    measure_value = when(
        expr(f"feature_name = '{feature_name}'"), parser(value) if parser else value
    )
    return F.max(measure_value).alias(name)


def filter_measure_features(features: DataFrame, *names: str) -> DataFrame:
    """Return the feature rows needed for the given measures. The filter is pushed down to the scan."""
    return features.filter(
        col("feature_name").isin([_MEASURES[name][0] for name in names])
    )


def measures(features: DataFrame, *names: str) -> DataFrame:
    """Compute the given measures for every record that has a feature for at least one of them."""
    return (
        filter_measure_features(features, *names)
        .groupBy("health_data_id")
        .agg(*map(measure, names))
    )


def build_feature_matrix(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return age, risk and gender code for every record with at least one feature, null where missing."""
    record_measures = features.groupBy("health_data_id").agg(
        measure("age"), measure("risk_score"), measure("gender_encoded")
    )
    categories = records.select("health_data_id", "disease_category")
    return record_measures.join(categories, "health_data_id")


def build_department_matrix(records: DataFrame, features: DataFrame) -> DataFrame:
    """Like `build_feature_matrix` plus the department, for records with a department feature, even a null one."""
    names = ("age", "risk_score", "gender_encoded", "department")
    has_department = expr(f"bool_or(feature_name = '{_MEASURES['department'][0]}')")
    return (
        filter_measure_features(features, *names)
        .groupBy("health_data_id")
        .agg(*map(measure, names), has_department.alias("has_department"))
        .filter("has_department")
        .drop("has_department")
        .join(records.select("health_data_id", "disease_category"), "health_data_id")
    )


def stored_cluster(k: int = NUM_SEGMENTS) -> Column:
    """Return the segment label that a previous run stored on the record, or null."""
    valid_labels = ", ".join(map(str, range(k)))
    return expr(
        f"IF(annotation_status = '{CLUSTERED}' AND data_quality_score IN ({valid_labels}),"
        " CAST(data_quality_score AS INT), NULL)"
    )


def get_labelled_records(records: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return the records that have a stored segment label, added as `cluster`."""
    # Filter on the status separately as well, because only that predicate is pushed down to the scan.
    clustered = records.filter(f"annotation_status = '{CLUSTERED}'")
    return clustered.withColumn("cluster", stored_cluster(k)).filter(
        "cluster IS NOT NULL"
    )


def get_complete_cases(
    records: DataFrame,
    features: DataFrame,
    *extra_measures: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return the records with a numeric age and risk, including `extra_measures` and the columns in `keep`.

    A missing gender code defaults to -1 and a missing `disease_category` to `Unknown`.
    """
    complete_measures = measures(features, "age", "risk_score", *extra_measures).filter(
        "age IS NOT NULL AND risk_score IS NOT NULL"
    )
    cases = complete_measures.join(
        records.select("health_data_id", *keep), "health_data_id"
    )
    defaults = {"gender_encoded": UNKNOWN_GENDER, "disease_category": UNKNOWN_CATEGORY}
    fill_values = {
        column: value
        for column, value in defaults.items()
        if column in (*extra_measures, *keep)
    }
    return cases.fillna(fill_values) if fill_values else cases


def get_labelled_points(
    records: DataFrame,
    features: DataFrame,
    *extra_measures: str,
    keep: tuple[str, ...] = (),
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return the complete cases that have a stored segment label. This is the input to every segment report."""
    return get_complete_cases(
        get_labelled_records(records, k),
        features,
        *extra_measures,
        keep=(*keep, "cluster"),
    )


def compute_department_sizes(cases: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Count `records` per department and flag those with enough for `k` segments as `eligible`."""
    counts = cases.filter("department IS NOT NULL").groupBy("department").count()
    return counts.selectExpr(
        "department", "count AS records", f"count >= {k} AS eligible"
    )


def filter_eligible_departments(cases: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return the `cases` in departments that have at least `k` cases."""
    cases = materialize_if_large(cases.filter("department IS NOT NULL"))
    eligible = (
        compute_department_sizes(cases, k).filter("eligible").select("department")
    )
    return join_group_summary(cases, eligible, ["department"])


def count_exclusions(
    records: DataFrame, features: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Count the records excluded from clustering per department, by the first reason that applies."""
    reasons = {
        "no_features": "feature_rows IS NULL",
        "missing_age": "age_rows = 0",
        "unusable_age": "age IS NULL",
        "missing_risk": "risk_rows = 0",
        "unusable_risk": "risk_score IS NULL",
        "complete": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in reasons.items()
    )
    feature_stats = features.groupBy("health_data_id").agg(
        *map(measure, ("age", "risk_score", "department")),
        expr("count(*) AS feature_rows"),
        expr("count_if(feature_name = 'age') AS age_rows"),
        expr("count_if(feature_name = 'risk_score') AS risk_rows"),
    )
    return (
        records.select("health_data_id")
        .join(feature_stats, "health_data_id", "left")
        .selectExpr("department", f"CASE {when_clauses} END AS reason")
        .groupBy("department")
        .agg(
            count("*").alias("records"),
            *(expr(f"count_if(reason = '{name}') AS {name}") for name in reasons),
        )
        .withColumn("eligible", expr(f"department IS NOT NULL AND complete >= {k}"))
    )


def apply_cluster_labels(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the catalog updated with each label's `cluster`, flagging the updated rows as `relabelled`."""
    new_labels = labels.selectExpr(
        "health_data_id", "CAST(cluster AS DOUBLE) AS _label"
    )
    return (
        records.join(new_labels, "health_data_id", "left")
        .withColumn("relabelled", isnotnull("_label"))
        .withColumns(
            {
                "annotation_status": expr(
                    f"IF(relabelled, '{CLUSTERED}', annotation_status)"
                ),
                "data_quality_score": coalesce("_label", "data_quality_score"),
            }
        )
        .drop("_label")
    )
