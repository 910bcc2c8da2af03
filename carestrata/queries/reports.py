"""Reports on the segments stored in the catalog, overall and by department."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import department_reports, matrix, segment_reports
from carestrata.operators.segments import SEED
from carestrata.plans.segment import publish_stored_segments
from carestrata.queries import AS_OF
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.tables import create_local_df, read_tables
from carestrata.sources.warehouse import Warehouse


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's record count and share, with the largest-to-smallest size ratio."""
    return segment_reports.sizes(_load_labelled_points(spark, folder))


def age_risk_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age, risk and segment of every labelled record for the scatter plot."""
    return segment_reports.scatter(_load_labelled_points(spark, folder))


def age_risk_sample(
    spark: SparkSession, folder: str, per_cluster: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a deterministic, weighted sample of each segment, small enough to plot."""
    return segment_reports.sample(
        _load_labelled_points(spark, folder), per_cluster, seed
    )


def risk_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram of risk scores over each segment's own range."""
    return segment_reports.risk_histogram(_load_labelled_points(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram of ages over each segment's own range."""
    return segment_reports.age_histogram(_load_labelled_points(spark, folder))


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of age and risk, and the mean gender code, per segment."""
    return segment_reports.statistics(
        _load_labelled_points(spark, folder, "gender_encoded")
    )


def cluster_disease_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per segment and disease category, filling empty cells with zero."""
    return segment_reports.disease_crosstab(
        _load_labelled_points(spark, folder, keep=("disease_category",))
    )


def cluster_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age and risk ranges, risk skewness and kurtosis, and age-risk correlation per segment."""
    return segment_reports.shape(_load_labelled_points(spark, folder))


def dominant_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's most frequent disease category and its distinct category count."""
    return segment_reports.get_dominant_disease(
        _load_labelled_points(spark, folder, keep=("disease_category",))
    )


def age_risk_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Split each segment into age and risk quadrants to identify groups that need intervention."""
    return segment_reports.compute_age_risk_quadrants(
        _load_labelled_points(spark, folder)
    )


def monthly_cluster_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's share and mean risk by month to monitor population drift."""
    return segment_reports.compute_monthly_trend(
        _load_labelled_points(spark, folder, keep=("collection_date",))
    )


def cluster_top_symptoms(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return each segment's most common symptoms, with their prevalence and mean severity."""
    records_df, features_df = read_tables(spark, folder, RECORDS, FEATURES)
    return segment_reports.get_top_symptoms(
        matrix.get_labelled_records(records_df), features_df, limit
    )


def department_cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute record count and the mean and standard deviation of age and risk per department and segment."""
    return department_reports.cluster_stats(
        _load_labelled_points(spark, folder, "department")
    )


def department_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records by department and segment, with each department's largest-to-smallest size ratio."""
    return department_reports.cluster_counts(department_cluster_stats(spark, folder))


def department_risk_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean risk by department and segment for the risk heat map."""
    return department_reports.risk_pivot(department_cluster_stats(spark, folder))


def department_age_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean age by department and segment for the age heat map."""
    return department_reports.age_pivot(department_cluster_stats(spark, folder))


def department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's record count, with risk and age averaged over segments and over records."""
    return department_reports.summary(department_cluster_stats(spark, folder))


def department_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a total row for each department, followed by one row per segment."""
    return department_reports.digest(department_cluster_stats(spark, folder))


def department_risk_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk scores with department and segment in long format, for external box plot tools."""
    return department_reports.get_risk_values(
        _load_labelled_points(spark, folder, "department")
    )


def department_risk_box(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of risk per department and segment."""
    return department_reports.risk_box(
        _load_labelled_points(spark, folder, "department")
    )


def department_risk_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose risk is an outlier in their department and segment, for case manager review."""
    points_df = _load_labelled_points(
        spark, folder, "department", keep=("customer_id",)
    )
    return department_reports.find_risk_outliers(
        points_df.select(
            "health_data_id", "customer_id", "department", "cluster", "risk_score"
        )
    )


def publish_reports(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Publish the eleven standard reports for a run and return the status and row count of each."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    return create_local_df(
        spark,
        publish_stored_segments(warehouse, warehouse.root, run_time=run_time),
        "report STRING, run_date STRING, run_time STRING, status STRING, row_count BIGINT",
    )


def _load_labelled_points(
    spark: SparkSession, folder: str, *extra: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    return matrix.get_labelled_points(
        *read_tables(spark, folder, RECORDS, FEATURES), *extra, keep=keep
    )
