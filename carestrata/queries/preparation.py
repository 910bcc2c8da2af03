"""Queries that pivot and standardize the long-format feature store for clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import matrix, scaling, segments
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.scratch import materialize
from carestrata.sources.tables import read_tables

_SCALED = ("category_code", "z_age", "z_risk", "z_gender", "z_category")


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot features into one row per record, excluding records with no features."""
    return matrix.build_feature_matrix(*read_tables(spark, folder, RECORDS, FEATURES))


def department_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot features into one row per record that has a medical department."""
    pivoted_df = matrix.build_department_matrix(
        *read_tables(spark, folder, RECORDS, FEATURES)
    )
    return pivoted_df.withColumnRenamed("department", "medical_department")


def matrix_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count records excluded from clustering by department and reason, and flag eligible departments."""
    return matrix.count_exclusions(*read_tables(spark, folder, RECORDS, FEATURES))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that can be clustered, filling a missing gender or category with defaults."""
    return _load_clustering_cases(spark, folder).drop("stored_cluster")


def eligible_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departments with enough complete records to be segmented separately."""
    sizes_df = matrix.compute_department_sizes(
        _load_clustering_cases(spark, folder, "department")
    )
    return sizes_df.filter("eligible").drop("eligible")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integer code of each disease category in the overall segmentation."""
    return scaling.build_category_codes(_load_clustering_cases(spark, folder))


def department_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integer code of each disease category within each eligible department."""
    cases_df = matrix.filter_eligible_departments(
        _load_clustering_cases(spark, folder, "department")
    )
    return scaling.build_category_codes(cases_df, ["department"])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores of age, risk, gender code and category code for each complete record."""
    vectors_df = scaling.build_record_vectors(
        materialize(_load_clustering_cases(spark, folder))
    )
    return vectors_df.select("health_data_id", *_SCALED)


def department_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores of age, risk, gender code and category code within each eligible department."""
    vectors_df = segments.build_department_vectors(
        materialize(_load_clustering_cases(spark, folder, "department"))
    )
    return vectors_df.select("health_data_id", "department", *_SCALED)


def _load_clustering_cases(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return segments.get_clustering_cases(
        *read_tables(spark, folder, RECORDS, FEATURES), *extra
    )
