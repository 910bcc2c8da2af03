"""Data quality audits of stored IDs and of the strings parsed into numbers, codes and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import audits, drift, replies
from carestrata.schema import FEATURES, RECORDS, REPLIES
from carestrata.sources.tables import read_table, read_tables


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose ID is not the hash of their path. Cataloguing would insert these again as duplicates."""
    return audits.find_mismatched_record_ids(read_table(spark, folder, RECORDS))


def feature_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per extraction method, the features with the hash-based ID that makes replays idempotent."""
    return audits.audit_feature_ids(read_table(spark, folder, FEATURES))


def guarded_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return age and risk score values that fail numeric validation, to guide prompt fixes."""
    return audits.find_non_numeric_values(read_table(spark, folder, FEATURES))


def gender_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored gender value with its frequency and the encoding used for clustering."""
    return audits.count_gender_values(read_table(spark, folder, FEATURES))


def extraction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure model accuracy on age, gender and diagnosis, using manually coded values as ground truth."""
    return audits.compute_coder_agreement(
        *read_tables(spark, folder, RECORDS, FEATURES)
    )


def symptom_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symptom spelling in the replies with its normalised feature name."""
    return replies.count_symptom_spellings(
        replies.deduplicate_calls(read_table(spark, folder, REPLIES))
    )


def model_version_drift(
    spark: SparkSession,
    folder: str,
    old_version: str = "extractor-1.0",
    new_version: str = "extractor-1.1",
) -> DataFrame:
    """Measure per-feature distribution drift between two model versions."""
    return drift.compute_version_drift(
        read_table(spark, folder, FEATURES), old_version, new_version
    )
