"""Summary and analytics queries for patients, diagnoses and insurance."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.functions.values import timestamp_literal
from carestrata.operators import cohorts, insurance, matrix, sketches, summary
from carestrata.plans import summaries
from carestrata.queries import AS_OF
from carestrata.schema import (
    ACCOUNTS,
    CONTRACTS,
    CUSTOMERS,
    FEATURES,
    MEMBERSHIPS,
    RECORDS,
)
from carestrata.sources.tables import read_table, read_tables
from carestrata.sources.warehouse import Warehouse


def patient_symptom_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a summary of each patient's symptom count, average risk and last update time."""
    patient_summary = summaries.rebuild_summary(
        Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    )
    return patient_summary.select(
        "customer_id",
        "symptom_count",
        "avg_risk_score",
        "avg_declared_risk",
        "last_update",
    )


def patient_summary_merge(
    spark: SparkSession, folder: str, cut_off: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Store the summary as of `cut_off`, then incrementally merge in the remaining features."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS)
    features = read_table(spark, folder, FEATURES)
    created_at = col("created_timestamp")
    summaries.start_running_summary(
        warehouse, features.filter(created_at < timestamp_literal(cut_off))
    )
    new_features = features.filter(
        (created_at >= timestamp_literal(cut_off)) | created_at.isNull()
    )
    return summaries.merge_into_summary(
        warehouse, new_features, f"since.{cut_off:%Y%m%dT%H%M%S}"
    ).select(
        "customer_id", "symptom_count", "avg_risk_score", "last_update", "new_features"
    )


def diagnosis_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, mean age and mean risk of each diagnosis cohort."""
    return cohorts.summarize_diagnosis_cohorts(
        *read_tables(spark, folder, RECORDS, FEATURES)
    )


def high_risk_patients(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return each department's highest-risk patients by their latest scored record, for care management."""
    records, features, customers = read_tables(
        spark, folder, RECORDS, FEATURES, CUSTOMERS
    )
    return cohorts.get_highest_risk_patients(
        cohorts.get_scored_records(records, features), customers, limit
    )


def patient_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's risk trend across their records to identify candidates for early intervention."""
    return cohorts.compute_risk_trends(*read_tables(spark, folder, RECORDS, FEATURES))


def department_patient_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize department transitions between each patient's consecutive records."""
    return cohorts.compute_patient_flow(*read_tables(spark, folder, RECORDS, FEATURES))


def disease_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find disease categories that co-occur in the same patients, and compute their lift."""
    return cohorts.compute_disease_cooccurrence(read_table(spark, folder, RECORDS))


def approx_risk_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of risk per department in a single pass."""
    scored_records = cohorts.get_scored_records(
        *read_tables(spark, folder, RECORDS, FEATURES)
    )
    return sketches.estimate_risk_percentiles(scored_records)


def approx_patients_per_symptom(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct patients reporting each symptom."""
    return sketches.estimate_patients_per_symptom(
        *read_tables(spark, folder, RECORDS, FEATURES)
    )


def approx_frequent_diagnoses(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent extracted diagnoses (heavy hitters) without counting the long tail."""
    return sketches.find_frequent_diagnoses(read_table(spark, folder, FEATURES), share)


def premium_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active premiums by risk segment and contract type."""
    records, contracts = read_tables(spark, folder, RECORDS, CONTRACTS)
    return insurance.summarize_premiums_by_segment(
        matrix.get_labelled_records(records), contracts
    )


def premium_risk_model(
    spark: SparkSession, folder: str, min_contracts: int = 10
) -> DataFrame:
    """Model premiums as a function of age and risk for each contract type, as a basis for pricing."""
    records, features, contracts = read_tables(
        spark, folder, RECORDS, FEATURES, CONTRACTS
    )
    complete_cases = matrix.get_complete_cases(records, features, keep=("customer_id",))
    return insurance.fit_premium_model(complete_cases, contracts, min_contracts)


def account_risk_profile(
    spark: SparkSession, folder: str, day: date = AS_OF.date()
) -> DataFrame:
    """Aggregate patient risk and symptoms over each group account's members as of `day`."""
    accounts, memberships = read_tables(spark, folder, ACCOUNTS, MEMBERSHIPS)
    patient_summary = summary.summarize(*read_tables(spark, folder, RECORDS, FEATURES))
    return insurance.build_account_profiles(accounts, memberships, patient_summary, day)
