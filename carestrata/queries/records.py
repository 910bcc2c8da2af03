"""Lookup queries for health records and their parent and child tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import records as record_ops
from carestrata.schema import (
    CONTRACTS,
    CUSTOMERS,
    FEATURES,
    MEMBERSHIPS,
    RECORDS,
    SOURCES,
)
from carestrata.sources.tables import read_table, read_tables

_IDENTITY = ("health_data_id", "customer_id", "source_id", "data_type", "file_path")
_FEATURE = (
    "health_data_id",
    "feature_id",
    "feature_type",
    "feature_name",
    "feature_value",
)


def customer_records(
    spark: SparkSession,
    folder: str,
    customer_ids: Sequence[str] = ("CUST", "CUST_000000", "CUST_UNKNOWN"),
) -> DataFrame:
    """Return all health records for the given customers, ignoring ids missing from the customer table."""
    records_df, customers_df = read_tables(spark, folder, RECORDS, CUSTOMERS)
    filtered_df = record_ops.filter_by_customers(records_df, customers_df, customer_ids)
    return filtered_df.select(*_IDENTITY, "diagnosis", "collection_date")


def records_by_date_range(
    spark: SparkSession,
    folder: str,
    first: date = date(2020, 1, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Return the records collected between `first` and `last`, inclusive."""
    filtered_df = record_ops.filter_by_collection_date(
        read_table(spark, folder, RECORDS), first, last
    )
    return filtered_df.select(*_IDENTITY, "file_size_kb", "collection_date")


def record_count_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count health records per customer id."""
    return record_ops.count_by_customer(read_table(spark, folder, RECORDS))


def records_with_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record with its customer name, customer status and source name."""
    records_df, customers_df, sources_df = read_tables(
        spark, folder, RECORDS, CUSTOMERS, SOURCES
    )
    record_keys_df = records_df.select("health_data_id", "customer_id", "source_id")
    return record_ops.join_customer_and_source(
        record_keys_df, customers_df, sources_df
    ).select(
        "health_data_id",
        "customer_id",
        "first_name",
        "last_name",
        "customer_status",
        "source_id",
        "source_name",
    )


def customer_related_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with record count, latest record date, contract ids and account ids."""
    tables = read_tables(spark, folder, CUSTOMERS, RECORDS, CONTRACTS, MEMBERSHIPS)
    return record_ops.with_related_rows(*tables)


def customer_related_pages(
    spark: SparkSession, folder: str, page_size: int = 20
) -> DataFrame:
    """Paginate each customer's record, contract and account ids, with at most `page_size` per page."""
    tables = read_tables(spark, folder, CUSTOMERS, RECORDS, CONTRACTS, MEMBERSHIPS)
    pages_df = record_ops.paginate_related_ids(*tables, page_size)
    return pages_df.select("customer_id", "link", "page_number", "id_count", "ids")


def records_join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join features to records, adding each record's customer, data type and collection date."""
    return record_ops.join_features(*_read_records_and_features(spark, folder))


def records_left_join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Left join records to features; a record with no features appears once with null feature columns."""
    return record_ops.left_join_features(*_read_records_and_features(spark, folder))


def feature_count_by_record(spark: SparkSession, folder: str) -> DataFrame:
    """Count features per clinical note, including notes with no features."""
    return record_ops.with_feature_count(
        _read_clinical_notes(spark, folder), read_table(spark, folder, FEATURES)
    )


def note_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each clinical note's features into an array of structs, for serving complete notes."""
    return record_ops.with_feature_list(
        _read_clinical_notes(spark, folder), read_table(spark, folder, FEATURES)
    )


def note_feature_pages(
    spark: SparkSession, folder: str, page_size: int = 20
) -> DataFrame:
    """Paginate the features of every record, regardless of data type, with at most `page_size` per page."""
    records_df, features_df = read_tables(spark, folder, RECORDS, FEATURES)
    pages_df = record_ops.paginate_features(
        records_df.select("health_data_id", "customer_id", "data_type"),
        features_df,
        page_size,
    )
    return pages_df.select(
        "health_data_id",
        "page_number",
        "customer_id",
        "data_type",
        "feature_count",
        "page_count",
        "features",
    )


def _read_clinical_notes(spark: SparkSession, folder: str) -> DataFrame:
    notes_df = record_ops.clinical_notes(read_table(spark, folder, RECORDS))
    return notes_df.select("health_data_id", "customer_id")


def _read_records_and_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    records_df, features_df = read_tables(spark, folder, RECORDS, FEATURES)
    record_metadata_df = records_df.select(
        "health_data_id", "customer_id", "data_type", "collection_date"
    )
    return record_metadata_df, features_df.select(*_FEATURE)
