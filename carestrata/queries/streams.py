"""Streaming queries that each run over an exported table until all available data is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from carestrata.functions import names
from carestrata.operators.inference import RecordedModel
from carestrata.operators.replies import SYMPTOM_TYPE
from carestrata.plans.summaries import running_summary
from carestrata.queries import AS_OF
from carestrata.schema import (
    CUSTOMERS,
    FEATURES,
    OBJECTS,
    RECORDS,
    REPLIES,
    SOURCES,
    Table,
)
from carestrata.sources.tables import read_table, table_path
from carestrata.sources.warehouse import Warehouse
from carestrata.streaming import monitors, notes
from carestrata.streaming.runner import stream_path


def stream_catalog_notes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Catalog each incoming note object exactly once and return the inserted records."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, CUSTOMERS, SOURCES)
    notes.catalog_arrivals(warehouse, _stream(spark, folder, OBJECTS), run_time)
    file_name_date = names.parse_date(names.extract_date_part(names.stem("file_name")))
    return warehouse.read_appended(RECORDS).select(
        "health_data_id",
        "customer_id",
        "file_path",
        "collection_date",
        file_name_date.isNull().alias("date_defaulted"),
    )


def incremental_notes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Catalog only new notes, extract their features, and count the features added per note."""
    warehouse = Warehouse.working_copy(
        spark, folder, RECORDS, FEATURES, CUSTOMERS, SOURCES
    )
    model = RecordedModel(read_table(spark, folder, REPLIES))
    notes.process_arrivals(warehouse, _stream(spark, folder, OBJECTS), model, run_time)
    feature_counts_df = (
        warehouse.read_appended(FEATURES)
        .groupBy("health_data_id")
        .agg(
            count("*").alias("features_added"),
            count_if(col("feature_type") == SYMPTOM_TYPE).alias("symptoms_added"),
        )
    )
    inserted_df = warehouse.read_appended(RECORDS).select(
        "health_data_id", "customer_id"
    )
    return inserted_df.join(feature_counts_df, "health_data_id", "left").fillna(0)


def stream_patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the per-patient summary from the feature stream."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS)
    monitors.summarize_arrivals(warehouse, _stream(spark, folder, FEATURES))
    return running_summary(warehouse).select(
        "customer_id", "feature_count", "symptom_count", "avg_risk_score", "last_update"
    )


def stream_daily_reply_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count model calls, failures and unparsable replies per day and model version to monitor extraction."""
    warehouse = Warehouse.working_copy(spark, folder)
    monitors.count_replies(warehouse, _stream(spark, folder, REPLIES))
    return warehouse.read(monitors.REPLY_COUNTS)


def _stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return stream_path(spark, table_path(folder, table), table)
