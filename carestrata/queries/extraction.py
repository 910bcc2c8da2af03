"""Queries on the extraction backlog, model replies and the features extracted from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators import notes, replies
from carestrata.operators.inference import RecordedInTurn, RecordedModel
from carestrata.operators.joins import prefilter_by_keys
from carestrata.operators.records import clinical_notes
from carestrata.operators.sizing import materialize_if_large
from carestrata.plans import backlog, extract, runs
from carestrata.queries import AS_OF
from carestrata.schema import (
    CUSTOMERS,
    FEATURES,
    NOTE_OUTCOMES,
    OBJECTS,
    RECORDS,
    REPLIES,
    RUN_COUNTS,
    SOURCES,
)
from carestrata.sources.tables import read_table, read_tables
from carestrata.sources.warehouse import Warehouse

_FEATURE = ("feature_type", "feature_name", "feature_value", "unit")


def pending_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extraction backlog: clinical notes that have no features yet."""
    return notes.find_pending_notes(*read_tables(spark, folder, RECORDS, FEATURES))


def pending_batch(spark: SparkSession, folder: str, size: int = 200) -> DataFrame:
    """Return the next batch of notes to extract, prioritizing readable notes, then those with the fewest model calls."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES, REPLIES)
    return extract.select_pending_batch(
        warehouse, read_table(spark, folder, OBJECTS), size
    )


def pending_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return clinical notes not flagged as processed, indicating whether each flag is incorrect."""
    return notes.find_unflagged_notes(*read_tables(spark, folder, RECORDS, FEATURES))


def note_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text of every catalogued note, flagging notes that are missing, unreadable or blank."""
    records, objects = read_tables(spark, folder, RECORDS, OBJECTS)
    return notes.load_texts(clinical_notes(records), objects)


def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each model reply into seven scalar fields and a symptom list, all empty if it is not a JSON object."""
    return replies.parse(_read_distinct_calls(spark, folder))


def scalar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract feature rows with deterministic IDs from each reply's seven scalar fields."""
    return replies.extract_scalar_features(_read_distinct_calls(spark, folder))


def symptom_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract feature rows with normalised names and deterministic IDs from each reply's symptoms."""
    return replies.extract_symptom_features(_read_distinct_calls(spark, folder)).drop(
        "feature_type", "unit"
    )


def reply_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return replies that violate the prompt's rules: a score outside [0, 1] or a department not in the allowed list."""
    return replies.find_rule_violations(_read_distinct_calls(spark, folder))


def note_outcomes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Log and return the extraction outcome of each pending note, based on its latest recorded reply."""
    warehouse = Warehouse.working_copy(spark, folder)
    pending_df = materialize_if_large(pending_notes(spark, folder))
    objects, recorded_replies = read_tables(spark, folder, OBJECTS, REPLIES)
    latest_calls = replies.get_latest_calls(
        prefilter_by_keys(recorded_replies, pending_df, ["health_data_id"])
    )
    outcomes = replies.note_outcomes(
        notes.load_texts(pending_df, objects), latest_calls
    ).drop("features")
    _, counts = extract.log_outcomes(warehouse, outcomes, run_time)
    runs.log_run_counts(warehouse, run_time, "extract", counts)
    return warehouse.read(NOTE_OUTCOMES.name).drop("run_time")


def process_notes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run extraction on all pending notes by replaying recorded replies, and return the new features."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES, REPLIES)
    objects, recorded_replies = read_tables(spark, folder, OBJECTS, REPLIES)
    result = extract.process_pending(
        warehouse, objects, RecordedModel(recorded_replies), run_time
    )
    return result.features.select(
        "feature_id", "health_data_id", *_FEATURE, "model_version"
    )


def drain_backlog(
    spark: SparkSession,
    folder: str,
    max_calls: int = backlog.MAX_CALLS,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Retry every pending note, replaying its recorded calls in order, and return each note's final outcome."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    objects, recorded_replies = read_tables(spark, folder, OBJECTS, REPLIES)
    return backlog.drain(
        warehouse,
        objects,
        RecordedInTurn(recorded_replies),
        max_calls,
        run_time=run_time,
    )


def replay_feature_append(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the feature store from the reply log, and return the features that were missing."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES, REPLIES)
    return extract.replay(warehouse).features.select(
        "feature_id", "health_data_id", *_FEATURE, "model_version", "created_timestamp"
    )


def nightly_run(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the nightly pipeline (catalog, extract, summarise) and return the updated patient summary."""
    summary, _ = _run_nightly_pipeline(spark, folder, run_time)
    return summary.select(
        "customer_id",
        "record_count",
        "pending_count",
        "symptom_count",
        "avg_risk_score",
        "last_update",
    )


def run_counts(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the nightly pipeline and return its row counts per stage and outcome."""
    _, warehouse = _run_nightly_pipeline(spark, folder, run_time)
    return warehouse.read(RUN_COUNTS.name).drop("run_time")


def _read_distinct_calls(spark: SparkSession, folder: str) -> DataFrame:
    return replies.deduplicate_calls(read_table(spark, folder, REPLIES))


def _run_nightly_pipeline(
    spark: SparkSession, folder: str, run_time: datetime
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse.working_copy(
        spark, folder, RECORDS, FEATURES, CUSTOMERS, SOURCES, REPLIES
    )
    objects, recorded_replies = read_tables(spark, folder, OBJECTS, REPLIES)
    return (
        runs.nightly(warehouse, objects, RecordedModel(recorded_replies), run_time),
        warehouse,
    )
