"""Propagate updates and deletions of note objects to the warehouse, removing stale data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count

from carestrata.functions.names import STORE_URI
from carestrata.functions.values import as_utc, timestamp_literal
from carestrata.operators import changes
from carestrata.operators.joins import (
    lookup_join,
    matching,
    prefilter_by_keys,
    anti_join,
)
from carestrata.plans.catalog import ObjectSource
from carestrata.plans.storage import create_missing_tables, insert_absent, rewrite_table
from carestrata.plans.summaries import PATIENT_SUMMARY, rebuild_summaries
from carestrata.schema import ARCHIVED_FEATURES, ARCHIVED_RECORDS, FEATURES, RECORDS
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.scratch import materialize
from carestrata.sources.warehouse import Warehouse

_RECORD_KEY = [RECORDS.key]
_VERSION_KEY = ["record_version"]


def sync(
    warehouse: Warehouse,
    objects: ObjectSource,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
) -> DataFrame:
    """Delete notes whose object was removed, reset modified notes to pending, and rebuild the summary.

    Outdated rows are first copied to `archived_records` and `archived_features`. The catalog is updated last,
    so a retry after a failure finds the same notes and skips rows already archived. Returns the `report` result.
    """
    run_time = as_utc(run_time)
    outdated_notes = materialize(outdated(warehouse, objects, store_uri))
    create_missing_tables(warehouse, [FEATURES])
    if not outdated_notes.isEmpty():
        records = warehouse.read(RECORDS.name)
        features = warehouse.read(FEATURES.name)
        archive_cols = {
            "record_version": changes.record_version(),
            "archived_at": timestamp_literal(run_time),
        }
        stale_records = materialize(
            matching(records, outdated_notes, _RECORD_KEY).withColumns(archive_cols)
        )
        insert_absent(warehouse, ARCHIVED_RECORDS, stale_records, _VERSION_KEY)
        stale_features = matching(
            features,
            stale_records.select(*_RECORD_KEY, "action", *archive_cols),
            _RECORD_KEY,
        )
        insert_absent(
            warehouse, ARCHIVED_FEATURES, stale_features, [FEATURES.key, *_VERSION_KEY]
        )

        rewrite_table(
            warehouse,
            FEATURES.name,
            anti_join(features, outdated_notes.select(_RECORD_KEY), _RECORD_KEY),
        )
        unchanged_records = anti_join(
            records, outdated_notes.select(_RECORD_KEY), _RECORD_KEY
        )
        rewrite_table(
            warehouse,
            RECORDS.name,
            unchanged_records.unionByName(
                changes.reset_outdated_records(stale_records)
            ),
        )
    rebuild_summaries(warehouse)
    return report(warehouse, run_time)


def outdated(
    warehouse: Warehouse, objects: ObjectSource, store_uri: str = STORE_URI
) -> DataFrame:
    """Return the changes `sync` would apply. For a `NoteFolder`, only notes under its prefix are checked."""
    records = warehouse.read(RECORDS.name)
    if isinstance(objects, NoteFolder):
        return changes.find_outdated_notes(
            records, objects.listing(), store_uri, objects.prefix
        )
    return changes.find_outdated_notes(records, objects, store_uri)


def report(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return each note archived by a run, with its `action`, `features_removed` and current note and customer state."""
    archived_records = warehouse.read_or_empty(ARCHIVED_RECORDS).filter(
        col("archived_at") == timestamp_literal(run_time)
    )
    archived_records = archived_records.select(
        *_RECORD_KEY, *_VERSION_KEY, "customer_id", "action"
    )
    removed_counts = (
        warehouse.read_or_empty(ARCHIVED_FEATURES)
        .groupBy(_VERSION_KEY)
        .agg(count("*").alias("features_removed"))
    )
    state_cols = ["file_size_kb", "ingestion_timestamp", "annotation_status"]
    current_records = prefilter_by_keys(
        warehouse.read(RECORDS.name).select(*_RECORD_KEY, *state_cols),
        archived_records,
        _RECORD_KEY,
    )
    # Wrap the join key in an array to make the join null-safe: arrays containing null compare equal.
    customer_key = array("customer_id").alias("owner")
    notes = (
        archived_records.join(removed_counts, _VERSION_KEY, "left")
        .join(current_records, _RECORD_KEY, "left")
        .select("*", customer_key)
    )
    return (
        lookup_join(
            notes,
            warehouse.read(PATIENT_SUMMARY).select(customer_key, "symptom_count"),
            ["owner"],
            "left",
        )
        .fillna({"features_removed": 0, "symptom_count": 0})
        .select(
            *_RECORD_KEY,
            "customer_id",
            "action",
            "features_removed",
            *state_cols,
            "symptom_count",
        )
    )
