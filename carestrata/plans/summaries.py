"""Maintain the per-patient summary, either by full rebuild or incrementally with merge-on-read deltas.

The running summary is a log of partial aggregates. Each batch of features appends one row per customer in the
batch, so its cost does not depend on the total number of customers. `running_summary` aggregates each customer's
rows, and `compact` periodically replaces the log with that aggregate.

Features can arrive before their record, so each batch is first staged in the intake table as per-record totals.
Unmatched totals stay there, one row per record, and are merged into the first batch after the record is catalogued.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carestrata.operators import summary
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.warehouse import Warehouse

PATIENT_SUMMARY = "patient_summary"
# Stored separately from the rebuilt table: merging a batch already included in a rebuild would double-count it.
SUMMARY_DELTAS = "summary_deltas"
SUMMARY_INTAKE = "summary_intake"
RUNNING_SUMMARY = "running_summary"

MAX_DELTAS = 64

_POSITION = re.compile(r"features\.(\d+)(\.records\.\d+)?")


def rebuild_summary(warehouse: Warehouse) -> DataFrame:
    """Overwrite `patient_summary` with a summary of all stored features, and return it."""
    totals = summary.summarize(
        warehouse.read(RECORDS.name), warehouse.read(FEATURES.name)
    )
    # Sorted files with Bloom filters speed up lookups by customer and need no extra shuffle.
    return warehouse.replace(
        PATIENT_SUMMARY,
        totals.sortWithinPartitions("customer_id"),
        searched_by=["customer_id"],
    )


def rebuild_summaries(warehouse: Warehouse) -> DataFrame:
    """Rebuild the patient summary after records are reassigned or features are deleted.

    Also restarts the running summary if it is maintained by `catch_up`.
    """
    if _get_last_processed_offset(warehouse):
        _restart_running_summary(warehouse)
    return rebuild_summary(warehouse)


def running_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer, where `new_features` counts their features in the latest batch.

    Filters on `customer_id` are pushed down to the scan, so looking up a few customers aggregates only their rows.
    """
    deltas = warehouse.read(SUMMARY_DELTAS)
    latest_batch = len(warehouse.history(SUMMARY_DELTAS))
    return summary.aggregate_customer_totals(
        deltas,
        expr(f"sum(IF(batch = {latest_batch}, new_features, 0)) AS new_features"),
    )


def catch_up(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the running summary from the feature store, reading only newly appended features.

    Each delta is tagged with the latest feature and record writes it includes. The summary is recomputed
    if the features have been overwritten since, because rows may have been updated or deleted.
    """
    _append_pending_delta(warehouse)
    last_offset = _get_last_processed_offset(warehouse)
    current_offset = _get_current_offset(warehouse)
    if not last_offset or warehouse.current(FEATURES.name)[0].number > int(
        last_offset[1]
    ):
        return _restart_running_summary(warehouse)
    if last_offset[0] == current_offset:
        return running_summary(warehouse)
    compact(warehouse, MAX_DELTAS)
    return merge_into_summary(
        warehouse,
        warehouse.read_appended(FEATURES, after=int(last_offset[1])),
        current_offset,
    )


def start_running_summary(
    warehouse: Warehouse, features: DataFrame, batch: str | None = None
) -> DataFrame:
    """Initialize the running summary from `features`, with a row for every customer in the catalog."""
    if not (batch and warehouse.has(SUMMARY_DELTAS, batch)):
        records = warehouse.read(RECORDS.name)
        matched_df = warehouse.replace(
            SUMMARY_INTAKE, summary.aggregate_new_features(records, features)
        ).filter("catalogued")
        totals = summary.aggregate_customer_totals(
            matched_df.unionByName(
                records.select("customer_id"), allowMissingColumns=True
            )
        )
        warehouse.replace(
            SUMMARY_DELTAS,
            _build_delta(warehouse, totals, "feature_count"),
            batch,
            ["customer_id"],
        )
    return running_summary(warehouse)


def merge_into_summary(
    warehouse: Warehouse, new_features: DataFrame, batch: str
) -> DataFrame:
    """Add `new_features` to the running summary without reading existing customer totals. Idempotent per `batch`."""
    _append_pending_delta(warehouse)
    if not warehouse.has(SUMMARY_DELTAS, batch):
        unmatched_df = (
            warehouse.read(SUMMARY_INTAKE).filter("NOT catalogued")
            if warehouse.has(SUMMARY_INTAKE)
            else None
        )
        warehouse.replace(
            SUMMARY_INTAKE,
            summary.aggregate_new_features(
                warehouse.read(RECORDS.name), new_features, unmatched_df
            ),
            batch,
        )
        _append_pending_delta(warehouse)
    return running_summary(warehouse)


def compact(warehouse: Warehouse, from_deltas: int = 1) -> bool:
    """Compact the log to one row per customer if it has at least `from_deltas` deltas. The summary is unchanged."""
    writes = warehouse.history(SUMMARY_DELTAS)
    if len(writes) < from_deltas or any(
        write.kind == "full" for write in writes[-from_deltas:]
    ):
        return False
    compacted_df = _build_delta(warehouse, running_summary(warehouse), "new_features")
    warehouse.replace(
        SUMMARY_DELTAS, compacted_df, f"compacted.{len(writes)}", ["customer_id"]
    )
    return True


def _append_pending_delta(warehouse: Warehouse) -> None:
    """Append the delta for the latest batch in the intake table, unless it has already been written."""
    writes = warehouse.history(SUMMARY_INTAKE)
    if (
        writes
        and (batch := writes[-1].tag)
        and not warehouse.has(SUMMARY_DELTAS, batch)
    ):
        totals = summary.aggregate_customer_totals(
            warehouse.read(SUMMARY_INTAKE).filter("catalogued")
        )
        warehouse.append(
            SUMMARY_DELTAS,
            _build_delta(warehouse, totals, "feature_count"),
            batch,
            ["customer_id"],
        )


def _restart_running_summary(warehouse: Warehouse) -> DataFrame:
    return start_running_summary(
        warehouse,
        warehouse.read(FEATURES.name),
        f"{_get_current_offset(warehouse)}.start",
    )


def _get_current_offset(warehouse: Warehouse) -> str:
    features_version, records_version = (
        warehouse.current(table.name)[-1].number for table in (FEATURES, RECORDS)
    )
    return f"features.{features_version}.records.{records_version}"


def _get_last_processed_offset(warehouse: Warehouse) -> re.Match | None:
    """Parse the latest delta's offset (see `_get_current_offset`), if that delta came from the feature store."""
    tags = (write.tag or "" for write in reversed(warehouse.history(SUMMARY_DELTAS)))
    return _POSITION.match(
        next((tag for tag in tags if not tag.startswith("compacted.")), "")
    )


def _build_delta(
    warehouse: Warehouse, totals: DataFrame, new_features: str
) -> DataFrame:
    batch_number = len(warehouse.history(SUMMARY_DELTAS)) + 1
    delta_df = totals.selectExpr(
        "customer_id",
        *summary.TOTAL_COLUMNS,
        f"{new_features} AS new_features",
        f"{batch_number} AS batch",
    )
    return delta_df.sortWithinPartitions("customer_id")
