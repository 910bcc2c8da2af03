"""Multi-stage pipelines in which each job reads the output of the previous one."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.functions.names import STORE_URI
from carestrata.functions.values import as_utc, timestamp_literal
from carestrata.operators.inference import Model
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.operators.replies import EXTRACTION_METHOD, OUTCOMES
from carestrata.operators.segments import SEED
from carestrata.plans.catalog import ObjectSource, catalog
from carestrata.plans.extract import process_pending
from carestrata.plans.land import land, land_files
from carestrata.plans.segment import SegmentationResult, segment
from carestrata.plans.storage import create_missing_tables
from carestrata.plans.summaries import rebuild_summary
from carestrata.schema import (
    FEATURES,
    NOTE_OUTCOMES,
    OBJECTS,
    RECORDS,
    RUN_COUNTS,
    Table,
)
from carestrata.sources.note_inventory import InventoriedFolder
from carestrata.sources.tables import create_local_df
from carestrata.sources.warehouse import Warehouse


def land_and_catalog(
    corpus: DataFrame,
    note_folder: str,
    warehouse: Warehouse,
    seed: int = SEED,
    limit: int | None = None,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
) -> InventoriedFolder:
    """Land `corpus` as files with an inventory in `warehouse`, and catalog them using only that inventory.

    The folder is never listed and no note is opened. A repeated or resumed run adds only what is missing.
    """
    run_time = as_utc(run_time)
    folder = InventoriedFolder(warehouse.spark, note_folder, inventory=warehouse)
    land_files(corpus, folder, seed, limit, run_time)
    catalog(warehouse, folder, run_time, store_uri)
    return folder


def ingest_notes(
    warehouse: Warehouse,
    objects: ObjectSource,
    model: Model,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
    batch_size: int | None = None,
) -> None:
    """Catalog new objects, extract features from pending notes (up to `batch_size`, if set), and log the counts.

    Each stage derives its remaining work from the tables. To resume an interrupted run, rerun with
    the same `run_time`: no row is duplicated and no stored model call is repeated. Counts are computed
    from the stored rows with that timestamp, so they do not depend on where the run was interrupted.
    """
    run_time = as_utc(run_time)
    catalog_counts = catalog(warehouse, objects, run_time, store_uri).counts
    inserted_count = _read_run_rows(
        warehouse, RECORDS, "ingestion_timestamp", run_time
    ).count()
    skipped_count = max(
        catalog_counts["skipped"] + catalog_counts["inserted"] - inserted_count, 0
    )
    log_run_counts(
        warehouse,
        run_time,
        "catalog",
        catalog_counts | {"inserted": inserted_count, "skipped": skipped_count},
    )

    process_pending(
        warehouse, objects, model, run_time, batch_size, store_uri, extraction_method
    )
    outcome_counts = dict(
        _read_run_rows(warehouse, NOTE_OUTCOMES, "run_time", run_time)
        .groupBy("outcome")
        .count()
        .collect()
    )
    feature_count = _read_run_rows(
        warehouse, FEATURES, "created_timestamp", run_time
    ).count()
    log_run_counts(
        warehouse,
        run_time,
        "extract",
        dict.fromkeys(OUTCOMES, 0) | outcome_counts | {"features_added": feature_count},
    )


def nightly(
    warehouse: Warehouse,
    objects: ObjectSource,
    model: Model,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
    batch_size: int | None = None,
) -> DataFrame:
    """Run `ingest_notes`, then rebuild and return the patient summary."""
    run_time = as_utc(run_time)
    ingest_notes(
        warehouse, objects, model, run_time, store_uri, extraction_method, batch_size
    )
    summary = rebuild_summary(warehouse)
    log_run_counts(warehouse, run_time, "summary", {"customers": summary.count()})
    return summary


def run_full_pipeline(
    corpus: DataFrame,
    warehouse: Warehouse,
    model: Model,
    report_root: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    run_time: datetime | None = None,
    extraction_method: str = EXTRACTION_METHOD,
) -> SegmentationResult:
    """Run every stage: land, catalog, extract, segment and publish. The warehouse may start empty."""
    run_time = as_utc(run_time)
    create_missing_tables(warehouse)
    land(corpus, warehouse, seed, run_time=run_time)
    landed_count = _read_run_rows(warehouse, OBJECTS, "updated_at", run_time).count()
    log_run_counts(warehouse, run_time, "land", {"landed": landed_count})

    nightly(
        warehouse,
        warehouse.read(OBJECTS.name),
        model,
        run_time,
        extraction_method=extraction_method,
    )

    result = segment(warehouse, report_root, k, seed, run_time)
    statuses = [publication.status for publication in result.publications]
    status_counts = {
        status: statuses.count(status) for status in ("published", "failed")
    }
    log_run_counts(warehouse, run_time, "publish", status_counts)
    return result


def log_run_counts(
    warehouse: Warehouse, run_time: datetime, stage: str, counts: Mapping[str, int]
) -> None:
    """Replace the rows for this run and stage in the small `run_counts` table with the per-outcome `counts`."""
    rows = [(run_time, stage, outcome, count) for outcome, count in counts.items()]
    matches_run_and_stage = (col("run_time") == timestamp_literal(run_time)) & (
        col("stage") == stage
    )
    other_entries = warehouse.read_or_empty(RUN_COUNTS).filter(~matches_run_and_stage)
    updated_log = other_entries.unionByName(
        create_local_df(warehouse.spark, rows, RUN_COUNTS.ddl)
    )
    warehouse.replace(RUN_COUNTS.name, updated_log.coalesce(1))


def _read_run_rows(
    warehouse: Warehouse, table: Table, timestamp_col: str, run_time: datetime
) -> DataFrame:
    """Read the rows written by a run. File statistics let the scan skip older files."""
    return warehouse.read(table.name).filter(
        col(timestamp_col) == timestamp_literal(run_time)
    )
