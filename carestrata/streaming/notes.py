"""Streaming cataloguing and feature extraction for note objects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carestrata.functions.names import STORE_URI
from carestrata.operators.inference import Model
from carestrata.operators.joins import get_existing_keys
from carestrata.operators.notes import find_pending_notes
from carestrata.operators.replies import EXTRACTION_METHOD
from carestrata.operators.sizing import materialize_if_large
from carestrata.plans.catalog import catalog
from carestrata.plans.extract import extract
from carestrata.schema import FEATURES
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.note_inventory import InventoriedFolder
from carestrata.sources.warehouse import Warehouse
from carestrata.streaming.runner import drain


def catalog_arrivals(
    warehouse: Warehouse,
    objects: DataFrame,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    files: NoteFolder | None = None,
) -> None:
    """Catalog a stream of objects, deduplicating against the catalog so that late duplicates are handled.

    If the stream is the inventory of `files`, each object's current inventory entry is used, as in a batch job.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        catalog(
            warehouse, _refresh_from_inventory(batch_df, files), run_time, store_uri
        )

    drain(
        objects.select("object_name", "size_bytes"), warehouse, "catalog", process_batch
    )


def process_arrivals(
    warehouse: Warehouse,
    objects: DataFrame,
    model: Model,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
    files: NoteFolder | None = None,
) -> None:
    """Catalog a stream of objects and extract features from the newly inserted records only.

    Records are written with their batch's tag. When an interrupted batch is replayed, the catalog
    returns the same records and extraction resumes with their original run time.

    If `files` is given, the stream need not include bodies: executors read the new records' bodies from
    `files`. If it has an inventory, each object's current inventory entry is used.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        inserted = catalog(
            warehouse,
            _refresh_from_inventory(batch_df, files),
            run_time,
            store_uri,
            batch_tag,
        ).records
        if first_row := inserted.select("ingestion_timestamp").first():
            extracted_ids = get_existing_keys(
                warehouse.read_or_empty(FEATURES), inserted, ["health_data_id"]
            )
            notes = materialize_if_large(find_pending_notes(inserted, extracted_ids))
            bodies = batch_df if files is None else files
            extract(
                warehouse,
                notes,
                bodies,
                model,
                first_row.ingestion_timestamp,
                store_uri,
                extraction_method,
            )

    drain(objects, warehouse, "notes", process_batch)


def _refresh_from_inventory(batch_df: DataFrame, files: NoteFolder | None) -> DataFrame:
    return (
        files.still_listed(batch_df)
        if isinstance(files, InventoriedFolder)
        else batch_df
    )
