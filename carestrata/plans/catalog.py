"""Catalog job: create health records from a listing of note objects."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from carestrata.functions.names import STORE_URI
from carestrata.functions.values import as_utc
from carestrata.operators import catalog as catalog_ops
from carestrata.plans.storage import create_missing_tables, insert_absent
from carestrata.schema import CUSTOMERS, RECORDS, REJECTED_OBJECTS, SOURCES
from carestrata.session import run_concurrently
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.scratch import materialize_counting
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Notes come either from a table like `note_objects` or from a folder with one file per note.
ObjectSource = DataFrame | NoteFolder


@dataclass(frozen=True)
class Catalogued:
    """The result of a catalog run: the inserted records and the object count per outcome."""

    records: DataFrame
    counts: dict[str, int]


def catalog(
    warehouse: Warehouse,
    objects: ObjectSource,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    batch_id: str | None = None,
) -> Catalogued:
    """Insert a record for every note object that has none. Existing rows are never updated.

    Customers and the source are inserted before the records that reference them, and objects with invalid
    names go to `rejected_objects`. Each step inserts only missing rows, so the job is idempotent and safe
    to interrupt. Rerunning with the same `batch_id` returns the records that batch originally inserted.
    """
    create_missing_tables(warehouse, (CUSTOMERS, SOURCES, RECORDS))
    classified_objects, counts = materialize_counting(
        preview_catalog(warehouse, objects, store_uri), "outcome", catalog_ops.OUTCOMES
    )
    notes = classified_objects.filter("outcome <> 'ignored'")
    customers = catalog_ops.build_placeholder_customers(
        notes, warehouse.read(CUSTOMERS.name)
    )
    prerequisite_writes = [partial(add_sources, warehouse)]
    if counts["inserted"] or not customers.isEmpty():
        prerequisite_writes.append(partial(warehouse.append, CUSTOMERS.name, customers))
    if counts["rejected"]:
        rejected_objects = classified_objects.filter("outcome = 'rejected'")
        prerequisite_writes.append(
            partial(insert_absent, warehouse, REJECTED_OBJECTS, rejected_objects)
        )
    run_concurrently(warehouse.spark, prerequisite_writes)

    records = catalog_ops.new_records(classified_objects, as_utc(run_time), store_uri)
    inserted_records = (
        warehouse.append(RECORDS.name, records, batch_id)
        if counts["inserted"] or batch_id
        else records
    )
    log.info("Catalogued objects: %s", counts)
    return Catalogued(inserted_records, counts)


def preview_catalog(
    warehouse: Warehouse, objects: ObjectSource, store_uri: str = STORE_URI
) -> DataFrame:
    """Return each object's outcome in a dry run of `catalog`. A folder is listed under its prefix only."""
    records = warehouse.read_or_empty(RECORDS)
    if isinstance(objects, NoteFolder):
        return catalog_ops.classify_objects(
            objects.listing(), records, store_uri, objects.prefix
        )
    return catalog_ops.classify_objects(objects, records, store_uri)


def add_sources(warehouse: Warehouse, records: DataFrame | None = None) -> DataFrame:
    """Insert the notes source and the sources referenced by `records` if missing, and return the inserted rows."""
    missing_sources = catalog_ops.build_missing_sources(
        warehouse.read(SOURCES.name), records
    )
    return (
        missing_sources.limit(0)
        if missing_sources.isEmpty()
        else warehouse.append(SOURCES.name, missing_sources)
    )
