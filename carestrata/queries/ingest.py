"""Queries that land the corpus and catalog note objects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.functions.names import LEGACY_CUSTOMER_ID, object_uri
from carestrata.operators import catalog, corpus, notes
from carestrata.operators.records import clinical_notes
from carestrata.plans import catalog as catalog_job
from carestrata.plans.land import SEED, land
from carestrata.plans.refile import refile
from carestrata.plans.runs import land_and_catalog
from carestrata.plans.sync import sync
from carestrata.queries import AS_OF
from carestrata.schema import CORPUS, CUSTOMERS, FEATURES, OBJECTS, RECORDS, SOURCES
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.scratch import scratch_path
from carestrata.sources.tables import read_table, read_tables
from carestrata.sources.warehouse import Warehouse


def corpus_head(spark: SparkSession, folder: str, limit: int | None = 200) -> DataFrame:
    """Return the first `limit` distinct notes in source order, as a trial batch before a full load."""
    return corpus.deduplicate_and_number_notes(read_table(spark, folder, CORPUS), limit)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the corpus by note id, keeping the first row, and number the notes in source order."""
    return corpus.deduplicate_and_number_notes(read_table(spark, folder, CORPUS))


def corpus_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicate note ids, including whether deduplication drops rows with different text."""
    return corpus.summarize_duplicates(read_table(spark, folder, CORPUS))


def note_object_names(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Return the customer, date and object name assigned to each corpus note, for lineage tracking."""
    notes_with_metadata = corpus.assign_note_metadata(
        dedup_keep_first(spark, folder), seed
    )
    return notes_with_metadata.select(
        "pos", "idx", "customer_id", "note_date", "object_name"
    )


def land_notes(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Land the corpus as JSON documents with a customer and a date, and read them back."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    land(read_table(spark, folder, CORPUS), warehouse, seed)
    return _parse_note_documents(warehouse.read(OBJECTS.name))


def note_json_sink(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Export the note documents as one named JSON file per note, and read the files back."""
    notes_with_metadata = corpus.assign_note_metadata(
        dedup_keep_first(spark, folder), seed
    )
    note_folder = NoteFolder(spark, scratch_path(spark, "notes"))
    note_folder.write(corpus.build_note_documents(notes_with_metadata, AS_OF))
    return _parse_note_documents(note_folder.open(notes_with_metadata))


def note_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate note objects by name and date format to identify legacy names and unparseable dates."""
    return catalog.summarize_name_formats(read_table(spark, folder, OBJECTS))


def listing_metadata(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Derive each note's record id, customer, date and size from the object listing."""
    listing = catalog.deduplicate_listing(
        catalog.note_objects(read_table(spark, folder, OBJECTS))
    )
    return catalog.with_collection_date(
        catalog.with_name_metadata(listing), run_time.date()
    ).select(
        "object_name",
        "health_data_id",
        "customer_id",
        "collection_date",
        "date_defaulted",
        "file_name",
        "file_size_kb",
    )


def ensure_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert placeholders for customers that appear only in note object names, and return all customers."""
    warehouse = Warehouse.working_copy(spark, folder, CUSTOMERS)
    existing = warehouse.read(CUSTOMERS.name)
    parsed_objects = catalog.with_name_metadata(
        catalog.note_objects(read_table(spark, folder, OBJECTS))
    )
    added = warehouse.append(
        CUSTOMERS.name, catalog.build_placeholder_customers(parsed_objects, existing)
    )
    return _union_with_added_flag(existing, added).select(
        "customer_id", "first_name", "last_name", "status", "added"
    )


def ensure_data_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing data sources, and return all sources with their actual record count and total size."""
    warehouse = Warehouse.working_copy(spark, folder, SOURCES)
    existing = warehouse.read(SOURCES.name)
    records = read_table(spark, folder, RECORDS)
    return (
        _union_with_added_flag(existing, catalog_job.add_sources(warehouse, records))
        .join(catalog.compute_source_usage(records), "source_id", "left")
        .fillna({"records": 0})
        .select("source_id", "source_name", "added", "records", "total_kb")
    )


def catalog_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the catalog job and count the objects it would insert, skip, reject and ignore."""
    return catalog.summarize_outcomes(
        catalog.classify_objects(*read_tables(spark, folder, OBJECTS, RECORDS))
    )


def catalog_notes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the catalog job on the object listing, and return the records it inserted."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, CUSTOMERS, SOURCES)
    result = catalog_job.catalog(
        warehouse, read_table(spark, folder, OBJECTS), run_time
    )
    return result.records.select(
        "health_data_id",
        "customer_id",
        "source_id",
        "data_type",
        "file_name",
        "file_path",
        "file_format",
        "file_size_kb",
        "collection_date",
        "ingestion_timestamp",
        "processed_flag",
    )


def catalog_from_inventory(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Land the corpus as files and catalog them using only their inventory.

    Returns the inventory joined to the catalog records and file contents.
    """
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    note_folder = land_and_catalog(
        read_table(spark, folder, CORPUS), scratch_path(spark, "notes"), warehouse, seed
    )
    listing = note_folder.listing().withColumn("file_path", object_uri("object_name"))
    return (
        listing.join(warehouse.read(RECORDS.name), "file_path")
        .join(note_folder.open(listing).hint("merge"), "object_name")
        .select(
            "customer_id",
            "object_name",
            "collection_date",
            "size_bytes",
            "file_size_kb",
            "body",
        )
    )


def catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the object store with the catalog, reporting uncatalogued, missing and resized objects."""
    return catalog.reconcile(*read_tables(spark, folder, OBJECTS, RECORDS))


def name_body_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find notes whose customer or date in the catalog differs from the one in the document body."""
    records, objects = read_tables(spark, folder, RECORDS, OBJECTS)
    return notes.find_misfiled_notes(clinical_notes(records), objects)


def refile_notes(
    spark: SparkSession, folder: str, false_id: str = LEGACY_CUSTOMER_ID
) -> DataFrame:
    """Reassign notes from `false_id`, an id misparsed from legacy names, to the customer in each note's body."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, CUSTOMERS, FEATURES)
    return refile(warehouse, read_table(spark, folder, OBJECTS), false_id)


def sync_changed_notes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Delete notes whose object is missing and reset those whose object was overwritten, archiving both."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    return sync(warehouse, read_table(spark, folder, OBJECTS), run_time)


def _parse_note_documents(objects: DataFrame) -> DataFrame:
    return notes.parse_document_fields(
        objects, "customer_id", "note_date", "text"
    ).selectExpr(
        "customer_id", "CAST(note_date AS DATE) AS note_date", "object_name", "text"
    )


def _union_with_added_flag(existing: DataFrame, added: DataFrame) -> DataFrame:
    return existing.withColumn("added", lit(False)).unionByName(
        added.withColumn("added", lit(True))
    )
