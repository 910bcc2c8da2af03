"""Build catalog records and their parent rows from a listing of note objects.

The customer ID and date are always parsed from the object name, so object bodies are never read.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from carestrata.functions import names
from carestrata.functions.names import NOTE_FOLDER, STORE_URI
from carestrata.operators.constraints import with_defaults
from carestrata.operators.joins import (
    find_rows_to_insert,
    get_existing_keys,
    lookup_join,
)
from carestrata.operators.records import CLINICAL_NOTE, clinical_notes
from carestrata.schema import CUSTOMERS, RECORDS, SOURCES
from carestrata.sources.tables import conform_to_schema, create_local_df

# Constant values for catalogued notes and the parent rows created for them.
NOTES_SOURCE_ID = "SRC_002"
NOTES_SOURCE_NAME = "Clinical Notes Source"
NOTES_FORMAT = "json"
PLACEHOLDER_NAME = {"first_name": "jane", "last_name": "doe"}

OUTCOMES = ("inserted", "skipped", "rejected", "ignored")


def deduplicate_listing(objects: DataFrame) -> DataFrame:
    """Return one row per object name, with its largest listed size."""
    return objects.groupBy("object_name").agg(F.max("size_bytes").alias("size_bytes"))


def note_objects(objects: DataFrame) -> DataFrame:
    """Filter to the `.json` objects in the notes folder."""
    return objects.filter(names.is_note_object(col("object_name")))


def with_name_metadata(listing: DataFrame, store_uri: str = STORE_URI) -> DataFrame:
    """Add metadata parsed from the object name. `named_date` is null if the name has no valid date."""
    file_name = names.base_name("object_name")
    file_path = names.object_uri("object_name", store_uri)
    stem = col("stem")
    return (
        listing.withColumn("stem", names.stem(file_name))
        .withColumn("date_text", names.extract_date_part(stem))
        .withColumns(
            {
                "health_data_id": names.stable_id(file_path),
                "customer_id": names.extract_customer_part(stem),
                "named_date": names.parse_date("date_text"),
                "file_name": file_name,
                "file_path": file_path,
                "file_size_kb": names.size_kb("size_bytes"),
            }
        )
    )


def with_collection_date(parsed_objects: DataFrame, run_date: date) -> DataFrame:
    """Add `collection_date` from the parsed date, defaulting to `run_date` and flagging defaulted rows."""
    return parsed_objects.withColumns(
        {
            "collection_date": coalesce("named_date", lit(run_date)),
            "date_defaulted": isnull("named_date"),
        }
    )


def summarize_name_formats(objects: DataFrame) -> DataFrame:
    """Aggregate note objects by file name format and date format."""
    name_style = when(names.is_standard_name(col("stem")), "standard").otherwise("old")
    date_style = (
        when(isnull("named_date"), "fallback")
        .when(col("date_text").contains("-"), "dashed")
        .otherwise("compact")
    )
    return (
        with_name_metadata(deduplicate_listing(note_objects(objects)))
        .groupBy(name_style.alias("name_style"), date_style.alias("date_style"))
        .agg(
            count("*").alias("objects"),
            count_distinct("customer_id").alias("customers"),
            count_if(isnull("file_size_kb")).alias("unsized"),
            F.sum("file_size_kb").alias("total_kb"),
        )
    )


def classify_objects(
    objects: DataFrame,
    records: DataFrame,
    store_uri: str = STORE_URI,
    prefix: str = NOTE_FOLDER,
) -> DataFrame:
    """Return each listed object with its size, customer ID, `outcome` and, if rejected, the `reason`."""
    listed_ids = objects.select(
        names.stable_id(names.object_uri("object_name", store_uri)).alias(RECORDS.key)
    )
    existing_ids = get_existing_keys(records, listed_ids, [RECORDS.key]).withColumn(
        "catalogued", lit(True)
    )
    rejection_reason = when(_exceeds_max_length("file_path"), "path_too_long").when(
        _exceeds_max_length("customer_id"), "customer_id_too_long"
    )
    outcome = (
        when(~names.is_note_object(col("object_name"), prefix), "ignored")
        .when(col("catalogued"), "skipped")
        .when(rejection_reason.isNotNull(), "rejected")
        .otherwise("inserted")
    )
    return (
        with_name_metadata(deduplicate_listing(objects), store_uri)
        .join(existing_ids, "health_data_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("reason", when(col("outcome") == "rejected", rejection_reason))
        .select("object_name", "size_bytes", "customer_id", "outcome", "reason")
    )


def summarize_outcomes(classified_objects: DataFrame) -> DataFrame:
    """Count objects and bytes per outcome, with zeros for outcomes that do not occur."""
    zero_counts = create_local_df(
        classified_objects.sparkSession,
        [(outcome, 0, 0) for outcome in OUTCOMES],
        "outcome STRING, objects BIGINT, size_bytes BIGINT",
    )
    return (
        classified_objects.selectExpr("outcome", "1L AS objects", "size_bytes")
        .unionByName(zero_counts)
        .groupBy("outcome")
        .agg(
            F.sum("objects").alias("objects"), F.sum("size_bytes").alias("total_bytes")
        )
    )


def new_records(
    classified_objects: DataFrame, run_time: datetime, store_uri: str = STORE_URI
) -> DataFrame:
    """Build complete catalog records for the objects classified as `inserted`."""
    to_insert = with_name_metadata(
        classified_objects.filter("outcome = 'inserted'"), store_uri
    )
    enriched = with_collection_date(to_insert, run_time.date()).withColumns(
        {
            "source_id": lit(NOTES_SOURCE_ID),
            "data_type": lit(CLINICAL_NOTE),
            "file_format": lit(NOTES_FORMAT),
        }
    )
    return with_defaults(conform_to_schema(enriched, RECORDS), RECORDS, run_time)


def build_placeholder_customers(notes: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a placeholder row for each valid-length `customer_id` in `notes` missing from `customers`."""
    referenced_ids = notes.filter(~_exceeds_max_length("customer_id")).select(
        "customer_id"
    )
    placeholder_columns = {
        column: lit(value) for column, value in PLACEHOLDER_NAME.items()
    }
    missing_ids = find_rows_to_insert(referenced_ids, customers, ["customer_id"])
    return conform_to_schema(missing_ids.withColumns(placeholder_columns), CUSTOMERS)


def build_missing_sources(
    sources: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Build rows for the notes source and any source referenced by `records`, if missing from `sources`."""
    required_ids = create_local_df(
        sources.sparkSession, [(NOTES_SOURCE_ID,)], "source_id STRING"
    )
    if records is not None:
        required_ids = required_ids.unionByName(records.select("source_id").dropna())
    missing_ids = find_rows_to_insert(required_ids, sources, ["source_id"])
    return conform_to_schema(
        missing_ids.withColumn("source_name", lit(NOTES_SOURCE_NAME)), SOURCES
    )


def compute_source_usage(records: DataFrame) -> DataFrame:
    """Compute the actual record count and total size in kilobytes per source."""
    return records.groupBy("source_id").agg(
        count("*").alias("records"), F.sum("file_size_kb").alias("total_kb")
    )


def reconcile(
    objects: DataFrame,
    records: DataFrame,
    store_uri: str = STORE_URI,
    tolerance_kb: float = 0.0001,
) -> DataFrame:
    """Find uncatalogued objects, notes whose object is missing, and size mismatches."""
    object_sizes = (
        note_objects(objects)
        .groupBy(names.object_uri("object_name", store_uri).alias("file_path"))
        .agg(F.max(names.size_kb("size_bytes")).alias("object_kb"))
    )
    notes = clinical_notes(records).selectExpr(
        "file_path", "health_data_id", "file_size_kb AS catalog_kb"
    )
    finding = when(isnull("listed"), "missing_object").when(
        expr("abs(catalog_kb - object_kb)") > tolerance_kb, "size_changed"
    )
    note_findings = (
        lookup_join(
            notes, object_sizes.withColumn("listed", lit(True)), ["file_path"], "left"
        )
        .select(
            "file_path",
            "health_data_id",
            finding.alias("finding"),
            "catalog_kb",
            "object_kb",
        )
        .filter("finding IS NOT NULL")
    )
    uncatalogued = object_sizes.join(
        notes.select("file_path").distinct(), "file_path", "left_anti"
    )
    return note_findings.unionByName(
        uncatalogued.withColumn("finding", lit("uncatalogued")),
        allowMissingColumns=True,
    )


def _exceeds_max_length(column: str) -> Column:
    return char_length(column) > RECORDS.field(column).max_length
