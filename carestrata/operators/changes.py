"""Detect records whose note objects were modified or deleted after being catalogued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, md5, struct, to_json, when

from carestrata.functions import names
from carestrata.functions.names import STORE_URI
from carestrata.operators.joins import lookup_join
from carestrata.operators.matrix import CLUSTERED
from carestrata.operators.records import clinical_notes
from carestrata.schema import RECORDS

SIZE_TOLERANCE_KB = 0.0001


def find_outdated_notes(
    records: DataFrame, listing: DataFrame, store_uri: str = STORE_URI, prefix: str = ""
) -> DataFrame:
    """Return outdated notes with the `action` to apply and their object's `object_kb` and `updated_at`.

    Only notes under `prefix` are checked, and `listing` must include every object under that prefix.
    The action is `deleted` if the object is missing, and `reset` if it was modified after the note was
    catalogued or its size differs. A null timestamp or size does not count as a change.
    """
    objects = listing.groupBy(
        names.object_uri("object_name", store_uri).alias("file_path")
    ).agg(
        F.max(names.size_kb("size_bytes")).alias("object_kb"),
        F.max("updated_at").alias("updated_at"),
        lit(True).alias("listed"),
    )
    notes = clinical_notes(records).filter(
        col("file_path").startswith(store_uri + prefix)
    )
    catalog_entries = notes.select(
        "health_data_id", "file_path", "file_size_kb", "ingestion_timestamp"
    )
    is_modified = expr(
        f"updated_at > ingestion_timestamp OR abs(object_kb - file_size_kb) > {SIZE_TOLERANCE_KB}D"
    )
    return (
        lookup_join(catalog_entries, objects, ["file_path"], "left")
        .withColumn(
            "action", when(isnull("listed"), "deleted").when(is_modified, "reset")
        )
        .filter("action IS NOT NULL")
        .select("health_data_id", "action", "object_kb", "updated_at")
    )


def record_version() -> Column:
    """Return a version hash of the record's ID, size and ingestion timestamp. A reset always changes it."""
    return md5(
        to_json(
            struct(
                "health_data_id",
                "file_size_kb",
                col("ingestion_timestamp").cast("string"),
            )
        )
    )


def reset_outdated_records(outdated_records: DataFrame) -> DataFrame:
    """Update `reset` records from their `find_outdated_notes` columns and clear any segment label."""
    has_no_label = ~col("annotation_status").eqNullSafe(CLUSTERED)
    updates = {
        name: when(has_no_label, col(name))
        for name in ("annotation_status", "data_quality_score")
    }
    updates |= {
        "file_size_kb": col("object_kb"),
        "ingestion_timestamp": col("updated_at"),
    }
    return (
        outdated_records.filter("action = 'reset'")
        .withColumns(updates)
        .select(RECORDS.columns)
    )
