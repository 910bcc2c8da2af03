"""Transform the raw corpus into named note documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    min_by,
    octet_length,
    sha2,
)

from carestrata.functions import names
from carestrata.functions.ascii_json import to_ascii_json_string
from carestrata.functions.values import timestamp_literal
from carestrata.operators.ordering import with_integer_rank


def get_first_positions(corpus: DataFrame) -> DataFrame:
    """Return the first `pos` of each `idx`, treating nulls as one group. Note text is not read."""
    return corpus.groupBy("idx").agg(F.min("pos").alias("pos")).select("pos")


def deduplicate_and_number_notes(
    corpus: DataFrame, limit: int | None = None
) -> DataFrame:
    """Keep the first row per `idx` and assign a consecutive, zero-based `note_number` in source order.

    `limit` applies after deduplication; `None` or 0 keeps all rows. Only positions are deduplicated and
    sorted. The text is joined back last, on a join key that is unique on both sides.
    """
    numbered_positions = with_integer_rank(
        get_first_positions(corpus), "pos", "note_number"
    )
    if limit:
        numbered_positions = numbered_positions.filter(col("note_number") < limit)
    return corpus.join(numbered_positions, "pos").select(
        "note_number", "pos", "idx", "note"
    )


def summarize_duplicates(corpus: DataFrame) -> DataFrame:
    """Count the rows for each duplicated `idx`, and how many differ from the row kept by deduplication.

    Notes are compared by SHA-256 hash to avoid shuffling the full text.
    """
    note_versions = corpus.groupBy("idx", sha2("note", 256)).agg(
        count("*").alias("copies"), F.min("pos").alias("pos")
    )
    return (
        note_versions.groupBy("idx")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("pos").alias("kept_pos"),
            count("*").alias("distinct_notes"),
            (F.sum("copies") - min_by("copies", "pos")).alias("differing_rows"),
        )
        .filter("copies > 1")
    )


def assign_note_metadata(notes: DataFrame, seed: int) -> DataFrame:
    """Assign a deterministic customer ID, date and object name to each numbered note."""
    return notes.withColumns(
        {
            "customer_id": names.numbered_customer("note_number"),
            "note_date": names.seeded_random_date("idx", seed),
        }
    ).withColumn("object_name", names.note_object_name("customer_id", "note_date"))


def build_note_documents(notes: DataFrame, written_at: datetime) -> DataFrame:
    """Serialize notes to objects with the JSON body `{"customer_id": ..., "note_date": ..., "text": ...}`.

    Bodies are ASCII and use exactly this spacing, so they are byte-identical to `json.dumps` output.
    """
    # IDs and dates contain no characters that need escaping.
    metadata_columns = ("customer_id", col("note_date").cast("string"))
    json_prefix = format_string(
        '{"customer_id": "%s", "note_date": "%s", "text": ', *metadata_columns
    )
    return notes.withColumn(
        "body", concat(json_prefix, to_ascii_json_string(col("note")), lit("}"))
    ).select(
        "object_name",
        octet_length("body").cast("bigint").alias("size_bytes"),
        timestamp_literal(written_at).alias("updated_at"),
        "body",
    )
