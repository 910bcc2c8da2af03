"""Query the extraction backlog and load catalogued notes from the object store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, expr, isnull, max_by, when

from carestrata.functions import strict_json
from carestrata.functions.names import STORE_URI, object_uri
from carestrata.functions.values import has_text
from carestrata.operators.joins import lookup_join, prefilter_by_keys
from carestrata.operators.ordering import with_rank
from carestrata.operators.records import (
    clinical_notes,
    with_feature_count,
    find_records_without_features,
)
from carestrata.operators.sizing import materialize_if_large, spread
from carestrata.schema import ID_LENGTH


def find_pending_notes(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return the id and path of each clinical note that has no feature rows yet."""
    return find_records_without_features(
        clinical_notes(records).select("health_data_id", "file_path"), features
    )


def find_unflagged_notes(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return the clinical notes whose `processed_flag` is not exactly `TRUE`, and whether they have features."""
    notes = clinical_notes(records).filter("processed_flag IS DISTINCT FROM 'TRUE'")
    return with_feature_count(notes, features).selectExpr(
        "health_data_id",
        "file_path",
        "processed_flag",
        "feature_count > 0 AS has_features",
    )


def select_next_batch(
    notes: DataFrame, deprioritized: DataFrame, attempts: DataFrame, batch_size: int
) -> DataFrame:
    """Select the first `batch_size` notes, ordering `deprioritized` notes last, then by fewest `attempts`, then by id.

    This stops notes that always fail from filling every batch. Ranking is distributed, so `batch_size` can be very large.
    """
    queue = (
        notes.join(
            deprioritized.selectExpr("health_data_id", "true AS unready"),
            "health_data_id",
            "left",
        )
        .join(attempts, "health_data_id", "left")
        .fillna({"unready": False, "attempts": 0})
    )
    ranked = with_rank(
        materialize_if_large(queue),
        [],
        ["unready", "attempts", "health_data_id"],
        "place",
    )
    return ranked.filter(col("place") < batch_size).selectExpr(
        "CAST(place + 1 AS INT) AS batch_position", *notes.columns, "attempts"
    )


def count_attempts(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each note's distinct `calls` or logged `outcomes`, whichever is greater, as an attempt may log no call."""
    distinct_calls = (
        calls.select("health_data_id", "reply_id")
        .distinct()
        .selectExpr("health_data_id", "true AS is_call")
    )
    events = distinct_calls.unionByName(
        outcomes.selectExpr("health_data_id", "false AS is_call")
    )
    return events.groupBy("health_data_id").agg(
        expr("greatest(count_if(is_call), count_if(NOT is_call)) AS attempts")
    )


def find_unreadable_notes(outcomes: DataFrame) -> DataFrame:
    """Return the notes not sent to the model on their latest attempt, due to a read error or blank text."""
    latest_outcomes = outcomes.groupBy("health_data_id").agg(
        max_by("outcome", "run_time").alias("outcome")
    )
    return latest_outcomes.filter("outcome IN ('read_error', 'blank')")


def parse_document_fields(objects: DataFrame, *keys: str) -> DataFrame:
    """Return `object_name` and the string values of `keys` for each body that is a single JSON object."""
    documents = spread(objects, ["object_name"]).select(
        "object_name", strict_json.parse_object_fields("body", keys).alias("document")
    )
    values = [strict_json.as_string(col(f"document.{key}")).alias(key) for key in keys]
    return documents.filter("document IS NOT NULL").select("object_name", *values)


def load_texts(
    notes: DataFrame,
    objects: DataFrame,
    store_uri: str = STORE_URI,
    keep: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each note's `status` (`missing`, `unreadable`, `blank` or `ok`) and, if ok, its `text`.

    `keep` is applied during the scan to reduce each text to what the caller needs.
    """
    json_value = col("document.text")
    text = strict_json.as_string(json_value)
    status = (
        when(isnull("document") | ~strict_json.is_string(json_value), "unreadable")
        .when(has_text(text), "ok")
        .otherwise("blank")
    )
    bodies = objects.select(
        object_uri("object_name", store_uri).alias("file_path"), "body"
    )
    texts = (
        spread(prefilter_by_keys(bodies, notes, ["file_path"]), ["file_path"])
        .select(
            "file_path",
            strict_json.parse_object_fields("body", ["text"]).alias("document"),
        )
        .withColumn("status", status)
        .select(
            "file_path", "status", when(col("status") == "ok", keep(text)).alias("text")
        )
        .dropDuplicates(["file_path"])
    )
    paths = notes.select("health_data_id", "file_path")
    joined = lookup_join(paths, texts, ["file_path"], "left", carries_text=True)
    return joined.selectExpr(
        "health_data_id", "coalesce(status, 'missing') AS status", "text"
    )


def extract_customer_ids(
    notes: DataFrame, objects: DataFrame, store_uri: str = STORE_URI
) -> DataFrame:
    """Return `health_data_id` and the body's `customer_id` for each note whose body has one of valid length."""
    objects_with_paths = objects.withColumn(
        "file_path", object_uri("object_name", store_uri)
    )
    customer_ids = (
        parse_document_fields(
            prefilter_by_keys(objects_with_paths, notes, ["file_path"]), "customer_id"
        )
        .filter(char_length("customer_id").between(1, ID_LENGTH))
        .select(object_uri("object_name", store_uri).alias("file_path"), "customer_id")
        .dropDuplicates(["file_path"])
    )
    return lookup_join(
        notes.select("health_data_id", "file_path"), customer_ids, ["file_path"]
    ).drop("file_path")


def find_misfiled_notes(
    notes: DataFrame, objects: DataFrame, store_uri: str = STORE_URI
) -> DataFrame:
    """Return the notes whose customer or date in the catalog differs from the one in their body."""
    body_fields = (
        parse_document_fields(objects, "customer_id", "note_date")
        .select(
            object_uri("object_name", store_uri).alias("file_path"),
            col("customer_id").alias("body_customer_id"),
            col("note_date").alias("body_note_date"),
        )
        .dropDuplicates(["file_path"])
    )
    catalog_fields = notes.select(
        "health_data_id", "file_path", "customer_id", "collection_date"
    )
    return (
        lookup_join(catalog_fields, body_fields, ["file_path"])
        .selectExpr(
            "health_data_id",
            "customer_id",
            "body_customer_id",
            "collection_date",
            "body_note_date",
            "customer_id IS DISTINCT FROM body_customer_id AS customer_differs",
            "CAST(collection_date AS STRING) IS DISTINCT FROM body_note_date AS date_differs",
        )
        .filter("customer_differs OR date_differs")
    )
