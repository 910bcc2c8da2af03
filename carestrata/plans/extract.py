"""Feature extraction: send pending notes to a model and write the results to the feature store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from carestrata.functions.names import STORE_URI
from carestrata.functions.values import as_utc, timestamp_literal
from carestrata.operators import notes as note_ops
from carestrata.operators import replies as reply_ops
from carestrata.operators.inference import Model
from carestrata.operators.joins import lookup_join, matching, prefilter_by_keys
from carestrata.operators.replies import EXTRACTION_METHOD
from carestrata.operators.sizing import materialize_if_large, spread
from carestrata.plans.catalog import ObjectSource
from carestrata.plans.storage import create_missing_tables, insert_absent
from carestrata.schema import (
    ARCHIVED_RECORDS,
    BATCHES,
    FEATURES,
    NOTE_OUTCOMES,
    RECORDS,
    REJECTED_REPLIES,
    REPLIES,
    Table,
)
from carestrata.session import run_concurrently
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.scratch import (
    materialize,
    materialize_counting,
    write_with_counts,
)
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNUSABLE_REPLY_OUTCOMES = ("no_record", "bad_json", "rejected")


@dataclass(frozen=True)
class ExtractionResult:
    """The features appended by a run and its counts per outcome."""

    features: DataFrame
    counts: dict[str, int]


def process_pending(
    warehouse: Warehouse,
    objects: ObjectSource,
    model: Model,
    run_time: datetime | None = None,
    batch_size: int | None = None,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
) -> ExtractionResult:
    """Extract features for all notes that have none.

    If `batch_size` is set, only the notes returned by `select_pending_batch` are processed.
    """
    run_time = as_utc(run_time)
    notes = _get_backlog(warehouse, objects, run_time, batch_size, store_uri)
    return extract(
        warehouse, notes, objects, model, run_time, store_uri, extraction_method
    )


def request_pending_replies(
    warehouse: Warehouse,
    objects: ObjectSource,
    model: Model,
    run_time: datetime | None = None,
    batch_size: int | None = None,
    store_uri: str = STORE_URI,
) -> DataFrame:
    """Store and return the replies that `process_pending` would use, without writing features."""
    run_time = as_utc(run_time)
    notes = _get_backlog(warehouse, objects, run_time, batch_size, store_uri)
    return fetch_replies(warehouse, notes, objects, model, run_time, store_uri)[1]


def select_pending_batch(
    warehouse: Warehouse,
    objects: ObjectSource,
    batch_size: int,
    store_uri: str = STORE_URI,
) -> DataFrame:
    """Return the next `batch_size` pending notes, prioritizing readable notes, then fewest attempts.

    For a `NoteFolder`, no files are opened: a note is assumed readable unless its last attempt failed to read it.
    """
    notes = _pending(warehouse)
    outcomes = read_log_since_last_change(warehouse, NOTE_OUTCOMES, "run_time", notes)
    if isinstance(objects, NoteFolder):
        unreadable = note_ops.find_unreadable_notes(outcomes)
    else:
        unreadable = note_ops.load_texts(notes, objects, store_uri, keep=length).filter(
            "status <> 'ok'"
        )
    attempts = note_ops.count_attempts(
        read_log_since_last_change(warehouse, REPLIES, "replied_at", notes), outcomes
    )
    return note_ops.select_next_batch(notes, unreadable, attempts, batch_size)


def read_log_since_last_change(
    warehouse: Warehouse,
    table: Table,
    timestamp_col: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Read a log table, excluding entries that predate the last change to their note's text.

    `notes` is only a prefilter, so the result may still include entries for other notes.
    """
    entries = warehouse.read_or_empty(table)
    entries = (
        entries
        if notes is None
        else prefilter_by_keys(entries, notes, ["health_data_id"])
    )
    if not warehouse.has(ARCHIVED_RECORDS.name):
        return entries
    last_changes = (
        warehouse.read(ARCHIVED_RECORDS.name)
        .groupBy("health_data_id")
        .agg(F.max("archived_at").alias("changed"))
    )
    joined = lookup_join(entries, last_changes, ["health_data_id"], "left")
    return joined.filter(f"changed IS NULL OR {timestamp_col} >= changed").select(
        table.columns
    )


def extract(
    warehouse: Warehouse,
    notes: DataFrame,
    objects: ObjectSource,
    model: Model,
    run_time: datetime,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
) -> ExtractionResult:
    """Run `model` on the readable `notes`, log every outcome, and append the extracted features.

    All features are appended in a single write, so a note is never partially stored. Failed notes
    get no features and are retried by a later run.
    """
    statuses, calls = fetch_replies(
        warehouse, notes, objects, model, run_time, store_uri
    )
    evaluated = reply_ops.note_outcomes(statuses, spread(calls, ["health_data_id"]))
    outcomes, counts = log_outcomes(warehouse, evaluated, run_time)
    return ExtractionResult(
        append_features(warehouse, outcomes, run_time, extraction_method), counts
    )


def append_features(
    warehouse: Warehouse,
    outcomes: DataFrame,
    run_time: datetime,
    extraction_method: str,
) -> DataFrame:
    """Append the `features` of rows with an `ok` outcome in a single write, and return the inserted rows."""
    features = reply_ops.feature_rows(
        outcomes.filter("outcome = 'ok'"), "model_version"
    ).withColumns(
        {
            "extraction_method": lit(extraction_method),
            "created_timestamp": timestamp_literal(run_time),
        }
    )
    return insert_absent(warehouse, FEATURES, features)


def fetch_replies(
    warehouse: Warehouse,
    notes: DataFrame,
    objects: ObjectSource,
    model: Model,
    run_time: datetime,
    store_uri: str = STORE_URI,
) -> tuple[DataFrame, DataFrame]:
    """Return each note's `status` and at most one stored model call per `ok` note.

    Raw replies are written to `model_replies` before use. Paid calls are made in batches, so an
    interruption loses at most one batch. A paid call is skipped if this run already stored one for the
    note or the note's latest reply is usable. The model input is materialized to scratch space once.
    """
    texts = note_ops.load_texts(
        notes, read_note_objects(notes, objects, store_uri), store_uri, model.needs
    )
    texts = materialize(texts, rows_per_file=model.calls_per_wave)
    statuses = texts.drop("text")
    readable = texts.filter("status = 'ok'")
    if model.calls_per_wave is None:
        calls = model.ask(readable, run_time)
        if not warehouse.has(REPLIES.name):
            return statuses, warehouse.append(REPLIES.name, calls)
        calls = materialize(calls)
        insert_absent(warehouse, REPLIES, calls, reply_ops.CALL_KEY)
        return statuses, calls

    create_missing_tables(warehouse, [REPLIES])
    reused = _find_reusable_calls(warehouse, readable, run_time)
    last_write = warehouse.history(REPLIES.name)[-1]
    with_file_name = readable.withColumn("file", col("_metadata.file_name"))
    for batch in iter_call_batches(
        with_file_name.join(reused, "health_data_id", "left_anti"), model.calls_per_wave
    ):
        warehouse.append(REPLIES.name, model.ask(batch, run_time))
    return statuses, reused.unionByName(
        warehouse.read_appended(REPLIES, after=last_write.number)
    )


def iter_call_batches(notes: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield `notes` in batches of at most `batch_size` rows, assuming no single `file` exceeds that size.

    Each batch scans only its own files. The file list grows with the backlog, so it is fetched
    lazily, one partition at a time.
    """
    batch_files, row_count = [], 0
    for file, count in notes.groupBy("file").count().orderBy("file").toLocalIterator():
        if row_count + count > batch_size:
            yield notes.filter(col("file").isin(batch_files))
            batch_files, row_count = [], 0
        batch_files = [*batch_files, file]
        row_count = row_count + count
    if batch_files:
        yield notes.filter(col("file").isin(batch_files))


def read_note_objects(
    notes: DataFrame, objects: ObjectSource, store_uri: str = STORE_URI
) -> DataFrame:
    """Return a DataFrame that includes the objects for `notes`. For a `NoteFolder`, only their files are opened."""
    if not isinstance(objects, NoteFolder):
        return objects
    notes_in_store = notes.filter(col("file_path").startswith(store_uri))
    return objects.open(
        notes_in_store.selectExpr(
            f"substring(file_path, {len(store_uri) + 1}) AS object_name"
        )
    )


def log_outcomes(
    warehouse: Warehouse, outcomes: DataFrame, run_time: datetime
) -> tuple[DataFrame, dict[str, int]]:
    """Insert `outcomes` into `note_outcomes`, once per note and run, and return them with their counts."""
    outcomes, counts = materialize_counting(outcomes, "outcome", reply_ops.OUTCOMES)
    log_entries = outcomes.withColumn("run_time", timestamp_literal(run_time)).select(
        NOTE_OUTCOMES.columns
    )
    insert_absent(warehouse, NOTE_OUTCOMES, log_entries, ["health_data_id", "run_time"])
    log.info("Note outcomes: %s", counts)
    return outcomes, counts


def replay(
    warehouse: Warehouse, extraction_method: str = EXTRACTION_METHOD
) -> ExtractionResult:
    """Backfill missing features from stored replies without calling the model.

    This repairs partially written notes. Replies that are unparsable, too long or reference an unknown
    record are written to `rejected_replies`. The counts cover those replies and the inserted and
    skipped features. Replies for note text that has since been replaced are ignored.
    """
    known_records = warehouse.read(RECORDS.name).selectExpr(
        "health_data_id", "true AS known"
    )
    calls = reply_ops.deduplicate_calls(
        read_log_since_last_change(warehouse, REPLIES, "replied_at")
    )
    evaluated, counts = materialize_counting(
        reply_ops.evaluate_replies(
            lookup_join(calls, known_records, ["health_data_id"], "left")
        ).selectExpr(
            *reply_ops.CALL_KEY,
            "replied_at",
            "model_version",
            "features",
            "IF(known, outcome, 'no_record') AS outcome",
            "IF(known AND outcome = 'ok', NULL, reply) AS reply",
        ),
        "outcome",
        _UNUSABLE_REPLY_OUTCOMES,
    )
    unusable = evaluated.filter(col("outcome").isin(*_UNUSABLE_REPLY_OUTCOMES))
    rejected = unusable.withColumnRenamed("outcome", "reason").select(
        REJECTED_REPLIES.columns
    )
    features = reply_ops.get_earliest_features(evaluated).withColumn(
        "extraction_method", lit(extraction_method)
    )
    (inserted, feature_counts), _ = run_concurrently(
        warehouse.spark,
        [
            partial(_insert_replayed_features, warehouse, features),
            partial(
                insert_absent, warehouse, REJECTED_REPLIES, rejected, reply_ops.CALL_KEY
            ),
        ],
    )
    counts |= feature_counts
    log.info("Replayed replies: %s", counts)
    return ExtractionResult(inserted, counts)


def _insert_replayed_features(
    warehouse: Warehouse, features: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Append the `features` not yet stored, counting inserted and skipped rows in the same pass.

    `features` must already be deduplicated.
    """
    inserted = "features_inserted"
    skipped = "features_skipped"
    existing = warehouse.read(FEATURES.name).select(
        "feature_id", lit(skipped).alias("fate")
    )
    classified = features.join(existing, "feature_id", "left").fillna(
        {"fate": inserted}
    )

    def append_new(df: DataFrame) -> DataFrame:
        return warehouse.append(FEATURES.name, df.filter(col("fate") == inserted))

    return write_with_counts(append_new, classified, "fate", [inserted, skipped])


def _pending(warehouse: Warehouse) -> DataFrame:
    return materialize_if_large(
        note_ops.find_pending_notes(
            warehouse.read(RECORDS.name), warehouse.read_or_empty(FEATURES)
        )
    )


def _get_backlog(
    warehouse: Warehouse,
    objects: ObjectSource,
    run_time: datetime,
    batch_size: int | None,
    store_uri: str,
) -> DataFrame:
    """Return all pending notes, or one batch. The batch is stored by run time so a resumed run reuses it."""
    notes = (
        _pending(warehouse)
        if batch_size is None
        else select_pending_batch(warehouse, objects, batch_size, store_uri)
    )
    create_missing_tables(warehouse, [FEATURES])
    if batch_size is None:
        return notes
    batch = notes.withColumn("run_time", timestamp_literal(run_time))
    return warehouse.append(
        BATCHES.name, batch, tag=f"run.{run_time:%Y%m%dT%H%M%S.%f}.{batch_size}"
    )


def _find_reusable_calls(
    warehouse: Warehouse, notes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each note's latest stored call if it is usable, otherwise its call from this run, if any."""
    current_calls = read_log_since_last_change(warehouse, REPLIES, "replied_at")
    note_calls = matching(
        current_calls, notes.select("health_data_id"), ["health_data_id"]
    )
    usable_calls = (
        reply_ops.evaluate_replies(reply_ops.get_latest_calls(note_calls))
        .filter("outcome = 'ok'")
        .select(REPLIES.columns)
    )
    this_run_calls = note_calls.filter(col("replied_at") == timestamp_literal(run_time))
    return materialize(
        reply_ops.get_latest_calls(usable_calls.unionByName(this_run_calls))
    )
