"""Drain the extraction backlog, with retries, within the model's rate limit.

The job runs in rounds. Round `n` makes the nth call for every readable note that has no valid reply yet,
so no note is retried until all have been attempted. Each batch writes its raw replies, then its features
and then its outcomes. After an interruption, the next run, whatever its run time, first processes the replies
that have no outcome yet and then resumes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from carestrata.functions.names import STORE_URI
from carestrata.functions.values import as_utc, timestamp_literal
from carestrata.operators import notes as note_ops
from carestrata.operators import replies as reply_ops
from carestrata.operators.inference import HostedModel, Model
from carestrata.operators.joins import prefilter_by_keys
from carestrata.operators.replies import EXTRACTION_METHOD
from carestrata.operators.sizing import spread
from carestrata.plans import extract
from carestrata.plans.catalog import ObjectSource
from carestrata.plans.storage import create_missing_tables
from carestrata.schema import (
    CALL_OUTCOMES,
    FEATURES,
    ABANDONED_NOTES,
    NOTE_OUTCOMES,
    RECORDS,
    REPLIES,
)
from carestrata.sources.scratch import materialize, temporary_tables
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_CALLS = 3

_NOTE_KEY = ["health_data_id"]


def drain(
    warehouse: Warehouse,
    objects: ObjectSource,
    model: Model,
    max_calls: int = MAX_CALLS,
    calls_per_second: float | None = None,
    batch_size: int | None = None,
    run_time: datetime | None = None,
    store_uri: str = STORE_URI,
    extraction_method: str = EXTRACTION_METHOD,
) -> DataFrame:
    """Call the model for each readable pending note until a reply is valid, up to `max_calls` times across runs.

    A batch's features are appended in a single write, so a note is never partially written. Notes that are
    unreadable or have exhausted their calls stay pending and are listed in `given_up_notes`; raising `max_calls`
    allows further retries. Neither `calls_per_second` nor `batch_size` affects the `report`.
    """
    if max_calls < 1 or (batch_size is not None and batch_size < 1):
        raise ValueError("max_calls and batch_size must be at least 1")
    if isinstance(model, HostedModel):
        # Disable in-task retries, as those calls would be neither logged nor counted.
        rate_limit = (
            model.calls_per_second if calls_per_second is None else calls_per_second
        )
        model = replace(model, retries=0, calls_per_second=rate_limit)
    run_time = as_utc(run_time)
    max_batch_size = min(filter(None, (batch_size, model.calls_per_wave)), default=None)

    records = warehouse.read(RECORDS.name)
    create_missing_tables(warehouse, [FEATURES, REPLIES])
    pending_notes = materialize(
        note_ops.find_pending_notes(records, warehouse.read(FEATURES.name))
    )
    note_objects = extract.read_note_objects(pending_notes, objects, store_uri)
    texts = materialize(
        note_ops.load_texts(pending_notes, note_objects, store_uri, model.needs)
    )
    _process_calls(
        warehouse, _find_unprocessed_calls(warehouse), run_time, extraction_method
    )

    for call_number in range(1, max_calls + 1):
        # Offset each round by a microsecond so that a note's calls have distinct, ordered timestamps in the log.
        replied_at = run_time + timedelta(microseconds=call_number)
        call_metadata = {
            "call_number": lit(call_number),
            "replied_at": timestamp_literal(replied_at),
        }
        with temporary_tables(warehouse.spark):
            notes_to_skip = _get_latest_calls(warehouse, pending_notes).filter(
                f"outcome = 'ok' OR calls >= {call_number}"
            )
            for batch in _iter_batches(
                warehouse,
                texts.filter("status = 'ok'").join(
                    notes_to_skip, _NOTE_KEY, "left_anti"
                ),
                max_batch_size,
            ):
                calls = model.ask(
                    batch.withColumns(call_metadata), replied_at
                ).withColumns(call_metadata)
                _process_calls(
                    warehouse,
                    warehouse.append(REPLIES.name, calls),
                    run_time,
                    extraction_method,
                )
        log.info("Finished round %d of %d", call_number, max_calls)

    final_outcomes = texts.join(
        _get_latest_calls(warehouse, pending_notes), _NOTE_KEY, "left"
    ).fillna({"calls": 0})
    final_outcomes = final_outcomes.withColumn(
        "outcome", reply_ops.note_outcome()
    ).select(ABANDONED_NOTES.columns)
    final_outcomes, _ = extract.log_outcomes(warehouse, final_outcomes, run_time)
    warehouse.replace(ABANDONED_NOTES.name, final_outcomes.filter("outcome <> 'ok'"))
    return report(warehouse)


def report(warehouse: Warehouse) -> DataFrame:
    """Return `calls`, the latest outcome and `features_added` for every note that `drain` extracted or abandoned."""
    extracted_notes = (
        _get_latest_calls(warehouse)
        .filter("outcome = 'ok'")
        .join(warehouse.read(ABANDONED_NOTES.name), _NOTE_KEY, "left_anti")
    )
    features = prefilter_by_keys(
        warehouse.read(FEATURES.name).select(_NOTE_KEY), extracted_notes, _NOTE_KEY
    )
    notes_with_counts = extracted_notes.join(
        features.groupBy(_NOTE_KEY).agg(count("*").alias("features_added")),
        _NOTE_KEY,
        "left",
    )
    return notes_with_counts.unionByName(
        warehouse.read(ABANDONED_NOTES.name), allowMissingColumns=True
    ).fillna({"features_added": 0})


def _process_calls(
    warehouse: Warehouse, calls: DataFrame, run_time: datetime, extraction_method: str
) -> None:
    if calls.isEmpty():
        return
    with temporary_tables(warehouse.spark):
        evaluated_replies = reply_ops.evaluate_replies(
            spread(calls, _NOTE_KEY)
        ).withColumnRenamed("call_number", "calls")
        outcomes = materialize(
            evaluated_replies.select(
                *CALL_OUTCOMES.columns, "model_version", "features"
            )
        )
        extract.append_features(warehouse, outcomes, run_time, extraction_method)
        warehouse.append(CALL_OUTCOMES.name, outcomes)


def _find_unprocessed_calls(warehouse: Warehouse) -> DataFrame:
    processed_calls = warehouse.read_or_empty(CALL_OUTCOMES).selectExpr(
        *_NOTE_KEY, "replied_at", "calls AS call_number"
    )
    calls = extract.read_log_since_last_change(warehouse, REPLIES, "replied_at").filter(
        "call_number IS NOT NULL"
    )
    return calls.join(processed_calls, processed_calls.columns, "left_anti")


def _get_latest_calls(
    warehouse: Warehouse, notes: DataFrame | None = None
) -> DataFrame:
    outcomes = extract.read_log_since_last_change(
        warehouse, CALL_OUTCOMES, "replied_at", notes
    )
    latest_call = F.max(struct("calls", "outcome", "reply_id")).alias("last")
    return outcomes.groupBy(_NOTE_KEY).agg(latest_call).select(*_NOTE_KEY, "last.*")


def _iter_batches(
    warehouse: Warehouse, notes: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Split `notes` into batches of at most `batch_size`, starting with the fewest attempts across all jobs."""
    if batch_size is None:
        return iter([materialize(notes)])
    calls = extract.read_log_since_last_change(warehouse, REPLIES, "replied_at", notes)
    attempts = note_ops.count_attempts(
        calls,
        extract.read_log_since_last_change(warehouse, NOTE_OUTCOMES, "run_time", notes),
    )
    queue = materialize(
        notes.join(attempts, _NOTE_KEY, "left").orderBy("attempts", *_NOTE_KEY),
        rows_per_file=batch_size,
    )
    return extract.iter_call_batches(
        queue.withColumn("file", col("_metadata.file_name")), batch_size
    )
