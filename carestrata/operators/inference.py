"""Run language model inference on notes in parallel, recording failed calls as error rows."""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, md5, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from carestrata.functions.values import timestamp_literal
from carestrata.operators.joins import lookup_join, prefilter_by_keys
from carestrata.operators.ordering import top_n_per_group
from carestrata.operators.rate_limit import TokenBucket
from carestrata.operators.replies import CALL_KEY, DEPARTMENTS, get_latest_calls
from carestrata.schema import REPLIES
from carestrata.sources.tables import conform_to_schema

PROMPT = f"""Read the clinical note below. Answer with one JSON object and nothing else.
Use exactly these keys, and null wherever the note does not say:
- "Age", "Gender", "Height" and "Weight": strings.
- "symptoms": an object that maps every symptom in the note to a severity from 0.0 to 1.0.
- "diagnosis": the likeliest diagnosis, as a string.
- "risk_score": a number from 0.0 to 1.0.
- "medical_department": one of {"; ".join(DEPARTMENTS)}."""

# Separates the prompt from the note text in every request.
NOTE_HEADING = "\n\nClinical Note:\n"

MAX_CALLS_PER_BATCH = 1_000_000

_CALL_SCHEMA = pa.schema(
    {
        "health_data_id": pa.string(),
        "request_md5": pa.string(),
        "request_chars": pa.int32(),
        "reply": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class GenerationSettings:
    """Generation parameters for the client to send to the model service."""

    response_format: str = "application/json"
    temperature: float = 0.2
    max_output_tokens: int = 1024


Client = Callable[[str, GenerationSettings], str]


class Model(Protocol):
    """Interface for running inference on a DataFrame of notes.

    `calls_per_wave` is the maximum number of calls to make before persisting their replies. It is
    `None` for a model whose replies cost nothing to recompute.
    """

    calls_per_wave: int | None

    def needs(self, text: Column) -> Column:
        """Reduce the note text to the input `ask` requires. Only that value is shuffled or stored."""

    def ask(self, notes: DataFrame, run_time: datetime) -> DataFrame:
        """Return at most one reply log row for each `(health_data_id, text)` row.

        Jobs that submit the same note repeatedly also pass each row's 1-based `call_number`.
        """


@dataclass(frozen=True)
class HostedModel:
    """A hosted model accessed through a caller-supplied client.

    `connect` runs once per task and returns the client, a function that takes a request and the
    settings and returns the reply text. At most `tasks` times `threads` calls are in flight; with
    multiple threads the client must be thread-safe. `calls_per_second` limits the rate across all
    tasks, including retries. After an idle period, up to `burst` additional calls are allowed.

    A call that raises is retried up to `retries` times with exponential backoff, then recorded as an
    error row. An error in `connect` fails the task, since it is not specific to any note.
    An interrupted run loses at most `calls_per_wave` calls.
    """

    connect: Callable[[], Client]
    version: str
    prompt: str = PROMPT
    settings: GenerationSettings = GenerationSettings()
    tasks: int | None = None
    threads: int = 1
    retries: int = 0
    pause_seconds: float = 1.0
    calls_per_wave: int = MAX_CALLS_PER_BATCH
    calls_per_second: float | None = None
    burst: int = 0

    def __post_init__(self):
        if (
            self.calls_per_second is not None
            and not 0 < self.calls_per_second < math.inf
        ):
            raise ValueError(
                "calls_per_second must be a positive number, or none for no limit"
            )

    def needs(self, text: Column) -> Column:
        return text

    def ask(self, notes: DataFrame, run_time: datetime) -> DataFrame:
        # Calls are slow and notes are small, so size-based partitioning would give too little parallelism.
        num_tasks = self.tasks or notes.sparkSession.sparkContext.defaultParallelism
        calls = (
            notes.select("health_data_id", "text")
            .repartition(num_tasks, "health_data_id")
            .mapInArrow(
                partial(self._ask_partition, num_tasks), from_arrow_schema(_CALL_SCHEMA)
            )
        )
        calls_with_metadata = calls.withColumns(
            {
                "reply_id": xxhash64("health_data_id", timestamp_literal(run_time)),
                "replied_at": timestamp_literal(run_time),
                "model_version": lit(self.version),
            }
        )
        return conform_to_schema(calls_with_metadata, REPLIES)

    def _ask_partition(
        self, num_tasks: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        client = rate_limiter = None
        if self.calls_per_second:
            rate_limiter = TokenBucket(
                self.calls_per_second,
                TaskContext.get().partitionId(),
                num_tasks,
                self.burst // num_tasks,
            )
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                if client is None:
                    client = self.connect()
                calls = pool.map(
                    partial(self._call, client, rate_limiter), batch.to_pylist()
                )
                yield pa.RecordBatch.from_pylist(list(calls), _CALL_SCHEMA)

    def _call(
        self, client: Client, rate_limiter: TokenBucket | None, note: dict
    ) -> dict:
        request = self.prompt + NOTE_HEADING + note["text"]
        call_metadata = {
            "health_data_id": note["health_data_id"],
            "request_md5": hashlib.md5(
                request.encode(), usedforsecurity=False
            ).hexdigest(),
            "request_chars": len(request),
        }
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            if rate_limiter:
                rate_limiter.take()
            try:
                reply = client(request, self.settings)
                if not isinstance(reply, str):
                    raise TypeError(
                        f"the client returned {type(reply).__name__}, not text"
                    )
                return call_metadata | {"reply": reply.encode(errors="replace")}
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}"
        return call_metadata | {"error": error_message.encode(errors="replace")}


@dataclass(frozen=True)
class RecordedModel:
    """Replays each note's latest recorded call, using a join instead of calling a service.

    Use it to load the output of a batch prediction service, or to rebuild a store from a reply log.
    """

    replies: DataFrame
    calls_per_wave = None

    def needs(self, text: Column) -> Column:
        return lit(None).cast("string")

    def ask(self, notes: DataFrame, run_time: datetime) -> DataFrame:
        """Return each note's latest recorded call unchanged, even if it failed. Notes without one are omitted."""
        note_ids = notes.select("health_data_id")
        latest_calls = get_latest_calls(
            prefilter_by_keys(self.replies, note_ids, ["health_data_id"])
        )
        return conform_to_schema(
            latest_calls.join(note_ids, "health_data_id", "left_semi"), REPLIES
        )


@dataclass(frozen=True)
class RecordedInTurn(RecordedModel):
    """Replays each note's recorded calls in order, reproducing the failures and retries in a reply log."""

    def ask(self, notes: DataFrame, run_time: datetime) -> DataFrame:
        """Return the recorded call at each note's `call_number`, or an error row with no `reply_id` if there is none."""
        requests = notes.select("health_data_id", "call_number")
        recorded_calls = prefilter_by_keys(
            self.replies.drop("call_number"), requests, ["health_data_id"]
        ).dropDuplicates(CALL_KEY)
        max_call_number = requests.agg(F.max("call_number")).first()[0] or 1
        numbered_calls = top_n_per_group(
            recorded_calls,
            ["health_data_id"],
            ["replied_at", "reply_id"],
            max_call_number,
            "call_number",
        )
        calls = requests.join(numbered_calls.hint("merge"), requests.columns, "left")
        fallback_columns = {
            "error": when(isnull("reply_id"), "no recorded call").otherwise(
                col("error")
            ),
            "replied_at": coalesce("replied_at", timestamp_literal(run_time)),
        }
        return conform_to_schema(calls.withColumns(fallback_columns), REPLIES)


@dataclass(frozen=True)
class TextHashReplayModel:
    """Like `RecordedModel`, but joins on the text hash `note_md5`, for calls recorded before the notes had ids."""

    replies: DataFrame
    calls_per_wave = None

    def needs(self, text: Column) -> Column:
        return md5(text)

    def ask(self, notes: DataFrame, run_time: datetime) -> DataFrame:
        """Return the latest call for each note's text. Identical texts share a call, so `reply_id` is rehashed per note."""
        note_hashes = notes.selectExpr("health_data_id", "text AS note_md5")
        latest_calls = get_latest_calls(
            prefilter_by_keys(self.replies, note_hashes, ["note_md5"]), "note_md5"
        )
        calls = lookup_join(note_hashes, latest_calls, ["note_md5"], carries_text=True)
        return conform_to_schema(
            calls.withColumn("reply_id", xxhash64("health_data_id", "reply_id")),
            REPLIES,
        )
