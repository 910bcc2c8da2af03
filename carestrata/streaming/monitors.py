"""Incrementally maintained tables over streams of features and model replies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from carestrata.operators.joins import find_rows_to_insert
from carestrata.operators.replies import CALL_KEY, classify_calls, count_daily_results
from carestrata.plans.summaries import MAX_DELTAS, compact, merge_into_summary
from carestrata.schema import COUNTED_CALLS
from carestrata.sources.warehouse import Warehouse
from carestrata.streaming.runner import drain

REPLY_COUNTS = "daily_reply_counts"


def summarize_arrivals(warehouse: Warehouse, features: DataFrame) -> None:
    """Merge each batch of features into the running summary exactly once, then compact deltas if needed."""
    projected_df = features.select(
        "health_data_id", "feature_type", "feature_value", "created_timestamp"
    )
    drain(projected_df, warehouse, "summary", partial(merge_into_summary, warehouse))
    compact(warehouse, MAX_DELTAS)


def count_replies(warehouse: Warehouse, replies: DataFrame) -> None:
    """Incrementally update `daily_reply_counts` from a stream of model replies.

    Duplicate calls can arrive arbitrarily late, so no watermark could safely evict streaming state.
    Processed calls are tracked in the `counted_calls` table instead. This needs no executor memory
    and allows a heavily duplicated call to be deduplicated before any shuffle.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_replies = find_rows_to_insert(
            batch_df, warehouse.read_or_empty(COUNTED_CALLS), CALL_KEY
        )
        new_calls = warehouse.append(
            COUNTED_CALLS.name, classify_calls(new_replies), tag=batch_tag
        )
        previous_counts = (
            warehouse.read(REPLY_COUNTS) if warehouse.has(REPLY_COUNTS) else None
        )
        warehouse.replace(
            REPLY_COUNTS, count_daily_results(new_calls, previous_counts), tag=batch_tag
        )

    drain(replies, warehouse, "reply_counts", process_batch)
