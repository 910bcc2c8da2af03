"""Size estimation used to guard every broadcast and every plan that processes a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carestrata.sources.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` from plan statistics and input file sizes, without running a Spark job.

    The optimizer estimates a join's size as the product of its sides, so for plans that only filter,
    aggregate and join on unique keys, the total input size is the tighter bound.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_bytes)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small DataFrame by `keys` across all cores before expensive per-row work.

    Spark sizes partitions by bytes, so a small input would run in one task. Large inputs are returned unchanged.
    """
    if not keys or not is_broadcastable(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def materialize_if_large(summary: DataFrame) -> DataFrame:
    """Materialize `summary` to get reliable size statistics, unless it is already broadcastable.

    An aggregate of a large table is often tiny, but its size is unknown until it is computed. Materializing
    also means that a plan which references it several times scans the large table only once.
    """
    return summary if is_broadcastable(summary) else materialize(summary)
