"""Distributed window calculations for groups too large for one task, including global windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from carestrata.operators.sizing import is_broadcastable, materialize_if_large
from carestrata.sources.scratch import materialize

_TOP_N_BUCKETS = 512
_BLOCK_BITS = 12


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the aggregate of `value` over the group's preceding rows (null for its first row).

    `agg_func` must be able to merge its own partial results, like `F.sum` and `F.max`, and `order_cols`
    must be unique within a group. Rows are range-partitioned into even slices regardless of group
    boundaries. Each slice is then windowed independently, seeded with one carry-over row that
    aggregates all earlier slices of the group.
    """
    df = df.withColumn(output_col, value)
    if is_broadcastable(df):
        return df.withColumn(
            output_col,
            agg_func(output_col).over(_preceding_rows_window(group_cols, order_cols)),
        )
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    carry_over = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(
            output_col,
            agg_func(output_col).over(_preceding_rows_window(group_cols, ["_slice"])),
        )
        .filter(col(output_col).isNotNull())
    )
    slice_window = _preceding_rows_window(
        [*group_cols, "_slice"], ["_own", *order_cols]
    )
    return (
        sliced.withColumn("_own", lit(True))
        .unionByName(
            carry_over.withColumn("_own", lit(False)), allowMissingColumns=True
        )
        .withColumn(output_col, agg_func(output_col).over(slice_window))
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's consecutive 0-based rank within its group, or the total `weight` of the preceding rows if given."""
    ranked = with_preceding_aggregate(
        df, group_cols, order_cols, F.sum, expr(weight or "1L"), output_col
    )
    return ranked.withColumn(output_col, coalesce(output_col, lit(0)))


def with_integer_rank(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Like `with_rank` over all rows by a unique integer `order_col`, but without a global sort.

    A block of consecutive integers holds a bounded number of rows. Each block is numbered
    independently, and only the block sizes are sorted to compute the offsets.
    """
    blocks = df.withColumn("_block", shiftright(order_col, _BLOCK_BITS))
    block_sizes = materialize_if_large(
        blocks.groupBy("_block").agg(count("*").alias("_size"))
    )
    block_offsets = with_rank(
        block_sizes, [], ["_block"], "_start", weight="_size"
    ).drop("_size")
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(order_col))
    ranked = blocks.join(block_offsets, "_block").withColumn(
        output_col, col("_start") + row_number - 1
    )
    return ranked.drop("_block", "_start")


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the `order_cols` and `value_cols` of the previous row in the group, like `lag`."""
    return with_preceding_aggregate(
        df, group_cols, order_cols, F.max, struct(*order_cols, *value_cols), output_col
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `output_col`.

    Large inputs are first reduced to the top rows of a fixed number of buckets per group, so the input
    to the task that ranks a group is bounded by `limit` rather than by the group size. Buckets
    follow the input partitions, which lets Spark apply the limit before any shuffle.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn(output_col, row_number).filter(
            col(output_col) <= limit
        )

    if not is_broadcastable(df):
        bucket_id = spark_partition_id() % _TOP_N_BUCKETS
        df = take_top_n(df.withColumn("_list", bucket_id), [*group_cols, "_list"]).drop(
            "_list"
        )
    return take_top_n(df, group_cols)


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
