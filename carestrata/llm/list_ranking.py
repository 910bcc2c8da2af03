"""Distributed prefix sums over linked lists too large for a single task (list ranking).

Each task resolves the pointers between its own items by pointer jumping (Wyllie, 1979). This contracts
each run of adjacent items into its last item, which holds the run's total. The contracted list is
ranked recursively, and its totals are then added to the runs that follow them.

The first level partitions items by the caller's approximate ordering, which usually leaves a very short
list. Later levels use random-mate partitioning, which co-locates a third of the adjacent pairs in any
list. The levels therefore shrink geometrically, and total work is linear in the number of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

BLOCK_ITEMS = 2**19


def running_totals(
    items: DataFrame,
    weights: Sequence[str],
    locality_cols: Sequence[str],
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each item's `id` with the inclusive prefix sum of each `weights` column from the head of its list.

    `items` has a unique `id`, the id of the `previous` item (null for a list head), and non-null BIGINT
    weights. The items must form zero or more acyclic lists. A weight of 1 gives ranks.

    Sorting by `locality_cols` should tend to place linked items close together. These columns and
    `block_items`, the maximum number of items a task processes at once, affect only performance.
    """
    columns = ["id", "previous", *weights]
    schema = items.select(
        *columns, expr("boolean(NULL) AS ends_run")
    ).schema.toNullable()
    partitioned_df = items.repartitionByRange(*locality_cols).sortWithinPartitions(
        *locality_cols
    )
    levels = []
    for level in count():
        metrics = Observation()
        runs_df = partitioned_df.select(columns).mapInArrow(
            partial(_contract_partition, weights, block_items), schema
        )
        runs_df = materialize(
            runs_df.observe(
                metrics,
                F.count("previous").alias("open"),
                count_if("ends_run").alias("runs"),
            )
        )
        if not metrics.get["open"]:
            break
        levels.append(runs_df)
        partitioned_df = _partition_by_random_mate(
            runs_df.filter("ends_run"),
            math.ceil(metrics.get["runs"] / block_items),
            level,
        )

    totals_df = runs_df.select("id", *weights)
    while levels:
        offsets_df = totals_df.select(
            col("id").alias("previous"), struct(*weights).alias("before")
        )
        total_cols = (
            (col(name) + zeroifnull(col("before")[name])).alias(name)
            for name in weights
        )
        totals_df = lookup_join(levels.pop(), offsets_df, ["previous"], "left").select(
            "id", *total_cols
        )
        totals_df = materialize(totals_df) if levels else totals_df
    return totals_df


def _partition_by_random_mate(
    items: DataFrame, num_partitions: int, level: int
) -> DataFrame:
    """Treat each item as an edge between `id` and `previous`, and partition it by the endpoint with the smaller hash."""
    if num_partitions == 1:
        return items.repartition(1)
    keyed_df = items.withColumn(
        "mate",
        least(*(xxhash64(lit(level), endpoint) for endpoint in ("id", "previous"))),
    )
    return keyed_df.repartition(num_partitions, "mate").sortWithinPartitions("mate")


def _contract_partition(
    weights: Sequence[str], block_items: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= block_items:
            yield from _contract_block(buffer[:block_items], weights).to_batches()
            buffer = buffer[block_items:]
    if buffer:
        yield from _contract_block(buffer, weights).to_batches()


def _contract_block(block: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Point each item's `previous` at its nearest predecessor outside `block`, summing the weights since that item."""
    pointers = (
        pc.index_in(block["previous"], block["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    ends_run = np.ones(len(block), bool)
    ends_run[pointers[pointers >= 0]] = False
    sums = np.column_stack([block[name].to_numpy() for name in weights])
    run_heads = np.arange(len(block))
    for _ in range(len(block).bit_length() + 1):
        active = np.flatnonzero(pointers >= 0)
        targets = pointers[active]
        sums[active] += sums[targets]
        run_heads[active], pointers[active] = run_heads[targets], pointers[targets]
    if len(active):
        raise ValueError("The items form a cycle, which has no head to count from.")
    links = {"id": block["id"], "previous": block["previous"].take(run_heads)}
    return pa.table(links | dict(zip(weights, sums.T)) | {"ends_run": ends_run})
