"""Exact duplicate detection using radix tries over texts range-partitioned by prefix.

1. A size-weighted sample gives boundaries that split the corpus into ranges of equal byte size.
   Each boundary is the shortest prefix that separates its two sides: a byte or two where prefixes vary,
   and longer where many texts share one. Beyond the maximum prefix length, a boundary extends into a hash
   of the text and then a salt, so that even a heavily duplicated text is split across partitions.
2. Each task inserts the full texts of its range into radix tries, one bounded chunk at a time, and
   traverses each trie to assign every row the minimum id at its terminal node.
3. Only texts at a chunk boundary can also appear in an adjacent chunk. Their minimum ids are merged.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    lpad,
    octet_length,
    rand,
    rpad,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from carestrata.llm.radix_trie import RadixTrie
from carestrata.llm.words import flatten_to_bytes
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

TRIE_BYTES = 32 * 2**20
PREFIX_BYTES = 128

# These limits bound the sample, which is the only data collected to the driver.
MAX_RANGES = 2**15
_MAX_SAMPLE = 2**18
_SAMPLES_PER_RANGE = 64
# Per-row overhead added to the text size, so that empty texts also count toward range and trie sizes.
_ROW_BYTES = 512


def flag_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return `docs` with `text` replaced by `first_id`, the minimum id with that text, and an `is_copy` flag.

    A row is a duplicate if a smaller `doc_id` has exactly the same text, regardless of length. Null text
    is treated as empty. Rows with the same id and text are therefore not duplicates of each other. Null
    ids sort last, and `first_id` is null if a text has only null ids. Empty input returns no rows. Other
    columns pass through the single shuffle of the texts. `trie_bytes` affects only performance.
    """
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "first_id", "is_copy")
    ]
    row = struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("row")
    rows_df = docs.select(
        col("doc_id").cast("long"), expr("binary(coalesce(text, '')) AS text"), row
    )
    boundaries = compute_range_boundaries(rows_df, trie_bytes)
    partitioned_df = (
        rows_df.withColumn(
            "range",
            arrow_udf(_make_range_partitioner(boundaries), "INT")(_salted_key()),
        )
        .repartitionById(len(boundaries) + 1, "range")
        .select("doc_id", "text", "row", _key().alias("key"))
        .sortWithinPartitions("key")
    )
    schema = rows_df.selectExpr(
        "row", "bigint(NULL) AS first_id", "binary(NULL) AS edge"
    ).schema
    local_ids_df = materialize(
        partitioned_df.mapInArrow(
            partial(_find_first_ids_in_partition, trie_bytes), schema
        )
    )

    edge_df = local_ids_df.filter("edge IS NOT NULL")
    edge_ids_df = materialize(
        edge_df.groupBy("edge").agg(F.min("first_id").alias("first_id"))
    )
    resolved_df = local_ids_df.filter("edge IS NULL").unionByName(
        lookup_join(edge_df.drop("first_id"), edge_ids_df, ["edge"])
    )
    return resolved_df.selectExpr(
        "row.*", "first_id", "NOT first_id <=> row.doc_id AS is_copy"
    )


def compute_range_boundaries(
    df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> list[bytes]:
    """Return ascending key prefixes that range-partition `(doc_id, text)` rows. They affect only load balance."""
    row_bytes = octet_length("text") + _ROW_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 1
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        max(math.ceil(total_bytes / trie_bytes), shuffle_partitions), MAX_RANGES
    )
    bytes_per_sample = math.ceil(
        total_bytes / min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLE)
    )
    sample_df = df.filter(rand(0) * bytes_per_sample < row_bytes).select(
        _salted_key().alias("key")
    )
    keys = sorted(sample_df.toArrow()["key"].to_pylist())
    split_indices = sorted(
        {len(keys) * i // num_ranges for i in range(num_ranges)} - {0}
    )
    pairs = (keys[index - 1 : index + 1] for index in split_indices)
    return [
        high[: len(os.path.commonprefix([low, high])) + 1]
        for low, high in pairs
        if low != high
    ]


def _key() -> Column:
    """Build a sort key from a fixed-width text prefix followed by the text's hash. Equal texts have equal keys."""
    return concat(rpad("text", PREFIX_BYTES, lit(b"\0")), _binary_hash("text"))


def _salted_key() -> Column:
    # The partition id spreads out repeated rows while keeping salts deterministic across task retries.
    return concat(_key(), _binary_hash("doc_id", spark_partition_id()))


def _binary_hash(*columns: Column | str) -> Column:
    return unhex(lpad(F.hex(xxhash64(*columns)), 16, "0"))


def _make_range_partitioner(
    boundaries: Sequence[bytes],
) -> Callable[[pa.Array], pa.Array]:
    key_dtype = f"S{PREFIX_BYTES + 16}"
    padded_boundaries = np.array(boundaries, key_dtype)

    def assign_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                padded_boundaries,
                flatten_to_bytes(keys)[0].view(key_dtype),
                side="right",
            ),
            pa.int32(),
        )

    return assign_ranges


def _find_first_ids_in_partition(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + len(batch) * _ROW_BYTES
        if buffered_bytes >= trie_bytes:
            yield from _find_first_ids_in_chunk(
                pa.Table.from_batches(buffer)
            ).to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _find_first_ids_in_chunk(pa.Table.from_batches(buffer)).to_batches()


def _find_first_ids_in_chunk(chunk: pa.Table) -> pa.Table:
    """Find the minimum id for each row's text. Rows with the chunk's first or last key also get an `edge` text digest."""
    keys = chunk["key"]
    trie = RadixTrie()
    digests = {}
    is_edge = pc.or_(pc.equal(keys, keys[0]), pc.equal(keys, keys[-1])).to_pylist()
    for row, (text, doc_id) in enumerate(
        zip(chunk["text"], chunk["doc_id"].to_pylist())
    ):
        terminal = trie.insert(text.as_py(), doc_id, row)
        if is_edge[row] and terminal.rows[0] == row:
            digests[row] = hashlib.sha256(text.as_buffer()).digest()

    first_ids = [None] * len(chunk)
    edge_digests = [None] * len(chunk)
    for terminal in trie.terminals():
        for row in terminal.rows:
            first_ids[row], edge_digests[row] = terminal.first_id, digests.get(
                terminal.rows[0]
            )
    result_columns = {
        "first_id": pa.array(first_ids, pa.int64()),
        "edge": pa.array(edge_digests, pa.binary()),
    }
    return pa.table({"row": chunk["row"]} | result_columns)
