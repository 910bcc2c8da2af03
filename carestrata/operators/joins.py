"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from carestrata.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    materialize_if_large,
)

# Any key outside this many most frequent keys holds under 0.1% of the rows and is not salted.
MAX_SALTED_KEYS = 1_000
_HOT_SHARE_OF_PARTITION = 0.25
# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 32

_SAMPLE_BYTES = 2**21
_LEAST_SAMPLE = 0.001
_LEAST_SIGHTINGS = 5

_BLOOM_WORDS = 2**22
# A key set larger than this would saturate the Bloom filter.
_BLOOM_KEY_BYTES = 2**30


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    carries_text: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` that has at most one row per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. A lookup known to be small is broadcast.
    Otherwise each hot key, including null, is salted across many shuffle partitions and only that
    key's lookup row is replicated. Every strategy returns the same result as a plain join. Salts are
    hashed from whole rows, so `rows` should contain only the required columns.

    With `carries_text`, the lookup is never broadcast, since text can be far larger in memory than on disk.
    """
    keys = list(keys)
    if not carries_text and is_broadcastable(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if is_broadcastable(rows):
        return rows.join(
            (
                lookup.hint("merge")
                if carries_text
                else prefilter_by_keys(lookup, rows, keys)
            ),
            keys,
            how,
        )
    hot_key_salts = _compute_hot_key_salts(rows, keys)
    lookup = lookup.hint("merge") if carries_text else lookup
    if not hot_key_salts:
        return rows.join(lookup, keys, how)
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot_key_salts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in hot_key_salts.items()
    )
    num_salts = expr(
        f"IF({_key_hash_sql(keys)} IN ({hot_hashes}), map({map_entries})[{_key_hash_sql(keys)}], 1)"
    )
    # Including the partition id spreads out exact duplicates, and a retried task still computes the same salts.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of `table` whose keys are not in `lookup`, ahead of an exact join of the two.

    This keeps a nightly batch from shuffling an entire stored table. The batch's keys, up to tens of
    millions, are broadcast as a Bloom filter of bounded size and probed during the table scan.
    Matching rows are always kept. If there are too many keys for the filter to help, all rows are kept.
    """
    if not _should_use_bloom_filter(table, lookup, keys):
        return table
    return (
        _with_bloom_filter_flag(table, lookup, keys)
        .filter("_maybe")
        .select(table.columns)
    )


def matching(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner `lookup_join` where most `rows` have no match, prefiltering to avoid shuffling them."""
    return lookup_join(
        rows if is_broadcastable(lookup) else prefilter_by_keys(rows, lookup, keys),
        lookup,
        keys,
    )


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys are not in `lookup`, shuffling only possible matches."""
    if is_broadcastable(lookup) or not _should_use_bloom_filter(rows, lookup, keys):
        return lookup_join(rows, lookup, keys, "left_anti").select(rows.columns)
    flagged = _with_bloom_filter_flag(rows, lookup, keys)
    unmatched, candidates = (
        flagged.filter(condition).select(rows.columns)
        for condition in ("NOT _maybe", "_maybe")
    )
    return unmatched.unionByName(lookup_join(candidates, lookup, keys, "left_anti"))


def with_possible_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag `name` that is false only for keys definitely not in `lookup`, without shuffling `rows`."""
    if not _should_use_bloom_filter(rows, lookup, keys):
        return rows.withColumn(name, lit(True))
    # Cast the keys first, since equal values only hash equally when they have the same type.
    lookup_keys = lookup.select(
        *(col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    return _with_bloom_filter_flag(rows, lookup_keys, keys).select(
        *rows.columns, col("_maybe").alias(name)
    )


def get_existing_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `keys` columns of `target`, prefiltered to possible matches in `source` if too large to broadcast."""
    existing_keys = target.select(*keys)
    return (
        existing_keys
        if is_broadcastable(existing_keys)
        else prefilter_by_keys(existing_keys, source, keys)
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its group's `summary` row, dropping groups that have none.

    If `group_cols` is empty, the summary must have at most one row and is attached as a scalar subquery.
    """
    summary = materialize_if_large(summary)
    if group_cols:
        return lookup_join(rows, summary, group_cols)
    with_summary = rows.withColumn("_summary", summary.select(struct("*")).scalar())
    return (
        with_summary.filter("_summary IS NOT NULL")
        .select("*", "_summary.*")
        .drop("_summary")
    )


def find_rows_to_insert(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `rows` by key and return those missing from `target`, as for an insert-if-absent."""
    keys = list(keys)
    return rows.dropDuplicates(keys).join(
        get_existing_keys(target, rows, keys), keys, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in keys)})"


def _should_use_bloom_filter(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> bool:
    return estimate_size_bytes(lookup.select(*keys)) <= min(
        _BLOOM_KEY_BYTES, estimate_size_bytes(table) / 2
    )


def _with_bloom_filter_flag(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a flag `_maybe` that is false only for rows whose keys are definitely not in `lookup`.

    Each key sets four bits of one 64-bit word, so at most `_BLOOM_WORDS` rows are broadcast.
    """
    word_index = f"{_key_hash_sql(keys)} & {_BLOOM_WORDS - 1} AS _word"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({_key_hash_sql(keys)}, {n}) & 63))"
        for n in (32, 40, 48, 56)
    )
    bloom_filter = lookup.groupBy(expr(word_index)).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    probed = table.selectExpr("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return probed.withColumn("_maybe", expr(f"({bit_mask}) & ~coalesce(_bits, 0) = 0"))


def _compute_hot_key_salts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a number of salts proportional to its row count.

    A key is hot if it alone would fill a significant share of a shuffle partition. Keys are counted
    on a sample, which affects only the balance of the join and never its result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = max(
        _LEAST_SAMPLE, _SAMPLE_BYTES / max(estimate_size_bytes(rows), _SAMPLE_BYTES)
    )
    sampled_keys = rows.selectExpr(f"{_key_hash_sql(keys)} AS key").sample(
        fraction, seed=0
    )
    keys_by_frequency = sampled_keys.rollup("key").count().orderBy(desc("count"), "key")
    counts = dict(keys_by_frequency.limit(MAX_SALTED_KEYS + 1).collect())
    hot_threshold = max(
        _LEAST_SIGHTINGS, _HOT_SHARE_OF_PARTITION * counts.pop(None, 0) / num_partitions
    )
    hot_key_counts = {
        key_hash: count for key_hash, count in counts.items() if count >= hot_threshold
    }
    total_salts = _SALTS_PER_PARTITION * num_partitions
    total_hot_rows = sum(hot_key_counts.values())
    return {
        key_hash: math.ceil(total_salts * count / total_hot_rows)
        for key_hash, count in hot_key_counts.items()
    }
