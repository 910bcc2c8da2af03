"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance `d` match on all but at most `d` of any set of disjoint bit
blocks (Manku, Jain and Das Sarma, WWW 2007). Distinct fingerprints are therefore bucketed by each
combination of blocks that could match, and are only compared within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
)

from carestrata.llm import components
from carestrata.llm.words import (
    WORD_BATCH_SIZE,
    TokenizedTexts,
    make_batched_text_udf,
    concat_ranges,
)
from carestrata.operators.joins import lookup_join, matching, anti_join, union_all
from carestrata.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42

# Up to this size, pairwise comparison within a bucket is cheaper than shuffling more copies to get smaller buckets.
_EXPECTED_BUCKET_SIZE = 256


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed BIGINT.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting duplicates.
    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words
    is a single shingle, and a null or blank text has fingerprint 0.
    """
    return make_batched_text_udf(
        partial(_compute_fingerprints, shingle_words), "BIGINT"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 2_048,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, group_size)` for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and `group_size` is the component's row count. Null and blank texts
    are linked like any other, and duplicate rows count as separate members of one group. Rows with a null id
    are linked too but never supply the `component_id`, so it is null for a group of only such rows. Texts are
    never truncated. Other columns are ignored, and empty input produces no rows.

    `bucket_limit` caps the number of fingerprints compared pairwise in one bucket; it never affects results.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = find_near_duplicate_edges(
        fingerprint_counts.select("fingerprint"), max_distance, bucket_limit
    )
    roots = components.connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = materialize(
        fingerprint_counts.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = materialize(
        with_roots.groupBy("root")
        .agg(
            F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
        )
        .filter("group_size > 1")
    )
    group_lookup = materialize(
        lookup_join(with_roots.select("fingerprint", "root"), groups, ["root"]).drop(
            "root"
        )
    )
    return lookup_join(fingerprints, group_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id of each group from `find_near_duplicate_groups`.

    Documents are identified by id, so rows with a null id cannot be matched and are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("group_size > 1 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("doc_id") == col("component_id")).alias("stays"))
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = anti_join(rows, duplicate_ids.select("doc_id"), ["doc_id"])
    canonical_rows = matching(
        rows, duplicate_ids.filter("stays").select("doc_id"), ["doc_id"]
    )
    return unique_rows.unionByName(canonical_rows.dropDuplicates(["doc_id"])).select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, bucket_limit: int = 2_048
) -> DataFrame:
    """Return `(node, root)` edges over distinct `fingerprints`, with the same connectivity as all near-duplicate pairs.

    Each bucket emits a spanning forest of its near-duplicate pairs, so a dense group does not produce a
    quadratic number of edges. Buckets larger than `bucket_limit` are split repeatedly, by applying the same
    pigeonhole argument to the bits that vary within them, until every bucket is within the limit.
    """
    if bucket_limit < 2**max_distance:
        raise ValueError(
            "bucket_limit must be at least 2 ** max_distance, or a split may not shrink it"
        )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(fingerprints.count(), max_distance)
        )
    )
    members = _assign_buckets(
        fingerprints.select("fingerprint", lit(0).alias("bucket"), masks.alias("masks"))
    )
    within_limit = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(members, max_distance, bucket_limit)
        )
    ).isEmpty():
        within_limit.append(lookup_join(members, oversized, ["bucket"], "left_anti"))
        members = materialize(
            _assign_buckets(lookup_join(members, oversized, ["bucket"]))
        )
    bucketed = (
        union_all([*within_limit, members])
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return bucketed.mapInArrow(
        partial(_link_buckets, max_distance), components.EDGE_SCHEMA
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any near-duplicate pair matches on at least one. Larger inputs get wider masks."""
    num_blocks = max_distance + 1
    while num_fingerprints > _EXPECTED_BUCKET_SIZE * 2 ** (
        FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(members: DataFrame) -> DataFrame:
    exploded = members.select("fingerprint", "bucket", explode("masks").alias("mask"))
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_oversized_buckets(
    members: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Return each bucket larger than `limit`, with its varying bits split round-robin into `max_distance + 1` masks."""
    return (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        .filter(col("size") > limit)
        .selectExpr(
            "bucket",
            f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1) AS bits",
        )
        .selectExpr(
            "bucket",
            f"""transform(sequence(0, {max_distance}), block -> aggregate(
                    filter(bits, (bit, place) -> place % {max_distance + 1} = block),
                    0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks""",
        )
    )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        # Carry the last bucket over, since it may continue in the next batch.
        last_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_forest(
            buckets[:last_start], fingerprints[:last_start], max_distance
        )
        buckets = buckets[last_start:]
        fingerprints = fingerprints[last_start:]
    yield _build_spanning_forest(buckets, fingerprints, max_distance)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    remaining_in_bucket = np.searchsorted(buckets, buckets, side="right") - left - 1
    for offset in count(1):
        left = left[remaining_in_bucket[left] >= offset]
        if not len(left):
            return components.build_star_edges(fingerprints, roots)
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = components.merge(roots, matches, matches + offset)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int32)
    for doc_bit_counts, doc_hashes in zip(
        bit_counts, np.split(hashes, np.cumsum(shingle_counts))
    ):
        for i in range(0, len(doc_hashes), WORD_BATCH_SIZE):
            bits = np.unpackbits(
                doc_hashes[i : i + WORD_BATCH_SIZE].view(np.uint8)
            ).reshape(-1, FINGERPRINT_BITS)
            doc_bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8"))
