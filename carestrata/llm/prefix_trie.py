"""Build a trie of conversation prefixes and compute subtree aggregates with the Euler tour technique.

Conversations with a common prefix, such as a shared system prompt or the turns before a regenerated answer,
can reuse computation in training and in a prompt cache. The trie identifies these prefixes and the savings.

Each node produces an enter arc and an exit arc. Linking adjacent arcs forms an Euler tour of the tree, in
which each subtree is the contiguous range between its root's two arcs (Tarjan and Vishkin, SIAM Journal
on Computing 1985). A subtree sum is then the difference of two prefix sums. The number of passes is
independent of the trie's depth, and no subtree is ever collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.llm.list_ranking import BLOCK_ITEMS, running_totals
from carestrata.operators.joins import lookup_join, matching
from carestrata.operators.ordering import (
    with_preceding_aggregate,
    with_previous_row,
    with_rank,
)
from carestrata.sources.scratch import materialize

TURNS_PER_TASK = 2**16

_NODE_ID_TYPE = "DECIMAL(38, 0)"
_EULER_TOUR_WEIGHTS = ("arcs", "leaves", "saved")
_IDS_PER_PAGE_BITS = 10


@dataclass(frozen=True)
class Trie:
    """A prefix trie. `nodes` has one row per distinct prefix; `endings` maps each `conv_id` to its terminal `node`.

    - `node` and `parent` identify a prefix and the prefix one turn shorter. The root is 0, with a null parent.
    - `depth` is the number of turns in the prefix.
    - `n_convs` counts conversations with the prefix; `conv_id` and `parent_conv_id` are the node's and parent's minimum ids.
    - `n_children` counts direct children, and `n_leaves` counts leaves in the subtree, including the node itself.
    - `saved_tokens` is the total size of the subtree's turns, excluding the first occurrence of each.
    - `enter` and `exit` are the node's 1-based Euler tour positions. They enclose those of its descendants.

    `members` maps each `conv_id` and `depth` to its `node`, with the `size` and `content` digest of that turn.
    """

    nodes: DataFrame
    endings: DataFrame
    members: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    turns_per_task: int = TURNS_PER_TASK,
    block_items: int = BLOCK_ITEMS,
) -> Trie:
    """Build a trie from `(conv_id, turn, role, text)` rows. `conversations` may add ids that have no turns.

    `size` is the size of a turn and defaults to the UTF-8 byte length of its text. Texts of any length are
    read once and replaced by digests; prefixes are compared by 96-bit hashes of those digests.

    Turn numbers are used only for ordering. Nulls sort first, and ties are broken by digest. Duplicate
    rows count as separate turns. A null role or text is treated as empty, rows with a null `conv_id` are
    dropped, and other columns are ignored. With no conversations, the trie has no nodes, not even a
    root. `turns_per_task` and `block_items` affect only performance.
    """
    size_col = (
        zeroifnull(octet_length("text") if size is None else size)
        .cast("long")
        .alias("size")
    )
    hashed_turns = materialize(
        _hash_turns(turns, "turn", size_col).drop("role", "text")
    )
    turn_counts = materialize(_count_turns(hashed_turns, conversations))
    paths = materialize(_build_paths(hashed_turns, turn_counts, turns_per_task))
    nodes = materialize(
        paths.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("size").alias("size"),
        )
    )
    linked_nodes = materialize(_with_tree_links(nodes))
    prefix_sums = running_totals(
        _build_euler_tour_arcs(linked_nodes),
        _EULER_TOUR_WEIGHTS,
        ["conv_id", "depth"],
        block_items,
    )
    node_attributes = linked_nodes.select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children"
    )
    endings = paths.filter("is_end").select("conv_id", "node")
    members = paths.drop("is_end", "parent")
    return Trie(
        node_attributes.join(_compute_subtree_sums(prefix_sums), "node"),
        endings,
        members,
    )


def count_repeated_prefix_turns(trie: Trie) -> DataFrame:
    """Return each conversation's `n_turns` and the length of the longest prefix it shares with a smaller id.

    These `repeated_turns` can be masked in the training loss or served from a cache. `source_conv_id` is the
    smallest id with that prefix, or null if no turns repeat. `saved_tokens` sums to the root's `saved_tokens`.
    """
    shared_nodes = trie.nodes.filter("n_convs > 1 AND depth > 0").selectExpr(
        "node", "conv_id AS first_id"
    )
    turns = lookup_join(
        trie.members.drop("content"), materialize(shared_nodes), ["node"], "left"
    )
    repeated_filter = "FILTER (WHERE first_id < conv_id)"
    # A node's members are a subset of its parent's, so the deepest repeated node has the largest first_id.
    return turns.groupBy("conv_id").agg(
        F.max("depth").alias("n_turns"),
        expr(f"count(*) {repeated_filter} AS repeated_turns"),
        expr(f"max(first_id) {repeated_filter} AS source_conv_id"),
        expr(f"coalesce(sum(size) {repeated_filter}, 0) AS saved_tokens"),
    )


def with_last_turns(nodes: DataFrame, trie: Trie, turns: DataFrame) -> DataFrame:
    """Add the last turn's `role` and `text` (null for the root) to any subset of `nodes` in the `trie` of `turns`.

    Each text comes from the node's smallest `conv_id`, so a widely shared prompt is shuffled only once.
    """
    position_keys = ["conv_id", "depth"]
    content_keys = ["conv_id", "content"]
    nodes_with_digest = materialize(
        nodes.join(trie.members.select(*position_keys, "content"), position_keys)
    )
    texts = matching(
        _hash_turns(turns),
        nodes_with_digest.select(content_keys).distinct(),
        content_keys,
    ).dropDuplicates(content_keys)
    return lookup_join(
        nodes_with_digest, texts, content_keys, "left", carries_text=True
    ).select(*nodes.columns, "role", "text")


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined decimal ids that end at each node.

    SHA-256 is sequential, so each node's ids are streamed through it in order, in pages of bounded size.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    pages = trie.endings.groupBy(
        "node", shiftright("conv_id", _IDS_PER_PAGE_BITS).alias("page")
    )
    sorted_pages = (
        pages.agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "page")
    )
    digests = sorted_pages.select("node", "ids").mapInArrow(
        _digest_pages, f"node {_NODE_ID_TYPE}, ends_sha256 STRING"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_turns(turns: DataFrame, *extra_cols: Column | str) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = unhex(md5(concat_ws(":", octet_length(role), role, text))).alias(
        "content"
    )
    valid_turns = turns.filter("conv_id IS NOT NULL")
    return valid_turns.select(
        col("conv_id").cast("long"),
        role.alias("role"),
        text.alias("text"),
        content,
        *extra_cols,
    )


def _count_turns(hashed_turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    counts = hashed_turns.selectExpr("conv_id", "1L AS turns")
    if conversations is not None:
        counts = counts.unionByName(
            conversations.selectExpr(
                "bigint(conv_id) AS conv_id", "0L AS turns"
            ).dropna()
        )
    return counts.groupBy("conv_id").agg(F.sum("turns").alias("turns"))


def _build_paths(
    hashed_turns: DataFrame, turn_counts: DataFrame, turns_per_task: int
) -> DataFrame:
    """Return each conversation's path from the root. A node id is the sum of `_turn_hash` over its prefix."""
    long_conversations = materialize(turn_counts.filter(col("turns") > turns_per_task))
    if long_conversations.isEmpty():
        paths = _build_short_paths(hashed_turns)
    else:
        paths = _build_short_paths(
            lookup_join(hashed_turns, long_conversations, ["conv_id"], "left_anti")
        )
        paths = paths.unionByName(
            _build_long_paths(
                lookup_join(hashed_turns, long_conversations, ["conv_id"])
            )
        )
    roots = turn_counts.selectExpr(
        "conv_id", "0L AS depth", "0 AS node", "0L AS size", "turns = 0 AS is_end"
    )
    non_roots = paths.select(
        *roots.columns, "content", (col("node") - _turn_hash()).alias("parent")
    )
    return non_roots.unionByName(roots, allowMissingColumns=True)


def _build_short_paths(turns: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "content")
    depth_window = Window.partitionBy("conv_id").orderBy("depth")
    ranked = turns.withColumn("depth", row_number().over(turn_window).cast("long"))
    is_end = isnull(lead("depth").over(depth_window))
    return ranked.withColumns(
        {"node": F.sum(_turn_hash()).over(depth_window), "is_end": is_end}
    )


def _build_long_paths(turns: DataFrame) -> DataFrame:
    """Like `_build_short_paths`, for very long conversations. Materialized row ids break ties between duplicates."""
    numbered = materialize(turns.withColumn("serial", monotonically_increasing_id()))
    ranked = with_rank(numbered, ["conv_id"], ["turn", "content", "serial"], "depth")
    ranked = ranked.withColumn("depth", col("depth") + 1)
    prefix_sums = with_preceding_aggregate(
        ranked, ["conv_id"], ["depth"], F.sum, _turn_hash(), "node"
    )
    path_cols = {
        "node": zeroifnull("node") + _turn_hash(),
        "is_end": col("depth") == col("turns"),
    }
    return prefix_sums.withColumns(path_cols).drop("serial", "turns")


def _turn_hash() -> Column:
    """Return a 96-bit hash of a turn's depth and content."""
    high, low = (
        shiftrightunsigned(xxhash64(lit(salt), "depth", "content"), 16)
        for salt in range(2)
    )
    return (high.cast("decimal(15, 0)") * 2**48 + low).cast(_NODE_ID_TYPE)


def _with_tree_links(nodes: DataFrame) -> DataFrame:
    """Add parent, child and sibling links. Siblings are ordered by `conv_id` and need not fit in one task."""
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children"), max_by("node", "conv_id").alias("last_child")
    )
    with_prev_sibling = with_previous_row(
        nodes, ["parent"], ["conv_id"], ["node"], "elder"
    ).withColumn("elder", col("elder.node"))
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id").filter(
        "n_convs > 1"
    )
    # A parent with a single conversation has the same conv_id as its only child, so it needs no lookup.
    joined = lookup_join(with_prev_sibling, parents, ["parent"], "left").join(
        child_stats, "node", "left"
    )
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    return joined.withColumns(
        {"parent_conv_id": parent_conv_id, "n_children": zeroifnull("n_children")}
    )


def _build_euler_tour_arcs(linked_nodes: DataFrame) -> DataFrame:
    """Emit an enter arc `2 * node` and an exit arc `2 * node + 1` per node. The exit arc holds the node's weights."""
    enter_arc = """struct(
        2 * node AS id, coalesce(2 * elder + 1, 2 * parent) AS previous, 0L AS leaves, 0L AS saved)"""
    exit_arc = """struct(
        2 * node + 1 AS id, coalesce(2 * last_child + 1, 2 * node) AS previous,
        bigint(n_children = 0) AS leaves, (n_convs - 1) * size AS saved)"""
    return linked_nodes.selectExpr(
        "conv_id", "depth", "1L AS arcs", f"inline(array({enter_arc}, {exit_arc}))"
    )


def _compute_subtree_sums(prefix_sums: DataFrame) -> DataFrame:
    arcs = prefix_sums.selectExpr(
        "*",
        "id % 2 = 1 AS leaving",
        f"CAST((id - id % 2) * 0.5 AS {_NODE_ID_TYPE}) AS node",
    )
    return arcs.groupBy("node").agg(
        expr("sum(IF(leaving, leaves, -leaves)) AS n_leaves"),
        expr("sum(IF(leaving, saved, -saved)) AS saved_tokens"),
        F.min("arcs").alias("enter"),
        F.max("arcs").alias("exit"),
    )


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_digest_batch(hashers: dict) -> pa.RecordBatch:
        digests = pa.array(
            [hasher.hexdigest() for hasher in hashers.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array(hashers, pa.decimal128(38, 0)), "ends_sha256": digests}
        )

    active_hashers = {}
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node in active_hashers:
                active_hashers[node].update(b"," + ids)
            else:
                active_hashers[node] = hashlib.sha256(ids)
        pending_entry = active_hashers.popitem()
        yield to_digest_batch(active_hashers)
        active_hashers = dict([pending_entry])
    yield to_digest_batch(active_hashers)
