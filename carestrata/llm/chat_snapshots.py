"""Deduplicate cumulative chat snapshots into complete conversations and render them for training.

A service that logs every request stores a new snapshot of the conversation after each turn. Training on
all snapshots would overrepresent the early turns. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    lead,
    lit,
    md5,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zeroifnull,
)

from carestrata.operators.joins import lookup_join, join_group_summary
from carestrata.operators.ordering import with_preceding_aggregate, with_rank
from carestrata.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conv_id", "turn", "content"]
_END_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and message. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"

    def render(self, role: Column, text: Column) -> Column:
        return concat(
            lit(self.before_role),
            role,
            lit(self.after_role),
            text,
            lit(self.after_text),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Deduplicate the conversations in `(conv_id, turn, role, text)` and render them with `template`.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates,
    the smallest id is kept. Returns `(conv_id, part, n_turns, n_copies, text)` with one row (part 0) per
    conversation. Conversations with more than `turns_per_part` turns are split into parts that
    concatenate to the full text.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by content hash.
    Duplicate rows count once. A null role becomes `unknown`, a null text is treated as empty, and rows
    with a null `conv_id` are dropped. Texts are compared and rendered without truncation. Other columns
    are ignored, and empty input returns no rows.
    """
    cleaned = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    # Conversations that fit in one part are hashed and rendered in one task. Longer ones are split across tasks.
    turn_counts = cleaned.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    short_df, long_df = (
        lookup_join(cleaned, long_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    short_prefixes = materialize(_hash_short_prefixes(short_df))
    if long_ids.isEmpty():
        return _render_short(
            short_df, find_maximal_conversations(short_prefixes), template
        )

    long_prefixes = materialize(_hash_long_prefixes(long_df))
    maximal = materialize(
        find_maximal_conversations(
            short_prefixes.unionByName(long_prefixes.drop("turn", "content"))
        )
    )
    maximal_turns = lookup_join(
        long_prefixes.select(*_TURN_KEY, "length"), maximal, ["conv_id"]
    )
    return _render_short(short_df, maximal, template).unionByName(
        _render_long(long_df, maximal_turns, template, turns_per_part)
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `(conv_id, n_turns, n_copies)` for distinct conversations that are not a prefix of a longer one.

    `prefixes` holds the `length` and `hash` of every conversation prefix; `is_whole` flags the full conversation.
    """
    prefix_key = ["length", "hash"]
    proper_prefixes = prefixes.filter("NOT is_whole").select(prefix_key).distinct()
    conversation_groups = prefixes.filter("is_whole").groupBy(prefix_key)
    deduplicated = conversation_groups.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(proper_prefixes, prefix_key, "left_anti").selectExpr(
        "conv_id", "length AS n_turns", "n_copies"
    )


def _hash_short_prefixes(turns: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "content")
    distinct_turns = (
        _with_content_hash(turns).select(_TURN_KEY).repartition("conv_id").distinct()
    )
    return distinct_turns.withColumn(
        "length", row_number().over(turn_window).cast("long")
    ).select(
        "conv_id",
        "length",
        F.sum(_turn_hash()).over(turn_window).alias("hash"),
        isnull(lead("turn").over(turn_window)).alias("is_whole"),
    )


def _hash_long_prefixes(turns: DataFrame) -> DataFrame:
    """Like `_hash_short_prefixes`, but carry running counts and sums across a conversation's partitions."""
    distinct_turns = materialize(_with_content_hash(turns).select(_TURN_KEY).distinct())
    ranked = with_rank(
        distinct_turns, ["conv_id"], ["turn", "content"], "length"
    ).withColumn("length", expr("length + 1"))
    prefix_sums = with_preceding_aggregate(
        ranked, ["conv_id"], ["length"], F.sum, _turn_hash(), "earlier"
    )
    return join_group_summary(
        prefix_sums, distinct_turns.groupBy("conv_id").count(), ["conv_id"]
    ).select(
        *_TURN_KEY,
        "length",
        (zeroifnull("earlier") + _turn_hash()).alias("hash"),
        (col("length") == col("count")).alias("is_whole"),
    )


def _turn_hash() -> Column:
    """Return a 96-bit hash of a turn's position and content. A prefix's rolling hash is the sum of these."""
    hex_digest = md5(concat(col("length").cast("string").cast("binary"), "content"))
    high, low = (
        conv(substring(hex_digest, start, 12), 16, 10).cast("decimal(15, 0)")
        for start in (1, 13)
    )
    return (high * 2**48 + low).cast("decimal(38, 0)")


def _render_short(
    turns: DataFrame, maximal: DataFrame, template: ChatTemplate
) -> DataFrame:
    def render_with_sort_key(turn: Column) -> Column:
        line = template.render(turn["role"], turn["text"])
        return struct(
            turn["turn"], _content_hash(turn["role"], turn["text"]), line.alias("line")
        )

    conversations = turns.groupBy("conv_id").agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )
    text = array_join(sort_array(transform("turns", render_with_sort_key))["line"], "")
    return (
        conversations.hint("merge")
        .join(maximal, "conv_id")
        .select(
            "conv_id",
            lit(0).cast("long").alias("part"),
            "n_turns",
            "n_copies",
            text.alias("text"),
        )
    )


def _render_long(
    turns: DataFrame,
    maximal_turns: DataFrame,
    template: ChatTemplate,
    turns_per_part: int,
) -> DataFrame:
    line = struct("length", template.render(col("role"), col("text")).alias("line"))
    return (
        _with_content_hash(turns)
        .dropDuplicates(_TURN_KEY)
        .hint("merge")
        .join(maximal_turns, _TURN_KEY)
        .groupBy(
            "conv_id",
            expr(f"(length - 1) DIV {turns_per_part} AS part"),
            "n_turns",
            "n_copies",
        )
        .agg(array_join(sort_array(collect_list(line))["line"], "").alias("text"))
    )


def _with_content_hash(turns: DataFrame) -> DataFrame:
    return turns.withColumn("content", _content_hash(col("role"), col("text")))


def _content_hash(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", octet_length(role), role, text)))
