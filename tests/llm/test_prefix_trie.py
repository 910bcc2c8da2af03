"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import size, split

from carestrata.llm import prefix_trie, queries
from carestrata.llm.list_ranking import running_totals
from carestrata.sources.tables import create_local_df
from tests.helpers import settings, sort_key, tuples
from tests.llm.corpus import with_colliding_columns

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ITEM_SCHEMA = "id BIGINT, previous BIGINT, weight BIGINT"


def build_reference_trie(conversations):
    """Return the expected `summarize_shared_prefixes` rows for a mapping of conversation ID to `(role, text)` turns."""
    ids_by_node = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node.setdefault(tuple(turns[:depth]), []).append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_node if other)
        for node in ids_by_node
    }
    rows = []
    for node, ids in ids_by_node.items():
        subtree = [other for other in ids_by_node if other[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_node[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            saved_bytes,
        )
        parent_conv_id = ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=sort_key)


def make_input_dfs(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_local_df(spark, rows, TURN_SCHEMA), create_local_df(
        spark, zip(conversations), "conv_id BIGINT"
    )


def generate_token_sequences(count):
    rng = random.Random(count)
    choices = [("user", "hi"), ("user", "né"), ("bot", "hi"), ("", ""), ("userh", "i")]
    return {
        conv_id: rng.choices(choices, k=rng.randint(0, 5))
        for conv_id in rng.sample(range(-9_000, 9_000), count)
    }


def test_trie_matches_reference(spark):
    conversations = generate_token_sequences(150) | {
        10**15 + 700 * n: [("system", "x" * 3_000_000)] for n in range(3)
    }
    turns_df, ids_df = make_input_dfs(spark, conversations)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert tuples(
            queries.summarize_shared_prefixes(with_colliding_columns(turns_df), ids_df)
        ) == build_reference_trie(conversations)


def test_skewed_conversation_is_processed_in_slices(spark, large_data):
    long_conv = [("user", str(n % 3)) for n in range(60)]
    conversations = generate_token_sequences(20) | {
        20_000: long_conv,
        20_001: [*long_conv[:4], ("bot", "fork")],
        20_002: long_conv[:30],
    }
    nodes_df = prefix_trie.build_trie(
        *make_input_dfs(spark, conversations), turns_per_task=8
    ).nodes
    columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    assert tuples(nodes_df, *columns) == [
        row[:-1] for row in build_reference_trie(conversations)
    ]

    by_id = {row.node: row for row in nodes_df.collect()}
    assert sorted(pos for row in by_id.values() for pos in (row.enter, row.exit)) == [
        *range(1, 2 * len(by_id) + 1)
    ]
    assert all(
        by_id[r.parent].enter < r.enter < r.exit < by_id[r.parent].exit
        for r in by_id.values()
        if r.depth
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
        (None, 0, "a", "lost"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "a", "x"),
        (3, 7, "a", "p"),
        (3, 7, "a", "q"),
        (4, 0, "a", "q"),
        (4, 0, "a", "p"),
    ]
    empty_turn = ("", "")
    text_turn = ("a", "x")
    tied_turns = [("a", "p"), ("a", "q")]
    expected = build_reference_trie(
        {
            1: [empty_turn, text_turn, text_turn],
            2: [empty_turn, text_turn],
            3: tied_turns,
            4: tied_turns,
        }
    )
    assert (
        tuples(
            queries.summarize_shared_prefixes(create_local_df(spark, rows, TURN_SCHEMA))
        )
        == expected
    )


def test_saved_tokens_uses_custom_size_expression(spark):
    turns_df, _ = make_input_dfs(
        spark, dict.fromkeys(range(4), [("user", "three short words")])
    )
    trie = prefix_trie.build_trie(turns_df, size=size(split("text", " ")))
    assert tuples(trie.nodes, "depth", "saved_tokens") == [(0, 9), (1, 9)]
    assert (
        trie.endings.count() == 4
        and trie.endings.select("node").distinct().count() == 1
    )


def test_node_texts_and_repeated_prefixes_match_brute_force(spark, either_route):
    conversations = generate_token_sequences(60) | {
        10**6 + n: [("system", "é" * 500_000), ("user", str(n % 2))] for n in range(3)
    }
    turns_df, ids_df = make_input_dfs(spark, conversations)
    turns_df = with_colliding_columns(turns_df.replace("", None, ["role", "text"]))
    trie = prefix_trie.build_trie(turns_df, ids_df)

    expected = []
    for conv_id, turns in conversations.items():
        shared_prefixes = [
            (-depth, other_id)
            for other_id, other_turns in conversations.items()
            for depth in range(1, len(turns) + 1)
            if other_id < conv_id and other_turns[:depth] == turns[:depth]
        ]
        neg_depth, source_id = min(shared_prefixes, default=(0, None))
        expected.append(
            (
                conv_id,
                len(turns),
                -neg_depth,
                source_id,
                sum(len(text.encode()) for _, text in turns[:-neg_depth]),
            )
        )
    assert tuples(prefix_trie.count_repeated_prefix_turns(trie)) == sorted(
        expected, key=sort_key
    )
    assert (
        sum(row[-1] for row in expected)
        == trie.nodes.filter("depth = 0").first().saved_tokens
    )

    last_turns = tuples(
        prefix_trie.with_last_turns(trie.nodes, trie, turns_df),
        "conv_id",
        "depth",
        "role",
        "text",
    )
    node_keys = [row[:2] for row in build_reference_trie(conversations)]
    assert last_turns == [
        (conv_id, depth, *[(None, None), *conversations[conv_id]][depth])
        for conv_id, depth in node_keys
    ]


def test_empty_input_yields_no_nodes(spark):
    assert (
        queries.summarize_shared_prefixes(
            create_local_df(spark, [], TURN_SCHEMA)
        ).collect()
        == []
    )


def test_multilevel_list_ranking_handles_shuffled_ids(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 200)
    rows = []
    expected = []
    for chain in (ids[:150], ids[150:199], ids[199:]):
        weights = [rng.randint(-5, 5) for _ in chain]
        rows += zip(chain, [None, *chain], weights)
        expected += [
            (item_id, sum(weights[: i + 1])) for i, item_id in enumerate(chain)
        ]
    totals_df = running_totals(
        create_local_df(spark, rows, ITEM_SCHEMA), ["weight"], ["id"], block_items=40
    )
    assert tuples(totals_df) == sorted(expected)


def test_list_ranking_rejects_cycles(spark):
    with pytest.raises(PythonException, match="cycle"):
        running_totals(
            create_local_df(spark, [(1, 3, 1), (2, 1, 1), (3, 2, 1)], ITEM_SCHEMA),
            ["weight"],
            ["id"],
        )
