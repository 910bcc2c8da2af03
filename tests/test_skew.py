"""Tests that the skew-aware operators return exact results and distribute hot keys across partitions."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from carestrata.operators import joins, ordering, quantiles
from carestrata.operators.sizing import is_broadcastable, materialize_if_large
from carestrata.sources.scratch import materialize
from carestrata.sources.tables import create_local_df
from tests.helpers import assert_same_rows, settings, tuples


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + ["lone"] + [f"k{n % 120}" for n in range(400)]
    return [
        (key, n, rng.randrange(40) ** 3 / 100)
        for n, key in enumerate(rng.sample(keys, 801))
    ]


@pytest.fixture
def rows(spark, facts):
    return create_local_df(spark, facts, "key STRING, n INT, amount DOUBLE")


def group_by_key(facts):
    sorted_facts = sorted(facts, key=lambda fact: (str(fact[0]), fact[1]))
    return {
        key: list(group) for key, group in groupby(sorted_facts, lambda fact: fact[0])
    }


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_route, rows, how):
    lookup_rows = [
        (key, str(key))
        for key in ["hot", None, "unused", *(f"k{n}" for n in range(60))]
    ]
    lookup_df = create_local_df(spark, lookup_rows, "key STRING, label STRING")
    assert tuples(joins.lookup_join(rows, lookup_df, ["key"], how)) == tuples(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_duplicate_rows_of_hot_key(spark, large_data, hot_key):
    skewed_df = spark.range(0, 30_000, 1, 64).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS label")
    assert largest_partition_share(skewed_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(
            joins.lookup_join(skewed_df, lookup_df, ["key"], "left")
        )
        < 0.2
    )


def test_small_batch_does_not_shuffle_stored_table(spark):
    stored_df = materialize(spark.range(200_000).selectExpr("md5(string(id)) AS key"))
    batch_df = spark.range(-3, 3).selectExpr("md5(string(id)) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert joins.prefilter_by_keys(stored_df, batch_df, ["key"]).count() == 3
        assert (
            joins.find_rows_to_insert(
                batch_df.union(batch_df), stored_df, ["key"]
            ).count()
            == 3
        )
        assert joins.lookup_join(batch_df, stored_df, ["key"], "left_anti").count() == 3


@pytest.mark.parametrize("words", [2**10, 1])
def test_bloom_filter_has_no_false_negatives(spark, large_data, monkeypatch, words):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", words)
    stored_df = spark.range(200_000).selectExpr("string(id) AS key", "id")
    filtered_df = joins.prefilter_by_keys(
        stored_df, spark.range(5_000).selectExpr("string(id) AS key"), ["key"]
    )
    assert filtered_df.filter("id < 5000").count() == 5_000

    # The false positive rate is the probability that four random bits of a random word are all set.
    keys_per_word = np.random.default_rng(0).poisson(5_000 / words, 100_000)
    false_positive_rate = np.mean((1 - (63 / 64) ** (4 * keys_per_word)) ** 4)
    assert filtered_df.count() - 5_000 == pytest.approx(
        195_000 * false_positive_rate, rel=0.15
    )


def test_joins_are_exact_despite_bloom_filter_false_positives(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 8)
    df = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, nullif(id % 2, 0), id) AS key"
    )
    keys_df = spark.range(200).selectExpr("id AS key")
    assert (
        joins.prefilter_by_keys(df, keys_df, ["key"]).filter("key >= 200").count() > 0
    )
    assert tuples(joins.matching(df, keys_df, ["key"]), "id", "key") == tuples(
        df.filter("key < 200")
    )
    assert tuples(joins.anti_join(df, keys_df, ["key"])) == tuples(
        df.filter("key >= 200 OR key IS NULL")
    )


def test_aggregate_of_large_table_is_broadcastable_after_materialization(spark):
    counts_df = spark.range(1_000_000).groupBy((col("id") % 3).alias("key")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not is_broadcastable(counts_df)
        assert is_broadcastable(materialize_if_large(counts_df))


def test_ranks_have_no_gaps(either_route, rows, facts):
    global_ranks_df = ordering.with_rank(rows, [], ["amount", "n"], "place")
    sorted_facts = sorted(facts, key=lambda fact: (fact[2], fact[1]))
    assert tuples(global_ranks_df, "place", "n") == [
        (i, fact[1]) for i, fact in enumerate(sorted_facts)
    ]

    group_ranks_df = ordering.with_rank(rows, ["key"], ["n"], "place")
    expected = [
        (*fact, i)
        for group in group_by_key(facts).values()
        for i, fact in enumerate(group)
    ]
    assert_same_rows(tuples(group_ranks_df), expected)


def test_integer_ranks_are_consecutive_across_block_boundaries(spark, either_route):
    numbers = [-(2**63), *range(-9000, 9000, 7), 2**40, 2**63 - 1]
    df = create_local_df(spark, [(number,) for number in reversed(numbers)], "n BIGINT")
    ranked_df = ordering.with_integer_rank(df, "n", "place")
    assert tuples(ranked_df, "place", "n") == list(enumerate(numbers))


def test_previous_row_is_found_across_slice_boundaries(either_route, rows, facts):
    lagged_df = ordering.with_previous_row(rows, ["key"], ["n"], ["amount"], "previous")
    expected = [
        (fact[1], previous and previous[2])
        for group in group_by_key(facts).values()
        for previous, fact in zip([None, *group], group)
    ]
    assert_same_rows(tuples(lagged_df, "n", "previous.amount"), expected)


def test_ranking_distributes_single_large_group_across_partitions(spark, large_data):
    df = spark.range(20_000).selectExpr("id DIV 1000000 AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_df = ordering.with_rank(df, ["key"], ["id"], "place")
        assert largest_partition_share(ranked_df.filter("place = id")) < 0.2


def test_top_n_per_group(either_route, rows, facts):
    top_df = ordering.top_n_per_group(rows, ["key"], [desc("amount"), "n"], 3, "place")
    expected = [
        (*fact, rank)
        for group in group_by_key(facts).values()
        for rank, fact in enumerate(sorted(group, key=lambda f: (-f[2], f[1]))[:3], 1)
    ]
    assert_same_rows(tuples(top_df), expected)


def test_quantiles_match_numpy(either_route, rows, facts):
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    result_df = quantiles.compute_quantiles(
        quantiles.value_counts(rows, ["key"], "amount"), ["key"], probabilities
    )
    expected = [
        (
            key,
            len(group),
            *np.quantile([fact[2] for fact in group], list(probabilities.values())),
        )
        for key, group in group_by_key(facts).items()
        if key
    ]
    assert_same_rows(tuples(result_df.filter("key IS NOT NULL")), expected)


def test_box_plot_stats_match_hand_computed_values(spark):
    df = create_local_df(
        spark, [("g", v) for v in (0.1, 0.2, 0.3, 0.4, 1.0)], "g STRING, v DOUBLE"
    )
    stats_df = quantiles.compute_box_plot_stats(
        quantiles.value_counts(df, ["g"], "v"), ["g"]
    )
    assert_same_rows(tuples(stats_df), [("g", 5, 0.2, 0.3, 0.4, 0.1, 0.4, 1)])
