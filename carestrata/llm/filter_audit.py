"""Overlap analysis for document filters: what each removes in every ordering, and what only it catches.

The first filter to run is credited with every document that later filters would also remove, so counts
from a single run are misleading. This module evaluates all filters once per document to build a failure
bitmask. Statistics for every ordering are then derived from the mask counts, without rescanning documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from carestrata.llm.exact_copies import TRIE_BYTES, flag_exact_duplicates
from carestrata.llm.words import WORD_PATTERN
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

DUPLICATE_FILTER = "E"
# The report has one row per step of every ordering, so it grows factorially with the number of filters.
MAX_FILTERS = 7


def standard_rules() -> dict[str, Column]:
    """Return the default failure conditions on `text`. Words are case-sensitive and split on ASCII whitespace.

    A: fewer than 50 words. B: under 65% of the words are distinct. C: over 5% of the characters are A to Z.
    D: contains any of `#$%&*|`. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return {
        "A": size(words) < 50,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 65 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 5 * length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column] | None = None,
    group_col: str = "source",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Run `audit_filter_orders` on `rules` and `DUPLICATE_FILTER` for each value of `group_col`.

    `rules` defaults to `standard_rules()`. A row of `docs` fails a rule if its condition is true; a null
    condition passes. A row fails `DUPLICATE_FILTER` if a smaller `doc_id` in any group has exactly the same
    text, even if that document is itself filtered out.

    Null texts and group values are treated as empty, and texts are never truncated. Repeated rows are each
    counted and, since they share an id, are not duplicates of each other. `labels` has `doc_id`, `quality`
    and `toxic`: a document is good, or toxic, if any of its label rows has a 1 in that column. Other columns
    are ignored, and empty input returns no rows.
    """
    rules = standard_rules() if rules is None else rules
    return audit_filter_orders(
        count_masks(docs, labels, rules, group_col, trie_bytes),
        [*rules, DUPLICATE_FILTER],
    )


def compute_failure_masks(
    docs: DataFrame,
    rules: Mapping[str, Column],
    group_col: str = "source",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `part` and failed filters, with the same semantics as `audit_filters`.

    `mask` has one bit per rule followed by the duplicate bit, and `failed` lists the failed filters' letters.
    `first_id` is the minimum id with the same text.
    """
    rule_bits = (
        rule.eqNullSafe(True).cast("int") * 2**i
        for i, rule in enumerate(rules.values())
    )
    group_key = coalesce(col(group_col).cast("string"), lit(""))
    evaluated_df = docs.select(
        "doc_id", "text", group_key.alias("part"), sum(rule_bits, lit(0)).alias("mask")
    )
    mask_expr = f"mask + shiftleft(int(is_copy), {len(rules)}) AS mask"
    masks_df = flag_exact_duplicates(evaluated_df, trie_bytes).selectExpr(
        "doc_id", "part", mask_expr, "first_id"
    )
    failed_names = (
        when(bit_get("mask", lit(i)) == 1, name)
        for i, name in enumerate([*rules, DUPLICATE_FILTER])
    )
    return masks_df.withColumn("failed", concat_ws("", *failed_names))


def removed_by(order: str) -> Column:
    """Return the first filter in `order` that a `compute_failure_masks` row fails, or null if it passes all."""
    return coalesce(
        *(when(col("failed").contains(name), name) for name in order),
        lit(None).cast("string"),
    )


def count_masks(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    group_col: str,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Aggregate `compute_failure_masks` into `documents`, `good` and `toxic` counts per `part` and `mask`."""
    masks_df = compute_failure_masks(docs, rules, group_col, trie_bytes).select(
        "doc_id", "part", "mask"
    )
    doc_labels = labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(
            expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
        )
    )
    return (
        lookup_join(masks_df, doc_labels, ["doc_id"], "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def audit_filter_orders(mask_counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Expand `count_masks` output to one row per `part`, `filter_order` and 1-based `step`, including zero counts.

    `filters` gives a single-letter name for each mask bit. The output columns are document counts:

    - `kept` after the step and `removed` by it, with `good_lost` and `toxic_lost` as subsets of `removed`;
    - `redundant`: documents that fail the step's `filter` but were already removed;
    - `unique_fails`: documents that fail only that filter;
    - `shapley`: the filter's `removed` summed over all orderings. Divide by their number for the Shapley value.
    """
    if (
        len(filters) > MAX_FILTERS
        or len(set(filters)) < len(filters)
        or not all(map(_is_letter, filters))
    ):
        raise ValueError(
            f"There may be at most {MAX_FILTERS} filters, each named by a letter of its own."
        )

    def sum_if(condition: str, measure: str = "cell.documents") -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, {measure}, 0))"

    def filter_bit(name_expr: str) -> str:
        return f"shiftleft(1, instr('{''.join(filters)}', {name_expr}) - 1)"

    orders = split(lit(",".join(map("".join, permutations(filters)))), ",")
    fails_current = "cell.mask & own <> 0"
    fails_earlier = "cell.mask & earlier <> 0"
    # Among the filters that a document fails, each runs first in the same number of orderings.
    shapley_term = (
        f"cell.documents * ({math.factorial(len(filters))} DIV bit_count(cell.mask))"
    )
    return (
        mask_counts.groupBy("part")
        .agg(collect_list(struct("mask", "documents", "good", "toxic")).alias("cells"))
        .select("*", explode(orders).alias("filter_order"))
        .selectExpr("*", "posexplode(split(filter_order, '')) AS (place, filter)")
        .selectExpr(
            "*",
            f"{filter_bit('filter')} AS own",
            f"aggregate(slice(split(filter_order, ''), 1, place), 0, (bits, name) -> bits | {filter_bit('name')}) AS earlier",
        )
        .selectExpr(
            "part",
            "filter_order",
            "place + 1 AS step",
            f"{sum_if(f'NOT ({fails_current} OR {fails_earlier})')} AS kept",
            f"{sum_if(f'{fails_current} AND NOT {fails_earlier}')} AS removed",
            f"{sum_if(f'{fails_current} AND {fails_earlier}')} AS redundant",
            f"{sum_if('cell.mask = own')} AS unique_fails",
            f"{sum_if(f'{fails_current} AND NOT {fails_earlier}', 'cell.good')} AS good_lost",
            f"{sum_if(f'{fails_current} AND NOT {fails_earlier}', 'cell.toxic')} AS toxic_lost",
            f"{sum_if(fails_current, shapley_term)} AS shapley",
            "filter",
        )
    )


def _is_letter(name: str) -> bool:
    return len(name) == 1 and name.isalpha()
