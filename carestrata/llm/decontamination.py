"""Detect benchmark contamination in documents using Wu-Manber search, without copying any documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    md5,
    octet_length,
    sort_array,
    struct,
)

from carestrata.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    merge_covered_spans,
    lengths_to_offsets,
    make_batched_text_udf,
    concat_ranges,
)
from carestrata.llm.wu_manber import WuManberMatcher
from carestrata.operators.joins import matching, anti_join, union_all
from carestrata.operators.ordering import with_rank
from carestrata.sources.scratch import materialize

_MATCH_RESULT_SCHEMA = "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, items ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    pattern_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate `docs` with matches against the `benchmark` items `(item_id, text)`.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
    Every window of `window_words` consecutive words in an item is a search pattern; shorter items are
    matched in full. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: 0-based, half-open word ranges that cover exactly the matched words;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `contaminated`: true if at least one word, and at least `min_hit_percent` percent of words, matched.

    Null and blank documents and items have no words, and texts are never truncated. Rows are evaluated
    independently of their ids, and empty input returns no rows. An item with a null id still matches but
    is omitted from `item_ids`. An empty benchmark matches nothing.

    Item texts are broadcast in chunks of at most `pattern_bytes` plus one item, and windows are stored as
    offsets into them. A larger benchmark requires multiple scans, and only the matches are materialized.
    """
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    items = materialize(items.withColumns({"size": item_bytes, "digest": md5("text")}))
    if (items.agg(F.sum("size")).first()[0] or 0) <= pattern_bytes:
        match_result = make_batched_text_udf(
            _BenchmarkMatcher(items, window_words), _MATCH_RESULT_SCHEMA
        )("text")
        results = docs.select(struct("*").alias("row"), match_result.alias("found"))
    else:
        items_with_offsets = with_rank(
            items, [], ["digest", "item_id"], "start", weight="size"
        )
        results = _search_in_passes(
            docs,
            materialize(
                items_with_offsets.selectExpr("*", f"start DIV {pattern_bytes} AS pass")
            ),
            window_words,
        )
    spans = sort_array("found.spans")
    n_hit = _count_covered_words(spans)
    added_columns = {
        "n_words": col("found.n_words"),
        "n_hit": n_hit,
        "hit_spans": spans,
        "item_ids": sort_array("found.items"),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_hit_percent * col("found.n_words")),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    )
    return results.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in added_columns.items()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Filter out the rows of `docs` that `find_contamination` flags, leaving the rest unchanged."""
    nested_docs = docs.select("text", struct("*").alias("doc"))
    annotated = find_contamination(
        nested_docs, benchmark, window_words, min_hit_percent
    )
    return annotated.filter("NOT contaminated").select("doc.*")


def _search_in_passes(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Return each `row` with its matches from all passes merged into `found`.

    Matches are keyed by text digest, and only rows with matches are shuffled.
    """
    keyed_docs = docs.select(struct("*").alias("row"), md5("text").alias("digest"))
    pass_matches = []
    for pass_index in range(items.agg(F.max("pass")).first()[0] + 1):
        matcher = _BenchmarkMatcher(
            items.filter(col("pass") == pass_index), window_words
        )
        # Explode a single-element array so the filter does not evaluate the search UDF a second time.
        results = keyed_docs.select(
            "digest",
            explode(
                array(make_batched_text_udf(matcher, _MATCH_RESULT_SCHEMA)("row.text"))
            ).alias("own"),
        )
        pass_matches.append(
            materialize(
                results.filter("size(own.spans) > 0").dropDuplicates(["digest"])
            )
        )
        matcher.shared.destroy()
    merged_arrays = (
        array_distinct(flatten(collect_list(f"own.{name}"))).alias(name)
        for name in ("spans", "items")
    )
    merged_result = struct(F.max("own.n_words").alias("n_words"), *merged_arrays).alias(
        "found"
    )
    matches = materialize(union_all(pass_matches).groupBy("digest").agg(merged_result))
    no_match_result = make_batched_text_udf(
        _BenchmarkMatcher(items.limit(0), window_words), _MATCH_RESULT_SCHEMA
    )("row.text")
    unmatched_docs = anti_join(
        keyed_docs, matches.select("digest"), ["digest"]
    ).withColumn("found", no_match_result)
    return unmatched_docs.unionByName(matching(keyed_docs, matches, ["digest"]))


def _build_search_tables(
    items: pa.Table, window_words: int
) -> tuple[WuManberMatcher, np.ndarray, pa.Array]:
    """Return a matcher for the distinct windows, each window's word count, and the ids of the items containing it."""
    words = TokenizedTexts.split(items["text"], ASCII_NON_ALPHANUMERIC, lower=True)
    widths = np.minimum(words.counts, window_words)
    window_starts = concat_ranges(
        words.bounds[:-1], words.counts - widths + (widths > 0)
    )
    item_indices = words.owners_of(window_starts)
    digests = np.fromiter(
        map(
            xxhash.xxh3_128_digest,
            words.phrases(window_starts, window_starts + widths[item_indices]),
        ),
        "S16",
    )
    _, unique_indices, pattern_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )

    has_item_id = items["item_id"].is_valid().to_numpy()[item_indices]
    pair_patterns, pair_items = np.divmod(
        np.unique((pattern_ids * len(items) + item_indices)[has_item_id]),
        max(len(items), 1),
    )
    item_ids = items["item_id"].take(pair_items).combine_chunks()
    items_by_pattern = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(pair_patterns, minlength=len(unique_indices))),
        item_ids,
    )
    window_starts = window_starts[unique_indices]
    widths = widths[item_indices[unique_indices]]
    # Each pattern includes a leading and trailing space so that it matches only whole words.
    return (
        WuManberMatcher(
            words.line,
            words.starts[window_starts] - 1,
            words.starts[window_starts + widths],
        ),
        widths,
        items_by_pattern,
    )


class _BenchmarkMatcher:
    """Match text batches against broadcast items. Each worker caches its search tables in the broadcast value."""

    def __init__(self, items: DataFrame, window_words: int):
        self.shared = items.sparkSession.sparkContext.broadcast(
            {"items": items.select("item_id", "text").toArrow()}
        )
        self.window_words = window_words

    def __call__(self, texts: pa.Array) -> pa.Array:
        if "tables" not in (cache := self.shared.value):
            cache["tables"] = _build_search_tables(cache["items"], self.window_words)
        matcher, widths, items_by_pattern = cache["tables"]
        words = TokenizedTexts.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)
        offsets, pattern_ids = matcher.find(words.line)
        starts = np.searchsorted(words.starts, offsets)
        stops = starts + widths[pattern_ids]
        doc_indices = words.owners_of(starts)
        within_doc = stops <= words.bounds[doc_indices + 1]

        pairs = np.unique(
            np.column_stack([doc_indices, pattern_ids])[within_doc], axis=0
        )
        items_by_doc = [set() for _ in range(len(texts))]
        for doc_index, item_ids in zip(
            pairs[:, 0].tolist(), items_by_pattern.take(pairs[:, 1]).to_pylist()
        ):
            items_by_doc[doc_index].update(item_ids)
        columns = [
            pa.array(words.counts),
            merge_covered_spans(words, starts[within_doc], stops[within_doc]),
            pa.array(items_by_doc, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        covered_words = acc["words"] + max_stop - greatest(acc["reach"], span["start"])
        return struct(covered_words.alias("words"), max_stop.alias("reach"))

    return aggregate(sorted_spans, expr("struct(0L AS words, 0L AS reach)"), add_span)[
        "words"
    ]
