"""Score texts with a class-based n-gram language model (Brown et al., Computational Linguistics 1992).

Each text is tokenized into words followed by an end token. A token's probability is the transition
probability of its class given the preceding classes, times its emission probability within that class:

- Transition probabilities are interpolated with lower-order models using Witten-Bell smoothing.
- A word's emission probability is its relative frequency within its class. Out-of-vocabulary (OOV) words
  belong to the rare class and share the probability mass of the words seen once (the Good-Turing
  estimate). The OOV vocabulary is assumed to be as large as the known one, so an OOV word is less likely
  than any known word and gibberish does not score as fluent text.

`score_corpus` trains and scores end to end. To score other texts with the same model, call `tag` with
its lexicon and then `score` with its transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import StructType

from carestrata.llm.blocks import BLOCK_BYTES
from carestrata.llm.routing import PACKET_SCHEMA, Router, group_by_task, receive, unpack
from carestrata.llm.token_blocks import END_TOKEN, TokenBlocks, decode_words
from carestrata.llm.word_classes import END, MAX_CLASSES, RARE, Lexicon, cluster_words
from carestrata.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    make_batched_text_udf,
    concat_ranges,
    release_memory,
    iter_text_batches,
)
from carestrata.sources.scratch import materialize

MAX_NGRAMS = 2**22
UNIGRAM_SMOOTHING = 0.1

_TAG_SCHEMA = "n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, emission_score DOUBLE, classes BINARY"


@dataclass(frozen=True)
class _TokenTotals:
    """Token counts for the training set, including end tokens."""

    by_class: np.ndarray
    distinct: int
    seen_once: int


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    num_classes: int = 32,
    order: int = 3,
    tolerance: float = 0.02,
    max_sweeps: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows of `docs` where `is_training` is true, then score all rows.

    Returns `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (the log10 probability of the text), per-token `perplexity` and, as a baseline,
    `unigram_score`: the log10 probability under a unigram model with add-`UNIGRAM_SMOOTHING` smoothing.

    See `word_classes.cluster_words` for `tolerance`, `max_sweeps` and tie-breaking. Texts are never
    truncated. A null text is treated as empty and consists of only an end token. Rows are not deduplicated
    by id, so each duplicate is counted and returned. Other columns are ignored, and empty input returns
    no rows. With no training rows, every word is OOV and scores are still finite.
    """
    input_df = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("is_training")
    )
    corpus = TokenBlocks.of(input_df, col("is_training"), block_bytes=block_bytes)
    tagged = materialize(
        _tag_blocks(corpus, cluster_words(corpus, num_classes, tolerance, max_sweeps))
    )
    return score(
        tagged, fit_transitions(tagged.filter("is_training"), num_classes, order)
    )


def tag(docs: DataFrame, lexicon: Lexicon, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Replace each text in `docs` with its `classes` (one byte per token) and its token counts and scores.

    The lexicon grows with the corpus, so it is not broadcast. Each block of documents looks up its
    distinct words in the lexicon's shards, so even the most frequent word is requested only once per block.
    """
    return _tag_blocks(
        TokenBlocks.of(docs, shards=lexicon.shards, block_bytes=block_bytes), lexicon
    )


def fit_transitions(tagged: DataFrame, num_classes: int, order: int = 3) -> np.ndarray:
    """Estimate each class's log10 probability given the previous `order - 1` classes, using all of `tagged`."""
    num_ngrams = num_classes**order
    if num_ngrams > MAX_NGRAMS:
        raise ValueError(
            f"classes ** order must be at most {MAX_NGRAMS}, as every task holds that table"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_ngrams, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_batches(batch["classes"])
        ):
            counts += np.bincount(
                _encode_ngrams(chunk, num_classes, order)[0], minlength=num_ngrams
            )
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"ngram": observed, "count": counts[observed]})

    partial_counts = tagged.select("classes").mapInArrow(
        count_ngrams, "ngram BIGINT, count BIGINT"
    )
    ngrams, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("ngram").sum("count").toArrow().columns
    )
    with np.errstate(divide="ignore"):
        return np.log10(
            witten_bell_smooth(
                np.bincount(ngrams, counts, num_ngrams).reshape((num_classes,) * order)
            )
        )


def witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities along the last axis.

    The more distinct successors a history has, the more weight it gives to the lower-order model.
    """
    if counts.ndim == 1:
        smoothed_counts = counts + np.isin(np.arange(len(counts)), (END, RARE))
        return smoothed_counts / smoothed_counts.sum()
    num_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_successors * witten_bell_smooth(counts.sum(axis=0))) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


def score(tagged: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Add each text's `score` and `perplexity` to `tagged`, dropping `classes` and `emission_score`."""

    def score_transitions(sequences: pa.Array) -> pa.Array:
        ngrams, offsets = _encode_ngrams(sequences, len(transitions), transitions.ndim)
        return pa.array(np.add.reduceat(transitions.ravel()[ngrams], offsets[:-1]))

    total_score = col("emission_score") + make_batched_text_udf(
        score_transitions, "DOUBLE"
    )("classes")
    scored = tagged.withColumn("score", total_score).drop("classes", "emission_score")
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _compute_token_totals(lexicon: Lexicon) -> _TokenTotals:
    class_stats = lexicon.words.groupBy("word_class").agg(
        F.sum("count"), count("*"), expr("count_if(count = 1)")
    )
    by_class = np.zeros(lexicon.classes, np.int64)
    distinct = int(lexicon.texts > 0)
    seen_once = 0
    by_class[END] = lexicon.texts
    for word_class, num_tokens, num_words, num_singletons in class_stats.collect():
        by_class[word_class], distinct, seen_once = (
            num_tokens,
            distinct + num_words,
            seen_once + num_singletons,
        )
    return _TokenTotals(by_class, distinct, seen_once)


def _tag_blocks(corpus: TokenBlocks, lexicon: Lexicon) -> DataFrame:
    totals = _compute_token_totals(lexicon)
    row_schema = corpus.stored.schema["rows"].dataType.elementType
    cogrouped = corpus.to_shards.grouped(corpus.vocabularies()).cogroup(
        group_by_task(lexicon.words, lexicon.shards, "shard")
    )
    responses = cogrouped.applyInArrow(
        partial(_answer_word_lookups, corpus.to_blocks), PACKET_SCHEMA
    )
    tag_columns = StructType.fromDDL(_TAG_SCHEMA).names
    schema = StructType.fromDDL(_TAG_SCHEMA).add("row", row_schema)
    tagged = corpus.answered(
        responses, ["tokens", "rows"], partial(_tag_block, totals), schema
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in row_schema.names
        if name.lower() not in tag_columns
    )
    return tagged.select(*passthrough_columns, *tag_columns).withColumn(
        "train_tokens", lit(totals.by_class.sum())
    )


def _answer_word_lookups(
    route: Router, questions: pa.Table, known: pa.Table
) -> pa.Table:
    """Return each requested word's count and class packed into one integer, in request order."""
    release_memory()
    encoded_words, requests = receive(questions, 2)
    indices = (
        pc.index_in(
            decode_words(encoded_words.values),
            TokenizedTexts.split(known["word"]).array(),
        )
        .fill_null(-1)
        .to_numpy()
    )
    entries = np.append(
        known["count"].to_numpy() * MAX_CLASSES + known["word_class"].to_numpy(), RARE
    )[indices]
    return route.send(
        questions["task"][0].as_py() if len(questions) else 0,
        requests.carrying(entries),
    )


def _tag_block(
    totals: _TokenTotals, number: int, block: pa.StructScalar, answers: pa.Table
) -> pa.Table:
    entries = np.append(
        totals.by_class[END] * MAX_CLASSES + END, receive(answers)[0].values
    )
    counts, classes = np.divmod(entries, MAX_CLASSES)
    tokens = unpack(block["tokens"].as_py())
    offsets = np.append(0, np.flatnonzero(tokens == END_TOKEN) + 1)

    oov_mass = totals.seen_once + 1
    class_sizes = np.maximum(
        totals.by_class + oov_mass * (np.arange(len(totals.by_class)) == RARE), 1
    )
    weights = np.where(counts > 0, counts, oov_mass / (totals.distinct + 1))
    emission_probs = np.where(classes == END, 1, weights / class_sizes[classes])
    unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
        totals.by_class.sum() + UNIGRAM_SMOOTHING * (totals.distinct + 1)
    )
    sums = {
        name: np.add.reduceat(values[tokens], offsets[:-1])
        for name, values in (
            ("n_known", np.sign(counts)),
            ("unigram_score", np.log10(unigram_probs)),
            ("emission_score", np.log10(emission_probs)),
        )
    }
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(classes.astype(np.uint8)[tokens]),
    ]
    sequences = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.table(
        {
            "n_tokens": np.diff(offsets),
            **sums,
            "classes": sequences,
            "row": block["rows"].values,
        }
    )


def _encode_ngrams(
    sequences: pa.Array, num_classes: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram ending at each token, and the text offsets. Histories are padded with `END`."""
    data, offsets = flatten_to_bytes(sequences)
    ngrams = np.zeros(len(data), np.int64)
    for lag in reversed(range(order)):
        lagged = np.roll(data, lag)
        lagged[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = END
        ngrams *= num_classes
        ngrams += lagged
    return ngrams, offsets
