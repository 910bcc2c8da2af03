"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, document `a` is preferred to `b` with probability
`sigmoid(strength(a) - strength(b))`. Strength is linear in the text features, so fitting reduces to logistic
regression on feature differences. Preferences do not determine an intercept, so the rejection
threshold is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from carestrata.llm.sampling import balanced_sample
from carestrata.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    make_batched_text_udf,
    splitmix64,
)
from carestrata.sources.scratch import materialize

MIN_KEEP_SCORE = 0.3
PAIRING_ROUNDS = 8

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    bytes([*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F]),
)
_BYTE_CLASS_TABLE = np.array(
    [[code in byte_class for byte_class in _BYTE_CLASSES] for code in range(256)], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 8

# Strengths are clipped and quantized, so their exact histogram has a bounded size.
_STEPS_PER_UNIT = 1_024
_MAX_STRENGTH = 64
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear model that computes a text's strength as `(features - centre) @ weights`."""

    centre: np.ndarray
    weights: np.ndarray

    def strength(self, text: str | Column) -> Column:
        """Predict the strength of `text`, treating null as an empty string."""
        return make_batched_text_udf(
            partial(_predict_strengths, self.centre, self.weights), "DOUBLE"
        )(text)


@dataclass(frozen=True)
class RejectionThreshold:
    """The `strength` below which documents are rejected, and its `quantile` in the corpus."""

    quantile: float
    strength: float

    def score(self, strength: Column) -> Column:
        """Map strength to an increasing score from 0 to 1 that equals `MIN_KEEP_SCORE` at the threshold."""
        return 1 / (
            1 + exp(self.strength - strength) * (1 - MIN_KEEP_SCORE) / MIN_KEEP_SCORE
        )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 10_000,
) -> DataFrame:
    """Return `(doc_id, strength, score, predicted)` for every row of `docs`; `predicted` is 1 for rows to keep.

    `labels` has `doc_id` and a `quality` of 0 or 1. The ranker is fitted on at most `max_labelled`
    documents, then the lowest-scoring `reject_share` of all documents is rejected. This defaults to the fraction
    of labelled documents with quality 0, so set it explicitly if the labels are not representative of `docs`.

    Scores depend only on the text, which is never truncated, so identical texts and duplicate rows tie. Null
    text is treated as empty. Other columns are ignored, and empty input returns no rows. Labels that are null,
    match no document or conflict with each other are ignored. Unless both classes are present, the ranker
    cannot be trained and all documents are kept.
    """
    _, strengths, threshold = _train(docs, labels, reject_share, max_labelled)
    scored = strengths.withColumn("score", threshold.score(col("strength")))
    return scored.withColumn("predicted", (col("score") >= MIN_KEEP_SCORE).cast("int"))


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 10_000,
) -> DataFrame:
    """Filter `docs` to the rows that `classify` would keep. Texts are rescored to avoid shuffling them."""
    ranker, _, threshold = _train(docs, labels, reject_share, max_labelled)
    return docs.filter(threshold.score(ranker.strength("text")) >= MIN_KEEP_SCORE)


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 10_000, rounds: int = PAIRING_ROUNDS
) -> DataFrame:
    """Build `(winner, loser)` id pairs. Each round pairs every sampled document with one of the opposite class."""
    sample = balanced_sample(
        labels.select("doc_id", "quality"), "quality", "doc_id", max_labelled
    ).toArrow()
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    is_positive = sample["quality"].to_numpy() == 1
    positive_ids = ids[is_positive]
    negative_ids = ids[~is_positive]
    pairs_per_round = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        np.concatenate(
            [
                np.resize(rng.permutation(class_ids), pairs_per_round)
                for _ in range(rounds)
            ]
        )
        for class_ids in (positive_ids, negative_ids)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    ridge: float = 1e-3,
) -> Ranker:
    """Minimise the mean logistic loss over at most `max_pairs` `(winner, loser)` pairs using Newton's method."""
    valid_pairs = preferences.select("winner", "loser").dropna()
    sampled_pairs = (
        valid_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    )
    pair_ids = np.stack(
        [
            sampled_pairs[name].to_numpy().astype(np.int64)
            for name in ("winner", "loser")
        ]
    )
    training_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )
    feature_table = (
        docs.select("doc_id", "text")
        .join(broadcast(training_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            make_batched_text_udf(_extract_feature_lists, "ARRAY<DOUBLE>")(
                "text"
            ).alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker(np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES))
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    feature_std = np.maximum(features.std(axis=0), 0.02)
    weights = _minimise_loss(
        (features[winners] - features[losers]) / feature_std, ridge
    )
    return Ranker(features.mean(axis=0), weights / feature_std)


def compute_threshold(strengths: DataFrame, reject_share: float) -> RejectionThreshold:
    """Compute the exact `reject_share` quantile of the `strength` column. Documents tied at the cutoff are kept."""
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    if not len(histogram):
        return RejectionThreshold(0.0, 0.0)
    values, counts = (column.to_numpy() for column in histogram.columns)
    quantiles = (np.cumsum(counts) - counts) / counts.sum()
    gaps = np.diff(values, prepend=values[0] - 2)
    cutoff_index = np.searchsorted(quantiles, reject_share, side="right") - 1
    return RejectionThreshold(
        float(quantiles[cutoff_index]),
        float(values[cutoff_index] - gaps[cutoff_index] / 2),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering byte class frequencies, length, word length and repetition."""
    data, offsets = flatten_to_bytes(texts)
    byte_class_ratios = np.zeros((len(texts), len(_BYTE_CLASSES)))
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        text_bytes = data[offsets[row] : offsets[row + 1]]
        byte_class_ratios[row] = (
            np.bincount(text_bytes, minlength=256) @ _BYTE_CLASS_TABLE / len(text_bytes)
        )

    words = TokenizedTexts.split(texts, lower=True)
    word_counts = np.maximum(words.counts, 1)
    text_indices = words.owners()
    word_length = np.log1p(np.diff(words.starts[words.bounds]) / word_counts)
    short_words = np.bincount(
        text_indices[np.diff(words.starts) <= 4], minlength=len(texts)
    )
    word_repeats, top_word_counts = _count_repetitions(
        text_indices, words.hashes(), len(texts)
    )
    trigram_repeats, _ = _count_repetitions(
        text_indices[words.window_starts(3)],
        splitmix64(words.window_hashes(3)),
        len(texts),
    )
    word_ratios = [
        count / word_counts
        for count in (short_words, word_repeats, top_word_counts, trigram_repeats)
    ]
    word_length_deviation = np.abs(word_length - math.log(7))
    return np.column_stack(
        [
            np.sqrt(byte_class_ratios),
            np.log(word_counts),
            word_counts**-0.5,
            word_length,
            word_length_deviation,
            *word_ratios,
        ]
    )


def _train(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_labelled: int
) -> tuple[Ranker, DataFrame, RejectionThreshold]:
    valid_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .drop("highest")
    )
    ranker = fit_ranker(
        docs,
        preferences_from_labels(valid_labels, max_labelled),
        max_pairs=max_labelled * PAIRING_ROUNDS,
    )
    strengths = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    if reject_share is None:
        reject_share = valid_labels.agg(avg(1 - col("quality"))).first()[0] or 0.0
    return ranker, strengths, compute_threshold(strengths, reject_share)


def _minimise_loss(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).mean()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = ridge * weights - error_probs @ feature_diffs / len(feature_diffs)
        hessian = (
            (feature_diffs.T * (error_probs * (1 - error_probs)))
            @ feature_diffs
            / len(feature_diffs)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _count_repetitions(
    text_indices: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate hashes and the count of the most frequent hash."""
    keys, counts = np.unique(
        (text_indices << 40) | (hashes >> np.uint64(24)).view(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, counts - 1, texts), max_counts


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _NUM_FEATURES, extract_text_features(texts).ravel()
    )


def _predict_strengths(
    centre: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    raw_strengths = ((extract_text_features(texts) - centre) * weights).sum(axis=1)
    return pa.array(
        np.rint(raw_strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH) * _STEPS_PER_UNIT)
        / _STEPS_PER_UNIT
    )
