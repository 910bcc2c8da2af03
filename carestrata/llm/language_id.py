"""Language identification with a small byte-level convolutional neural network.

Filters of several widths are convolved over a fixed-length window of one-hot encoded bytes. Max pooling
and a ReLU feed a softmax over languages (Kim, EMNLP 2014). Each text is split into consecutive windows
that cover all of it, and their probabilities are averaged, weighted by window length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    octet_length,
    substring,
    when,
)

from carestrata.llm.sampling import MIN_LABEL_FRACTION, balanced_sample
from carestrata.llm.words import flatten_to_bytes, make_batched_text_udf, concat_ranges
from carestrata.sources.scratch import materialize

UNDETERMINED = "und"

_PADDING = 256
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class ByteCNN:
    """A byte-level CNN classifier. `kernels[offset, byte, filter]` is zero for offsets at or beyond the filter's width."""

    languages: tuple[str, ...]
    window_bytes: int
    kernels: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return byte ids indexed by (position, window), extended so the widest filter can start at the last byte."""
        positions = (
            starts + np.arange(self.window_bytes + len(self.kernels) - 1)[:, None]
        )
        return np.where(
            positions < ends,
            _LOWERCASE_TABLE[data.take(positions, mode="clip")],
            _PADDING,
        )

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution, indexed by (position, window, filter). On one-hot input it is a sum of row lookups."""
        feature_maps = self.kernels[0].take(windows[: self.window_bytes], axis=0)
        for offset in range(1, len(self.kernels)):
            feature_maps += self.kernels[offset].take(
                windows[offset : offset + self.window_bytes], axis=0
            )
        return feature_maps

    def pooled(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    docs: DataFrame,
    max_documents: int = 8_000,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    window_bytes: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> ByteCNN:
    """Train a network with Adam on the `text` and `lang` columns of a bounded sample of `docs`.

    The sample has up to `max_documents` documents, balanced across languages. It supplies windows for about
    `steps` batches, with each document contributing at least one, spread over its full text. Rows with a
    null language or no letters are ignored, and duplicate texts count once. If no rows remain, as with
    empty input, the network has no languages.
    """
    docs_with_letters = docs.filter(col("text").rlike(r"\p{L}"))
    training_df = docs_with_letters.selectExpr(
        "string(lang) AS lang", "xxhash64(text) AS key", "text"
    )
    sample = balanced_sample(
        materialize(training_df.drop("text").distinct()), "lang", "key", max_documents
    ).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )

    rng = np.random.default_rng(seed)
    kernel_mask = (
        np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width)
    )[:, None, :]
    num_filters = kernel_mask.shape[2]
    network = ByteCNN(
        tuple(languages),
        window_bytes,
        kernels=(
            rng.normal(0, 0.1, (max(widths), _PADDING + 1, num_filters)) * kernel_mask
        ).astype(np.float32),
        filter_bias=np.zeros(num_filters),
        weights=rng.normal(0, 0.1, (num_filters, len(languages))),
        bias=np.zeros(len(languages)),
    )
    if len(languages) > 1:
        doc_indices, positions = _plan_windows(
            labels, sample["share"].to_numpy(), steps * _BATCH_WINDOWS, rng
        )
        excerpts = _extract_windows(
            training_df,
            sample["key"].take(doc_indices),
            positions,
            window_bytes + max(widths) - 1,
        )
        _optimize_with_adam(
            network, kernel_mask, *flatten_to_bytes(excerpts), labels[doc_indices], rng
        )
    return network


def identify_languages(docs: DataFrame, network: ByteCNN) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full `text`, and `score`, its probability, to `docs`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the network has no
    languages. Ties go to the language that sorts first. Predictions depend only on `text`, so repeated rows
    get the same result. Empty input returns no rows, and existing columns with either name are replaced.
    """
    eligible_text = when(
        col("text").rlike(r"\p{L}") & lit(bool(network.languages)), col("text")
    )
    prediction = make_batched_text_udf(
        partial(_predict, network), "lang_pred STRING, score DOUBLE"
    )(eligible_text)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def compute_gradients(
    network: ByteCNN, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return gradients of the mean cross-entropy with respect to the kernels, filter biases, weights and biases."""
    feature_maps = network.responses(windows)
    pooled = network.pooled(feature_maps)
    logit_grads = network.probabilities(pooled)
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    filter_grads = (logit_grads @ network.weights.T) * (pooled > 0)

    # Max pooling backpropagates a filter's gradient only to the bytes at its maximum activation.
    max_positions = feature_maps.argmax(axis=0)
    window_indices = np.arange(len(labels))[:, None]
    kernel_grads = np.zeros(network.kernels.shape)
    for offset, grad in enumerate(kernel_grads):
        flat_indices = windows[max_positions + offset, window_indices] * grad.shape[
            1
        ] + np.arange(grad.shape[1])
        grad.flat = np.bincount(flat_indices.ravel(), filter_grads.ravel(), grad.size)
    return [
        kernel_grads,
        filter_grads.sum(axis=0),
        pooled.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]


def _plan_windows(
    labels: np.ndarray,
    corpus_shares: np.ndarray,
    target_windows: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each training window's index into the sample and its relative position in the text, from 0 to 1."""
    # Weight each language by the square root of its corpus share. The floor keeps very rare labels from being upweighted.
    sample_shares = np.bincount(labels)[labels] / len(labels)
    weights = np.sqrt(corpus_shares) / np.maximum(
        sample_shares, np.sqrt(MIN_LABEL_FRACTION)
    )
    counts = np.maximum(np.rint(target_windows * weights / weights.sum()), 1).astype(
        np.int64
    )
    doc_indices = np.repeat(np.arange(len(labels)), counts)
    return (
        doc_indices,
        (concat_ranges(np.zeros_like(counts), counts) + rng.random(len(doc_indices)))
        / counts[doc_indices],
    )


def _extract_windows(
    docs: DataFrame, keys: pa.Array, positions: np.ndarray, size: int
) -> pa.Array:
    """Extract `size` bytes for each key and relative position. Executors do the slicing, so full texts aren't collected."""
    plan_df = docs.sparkSession.createDataFrame(
        pa.table({"key": keys, "place": positions, "window": np.arange(len(keys))})
    )
    start = (
        floor(col("place") * (greatest(octet_length("text") - size, lit(0)) + 1)).cast(
            "int"
        )
        + 1
    )
    texts = (
        docs.select("key", "text")
        .join(broadcast(plan_df), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    excerpt = substring(col("text").cast("binary"), start, size).alias("excerpt")
    return (
        texts.join(broadcast(plan_df), "key")
        .select("window", excerpt)
        .toArrow()
        .sort_by("window")["excerpt"]
    )


def _optimize_with_adam(
    network: ByteCNN,
    kernel_mask: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    parameters = [network.kernels, network.filter_bias, network.weights, network.bias]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in parameters] for _ in range(2)
    )
    steps = -(-len(labels) // _BATCH_WINDOWS)
    for step, batch in enumerate(
        np.array_split(rng.permutation(len(labels)), steps), 1
    ):
        starts = offsets[batch]
        max_ends = offsets[batch + 1]
        # Randomly truncate some windows to simulate very short texts.
        ends = np.minimum(
            max_ends, starts + rng.integers(4, 4 * network.window_bytes + 1, len(batch))
        )
        grads = compute_gradients(
            network, network.windows(data, starts, ends), labels[batch]
        )
        grads[0] *= kernel_mask
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, first_moment, second_moment in zip(
            parameters, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)


def _predict(network: ByteCNN, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // network.window_bytes)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(window_counts), window_counts)
        * network.window_bytes
    )
    ends = offsets[text_indices + 1]
    window_weights = (
        np.minimum(ends - starts, network.window_bytes) / lengths[text_indices]
    )

    # The first column (`UNDETERMINED`) stays 0, so argmax selects it only for texts with no windows.
    scores = np.zeros((len(texts), 1 + len(network.languages)))
    for batch_start in range(0, len(text_indices), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        pooled = network.pooled(
            network.responses(network.windows(data, starts[batch], ends[batch]))
        )
        np.add.at(
            scores[:, 1:],
            text_indices[batch],
            network.probabilities(pooled) * window_weights[batch, None],
        )
    predictions = pa.array([UNDETERMINED, *network.languages]).take(
        scores.argmax(axis=1)
    )
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores.max(axis=1).round(9))], ["lang_pred", "score"]
    )
