"""Learn word classes for a full vocabulary by exchange clustering (Kneser and Ney, Eurospeech 1993).

The objective follows Brown et al. (Computational Linguistics 1992): find the classes that maximize the
corpus likelihood under a class bigram model. The vocabulary is sharded as in Uszkoreit and Brants
(ACL 2008). A sweep visits every word once and is divided into steps. Each step updates a hash-selected
subset of the vocabulary, the active words, in parallel:

1. the shards send each corpus block the class assignments of its words;
2. the blocks count class bigrams and the classes adjacent to each active word;
3. the shards aggregate the counts and move each active word to the class with the highest likelihood gain.

The most frequent words are seeded with one class each, and all others start in `RARE`. A word outside
`RARE` incurs a fixed likelihood penalty, so words with too little context stay there and teach the model
where to expect out-of-vocabulary words. Only the class bigram table is collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, posexplode

from carestrata.llm.blocks import choose_partition_count
from carestrata.llm.routing import (
    GROUPS_PER_PARTITION,
    MAX_PARTITIONS,
    PACKET_SCHEMA,
    Message,
    Router,
    pack,
    receive,
    unpack,
)
from carestrata.llm.token_blocks import TokenBlocks, decode_words
from carestrata.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    lengths_to_offsets,
    release_memory,
    splitmix64,
)
from carestrata.sources.scratch import IterationState, materialize
from carestrata.sources.session_catalog import materialize_bucketed

END, RARE, FIRST_LEARNED = 0, 1, 2
MAX_CLASSES = 256

_MOVE_BATCH_SIZE = 2**12
_SHARD_SCHEMA = "task LONG, words BINARY, counts BINARY, draws BINARY, users ARRAY<BINARY>, commonest ARRAY<ARRAY<LONG>>"
_STATE_SCHEMA = f"{PACKET_SCHEMA}, classes BINARY"
_BIGRAM_COUNT_SCHEMA = f"{PACKET_SCHEMA}, pairs ARRAY<BIGINT>"


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary with learned word classes.

    `words` has one `(shard, word, count, word_class)` row per word in the training texts, and `texts` is
    the number of those texts. `likelihoods` holds the per-token log-likelihood gain over a model without
    classes, in nats, measured before each sweep and after the last.
    """

    words: DataFrame
    shards: int
    classes: int
    texts: int
    likelihoods: tuple[float, ...]


@dataclass(frozen=True)
class _ExchangeClustering:
    """Executor-side clustering operations. Results do not depend on how the corpus and vocabulary are partitioned."""

    classes: int
    turns: int
    to_shards: Router
    to_blocks: Router

    def begin(self, seed_words: list[list[int]], shard: pa.Table) -> pa.Table:
        """Build the initial state, assigning each `(count, hash)` in `seed_words` its own class."""
        counts, hashes = (_unpack_column(shard, name) for name in ("counts", "draws"))
        assignments = np.full(len(counts), RARE)
        for class_id, (count, word_hash) in enumerate(seed_words, FIRST_LEARNED):
            assignments[(counts == count) & (hashes == word_hash)] = class_id
        return self._state(0, shard, assignments)

    def tally(
        self, block_id: int, block: pa.StructScalar, packets: pa.Table
    ) -> pa.Table:
        """Return the block's class bigram counts as `pairs`, plus packets of context counts for the active words."""
        (labels,), width = receive(packets), 2 * self.classes + 1
        tokens = unpack(block["tokens"].as_py())[: block["training_tokens"].as_py()]
        token_labels = np.append(2 * END, labels.values).astype(np.uint16)[tokens]
        token_classes = token_labels >> 1
        bigram_counts = np.bincount(
            np.roll(token_classes, 1) * self.classes + token_classes,
            minlength=self.classes**2,
        )

        key_offsets = (lengths_to_offsets(labels.lengths) + 1) * width
        token_ids = tokens.astype(
            np.min_scalar_type(max(key_offsets[-1], 2**31)), copy=False
        )
        keys, counts = np.unique(
            self._contexts(
                token_ids, token_classes, np.flatnonzero(token_labels & 1 > 0)
            ),
            return_counts=True,
        )
        lengths = np.diff(np.searchsorted(keys, key_offsets.astype(keys.dtype)))
        keys -= np.repeat(key_offsets[:-1].astype(keys.dtype), lengths)
        message = Message(labels.addresses[lengths > 0], lengths[lengths > 0], keys)
        outgoing = self.to_shards.send(
            block_id, message.gaps(), message.carrying(counts.astype(np.uint32))
        )
        return pa.concat_tables(
            [outgoing, pa.table({"pairs": [bigram_counts]})], promote_options="default"
        )

    def move(
        self, step: int, bigram_counts: np.ndarray, shard: pa.Table, incoming: pa.Table
    ) -> pa.Table:
        """Compute the shard's next state from its previous state and the blocks' context counts."""
        assignments = unpack(incoming["classes"].drop_null()[0].as_py()).astype(
            np.int64
        )
        width = 2 * self.classes + 1
        keys, counts = receive(incoming.filter(pc.is_valid(incoming["payload"])), 2)
        postings = _read_postings(shard)
        is_active = self._has_turn(step, shard)
        positions, contexts = np.divmod(keys.sums(), width)
        block_offsets = lengths_to_offsets(postings.lengths)[
            np.searchsorted(postings.addresses, keys.addresses)
        ]
        rows = (np.cumsum(is_active) - 1)[postings.values][
            np.repeat(block_offsets, keys.lengths) + positions.astype(np.int64)
        ]

        active_words = np.flatnonzero(is_active)
        batch_ids = (rows // _MOVE_BATCH_SIZE).astype(
            np.min_scalar_type(len(active_words) // _MOVE_BATCH_SIZE)
        )
        cells = rows % _MOVE_BATCH_SIZE * width + contexts.astype(np.int64)
        indices_by_batch = np.split(
            np.argsort(batch_ids, kind="stable"), np.cumsum(np.bincount(batch_ids))
        )
        for start, indices in zip(
            range(0, len(active_words), _MOVE_BATCH_SIZE), indices_by_batch
        ):
            words = active_words[start : start + _MOVE_BATCH_SIZE]
            context_counts = np.bincount(
                cells[indices], counts.values[indices], len(words) * width
            ).reshape(-1, width)
            gains = compute_exchange_gains(
                bigram_counts,
                assignments[words],
                *np.split(context_counts, [self.classes, width - 1], axis=1),
            )
            gains[:, FIRST_LEARNED:] -= class_penalty(self.classes)
            gains[np.arange(len(words)), assignments[words]] += 1e-6
            assignments[words] = RARE + gains[:, RARE:].argmax(axis=1)
        return self._state(step + 1, shard, assignments)

    def _contexts(
        self, tokens: np.ndarray, token_classes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Encode a key for each neighbour of the words at `positions`: left class, right class or self-bigram."""
        word_ids = tokens[positions]
        self_context = 2 * self.classes
        left_contexts = np.where(
            tokens[positions - 1] == word_ids,
            self_context,
            token_classes[positions - 1],
        )
        right_keys = (
            word_ids * (self_context + 1) + self.classes + token_classes[positions + 1]
        )
        return np.concatenate(
            [
                word_ids * (self_context + 1) + left_contexts,
                right_keys[tokens[positions + 1] != word_ids],
            ]
        )

    def _has_turn(self, step: int, shard: pa.Table) -> np.ndarray:
        sweep, step_in_sweep = divmod(step, self.turns)
        assigned_steps = splitmix64(
            _unpack_column(shard, "draws").astype(np.uint64), sweep
        ) % np.uint64(self.turns)
        return (assigned_steps == step_in_sweep) & (_unpack_column(shard, "counts") > 0)

    def _state(self, step: int, shard: pa.Table, assignments: np.ndarray) -> pa.Table:
        """Return a row with the shard's `classes`, plus packets that send them to the blocks.

        Each label sent holds a word's class, with the low bit set if the word is active in `step`.
        """
        shard_id = shard["task"][0].as_py()
        postings = _read_postings(shard)
        labels = (2 * assignments + self._has_turn(step, shard)).astype(np.uint16)
        outgoing = self.to_blocks.send(
            shard_id, postings.carrying(labels[postings.values])
        )
        state_row = pa.table(
            {"task": [shard_id], "classes": [pack(assignments.astype(np.uint8))]}
        )
        return pa.concat_tables([outgoing, state_row], promote_options="default")


def cluster_words(
    corpus: TokenBlocks,
    classes: int = 32,
    tolerance: float = 0.02,
    max_sweeps: int = 6,
    steps_per_sweep: int = 2,
) -> Lexicon:
    """Count every word in the training texts and assign it to one of `classes` classes, including `END` and `RARE`.

    Stops when a sweep gains less than `tolerance` nats per token, or after `max_sweeps`. Words updated in
    the same step do not see each other's moves, so a sweep can lower the likelihood, in which case it is
    rolled back. Raising `steps_per_sweep` improves stability at the cost of more passes. A word keeps its
    current class if that ties with the best one; other ties go to the lower class id. Frequency ties are
    broken by word hash.
    """
    if not FIRST_LEARNED < classes <= MAX_CLASSES:
        raise ValueError(f"classes must be from {FIRST_LEARNED + 1} to {MAX_CLASSES}")
    spark = corpus.stored.sparkSession
    num_shards = corpus.to_shards.receivers
    exchange = _ExchangeClustering(
        classes, steps_per_sweep, corpus.to_shards, corpus.to_blocks
    )
    vocab = corpus.to_shards.grouped(corpus.vocabularies()).applyInArrow(
        _build_shard_vocabulary, _SHARD_SCHEMA
    )
    bucketed_vocab = materialize_bucketed(
        vocab,
        "task",
        min(
            choose_partition_count(spark, num_shards, GROUPS_PER_PARTITION),
            MAX_PARTITIONS,
        ),
    )
    top_words = (
        bucketed_vocab.select(explode("commonest"))
        .orderBy(desc("col"))
        .limit(classes - FIRST_LEARNED)
    )
    shards = bucketed_vocab.drop("words", "commonest").groupBy("task")
    seed_words = [word for (word,) in top_words.collect()]

    state_store = IterationState()
    count_store = IterationState()
    best_store = IterationState()
    likelihoods = []
    state = state_store.store(
        shards.applyInArrow(
            lambda shard: exchange.begin(seed_words, shard), _STATE_SCHEMA
        )
    )
    for step in range(max_sweeps * steps_per_sweep + 1):
        label_packets = state.filter("classes IS NULL").drop("classes")
        block_counts = count_store.store(
            corpus.answered(
                label_packets,
                ["tokens", "training_tokens"],
                exchange.tally,
                _BIGRAM_COUNT_SCHEMA,
            )
        )
        bigram_counts = _count_class_bigrams(block_counts, classes)
        if step % steps_per_sweep == 0:
            likelihoods.append(mutual_information(bigram_counts))
            if likelihoods[-1] == max(likelihoods):
                best_assignments = best_store.store(_select_assignments(state))
            if len(likelihoods) > max_sweeps or (
                step and likelihoods[-1] - likelihoods[-2] < tolerance
            ):
                break
        count_packets = corpus.to_shards.deliver(
            block_counts.filter("task IS NOT NULL").drop("pairs")
        )
        cogrouped = shards.cogroup(
            count_packets.unionByName(
                _select_assignments(state), allowMissingColumns=True
            ).groupBy("task")
        )
        state = state_store.store(
            cogrouped.applyInArrow(
                lambda shard, incoming: exchange.move(
                    step, bigram_counts, shard, incoming
                ),
                _STATE_SCHEMA,
            )
        )

    entries = (
        bucketed_vocab.select("task", "words", "counts")
        .groupBy("task")
        .cogroup(best_assignments.groupBy("task"))
    )
    words = entries.applyInArrow(
        _entries, "shard BIGINT, word STRING, count BIGINT, word_class INT"
    )
    return Lexicon(
        materialize(words),
        num_shards,
        classes,
        int(bigram_counts[END].sum()),
        tuple(likelihoods),
    )


def class_penalty(classes: int) -> float:
    """Return the log-likelihood penalty for a word outside `RARE`.

    This is the maximum information carried by the two neighbours of a single occurrence.
    """
    return 2 * math.log(classes)


def mutual_information(bigram_counts: np.ndarray) -> float:
    """Return the mutual information of adjacent classes, which is the per-token log-likelihood up to a constant."""
    num_tokens = max(bigram_counts.sum(), 1)
    return float(
        (
            _nlogn_delta(0, bigram_counts).sum()
            - 2 * _nlogn_delta(0, bigram_counts.sum(axis=1)).sum()
        )
        / num_tokens
        + math.log(num_tokens)
    )


def compute_exchange_gains(
    bigram_counts: np.ndarray,
    assignments: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return, per word and class, the exact log-likelihood change from moving only that word to that class.

    `left_counts` and `right_counts` count each word's neighbours by class, excluding the word itself. The
    column vector `self_counts` counts how often it follows itself. Each word is removed from its class in
    `assignments` and then evaluated in every candidate class.
    """
    words = np.arange(len(assignments))
    class_counts = bigram_counts.sum(axis=1)
    diagonal_counts = left_counts + right_counts + self_counts
    word_counts = left_counts.sum(axis=1) + self_counts[:, 0]
    gains = -2 * _nlogn_deltas(class_counts, word_counts)
    nonzero = np.nonzero(diagonal_counts)
    gains[nonzero] += _nlogn_delta(
        bigram_counts.diagonal()[nonzero[1]], diagonal_counts[nonzero]
    )
    baseline = _nlogn_delta(
        bigram_counts[assignments, assignments] - diagonal_counts[words, assignments],
        diagonal_counts[words, assignments],
    )
    baseline -= 2 * _nlogn_delta(class_counts[assignments] - word_counts, word_counts)
    for table, side_counts, opposite_counts in (
        (bigram_counts, left_counts, right_counts),
        (bigram_counts.T, right_counts, left_counts),
    ):
        for neighbour_class, neighbour_counts in enumerate(side_counts.T):
            rows = np.flatnonzero(
                (neighbour_counts > 0) & (assignments != neighbour_class)
            )
            deltas = _nlogn_deltas(table[neighbour_class], neighbour_counts[rows])
            deltas[:, neighbour_class] = 0
            gains[rows] += deltas
            baseline[rows] += _nlogn_delta(
                table[neighbour_class, assignments[rows]] - neighbour_counts[rows],
                neighbour_counts[rows],
            )
        # Removing a word also subtracts its opposite-direction bigrams from the row of its current class.
        rows = np.flatnonzero(side_counts[words, assignments])
        gains[rows] += _nlogn_delta(
            table[assignments[rows]] - opposite_counts[rows],
            side_counts[rows, assignments[rows], None],
        )
    gains[words, assignments] = baseline
    return gains - baseline[:, None]


def _nlogn_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in `n log n` when `counts` grow by `increments`. Numerically stable for very large counts."""
    return increments * np.log(np.maximum(counts + increments, 1)) + counts * np.log1p(
        increments / np.maximum(counts, 1)
    )


def _nlogn_deltas(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Compute `_nlogn_delta` of all `counts` for each of `increments`, which has few distinct values."""
    distinct_increments = np.unique(increments, return_counts=True)[0]
    return _nlogn_delta(counts, distinct_increments[:, None]).take(
        np.searchsorted(distinct_increments, increments), axis=0
    )


def _select_assignments(state: DataFrame) -> DataFrame:
    return state.filter("classes IS NOT NULL").select("task", "classes")


def _count_class_bigrams(block_counts: DataFrame, classes: int) -> np.ndarray:
    totals = (
        block_counts.select(posexplode("pairs")).groupBy("pos").sum("col").toArrow()
    )
    cells, counts = (column.to_numpy() for column in totals.columns)
    return (
        np.bincount(cells, counts, classes**2).astype(float).reshape(classes, classes)
    )


def _build_shard_vocabulary(packets: pa.Table) -> pa.Table:
    """Build a shard's distinct words, their counts and its postings (`users`): each block's words as shard-local ids."""
    release_memory()
    word_bytes, counts = receive(packets, 2)
    encoded = decode_words(word_bytes.values).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    arrays = {
        "words": flatten_to_bytes(encoded.dictionary)[0],
        "counts": np.bincount(word_ids, counts.values).astype(np.int64),
        "draws": splitmix64(TokenizedTexts.split(encoded.dictionary).hashes()).astype(
            np.uint32
        ),
    }
    row = {name: pack(values) for name, values in arrays.items()} | {
        "users": [*map(pack, counts.carrying(word_ids))]
    }
    top_ids = np.lexsort((arrays["draws"], arrays["counts"]))[-MAX_CLASSES:]
    top_words = np.column_stack(
        [arrays["counts"][top_ids], arrays["draws"][top_ids]]
    ).tolist()
    return pa.Table.from_pylist(
        [{"task": packets["task"][0].as_py(), "commonest": top_words} | row]
    )


def _entries(shard: pa.Table, state: pa.Table) -> pa.Table:
    words = decode_words(_unpack_column(shard, "words"))
    counts = _unpack_column(shard, "counts")
    entries = {
        "shard": pa.repeat(shard["task"][0], len(words)),
        "word": pc.binary_slice(words, 0, -1).cast(pa.binary()).view(pa.string()),
        "count": counts,
        "word_class": _unpack_column(state, "classes").astype(np.int32),
    }
    return pa.table(entries).filter(counts > 0)


def _unpack_column(row: pa.Table, name: str) -> np.ndarray:
    return unpack(row[name][0].as_py())


def _read_postings(shard: pa.Table) -> Message:
    return Message(*map(unpack, shard["users"][0].as_py()))
