"""Substring deduplication, using a count-min sketch to filter out unique windows before exact grouping.

1. Each document block counts its windows in a sparse partial sketch.
2. The partial sketches are summed. The merged sketch's width grows with the corpus, so it is partitioned
   into stripes owned by different tasks; it is never collected to the driver or broadcast.
3. A window's estimated count is the minimum of its counters, which is never below its true count. Only
   windows with an estimate of two or more are hashed to a 128-bit digest and grouped by it.
4. Every occurrence after the first is sent back to its block, which removes the covered words.

Each block deduplicates locally first, so even the most frequent window is shuffled only once per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from carestrata.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    sort_block,
    choose_partition_count,
)
from carestrata.llm.routing import FAN_OUT, PACKET_SCHEMA, Message, Router, receive
from carestrata.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    merge_covered_spans,
    release_memory,
    splitmix64,
)

_COUNTERS_PER_STRIPE = 2**25
# Counters saturate at this value, since all that matters is whether a window occurs more than once.
_REPEAT_THRESHOLD = 2
_NULL_ID_SENTINEL = 2**63 - 1

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE))
_DIGEST_BYTES = 16
_ADDED_COLUMNS_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


@dataclass(frozen=True)
class SketchShape:
    """Count-min sketch dimensions: `depth` rows, each split into `stripes` stripes of `stripe_width` counters."""

    depth: int
    stripes: int
    stripe_width: int

    @property
    def parts(self) -> int:
        return self.depth * self.stripes

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return (
            splitmix64(hashes, row) % np.uint64(self.stripes * self.stripe_width)
        ).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    depth: int = 2,
    counters_per_byte: float = 1.5,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from `docs` every word covered by a window that duplicates an earlier window.

    A window is earlier if it has a smaller `doc_id` or starts earlier in the same text. Duplicates are
    detected on the original input. Words are split on ASCII whitespace and compared without normalization.
    The remaining `text` keeps its original whitespace. Adds the columns `n_words`, `n_removed` and
    `removed_spans` (0-based, half-open word ranges).

    No rows are dropped. A null text stays null, a text shorter than one window is unchanged, and a fully
    duplicated text becomes empty. Null ids sort last. Rows with the same id are ordered deterministically,
    so one copy of a duplicate row keeps its text. Texts are never truncated, and empty input produces no rows.

    `depth`, `counters_per_byte` (the sketch width), `block_bytes` and `fan_out` only affect performance.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    router = Router(blocks.count, fan_out)
    candidates = find_candidate_windows(
        blocks,
        _choose_sketch_shape(docs, blocks, depth, counters_per_byte),
        window_words,
        fan_out,
    )
    duplicates = router.grouped(candidates).applyInArrow(
        lambda shard: _find_later_occurrences(router, shard), PACKET_SCHEMA
    )
    cogrouped = blocks.grouped().cogroup(router.grouped(duplicates))
    return blocks.restored(
        cogrouped.applyInArrow(
            partial(_remove_duplicate_windows, window_words),
            blocks.schema_with(_ADDED_COLUMNS_SCHEMA),
        )
    )


def find_candidate_windows(
    blocks: DocumentBlocks,
    shape: SketchShape,
    window_words: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find the windows that the merged sketch estimates to be repeated. There are no false negatives.

    Returns packets addressed to as many shards as there are blocks, with four messages: the windows' digests,
    their document ids, their start positions, and the start positions of duplicates found within the block.
    """
    stripe_router = Router(shape.parts, fan_out)
    block_router = Router(blocks.count, fan_out)
    sketches = blocks.grouped().applyInArrow(
        lambda block: _build_block_sketch(shape, window_words, stripe_router, block),
        PACKET_SCHEMA,
    )
    repeat_flags = stripe_router.grouped(sketches).applyInArrow(
        lambda stripe: _merge_stripe(shape, block_router, stripe), PACKET_SCHEMA
    )
    cogrouped = blocks.grouped().cogroup(block_router.grouped(repeat_flags))
    return cogrouped.applyInArrow(
        partial(_digest_candidates, shape, window_words, block_router), PACKET_SCHEMA
    )


def _choose_sketch_shape(
    docs: DataFrame, blocks: DocumentBlocks, depth: int, counters_per_byte: float
) -> SketchShape:
    width = max(1, math.ceil(blocks.text_bytes * counters_per_byte))
    num_stripes = choose_partition_count(docs.sparkSession, width, _COUNTERS_PER_STRIPE)
    return SketchShape(depth, num_stripes, math.ceil(width / num_stripes))


def _build_block_sketch(
    shape: SketchShape, window_words: int, route: Router, block: pa.Table
) -> pa.Table:
    """Send the block's non-zero counters to their stripes, each as a delta-encoded offset plus a repeat bit."""
    release_memory()
    hashes = TokenizedTexts.split(block["text"]).window_hashes(window_words)

    def encode_row(row: int) -> Message:
        cells, counts = np.unique(shape.cells(hashes, row), return_counts=True)
        stripes = cells // shape.stripe_width
        deltas = Message.to(
            row * shape.stripes + stripes,
            (cells - stripes * shape.stripe_width).astype(np.uint32),
        ).gaps()
        return deltas.carrying(2 * deltas.values + (counts >= _REPEAT_THRESHOLD))

    return route.send(
        block["block"][0].as_py(),
        Message(*map(np.concatenate, zip(*map(encode_row, range(shape.depth))))),
    )


def _merge_stripe(shape: SketchShape, route: Router, sketches: pa.Table) -> pa.Table:
    """Sum one stripe's counters and reply to each block with which of its counters reached the repeat threshold."""
    (counters,) = receive(sketches)
    cells = counters.carrying(counters.values >> 1).sums()
    merged = np.zeros(shape.stripe_width, np.uint8)
    sorted_cells = np.sort(cells)
    merged[cells] = 1 + (counters.values & 1)
    merged[sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]] = _REPEAT_THRESHOLD
    return route.send(
        sketches["task"][0].as_py(),
        counters.carrying(merged[cells] == _REPEAT_THRESHOLD),
    )


def _estimate_repeat_mask(
    shape: SketchShape, hashes: np.ndarray, verdicts: pa.Table
) -> np.ndarray:
    repeat_flags = receive(verdicts)[0].values.astype(bool)
    repeated = np.ones(len(hashes), bool)
    for row in range(shape.depth):
        cells = shape.cells(hashes, row)
        sent_cells, _ = np.unique(cells, return_counts=True)
        row_flags, repeat_flags = np.split(repeat_flags, [len(sent_cells)])
        repeated[repeated] = pc.is_in(
            cells[repeated], pa.array(sent_cells[row_flags])
        ).to_numpy(zero_copy_only=False)
    return repeated


def _digest_candidates(
    shape: SketchShape,
    window_words: int,
    route: Router,
    block: pa.Table,
    verdicts: pa.Table,
) -> pa.Table:
    release_memory()
    docs = sort_block(block.select(["block", "doc_id", "text"]))
    words = TokenizedTexts.split(docs["text"])
    repeated = _estimate_repeat_mask(shape, words.window_hashes(window_words), verdicts)
    starts = words.window_starts(window_words)[repeated]
    windows = words.phrases(starts, starts + window_words)
    digests = (
        np.fromiter(map(xxhash.xxh3_128_digest, windows), "S16", len(starts))
        .view(np.uint64)
        .reshape(-1, 2)
    )
    doc_ids = (
        docs["doc_id"]
        .cast(pa.int64())
        .fill_null(_NULL_ID_SENTINEL)
        .to_numpy()[words.owners_of(starts)]
    )

    release_memory()
    block_id = block["block"][0].as_py()
    is_local_duplicate = _duplicate_mask(digests)
    shard_ids = (digests[:, 0] % route.receivers).astype(
        np.min_scalar_type(route.receivers)
    )
    order = np.flatnonzero(~is_local_duplicate)[
        np.argsort(shard_ids[~is_local_duplicate], kind="stable")
    ]
    candidates = Message.to(shard_ids[order], starts[order])
    return route.send(
        block_id,
        candidates.carrying(digests[order].ravel().view(np.uint8), _DIGEST_BYTES),
        candidates.carrying(doc_ids[order]).gaps(),
        candidates.gaps(),
        Message.to(
            np.full(is_local_duplicate.sum(), block_id), starts[is_local_duplicate]
        ).gaps(),
    )


def _find_later_occurrences(route: Router, candidates: pa.Table) -> pa.Table:
    """Group one shard's windows by digest and send each block the start positions of its duplicate windows."""
    digests, doc_ids, starts, local_duplicates = receive(candidates, 4)
    order = np.argsort(doc_ids.sums(), kind="stable")
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = _duplicate_mask(
        digests.values.view(np.uint64).reshape(-1, 2)[order]
    )
    replies = Message.to(
        np.repeat(starts.addresses, starts.lengths)[is_duplicate],
        starts.sums()[is_duplicate],
    )
    return route.send(candidates["task"][0].as_py(), replies.gaps(), local_duplicates)


def _remove_duplicate_windows(
    window_words: int, block: pa.Table, later: pa.Table
) -> pa.Table:
    release_memory()
    docs = sort_block(block)
    words = TokenizedTexts.split(docs["text"])
    starts = np.sort(np.concatenate([msg.sums() for msg in receive(later, 2)]))
    spans = merge_covered_spans(words, starts, starts + window_words)
    texts = docs["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(docs), np.int64)
    for row in np.flatnonzero(spans.value_lengths().to_numpy()).tolist():
        doc_spans = [(span["start"], span["stop"]) for span in spans[row].as_py()]
        texts[row], n_removed[row] = _remove_spans(texts[row], doc_spans), sum(
            stop - start for start, stop in doc_spans
        )
    deduped = pa.array(texts, pa.binary()).view(pa.string())
    columns = dict(zip(docs.column_names, docs.columns))
    return pa.table(
        columns
        | {
            "text": deduped,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": spans,
        }
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in `spans` and their trailing whitespace. A span ending the text also loses its leading one."""
    is_word_byte = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(
        np.flatnonzero(is_word_byte[1:] > is_word_byte[:-1]), len(text)
    )
    bounds = [0, *word_offsets[np.ravel(spans)].tolist(), len(text)]
    remaining = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining.rstrip(WHITESPACE) if bounds[-2] == len(text) else remaining


def _duplicate_mask(digests: np.ndarray) -> np.ndarray:
    """Return a mask of the digests (rows of two 64-bit halves) that duplicate an earlier digest."""
    digest_array = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())]
    )
    # Dictionary indices are assigned in order of first appearance, so only a new value raises the running maximum.
    return (
        np.diff(
            np.maximum.accumulate(digest_array.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        == 0
    )
