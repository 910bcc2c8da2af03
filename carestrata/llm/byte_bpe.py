"""Byte-level BPE encoding and decoding from a rank file, using a hierarchical-bitmap merge queue."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from carestrata.llm import unicode_classes
from carestrata.llm.bpe_merges import MergeTable, Ranks, merge_pre_tokens, tokens_by_id
from carestrata.llm.words import (
    flatten_to_bytes,
    lengths_to_offsets,
    make_batched_text_udf,
    release_memory,
    iter_text_batches,
)

# The pre-tokenization regex that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens are deduplicated within each batch of this size, so each is merged once per batch.
_BATCH_BYTES = 10 * 2**20
_ROWS_PER_DECODE = 256


def read_ranks(path: str) -> Ranks:
    """Read a `.tiktoken` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def compile_split_pattern(spark: SparkSession) -> re.Pattern:
    """Compile `SPLIT_PATTERN` with its character classes expanded for `unicode_classes.UNICODE_VERSION`."""
    letter, number, space = (
        unicode_classes.members(spark, name) for name in ("L", "N", "White_Space")
    )
    run_pattern = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|{run_pattern}")


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a `token_ids` column that encodes `text` without truncation. `ranks` must cover all 256 bytes.

    Each match of `SPLIT_PATTERN` is encoded separately, and special tokens are treated as ordinary text.
    Null and empty texts produce no tokens. Rows are encoded independently, regardless of document ids or
    duplicates, and empty input returns no rows. An existing `token_ids` column is overwritten; all other
    columns are preserved.
    """
    table_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(MergeTable.of(ranks))
    )
    pattern = compile_split_pattern(docs.sparkSession)
    encode_udf = make_batched_text_udf(
        lambda texts: _encode(MergeTable(**table_broadcast.value), pattern, texts),
        "ARRAY<INT>",
        _BATCH_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is binary because the result may not be valid UTF-8.

    The result is null if the array is null, or contains a null or an id missing from `ranks`.
    """
    tokens_broadcast = df.sparkSession.sparkContext.broadcast(tokens_by_id(ranks))

    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(tokens_broadcast.value, batch)
                for batch in _iter_decode_batches(ids)
            ]
        )

    return df.withColumn("decoded", arrow_udf(decode_ids, "BINARY")("token_ids"))


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode in a single pass, so token ids are transferred between Python and Spark only once.

    Returns `doc_id`, `token_ids`, `decoded` and `packed_ids`. The last holds the ids as little-endian
    unsigned 32-bit integers, the format that training jobs memory-map. Other columns are dropped.

    All rows are preserved, including duplicates and rows with a null id. Texts are never truncated.
    A null or empty text produces no token ids and decodes to empty bytes. Empty input returns no rows.
    """
    table_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(MergeTable.of(ranks))
    )
    pattern = compile_split_pattern(docs.sparkSession)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = MergeTable(**table_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            encoded = (
                _encode(table, pattern, texts)
                for texts in iter_text_batches(batch["text"], _BATCH_BYTES)
            )
            for ids in chain.from_iterable(map(_iter_decode_batches, encoded)):
                packed = pa.array(
                    [
                        row_ids.values.to_numpy().astype("<u4").tobytes()
                        for row_ids in ids
                    ],
                    pa.binary(),
                )
                columns = {
                    "token_ids": ids,
                    "decoded": _decode(table.tokens, ids),
                    "packed_ids": packed,
                }
                yield pa.record_batch({"doc_id": doc_ids[: len(ids)]} | columns)
                doc_ids = doc_ids[len(ids) :]

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        encode_and_decode,
        "doc_id BIGINT, token_ids ARRAY<INT>, decoded BINARY, packed_ids BINARY",
    )


def independent_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries, returning the runs and each text's offset into them.

    A boundary is a space adjacent to a visible ASCII character. Most runs are a single word and most
    words repeat, so after deduplication the regex only has to scan a small fraction of the input.
    """
    data, offsets = flatten_to_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    next_is_visible = np.append(is_visible[1:], [False, False])[: len(data) + 1]
    next_is_visible[offsets - 1] = False
    is_boundary = np.append(data == 0x20, False) & (
        np.append(False, is_visible) | next_is_visible
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, offsets)


def _encode(table: MergeTable, pattern: re.Pattern, texts: pa.Array) -> pa.Array:
    run_batches, text_offsets = zip(*map(independent_runs, iter_text_batches(texts)))
    runs = _dictionary_encode(pa.concat_arrays(run_batches))
    batch_offsets = lengths_to_offsets(list(map(len, run_batches))).tolist()
    del run_batches

    pre_tokens_by_run = pa.concat_arrays(
        [
            _pre_tokenize(pattern, batch)
            for batch in iter_text_batches(runs.dictionary, 2**16)
        ]
    )
    pre_tokens = _dictionary_encode(pre_tokens_by_run.flatten())
    ids_by_pre_token = merge_pre_tokens(table, pre_tokens.dictionary)
    release_memory()
    ids_by_run = _gather_and_concat(
        ids_by_pre_token, pre_tokens.indices, pre_tokens_by_run.offsets
    )
    batch_ranges = zip(batch_offsets, batch_offsets[1:], text_offsets)
    return pa.concat_arrays(
        [
            _gather_and_concat(ids_by_run, runs.indices[start:end], offsets)
            for start, end, offsets in batch_ranges
        ]
    )


def _dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode `values`, releasing memory before and after as the hash table is several times their size."""
    release_memory()
    encoded = values.dictionary_encode()
    release_memory()
    return encoded


def _pre_tokenize(pattern: re.Pattern, runs: pa.Array) -> pa.Array:
    split = pattern.findall
    return pa.array(
        [split(run.decode(errors="replace")) for run in runs.to_numpy(False)],
        pa.list_(pa.string()),
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate them within each group delimited by `group_offsets`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(group_offsets), gathered.values
    )


def _iter_decode_batches(ids: pa.Array) -> Iterator[pa.Array]:
    return (
        ids[start : start + _ROWS_PER_DECODE]
        for start in range(0, max(len(ids), 1), _ROWS_PER_DECODE)
    )


def _decode(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode lists of ids to bytes. `tokens` is indexed by id and ends with a null sentinel for unknown ids."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((flat_ids < 0) | (flat_ids >= len(tokens)), len(tokens) - 1, flat_ids)
    )
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    unknown_positions = np.flatnonzero(token_bytes.is_null().to_numpy(False))
    is_invalid = ids.is_null().to_numpy(False) | (
        np.diff(np.searchsorted(unknown_positions, row_offsets)) > 0
    )
    data, offsets = flatten_to_bytes(token_bytes)
    byte_offsets = offsets[row_offsets].tolist()
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ],
        pa.binary(),
        mask=is_invalid,
    )
