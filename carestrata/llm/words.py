"""Vectorized executor-side utilities that represent text batches as flat byte and word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2**20
WORD_BATCH_SIZE = 2**14

_SPACE = ord(" ")
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed from 0 across the whole batch.

    `line` is a buffer of all words, with a single space before and after each. Word `i` begins at byte
    offset `starts[i]`, and a final sentinel entry marks where the next word would begin. Text `t` spans
    the word indices from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    line: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize on runs of `separators`, which always include the space. `lower` affects only ASCII letters."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        raw, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(_to_binary_array(texts), empty, space)
        )
        translation = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            raw.tobytes().translate(translation.lower() if lower else translation),
            np.uint8,
        )
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        line = b" " + data[in_word | prev_in_word].tobytes()
        starts = np.flatnonzero(np.frombuffer(line, np.uint8) == _SPACE) + 1
        return cls(
            line,
            starts,
            np.searchsorted(np.flatnonzero(in_word > prev_in_word), offsets),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def owners_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words of each `[start, stop)` range, building them in batches to limit memory."""
        line = self.line
        byte_starts = self.starts[word_starts]
        byte_ends = self.starts[word_stops] - 1
        batches = (
            slice(offset, offset + WORD_BATCH_SIZE)
            for offset in range(0, len(word_starts), WORD_BATCH_SIZE)
        )
        return chain.from_iterable(
            [
                line[start:end]
                for start, end in zip(
                    byte_starts[batch].tolist(), byte_ends[batch].tolist()
                )
            ]
            for batch in batches
        )

    def array(self) -> pa.Array:
        """Return the words, each with its trailing space, as a zero-copy view of `line`."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.line)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. Distinct words can collide."""
        uint64_view = sliding_uint64_view(self.line)
        byte_starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = uint64_view[byte_starts] << (8 * np.maximum(8 - lengths, 0)).view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] += splitmix64(
            uint64_view[byte_starts[long_words] + lengths[long_words] - 8]
        )
        return splitmix64(hashes + lengths.view(np.uint64))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a rolling polynomial hash for each window in `window_starts(width)`."""
        powers = np.full(len(self), _GOLDEN_GAMMA, np.uint64).cumprod()
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        inverse_powers = np.full(
            len(self), pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()
        word_starts = self.window_starts(width)
        return (
            prefix_sums[word_starts + width] - prefix_sums[word_starts]
        ) * inverse_powers[word_starts]


def make_batched_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies `func` to batches of whole texts of about `batch_bytes` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )

    return arrow_udf(apply, return_type)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, of about `batch_bytes` bytes unless a single text is longer."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = (np.flatnonzero(np.diff(end_offsets // batch_bytes)) + 1).tolist()
    for start, end in zip([0, *split_points], [*split_points, len(texts)]):
        yield texts[start:end]


def release_memory() -> None:
    """Release unused memory to the OS before a memory-intensive step.

    The Arrow and NumPy allocators each retain freed memory, and neither can reuse the other's. Python
    workers are reused across tasks, so a worker would otherwise hold both allocators' peak usage at once.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = _to_binary_array(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded past the end of `data`."""
    return np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on all input bits."""
    values = values + np.uint64(_GOLDEN_GAMMA * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def merge_covered_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges into `(start, stop)` spans per text, relative to that text."""
    order = np.argsort(starts, kind="stable")
    starts, max_stops = starts[order], np.maximum.accumulate(stops[order])
    text_indices = words.owners_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices = text_indices[is_span_start]
    endpoints = (
        endpoint - words.bounds[text_indices]
        for endpoint in (starts[is_span_start], max_stops[np.roll(is_span_start, -1)])
    )
    spans = pa.StructArray.from_arrays(list(endpoints), ["start", "stop"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.bounds))), spans
    )


def _to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
