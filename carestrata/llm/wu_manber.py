"""Wu-Manber multi-pattern search (University of Arizona TR-94-17), vectorized across many cursors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from carestrata.llm.words import sliding_uint64_view, concat_ranges, splitmix64

# The shortest pattern caps the shift distance, so each length class gets its own tables. Values are lower bounds.
_LENGTH_CLASSES = (1, 8, 16, 32)
_MAX_PREFIX_BYTES = 64
_BYTES_PER_CURSOR = 512
_SLOTS_PER_BLOCK = 8
_MAX_SLOT_BITS = 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Matches(NamedTuple):
    offsets: np.ndarray
    patterns: np.ndarray


class WuManberMatcher:
    """Finds all occurrences of the non-empty patterns `data[starts[i]:ends[i]]`, which may overlap."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self._data = data
        self._begins = starts
        self._ends = ends
        length_classes = np.digitize(ends - starts, _LENGTH_CLASSES)
        uint64_view = sliding_uint64_view(data)
        self._tables = [
            _SearchTables(
                uint64_view, starts, ends, np.flatnonzero(length_classes == class_id)
            )
            for class_id in np.unique(length_classes)
        ]

    def find(self, text: bytes) -> Matches:
        """Return all matches in `text`, including overlapping ones, in no particular order."""
        uint64_view = sliding_uint64_view(text)
        empty = np.zeros(0, np.int64)
        candidates = [
            Matches(empty, empty),
            *(tables.candidates(uint64_view, len(text)) for tables in self._tables),
        ]
        offsets, pattern_ids = map(np.concatenate, zip(*candidates))
        spans = zip(
            offsets.tolist(),
            self._begins[pattern_ids].tolist(),
            self._ends[pattern_ids].tolist(),
        )
        is_match = np.array(
            [
                text.startswith(self._data[start:end], offset)
                for offset, start, end in spans
            ],
            bool,
        )
        return Matches(offsets[is_match], pattern_ids[is_match])


class _SearchTables:
    """Shift table and hash buckets built from the first `reach` bytes of each pattern in one length class."""

    def __init__(
        self,
        uint64_view: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = starts[pattern_ids]
        self.reach = min(int((ends[pattern_ids] - starts).min()), _MAX_PREFIX_BYTES)
        self.block = min(8, (self.reach + 1) // 2)
        self.last_block = self.reach - self.block
        num_blocks = len(pattern_ids) * (self.last_block + 1)
        self.slot_bits = min(
            (num_blocks * _SLOTS_PER_BLOCK).bit_length(), _MAX_SLOT_BITS
        )

        self.shifts = np.full(2**self.slot_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(uint64_view[starts + offset])] = (
                self.last_block - offset
            )

        keys = self._bucket_keys(uint64_view, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def candidates(self, uint64_view: np.ndarray, text_length: int) -> Matches:
        """Pair each zero-shift offset with the patterns in its bucket that have the same prefix hash."""
        offsets = self.stops(uint64_view, text_length)
        keys = self._bucket_keys(uint64_view, offsets)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        return Matches(
            np.repeat(offsets, bucket_sizes),
            self.patterns[concat_ranges(bucket_starts, bucket_sizes)],
        )

    def stops(self, uint64_view: np.ndarray, text_length: int) -> np.ndarray:
        """Scan the text with one cursor per chunk and return the visited offsets that have a shift of 0."""
        limit = text_length - self.reach + 1
        cursors = np.arange(0, limit, _BYTES_PER_CURSOR)
        ends = np.minimum(cursors + _BYTES_PER_CURSOR, limit)
        zero_shift_offsets = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(uint64_view[cursors + self.last_block])]
            zero_shift_offsets.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(zero_shift_offsets)

    def _blocks(self, values: np.ndarray) -> np.ndarray:
        return values & np.uint64(256**self.block - 1)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (
            (self._blocks(values) * _HASH_MULTIPLIER) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def _bucket_keys(self, uint64_view: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket id) into the high 32 bits and the prefix hash (sort key) into the low 32."""
        prefix_hashes = (
            splitmix64(self._blocks(uint64_view[starts])) >> np.uint64(32)
        ).view(np.int64)
        return (
            self._slots(uint64_view[starts + self.last_block]) << 32
        ) | prefix_hashes
