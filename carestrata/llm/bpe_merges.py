"""Batched BPE merging of pre-tokens, using a hierarchical-bitmap priority queue keyed by rank.

The tokens of each pre-token are stored as a linked list indexed by byte position. Each mergeable
adjacent pair is queued in the bucket for its rank, and each step merges the lowest-rank bucket in one
vectorized operation. The number of steps depends on the vocabulary rather than the text, so a very long
pre-token costs no more per byte than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.words import flatten_to_bytes, concat_ranges

Ranks = dict[bytes, int]

_WORD_BITS = 64
_PAIR_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class MergeTable:
    """Array-backed BPE vocabulary. A token's id is its rank; `tokens` ends with a null sentinel (id `none`)."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Ranks) -> MergeTable:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = tokens_by_id(ranks)
        merges = {len(tokens) ** 2: len(tokens) - 1} | {
            ranks[token[:split]] * len(tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = np.array(list(merges))
        pair_ranks = np.array(list(merges.values()), np.int32)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, np.sort(pairs), pair_ranks[np.argsort(pairs)])

    @property
    def none(self) -> int:
        return len(self.tokens) - 1

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the merged token for each pair of ids, or `none` if the pair is not mergeable."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], self.none
        )


class RankQueue:
    """Bucket queue of positions for ranks below `size`, indexed by a hierarchical bitmap of 64-bit words.

    A set bit marks a non-empty bucket at the leaf level, and a non-zero child word at higher levels.
    Finding the lowest rank therefore takes one find-first-set per level.
    """

    def __init__(self, size: int):
        self._size = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (size // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks of `size` or above are ignored."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        bounds = (
            [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            if len(ranks)
            else []
        )
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            elif rank < self._size:
                self._buckets[rank] = [positions[start:end]]
                self._flip(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._flip(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _flip(self, index: int) -> None:
        """Toggle a bucket's bit, propagating upward while a word changes between zero and non-zero."""
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index] & ~(1 << bit):
                break


def tokens_by_id(ranks: Ranks) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
    tokens = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def merge_pre_tokens(table: MergeTable, pre_tokens: pa.Array) -> pa.ListArray:
    """Return the token ids of each non-empty pre-token.

    A pre-token in the vocabulary maps directly to its id. Any other is encoded by repeatedly merging
    its lowest-rank pair, leftmost first.
    """
    token_lists = _TokenLinkedLists(table, pre_tokens)
    queue = RankQueue(table.none)
    for start in range(0, len(token_lists.ids), _PAIR_BATCH_SIZE):
        positions = np.arange(
            start, min(start + _PAIR_BATCH_SIZE, len(token_lists.ids)), dtype=np.int32
        )
        queue.push(token_lists.rank_pairs(positions), positions)
    while queue:
        rank, candidates = queue.pop()
        # Lazy deletion: skip stale entries whose pair has changed since they were queued.
        candidates = candidates[token_lists.pair_ranks[candidates] == rank]
        if len(candidates):
            queue.push(*token_lists.merge(rank, np.sort(candidates)))
    token_positions = np.flatnonzero(token_lists.ids != table.none)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_positions, token_lists.offsets),
        token_lists.ids[token_positions],
    )


class _TokenLinkedLists:
    """Doubly linked token lists indexed by starting byte offset. A shared sentinel node terminates every list."""

    def __init__(self, table: MergeTable, pre_tokens: pa.Array):
        data, self.offsets = flatten_to_bytes(pre_tokens)
        self.table, end = table, len(data)
        self.following = np.arange(1, end + 2, dtype=np.int32)
        self.preceding = np.arange(-1, end, dtype=np.int32)
        self.following[self.offsets - 1] = self.preceding[self.offsets] = end

        self.ids = np.append(table.byte_ids[data], np.int32(table.none))
        vocab_ids = (
            pc.index_in(pre_tokens.cast(pa.large_binary()), table.tokens)
            .fill_null(table.none)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_ids != table.none)
        self.ids[
            concat_ranges(self.offsets[in_vocab], np.diff(self.offsets)[in_vocab])
        ] = table.none
        self.ids[self.offsets[in_vocab]] = vocab_ids[in_vocab]
        self.pair_ranks = np.full(len(self.ids), table.none, np.int32)

    def rank_pairs(self, left: np.ndarray) -> np.ndarray:
        """Look up, store and return the ranks of the pairs starting at the positions in `left`."""
        self.pair_ranks[left] = self.table.rank_of(
            self.ids[left], self.ids[self.following[left]]
        )
        return self.pair_ranks[left]

    def merge(self, rank: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs at the sorted positions in `candidates` and return the ranks and positions to enqueue."""
        left = self._without_overlaps(candidates)
        successors = self.following[self.following[left]]
        new_pairs = np.full((2, 2, len(left)), rank)
        new_pairs[0, 0], new_pairs[1, 1] = (
            self.ids[self.preceding[left]],
            self.ids[successors],
        )
        new_pairs[0, 0, 1:][left[1:] == successors[:-1]] = rank
        new_ranks = self.table.rank_of(*new_pairs)

        # A new pair with a lower rank takes priority, so defer later merges in the same pre-token.
        if new_ranks.min() < rank:
            pre_token_index = np.searchsorted(self.offsets, left, side="right")
            last_blocked = np.maximum.accumulate(
                np.where(new_ranks.min(axis=0) < rank, pre_token_index, 0)
            )
            can_merge = pre_token_index != np.append(0, last_blocked[:-1])
            left = left[can_merge]
            successors = successors[can_merge]
            new_ranks = new_ranks[:, can_merge]

        right = self.following[left]
        self.ids[left], self.following[left], self.preceding[successors] = (
            rank,
            successors,
            left,
        )
        self.ids[right] = self.pair_ranks[right] = self.table.none
        predecessors = self.preceding[left]
        self.pair_ranks[left] = new_ranks[1]
        self.pair_ranks[predecessors] = new_ranks[0]
        unmerged = candidates[self.pair_ranks[candidates] == rank]
        return np.concatenate([*new_ranks, self.pair_ranks[unmerged]]), np.concatenate(
            [predecessors, left, unmerged]
        )

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of overlapping pairs, such as `aaaa`, where adjacent pairs share a token."""
        overlaps = left[1:] == self.following[left[:-1]]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left[(indices - run_starts) % 2 == 0]
