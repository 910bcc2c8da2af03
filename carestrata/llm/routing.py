"""Multi-hop routing of compressed messages between numbered tasks, with bounded fan-out per task.

Each document block has data for nearly every shard of a table that grows with the corpus. On a large
corpus, one row per (block, shard) pair would be almost all overhead. Instead, a sender packs its data for
a whole range of receivers into one row. When there are too many receivers for a single hop, relay tasks
combine the rows of a few senders and split their ranges further, as in a butterfly network. Each hop is one
shuffle. 256 receivers need one hop and 16 million need three, at the same cost per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from carestrata.llm.words import lengths_to_offsets, concat_ranges

PACKET_SCHEMA = "task BIGINT, sender BIGINT, payload ARRAY<BINARY>"
FAN_OUT = 256
GROUPS_PER_PARTITION = 4
MAX_PARTITIONS = 100_000

_PACKET_ARROW_SCHEMA = pa.schema(
    {"task": pa.int64(), "sender": pa.int64(), "payload": pa.list_(pa.binary())}
)
_PLAIN_NUMBERS = 4


class Message(NamedTuple):
    """Integer `values` grouped into runs. Run `i` has `lengths[i]` values and receiver or sender `addresses[i]`."""

    addresses: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    @classmethod
    def to(cls, addresses: np.ndarray, values: np.ndarray) -> Message:
        """Build a message from one address per value. `addresses` must be sorted in ascending order."""
        starts = np.flatnonzero(
            np.append(True, addresses[1:] != addresses[:-1])[: len(addresses)]
        )
        return cls(
            addresses[starts].astype(np.int64),
            np.diff(starts, append=len(addresses)),
            values,
        )

    def carrying(self, values: np.ndarray, values_per_item: int = 1) -> Message:
        """Return the same runs with each value replaced by `values_per_item` new ones, e.g. for a reply."""
        return Message(self.addresses, self.lengths * values_per_item, values)

    def gaps(self) -> Message:
        """Delta-encode the values within each run. Ascending values compress well this way."""
        deltas = np.diff(self.values, prepend=self.values[:1])
        starts = lengths_to_offsets(self.lengths)[:-1]
        deltas[starts] = self.values[starts]
        return self.carrying(deltas)

    def sums(self) -> np.ndarray:
        """Decode delta-encoded values with a prefix sum per run. This is the inverse of `gaps`."""
        prefix_sums = np.cumsum(self.values, dtype=self.values.dtype)
        starts = lengths_to_offsets(self.lengths)[:-1]
        prefix_sums -= np.repeat(
            prefix_sums[starts] - self.values[starts], self.lengths
        )
        return prefix_sums


class _InFlightMessage(NamedTuple):
    """A `Message` in transit, whose runs may come from multiple senders."""

    senders: np.ndarray
    receivers: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    def sorted_by(self, keys: np.ndarray) -> _InFlightMessage:
        if (keys[1:] >= keys[:-1]).all():
            return self
        order = np.argsort(keys, kind="stable")
        values = self.values[
            concat_ranges(lengths_to_offsets(self.lengths)[order], self.lengths[order])
        ]
        return _InFlightMessage(
            self.senders[order], self.receivers[order], self.lengths[order], values
        )


@dataclass(frozen=True)
class Router:
    """Routes messages from any number of senders to the tasks with ids in `range(receivers)`."""

    receivers: int
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        return next(
            hops for hops in count(1) if max(self.fan_out, 2) ** hops >= self.receivers
        )

    def send(self, sender: int, *messages: Message) -> pa.Table:
        """Encode `messages` as at most `fan_out` rows of `PACKET_SCHEMA`."""
        return self._packets(
            0,
            sender,
            [
                _InFlightMessage(np.full(len(msg.lengths), sender), *msg)
                for msg in messages
            ],
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay the packets produced by `send` until each packet's `task` is its final receiver."""
        for hop in range(1, self.hops):
            packets = group_by_task(packets, self.receivers).applyInArrow(
                self.relay(hop), PACKET_SCHEMA
            )
        return packets

    def grouped(self, packets: DataFrame) -> GroupedData:
        return group_by_task(self.deliver(packets), self.receivers)

    def relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        """Return the `applyInArrow` function that forwards packets received from hop `hop - 1`."""

        def forward_packets(packets: pa.Table) -> pa.Table:
            messages = [
                msg.sorted_by(msg.receivers) for msg in _decode_packets(packets)
            ]
            return self._packets(hop, packets["sender"][0].as_py(), messages)

        return forward_packets

    def _packets(
        self, hop: int, sender: int, messages: Sequence[_InFlightMessage]
    ) -> pa.Table:
        """Encode `messages` as one packet per target task of this hop.

        Each relay serves `span_size` receivers for `num_spans` senders, so its load equals that of one sender.
        """
        radix = next(radix for radix in count(1) if radix**self.hops >= self.receivers)
        num_spans = radix ** (hop + 1)
        span_size = radix ** (self.hops - 1 - hop)
        first_task = sender - sender % num_spans if hop + 1 < self.hops else 0
        targets = np.unique(
            np.concatenate(
                [
                    Message.to(msg.receivers // span_size, None).addresses
                    for msg in messages
                ]
            )
        )
        payloads = [[] for _ in targets]
        for msg in messages:
            offsets = lengths_to_offsets(msg.lengths)
            bounds = [
                *np.searchsorted(msg.receivers, targets * span_size),
                len(msg.lengths),
            ]
            for payload, begin, end in zip(payloads, bounds, bounds[1:]):
                addresses = (
                    msg.senders[begin:end],
                    np.diff(msg.receivers[begin:end], prepend=0),
                )
                payload += map(
                    pack,
                    (
                        *addresses,
                        msg.lengths[begin:end],
                        msg.values[offsets[begin] : offsets[end]],
                    ),
                )
        return pa.table(
            [first_task + targets, np.full(len(targets), sender), payloads],
            schema=_PACKET_ARROW_SCHEMA,
        )


def receive(packets: pa.Table, num_messages: int = 1) -> list[Message]:
    """Decode a task's delivered `packets` into `num_messages` messages, each with its runs sorted by sender."""
    if not len(packets):
        return [Message(*np.zeros((3, 0), np.int64))] * num_messages
    messages = (msg.sorted_by(msg.senders) for msg in _decode_packets(packets))
    return [Message(msg.senders, msg.lengths, msg.values) for msg in messages]


def group_by_task(df: DataFrame, num_tasks: int, column: str = "task") -> GroupedData:
    """Group `df` by `column`, repartitioning first if `num_tasks` groups need more than the session's partitions."""
    num_partitions = min(math.ceil(num_tasks / GROUPS_PER_PARTITION), MAX_PARTITIONS)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(num_partitions, column)
    return df.groupBy(column)


def pack(numbers: np.ndarray) -> bytes:
    """Serialize integers with their dtype, compressing each byte plane separately so small values take little space."""
    type_code = numbers.dtype.char.encode()
    if len(numbers) <= _PLAIN_NUMBERS:
        return type_code + b"\0" + numbers.tobytes()
    unsigned = np.ascontiguousarray(numbers).view(f"<u{numbers.itemsize}")
    width = max(1, (int(unsigned.max()).bit_length() + 7) // 8)
    planes = unsigned[:, None].view(np.uint8)
    writer = zstandard.ZstdCompressor(level=1).compressobj(size=len(numbers) * width)
    parts = [type_code, bytes([width])]
    for plane in range(width):
        parts += [
            writer.compress(planes[:, plane].copy()),
            writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, writer.flush()])


def unpack(packed: bytes) -> np.ndarray:
    dtype, width = np.dtype(chr(packed[0])), packed[1]
    if not width:
        return np.frombuffer(packed[2:], dtype)
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    numbers = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view(dtype).ravel()


def _decode_packets(packets: pa.Table) -> list[_InFlightMessage]:
    payloads = packets["payload"].to_pylist()
    fields = list(
        zip(*(payloads[row] for row in np.argsort(packets["sender"].to_numpy())))
    )
    decoders = (unpack, lambda deltas: np.cumsum(unpack(deltas)), unpack, unpack)
    return [
        _InFlightMessage(
            *(
                np.concatenate(list(map(decode, field)))
                for decode, field in zip(decoders, fields[start:])
            )
        )
        for start in range(0, len(fields), len(decoders))
    ]
