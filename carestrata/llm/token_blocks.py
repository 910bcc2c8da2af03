"""Tokenize a corpus once and store it as blocks of word ids, for jobs that make many passes over it.

Each block assigns local ids to its distinct words, ordered by the shard of the global vocabulary they belong
to. Blocks are stored bucketed, so only the messages sent to them are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct
from pyspark.sql.types import ArrayType, StructType

from carestrata.llm.blocks import BLOCK_BYTES, choose_partition_count, text_bytes
from carestrata.llm.routing import (
    FAN_OUT,
    GROUPS_PER_PARTITION,
    MAX_PARTITIONS,
    PACKET_SCHEMA,
    Message,
    Router,
    pack,
    unpack,
)
from carestrata.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    lengths_to_offsets,
    release_memory,
    iter_text_batches,
)
from carestrata.sources.session_catalog import materialize_bucketed

# Id of the end-of-text token appended to every text. Word ids within a block start at 1.
END_TOKEN = 0

_BLOCK_SCHEMA = (
    "block BIGINT, tokens BINARY, training_tokens BIGINT, vocabulary ARRAY<BINARY>"
)
_SLICE_BITS = 32
_BLOCKS_PER_SHARD = 2


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenized corpus, held in `stored` as one row per block.

    `rows` holds the non-text columns of the block's documents, training documents first. `tokens` holds the
    concatenated tokens of all its texts, of which the first `training_tokens` are training data.
    """

    stored: DataFrame
    to_shards: Router
    to_blocks: Router
    per_partition: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        is_training: Column | None = None,
        shards: int | None = None,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> TokenBlocks:
        """Tokenize `docs` on ASCII whitespace, with A to Z lowercased. By default all texts are training data."""
        spark = docs.sparkSession
        total_bytes = text_bytes(docs)
        shards = shards or choose_partition_count(
            spark, total_bytes, _BLOCKS_PER_SHARD * block_bytes
        )
        training_flag = (
            lit(True) if is_training is None else is_training.eqNullSafe(True)
        )
        rows = docs.select(
            "text",
            training_flag.alias("training"),
            struct("*").dropFields("text").alias("row"),
        )
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "rows", ArrayType(rows.schema["row"].dataType)
        )
        num_buckets = min(
            choose_partition_count(
                spark, total_bytes, GROUPS_PER_PARTITION * block_bytes
            ),
            MAX_PARTITIONS,
        )
        stored = materialize_bucketed(
            rows.mapInArrow(partial(_split_into_blocks, shards, block_bytes), schema),
            "block",
            num_buckets,
        )
        max_indices = stored.agg(
            F.max(shiftright("block", _SLICE_BITS)),
            F.max(col("block") % 2**_SLICE_BITS),
        ).first()
        num_partitions, per_partition = ((index or 0) + 1 for index in max_indices)
        return cls(
            stored,
            Router(shards, fan_out),
            Router(num_partitions * per_partition, fan_out),
            per_partition,
        )

    def vocabularies(self) -> DataFrame:
        """Return packets that send each block's vocabulary to the shards: word bytes and counts in training texts."""
        router = self.to_shards
        get_block_id = partial(_compute_block_id, self.per_partition)

        def send_vocabularies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                shards, num_words, counts, num_bytes, data = map(
                    unpack, block["vocabulary"]
                )
                packets = router.send(
                    get_block_id(block["block"]),
                    Message(shards, num_bytes, data),
                    Message(shards, num_words, counts),
                )
                yield from packets.to_batches()

        return self.stored.select("block", "vocabulary").mapInArrow(
            send_vocabularies, PACKET_SCHEMA
        )

    def answered(
        self,
        packets: DataFrame,
        columns: Sequence[str],
        func: Callable[[int, pa.StructScalar, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup blocks with `packets` and apply `func` to each block's id, stored `columns` and received packets."""
        get_block_id = partial(_compute_block_id, self.per_partition)

        def apply_to_block(block: pa.Table, block_packets: pa.Table) -> pa.Table:
            return func(
                get_block_id(block["block"][0].as_py()),
                block.to_struct_array()[0],
                block_packets,
            )

        block_key = expr(
            f"shiftleft(task DIV {self.per_partition}, {_SLICE_BITS}) + task % {self.per_partition}"
        )
        packets_by_block = (
            self.to_blocks.deliver(packets)
            .withColumn("block", block_key)
            .groupBy("block")
        )
        return (
            self.stored.select("block", *columns)
            .groupBy("block")
            .cogroup(packets_by_block)
            .applyInArrow(apply_to_block, schema)
        )


def decode_words(data: np.ndarray) -> pa.Array:
    """Split the bytes in `data` into an array of words, each including its trailing space."""
    offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _compute_block_id(per_partition: int, block: int) -> int:
    partition_id, local_index = divmod(block, 2**_SLICE_BITS)
    return partition_id * per_partition + local_index


def _split_into_blocks(
    shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_keys = count(TaskContext.get().partitionId() << _SLICE_BITS)
    for batch in batches:
        for num_rows in [
            len(texts) for texts in iter_text_batches(batch["text"], block_bytes)
        ]:
            yield _block(
                next(block_keys),
                shards,
                batch[:num_rows].sort_by([("training", "descending")]),
            )
            batch = batch[num_rows:]
            release_memory()


def _block(block: int, shards: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.split(docs["text"], lower=True)
    encoded = words.array().dictionary_encode()
    shard_ids = (
        TokenizedTexts.split(encoded.dictionary).hashes() % np.uint64(shards)
    ).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    word_ids = np.empty(len(order), np.uint32)
    word_ids[order] = np.arange(1, len(order) + 1)
    tokens = np.insert(
        word_ids[encoded.indices.to_numpy()], words.bounds[1:], END_TOKEN
    )

    num_training_docs = docs["training"].true_count
    training_tokens = words.bounds[num_training_docs] + num_training_docs
    counts = Message.to(
        shard_ids[order],
        np.bincount(tokens[:training_tokens], minlength=len(order) + 1)[1:],
    )
    data, offsets = flatten_to_bytes(encoded.dictionary.take(order))
    return pa.record_batch(
        {
            "block": [block],
            "tokens": [pack(tokens)],
            "training_tokens": [training_tokens],
            "vocabulary": [
                list(
                    map(
                        pack,
                        (
                            *counts,
                            np.diff(offsets[lengths_to_offsets(counts.lengths)]),
                            data,
                        ),
                    )
                )
            ],
            "rows": pa.ListArray.from_arrays([0, len(docs)], docs["row"]),
        }
    )
