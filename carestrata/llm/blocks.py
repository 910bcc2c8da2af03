"""Partition documents into balanced blocks for lookups against a table that grows with the corpus.

Such a table is too large to broadcast, so the documents are hash-partitioned into blocks once. Each block
then sends its distinct keys to the table's shards through `routing` and is cogrouped with the results.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from carestrata.llm.routing import group_by_task
from carestrata.operators.joins import lookup_join, matching, anti_join
from carestrata.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20

# Added to each row's text size so that rows with empty text still count towards the block size.
_ROW_OVERHEAD_BYTES = 8
# A duplicated (doc_id, text) key is skewed if its rows together exceed this fraction of a block.
_SKEW_THRESHOLD_FRACTION = 1 / 8


class DocumentBlocks:
    """Documents hash-partitioned by ID and text, so that no source or duplicate group concentrates in one block.

    Hashing cannot separate rows with the same ID and text. For each such skewed key, one row stays in
    its original block and the rest are salted across overflow blocks, numbered after the regular ones.

    Each task receives a block as a table of `doc_id`, `text` and the other input columns under internal
    aliases. All uses of `grouped` within one query share a single shuffle of the documents.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._inner_names = {
            name: name if name in ("doc_id", "text") else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        }
        df = docs.toDF(*self._inner_names.values()).withColumn(
            "lot", xxhash64("doc_id", "text")
        )
        key_stats_df = df.groupBy("lot").agg(
            count("*").alias("copies"), F.sum(octet_length("text")).alias("bytes")
        )
        size = zeroifnull("bytes") + col("copies") * _ROW_OVERHEAD_BYTES
        is_skewed = (col("copies") > 1) & (
            size > block_bytes * _SKEW_THRESHOLD_FRACTION
        )
        text_size, total_size, num_skewed_keys = key_stats_df.agg(
            F.sum("bytes"), F.sum(size), count_if(is_skewed)
        ).first()

        self.text_bytes = text_size or 0
        self.count = choose_partition_count(
            docs.sparkSession, total_size or 0, block_bytes
        )
        df = df.withColumn("place", pmod("lot", lit(self.count)))
        if num_skewed_keys:
            df = _spread_skewed_keys(
                df,
                materialize(key_stats_df.filter(is_skewed).select("lot")),
                self.count,
            )
            self.count *= 2
        self._rows = df

    def grouped(self) -> GroupedData:
        df = self._rows.select(*self._inner_names.values(), col("place").alias("block"))
        return group_by_task(df, self.count, "block")

    def schema_with(self, added_ddl: str) -> StructType:
        """Return a task's output schema: the columns from `sort_block`, followed by those in `added_ddl`."""
        input_fields = (
            StructField(name, self._rows.schema[name].dataType)
            for name in self._inner_names.values()
        )
        return StructType([*input_fields, *StructType.fromDDL(added_ddl)])

    def restored(self, df: DataFrame) -> DataFrame:
        """Restore the original column names on a DataFrame whose schema comes from `schema_with`."""
        added_cols = df.columns[len(self._inner_names) :]
        original_cols = (
            col(alias).alias(name)
            for name, alias in self._inner_names.items()
            if name.lower() not in added_cols
        )
        return df.select(*original_cols, *added_cols)


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents in an order that is deterministic across passes and task retries."""
    return block.drop_columns("block").sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count needed for `partition_size`, and at least the default parallelism."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def _spread_skewed_keys(
    df: DataFrame, skewed_keys_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Salt all but one row of each skewed key (`lot`) into a block (`place`) in [num_blocks, 2 * num_blocks)."""
    # Materialize the generated row IDs so that each row maps to the same block across passes and task retries.
    skewed_df = materialize(
        matching(df, skewed_keys_df, ["lot"]).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    first_row_ids_df = materialize(
        skewed_df.groupBy("lot").agg(F.min("serial").alias("stays"))
    )
    overflow_block_id = num_blocks + pmod(xxhash64("serial"), lit(num_blocks))
    block_id = when(col("serial") == col("stays"), col("place")).otherwise(
        overflow_block_id
    )
    salted_df = lookup_join(skewed_df, first_row_ids_df, ["lot"]).withColumn(
        "place", block_id
    )
    return anti_join(df, skewed_keys_df, ["lot"]).unionByName(
        salted_df.select(df.columns)
    )
