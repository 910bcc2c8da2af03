"""Helpers for reading tables as streams and running streaming queries against a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestrata.schema import Table
from carestrata.sources import filesystem
from carestrata.sources.scratch import temporary_tables
from carestrata.sources.tables import stream_options
from carestrata.sources.warehouse import Warehouse


def stream_path(
    spark: SparkSession, path: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory at `path`, with at most `max_files` files per micro-batch."""
    # The file stream source accepts a single file only as a glob pattern.
    parent_dir, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    pattern = f"{filesystem.glob_escape(parent_dir)}/{{{filesystem.glob_escape(name)}}}"
    reader = spark.readStream.schema(table.ddl).options(**stream_options(max_files))
    return reader.parquet(pattern)


def drain(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Pass all available data to `process_batch` in micro-batches, then stop.

    The checkpoint is stored in the warehouse under `name`, so the next call resumes from it.
    An interrupted batch is replayed with the same tag, which `process_batch` can pass to its writes
    for exactly-once semantics. Each batch's temporary tables are released when it ends.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(warehouse.spark):
            process_batch(batch_df, f"{name}.{batch_id}")

    query = (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", filesystem.join(warehouse.root, "_streams", name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
