"""Intermediate tables in the cluster's shared checkpoint folder.

An intermediate result is written as Parquet and read back. This truncates its lineage, makes it
resilient to executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if

from carestrata.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
LOCAL_FOLDER_VARIABLE = "CARESTRATA_SCRATCH_DIR"

# Holds the folder of the innermost `temporary_tables` scope. A Spark local property, so concurrent actions inherit it.
_SCOPE_KEY = "carestrata.scratch.scope"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the folder shared by all executors.

    Its parent folder is created by this call. Scratch data may contain patient data, so that folder is deleted
    on application exit, unless the session's `CLEANUP_SETTING` is explicitly false.
    """
    return filesystem.join(_create_scratch_folder(spark), label)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Use this for each iteration of a long loop.

    Results needed after the block must be persisted elsewhere, such as in a warehouse.
    """
    sc = spark.sparkContext
    scope_folder = _create_scratch_folder(spark)
    outer_scope_folder = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, scope_folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope_folder)
        filesystem.remove_temporary_folder(spark, scope_folder)


class IterationState:
    """Loop state checkpointed as a table. Storing a new state deletes the previous one."""

    def __init__(self):
        self._folder = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_scratch_folder(
            rows.sparkSession
        )
        stored_df = _write_and_read_back(rows, filesystem.join(self._folder, "state"))
        if previous_folder:
            filesystem.remove_temporary_folder(rows.sparkSession, previous_folder)
        return stored_df


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Eagerly write `rows` to scratch space and return a DataFrame that scans the stored result."""
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "step"), rows_per_file
    )


def materialize_counting(
    rows: DataFrame, column: str, values: Sequence[object]
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and, in the same pass, count the rows with each of `values` in `column`."""
    return write_with_counts(materialize, rows, column, values)


def write_with_counts(
    write_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    column: str,
    values: Sequence[object],
) -> tuple[DataFrame, dict]:
    """Return the result of `write_fn(rows)` and the row count for each of `values` in `column`."""
    observation = Observation()
    counts = array(*(count_if(col(column) == value) for value in values))
    stored_df = write_fn(rows.observe(observation, counts.alias("counts")))
    return stored_df, dict(zip(values, observation.get["counts"]))


def _write_and_read_back(
    rows: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    rows.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.glob_escape(path)
    )


def _create_scratch_folder(spark: SparkSession) -> str:
    parent = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or _get_shared_folder(
        spark
    )
    folder = filesystem.join(parent, f"carestrata-{uuid.uuid4().hex}")
    if spark.conf.get(CLEANUP_SETTING, "true").lower() == "true":
        filesystem.create_temporary_folder(spark, folder)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode has a fallback when none is configured."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
