"""Tests for atomic writes, working copies, scratch storage and physical table layout."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from carestrata.plans import maintain, segment, storage
from carestrata.schema import (
    CONTRACTS,
    CUSTOMERS,
    FEATURES,
    RECORDS,
    RELATIONAL_TABLES,
    SOURCES,
)
from carestrata.session import run_concurrently
from carestrata.sources import filesystem, scratch
from carestrata.sources.tables import FORMATS, read_path, read_table, write_path
from carestrata.sources.warehouse import MissingTable, Warehouse
from tests.helpers import assert_same_rows, frame, tuples


def ids(df):
    return [row_id for (row_id,) in tuples(df)]


def test_read_returns_latest_overwrite_plus_subsequent_appends(spark, warehouse):
    warehouse.append("t", spark.range(1))
    warehouse.replace("t", spark.range(1, 3))
    snapshot_df = warehouse.read("t")
    warehouse.append("t", spark.range(3, 4))
    warehouse.replace("t", warehouse.read("t").filter("id > 1"))
    warehouse.append("t", spark.range(4, 5))
    assert ids(Warehouse(spark, warehouse.root).read("t")) == [2, 3, 4]
    assert ids(snapshot_df) == [1, 2]
    assert len(warehouse.superseded("t")) == 3


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace("t", spark.range(2))
    failing_df = spark.range(0, 100, 1, 10).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        write(warehouse, "t", failing_df, tag="batch.1")
    assert ids(warehouse.read("t")) == [0, 1]
    assert not warehouse.has("t", "batch.1")


def test_writes_without_success_marker_are_ignored(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    no_marker_writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{warehouse.root}/t/00000002-full-abc")
    warehouse.append("t", spark.range(2, 3))
    assert ids(warehouse.read("t")) == [0, 1, 2]


def test_listing_checks_only_new_writes_and_detects_other_writers(spark, warehouse):
    for i in range(3):
        warehouse.append("t", spark.range(i, i + 1))
    assert ids(warehouse.read("t")) == [0, 1, 2]
    Warehouse(spark, warehouse.root).append("t", spark.range(3, 4))
    with patch.object(filesystem, "exists", wraps=filesystem.exists) as exists_spy:
        assert ids(warehouse.read("t")) == ids(warehouse.read("t")) == [0, 1, 2, 3]
    assert (
        sum(call.args[1].endswith("_SUCCESS") for call in exists_spy.call_args_list)
        == 1
    )


def test_tagged_write_is_idempotent_after_overwrite(spark, warehouse):
    warehouse.append("t", spark.range(2), tag="batch.1")
    warehouse.replace("t", warehouse.read("t"))
    assert ids(warehouse.append("t", spark.range(5, 9), tag="batch.1")) == [0, 1]
    assert ids(warehouse.read("t")) == [0, 1]
    with pytest.raises(ValueError):
        warehouse.append("t", spark.range(1), tag="../elsewhere")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTable):
        warehouse.read(RECORDS.name)


def test_root_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "clínica [1] {a,b} 5%"))
    warehouse.append("t", spark.range(2))
    assert ids(warehouse.read("t")) == [0, 1]


def test_working_copy_persists_and_does_not_modify_source(spark, awkward_dir, tmp_path):
    original_bytes = Path(awkward_dir, "data_source.parquet").read_bytes()
    working_copy = Warehouse.working_copy(
        spark, awkward_dir, SOURCES, root=str(tmp_path)
    )
    working_copy.append(SOURCES.name, frame(spark, SOURCES, [{"source_id": "new"}]))
    assert Warehouse(spark, str(tmp_path)).read(SOURCES.name).count() == 3
    assert Path(awkward_dir, "data_source.parquet").read_bytes() == original_bytes
    reopened_copy = Warehouse.working_copy(
        spark, awkward_dir, SOURCES, root=str(tmp_path)
    )
    assert reopened_copy.read_appended(SOURCES).count() == 1
    with pytest.raises(FileExistsError):
        Warehouse.working_copy(spark, awkward_dir, CUSTOMERS, root=str(tmp_path))


def test_create_missing_tables_is_idempotent(spark, warehouse):
    assert len(storage.create_missing_tables(warehouse)) == 16
    assert storage.create_missing_tables(warehouse) == []
    for table in RELATIONAL_TABLES.values():
        (parquet_path,) = Path(warehouse.root, table.name).glob("*/*.parquet")
        assert pq.read_schema(parquet_path).names == table.columns


@pytest.mark.parametrize("format", FORMATS)
def test_all_formats_round_trip(spark, awkward_dir, tmp_path, format):
    embedding_row = {
        "feature_id": "e",
        "feature_value": ' "a",\\\nb ',
        "embedding_vector": [0.5, -1.0],
    }
    for table, extra_rows in ((CONTRACTS, []), (FEATURES, [embedding_row])):
        df = read_table(spark, awkward_dir, table).union(
            frame(spark, table, extra_rows)
        )
        write_path(df, str(tmp_path / table.name), format)
        assert_same_rows(
            tuples(read_path(spark, str(tmp_path / table.name), table, format)),
            tuples(df),
        )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch.scratch_path(spark, "step").startswith(
        spark.conf.get(scratch.CHECKPOINT_SETTING)
    )
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=yarn_context, conf={}), "step"
        )


def test_write_back_and_delete_preserve_layout(spark, awkward_dir):
    warehouse = Warehouse.working_copy(spark, awkward_dir, FEATURES, RECORDS, CONTRACTS)
    storage.apply_layout(warehouse)
    segment.write_back(
        warehouse,
        warehouse.read(RECORDS.name).selectExpr("health_data_id", "1 AS cluster"),
    )
    maintain.delete(
        warehouse,
        RECORDS,
        warehouse.read(RECORDS.name).filter("data_type = 'lab_report'"),
    )

    for write in warehouse.history(RECORDS.name)[-2:]:
        customer_ids = (
            pq.read_table(urlparse(write.path).path)["customer_id"]
            .drop_null()
            .to_pylist()
        )
        assert customer_ids == sorted(customer_ids)
    assert all("/section=" in uri for uri in warehouse.read(FEATURES.name).inputFiles())
    assert len(warehouse.history(FEATURES.name)) == 3


def test_layout_preserves_rows_sorts_files_and_enables_partition_pruning(
    spark, awkward_dir, large_data
):
    warehouse = Warehouse.working_copy(spark, awkward_dir, FEATURES, RECORDS, CONTRACTS)
    for _ in range(2):
        storage.apply_layout(warehouse)
    for table in (FEATURES, RECORDS, CONTRACTS):
        assert_same_rows(
            tuples(warehouse.read(table.name)),
            tuples(read_table(spark, awkward_dir, table)),
        )
    for table in (RECORDS, CONTRACTS):
        sort_key = storage.LOOKUP_KEYS[table.name]
        paths = sorted(
            urlparse(uri).path for uri in warehouse.read(table.name).inputFiles()
        )
        keys_per_file = [
            pq.read_table(path)[sort_key].drop_null().to_pylist() for path in paths
        ]
        assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))
        assert max(map(len, keys_per_file)) < sum(map(len, keys_per_file)) / 4

    late_row = {"feature_id": "late", "feature_type": "symptom"}
    warehouse.append(FEATURES.name, frame(spark, FEATURES, [late_row]))
    for feature_type in ("symptom", "risk"):
        actual_df = storage.read_features(warehouse, feature_type)
        expected_df = warehouse.read(FEATURES.name).filter(
            f"feature_type = '{feature_type}'"
        )
        assert tuples(actual_df) == tuples(expected_df)
        assert (
            "PartitionFilters: [isnotnull(section"
            in actual_df._jdf.queryExecution().toString()
        )


def test_cleanup_deletes_only_scratch_tables_created_in_scope(spark, tmp_path):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    outer_df = scratch.materialize(spark.range(1))
    state = scratch.IterationState()
    with scratch.temporary_tables(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: scratch.materialize(outer_df)])
    first_df = state.store(outer_df)
    second_df = state.store(first_df)
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert [
        input_files_exist(df) for df in (outer_df, scoped_df, first_df, second_df)
    ] == [True, False, False, True]
    assert tmp_path.exists()
