"""Tests for writing note files without blocking other tasks in the same directory. All notes are synthetic."""

import errno
import os
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from carestrata.sources import note_files
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.note_inventory import InventoriedFolder
from tests.helpers import tuples
from tests.test_inventory import read_directory_contents, objects


def write_in_one_task(root, bodies):
    rows = [
        {"object_name": name, "body": body, "replaces": False}
        for name, body in bodies.items()
    ]
    list(note_files._write(root.as_uri(), [pa.RecordBatch.from_pylist(rows)]))


def test_new_file_is_visible_only_after_write_completes(tmp_path):
    original_link, snapshots = os.link, []

    def spy_link(source, target, **kwargs):
        with open(source, "rb") as stream:
            snapshots.append((stream.read(), os.listdir(tmp_path)))
        original_link(source, target, **kwargs)

    with patch.object(os, "link", spy_link):
        write_in_one_task(tmp_path, {"a": "first", "b": "second"})
    assert snapshots == [(b"first", []), (b"second", ["a"])]
    (tmp_path / "plain").touch()
    assert (tmp_path / "a").stat().st_mode == (tmp_path / "plain").stat().st_mode


def test_writes_interleaved_new_and_existing_files(tmp_path):
    write_in_one_task(
        tmp_path, dict.fromkeys(["shorter", "longer", "emptied", "same"], "before")
    )
    bodies = {
        "shorter": "é",
        "longer": "x" * 70_000,
        "new": "1",
        "empty": "",
        "emptied": "",
        "same": "before",
    }
    write_in_one_task(tmp_path, bodies)
    assert read_directory_contents(tmp_path) == {
        name: body.encode() for name, body in bodies.items()
    }


@pytest.mark.parametrize("lacking", ["open", "link"])
def test_falls_back_after_one_attempt_when_anonymous_temp_files_are_unsupported(
    tmp_path, lacking
):
    with patch.object(
        os, lacking, side_effect=OSError(errno.EOPNOTSUPP, "not supported")
    ) as mock_syscall:
        write_in_one_task(tmp_path, {"a": "1", "b": "2"})
    assert (read_directory_contents(tmp_path), mock_syscall.call_count) == (
        {"a": b"1", "b": b"2"},
        1,
    )


def test_unwritable_file_raises_error(tmp_path):
    (tmp_path / "blocked").mkdir()
    with pytest.raises(OSError, match="blocked"):
        write_in_one_task(tmp_path, {"blocked": "1"})


def test_reads_and_writes_use_same_partitioning_and_order(spark, tmp_path):
    note_folder = NoteFolder(spark, str(tmp_path))
    notes_df = spark.range(400).selectExpr(
        "concat(id % 200, '.json') AS object_name", "'{}' AS body", "false AS replaces"
    )
    written_rows, read_rows = (
        step(notes_df).select(spark_partition_id(), "object_name").collect()
        for step in (note_folder._written, note_folder.open)
    )
    assert len(written_rows) == 200 and read_rows == written_rows == sorted(
        written_rows
    )


def test_restore_overwrites_regular_files_in_place_without_modifying_link_targets(
    spark, warehouse, tmp_path
):
    root = tmp_path / "notes"
    external_dir = tmp_path / "others"
    bodies = dict.fromkeys(["cut", "grown", "hard", "soft"], "whole")
    note_folder = InventoriedFolder(spark, str(root), "", inventory=warehouse)
    note_folder.write(objects(spark, bodies))
    # Simulate file corruption.
    for name, corrupt_body in {
        "cut": "w",
        "grown": "not whole",
        "hard": "theirs",
    }.items():
        (root / name).write_text(corrupt_body)
    external_dir.mkdir()
    (external_dir / "hard").hardlink_to(root / "hard")
    (external_dir / "soft").write_text("theirs")
    (root / "soft").unlink()
    (root / "soft").symlink_to(external_dir / "soft")

    with open(root / "cut") as truncated_file, open(root / "grown") as extended_file:
        report_df = note_folder.restore(note_folder.verify(), objects(spark, bodies))
        assert (truncated_file.read(), extended_file.read()) == ("whole", "whole")
    assert tuples(report_df, "object_name", "restored") == [
        (name, True) for name in bodies
    ]
    assert read_directory_contents(root) == dict.fromkeys(bodies, b"whole")
    assert read_directory_contents(external_dir) == {
        "hard": b"theirs",
        "soft": b"theirs",
    }


def test_intact_file_is_replaced_atomically(spark, warehouse, tmp_path):
    note_folder = InventoriedFolder(
        spark, str(tmp_path / "notes"), "", inventory=warehouse
    )
    note_folder.write(objects(spark, {"a": "old"}))
    with open(tmp_path / "notes" / "a") as reader:
        note_folder.write(objects(spark, {"a": "newer"}))
        assert reader.read() == "old"
    assert read_directory_contents(tmp_path / "notes") == {"a": b"newer"}
