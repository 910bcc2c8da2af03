"""Tests for the note file inventory and byte-exact JSON serialization. All notes are synthetic."""

import json
import os
import sys
import tracemalloc
from unittest.mock import patch

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col, spark_partition_id

from carestrata import cli
from carestrata.functions.ascii_json import to_ascii_json_string
from carestrata.plans import runs
from carestrata.queries import AS_OF, ingest
from carestrata.schema import CORPUS, CUSTOMERS, INVENTORY, OBJECTS, RECORDS, SOURCES
from carestrata.sources import note_files
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.note_inventory import InventoriedFolder
from carestrata.sources.tables import create_local_df, read_table
from carestrata.sources.warehouse import MissingTable, Warehouse
from tests.helpers import frame, tuples
from tests.stops import stopped_at
from tests.test_landing import SIZE_COLUMNS, get_expected_notes


@pytest.fixture
def files(spark, warehouse, tmp_path):
    return InventoriedFolder(
        spark, str(tmp_path / "my notes 100%"), "in/", inventory=warehouse
    )


def objects(spark, bodies):
    return frame(
        spark,
        OBJECTS,
        [{"object_name": name, "body": body} for name, body in bodies.items()] * 2,
    )


def read_directory_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_ascii_json_matches_json_dumps_for_all_characters(spark):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    texts = [
        None,
        "",
        "a/b\x7f",
        r"é \\uABCD \\",
        '\\é"\\\\É',
        "ABCDEF" * 100_000 + "Ï",
        characters,
    ]
    encoded_df = create_local_df(spark, enumerate(texts), "n INT, text STRING").select(
        "n", to_ascii_json_string(col("text"))
    )
    assert [actual == json.dumps(texts[n]) for n, actual in tuples(encoded_df)] == [
        True
    ] * len(texts)


def test_files_inventory_and_records_match_byte_for_byte(spark, awkward_dir):
    rows = ingest.catalog_from_inventory(spark, awkward_dir).collect()
    expected_notes = get_expected_notes(awkward_dir)
    assert sorted(row.customer_id for row in rows) == sorted(expected_notes)
    for customer_id, name, note_date, size, size_kb, body in rows:
        assert body == json.dumps(
            {
                "customer_id": customer_id,
                "note_date": str(note_date),
                "text": expected_notes[customer_id],
            }
        )
        assert (name, size, size_kb) == (
            f"clinical_notes/{customer_id}_note_{note_date:%Y%m%d}.json",
            len(body),
            len(body) / 1024,
        )


def test_interrupted_run_recovers_without_listing_or_opening_files(
    spark, awkward_dir, warehouse, tmp_path
):
    def run(target_warehouse, folder):
        runs.land_and_catalog(
            read_table(spark, awkward_dir, CORPUS),
            str(tmp_path / folder),
            target_warehouse,
            1,
            20,
            AS_OF,
        )

    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    with patch.object(NoteFolder, "listing", None), patch.object(
        NoteFolder, "open", None
    ):
        run(baseline_warehouse, "expected")
        with stopped_at(INVENTORY.name):
            run(warehouse, "found")
        assert not warehouse.has(INVENTORY.name)
        next((tmp_path / "found").rglob("*.json")).write_text('{"cut off')
        with stopped_at(RECORDS.name, skip=1):
            run(warehouse, "found")
        for _ in range(2):
            run(warehouse, "found")
    assert read_directory_contents(tmp_path / "found") == read_directory_contents(
        tmp_path / "expected"
    )
    for table in (INVENTORY, RECORDS, CUSTOMERS, SOURCES):
        assert tuples(warehouse.read(table.name)) == tuples(
            baseline_warehouse.read(table.name)
        )
    assert (
        len(warehouse.history(INVENTORY.name)) == 1
        and warehouse.read(RECORDS.name).count() == 20
    )


def test_flat_prefix_listing_is_evenly_partitioned(spark, files):
    files.write(
        objects(
            spark, {f"in/{n}.json": "{}" for n in range(800)} | {"out/other.json": "{}"}
        )
    )
    listing_df = files.listing()
    partition_sizes = [
        size for _, size in listing_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 1.5 * 800 / min(
        8, spark.sparkContext.defaultParallelism
    )
    assert (
        "StringStartsWith(object_name,in/)"
        in listing_df._jdf.queryExecution().executedPlan().toString()
    )


def test_writes_only_new_and_changed_files_and_lists_each_once(spark, files, tmp_path):
    assert (
        files.write(
            objects(spark, {"in/a": "1", "in/b": "2", "in/_c": "", "in/d": None})
        )
        == 3
    )
    assert files.write(objects(spark, {"in/a": "1", "in/b": "é", "in/e": "5"})) == 2
    assert tuples(files.listing(), *SIZE_COLUMNS) == [
        ("in/_c", 0),
        ("in/a", 1),
        ("in/b", 2),
        ("in/e", 1),
    ]
    assert read_directory_contents(tmp_path / "my notes 100%") == {
        "in/_c": b"",
        "in/a": b"1",
        "in/b": "é".encode(),
        "in/e": b"5",
    }


def test_take_inventory_detects_external_changes_under_prefix(spark, files, tmp_path):
    folder = tmp_path / "my notes 100%" / "in"
    files.write(
        objects(
            spark, {"in/kept": "1", "in/grown": "2", "in/gone": "3", "out/other": "4"}
        )
    )
    assert files.take_inventory() == 0
    (folder / "gone").unlink()
    (folder / "grown").write_text("22")
    (folder / "new").write_text("")
    assert (files.take_inventory(), files.take_inventory()) == (3, 0)
    os.utime(folder / "new", (0, 86_400))
    assert files.take_inventory() == 1
    inventory_df = files.inventory.read(INVENTORY.name)
    assert tuples(inventory_df, *SIZE_COLUMNS) == [
        ("in/grown", 2),
        ("in/kept", 1),
        ("in/new", 0),
        ("out/other", 1),
    ]
    assert (
        str(inventory_df.filter("object_name = 'in/new'").first().updated_at)
        == "1970-01-02 00:00:00"
    )


def test_listing_raises_when_inventory_is_missing(files):
    with pytest.raises(MissingTable):
        files.listing()


def test_corrupt_files_are_detected_and_restored_only_from_matching_copies(
    spark, files, tmp_path, either_route
):
    folder = tmp_path / "my notes 100%" / "in"
    bodies = {
        f"in/{name}": f"né {name}"
        for name in ("kept", "gone", "cut", "flipped", "outdated", "blocked")
    }
    files.write(objects(spark, bodies | {"in/empty": "", "out/other": "1"}))
    (folder / "foreign").write_text("theirs")
    files.take_inventory()
    for name in ("gone", "blocked"):
        (folder / name).unlink()
    (folder / "blocked").mkdir()
    (folder / "cut").write_text("")
    (folder / "flipped").write_bytes(b"n\xff\xff flipped")
    (folder / "outdated").write_text("x")
    history_before = files.inventory.history(INVENTORY.name)

    report_df = files.restore(
        files.verify(),
        objects(spark, bodies | {"in/outdated": "another", "in/blocked": None}),
    )
    assert tuples(report_df, "object_name", "state", "restored") == [
        ("in/blocked", "unreadable", False),
        ("in/cut", "resized", True),
        ("in/empty", "intact", False),
        ("in/flipped", "altered", True),
        ("in/foreign", "unverified", False),
        ("in/gone", "missing", True),
        ("in/kept", "intact", False),
        ("in/outdated", "resized", False),
    ]
    intact_contents = {
        name: f"né {name}".encode() for name in ("kept", "gone", "cut", "flipped")
    }
    assert read_directory_contents(folder) == intact_contents | {
        "empty": b"",
        "foreign": b"theirs",
        "outdated": b"x",
    }
    assert files.inventory.history(INVENTORY.name) == history_before


def test_verify_notes_command_fails_until_corrupt_file_is_restored(
    spark, files, warehouse, tmp_path
):
    files.write(warehouse.append(OBJECTS.name, objects(spark, {"in/a": "1"})))
    (tmp_path / "my notes 100%" / "in" / "a").write_text("2")
    command = [
        "verify-notes",
        "--warehouse",
        warehouse.root,
        "--prefix",
        "in/",
        files.root,
    ]
    assert [
        cli.main(command + extra_args) for extra_args in ([], ["--restore"], [])
    ] == [1, 0, 0]


def test_non_local_filesystem_listing_includes_file_sizes(tmp_path):
    (tmp_path / "in" / "below").mkdir(parents=True)
    (tmp_path / "in" / "_a").write_text("123")
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    entries = [
        (info.base_name, info.is_file, info.size)
        for info in note_files._list_directory(filesystem, "in/")
    ]
    assert sorted(entries) == [("_a", True, 3), ("below", False, None)]
    assert not list(note_files._list_directory(filesystem, "absent/"))


def test_local_directory_listing_streams_with_bounded_memory(tmp_path):
    for number in range(5_000):
        (tmp_path / f"{number:040}.json").touch()
    tracemalloc.start()
    try:
        count = sum(
            1 for _ in note_files._list_directory(LocalFileSystem(), str(tmp_path))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == 5_000 and peak_bytes < 10 * count
