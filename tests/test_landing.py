"""Tests for lossless note landing and file storage, and for the end-to-end pipeline from a corpus."""

import hashlib
import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from carestrata.plans import land
from carestrata.queries import clustering, ingest, ingest_sql
from carestrata.schema import CORPUS, CORPUS_REPLIES, OBJECTS
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.tables import read_table
from tests.helpers import frame, run_sql, tuples

SIZE_COLUMNS = ("object_name", "size_bytes")


def get_expected_notes(folder):
    rows = run_sql(folder, ingest_sql.DEDUP_KEEP_FIRST).to_pylist()
    return {f"CUST_{row['note_number']:06d}": row["note"] for row in rows}


def test_both_layouts_round_trip_all_deduplicated_notes(
    spark, awkward_dir, either_route
):
    landed_rows = tuples(ingest.land_notes(spark, awkward_dir))
    assert [(customer_id, text) for customer_id, _, _, text in landed_rows] == sorted(
        get_expected_notes(awkward_dir).items()
    )
    for customer_id, note_date, name, _ in landed_rows:
        assert date(2018, 1, 1) <= note_date <= date(2023, 12, 31)
        assert name == f"clinical_notes/{customer_id}_note_{note_date:%Y%m%d}.json"
    assert tuples(ingest.note_json_sink(spark, awkward_dir)) == landed_rows
    object_names_df = ingest.note_object_names(spark, awkward_dir).drop("pos", "idx")
    assert tuples(object_names_df) == [row[:3] for row in landed_rows]


def test_limited_run_and_reruns_land_each_document_once(spark, awkward_dir, warehouse):
    corpus_df = read_table(spark, awkward_dir, CORPUS)
    expected_notes = get_expected_notes(awkward_dir)
    landed_counts = [
        land.land(corpus_df, warehouse, limit=limit) for limit in (10, 0, None)
    ]
    assert landed_counts == [10, len(expected_notes) - 10, 0]

    (fetched,) = land.fetch_objects(
        warehouse, warehouse.read(OBJECTS.name).first().object_name
    ).collect()
    document = json.loads(fetched.body)
    assert list(document) == ["customer_id", "note_date", "text"]
    assert document["text"] == expected_notes[document["customer_id"]]
    assert fetched.size_bytes == len(fetched.body.encode())


def test_corpus_without_position_column_is_read_in_file_order(spark, tmp_path):
    for name, ids in {"b.parquet": ["4", "3"], "a.parquet": ["9", "1", "5"]}.items():
        pq.write_table(
            pa.table({"idx": ids, "note": ids}), tmp_path / name, row_group_size=2
        )
    corpus_df = land.read_corpus_in_file_order(spark, str(tmp_path))
    assert [idx for _, idx, _ in tuples(corpus_df)] == ["9", "1", "5", "4", "3"]


def test_note_files_preserve_special_character_names_and_read_unreadable_bodies_as_null(
    spark, tmp_path
):
    root = tmp_path / "my notes 100%"
    bodies = {
        "in/_empty.json": "",
        "in/clínica 1/a (2).json": "é",
        "in/x=1/y/b%20.json.gz": "é",
        "inbox": "x",
    }
    objects_df = frame(
        spark,
        OBJECTS,
        [{"object_name": name, "body": body} for name, body in bodies.items()],
    )
    note_folder = NoteFolder(spark, f"{root}/", prefix="in/")
    for _ in range(2):
        assert note_folder.write(objects_df) == 4
    assert (
        tuples(note_folder.listing(), *SIZE_COLUMNS)
        == [(name, len(body.encode())) for name, body in bodies.items()][:3]
    )
    assert tuples(NoteFolder(spark, str(root), "in/_e").listing(), *SIZE_COLUMNS) == [
        ("in/_empty.json", 0)
    ]

    # Deliberately not UTF-8.
    (root / "broken.json").write_bytes(b"\xff\xfe{")
    (tmp_path / "outside.json").write_text("{}")
    requested_names = [
        *bodies,
        *bodies,
        "broken.json",
        "absent.json",
        "../outside.json",
        "in",
        None,
    ]
    actual = tuples(
        note_folder.open(
            frame(spark, OBJECTS, [{"object_name": name} for name in requested_names])
        )
    )
    assert actual == [("broken.json", None), ("in", None), *bodies.items()]


def test_lists_all_files_in_wide_and_deep_directory_tree(spark, tmp_path):
    names = [*(f"in/{n}/sub/note.json" for n in range(100)), f"in/{'d/' * 70}note.json"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).touch()
    assert tuples(
        NoteFolder(spark, str(tmp_path), "in/").listing(), *SIZE_COLUMNS
    ) == sorted((name, 0) for name in names)
    assert NoteFolder(spark, str(tmp_path), "absent/").listing().isEmpty()


def test_flat_directory_metadata_lookups_are_distributed_across_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    sizes = {f"in/{n}.json": n % 7 for n in range(800)}
    for name, size in sizes.items():
        (tmp_path / name).write_text("x" * size)
    (tmp_path / "in" / "broken.json").symlink_to(tmp_path / "absent")
    listing_df = NoteFolder(spark, str(tmp_path), "in/").listing()
    (tmp_path / "in" / "0.json").write_text("written after the listing")
    assert tuples(listing_df.filter("updated_at IS NOT NULL"), *SIZE_COLUMNS) == sorted(
        sizes.items()
    )
    counts_by_task = (
        listing_df.selectExpr("input_file_name() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts_by_task) < 200


def test_write_rejects_path_traversal_in_object_name(spark, tmp_path):
    objects_df = frame(
        spark, OBJECTS, [{"object_name": "../outside.json", "body": "{}"}]
    )
    with pytest.raises(PythonException, match="may not leave"):
        NoteFolder(spark, str(tmp_path / "root")).write(objects_df)


def test_end_to_end_assigns_segment_to_every_note_with_valid_latest_reply(
    spark, awkward_dir
):
    calls = tuples(
        read_table(spark, awkward_dir, CORPUS_REPLIES), "reply_id", "note_md5", "reply"
    )
    latest_replies = {digest: reply for _, digest, reply in calls}
    readable_notes = {
        customer_id: text.encode()
        for customer_id, text in get_expected_notes(awkward_dir).items()
        if text and text.strip()
    }
    replies = {
        customer_id: latest_replies[hashlib.md5(text).hexdigest()]
        for customer_id, text in readable_notes.items()
    }
    expected = [
        (customer_id, *json.loads(reply).values())
        for customer_id, reply in replies.items()
        if reply
    ]
    segments_df = clustering.corpus_to_segments(spark, awkward_dir)
    assert tuples(segments_df, "customer_id", "age", "risk_score") == sorted(expected)
    assert len(expected) < len(readable_notes) and set(
        tuples(segments_df, "cluster")
    ) == {(0,), (1,), (2,), (3,)}
