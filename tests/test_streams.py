"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and failures."""

import json
import os

import pyarrow.parquet as pq
import pytest

from carestrata.operators.inference import RecordedModel
from carestrata.plans import runs
from carestrata.plans.summaries import running_summary
from carestrata.queries import AS_OF, streams_sql
from carestrata.queries.shared_sql import TRIAGE_CTES, extraction_ctes
from carestrata.schema import (
    CUSTOMERS,
    FEATURES,
    NOTE_OUTCOMES,
    OBJECTS,
    RECORDS,
    REPLIES,
    SOURCES,
)
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.note_inventory import InventoriedFolder
from carestrata.sources.tables import read_table, table_path
from carestrata.sources.warehouse import Warehouse
from carestrata.streaming import monitors, notes
from carestrata.streaming.runner import drain, stream_path
from tests.helpers import assert_matches_sql, tuples
from tests.stops import EchoModel, stopped_at

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    """Return a generator function that writes a table as two files and yields the stream after each.

    The second file has a backdated modification time.
    """

    def stream_in_halves(table):
        arrow_table = pq.read_table(table_path(awkward_dir, table))
        for index, half in enumerate(
            [arrow_table[: len(arrow_table) // 2], arrow_table[len(arrow_table) // 2 :]]
        ):
            path = tmp_path / f"part{index}.parquet"
            pq.write_table(half, path)
            os.utime(path, (0, path.stat().st_mtime - index * SECONDS_PER_YEAR))
            yield stream_path(spark, str(tmp_path), table, max_files=1)

    return stream_in_halves


@pytest.fixture
def store(spark, awkward_dir):
    return Warehouse.working_copy(
        spark, awkward_dir, RECORDS, FEATURES, CUSTOMERS, SOURCES
    )


def test_cataloging_recovers_from_failure_between_parent_and_record_writes(
    store, arrivals, awkward_dir
):
    for stream in arrivals(OBJECTS):
        with stopped_at(RECORDS.name):
            notes.catalog_arrivals(store, stream, AS_OF)
        notes.catalog_arrivals(store, stream, AS_OF)
    columns = ["health_data_id", "customer_id", "file_path", "collection_date"]
    inserted_df = store.read_appended(RECORDS).select(columns)
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({streams_sql.STREAM_CATALOG_NOTES})"
    )
    assert_matches_sql(inserted_df, awkward_dir, expected_sql)
    assert (
        inserted_df.join(store.read(CUSTOMERS.name), "customer_id").count()
        == inserted_df.count()
    )


def test_failure_between_cataloging_and_extraction_loses_no_notes(
    spark, store, arrivals, awkward_dir
):
    model = RecordedModel(read_table(spark, awkward_dir, REPLIES))
    for stream, failing_table in zip(arrivals(OBJECTS), (REPLIES, FEATURES)):
        with stopped_at(failing_table.name):
            notes.process_arrivals(store, stream, model)
        notes.process_arrivals(store, stream, model)
    with_clause = f"WITH {TRIAGE_CTES}, {extraction_ctes('inserted')}"
    added_df = store.read_appended(FEATURES).select("feature_id")
    assert_matches_sql(
        added_df, awkward_dir, f"{with_clause} SELECT feature_id FROM added"
    )
    outcomes_df = store.read(NOTE_OUTCOMES.name).select("health_data_id", "outcome")
    assert_matches_sql(
        outcomes_df,
        awkward_dir,
        f"{with_clause} SELECT health_data_id, outcome FROM outcomes",
    )


def test_batch_replayed_after_merge_is_counted_once(
    store, arrivals, awkward_dir, monkeypatch
):
    original_merge = monitors.merge_into_summary

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError("stopped before progress was saved")

    for stream in arrivals(FEATURES):
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="before progress"
        ):
            patcher.setattr(monitors, "merge_into_summary", merge_then_fail)
            monitors.summarize_arrivals(store, stream)
        monitors.summarize_arrivals(store, stream)
    columns = (
        "customer_id",
        "feature_count",
        "symptom_count",
        "avg_risk_score",
        "last_update",
    )
    summary_df = running_summary(store).select(*columns)
    assert_matches_sql(summary_df, awkward_dir, streams_sql.STREAM_PATIENT_SUMMARY)


def test_reply_counts_deduplicate_late_arriving_calls(store, arrivals, awkward_dir):
    for stream in arrivals(REPLIES):
        with stopped_at(monitors.REPLY_COUNTS):
            monitors.count_replies(store, stream)
        monitors.count_replies(store, stream)
    counts_df = store.read(monitors.REPLY_COUNTS)
    assert_matches_sql(counts_df, awkward_dir, streams_sql.STREAM_DAILY_REPLY_COUNTS)


def test_note_files_are_cataloged_incrementally(spark, warehouse, tmp_path):
    notes_dir = tmp_path / "store" / "clinical_notes"
    notes_dir.mkdir(parents=True)
    for customer_id in "ab":
        (notes_dir / f"{customer_id}_note_20200115.json").write_text("{}")
        source = InventoriedFolder(spark, str(notes_dir.parent), inventory=warehouse)
        source.take_inventory()
        notes.catalog_arrivals(warehouse, source.arrivals())
    assert tuples(warehouse.read(RECORDS.name), "customer_id") == [("a",), ("b",)]


def test_inventory_stream_ingests_same_files_as_batch_job(spark, warehouse, tmp_path):
    # Synthetic notes, including file names that Spark's built-in file source would skip.
    body = json.dumps({"text": '{"Age": "45"}'})
    batches = [
        {"a.json": body, "empty.json": ""},
        {"_b.json": body, ".c.json": "{", "_d/e.json": body},
    ]
    source = InventoriedFolder(spark, str(tmp_path / "store"), inventory=warehouse)
    model = EchoModel(tmp_path / "calls")
    for batch in batches:
        for name, content in batch.items():
            path = tmp_path / "store" / "clinical_notes" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content)
        assert (
            source.take_inventory() == len(batch)
            and "body" not in source.arrivals().columns
        )
        notes.process_arrivals(
            warehouse, source.arrivals(), model.hosted(), AS_OF, files=source
        )
    assert len(model.calls()) == 3 and warehouse.read(RECORDS.name).count() == 5

    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    runs.ingest_notes(
        batch_warehouse, NoteFolder(spark, source.root), model.hosted(), AS_OF
    )
    for table in (RECORDS, FEATURES, NOTE_OUTCOMES):
        assert tuples(warehouse.read(table.name)) == tuples(
            batch_warehouse.read(table.name)
        )


def test_late_starting_stream_emits_each_name_once_and_uses_current_file_state(
    spark, warehouse, tmp_path
):
    notes_dir = tmp_path / "store" / "clinical_notes"
    notes_dir.mkdir(parents=True)
    paths = {
        name: notes_dir / f"{name}_note_20200115.json"
        for name in ("gone", "grown", "kept", "new")
    }
    source = InventoriedFolder(spark, str(notes_dir.parent), inventory=warehouse)
    for name in ("gone", "grown", "kept"):
        paths[name].write_text("x" * 1024)
    source.take_inventory()
    paths["gone"].unlink()
    for name in ("grown", "new"):
        paths[name].write_text("x" * 2048)
    source.take_inventory()

    seen_names = []
    drain(
        source.arrivals(),
        warehouse,
        "names",
        lambda batch_df, _: seen_names.extend(tuples(batch_df, "object_name")),
    )
    assert sorted(seen_names) == [
        (f"clinical_notes/{path.name}",) for path in paths.values()
    ]
    notes.catalog_arrivals(warehouse, source.arrivals(), AS_OF, files=source)
    cataloged_rows = tuples(warehouse.read(RECORDS.name), "customer_id", "file_size_kb")
    assert cataloged_rows == [("grown", 2), ("kept", 1), ("new", 2)]


def test_micro_batches_clean_up_scratch_tables(spark, store, arrivals):
    entries_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    for stream in arrivals(OBJECTS):
        notes.catalog_arrivals(store, stream, AS_OF)
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == entries_before
