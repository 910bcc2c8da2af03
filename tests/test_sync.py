"""Tests for syncing changed note objects to the warehouse and for model version drift. All notes are synthetic."""

import json
from datetime import timedelta

import pytest

from carestrata.operators import drift
from carestrata.plans import extract, runs, segment, sync
from carestrata.plans.summaries import PATIENT_SUMMARY
from carestrata.queries import AS_OF, ingest_sql
from carestrata.schema import (
    ARCHIVED_FEATURES,
    ARCHIVED_RECORDS,
    FEATURES,
    OBJECTS,
    RECORDS,
)
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.tables import read_table
from carestrata.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, assert_same_rows, frame, tuples
from tests.stops import EchoModel, stopped_at


def make_objects_df(spark, updated_at, **ages):
    texts = {
        f"clinical_notes/{customer}_note_20200115.json": json.dumps({"Age": age})
        for customer, age in ages.items()
    }
    rows = [
        {"object_name": name, "body": json.dumps({"text": text})}
        for name, text in texts.items()
    ]
    return frame(spark, OBJECTS, [row | {"updated_at": updated_at} for row in rows])


def test_sync_recovers_from_each_write_failure_without_data_loss_or_duplicates(
    spark, awkward_dir
):
    store = Warehouse.working_copy(spark, awkward_dir, RECORDS, FEATURES)
    objects_df = read_table(spark, awkward_dir, OBJECTS)
    records_df = store.read(RECORDS.name)
    features_df = store.read(FEATURES.name)
    for table_name in (
        ARCHIVED_FEATURES.name,
        FEATURES.name,
        RECORDS.name,
        PATIENT_SUMMARY,
    ):
        with stopped_at(table_name):
            sync.sync(store, objects_df, AS_OF)
    report_df = sync.sync(store, objects_df, AS_OF)
    assert_matches_sql(report_df, awkward_dir, ingest_sql.SYNC_CHANGED_NOTES)
    assert {action for (action,) in tuples(report_df, "action")} == {"deleted", "reset"}

    changed_df = report_df.select("health_data_id")
    archived_rows = tuples(store.read(ARCHIVED_RECORDS.name), *RECORDS.columns)
    assert_same_rows(
        archived_rows,
        tuples(records_df.join(changed_df, "health_data_id", "left_semi")),
    )
    unchanged_dfs = (
        df.join(changed_df, "health_data_id", "left_anti")
        for df in (records_df, store.read(RECORDS.name))
    )
    assert_same_rows(*map(tuples, unchanged_dfs))
    archived_features_df = store.read(ARCHIVED_FEATURES.name).select(FEATURES.columns)
    assert tuples(store.read(FEATURES.name).union(archived_features_df)) == tuples(
        features_df
    )

    history_before = [
        store.history(table.name) for table in (RECORDS, FEATURES, ARCHIVED_RECORDS)
    ]
    assert sync.sync(store, objects_df, AS_OF + timedelta(1)).isEmpty()
    assert history_before == [
        store.history(table.name) for table in (RECORDS, FEATURES, ARCHIVED_RECORDS)
    ]


def test_updated_note_is_reextracted_and_stale_reply_is_not_replayed(
    spark, warehouse, tmp_path
):
    model = EchoModel(tmp_path / "calls").hosted()
    sync_time = AS_OF + timedelta(2)
    runs.ingest_notes(
        warehouse,
        make_objects_df(spark, AS_OF, same=10, rewritten=20, removed=30),
        model,
        AS_OF,
    )
    segment.write_back(
        warehouse,
        warehouse.read(RECORDS.name).selectExpr("health_data_id", "1 AS cluster"),
    )
    objects_df = make_objects_df(spark, AS_OF, same=10).union(
        make_objects_df(spark, AS_OF + timedelta(1), rewritten=21)
    )

    report_rows = tuples(
        sync.sync(warehouse, objects_df, sync_time),
        "customer_id",
        "action",
        "features_removed",
    )
    assert report_rows == [("removed", "deleted", 1), ("rewritten", "reset", 1)]
    labels = tuples(
        warehouse.read(RECORDS.name),
        "customer_id",
        "annotation_status",
        "data_quality_score",
    )
    assert labels == [("rewritten", None, None), ("same", "CLUSTERED", 1.0)]
    assert extract.replay(warehouse).features.isEmpty()
    extract.process_pending(warehouse, objects_df, model, sync_time)
    assert tuples(warehouse.read(FEATURES.name), "feature_value") == [("10",), ("21",)]


def test_change_detection_is_scoped_to_folder_prefix(spark, warehouse, tmp_path):
    paths = {
        "inside": "store://notes/a/1.json",
        "beside": "store://notes/b/1.json",
        "elsewhere": "s3://a/1.json",
    }
    rows = [
        {"health_data_id": key, "file_path": path, "data_type": "clinical_note"}
        for key, path in paths.items()
    ]
    warehouse.replace(RECORDS.name, frame(spark, RECORDS, rows))
    outdated_df = sync.outdated(warehouse, NoteFolder(spark, str(tmp_path), "a/"))
    assert tuples(outdated_df, "health_data_id", "action") == [("inside", "deleted")]


def test_version_drift_matches_hand_computed_values(spark, either_route):
    data = {
        ("age", "v1"): [("h1", "10"), ("h1", "20"), ("h2", "30"), ("h2", "old")],
        ("age", "v2"): [("h1", "20."), ("h3", "30")],
        (None, "v1"): [("h1", None), ("h1", "1"), ("h1", "1")],
        (None, "v2"): [("h4", None), ("h4", "1"), ("h4", "1")] * 7,
        ("only new", "v2"): [("h5", "5"), (None, "9")],
        ("other", "v3"): [("h6", "1")],
    }
    columns = ("feature_name", "model_version", "health_data_id", "feature_value")
    features_df = frame(
        spark,
        FEATURES,
        [dict(zip(columns, key + row)) for key, rows in data.items() for row in rows],
    )
    assert tuples(drift.compute_version_drift(features_df, "v1", "v2")) == [
        (None, None, 1, 1, 0.5, 0.25, 1.0, 1.0, 0.0, 0.0),
        (None, "age", 2, 2, 1.0, 0.5, 20.0, 25.0, pytest.approx(1 / 3), 0.75),
        (None, "only new", 0, 1, 0.0, 0.25, None, 5.0, None, None),
    ]
    drift_without_baseline = tuples(
        drift.compute_version_drift(features_df, "v0", "v3")
    )
    assert drift_without_baseline == [
        (None, "other", 0, 1, None, 1.0, None, 1.0, None, None)
    ]
