"""Tests for the catalog and extraction jobs: outcomes, reruns and crash recovery. All notes are synthetic."""

import hashlib
import itertools
import json
import os
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from carestrata.operators import replies
from carestrata.operators.inference import HostedModel, RecordedModel
from carestrata.plans import catalog, extract, runs
from carestrata.queries import AS_OF, extraction_sql
from carestrata.schema import (
    CUSTOMERS,
    FEATURES,
    NOTE_OUTCOMES,
    OBJECTS,
    RECORDS,
    REJECTED_OBJECTS,
    REJECTED_REPLIES,
    REPLIES,
    RUN_COUNTS,
    SOURCES,
)
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.tables import create_local_df, read_table
from carestrata.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, frame, settings, tuples
from tests.stops import EchoModel, connect_by_length, stopped_at

VALID_RESPONSE = '{"Age": "45", "symptoms": {"Chest Pain": 0.80}, "risk_score": 0.5}'
NEXT_AS_OF = AS_OF + timedelta(days=1)


@pytest.fixture
def echo(tmp_path):
    return EchoModel(tmp_path / "calls")


def note_objects(spark, **texts):
    rows = [
        {
            "object_name": f"clinical_notes/{customer_id}_note_20200115.json",
            "body": json.dumps({"text": text}),
        }
        for customer_id, text in texts.items()
    ]
    return frame(spark, OBJECTS, rows * 2)


def test_evaluate_replies_returns_expected_outcomes_and_features(spark):
    expected = {
        '{"Age":0,"Gender":"","risk_score":0.0}': ("ok", {"risk_score": "0.0"}),
        '{"Age":"0"}': ("ok", {"age": "0"}),
        '{"symptoms":{"Fever":null}}': ("ok", {"fever": "None"}),
        '{"Age":"45","symptoms":["fever"]}': ("ok", {"age": "45"}),
        '{"risk_score":0.0001}': ("ok", {"risk_score": "0.0001"}),
        '{"symptoms":{"a":1,"a":2}}': ("ok", {"a": "2"}),
        '{"diagnosis":"{}","Height":"false"}': (
            "ok",
            {"primary_diagnosis": "{}", "height": "false"},
        ),
        '{"age":"45"}': ("no_features", {}),
        '{"Age":"45"': ("bad_json", {}),
        '[{"Age":"45"}]': ("bad_json", {}),
        f'{{"Gender":"{"x" * 101}"}}': ("rejected", {"gender": "x" * 101}),
        None: ("model_error", {}),
    }
    evaluated_df = replies.evaluate_replies(
        frame(spark, REPLIES, [{"reply": reply} for reply in expected])
    )
    actual = {
        row.reply: (
            row.outcome,
            {f.feature_name: f.feature_value for f in row.features},
        )
        for row in evaluated_df.collect()
    }
    assert actual == expected


def test_client_receives_full_note_and_settings(spark, echo):
    text = " é😀 " * 50_000
    notes_df = create_local_df(
        spark, [("h1", text), ("h2", "fail")], "health_data_id STRING, text STRING"
    )
    model = echo.hosted(prompt="Return JSON.", threads=3, retries=2, pause_seconds=0)
    succeeded, failed = sorted(
        model.ask(notes_df, AS_OF).collect(), key=lambda row: row.health_data_id
    )

    request = f"Return JSON.\n\nClinical Note:\n{text}"
    expected_settings = {
        "response_format": "application/json",
        "temperature": 0.2,
        "max_output_tokens": 1024,
    }
    assert [request, expected_settings] in echo.calls()
    assert succeeded.request_md5 == hashlib.md5(request.encode()).hexdigest()
    assert (succeeded.request_chars, succeeded.reply, succeeded.error) == (
        len(request),
        text,
        None,
    )
    assert (failed.reply, failed.error) == (None, "TimeoutError: no answer")
    assert echo.texts().count("fail") == 3


def test_non_text_reply_is_recorded_as_per_note_error(spark):
    notes_df = create_local_df(
        spark, [("h1", "x")], "health_data_id STRING, text STRING"
    )
    (call,) = (
        HostedModel(lambda: lambda request, settings: None, "v")
        .ask(notes_df, AS_OF)
        .collect()
    )
    assert call.reply is None and call.error.startswith("TypeError")


def test_model_is_called_for_every_readable_pending_note(spark, awkward_dir, data_dir):
    model = HostedModel(connect_by_length, "v", prompt="Return JSON.")
    for folder in (awkward_dir, f"{data_dir}/sf0.01"):
        warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
        calls_df = extract.request_pending_replies(
            warehouse, read_table(spark, folder, OBJECTS), model
        )
        requests_df = calls_df.select("health_data_id", "request_md5", "request_chars")
        assert_matches_sql(requests_df, folder, extraction_sql.MODEL_REQUESTS)
        assert calls_df.filter("reply IS NULL OR error IS NOT NULL").isEmpty()


def test_catalog_is_idempotent(spark, warehouse):
    objects_df = note_objects(spark, **{"a": "", "b": "", "x" * 21: ""})
    first_run = catalog.catalog(warehouse, objects_df, AS_OF)
    second_run = catalog.catalog(warehouse, objects_df, NEXT_AS_OF)
    assert first_run.counts == {
        "inserted": 2,
        "skipped": 0,
        "rejected": 1,
        "ignored": 0,
    }
    assert second_run.counts == {
        "inserted": 0,
        "skipped": 2,
        "rejected": 1,
        "ignored": 0,
    }
    records = tuples(warehouse.read(RECORDS.name), "customer_id", "ingestion_timestamp")
    assert records == [("a", AS_OF), ("b", AS_OF)]
    customers = tuples(
        warehouse.read(CUSTOMERS.name), "customer_id", "first_name", "last_name"
    )
    assert customers == [("a", "jane", "doe"), ("b", "jane", "doe")]
    sources = tuples(warehouse.read(SOURCES.name), "source_id", "source_name")
    assert sources == [("SRC_002", "Clinical Notes Source")]
    assert tuples(warehouse.read(REJECTED_OBJECTS.name), "reason") == [
        ("customer_id_too_long",)
    ]


def test_nightly_run_recovers_from_interruption_at_every_write(spark, warehouse, echo):
    objects_df = note_objects(
        spark, a=VALID_RESPONSE, b="fail", c="not json", d=" ", e=7, f="{}"
    )
    for table in (CUSTOMERS, RECORDS, RUN_COUNTS, REPLIES, NOTE_OUTCOMES):
        with stopped_at(table.name, skip=int(table in (CUSTOMERS, REPLIES))):
            runs.nightly(warehouse, objects_df, echo.hosted(), AS_OF)
    for table, skip in (
        (FEATURES.name, 0),
        (RUN_COUNTS.name, 1),
        ("patient_summary", 0),
    ):
        with stopped_at(table, skip):
            runs.nightly(warehouse, objects_df, echo.hosted(), AS_OF)
    expected_counts = [
        *(
            ("catalog", name, 6 * (name == "inserted"))
            for name in ("inserted", "skipped", "rejected", "ignored")
        ),
        *(("extract", name, int(name != "rejected")) for name in replies.OUTCOMES),
        ("extract", "features_added", 3),
        ("summary", "customers", 6),
    ]
    for _ in range(2):
        summary_df = runs.nightly(
            Warehouse(spark, warehouse.root), objects_df, echo.hosted(), AS_OF
        )
        assert tuples(warehouse.read(RUN_COUNTS.name).drop("run_time")) == sorted(
            expected_counts
        )

    metrics = tuples(
        summary_df, "customer_id", "pending_count", "symptom_count", "avg_risk_score"
    )
    assert metrics == [
        ("a", 0, 1, 0.5),
        *((customer_id, 1, 0, None) for customer_id in "bcdef"),
    ]
    assert echo.texts() == sorted([VALID_RESPONSE, "fail", "not json", "{}"])
    outcomes = [
        outcome for (outcome,) in tuples(warehouse.read(NOTE_OUTCOMES.name), "outcome")
    ]
    assert outcomes == [
        "bad_json",
        "blank",
        "model_error",
        "no_features",
        "ok",
        "read_error",
    ]
    audit_columns = ("extraction_method", "model_version", "created_timestamp")
    assert (
        tuples(warehouse.read(FEATURES.name), *audit_columns)
        == [("hosted-llm", "echo", AS_OF)] * 3
    )


def test_later_run_retries_failures_and_reuses_successful_replies(
    spark, warehouse, echo
):
    objects_df = note_objects(spark, a=VALID_RESPONSE, b="fail")
    catalog.catalog(warehouse, objects_df)
    with stopped_at(NOTE_OUTCOMES.name):
        extract.process_pending(warehouse, objects_df, echo.hosted(), AS_OF)
    result = extract.process_pending(warehouse, objects_df, echo.hosted(), NEXT_AS_OF)
    assert echo.texts() == sorted([VALID_RESPONSE, "fail", "fail"])
    assert (
        result.counts["ok"],
        result.counts["model_error"],
        result.features.count(),
    ) == (1, 1, 3)


def test_uses_latest_reply_and_leaves_recorded_replies_unchanged(
    spark, warehouse, echo
):
    objects_df = note_objects(spark, a="asked again", b="not asked again")
    note_ids = dict(
        tuples(
            catalog.catalog(warehouse, objects_df).records,
            "customer_id",
            "health_data_id",
        )
    )
    calls = [
        {
            "reply_id": n,
            "health_data_id": note_ids[customer_id],
            "replied_at": AS_OF - timedelta(9 - n),
            "reply": reply,
        }
        for n, (customer_id, reply) in enumerate(
            [("a", VALID_RESPONSE), ("a", None), ("b", None), ("b", VALID_RESPONSE)]
        )
    ]
    recorded_df = warehouse.replace(REPLIES.name, frame(spark, REPLIES, calls))
    result = extract.process_pending(
        warehouse, objects_df, RecordedModel(recorded_df), AS_OF
    )
    assert tuples(result.features, "health_data_id") == [(note_ids["b"],)] * 3
    assert tuples(warehouse.read(REPLIES.name)) == tuples(recorded_df)

    extract.request_pending_replies(warehouse, objects_df, echo.hosted(), NEXT_AS_OF)
    assert echo.texts() == ["asked again"]


def test_request_batches_respect_size_limit_and_persist_across_interruption(
    spark, warehouse, echo
):
    texts = {f"c{n}": f"note {n:02d}" for n in range(30)}
    objects_df = note_objects(spark, **texts)
    model = echo.hosted(calls_per_wave=7, tasks=1)
    catalog.catalog(warehouse, objects_df)
    with stopped_at(REPLIES.name, skip=3):
        extract.request_pending_replies(warehouse, objects_df, model, AS_OF)
    assert 0 < len(echo.texts()) <= 14
    calls_df = extract.request_pending_replies(warehouse, objects_df, model, AS_OF)
    assert (
        echo.texts()
        == [reply for (reply,) in tuples(calls_df, "reply")]
        == list(texts.values())
    )
    assert all(
        spark.read.parquet(commit.path).count() <= 7
        for commit in warehouse.history(REPLIES.name)
    )


def test_only_files_in_batch_are_opened(spark, warehouse, echo, tmp_path):
    note_folder = NoteFolder(spark, str(tmp_path / "files"))
    note_folder.write(note_objects(spark, **dict.fromkeys("abcde", VALID_RESPONSE)))
    opened_names, original_open = [], NoteFolder.open

    def spy_open(folder, names):
        opened_names.extend(tuples(names))
        return original_open(folder, names)

    with patch.object(NoteFolder, "open", spy_open):
        for _ in range(2):
            runs.ingest_notes(
                warehouse,
                note_folder,
                echo.hosted(),
                AS_OF,
                extraction_method="trial",
                batch_size=2,
            )
    assert len(set(opened_names)) == len(echo.texts()) == 2
    assert (
        tuples(warehouse.read(FEATURES.name), "extraction_method") == [("trial",)] * 6
    )


def test_task_retry_stores_one_reply_per_note(spark, warehouse):
    def connect():
        call_counter = itertools.count()

        def client(request, settings):
            attempt = TaskContext.get().attemptNumber()
            if attempt == 0 and next(call_counter) == 15:
                os._exit(1)
            return f"attempt {attempt}"

        return client

    objects_df = note_objects(spark, **{f"c{n}": "x" for n in range(60)})
    records_df = catalog.catalog(warehouse, objects_df).records
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        extract.request_pending_replies(
            warehouse, objects_df, HostedModel(connect, "v", tasks=2), AS_OF
        )
    stored_replies = tuples(warehouse.read(REPLIES.name), "health_data_id", "reply")
    assert stored_replies == [
        (note_id, "attempt 1") for (note_id,) in tuples(records_df, "health_data_id")
    ]


def test_failing_notes_do_not_starve_other_pending_notes(spark, warehouse, echo):
    objects_df = note_objects(
        spark, a=" ", b="fail", c=VALID_RESPONSE, d=None, e="fail", f="not json"
    )
    catalog.catalog(warehouse, objects_df)
    for day, batch_size in enumerate([0, 2, 2]):
        run_time = AS_OF + timedelta(day)
        result = extract.process_pending(
            warehouse, objects_df, echo.hosted(), run_time, batch_size
        )
        assert sum(result.counts.values()) == batch_size
    assert echo.texts() == sorted([VALID_RESPONSE, "fail", "fail", "not json"])
    assert (
        warehouse.read(NOTE_OUTCOMES.name).select("health_data_id").distinct().count()
        == 4
    )
    assert warehouse.read(FEATURES.name).count() == 3


def test_processed_notes_match_pending_batch_query(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES, REPLIES)
    model = RecordedModel(read_table(spark, folder, REPLIES))
    for _ in range(2):
        extract.process_pending(
            warehouse, read_table(spark, folder, OBJECTS), model, AS_OF, batch_size=200
        )
    attempted_df = warehouse.read(NOTE_OUTCOMES.name).select("health_data_id")
    assert_matches_sql(
        attempted_df,
        folder,
        f"SELECT health_data_id FROM ({extraction_sql.PENDING_BATCH})",
    )


def test_unreadable_files_move_to_end_of_queue(spark, warehouse, echo, tmp_path):
    note_folder = NoteFolder(spark, str(tmp_path / "files"))
    note_folder.write(note_objects(spark, blank=" ", broken=7, failing="fail"))
    runs.ingest_notes(warehouse, note_folder, echo.hosted(), AS_OF)
    note_folder.write(note_objects(spark, new=VALID_RESPONSE))
    catalog.catalog(warehouse, note_folder)
    queue = tuples(
        extract.select_pending_batch(warehouse, note_folder, 2),
        "batch_position",
        "file_path",
        "attempts",
    )
    assert [
        (path.split("/")[-1].split("_")[0], attempts) for _, path, attempts in queue
    ] == [("new", 0), ("failing", 1)]


def test_replay_backfills_missing_features_idempotently(spark, warehouse):
    note_id = "cc463bea868b3750e38d"
    reply_log = [
        (note_id, VALID_RESPONSE),
        (note_id, "{"),
        (note_id, None),
        ("gone", VALID_RESPONSE),
    ]
    calls = [
        {
            "reply_id": n,
            "health_data_id": health_data_id,
            "replied_at": AS_OF,
            "reply": reply,
        }
        for n, (health_data_id, reply) in enumerate(reply_log)
    ]
    existing_feature = {
        "feature_id": "60303c7f010270a3de0e",
        "health_data_id": note_id,
        "unit": "untouched",
    }
    warehouse.replace(
        RECORDS.name, frame(spark, RECORDS, [{"health_data_id": note_id}])
    )
    warehouse.replace(FEATURES.name, frame(spark, FEATURES, [existing_feature]))
    warehouse.replace(REPLIES.name, frame(spark, REPLIES, calls))

    rejection_counts = {"no_record": 1, "bad_json": 1, "rejected": 0}
    assert extract.replay(warehouse).counts == rejection_counts | {
        "features_inserted": 2,
        "features_skipped": 1,
    }
    assert extract.replay(warehouse).counts == rejection_counts | {
        "features_inserted": 0,
        "features_skipped": 3,
    }
    assert tuples(warehouse.read(FEATURES.name), "unit") == [
        ("probability",),
        ("untouched",),
        ("years",),
    ]
    quarantined = tuples(warehouse.read(REJECTED_REPLIES.name), "reply_id", "reason")
    assert quarantined == [(1, "bad_json"), (3, "no_record")]
