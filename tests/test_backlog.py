"""Tests for draining the backlog and rate limiting model calls. All notes are synthetic."""

import time
import uuid
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest

from carestrata.operators import rate_limit
from carestrata.operators.inference import NOTE_HEADING, HostedModel, RecordedInTurn
from carestrata.plans import backlog, catalog, extract
from carestrata.queries import AS_OF, extraction_sql
from carestrata.schema import FEATURES, ABANDONED_NOTES, OBJECTS, RECORDS, REPLIES
from carestrata.sources.tables import create_local_df, read_tables
from carestrata.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, tuples
from tests.stops import stopped_at
from tests.test_extraction import VALID_RESPONSE, note_objects


class FlakyService:
    """Fake service that fails the first `n` calls for the note `<name> <n>` and logs each call's timestamp."""

    def __init__(self, log_dir):
        self.folder = log_dir
        log_dir.mkdir()

    def hosted(self, **options):
        log_dir, response = self.folder, VALID_RESPONSE

        def client(request, settings):
            name, num_failures = request.partition(NOTE_HEADING)[2].split()
            (log_dir / f"{name}-{time.time()}-{uuid.uuid4().hex}").touch()
            if len(list(log_dir.glob(f"{name}-*"))) <= int(num_failures):
                raise TimeoutError("no answer")
            return response

        return HostedModel(lambda: client, "flaky", **options)

    def calls(self):
        return sorted(
            (float(path.name.split("-")[1]), path.name.split("-")[0])
            for path in self.folder.iterdir()
        )

    def busiest_second(self):
        return max(
            sum(start <= timestamp < start + 1 for timestamp, _ in self.calls())
            for start, _ in self.calls()
        )


@pytest.fixture
def flaky(tmp_path):
    return FlakyService(tmp_path / "calls")


@pytest.fixture
def clock(monkeypatch):
    """Patch the rate limiter with a fake clock that only advances on `sleep`."""
    fake_clock = SimpleNamespace(now=1000.03)
    fake_clock.time = fake_clock.monotonic = lambda: fake_clock.now
    fake_clock.sleep = lambda seconds: setattr(
        fake_clock, "now", fake_clock.now + seconds
    )
    monkeypatch.setattr(rate_limit, "time", fake_clock)
    return fake_clock


def collect_with_customer_id(warehouse, df, *columns):
    return tuples(
        df.join(warehouse.read(RECORDS.name), "health_data_id"), "customer_id", *columns
    )


def test_tokens_interleave_evenly_across_tasks(clock):
    timestamps = []
    for task_index in range(4):
        clock.now = 1000.03
        bucket = rate_limit.TokenBucket(10, task_index, 4)
        timestamps += [bucket.take() or clock.now for _ in range(5)]
    assert sorted(timestamps) == pytest.approx(
        [1000.1 + step / 10 for step in range(20)], abs=1e-6
    )


def test_burst_after_idle_period_is_limited_to_bucket_capacity(clock):
    bucket = rate_limit.TokenBucket(10, capacity=3)
    clock.sleep(60)
    assert [bucket.take() or clock.now for _ in range(5)] == pytest.approx(
        [1060.03] * 3 + [1060.1, 1060.2], abs=1e-6
    )


def test_rate_limit_applies_across_tasks_threads_and_retries(spark, flaky):
    notes_df = create_local_df(
        spark,
        [(f"h{n}", f"n{n} 1") for n in range(30)],
        "health_data_id STRING, text STRING",
    )
    model = flaky.hosted(
        tasks=3, threads=4, retries=1, pause_seconds=0, calls_per_second=10
    )
    assert tuples(model.ask(notes_df, AS_OF), "reply") == [(VALID_RESPONSE,)] * 30
    # Allow one extra call: a thread that wakes late can push its call into the next second.
    assert len(flaky.calls()) == 60 and flaky.busiest_second() <= 11


def test_drain_resumes_without_duplicate_calls_and_is_idempotent(
    spark, warehouse, flaky
):
    objects_df = note_objects(spark, a="a 0", b="b 1", c="c 2", d="d 3", e=" ", f=7)
    catalog.catalog(warehouse, objects_df)
    model = flaky.hosted(retries=5, tasks=2)
    for table_name, skip in ((FEATURES.name, 1), (REPLIES.name, 1)):
        with stopped_at(table_name, skip):
            backlog.drain(warehouse, objects_df, model, calls_per_second=2)
    expected = [
        *(("a", 1, "ok", 3), ("b", 2, "ok", 3), ("c", 3, "ok", 3)),
        *(("d", 3, "model_error", 0), ("e", 0, "blank", 0), ("f", 0, "read_error", 0)),
    ]
    for _ in range(2):
        report_df = backlog.drain(warehouse, objects_df, model, calls_per_second=2)
        assert (
            collect_with_customer_id(
                warehouse, report_df, "calls", "outcome", "features_added"
            )
            == expected
        )
        assert Counter(name for _, name in flaky.calls()) == {
            "a": 1,
            "b": 2,
            "c": 3,
            "d": 3,
        }
    abandoned_rows = collect_with_customer_id(
        warehouse, warehouse.read(ABANDONED_NOTES.name), "calls", "outcome"
    )
    assert abandoned_rows == [row[:3] for row in expected[3:]]
    assert (
        warehouse.read(REPLIES.name).select("reply_id").distinct().count() == 9
        and flaky.busiest_second() <= 3
    )

    assert ("d", 4, "ok") in collect_with_customer_id(
        warehouse, backlog.drain(warehouse, objects_df, model, 4), "calls", "outcome"
    )


def test_notes_with_fewest_attempts_are_processed_first(spark, warehouse, flaky):
    attempted_df = note_objects(spark, a="a 1", b="b 1")
    catalog.catalog(warehouse, attempted_df)
    extract.process_pending(
        warehouse, attempted_df, flaky.hosted(), AS_OF - timedelta(1)
    )
    objects_df = attempted_df.union(note_objects(spark, c="c 0", d="d 0"))
    catalog.catalog(warehouse, objects_df)
    backlog.drain(warehouse, objects_df, flaky.hosted(), batch_size=2, run_time=AS_OF)
    call_order = [name for _, name in flaky.calls()]
    assert (sorted(call_order[2:4]), sorted(call_order[4:])) == (["c", "d"], ["a", "b"])


def test_report_is_independent_of_batch_size(spark, awkward_dir):
    warehouse = Warehouse.working_copy(spark, awkward_dir, RECORDS, FEATURES)
    objects_df, replies_df = read_tables(spark, awkward_dir, OBJECTS, REPLIES)
    report_df = backlog.drain(
        warehouse, objects_df, RecordedInTurn(replies_df), batch_size=40
    )
    assert_matches_sql(report_df, awkward_dir, extraction_sql.DRAIN_BACKLOG)
    assert all(
        spark.read.parquet(batch.path).count() <= 40
        for batch in warehouse.history(REPLIES.name)
    )


def test_limits_must_be_positive(warehouse, flaky):
    for limits in ({"max_calls": 0}, {"batch_size": 0}, {"calls_per_second": 0}):
        with pytest.raises(ValueError, match=next(iter(limits))):
            backlog.drain(warehouse, None, flaky.hosted(), **limits)
