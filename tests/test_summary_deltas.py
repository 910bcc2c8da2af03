"""Tests for incremental maintenance of the running summary as a log of deltas."""

import pytest
from pyspark.sql.functions import col

from carestrata.operators import summary
from carestrata.plans import refile, summaries, sync
from carestrata.plans.summaries import SUMMARY_DELTAS, SUMMARY_INTAKE
from carestrata.schema import CUSTOMERS, FEATURES, OBJECTS, RECORDS
from carestrata.sources.tables import read_table
from carestrata.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, frame, tuples
from tests.stops import stopped_at

COLUMNS = ("customer_id", *summary.TOTAL_COLUMNS, "avg_risk_score")


@pytest.fixture
def store(spark, awkward_dir):
    return Warehouse.working_copy(spark, awkward_dir, RECORDS, FEATURES)


def append_risk_features(store, customer_id):
    record_id = (
        store.read(RECORDS.name)
        .filter(col("customer_id").eqNullSafe(customer_id))
        .first()
        .health_data_id
    )
    store.append(FEATURES.name, make_risk_features_df(store.spark, record_id))


def make_risk_features_df(spark, record_id):
    return frame(
        spark,
        FEATURES,
        [{"health_data_id": record_id, "feature_type": "risk", "feature_value": "0.5"}]
        * 3,
    )


def append_record(store, record_id, customer_id):
    store.append(
        RECORDS.name,
        frame(
            store.spark,
            RECORDS,
            [{"health_data_id": record_id, "customer_id": customer_id}],
        ),
    )


def assert_matches_full_rebuild(store):
    rebuilt_df = summary.summarize(store.read(RECORDS.name), store.read(FEATURES.name))
    assert_same_rows(
        tuples(summaries.running_summary(store), *COLUMNS), tuples(rebuilt_df, *COLUMNS)
    )


def test_batch_writes_deltas_only_for_affected_customers(spark, store, either_route):
    summaries.catch_up(store)
    for customer_id in ("CUST", None):
        append_risk_features(store, customer_id)
        merged_df = summaries.catch_up(store)
        delta_df = spark.read.parquet(store.history(SUMMARY_DELTAS)[-1].path)
        assert tuples(delta_df, "customer_id", "feature_count") == [(customer_id, 3)]
        assert tuples(
            merged_df.filter("new_features > 0"), "customer_id", "new_features"
        ) == [(customer_id, 3)]
    assert_matches_full_rebuild(store)


def test_log_compaction_preserves_summary(store, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_DELTAS", 2)
    summaries.catch_up(store)
    for expected_writes in (2, 3, 2):
        append_risk_features(store, "CUST")
        rows_before = tuples(summaries.catch_up(store))
        assert len(store.current(SUMMARY_DELTAS)) == expected_writes
    assert summaries.compact(store) and not summaries.compact(store)
    assert_same_rows(tuples(summaries.catch_up(store)), rows_before)
    assert store.read(SUMMARY_DELTAS).count() == len(rows_before)
    assert_matches_full_rebuild(store)


def test_customer_filter_is_pushed_down_to_file_scan(store):
    customer_df = summaries.catch_up(store).filter("customer_id = 'CUST'")
    assert (
        "EqualTo(customer_id,CUST)"
        in customer_df._jdf.queryExecution().executedPlan().toString()
    )


def test_features_arriving_before_record_are_counted_once_despite_failure(
    spark, store, either_route
):
    for _ in range(2):
        store.append(FEATURES.name, make_risk_features_df(spark, "early"))
        summaries.catch_up(store)
    assert tuples(
        store.read(SUMMARY_INTAKE).filter("health_data_id = 'early'"), "feature_count"
    ) == [(6,)]
    append_record(store, "early", "newcomer")
    with stopped_at(SUMMARY_DELTAS):
        summaries.catch_up(store)
    store.append(FEATURES.name, make_risk_features_df(spark, "early"))
    customer_df = summaries.catch_up(Warehouse(spark, store.root)).filter(
        "customer_id = 'newcomer'"
    )
    assert tuples(customer_df, "feature_count", "new_features") == [(9, 3)]
    assert_matches_full_rebuild(store)


def test_replayed_batch_does_not_double_count_pending_features(spark, warehouse):
    append_record(warehouse, "known", "first")
    summaries.merge_into_summary(
        warehouse, make_risk_features_df(spark, "early"), "stream.0"
    )
    append_record(warehouse, "early", None)
    for batch_tag in ("stream.1", "stream.1", "stream.2"):
        merged_df = summaries.merge_into_summary(
            warehouse, make_risk_features_df(spark, "known"), batch_tag
        )
    assert tuples(merged_df, "customer_id", "feature_count") == [
        (None, 3),
        ("first", 6),
    ]


@pytest.mark.parametrize("job", [refile.refile, sync.sync])
def test_running_summary_reflects_reassigned_and_deleted_notes(spark, data_dir, job):
    dataset_dir = f"{data_dir}/sf0.01"
    store = Warehouse.working_copy(spark, dataset_dir, CUSTOMERS, RECORDS, FEATURES)
    counts_before = tuples(summaries.catch_up(store), "customer_id", "feature_count")
    job(store, read_table(spark, dataset_dir, OBJECTS))
    assert (
        tuples(summaries.running_summary(store), "customer_id", "feature_count")
        != counts_before
    )
    assert_matches_full_rebuild(store)
