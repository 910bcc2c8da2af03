"""Test session catalog registration and bucket-aware query planning."""

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from carestrata.operators import records
from carestrata.plans import buckets, segment, storage
from carestrata.schema import CONTRACTS, CUSTOMERS, FEATURES, RECORDS, RELATIONAL_TABLES
from carestrata.sources.session_catalog import BucketSpec, CatalogWarehouse
from carestrata.sources.tables import list_exported_tables
from carestrata.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, frame, tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def make_records_df(spark, customer_ids, start=0):
    rows = [
        {"health_data_id": f"h{n}", "customer_id": customer_id}
        for n, customer_id in enumerate(customer_ids, start)
    ]
    return frame(spark, RECORDS, rows)


@pytest.fixture
def bucketed(spark, warehouse, large_data):
    customers_df = frame(
        spark, CUSTOMERS, [{"customer_id": f"c{n}"} for n in range(90)]
    )
    storage.lay_out(warehouse, CUSTOMERS.name, customers_df, 6)
    storage.lay_out(
        warehouse,
        RECORDS.name,
        make_records_df(spark, [f"c{n % 100}" for n in range(600)]),
        6,
    )
    return warehouse


def test_catalog_registers_all_tables_and_reflects_later_writes(spark, awkward_dir):
    root = Warehouse.working_copy(
        spark, awkward_dir, *list_exported_tables(spark, awkward_dir)
    ).root
    store = CatalogWarehouse(spark, root, "health")
    storage.create_missing_tables(store)
    assert {
        table.name
        for table in spark.catalog.listTables("health")
        if not table.isTemporary
    } == set(RELATIONAL_TABLES)
    other_session = spark.newSession()
    for name, table in RELATIONAL_TABLES.items():
        initial_count = spark.table(f"health.{name}").count()
        store.append(name, frame(spark, table, [{table.key: "late"}]))
        assert spark.table(f"health.{name}").count() == initial_count + 1
        assert other_session.table(f"health.{name}").schema == store.read(name).schema

    storage.apply_layout(store, buckets=4)
    for table in (FEATURES, RECORDS, CONTRACTS):
        for _ in range(2):
            store.append(table.name, frame(spark, table, [{table.key: "later"}]))
            assert_same_rows(
                tuples(store.table(table.name)), tuples(store.read(table.name))
            )


def test_catalog_is_read_only_and_refresh_picks_up_external_writes(spark, tmp_path):
    store = CatalogWarehouse(spark, str(tmp_path / "clínica [1] o'neill 5%"), "odd")
    store.replace("t", spark.range(2))
    Warehouse(spark, store.root).append("t", spark.range(2, 3))
    assert store.table("t").count() == 2
    store.refresh()
    with pytest.raises(AnalysisException):
        spark.sql("INSERT OVERWRITE odd.t VALUES (9)")
    assert tuples(spark.sql("SELECT * FROM odd.t")) == [(0,), (1,), (2,)]


def test_per_customer_aggregation_and_join_avoid_shuffle(spark, bucketed):
    counts_df = buckets.apply_per_key(bucketed, [RECORDS], records.count_by_customer)
    joined_df = buckets.apply_per_key(bucketed, [CUSTOMERS, RECORDS], records.activity)
    assert (
        count_shuffles(counts_df)
        == count_shuffles(joined_df)
        == 0
        < count_shuffles(records.count_by_customer(bucketed.read(RECORDS.name)))
    )
    assert tuples(joined_df, "customer_id", "record_count") == sorted(
        (f"c{n}", 6) for n in range(90)
    )

    catalog_df = CatalogWarehouse(spark, bucketed.root, "bucketed").table(RECORDS.name)
    assert count_shuffles(records.count_by_customer(catalog_df)) == 0
    assert "SelectedBucketsCount: 1 out of 6" in get_executed_plan(
        records.count_by_customer(catalog_df.filter("customer_id = 'c7'"))
    )


def test_only_appended_rows_are_shuffled_until_rewrite_buckets_them(spark, bucketed):
    bucketed.append(
        RECORDS.name, make_records_df(spark, ["c1", "c1", "new", None], start=600)
    )
    expected = tuples(records.count_by_customer(bucketed.read(RECORDS.name)))
    counts_df = buckets.apply_per_key(bucketed, [RECORDS], records.count_by_customer)
    assert (
        count_shuffles(counts_df) == 1
        and "ENSURE_REQUIREMENTS" not in get_executed_plan(counts_df)
        and tuples(counts_df) == expected
    )

    segment.write_back(
        bucketed, spark.sql("SELECT 'h1' AS health_data_id, 2 AS cluster")
    )
    assert BucketSpec.of(bucketed.current(RECORDS.name)[0]) == BucketSpec(
        "customer_id", 6
    )
    counts_df = buckets.apply_per_key(bucketed, [RECORDS], records.count_by_customer)
    assert count_shuffles(counts_df) == 0 and tuples(counts_df) == expected


@pytest.mark.parametrize("hot", ["c3", None])
def test_skewed_customer_key_is_split_across_tasks(spark, bucketed, hot):
    bucketed.append(
        RECORDS.name, make_records_df(spark, [hot] * 600, start=600).repartition(4)
    )
    expected = tuples(
        records.activity(bucketed.read(CUSTOMERS.name), bucketed.read(RECORDS.name))
    )
    for _ in ("appended", "laid out"):
        assert (
            tuples(
                buckets.apply_per_key(bucketed, [CUSTOMERS, RECORDS], records.activity)
            )
            == expected
        )
        partition_counts_df = buckets.apply_per_key(
            bucketed,
            [RECORDS],
            lambda df: df.groupBy("customer_id", spark_partition_id()).count(),
        )
        row_counts = [count for (count,) in tuples(partition_counts_df, "count")]
        assert sum(row_counts) == 1_200 and max(row_counts) < 400
        storage.rewrite_table(bucketed, RECORDS.name, bucketed.read(RECORDS.name))


def test_mismatched_bucketing_falls_back_to_unbucketed_read(bucketed):
    expected = tuples(
        buckets.apply_per_key(bucketed, [CUSTOMERS, RECORDS], records.activity)
    )
    storage.lay_out(bucketed, RECORDS.name, bucketed.read(RECORDS.name))
    assert (
        tuples(buckets.apply_per_key(bucketed, [CUSTOMERS, RECORDS], records.activity))
        == expected
    )
