"""Test table state after deletes, default backfills and loads, including interrupted runs and reruns."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from carestrata import schema
from carestrata.operators import summary
from carestrata.plans import adopt, maintain, refile, summaries
from carestrata.queries import AS_OF
from carestrata.schema import CONTRACTS, CUSTOMERS, FEATURES, MEMBERSHIPS, RECORDS
from tests.helpers import write_parquet_table, frame, tuples
from tests.stops import stopped_at

# Each row holds its table's leading columns: the primary key, then the foreign keys.
ROWS_BY_TABLE = {
    CUSTOMERS: [("free",), ("bound",), ("other",)],
    RECORDS: [
        ("h1", "free"),
        ("h2", "bound"),
        ("h3", "other"),
        ("h4", "ghost"),
        ("h5", None),
    ],
    FEATURES: [
        ("f1", "h1"),
        ("f2", "h1"),
        ("f3", "h2"),
        ("f4", "h4"),
        ("f5", "h9"),
        ("f6", None),
    ],
    MEMBERSHIPS: [("m1", "free"), ("m1", "free"), ("m2", "bound"), ("m3", None)],
    CONTRACTS: [("k1", "bound"), ("k2", "bound")],
    schema.CONTRACT_BENEFITS: [("b1", "k1"), ("b2", "k2")],
}


@pytest.fixture
def store(spark, warehouse):
    for table, rows in ROWS_BY_TABLE.items():
        warehouse.replace(
            table.name, frame(spark, table, [dict(zip(table.columns, r)) for r in rows])
        )
    return warehouse


def keys(warehouse, table):
    return [key for (key,) in tuples(warehouse.read(table.name), table.key)]


def test_interrupted_delete_creates_no_orphans_and_can_resume(store, either_route):
    def delete_customers():
        requests_df = store.read(CUSTOMERS.name).filter("customer_id <> 'other'")
        return maintain.delete(store, CUSTOMERS, requests_df)

    with stopped_at(RECORDS.name):
        delete_customers()
    assert keys(store, FEATURES) == ["f3", "f4", "f5", "f6"]
    assert "free" in keys(store, CUSTOMERS)

    assert tuples(delete_customers(), "customer_id", "outcome") == [
        ("bound", "refused"),
        ("free", "deleted"),
    ]
    assert keys(store, CUSTOMERS) == ["bound", "other"]
    assert keys(store, RECORDS) == ["h2", "h3", "h4", "h5"]
    assert keys(store, FEATURES) == ["f3", "f4", "f5", "f6"]
    assert keys(store, MEMBERSHIPS) == ["m2", "m3"]


def test_deletes_cascade_from_any_table(store):
    report_df = maintain.delete(
        store, CONTRACTS, store.read(CONTRACTS.name).filter("contract_id = 'k1'")
    )
    assert tuples(report_df) == [("k1", "deleted", 0, 1)]
    assert (keys(store, CONTRACTS), keys(store, schema.CONTRACT_BENEFITS)) == (
        ["k2"],
        ["b2"],
    )


def test_delete_where_retains_children_while_parent_key_exists(spark, store):
    cancelled_rows = [
        {"contract_id": key, "status": "CANCELLED"} for key in ("k1", "k3", "k3", None)
    ]
    store.append(CONTRACTS.name, frame(spark, CONTRACTS, [*cancelled_rows, {}]))
    benefits = schema.CONTRACT_BENEFITS
    store.append(
        benefits.name,
        frame(spark, benefits, [{benefits.key: "b3", "contract_id": "k3"}, {}]),
    )
    with stopped_at(CONTRACTS.name):
        maintain.delete_where(store, CONTRACTS, col("status") == "CANCELLED")
    report_df = maintain.delete_where(store, CONTRACTS, col("status") == "CANCELLED")
    assert tuples(report_df, "contract_id", "rows_deleted", "rows_kept") == [
        (None, 1, 0),
        ("k1", 1, 1),
        ("k3", 2, 0),
    ]
    assert (keys(store, CONTRACTS), keys(store, benefits)) == (
        [None, "k1", "k2"],
        [None, "b1", "b2"],
    )


def test_adopt_cascades_rejections_and_resumes_after_interruption(warehouse, tmp_path):
    customer_fields = {"first_name": "a", "last_name": "b"}
    record_fields = {"ingestion_timestamp": AS_OF}
    rows_by_table = {
        CUSTOMERS: [
            (("good",), customer_fields),
            (("long",), customer_fields | {"status": "s" * 21}),
        ],
        RECORDS: [(("h1", "good"), record_fields)] * 2
        + [(("h2", "long"), record_fields), (("h3", "ghost"), record_fields)],
        FEATURES: [
            ((f"f{n}", f"h{n}"), {"feature_type": "t", "created_timestamp": AS_OF})
            for n in (1, 2)
        ],
    }
    for table, rows in rows_by_table.items():
        write_parquet_table(
            tmp_path / f"{table.name}.parquet",
            table,
            [dict(zip(table.columns, ids)) | fields for ids, fields in rows],
        )
    with stopped_at(RECORDS.name):
        adopt.adopt(warehouse, str(tmp_path))
    assert not warehouse.has(FEATURES.name)
    for _ in range(2):
        assert tuples(adopt.adopt(warehouse, str(tmp_path))) == [
            (RECORDS.name, "loaded", 1, 2),
            (RECORDS.name, "missing_parent", 1, 1),
            (RECORDS.name, "parent_rejected", 1, 1),
            (FEATURES.name, "loaded", 1, 1),
            (FEATURES.name, "parent_rejected", 1, 1),
            (CUSTOMERS.name, "loaded", 1, 1),
            (CUSTOMERS.name, "too_long", 1, 1),
        ]
    assert [keys(warehouse, table) for table in rows_by_table] == [
        ["good"],
        ["h1"],
        ["f1"],
    ]


def test_adopt_does_not_overwrite_existing_rows(store, awkward_dir):
    with pytest.raises(FileExistsError):
        adopt.adopt(store, awkward_dir)


def test_refile_inserts_customer_first_and_reassigns_note_once(spark, store):
    misfiled_fields = {"customer_id": "CUST", "data_type": "clinical_note"}
    notes = [
        misfiled_fields
        | {"health_data_id": record_id, "file_path": f"store://notes/{record_id}"}
        for record_id in ("h8", "h9")
    ]
    store.append(RECORDS.name, frame(spark, RECORDS, notes))
    objects_df = frame(
        spark,
        schema.OBJECTS,
        [{"object_name": "h9", "body": '{"customer_id": "new"}'}] * 2,
    )
    with stopped_at(RECORDS.name):
        refile.refile(store, objects_df)
    assert "new" in keys(store, CUSTOMERS)

    assert tuples(refile.refile(store, objects_df), "health_data_id", "refiled") == [
        ("h8", False),
        ("h9", True),
    ]
    assert tuples(refile.refile(store, objects_df), "health_data_id") == [("h8",)]
    assert keys(store, CUSTOMERS).count("new") == 1 and len(keys(store, RECORDS)) == 7
    assert ("new", 1) in tuples(
        store.read(summaries.PATIENT_SUMMARY), "customer_id", "feature_count"
    )


def test_delete_orphans_is_idempotent(store):
    assert tuples(maintain.delete_orphans(store), "row_id", "reason") == [
        ("f4", "parent_removed"),
        ("f5", "missing_parent"),
        ("f6", "null_parent"),
        ("h4", "missing_parent"),
        ("h5", "null_parent"),
    ]
    assert maintain.delete_orphans(store).isEmpty()
    assert (keys(store, RECORDS), keys(store, FEATURES)) == (
        ["h1", "h2", "h3"],
        ["f1", "f2", "f3"],
    )


def test_fill_defaults_only_fills_nulls_and_is_idempotent(spark, store):
    earlier_timestamp = datetime(2020, 1, 1)
    populated_row = {
        "health_data_id": "h6",
        "ingestion_timestamp": earlier_timestamp,
        "processed_flag": "",
    }
    store.append(RECORDS.name, frame(spark, RECORDS, [populated_row]))
    maintain.fill_defaults(store, run_time=AS_OF)
    maintain.fill_defaults(store)
    filled_rows = tuples(
        store.read(RECORDS.name), "ingestion_timestamp", "processed_flag"
    )
    assert filled_rows == [(earlier_timestamp, ""), *[(AS_OF, "FALSE")] * 5]
    assert tuples(store.read(FEATURES.name), "created_timestamp") == [(AS_OF,)] * 6


def test_load_is_idempotent(spark, store):
    valid_row = {"contract_id": "k3", "customer_id": "free", "premium_amount": 0.0}
    raw_rows = [
        valid_row,
        valid_row,
        {"contract_id": "k1", "customer_id": "free"},
        {"contract_id": None, "customer_id": "free"},
        {"contract_id": "k4", "customer_id": "free", "premium_amount": -1.0},
        {"contract_id": "k5", "customer_id": "free", "account_id": "unknown"},
    ]
    first_df, second_df = (
        maintain.load(store, CONTRACTS, frame(spark, CONTRACTS, raw_rows))
        for _ in range(2)
    )
    assert tuples(first_df) == tuples(second_df)
    assert keys(store, CONTRACTS) == ["k1", "k2", "k3"]
    assert tuples(
        store.read(maintain.quarantine_table_name(CONTRACTS)), "contract_id", "reason"
    ) == [
        (None, "missing_value"),
        ("k1", "duplicate_key"),
        ("k4", "negative_premium"),
        ("k5", "missing_parent"),
    ]


def test_load_fills_defaults_and_stays_idempotent(spark, store):
    raw_df = frame(spark, RECORDS, [{"health_data_id": "h6", "customer_id": "free"}])
    for run_time in (AS_OF, None):
        assert tuples(maintain.load(store, RECORDS, raw_df, run_time), "outcome") == [
            ("loaded",)
        ]
    appended_rows = tuples(
        store.read_appended(RECORDS),
        "health_data_id",
        "ingestion_timestamp",
        "processed_flag",
    )
    assert appended_rows == [("h6", AS_OF, "FALSE")]


def risk_rows(spark, *risks):
    rows = [
        {"health_data_id": "h1", "feature_type": feature_type, "feature_value": v}
        for feature_type, v in risks
    ]
    return frame(spark, FEATURES, rows)


def test_batch_merge_is_idempotent(spark, store, either_route):
    summaries.start_running_summary(store, risk_rows(spark, ("risk", "0.25")))
    for _ in range(2):
        merged_df = summaries.merge_into_summary(
            store, risk_rows(spark, ("risk", ".75")), "monday"
        )
        scored_df = merged_df.filter("feature_count > 0")
        assert tuples(scored_df, "customer_id", "avg_risk_score", "new_features") == [
            ("free", 0.5, 1)
        ]
        assert merged_df.count() == 5


def test_catch_up_merges_appends_and_detects_rewrites(spark, store):
    def refresh_customer_summary():
        customer_df = summaries.catch_up(store).filter("customer_id = 'free'")
        return tuples(customer_df, "feature_count", "avg_risk_score", "new_features")

    assert refresh_customer_summary() == [(2, None, 2)]
    store.append(FEATURES.name, risk_rows(spark, ("risk", "0.25")))
    store.append(FEATURES.name, risk_rows(spark, ("risk", "0.75")))
    assert refresh_customer_summary() == refresh_customer_summary() == [(4, 0.5, 2)]
    store.replace(FEATURES.name, risk_rows(spark, ("risk", "1")))
    assert refresh_customer_summary() == [(1, 1.0, 1)]


def test_summary_filters_by_risk_type(spark, store):
    features_df = risk_rows(spark, ("risk", "0.2"), ("risk_score", "0.6"))
    summary_df = summary.summarize(
        store.read(RECORDS.name), features_df, ["risk_score"]
    )
    assert tuples(summary_df.filter("customer_id = 'free'"), "avg_risk_score") == [
        (0.6,)
    ]
