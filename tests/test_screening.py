"""Test validating an export against its table constraints. All rows are synthetic."""

import math
from unittest.mock import patch

from carestrata.operators import constraints
from carestrata.plans import adopt
from carestrata.plans.maintain import quarantine_table_name
from carestrata.schema import ASSOCIATES, BENEFICIARIES, CUSTOMERS
from carestrata.sources.tables import read_table
from tests.helpers import write_parquet_table, frame, tuples


def export_rows(export_dir, table, rows):
    write_parquet_table(
        export_dir / f"{table.name}.parquet",
        table,
        [dict(zip(table.columns, row)) for row in rows],
    )


def test_valid_rows_are_read_in_place_without_shuffle(spark, tmp_path):
    valid_rows = [(f"b{n}", "a", "c") for n in range(500)]
    export_rows(
        tmp_path, BENEFICIARIES, [*valid_rows, valid_rows[0], ("lost", "ghost", "c")]
    )
    parent_dfs = {
        t.name: frame(spark, t, [{t.key: key}])
        for t, key in ((ASSOCIATES, "a"), (CUSTOMERS, "c"))
    }
    beneficiaries_df = read_table(spark, str(tmp_path), BENEFICIARIES)
    validated_df = constraints.validate_export(
        beneficiaries_df, BENEFICIARIES, parent_dfs, parent_dfs
    )

    for condition in ("outcome <> 'loaded'", "outcome = 'loaded' AND copies > 1"):
        assert (
            spark.read.parquet(*validated_df.filter(condition).inputFiles()).count()
            == 2
        )
    assert (
        "Exchange hashpartitioning"
        not in validated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert tuples(validated_df.groupBy("outcome", "copies").count()) == [
        ("loaded", 1, 499),
        ("loaded", 2, 1),
        ("missing_parent", 1, 1),
    ]


def test_valid_rows_are_not_materialized_when_violations_exceed_broadcast_limit(
    spark, tmp_path, large_data
):
    valid_rows = [(f"b{n}", "a", "c") for n in range(5000)]
    violating_rows = [
        valid_rows[0],
        ("b1", None, "c"),
        ("lost", "ghost", "c"),
        (None,),
        (None,),
    ]
    export_rows(tmp_path, BENEFICIARIES, [*valid_rows, ("unlinked",), *violating_rows])
    parent_dfs = {
        t.name: frame(spark, t, [{t.key: key}])
        for t, key in ((ASSOCIATES, "a"), (CUSTOMERS, "c"))
    }
    beneficiaries_df = read_table(spark, str(tmp_path), BENEFICIARIES)
    with patch.object(
        constraints, "materialize", wraps=constraints.materialize
    ) as materialize_spy:
        validated_df = constraints.validate_export(
            beneficiaries_df, BENEFICIARIES, parent_dfs, parent_dfs
        )

    assert {call.args[0].count() for call in materialize_spy.call_args_list} == {5}
    assert tuples(validated_df.groupBy("outcome", "copies").count()) == [
        ("duplicate_key", 1, 2),
        ("loaded", 1, 4999),
        ("loaded", 2, 1),
        ("missing_parent", 1, 1),
        ("missing_value", 2, 1),
    ]


def test_parent_export_is_not_rescanned_for_child_tables(warehouse, tmp_path):
    export_rows(
        tmp_path,
        CUSTOMERS,
        [("c", "first", "last"), ("nameless",), (None, "first", "last")],
    )
    export_rows(
        tmp_path,
        BENEFICIARIES,
        [
            (f"b{customer_id}", None, customer_id)
            for customer_id in ("c", "nameless", "ghost", None)
        ],
    )
    with patch.object(
        constraints, "materialize_counting", wraps=constraints.materialize_counting
    ) as materialize_spy:
        report_df = adopt.adopt(warehouse, str(tmp_path))

    scanned_paths = [
        path
        for call in materialize_spy.call_args_list
        for path in call.args[0].inputFiles()
    ]
    assert (
        sum(path.endswith(f"{CUSTOMERS.name}.parquet") for path in scanned_paths) == 1
    )
    assert tuples(
        report_df.filter(f"table_name = '{BENEFICIARIES.name}'"),
        "outcome",
        "input_rows",
    ) == [
        ("loaded", 2),
        ("missing_parent", 1),
        ("parent_rejected", 1),
    ]


def test_stored_parent_absent_from_export_counts_as_missing(spark, warehouse, tmp_path):
    warehouse.replace(
        ASSOCIATES.name, frame(spark, ASSOCIATES, [{ASSOCIATES.key: "a"}])
    )
    export_rows(tmp_path, CUSTOMERS, [])
    export_rows(tmp_path, BENEFICIARIES, [("b1", "a"), ("b2", None, "c"), ("b3",)])
    assert tuples(adopt.adopt(warehouse, str(tmp_path)), "outcome", "input_rows") == [
        ("loaded", 1),
        ("missing_parent", 2),
    ]


def test_null_keys_duplicates_and_key_conflicts_are_each_stored_once(
    warehouse, tmp_path, either_route
):
    export_rows(
        tmp_path,
        ASSOCIATES,
        [("a",), ("a",), ("rival", "x"), ("rival", "y"), (None,), ("",)],
    )
    export_rows(tmp_path, CUSTOMERS, [("c", "first", "last"), ("nameless",)])
    expected = [
        ((None, "a", "c", 1.0), 2, "missing_value"),
        ((None, "a", "c", 2.0), 1, "missing_value"),
        (("", "", None, None), 1, "loaded"),
        (("a", "a", "c", 1.0), 1, "loaded"),
        (("alone", None, None, None), 1, "loaded"),
        (("copied", None, "c", None), 3, "loaded"),
        (("rival", "a", "c", 1.0), 2, "duplicate_key"),
        (("rival", "a", "c", None), 1, "duplicate_key"),
        (("x" * 21, "ghost", "c", -1.0), 1, "too_long"),
        (("nan", "a", "c", math.nan), 2, "bad_number"),
        (("swapped", "c", "a", 1.0), 1, "missing_parent"),
        (("both", "rival", "ghost", 1.0), 2, "missing_parent"),
        (("child", "rival", None, 1.0), 1, "parent_rejected"),
        (("heir", "a", "nameless", 1.0), 1, "parent_rejected"),
    ]
    export_rows(
        tmp_path,
        BENEFICIARIES,
        [row for row, copies, _ in expected for _ in range(copies)],
    )
    adopt.adopt(warehouse, str(tmp_path))

    loaded_rows = tuples(warehouse.read(BENEFICIARIES.name), *BENEFICIARIES.columns[:4])
    assert loaded_rows == [row for row, _, outcome in expected if outcome == "loaded"]
    assert tuples(warehouse.read(adopt.copies_table_name(BENEFICIARIES))) == [
        ("copied", 3)
    ]
    expected_rejects = [
        (row[0], copies, outcome)
        for row, copies, outcome in expected
        if outcome != "loaded"
    ]
    quarantined_rows = tuples(
        warehouse.read(quarantine_table_name(BENEFICIARIES)), "id", "copies", "reason"
    )
    assert sorted(quarantined_rows, key=repr) == sorted(expected_rejects, key=repr)
