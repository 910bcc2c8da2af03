"""Bulk load of a full export into a new warehouse, enforcing every declared constraint."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.constraints import validate_export
from carestrata.operators.joins import union_all
from carestrata.plans.maintain import quarantine_table_name
from carestrata.schema import RELATIONAL_TABLES, Table
from carestrata.session import run_concurrently
from carestrata.sources import filesystem
from carestrata.sources.tables import empty_table, list_exported_tables, read_table
from carestrata.sources.warehouse import MissingTable, Warehouse


def adopt(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Load every relational table in `export_dir`, quarantining invalid rows and the rows that depend on them.

    Parent tables are written before their children, so an interrupted run leaves no orphan rows, and a rerun
    skips the tables already loaded. For each table, `<table>_quarantine` holds the rejected rows with the
    rejection reason, and `<table>_copies` holds the keys of loaded rows that were duplicated in the export.

    Returns `distinct_rows` and `input_rows` per table and outcome, as read back from those tables.
    """
    spark = warehouse.spark
    tables = list_exported_tables(spark, export_dir)
    if not tables:
        raise MissingTable(f"There are no exported tables in {export_dir}")
    tag = f"adopted.{hashlib.sha256(filesystem.qualify_path(spark, export_dir).encode()).hexdigest()[:16]}"
    pending_tables = [table for table in tables if not warehouse.has(table.name, tag)]
    for table in pending_tables:
        if warehouse.has(table.name) and not warehouse.read(table.name).isEmpty():
            raise FileExistsError(
                f"{warehouse.root} already holds other rows of {table.name}"
            )

    def read_export(table: Table) -> DataFrame:
        return (
            read_table(spark, export_dir, table)
            if table in tables
            else empty_table(spark, table)
        )

    def load_table(table: Table) -> None:
        # Every exported parent row is already loaded or quarantined, so there is no need to re-read its export.
        quarantined, accepted = {}, {}
        for parent in _get_parent_tables(table):
            if parent in tables:
                quarantined[parent.name] = warehouse.read(quarantine_table_name(parent))
                accepted[parent.name] = warehouse.read_or_empty(parent)
            else:
                quarantined[parent.name] = accepted[parent.name] = read_export(parent)
        validated_rows = validate_export(
            read_export(table), table, quarantined, accepted
        )
        valid_rows = validated_rows.filter("outcome = 'loaded'")
        rejected_rows = validated_rows.filter("outcome <> 'loaded'").withColumnRenamed(
            "outcome", "reason"
        )
        warehouse.replace(quarantine_table_name(table), rejected_rows, tag)
        warehouse.replace(
            copies_table_name(table),
            valid_rows.filter("copies > 1").select(table.key, "copies"),
            tag,
        )
        warehouse.replace(table.name, valid_rows, tag)

    sorter = TopologicalSorter(
        {table: _get_parent_tables(table) for table in pending_tables}
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        run_concurrently(
            spark,
            (
                partial(load_table, table)
                for table in ready_tables
                if table in pending_tables
            ),
        )
        sorter.done(*ready_tables)
    return _build_outcome_report(warehouse, tables)


def copies_table_name(table: Table) -> str:
    return f"{table.name}_copies"


def _get_parent_tables(table: Table) -> list[Table]:
    return [RELATIONAL_TABLES[foreign_key.parent] for foreign_key in table.foreign_keys]


def _build_outcome_report(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    outcome_dfs = (
        warehouse.read(name)
        .selectExpr(f"'{table.name}'", *exprs)
        .toDF("table_name", "outcome", "once", "given")
        for table in tables
        for name, *exprs in (
            (table.name, "'loaded'", "1L", "1L"),
            (copies_table_name(table), "'loaded'", "0L", "copies - 1"),
            (quarantine_table_name(table), "reason", "1L", "copies"),
        )
    )
    totals = F.sum("once").alias("distinct_rows"), F.sum("given").alias("input_rows")
    return union_all(outcome_dfs).groupBy("table_name", "outcome").agg(*totals)
