"""Table maintenance: constraint validation, default values, cascading deletes and validated loads."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from carestrata.functions.values import as_utc
from carestrata.operators import constraints, deletion
from carestrata.plans.storage import (
    insert_absent,
    read_relational_tables,
    rewrite_table,
)
from carestrata.schema import CUSTOMERS, FEATURES, RECORDS, RELATIONAL_TABLES, Table
from carestrata.session import run_concurrently
from carestrata.sources.scratch import materialize_counting
from carestrata.sources.warehouse import MissingTable, Warehouse

log = logging.getLogger(__name__)

_CHECKS = {
    "primary_key_violations": constraints.primary_key_violations,
    "foreign_key_violations": constraints.foreign_key_violations,
    "column_violations": constraints.column_violations,
    "check_violations": constraints.check_violations,
}


def validate(warehouse: Warehouse) -> dict[str, int]:
    """Run the four constraint checks, store each one's violations under its name, and return the counts."""
    tables = read_relational_tables(warehouse)
    if not tables:
        raise MissingTable(f"There are no tables to validate under {warehouse.root}")

    def run_check(name: str) -> int:
        return warehouse.replace(name, _CHECKS[name](tables)).count()

    counts = run_concurrently(
        warehouse.spark, (partial(run_check, name) for name in _CHECKS)
    )
    violation_counts = dict(zip(_CHECKS, counts))
    log.info("Findings: %s", violation_counts)
    return violation_counts


def fill_defaults(
    warehouse: Warehouse,
    tables: Iterable[Table] = (RECORDS, FEATURES),
    run_time: datetime | None = None,
) -> None:
    """Rewrite `tables`, replacing nulls with the declared column defaults."""
    run_time = as_utc(run_time)

    def fill_table(table: Table) -> None:
        filled = constraints.with_defaults(warehouse.read(table.name), table, run_time)
        rewrite_table(warehouse, table.name, filled)

    run_concurrently(warehouse.spark, (partial(fill_table, table) for table in tables))


def delete(warehouse: Warehouse, table: Table, requests: DataFrame) -> DataFrame:
    """Cascade-delete the requested rows of `table` and return a report on each request.

    Child tables are rewritten first and `table` last. After an interruption the requested rows
    therefore still exist, and retrying produces the same final tables.
    """
    return _apply_deletion(
        warehouse, deletion.cascade(read_relational_tables(warehouse), table, requests)
    )


def delete_where(warehouse: Warehouse, table: Table, condition: Column) -> DataFrame:
    """Like `delete`, but for a table that may have duplicate keys: delete only rows matching `condition`.

    The delete cascades only when a key's last row is removed. Returns the report from `deletion.plan_delete_where`.
    """
    return _apply_deletion(
        warehouse,
        deletion.plan_delete_where(read_relational_tables(warehouse), table, condition),
    )


def delete_orphans(warehouse: Warehouse) -> DataFrame:
    """Delete records without a customer and features without a record, and return a report listing them."""
    hierarchy = (CUSTOMERS, RECORDS, FEATURES)
    tables = {table.name: warehouse.read(table.name) for table in hierarchy}
    return _apply_deletion(warehouse, deletion.plan_orphan_deletion(tables, *hierarchy))


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def load(
    warehouse: Warehouse, table: Table, raw: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Load the rows of `raw` that satisfy every constraint of `table`, and quarantine the rest.

    Returns each distinct row with its `copies` and `outcome`. Loading is idempotent.
    """
    parents = (
        RELATIONAL_TABLES[foreign_key.parent] for foreign_key in table.foreign_keys
    )
    tables = {parent.name: warehouse.read_or_empty(parent) for parent in parents}
    if warehouse.has(table.name):
        tables[table.name] = warehouse.read(table.name)
    outcomes, counts = materialize_counting(
        constraints.validate_load(raw, table, tables),
        "outcome",
        constraints.list_load_outcomes(table),
    )
    accepted = constraints.with_defaults(
        outcomes.filter("outcome = 'loaded'"), table, as_utc(run_time)
    )
    rejected = outcomes.filter("outcome <> 'loaded'").withColumnRenamed(
        "outcome", "reason"
    )
    if warehouse.has(quarantine_table_name(table)):
        rejected = rejected.subtract(warehouse.read(quarantine_table_name(table)))
    run_concurrently(
        warehouse.spark,
        [
            partial(insert_absent, warehouse, table, accepted),
            partial(warehouse.append, quarantine_table_name(table), rejected),
        ],
    )
    log.info("Load of %s: %s", table.name, counts)
    return outcomes


def _apply_deletion(warehouse: Warehouse, plan: deletion.DeletionPlan) -> DataFrame:
    for name, df in plan.remaining.items():
        rewrite_table(warehouse, name, df)
    return plan.report
