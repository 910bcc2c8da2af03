"""Integrity checks and maintenance queries for the relational tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.operators import constraints, insurance, records
from carestrata.plans import adopt, buckets, maintain, storage
from carestrata.queries import AS_OF
from carestrata.schema import (
    ACCOUNTS,
    BENEFICIARIES,
    CONTRACT_BENEFITS,
    CONTRACT_PREMIUMS,
    CONTRACTS,
    CORE_TABLES,
    CUSTOMERS,
    FEATURES,
    MEMBERSHIPS,
    RECORDS,
    RELATIONAL_TABLES,
    Table,
)
from carestrata.session import run_concurrently
from carestrata.sources.session_catalog import CatalogWarehouse
from carestrata.sources.tables import list_exported_tables, read_table
from carestrata.sources.warehouse import Warehouse

_DELETED = {
    f"{RECORDS.name}_deleted": "records_deleted",
    f"{FEATURES.name}_deleted": "features_deleted",
    f"{MEMBERSHIPS.name}_deleted": "memberships_deleted",
}


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the core tables."""
    return constraints.primary_key_violations(_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return constraints.foreign_key_violations(_tables(spark, folder))


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find NOT NULL and maximum length violations in the core tables."""
    return constraints.column_violations(_tables(spark, folder))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find CHECK constraint violations: negative premiums and commission shares outside 0 to 100."""
    return constraints.check_violations(_tables(spark, folder))


def apply_defaults(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Fill null timestamps and flags in records and features with defaults, and return the changed rows."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    maintain.fill_defaults(warehouse, (RECORDS, FEATURES), run_time)

    def get_changed_rows(table: Table, timestamp_col: str, flag_expr: str) -> DataFrame:
        df = constraints.with_default_count(
            read_table(spark, folder, table), table, "filled_values"
        )
        return constraints.with_defaults(
            df.filter("filled_values > 0"), table, run_time
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"{timestamp_col} AS row_timestamp",
            f"{flag_expr} AS processed_flag",
            "filled_values",
        )

    return get_changed_rows(
        RECORDS, "ingestion_timestamp", "processed_flag"
    ).unionByName(get_changed_rows(FEATURES, "created_timestamp", "string(NULL)"))


def cascade_delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Delete closed customers and their dependent rows, unless a contract or commission references them."""
    return _delete_closed(spark, folder, CUSTOMERS)


def cascade_delete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete closed accounts and their memberships, unless a contract references them."""
    return _delete_closed(spark, folder, ACCOUNTS)


def cascade_delete_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete cancelled contracts, cascading to benefits and premiums if no row with that contract id remains."""
    warehouse = Warehouse.working_copy(
        spark, folder, CONTRACTS, CONTRACT_BENEFITS, CONTRACT_PREMIUMS
    )
    return maintain.delete_where(
        warehouse, CONTRACTS, col("status") == "CANCELLED"
    ).selectExpr(
        "contract_id",
        "rows_deleted AS contracts_deleted",
        "rows_kept AS contracts_kept",
        f"{CONTRACT_BENEFITS.name}_deleted AS benefits_deleted",
        f"{CONTRACT_PREMIUMS.name}_deleted AS premiums_deleted",
    )


def remove_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Delete records without a customer and features without a record, and list the deleted rows."""
    warehouse = Warehouse.working_copy(spark, folder, CUSTOMERS, RECORDS, FEATURES)
    return maintain.delete_orphans(warehouse)


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw contracts that satisfy all constraints, and quarantine the rest with a reason."""
    return _load_raw_table(spark, folder, CONTRACTS).select(
        "contract_id", "customer_id", "premium_amount", "status", "copies", "outcome"
    )


def load_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw account memberships that satisfy all constraints, and quarantine the rest."""
    return _load_raw_table(spark, folder, MEMBERSHIPS)


def load_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw commission shares that satisfy all constraints, and quarantine the rest."""
    return _load_raw_table(spark, folder, BENEFICIARIES)


def load_validated_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables with constraints enforced, and count the loaded and rejected rows by outcome."""
    return adopt.adopt(Warehouse.working_copy(spark, folder), folder)


def init_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables in the Spark catalog, and list all sixteen with their column and row counts."""
    working_copy = Warehouse.working_copy(
        spark, folder, *list_exported_tables(spark, folder, CORE_TABLES)
    )
    warehouse = CatalogWarehouse(spark, working_copy.root, "carestrata_working_copy")
    was_created = (
        col("table_name")
        .isin(storage.create_missing_tables(warehouse))
        .alias("created")
    )
    return storage.describe_tables(warehouse).select(
        "table_name", was_created, "column_count", "row_count"
    )


def apply_physical_design(spark: SparkSession, folder: str) -> DataFrame:
    """Optimize features, records and contracts for key lookups, rebuild the summary, and describe the layout."""
    warehouse = Warehouse.working_copy(spark, folder, FEATURES, RECORDS, CONTRACTS)
    storage.apply_layout(warehouse)
    return storage.describe_layout(warehouse)


def bucketed_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket customers and records by customer, then aggregate records per customer without a shuffle."""
    return _run_on_bucketed_tables(
        spark, folder, (CUSTOMERS, RECORDS), records.activity
    )


def bucketed_account_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket accounts and contracts by account, then aggregate contracts per account without a shuffle."""
    return _run_on_bucketed_tables(
        spark, folder, (ACCOUNTS, CONTRACTS), insurance.contract_totals
    )


def _run_on_bucketed_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    step: Callable[..., DataFrame],
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark, folder, *tables)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_concurrently(
        spark,
        (
            partial(
                storage.lay_out, warehouse, t.name, warehouse.read(t.name), num_buckets
            )
            for t in tables
        ),
    )
    return buckets.apply_per_key(warehouse, tables, step)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        table.name: read_table(spark, folder, table)
        for table in list_exported_tables(spark, folder, CORE_TABLES)
    }


def _delete_closed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    warehouse = Warehouse.working_copy(
        spark, folder, *list_exported_tables(spark, folder, CORE_TABLES)
    )
    closed_rows = warehouse.read(table.name).filter("status = 'CLOSED'")
    return maintain.delete(warehouse, table, closed_rows).withColumnsRenamed(_DELETED)


def _load_raw_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    parent_tables = (RELATIONAL_TABLES[fk.parent] for fk in table.foreign_keys)
    warehouse = Warehouse.working_copy(spark, folder, *parent_tables)
    return maintain.load(warehouse, table, read_table(spark, folder, table))
