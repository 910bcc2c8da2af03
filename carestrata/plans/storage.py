"""Create, populate and optimize the physical layout of warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from carestrata.operators.joins import find_rows_to_insert, union_all
from carestrata.plans.buckets import write_bucketed
from carestrata.plans.summaries import PATIENT_SUMMARY, compact, rebuild_summary
from carestrata.schema import (
    ACCOUNTS,
    CONTRACTS,
    CUSTOMERS,
    FEATURES,
    RECORDS,
    RELATIONAL_TABLES,
    Table,
)
from carestrata.session import run_concurrently
from carestrata.sources.session_catalog import BucketSpec, CatalogWarehouse
from carestrata.sources.tables import empty_table, create_local_df
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Feature types with a dedicated partition, and the default partition for all other types.
FEATURE_PARTITIONS = ("symptom", "risk_score", "embedding")
OTHER_PARTITION = "other"

LOOKUP_KEYS = {
    FEATURES.name: "health_data_id",
    RECORDS.name: "customer_id",
    CONTRACTS.name: "account_id",
    PATIENT_SUMMARY: "customer_id",
}
# Additional columns to write Bloom filters for.
_SECONDARY_LOOKUP_COLUMNS = {RECORDS.name: ("health_data_id", "diagnosis")}
_LAYOUT_TAG = "layout."


def create_missing_tables(
    warehouse: Warehouse, tables: Iterable[Table] | None = None
) -> list[str]:
    """Create any missing `tables` (default: all relational tables) as empty tables and return their names."""
    tables = RELATIONAL_TABLES.values() if tables is None else tables
    missing_tables = [table for table in tables if not warehouse.has(table.name)]
    spark = warehouse.spark
    run_concurrently(
        spark,
        (
            partial(warehouse.replace, t.name, empty_table(spark, t))
            for t in missing_tables
        ),
    )
    if missing_tables:
        log.info("Created %d tables under %s", len(missing_tables), warehouse.root)
    return [table.name for table in missing_tables]


def read_relational_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the relational tables that exist in the warehouse, keyed by name."""
    return {
        name: warehouse.read(name) for name in RELATIONAL_TABLES if warehouse.has(name)
    }


def describe_tables(warehouse: CatalogWarehouse) -> DataFrame:
    """Return each relational table's stored column count and its row count as read through the session catalog."""
    spark = warehouse.spark
    tables = {
        name: warehouse.table(name) for name in RELATIONAL_TABLES if warehouse.has(name)
    }
    columns = run_concurrently(
        spark, (partial(warehouse.stored_columns, name) for name in tables)
    )
    column_counts = create_local_df(
        spark, zip(tables, map(len, columns)), "table_name STRING, column_count INT"
    )
    row_counts = (
        union_all(
            df.selectExpr(f"'{name}' AS table_name") for name, df in tables.items()
        )
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
    return column_counts.join(row_counts, "table_name", "left").fillna({"row_count": 0})


def insert_absent(
    warehouse: Warehouse, table: Table, rows: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `rows` by key, append those not already in `table`, and return the inserted rows."""
    existing_df = warehouse.read_or_empty(table)
    return warehouse.append(
        table.name, find_rows_to_insert(rows, existing_df, keys or [table.key])
    )


def apply_layout(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Rewrite the large tables to optimize common lookups, which also compacts their appended files.

    If `buckets` is set, records and contracts are bucketed, along with the customers and accounts
    they are joined to. `buckets.apply_per_key` can then process them without a shuffle.
    """
    bucket_counts = {
        FEATURES.name: None,
        RECORDS.name: buckets,
        CONTRACTS.name: buckets,
    }
    bucket_counts |= {
        parent.name: buckets
        for parent in (CUSTOMERS, ACCOUNTS)
        if buckets and warehouse.has(parent.name)
    }
    rewrites = [
        partial(lay_out, warehouse, name, warehouse.read(name), count)
        for name, count in bucket_counts.items()
    ]
    run_concurrently(
        warehouse.spark,
        [*rewrites, partial(rebuild_summary, warehouse), partial(compact, warehouse)],
    )


def rewrite_table(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite the table with `rows` and return it, preserving any previously applied layout."""
    layout_writes = [
        write
        for write in warehouse.history(name)
        if (write.tag or "").startswith(_LAYOUT_TAG)
    ]
    if not layout_writes:
        return warehouse.replace(name, rows)
    bucket_spec = BucketSpec.of(layout_writes[-1])
    return lay_out(warehouse, name, rows, bucket_spec.count if bucket_spec else None)


def lay_out(
    warehouse: Warehouse, name: str, rows: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Overwrite the table with `rows`, range-partitioned or bucketed and sorted by its lookup key, and return it.

    The main feature types also get their own partition directories. Features are sorted by type first, so
    a filter on type can skip the row groups of other types, even within a partition.
    """
    table = RELATIONAL_TABLES[name]
    tag = f"{_LAYOUT_TAG}{len(warehouse.history(name))}"
    lookup_key = LOOKUP_KEYS.get(name, table.key)
    if buckets:
        write_bucketed(
            warehouse,
            table,
            rows,
            BucketSpec(lookup_key, buckets),
            tag,
            _SECONDARY_LOOKUP_COLUMNS.get(name, ()),
        )
        return warehouse.read(name)
    rows = rows.select(table.columns)
    sort_cols = [lookup_key, table.key]
    partition_cols = []
    if table is FEATURES:
        rows = rows.withColumn("section", _partition_column())
        partition_cols = ["section"]
        sort_cols = ["section", "feature_type", *sort_cols]
    warehouse.replace(
        name,
        _range_partition_and_sort(rows, sort_cols),
        tag,
        _SECONDARY_LOOKUP_COLUMNS.get(name, ()),
        partition_cols,
    )
    return warehouse.read(name)


def read_features(warehouse: Warehouse, feature_type: str) -> DataFrame:
    """Read the features of one type, using partition pruning to skip the other partitions."""
    partition_value = (
        feature_type if feature_type in FEATURE_PARTITIONS else OTHER_PARTITION
    )
    features = warehouse.read(FEATURES.name, partition={"section": partition_value})
    return features.filter(col("feature_type") == feature_type)


def describe_layout(
    warehouse: Warehouse, table_names: Iterable[str] = LOOKUP_KEYS
) -> DataFrame:
    """Return the row count, distinct lookup key count and key range per table and partition (`section`)."""
    keys_df = union_all(
        warehouse.read(name).select(
            lit(name).alias("table_name"),
            (_partition_column() if name == FEATURES.name else lit("all")).alias(
                "section"
            ),
            col(LOOKUP_KEYS[name]).alias("key"),
        )
        for name in table_names
    )
    return (
        keys_df.groupBy("table_name", "section", "key")
        .count()
        .groupBy("table_name", "section")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("key").alias("distinct_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def _partition_column() -> Column:
    feature_type = col("feature_type")
    return when(feature_type.isin(*FEATURE_PARTITIONS), feature_type).otherwise(
        OTHER_PARTITION
    )


def _range_partition_and_sort(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort `rows`. Salting spreads skewed keys and duplicate rows across adjacent files."""
    salted_df = rows.withColumn("_tie", F.hash(spark_partition_id(), *rows.columns))
    return (
        salted_df.repartitionByRange(*sort_cols, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*sort_cols)
    )
