"""Tables bucketed by customer or account, so that per-key operations avoid a shuffle.

Each bucket is read by a single task. To avoid skew, hot keys (those with more rows than an average bucket) are
stored outside the buckets, in files that can be read in parallel, and only their partial results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, spark_partition_id, when

from carestrata.schema import Table
from carestrata.sources.session_catalog import HOT, BucketSpec
from carestrata.sources.tables import conform_to_schema
from carestrata.sources.warehouse import Warehouse


def write_bucketed(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    bucket_spec: BucketSpec,
    tag: str,
    lookup_columns: Sequence[str] = (),
) -> None:
    """Overwrite the table with `df`, writing one sorted file per bucket and salting hot keys across extra files."""
    df = conform_to_schema(df, table)
    flagged_df = df.withColumn(
        HOT,
        _null_safe_isin(bucket_spec.key, _find_hot_keys(df, bucket_spec, df.count())),
    )
    salt = F.hash(spark_partition_id(), table.key).cast("string")
    # Repartitioning uses the same hash as bucketing, so each task gets the non-hot rows of exactly one bucket.
    partitioned_df = flagged_df.repartition(
        bucket_spec.count, when(col(HOT), salt).otherwise(col(bucket_spec.key))
    )
    save = partial(bucket_spec.save, warehouse.spark)
    warehouse.replace(
        table.name,
        partitioned_df,
        f"{tag}.{bucket_spec.tag}",
        lookup_columns,
        [HOT],
        save,
    )


def apply_per_key(
    warehouse: Warehouse, tables: Sequence[Table], transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply `transform` to `tables`. It must process each value of their shared lookup key independently.

    If the tables share a bucket spec, aggregations, windows and joins on that key do not shuffle the bucketed
    rows. Rows appended since bucketing are repartitioned to match, and hot keys are transformed separately.
    Otherwise the tables are read without bucketing; the result is the same either way.
    """
    bucket_specs = {BucketSpec.of(warehouse.current(table.name)[0]) for table in tables}
    full_dfs = [warehouse.read(table.name) for table in tables]
    if len(bucket_specs) > 1 or (bucket_spec := bucket_specs.pop()) is None:
        return transform(*full_dfs)
    hot_keys = {
        key
        for table in tables
        for key in _find_current_hot_keys(warehouse, table, bucket_spec)
    }
    is_hot = _null_safe_isin(bucket_spec.key, hot_keys)
    result = transform(
        *(_read_bucketed(warehouse, table, bucket_spec, ~is_hot) for table in tables)
    )
    return (
        result.unionByName(transform(*(df.filter(is_hot) for df in full_dfs)))
        if hot_keys
        else result
    )


def _read_bucketed(
    warehouse: Warehouse, table: Table, bucket_spec: BucketSpec, predicate: Column
) -> DataFrame:
    base_commit, *appends = warehouse.current(table.name)
    df = warehouse.spark.table(
        bucket_spec.table(warehouse.spark, base_commit, table.ddl)
    ).filter(predicate)
    if not appends:
        return df
    return df.unionByName(
        warehouse.read_appended(table)
        .filter(predicate)
        .repartition(bucket_spec.count, bucket_spec.key)
    )


def _find_current_hot_keys(
    warehouse: Warehouse, table: Table, bucket_spec: BucketSpec
) -> list[str | None]:
    """Return the keys marked hot at write time, plus those whose appended rows alone exceed the average bucket size."""
    (base_commit, *appends), hot_keys = warehouse.current(table.name), []
    if hot_table_name := bucket_spec.hot_table(warehouse.spark, base_commit, table.ddl):
        hot_keys += _find_hot_keys(
            warehouse.spark.table(hot_table_name), bucket_spec, 0
        )
    if appends:
        hot_keys += _find_hot_keys(
            warehouse.read_appended(table),
            bucket_spec,
            warehouse.read(table.name).count(),
        )
    return hot_keys


def _find_hot_keys(
    df: DataFrame, bucket_spec: BucketSpec, total_rows: int
) -> list[str | None]:
    """Return the keys with more rows than `total_rows` / bucket count. A table has fewer hot keys than buckets."""
    key_counts = df.groupBy(bucket_spec.key).count()
    return [
        key
        for key, _ in key_counts.filter(
            col("count") > math.ceil(total_rows / bucket_spec.count)
        ).collect()
    ]


def _null_safe_isin(column: str, keys: Collection[str | None]) -> Column:
    matches_non_null = col(column).isin(sorted(key for key in keys if key is not None))
    return (
        isnull(column) | matches_non_null
        if None in keys
        else isnotnull(column) & matches_non_null
    )
