"""Register warehouse tables in Spark's session catalog, for `spark.table`, SQL and the planner.

The files are registered as external tables in `FILES_DATABASE`: one for a table's last full write, and one
with a partition for each later append. A catalog view named after the table unions the two. The view is
read-only and replaced atomically, so SQL queries see only committed writes and cannot corrupt them.
With a shared metastore, the registered tables are also visible to other sessions.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from carestrata.schema import DECLARED_TABLES
from carestrata.sources import filesystem
from carestrata.sources.scratch import scratch_path
from carestrata.sources.warehouse import Warehouse, CommittedWrite

DATABASE = "carestrata"
FILES_DATABASE = "carestrata_files"
# Partition column of a bucketed write that isolates hot keys, which have too many rows for one bucket.
HOT = "hot"


class CatalogWarehouse(Warehouse):
    """A `Warehouse` that also exposes its tables as `database.<table>`. Writes are visible as soon as they commit."""

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        super().__init__(spark, root)
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        self.refresh()

    def table(self, name: str) -> DataFrame:
        return self.spark.table(_quote_identifier(self.database, name))

    def refresh(self) -> None:
        """Re-register all tables, picking up writes from jobs that did not use this catalog."""
        for name in self.table_names():
            self._declare(name)

    def _write(self, name: str, *args) -> DataFrame:
        stored_df = super()._write(name, *args)
        self._declare(name)
        return stored_df

    def _declare(self, name: str) -> None:
        spark, schema = self.spark, self.read(name).schema
        base_write, *appends = self.current(name)
        ddl = (
            DECLARED_TABLES[name].exported.ddl
            if base_write.number == 0
            else schema.toDDL()
        )
        if bucket_spec := BucketSpec.of(base_write):
            external_tables = list(
                filter(
                    None,
                    [
                        bucket_spec.table(spark, base_write, ddl),
                        bucket_spec.hot_table(spark, base_write, ddl),
                    ],
                )
            )
        else:
            external_tables = [
                register_external_table(
                    spark, base_write.path, ddl, "OPTIONS (recursiveFileLookup true)"
                )
            ]
        if appends:
            external_tables.append(
                register_external_table(
                    spark,
                    appends[0].path,
                    schema.toDDL(),
                    "PARTITIONED BY (_write INT)",
                )
            )
            partition_specs = (
                f"PARTITION (_write = {write.number}) LOCATION {_quote_literal(write.path)}"
                for write in appends
            )
            spark.sql(
                f"ALTER TABLE {external_tables[-1]} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        column_types = {
            _quote_identifier(field.name): field.dataType.simpleString()
            for field in schema
        }
        select_list = ", ".join(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
        view_query = " UNION ALL ".join(
            f"SELECT {select_list} FROM {table}" for table in external_tables
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(self.database, name)} AS {view_query}"
        )


@dataclass(frozen=True)
class BucketSpec:
    """The bucketing layout of one write: `count` buckets, hashed and sorted by `key`."""

    key: str
    count: int

    @classmethod
    def of(cls, write: CommittedWrite) -> BucketSpec | None:
        match = re.search(r"buckets\.(\w+)\.(\d+)\Z", write.tag or "")
        return cls(match[1], int(match[2])) if match else None

    @property
    def tag(self) -> str:
        """The write tag suffix that encodes this spec, as parsed by `of`."""
        return f"buckets.{self.key}.{self.count}"

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed files to `path`. Spark requires a catalog table, so use an external one and then drop it."""
        name = _table_name(spark, path, "written")
        path = filesystem.qualify_path(spark, path)
        writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            name, "parquet", path=path
        )
        spark.sql(f"DROP TABLE {name}")

    def table(self, spark: SparkSession, write: CommittedWrite, ddl: str) -> str:
        """Register the write's non-hot rows as a bucketed table, so the planner knows the layout. Return its name."""
        return register_external_table(
            spark, filesystem.join(write.path, f"{HOT}=false"), ddl, self.clause
        )

    def hot_table(
        self, spark: SparkSession, write: CommittedWrite, ddl: str
    ) -> str | None:
        """Register any hot-key rows as an unbucketed table, so each key can span many tasks. Return its name or None."""
        path = filesystem.join(write.path, f"{HOT}=true")
        return (
            register_external_table(spark, path, ddl)
            if filesystem.exists(spark, path)
            else None
        )


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `scratch.materialize`, but bucketed by `key`, for a large table that a loop repeatedly joins on it."""
    spark = df.sparkSession
    bucket_spec = BucketSpec(key, num_buckets)
    path = filesystem.qualify_path(spark, scratch_path(spark, "buckets"))
    bucket_spec.save(spark, df.write, path)
    name = register_external_table(
        spark, path, df.schema.toNullable().toDDL(), bucket_spec.clause
    )
    stored_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored_df


def register_external_table(
    spark: SparkSession, path: str, ddl: str, clauses: str = ""
) -> str:
    """Create an external table over the Parquet files at `path` if it does not exist, and return its name."""
    name = _table_name(spark, path, ddl, clauses)
    location = _quote_literal(filesystem.glob_escape(path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {clauses} LOCATION {location}"
    )
    return name


def _table_name(spark: SparkSession, *definition: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
    return f"{FILES_DATABASE}.files_{hashlib.sha256(repr(definition).encode()).hexdigest()[:24]}"


def _quote_identifier(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"
