"""Read input tables with their declared schemas, and build small constant DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.schema import RELATIONAL_TABLES, Table
from carestrata.sources import filesystem

# Reader options per format. A malformed record fails the read instead of becoming a row of nulls.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Distinguishes a quoted empty string from null; an unquoted empty field is still null.
        "nullValue": r"\N",
    },
}


def table_path(folder: str, table: Table) -> str:
    """Return the path of `table` in an export folder. It may be a single file or a directory."""
    return filesystem.join(folder, f"{table.name}.parquet")


def list_exported_tables(
    spark: SparkSession,
    folder: str,
    candidates: Iterable[Table] = RELATIONAL_TABLES.values(),
) -> list[Table]:
    """Return the `candidates` (by default, the relational tables) that exist in `folder`."""
    existing_names = {
        path.rpartition("/")[2] for path in filesystem.glob(spark, folder, "*.parquet")
    }
    return [table for table in candidates if f"{table.name}.parquet" in existing_names]


def read_path(
    spark: SparkSession, path: str, table: Table, format: str = "parquet"
) -> DataFrame:
    """Read the exported files at `path` with the declared schema of `table`, casting to its stored types."""
    fields = table.exported.fields
    # CSV has no array type, so arrays are encoded as JSON strings.
    json_columns = {
        f.name: f.type for f in fields if format == "csv" and f.type.startswith("ARRAY")
    }
    schema = ", ".join(
        f"`{f.name}` {'STRING' if f.name in json_columns else f.type}" for f in fields
    )
    df = spark.read.load(path, format, schema, **FORMATS[format])
    for name, data_type in json_columns.items():
        df = df.withColumn(name, from_json(name, data_type))
    return df if fields == table.fields else conform_to_schema(df, table)


def write_path(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write `df` to a new folder, in a form that `read_path` can read back."""
    if format == "csv":
        nested_columns = (
            name
            for name, data_type in df.dtypes
            if data_type.startswith(("array", "map", "struct"))
        )
        df = df.withColumns({name: to_json(name) for name in nested_columns})
    df.write.format(format).options(**FORMATS[format]).save(path)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_path(spark, table_path(folder, table), table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def stream_options(max_files: int | None) -> dict[str, str]:
    """Return file stream options. By default Spark would skip files a week older than the newest."""
    rate_limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return {"maxFileAge": "36500d"} | rate_limit


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the columns of `table` in order, casting to their declared types and filling missing ones with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.type}) AS `{f.name}`"
            for f in table.fields
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), table).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has exact size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
