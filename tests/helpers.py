"""Helpers for building small test tables and comparing results against DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.sources.tables import create_local_df

# Disable auto-broadcast, so no table is treated as small, and AQE partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def frame(spark, table, rows):
    """Create a DataFrame with the schema of `table` from dictionaries. Omitted columns are null."""
    assert all(set(row) <= set(table.columns) for row in rows)
    return create_local_df(
        spark, [[row.get(c) for c in table.columns] for row in rows], table.ddl
    )


def write_parquet_table(path, table, rows):
    """Write dictionaries to a single Parquet file with the exported schema of `table`."""
    assert all(set(row) <= set(table.columns) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.exported.ddl))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def tuples(rows, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=sort_key)


def sort_key(row):
    return [(value is not None, _to_sortable(value)) for value in row]


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(rows, data_dir, query):
    """Assert that the schema and rows match DuckDB's, ignoring row order and floating-point error."""
    expected = run_sql(data_dir, query)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert rows.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(_to_tuples(rows.toArrow()), _to_tuples(expected))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def _to_sortable(value):
    if isinstance(value, (int, float)):
        return (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
    return repr(value) if isinstance(value, list) else value


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
