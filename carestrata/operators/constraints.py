"""Validate tables against their declared constraints and apply declared defaults.

`tables` always maps table names to DataFrames. Constraints involving tables not in it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, lit

from carestrata.functions.values import timestamp_literal
from carestrata.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    union_all,
    with_possible_match,
)
from carestrata.operators.sizing import is_broadcastable, materialize_if_large
from carestrata.schema import RELATIONAL_TABLES, RUN_TIME, Field, Table
from carestrata.sources.scratch import materialize, materialize_counting
from carestrata.sources.tables import create_local_df

Tables = Mapping[str, DataFrame]


def primary_key_violations(tables: Tables) -> DataFrame:
    """Return null and duplicate primary keys with their total and distinct row counts.

    The first pass reads only the key columns. Full rows are then compared only for the violating
    keys, and tables without violations are not scanned again.
    """
    keys = union_all(
        rows.selectExpr(*_row_identifier_exprs(name)) for name, rows in tables.items()
    )
    violations, counts_by_table = materialize_counting(
        keys.groupBy("table_name", "key_value")
        .count()
        .filter("count > 1 OR key_value IS NULL"),
        "table_name",
        list(tables),
    )

    def count_row_versions(name: str) -> DataFrame:
        # Wrap the key in an array to make the join null-safe: null array elements compare equal.
        violating_keys = violations.filter(f"table_name = '{name}'").selectExpr(
            "array(key_value) AS _key"
        )
        rows = tables[name].withColumn("_key", array(RELATIONAL_TABLES[name].key))
        violating_rows = lookup_join(rows, violating_keys, ["_key"], "left_semi").drop(
            "_key"
        )
        return (
            violating_rows.groupBy(*violating_rows.columns)
            .count()
            .selectExpr(*_row_identifier_exprs(name), "count")
        )

    version_counts = [
        count_row_versions(name) for name in tables if counts_by_table[name]
    ] or [violations]
    return (
        union_all(version_counts)
        .groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Return non-null foreign key values that have no parent row, with the row count for each.

    Each table is scanned once for its primary key and all its foreign keys, and a single aggregation
    matches references to parent rows. This avoids a join, so skewed keys are not a problem.
    """
    foreign_keys = [
        (name, fk)
        for name in tables
        for fk in RELATIONAL_TABLES[name].foreign_keys
        if fk.parent in tables
    ]
    if not foreign_keys:
        return _empty_violations(
            tables, "column_name STRING, missing_value STRING, row_count BIGINT"
        )
    parents = sorted({fk.parent for _, fk in foreign_keys})
    key_exprs_by_table = {
        name: [f"{i}, `{RELATIONAL_TABLES[name].key}`, -1"]
        for i, name in enumerate(parents)
    }
    for i, (name, fk) in enumerate(foreign_keys):
        key_exprs_by_table.setdefault(name, []).append(
            f"{parents.index(fk.parent)}, `{fk.name}`, {i}"
        )
    violation_exprs = (
        f"'{name}', '{fk.name}', value, uses_{i}"
        for i, (name, fk) in enumerate(foreign_keys)
    )
    return (
        union_all(
            tables[name].selectExpr(f"{_stack_sql(key_exprs)} AS (parent, value, link)")
            for name, key_exprs in key_exprs_by_table.items()
        )
        .filter("value IS NOT NULL")
        .groupBy("parent", "value")
        .agg(
            expr("bool_or(link = -1) AS has_parent"),
            *(
                expr(f"count_if(link = {i}) AS uses_{i}")
                for i in range(len(foreign_keys))
            ),
        )
        .filter("NOT has_parent")
        .selectExpr(
            f"{_stack_sql(violation_exprs)} AS (table_name, column_name, missing_value, row_count)"
        )
        .filter("row_count > 0")
    )


def column_violations(tables: Tables) -> DataFrame:
    """Return not-null (`required`) and maximum-length (`length`) violations, scanning each table once."""

    def find_table_violations(name: str) -> DataFrame:
        fields = RELATIONAL_TABLES[name].fields
        rules = [
            (field.name, "required", _is_null_sql(field))
            for field in fields
            if field.required
        ]
        rules += [
            (field.name, "length", _exceeds_max_length_sql(field))
            for field in fields
            if field.max_length
        ]
        stack_expr = _stack_sql(
            f"'{column}', '{rule}', {condition}" for column, rule, condition in rules
        )
        return (
            tables[name]
            .filter(_any_sql(condition for _, _, condition in rules))
            .selectExpr(
                *_row_identifier_exprs(name),
                f"{stack_expr} AS (column_name, rule_name, broken)",
            )
        )

    return (
        union_all(find_table_violations(name) for name in tables)
        .filter("broken")
        .groupBy("table_name", "key_value", "column_name", "rule_name")
        .agg(count("*").alias("row_count"))
    )


def check_violations(tables: Tables) -> DataFrame:
    """Return one row per value outside its declared bounds. Nulls pass, and NaN exceeds any upper bound."""
    violation_dfs = [
        rows.filter(_out_of_bounds_sql(field)).selectExpr(
            *_row_identifier_exprs(name),
            f"'{field.name}' AS column_name",
            f"`{field.name}` AS bad_value",
        )
        for name, rows in tables.items()
        for field in RELATIONAL_TABLES[name].fields
        if field.bounds
    ]
    if not violation_dfs:
        return _empty_violations(
            tables, "key_value STRING, column_name STRING, bad_value DOUBLE"
        )
    return union_all(violation_dfs)


def with_defaults(rows: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Fill nulls with the declared defaults, using the same `run_time` for all default timestamps."""
    return rows.withColumns(
        {
            field.name: coalesce(
                field.name,
                (
                    timestamp_literal(run_time)
                    if field.default == RUN_TIME
                    else lit(field.default)
                ),
            )
            for field in table.fields
            if field.default
        }
    )


def with_default_count(rows: DataFrame, table: Table, name: str) -> DataFrame:
    """Add a column `name` counting the values in each row that `with_defaults` would fill."""
    null_indicators = [
        f"CAST({_is_null_sql(field)} AS INT)" for field in table.fields if field.default
    ]
    return rows.withColumn(name, expr(" + ".join(null_indicators) or "0"))


def list_load_outcomes(table: Table) -> list[str]:
    """List the possible `validate_load` outcomes for `table`, in evaluation order."""
    bounds_outcomes = [field.bounds.fault for field in table.fields if field.bounds]
    return [
        "missing_value",
        "duplicate_key",
        "too_long",
        *bounds_outcomes,
        "missing_parent",
        "loaded",
    ]


def validate_load(batch: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Return each distinct row of a raw `batch` with its `copies` and the first constraint it violates.

    A key is a duplicate if a different row in the batch or the stored table has it. A row identical
    to a stored row is still `loaded`, so reloading a batch gives the same outcomes.
    Columns with a default may be omitted and are not compared with the stored row.
    """
    rows = materialize_if_large(
        batch.groupBy(*table.columns).agg(count("*").alias("copies"))
    )
    compared_columns = [field.name for field in table.fields if not field.default]
    row_versions = rows.select(compared_columns)
    if table.name in tables:
        stored_rows = prefilter_by_keys(tables[table.name], rows, [table.key]).select(
            compared_columns
        )
        row_versions = row_versions.unionByName(stored_rows.subtract(row_versions))
    flagged_rows = _with_violation_flags(
        rows, _find_key_violations(row_versions, table, {"missing": tables})
    )
    conditions = [
        _any_sql(
            _is_null_sql(field)
            for field in table.fields
            if field.required and not field.default
        ),
        "_key_rows > 1",
        _any_sql(
            _exceeds_max_length_sql(field) for field in table.fields if field.max_length
        ),
        *(_out_of_bounds_sql(field) for field in table.fields if field.bounds),
        _any_sql(f"_missing_{fk.name}" for fk in table.foreign_keys),
    ]
    return _with_outcome(
        flagged_rows, table, dict(zip(list_load_outcomes(table), conditions))
    )


def validate_export(
    export: DataFrame, table: Table, given: Tables, accepted: Tables
) -> DataFrame:
    """Validate a table exported together with its parent tables, similarly to `validate_load`.

    An export is a full snapshot of a stored table, so even columns with a default are required. A row that
    references a parent in `given` but not in `accepted` gets the outcome `parent_rejected`. Accepted rows
    count as given, so `given` only needs to contain the rejected ones.

    A valid row with a unique key cannot have duplicates, so only the remaining rows are deduplicated and
    materialized. Filtering the result for rejected or duplicate rows reads only those. If a column has too
    many violating values to broadcast, a Bloom filter selects the candidate rows to join against them.
    """
    violations = _find_key_violations(
        export, table, {"rejected": accepted, "missing": given}
    )
    small_violations = {
        name: values for name, values in violations.items() if is_broadcastable(values)
    }
    large_violations = {
        name: values
        for name, values in violations.items()
        if name not in small_violations
    }
    flagged_rows = _with_violation_flags(export.select(table.columns), small_violations)
    key_conditions = {table.key: "_key_rows > 1"} | {
        fk.name: f"_rejected_{fk.name}" for fk in table.foreign_keys
    }
    for name, values in large_violations.items():
        key_conditions[name] = f"_maybe_{name}"
        flagged_rows = with_possible_match(
            flagged_rows, values, [name], key_conditions[name]
        )
    conditions = {
        "missing_value": _any_sql(
            _is_null_sql(field) for field in table.fields if field.required
        ),
        "duplicate_key": "_key_rows > copies",
        "too_long": _any_sql(
            _exceeds_max_length_sql(field) for field in table.fields if field.max_length
        ),
        "bad_number": _any_sql(
            _out_of_bounds_sql(field) for field in table.fields if field.bounds
        ),
        "missing_parent": _any_sql(f"_missing_{fk.name}" for fk in table.foreign_keys),
        "parent_rejected": _any_sql(
            f"_rejected_{fk.name}" for fk in table.foreign_keys
        ),
    }
    prechecks = [
        conditions["missing_value"],
        conditions["too_long"],
        conditions["bad_number"],
        *key_conditions.values(),
    ]
    is_suspect = expr(f"({_any_sql(prechecks)}) IS TRUE")
    valid_rows = flagged_rows.filter(~is_suspect).selectExpr(
        *table.columns, "1L AS copies", "'loaded' AS outcome"
    )
    suspect_rows = (
        flagged_rows.filter(is_suspect)
        .groupBy(*flagged_rows.columns)
        .agg(count("*").alias("copies"))
    )
    if large_violations:
        suspect_rows = _with_violation_flags(
            materialize(suspect_rows), large_violations
        )
    return valid_rows.unionByName(
        materialize(_with_outcome(suspect_rows, table, conditions))
    )


def _find_key_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, Tables]
) -> dict[str, DataFrame]:
    """Map each key column to its duplicate primary keys (with `_key_rows`) or unmatched foreign keys.

    A foreign key is unmatched if it is missing from the first table set in `parents`. It gets one flag
    per set, indicating whether it is missing from that set. `rows` is scanned once for all key columns,
    and a single aggregation matches references to parent rows, avoiding a join on skewed keys.
    """
    key_columns = [table.key, *(fk.name for fk in table.foreign_keys)]
    stack_expr = _stack_sql(
        f"{column_index}, string(`{name}`), -1"
        for column_index, name in enumerate(key_columns)
    )
    key_dfs = [rows.selectExpr(stack_expr)] + [
        tables[fk.parent].select(
            lit(column_index), RELATIONAL_TABLES[fk.parent].key, lit(source_index)
        )
        for column_index, fk in enumerate(table.foreign_keys, 1)
        for source_index, tables in enumerate(parents.values())
    ]
    violations, counts_by_column = materialize_counting(
        union_all(df.toDF("place", "value", "source") for df in key_dfs)
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(
            expr("count_if(source = -1) AS uses"),
            *(
                expr(f"bool_and(source <> {source_index}) AS {flag}")
                for source_index, flag in enumerate(parents)
            ),
        )
        .filter(f"IF(place = 0, uses > 1, uses > 0 AND {next(iter(parents))})"),
        "place",
        range(len(key_columns)),
    )

    def get_column_violations(column_index: int, name: str) -> DataFrame:
        flags = (
            [f"{flag} AS _{flag}_{name}" for flag in parents]
            if column_index
            else ["uses AS _key_rows"]
        )
        values = violations.filter(f"place = {column_index}").selectExpr(
            f"value AS `{name}`", *flags
        )
        return materialize_if_large(
            values if counts_by_column[column_index] else values.limit(0)
        )

    return {
        name: get_column_violations(column_index, name)
        for column_index, name in enumerate(key_columns)
    }


def _with_violation_flags(
    rows: DataFrame, violations: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each column's violation flags onto `rows`. The flags are null for valid values.

    Only violating values are joined, so the lookup side stays small however skewed the valid keys are.
    """
    for name, values in violations.items():
        rows = lookup_join(rows, values, [name], "left")
    return rows


def _with_outcome(
    flagged_rows: DataFrame, table: Table, conditions: Mapping[str, str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in conditions.items()
    )
    return flagged_rows.selectExpr(
        *table.columns, "copies", f"CASE {when_clauses} ELSE 'loaded' END AS outcome"
    )


def _row_identifier_exprs(name: str) -> list[str]:
    return [f"'{name}' AS table_name", f"`{RELATIONAL_TABLES[name].key}` AS key_value"]


def _empty_violations(tables: Tables, columns_ddl: str) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(spark, [], f"table_name STRING, {columns_ddl}")


def _stack_sql(rows: Iterable[str]) -> str:
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(rows)})"


def _any_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _is_null_sql(field: Field) -> str:
    return f"`{field.name}` IS NULL"


def _exceeds_max_length_sql(field: Field) -> str:
    # Check the byte length first: it needs no string scan and short-circuits for nearly every value.
    limit = field.max_length
    return f"(octet_length(`{field.name}`) > {limit} AND char_length(`{field.name}`) > {limit})"


def _out_of_bounds_sql(field: Field) -> str:
    low, high = field.bounds.low, field.bounds.high
    return _any_sql(
        [
            f"`{field.name}` < {low}",
            *([] if high is None else [f"`{field.name}` > {high}"]),
        ]
    )
