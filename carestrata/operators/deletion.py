"""Cascading deletes and orphan removal, driven by the declared foreign keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnotnull, lit

from carestrata.operators.constraints import Tables
from carestrata.operators.joins import lookup_join, matching, anti_join, union_all
from carestrata.operators.sizing import materialize_if_large
from carestrata.schema import Field, Table, get_child_tables
from carestrata.sources.scratch import materialize

_BLOCKING = "blocking_rows"


@dataclass(frozen=True)
class DeletionPlan:
    """A deletion report and the remaining rows of each affected table, in write order."""

    report: DataFrame
    remaining: dict[str, DataFrame]


@dataclass(frozen=True)
class _CascadeStep:
    """A foreign key reached by a delete. `keys` maps each parent key to delete to its originating request."""

    child: Table
    link: Field
    keys: DataFrame

    @property
    def counter(self) -> str:
        return f"{self.child.name}_deleted" if self.link.cascade else _BLOCKING


def cascade(tables: Tables, table: Table, requests: DataFrame) -> DeletionPlan:
    """Plan a cascading delete from `table`, treating each key in `requests` as an independent request.

    A request also deletes its descendants through cascading foreign keys. The whole request is refused
    if any other row references the target row or one of those descendants. The report has the key,
    `outcome`, `blocking_rows` and `<table>_deleted` for each descendant table. `remaining` lists
    children before their parents, so a failure between writes creates no orphans.
    """
    request_keys = materialize_if_large(
        requests.selectExpr(f"`{table.key}` AS _request").distinct()
    )
    steps = list(
        _iter_cascade_steps(
            tables, table, request_keys.selectExpr("_request AS _key", "_request")
        )
    )
    count_columns = list(dict.fromkeys([_BLOCKING, *(step.counter for step in steps)]))

    def find_affected_rows(step: _CascadeStep) -> DataFrame:
        references = tables[step.child.name].selectExpr(f"`{step.link.name}` AS _key")
        matched_rows = matching(references, step.keys, ["_key"])
        return matched_rows.selectExpr("_request", f"'{step.counter}' AS counter")

    report = materialize(
        union_all(
            [
                request_keys.selectExpr("_request", "'' AS counter"),
                *map(find_affected_rows, steps),
            ]
        )
        .groupBy("_request")
        .agg(
            *(expr(f"count_if(counter = '{name}') AS {name}") for name in count_columns)
        )
        .selectExpr(
            "_request",
            f"IF({_BLOCKING} > 0, 'refused', 'deleted') AS outcome",
            _BLOCKING,
            *(
                f"IF({_BLOCKING} > 0, 0, {name}) AS {name}"
                for name in count_columns[1:]
            ),
        )
    )

    accepted_requests = report.filter("outcome = 'deleted'").select("_request")
    remaining: dict[str, DataFrame] = {}
    for step in reversed(steps):
        if step.link.cascade:
            rows = remaining.pop(step.child.name, tables[step.child.name])
            keys_to_delete = lookup_join(
                step.keys, accepted_requests, ["_request"], "left_semi"
            ).select("_key")
            remaining[step.child.name] = _exclude_values(
                rows, step.link.name, materialize_if_large(keys_to_delete)
            )
    remaining[table.name] = _exclude_values(
        tables[table.name], table.key, accepted_requests
    )
    return DeletionPlan(report.withColumnRenamed("_request", table.key), remaining)


def plan_delete_where(tables: Tables, table: Table, condition: Column) -> DeletionPlan:
    """Plan deleting the rows of `table` that match `condition`, allowing for duplicate and null keys.

    A key is passed to `cascade` only if all its rows match, so no new orphans are created. The report
    has one row per matching key, with `rows_deleted`, `rows_kept` and the counts from `cascade`.
    Null keys are grouped into one report row and are not related to any other row.
    """
    rows = tables[table.name]
    key = table.key
    should_delete = condition.eqNullSafe(True)
    affected_keys = materialize(
        rows.groupBy(key)
        .agg(
            count_if(should_delete).alias("matching"),
            count_if(~should_delete & isnotnull(key)).alias("others"),
        )
        .filter("matching > 0")
    )
    cascade_plan = cascade(tables, table, affected_keys.filter("others = 0").dropna())
    refused_keys = cascade_plan.report.filter("outcome = 'refused'").select(key)
    retained_rows = rows.filter(~should_delete).unionByName(
        lookup_join(rows.filter(should_delete), refused_keys, [key], "left_semi")
    )
    count_columns = cascade_plan.report.drop(key, "outcome").columns
    report = (
        affected_keys.join(cascade_plan.report, key, "left")
        .fillna(0, count_columns)
        .select(
            key,
            expr(f"IF({_BLOCKING} > 0, 0, matching) AS rows_deleted"),
            expr(f"IF({_BLOCKING} > 0, matching, others) AS rows_kept"),
            *count_columns,
        )
    )
    return DeletionPlan(report, cascade_plan.remaining | {table.name: retained_rows})


def plan_orphan_deletion(tables: Tables, *hierarchy: Table) -> DeletionPlan:
    """Plan deleting orphaned rows from a `hierarchy` of tables, each the parent of the next.

    The report has `table_name`, `row_id`, `parent_id` and a `reason`: `null_parent`,
    `missing_parent`, or `parent_removed` if the parent was itself an orphan. Only a table's distinct
    parent IDs are checked against the parent table, rather than every row.
    """
    reports, remaining = [], {}
    for parent, child in zip(hierarchy, hierarchy[1:]):
        fk = next(fk for fk in child.foreign_keys if fk.parent == parent.name)
        references = tables[child.name].selectExpr(
            f"'{child.name}' AS table_name",
            f"`{child.key}` AS row_id",
            f"`{fk.name}` AS parent_id",
        )
        parent_ids = tables[parent.name].selectExpr(f"`{parent.key}` AS parent_id")
        missing_ids = (
            references.select("parent_id")
            .distinct()
            .join(parent_ids, "parent_id", "left_anti")
        )
        dangling_ids = _with_reason(missing_ids, "missing_parent")
        if reports:
            dangling_ids = dangling_ids.unionByName(
                _with_reason(
                    reports[-1].selectExpr("row_id AS parent_id"), "parent_removed"
                )
            )
        dangling_ids = materialize_if_large(dangling_ids)

        null_fk_rows = _with_reason(
            references.filter("parent_id IS NULL"), "null_parent"
        )
        reports.append(
            null_fk_rows.unionByName(matching(references, dangling_ids, ["parent_id"]))
        )
        non_null_fk_rows = tables[child.name].filter(isnotnull(fk.name))
        remaining[child.name] = _exclude_values(
            non_null_fk_rows, fk.name, dangling_ids.select("parent_id")
        )
    return DeletionPlan(union_all(reports), dict(reversed(remaining.items())))


def _iter_cascade_steps(
    tables: Tables, table: Table, keys: DataFrame
) -> Iterator[_CascadeStep]:
    """Yield a step for each foreign key reached by deleting `keys` from `table`, parents before children."""
    for child, fk in get_child_tables(table.name):
        if child.name not in tables:
            continue
        yield _CascadeStep(child, fk, keys)
        if fk.cascade and any(
            grandchild.name in tables for grandchild, _ in get_child_tables(child.name)
        ):
            child_rows = tables[child.name].selectExpr(
                f"`{fk.name}` AS _key", f"`{child.key}` AS _own"
            )
            child_keys = matching(child_rows, keys, ["_key"]).selectExpr(
                "_own AS _key", "_request"
            )
            yield from _iter_cascade_steps(
                tables, child, materialize_if_large(child_keys)
            )


def _with_reason(rows: DataFrame, reason: str) -> DataFrame:
    return rows.withColumn("reason", lit(reason))


def _exclude_values(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    return anti_join(rows, values.toDF(column), [column])
