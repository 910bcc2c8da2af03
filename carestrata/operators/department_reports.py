"""Per-department reports on cluster-labelled points.

Departments with fewer than `k` points are excluded. Most reports derive from `cluster_stats`, which
has at most `k` rows per department regardless of department size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    expr,
    sort_array,
    stddev_samp,
    struct,
)

from carestrata.functions.values import round_half_even
from carestrata.operators import quantiles
from carestrata.operators.matrix import NUM_SEGMENTS, filter_eligible_departments
from carestrata.operators.sizing import materialize_if_large

_SEGMENT_KEYS = ["department", "cluster"]
_CLUSTER_LABEL = "concat('Cluster ', cluster) AS cluster_label"


def cluster_stats(points: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Compute the size and the mean and sample standard deviation of age and risk per department and cluster."""
    stats = (
        _drop_null_departments(points)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            count("*").alias("records"),
            avg("age").alias("avg_age"),
            avg("risk_score").alias("avg_risk"),
            stddev_samp("age").alias("std_age"),
            stddev_samp("risk_score").alias("std_risk"),
        )
    )
    return _filter_eligible_departments(stats, k)


def cluster_counts(stats: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Pivot record counts by cluster (null if empty) and add the largest-to-smallest size ratio."""
    return stats.groupBy("department").agg(
        *_pivot_by_cluster("records", k),
        expr("int(count(*)) AS clusters"),
        expr("max(records) / min(records) AS balance_ratio"),
    )


def risk_pivot(stats: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Pivot mean risk by cluster, with nulls for empty clusters."""
    return stats.groupBy("department").agg(*_pivot_by_cluster("avg_risk", k))


def age_pivot(stats: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Pivot mean age by cluster, with nulls for empty clusters."""
    return stats.groupBy("department").agg(*_pivot_by_cluster("avg_age", k))


def summary(stats: DataFrame) -> DataFrame:
    """Compute department record counts, unweighted means of cluster means (two decimals) and weighted means."""
    return stats.groupBy("department").agg(
        F.sum("records").alias("records"),
        round_half_even(avg("avg_risk"), 2).alias("avg_risk"),
        round_half_even(avg("avg_age"), 2).alias("avg_age"),
        expr("sum(avg_risk * records) / sum(records) AS weighted_risk"),
        expr("sum(avg_age * records) / sum(records) AS weighted_age"),
    )


def digest(stats: DataFrame) -> DataFrame:
    """Return each department's total as line 0, followed by one line per cluster."""
    cluster_line = struct(
        "cluster",
        "records",
        round_half_even(col("avg_age"), 1).alias("avg_age"),
        round_half_even(col("avg_risk"), 3).alias("avg_risk"),
    )
    total_line = expr(
        "struct(int(NULL) AS cluster, sum(records) AS records,"
        " double(NULL) AS avg_age, double(NULL) AS avg_risk)"
    )
    return (
        stats.groupBy("department")
        .agg(
            concat(array(total_line), sort_array(collect_list(cluster_line))).alias(
                "lines"
            )
        )
        .selectExpr("department", "posexplode(lines) AS (line, content)")
        .select("department", "line", "content.*")
    )


def get_risk_values(points: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return the individual risk scores summarised by `risk_box`, with department and cluster label."""
    return filter_eligible_departments(points, k).selectExpr(
        "health_data_id", "department", _CLUSTER_LABEL, "risk_score"
    )


def risk_box(points: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Compute exact risk quartiles, whiskers and outlier counts per department and cluster."""
    box_stats = _filter_eligible_departments(
        quantiles.compute_box_plot_stats(_count_risk_values(points), _SEGMENT_KEYS), k
    )
    return box_stats.selectExpr(
        "department", _CLUSTER_LABEL, *box_stats.columns[len(_SEGMENT_KEYS) :]
    )


def find_risk_outliers(points: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return points whose risk is outside the box-plot fences, with the `side` and the `fence` crossed."""
    points = materialize_if_large(_drop_null_departments(points))
    fences = _filter_eligible_departments(
        quantiles.compute_fences(_count_risk_values(points), _SEGMENT_KEYS), k
    )
    return (
        quantiles.with_outlier_side(points, fences, _SEGMENT_KEYS, "risk_score")
        .filter("side IS NOT NULL")
        .selectExpr(
            *points.columns, "side", "IF(side = 'low', low_fence, high_fence) AS fence"
        )
    )


def _drop_null_departments(points: DataFrame) -> DataFrame:
    return points.filter("department IS NOT NULL")


def _count_risk_values(points: DataFrame) -> DataFrame:
    return materialize_if_large(
        quantiles.value_counts(
            _drop_null_departments(points), _SEGMENT_KEYS, "risk_score"
        )
    )


def _filter_eligible_departments(segment_stats: DataFrame, k: int) -> DataFrame:
    department_total = expr("sum(records) OVER (PARTITION BY department)")
    return (
        segment_stats.withColumn("_total", department_total)
        .filter(f"_total >= {k}")
        .drop("_total")
    )


def _pivot_by_cluster(column: str, k: int) -> list[Column]:
    return [
        expr(f"max(IF(cluster = {i}, {column}, NULL)) AS cluster_{i}") for i in range(k)
    ]
