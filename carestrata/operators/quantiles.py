"""Exact quantiles and box plot statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module ranks them
across tasks instead and selects each quantile by its rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from carestrata.operators.joins import join_group_summary
from carestrata.operators.ordering import with_rank

IQR_MULTIPLIER = 1.5
# Values this close to a fence count as inside it, so floating-point noise does not create outliers.
FENCE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values of `column` as `value`, with their count in `occurrences`."""
    values = df.selectExpr(*group_cols, f"{column} AS value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*group_cols, "value").agg(count("*").alias("occurrences"))


def compute_quantiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `records` count and named, linearly interpolated quantiles from `value_counts` output."""
    totals = counts.groupBy(*group_cols).agg(F.sum("occurrences").alias("records"))
    ranked = with_rank(
        counts, group_cols, ["value"], "first_rank", weight="occurrences"
    )

    def quantile_sql(probability: float) -> str:
        position = f"({probability}D * (records - 1))"
        lower = f"max(IF(first_rank <= floor({position}), value, NULL))"
        upper = f"max(IF(first_rank <= ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return (
        join_group_summary(ranked, totals, group_cols)
        .groupBy(*group_cols, "records")
        .agg(
            *(
                expr(quantile_sql(probability)).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def compute_fences(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's `records` count, quartiles and Tukey fences (`low_fence` and `high_fence`)."""
    fence_offset = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    quartiles = compute_quantiles(
        counts, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return quartiles.selectExpr(
        "*", f"q1 - {fence_offset} AS low_fence", f"q3 + {fence_offset} AS high_fence"
    )


def with_outlier_side(
    df: DataFrame, group_fences: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Add the group's `compute_fences` columns and `side`: `low` or `high` for outliers, otherwise null."""
    side = expr(f"""CASE WHEN {column} < low_fence - {FENCE_TOLERANCE} THEN 'low'
                 WHEN {column} > high_fence + {FENCE_TOLERANCE} THEN 'high' END""")
    return join_group_summary(df, group_fences, group_cols).withColumn("side", side)


def compute_box_plot_stats(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers (the most extreme values within the fences) and outlier count."""
    inlier_value = "IF(side IS NULL, value, NULL)"
    return (
        with_outlier_side(
            counts, compute_fences(counts, group_cols), group_cols, "value"
        )
        .groupBy(*group_cols, "records", "q1", "median", "q3")
        .agg(
            expr(f"least(q1, min({inlier_value})) AS whisker_low"),
            expr(f"greatest(q3, max({inlier_value})) AS whisker_high"),
            expr("sum(IF(side IS NULL, 0, occurrences)) AS outliers"),
        )
    )
