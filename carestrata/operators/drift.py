"""Measure drift in the stored features between two versions of the extraction model.

Features are aggregated to counts per record and per value on the map side, and the distributions are compared
in balanced range partitions, so neither a hot record nor a high-cardinality feature ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct

from carestrata.functions.values import plain_number
from carestrata.operators.joins import lookup_join, join_group_summary
from carestrata.operators.ordering import with_preceding_aggregate
from carestrata.operators.sizing import materialize_if_large
from carestrata.sources.scratch import materialize

_SIDES = ("old", "new")
_FEATURE_KEY = ["feature"]


def compute_version_drift(
    features: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Return drift metrics for each feature type and name stored by either version. Null counts as one value.

    For each version, report the number of `records` with the feature, their `share` of that version's records, and
    the `mean` of its numeric values. Two distances from 0 to 1 are included, null unless both versions have values:

    - `number_shift`: the largest gap between the cumulative distributions of the numbers (Kolmogorov-Smirnov);
    - `text_shift`: the share of rows whose text would have to change for the distributions to match (total variation).
    """
    feature_rows = features.filter(
        isnotnull("health_data_id")
        & col("model_version").isin(old_version, new_version)
    ).select(
        # Wrap the key in a struct so that null types and names compare as equal.
        struct("feature_type", "feature_name").alias("feature"),
        "health_data_id",
        "feature_value",
        (col("model_version") == old_version).cast("long").alias("old"),
        (col("model_version") == new_version).cast("long").alias("new"),
    )
    text_counts = materialize(
        _aggregate_by_feature(
            feature_rows, "feature_value", _exprs_for_both_versions("sum({0}) AS {0}")
        )
    )
    number_counts = text_counts.withColumn(
        "number", plain_number(col("feature_value"))
    ).filter("number IS NOT NULL")
    number_counts = materialize_if_large(
        number_counts.groupBy("feature", "number").agg(
            *_exprs_for_both_versions("sum({0}) AS {0}")
        )
    )
    means = number_counts.groupBy(_FEATURE_KEY).agg(
        *_exprs_for_both_versions(
            "sum(nullif({0}, 0) * number) / sum(nullif({0}, 0)) AS {0}_mean"
        )
    )

    total_variation = expr("double(sum(abs(surplus))) / max(whole) / 2 AS text_shift")
    text_shift = (
        _compute_share_differences(text_counts)
        .groupBy(_FEATURE_KEY)
        .agg(total_variation)
    )
    cdf_diffs = with_preceding_aggregate(
        _compute_share_differences(number_counts),
        _FEATURE_KEY,
        ["number"],
        F.sum,
        col("surplus"),
        "below",
    )
    number_shift = cdf_diffs.groupBy(_FEATURE_KEY).agg(
        expr("max(abs(double(coalesce(below, 0))) / whole) AS number_shift")
    )

    drift = _compute_coverage(feature_rows)
    for metrics in (means, number_shift, text_shift):
        drift = drift.join(metrics, _FEATURE_KEY, "left")
    return drift.select("feature.*", *drift.columns[1:])


def _exprs_for_both_versions(template: str) -> list[Column]:
    return [expr(template.format(side)) for side in _SIDES]


def _aggregate_by_feature(
    feature_rows: DataFrame, column: str, aggregates: list[Column]
) -> DataFrame:
    """Aggregate by feature and `column`, grouping on the fields of `feature` because they hash faster than a struct."""
    grouped = feature_rows.groupBy(
        "feature.feature_type", "feature.feature_name", column
    ).agg(*aggregates)
    return grouped.select(
        struct("feature_type", "feature_name").alias("feature"), column, *_SIDES
    )


def _compute_coverage(feature_rows: DataFrame) -> DataFrame:
    feature_presence = _aggregate_by_feature(
        feature_rows, "health_data_id", _exprs_for_both_versions("max({0}) AS {0}")
    )
    record_presence = feature_rows.groupBy("health_data_id").agg(
        *_exprs_for_both_versions("max({0}) AS {0}")
    )
    record_counts = feature_presence.groupBy(_FEATURE_KEY).agg(
        *_exprs_for_both_versions("sum({0}) AS {0}_records")
    )
    with_totals = join_group_summary(
        record_counts,
        record_presence.agg(*_exprs_for_both_versions("sum({0}) AS {0}_total")),
        [],
    )
    return with_totals.select(
        *record_counts.columns,
        *_exprs_for_both_versions("try_divide({0}_records, {0}_total) AS {0}_share"),
    )


def _compute_share_differences(counts: DataFrame) -> DataFrame:
    """Compute each value's old share minus its new share, as the exact integer numerator `surplus` over `whole`."""
    totals = counts.groupBy(_FEATURE_KEY).agg(
        *_exprs_for_both_versions("CAST(sum({0}) AS DECIMAL(18, 0)) AS {0}_total")
    )
    return lookup_join(
        counts,
        materialize_if_large(totals.filter("old_total > 0 AND new_total > 0")),
        _FEATURE_KEY,
    ).selectExpr(
        *counts.columns,
        "old * new_total - new * old_total AS surplus",
        "double(old_total * new_total) AS whole",
    )
