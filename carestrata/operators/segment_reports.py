"""Reports on labelled points: rows with `cluster`, `age`, `risk_score` and any report-specific columns.

The arrays, windows and broadcasts in this module stay small because there are only `k` clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    lag,
    lit,
    stddev_samp,
    trunc,
    when,
    xxhash64,
)

from carestrata.functions.values import plain_number, round_half_even
from carestrata.operators.joins import lookup_join
from carestrata.operators.ordering import top_n_per_group
from carestrata.operators.replies import SYMPTOM_TYPE
from carestrata.operators.sizing import materialize_if_large

HISTOGRAM_BINS = 20
OLDER_AGE_THRESHOLD = 55
HIGH_RISK_THRESHOLD = 0.5


def sizes(points: DataFrame) -> DataFrame:
    """Return each cluster's position by id, size and share, plus the ratio of largest to smallest cluster size."""
    return (
        points.groupBy("cluster")
        .count()
        .selectExpr(
            "sort_array(collect_list(struct(cluster, count))) AS clusters",
            "sum(count) AS total",
            "max(count) / min(count) AS balance_ratio",
        )
        .selectExpr("posexplode(clusters) AS (place, own)", "total", "balance_ratio")
        .selectExpr(
            "own.cluster",
            "place + 1 AS report_position",
            "own.count AS records",
            "own.count / total AS share",
            "balance_ratio",
        )
    )


def scatter(points: DataFrame) -> DataFrame:
    return points.select("health_data_id", "age", "risk_score", "cluster")


def compute_histogram(
    points: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each cluster's range of `column`, including empty bins.

    Values are compared directly with the bin edges, since dividing by the bin width can put a value on an
    edge into the wrong bin. The last bin includes its upper edge, and a constant column gets a range of 1.
    """
    value_counts = materialize_if_large(
        points.groupBy("cluster", col(column).alias("value")).count()
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    bounds = (
        value_counts.groupBy("cluster")
        .agg(
            expr(f"min(value) - {padding} AS low"),
            expr(f"max(value) + {padding} AS high"),
            F.sum("count").alias("total"),
        )
        .selectExpr("*", f"(high - low) / {num_bins} AS width")
    )
    counts_at_or_above = (
        f"sum(IF(value >= low + {i} * width, count, 0))" for i in range(1, num_bins)
    )
    return (
        value_counts.join(broadcast(bounds), "cluster")
        .groupBy(*bounds.columns)
        .agg(
            expr(
                f"array({', '.join(['total', *counts_at_or_above, '0L'])}) AS from_edge"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .selectExpr(
            "cluster",
            "bin",
            "low + bin * width AS bin_start",
            f"IF(bin = {num_bins - 1}, high, low + (bin + 1) * width) AS bin_end",
            "from_edge[bin] - from_edge[bin + 1] AS records",
        )
    )


def risk_histogram(points: DataFrame) -> DataFrame:
    return compute_histogram(points, "risk_score")


def age_histogram(points: DataFrame) -> DataFrame:
    return compute_histogram(points, "age")


def statistics(points: DataFrame) -> DataFrame:
    """Compute per-cluster means and sample standard deviations to two decimals. `mean_gender` includes -1 codes."""
    metrics = {
        "mean_age": avg("age"),
        "std_age": stddev_samp("age"),
        "mean_risk": avg("risk_score"),
        "std_risk": stddev_samp("risk_score"),
        "mean_gender": avg("gender_encoded"),
    }
    return points.groupBy("cluster").agg(
        *(round_half_even(metric, 2).alias(name) for name, metric in metrics.items())
    )


def disease_crosstab(points: DataFrame) -> DataFrame:
    """Count points by cluster and `disease_category`, filling missing combinations with 0."""
    pair_counts = materialize_if_large(
        points.groupBy("cluster", "disease_category").count()
    )
    # Referencing `count` keeps the plan identical for both uses of `pair_counts`, so Spark computes it once.
    clusters = pair_counts.selectExpr(
        "collect_set(IF(count > 0, cluster, NULL))"
    ).scalar()
    return (
        pair_counts.groupBy("disease_category")
        .agg(expr("map_from_entries(collect_list(struct(cluster, count))) AS counts"))
        .withColumn("clusters", clusters)
        .withColumn("cluster", explode_outer("clusters"))
        .selectExpr(
            "cluster", "disease_category", "coalesce(counts[cluster], 0) AS records"
        )
    )


def shape(points: DataFrame) -> DataFrame:
    """Compute each cluster's age and risk ranges, risk skewness and excess kurtosis, and age-risk correlation."""
    risk_varies = "min(risk_score) < max(risk_score)"
    both_vary = f"{risk_varies} AND min(age) < max(age)"
    correlation = "try_divide(covar_pop(age, risk_score), stddev_pop(age) * stddev_pop(risk_score))"
    return points.groupBy("cluster").agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("risk_score").alias("min_risk"),
        F.max("risk_score").alias("max_risk"),
        expr(f"IF({risk_varies}, skewness(risk_score), NULL) AS risk_skewness"),
        expr(f"IF({risk_varies}, kurtosis(risk_score), NULL) AS risk_kurtosis"),
        expr(f"IF({both_vary}, {correlation}, NULL) AS age_risk_corr"),
    )


def get_dominant_disease(points: DataFrame) -> DataFrame:
    """Return each cluster's most frequent `disease_category` and category count. Ties go to the first by name."""
    return (
        points.groupBy("cluster", "disease_category")
        .count()
        .groupBy("cluster")
        .agg(
            expr("min(struct(-count AS rarity, disease_category)) AS top"),
            F.sum("count").alias("total"),
            count("*").alias("categories"),
        )
        .selectExpr(
            "cluster",
            "top.disease_category",
            "-top.rarity AS records",
            "-top.rarity / total AS share",
            "categories",
        )
    )


def compute_age_risk_quadrants(
    points: DataFrame,
    age_threshold: float = OLDER_AGE_THRESHOLD,
    risk_threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Count each cluster's points by age group (younger/older) and risk group (low/high), including empty quadrants."""
    age_conditions = {
        "younger": f"age < {age_threshold}D",
        "older": f"age >= {age_threshold}D",
    }
    risk_conditions = {
        "low": f"risk_score < {risk_threshold}D",
        "high": f"risk_score >= {risk_threshold}D",
    }
    quadrant_structs = ", ".join(
        f"struct('{age_group}' AS age_group, '{risk_group}' AS risk_group,"
        f" count_if({age_conditions[age_group]} AND {risk_conditions[risk_group]}) AS records)"
        for age_group in age_conditions
        for risk_group in risk_conditions
    )
    return (
        points.groupBy("cluster")
        .agg(expr(f"array({quadrant_structs}) AS cells"), count("*").alias("total"))
        .selectExpr("cluster", "inline(cells)", "total")
        .selectExpr(
            "cluster", "age_group", "risk_group", "records", "records / total AS share"
        )
    )


def sample(points: DataFrame, max_per_cluster: int, seed: int) -> DataFrame:
    """Uniformly sample up to `max_per_cluster` points from each cluster and add their sampling `weight`.

    Selects the points with the smallest seeded hash of their id, so the result is independent of row order.
    """
    points = materialize_if_large(scatter(points))
    hash_order = [xxhash64(lit(seed), "health_data_id"), "health_data_id"]
    return (
        top_n_per_group(points, ["cluster"], hash_order, max_per_cluster, "place")
        .join(broadcast(points.groupBy("cluster").count()), "cluster")
        .selectExpr(
            "health_data_id",
            "cluster",
            "age",
            "risk_score",
            f"count / least(count, {max_per_cluster}) AS weight",
        )
    )


def compute_monthly_trend(points: DataFrame) -> DataFrame:
    """Compute share and mean risk by cluster and collection month, along with the previous month's mean risk."""
    month_window = Window.partitionBy("cluster").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        points.filter("collection_date IS NOT NULL")
        .groupBy(trunc("collection_date", "month").alias("month_start"), "cluster")
        .agg(count("*").alias("records"), avg("risk_score").alias("avg_risk"))
        .select(
            "month_start",
            "cluster",
            "records",
            expr("records / sum(records) OVER (PARTITION BY month_start) AS share"),
            "avg_risk",
            when(is_consecutive_month, lag("avg_risk").over(month_window)).alias(
                "previous_avg_risk"
            ),
        )
    )


def get_top_symptoms(labels: DataFrame, features: DataFrame, limit: int) -> DataFrame:
    """Return each cluster's top `limit` symptoms by distinct record count. `labels` maps records to clusters."""
    labels = labels.select("health_data_id", "cluster")
    severity = plain_number(col("feature_value")).alias("severity")
    symptoms = features.filter(
        f"feature_type = '{SYMPTOM_TYPE}' AND feature_name IS NOT NULL"
    )
    symptoms = symptoms.select(
        "health_data_id", col("feature_name").alias("symptom"), severity
    )
    symptom_stats = (
        lookup_join(symptoms, labels, ["health_data_id"])
        .groupBy("cluster", "symptom")
        .agg(
            count_distinct("health_data_id").alias("records"),
            avg("severity").alias("avg_severity"),
        )
    )
    return (
        top_n_per_group(
            symptom_stats,
            ["cluster"],
            [desc("records"), "symptom"],
            limit,
            "symptom_rank",
        )
        .join(broadcast(labels.groupBy("cluster").count()), "cluster")
        .selectExpr(
            "cluster",
            "symptom_rank",
            "symptom",
            "records",
            "records / count AS prevalence",
            "avg_severity",
        )
    )
