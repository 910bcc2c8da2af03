"""Reject documents whose text statistics are outliers for their language and source.

Fixed rules first remove texts that are too short or too repetitive to measure. The rest are scored by
Mahalanobis distance from a robust per-group fit, which low-quality documents in the group do not distort.
Only built-in Spark functions are used, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
)

from carestrata.llm import robust_covariance
from carestrata.llm.text_statistics import text_statistics
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize

# Maps each metric, transformed to be roughly normal, to the minimum standard deviation assumed for a group.
# The ratio metrics are 0 for most clean texts, so their minimum sets how much deviation is tolerated.
METRIC_MIN_SCALES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    false_positive_rate: float = 1e-5,
    prior_documents: float = 30,
    support_fraction: float = 0.6,
    metrics: Mapping[str, float] = METRIC_MIN_SCALES,
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `text_statistics` and a `kept` flag for each row of `docs`.

    `base_failed` flags texts with fewer than `min_words` words, including null and empty texts, or with more
    than `max_repeat_percent` repeated words. These are not `kept`, are excluded from fitting and have a null
    `distance`. Other rows are kept unless the tail probability of their distance, assuming normal data, is
    below `false_positive_rate`.

    The `metrics` are fitted separately for each language and source. Small groups cannot estimate a covariance
    reliably, so each fit is shrunk towards the language-level fit. This prior is weighted as
    `prior_documents * exp(-n / prior_documents)` extra documents, where `n` is the size of the group.

    A null language or source is a regular group key, and texts are never truncated. Ids are not used:
    duplicate rows each count, and tied documents are weighted equally in the fit and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    stats = docs.select(
        "doc_id", "lang", "source", inline(array(text_statistics("text")))
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats = materialize(
        stats.withColumn(
            "base_failed", (col("n_words") < max(min_words, 1)) | too_repetitive
        )
    )

    # Quantize the metrics so that sums of products are exact and fits do not depend on row order.
    point = array(*(expr(f"rint({metric} * 1024) / 1024") for metric in metrics))
    fit_cols = {
        "language": _key("lang"),
        "group": _key("lang", "source"),
        "point": point,
    }
    candidates = materialize(stats.filter("NOT base_failed").withColumns(fit_cols))
    min_scales = list(metrics.values())
    language_fits = robust_covariance.fit(
        candidates.selectExpr("language AS group", "point"),
        min_scales,
        support_fraction,
    )
    prior_weight = lit(prior_documents) * exp(-count("*") / max(prior_documents, 1))
    group_prior_weights = candidates.groupBy("language", "group").agg(
        prior_weight.alias("points")
    )
    priors = lookup_join(
        group_prior_weights,
        language_fits.withColumnRenamed("group", "language"),
        ["language"],
    )
    group_fits = robust_covariance.fit(
        candidates.select("group", "point"), min_scales, support_fraction, priors=priors
    )
    scored = lookup_join(candidates, group_fits, ["group"], "left").select(
        *stats.columns,
        sqrt(robust_covariance.squared_distance(len(metrics))).alias("distance"),
    )
    max_distance = (
        robust_covariance.chi_squared_quantile(1 - false_positive_rate, len(metrics))
        ** 0.5
    )
    all_docs = scored.unionByName(stats.filter("base_failed"), allowMissingColumns=True)
    return all_docs.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def _key(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
