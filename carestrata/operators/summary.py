"""Per-patient summary, stored as mergeable totals to support both full rebuilds and incremental updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from carestrata.functions.values import decimal_number
from carestrata.operators.joins import prefilter_by_keys
from carestrata.operators.records import CLINICAL_NOTE
from carestrata.operators.replies import SYMPTOM_TYPE
from carestrata.operators.sizing import is_broadcastable

# The extraction job writes risk scores with the first feature type; other loaders use the second.
EXTRACTED_RISK = "risk"
DECLARED_RISK = "risk_score"
RISK_TYPES = (EXTRACTED_RISK, DECLARED_RISK)

_COUNT_COLUMNS = ("feature_count", "symptom_count", "risk_count", "declared_risk_count")
_SUM_COLUMNS = ("risk_sum", "declared_risk_sum")
TOTAL_COLUMNS = (*_COUNT_COLUMNS, *_SUM_COLUMNS, "last_update")


def summarize(
    records: DataFrame, features: DataFrame, risk_types: Sequence[str] = RISK_TYPES
) -> DataFrame:
    """Compute totals and averages per `customer_id` in `records`. Null IDs are grouped as one customer."""
    is_pending = expr(f"data_type = '{CLINICAL_NOTE}' AND feature_count IS NULL")
    records_with_totals = records.join(
        _aggregate_record_totals(features, risk_types), "health_data_id", "left"
    )
    return aggregate_customer_totals(
        records_with_totals,
        count("*").alias("record_count"),
        count_if(is_pending).alias("pending_count"),
    )


def aggregate_new_features(
    records: DataFrame,
    new_features: DataFrame,
    unmatched_totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `new_features` per record, adding the `customer_id` of each record that is `catalogued`.

    `unmatched_totals` holds rows from an earlier batch whose records were not yet catalogued. They are merged in.
    """
    key = "health_data_id"
    totals = _aggregate_record_totals(new_features.dropna(subset=[key]), RISK_TYPES)
    record_ids = new_features.select(key)
    if unmatched_totals is not None:
        merge_aggs = (
            (F.max if name == "last_update" else F.sum)(name).alias(name)
            for name in TOTAL_COLUMNS
        )
        totals = (
            totals.unionByName(unmatched_totals.select(totals.columns))
            .groupBy(key)
            .agg(*merge_aggs)
        )
        record_ids = record_ids.unionByName(unmatched_totals.select(key))
    customer_lookup = records.selectExpr(key, "customer_id", "true AS catalogued")
    if not is_broadcastable(customer_lookup):
        customer_lookup = prefilter_by_keys(customer_lookup, record_ids, [key])
    return totals.join(customer_lookup, key, "left").fillna({"catalogued": False})


def aggregate_customer_totals(
    partial_totals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates of `TOTAL_COLUMNS` into one row of totals and averages per customer."""
    return partial_totals.groupBy("customer_id").agg(
        *extra_aggs,
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*_COUNT_COLUMNS, *_SUM_COLUMNS)
        ),
        expr("try_divide(sum(risk_sum), sum(risk_count)) AS avg_risk_score"),
        expr(
            "try_divide(sum(declared_risk_sum), sum(declared_risk_count)) AS avg_declared_risk"
        ),
        F.max("last_update").alias("last_update"),
    )


def _aggregate_record_totals(
    features: DataFrame, risk_types: Sequence[str]
) -> DataFrame:
    """Pre-aggregate features to one row per record, so that records with many features do not skew joins."""
    feature_type = col("feature_type")
    numeric_value = decimal_number(col("feature_value"))
    parsed_features = features.select(
        "health_data_id",
        "created_timestamp",
        (feature_type == SYMPTOM_TYPE).alias("is_symptom"),
        when(feature_type.isin(*risk_types), numeric_value).alias("risk"),
        when(feature_type == DECLARED_RISK, numeric_value).alias("declared_risk"),
    )
    return parsed_features.groupBy("health_data_id").agg(
        count("*").alias("feature_count"),
        count_if("is_symptom").alias("symptom_count"),
        count("risk").alias("risk_count"),
        F.sum("risk").alias("risk_sum"),
        count("declared_risk").alias("declared_risk_count"),
        F.sum("declared_risk").alias("declared_risk_sum"),
        F.max("created_timestamp").alias("last_update"),
    )
