"""Single-pass approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
)

from carestrata.operators.joins import lookup_join
from carestrata.operators.matrix import filter_measure_features
from carestrata.operators.replies import SYMPTOM_TYPE

PERCENTILES = (25, 50, 75, 95)

_MERGE_GROUPS = 256
# A frequent-items sketch tracking m items has a maximum error of this constant / m, as a fraction of all rows.
_FREQUENCY_ERROR = 7


def estimate_risk_percentiles(
    scored_records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return each department's exact record count and approximate risk `PERCENTILES`, within `rank_error`."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx("risk_score", fractions, math.ceil(1 / rank_error))
    percentile_exprs = (
        f"estimates[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    )
    return (
        scored_records.groupBy("department")
        .agg(count("*").alias("records"), estimates.alias("estimates"))
        .selectExpr("department", "records", *percentile_exprs)
    )


def estimate_patients_per_symptom(
    records: DataFrame, features: DataFrame, precision_bits: int = 16
) -> DataFrame:
    """Return each symptom's exact mention count and approximate distinct patient count.

    The HyperLogLog registers (Flajolet et al., 2007) are stored sparsely as rows, so state is tiny for rare
    symptoms and bounded for common ones. The estimate depends only on each register's maximum, so it is
    unaffected by duplicate mentions or partitioning. With 16 bits the standard error is 0.4%.
    """
    mentions = features.filter(
        f"feature_type = '{SYMPTOM_TYPE}' AND feature_name IS NOT NULL"
    )
    mentions = mentions.selectExpr("health_data_id", "feature_name AS symptom")
    patient_hashes = records.filter("customer_id IS NOT NULL").selectExpr(
        "health_data_id", "xxhash64(customer_id) AS patient"
    )
    num_registers = 2**precision_bits
    raw_estimate_sql = f"{0.7213 / (1 + 1.079 / num_registers) * num_registers**2}D / (empty + inverse_sum)"
    linear_counting_sql = f"{num_registers} * ln({num_registers} / empty)"
    return (
        lookup_join(mentions, patient_hashes, ["health_data_id"])
        .groupBy("symptom", shiftrightunsigned("patient", 64 - precision_bits))
        .agg(
            count("*").alias("mentions"),
            expr("max(bit_count(patient ^ try_subtract(patient, 1))) AS rank"),
        )
        .groupBy("symptom")
        .agg(
            F.sum("mentions").alias("mentions"),
            expr(f"{num_registers} - count(*) AS empty"),
            expr("sum(pow(2, -rank)) AS inverse_sum"),
        )
        .selectExpr(
            "symptom",
            "mentions",
            f"bigint(rint(IF(empty > {num_registers // 50}, {linear_counting_sql}, {raw_estimate_sql}))) AS patients",
        )
    )


def find_frequent_diagnoses(
    features: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find the extracted diagnoses (case-insensitive) whose fraction of all mentions exceeds `min_support`.

    Diagnoses below `min_support / 2` are never reported, and the error in `mentions` is less than
    `min_support / 4` of the total. Only fixed-size sketches are shuffled, never the long tail of values.
    The sketches are merged into a fixed number of groups, whose estimates are then summed.
    """
    max_items_tracked = math.ceil(_FREQUENCY_ERROR / (min_support / 4))
    estimates = (
        filter_measure_features(features, "extracted_diagnosis")
        .filter("feature_value IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(
                f"approx_top_k(lower(feature_value), {max_items_tracked}, {max_items_tracked}) AS items"
            ),
            expr("struct(string(NULL) AS item, count(*) AS count) AS everything"),
        )
        .selectExpr("inline(array_append(items, everything))")
        .groupBy(col("item").alias("diagnosis"))
        .agg(F.sum("count").alias("mentions"))
    )
    # The null-diagnosis row holds the total count. At most 2 / min_support other rows can reach the threshold.
    candidates = estimates.orderBy(desc("mentions")).limit(
        math.ceil(2 / min_support) + 1
    )
    return (
        candidates.selectExpr(
            "collect_list(struct(*)) AS leaders",
            "max(IF(diagnosis IS NULL, mentions, 0)) AS total",
        )
        .selectExpr("inline(leaders)", "total")
        .filter(f"diagnosis IS NOT NULL AND mentions >= {0.75 * min_support}D * total")
        .drop("total")
    )
