"""Patient-level analyses: cohorts, care lists, patient flow and multi-morbidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode_outer,
    expr,
    regr_slope,
    sort_array,
    struct,
    unix_date,
)

from carestrata.operators.joins import lookup_join, join_group_summary
from carestrata.operators.matrix import measures
from carestrata.operators.ordering import top_n_per_group, with_previous_row
from carestrata.operators.records import get_latest_per_customer
from carestrata.operators.sizing import materialize_if_large

DAYS_PER_YEAR = 365.25

_CATEGORIES_PER_TASK = 64


def summarize_diagnosis_cohorts(records: DataFrame, features: DataFrame) -> DataFrame:
    """Compute counts and mean age and risk per coded diagnosis, falling back to the model-extracted one."""
    return (
        records.select("health_data_id", "customer_id", "diagnosis")
        .join(
            measures(features, "age", "risk_score", "extracted_diagnosis"),
            "health_data_id",
            "left",
        )
        .withColumn("diagnosis", coalesce("diagnosis", "extracted_diagnosis"))
        .filter("diagnosis IS NOT NULL")
        .groupBy("diagnosis")
        .agg(
            count("*").alias("records"),
            count_distinct("customer_id").alias("customers"),
            avg("age").alias("avg_age"),
            avg("risk_score").alias("avg_risk"),
        )
    )


def get_scored_records(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return records that have a numeric `risk_score` and a `department`, with customer ID and date."""
    scores = measures(features, "risk_score", "department").dropna()
    record_metadata = records.select("health_data_id", "customer_id", "collection_date")
    return scores.join(record_metadata, "health_data_id")


def get_highest_risk_patients(
    scored_records: DataFrame, customers: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` known customers per department, ranked by their latest risk score."""
    latest_records = get_latest_per_customer(scored_records, "department", "risk_score")
    matched_records = latest_records.join(customers, "customer_id", "left_semi")
    order_by = [desc("risk_score"), "customer_id"]
    return top_n_per_group(
        matched_records, ["department"], order_by, limit, "risk_rank"
    ).select(
        "department",
        "risk_rank",
        "customer_id",
        "health_data_id",
        "collection_date",
        "risk_score",
    )


def compute_risk_trends(records: DataFrame, features: DataFrame) -> DataFrame:
    """Compute first, last and peak risk and the least-squares slope per customer scored on two or more dates.

    Every metric supports partial aggregation, so customers with many records are reduced before the shuffle.
    """
    dated_records = records.select(
        "health_data_id", "customer_id", "collection_date"
    ).dropna()
    visit = struct("collection_date", "health_data_id", "risk_score")
    return (
        dated_records.join(measures(features, "risk_score").dropna(), "health_data_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("records"),
            F.min(visit).alias("earliest"),
            F.max(visit).alias("latest"),
            F.min("risk_score").alias("lowest_risk"),
            F.max("risk_score").alias("peak_risk"),
            regr_slope("risk_score", unix_date("collection_date")).alias("per_day"),
        )
        .filter("earliest.collection_date < latest.collection_date")
        .selectExpr(
            "customer_id",
            "records",
            "earliest.collection_date AS first_date",
            "latest.collection_date AS last_date",
            "earliest.risk_score AS first_risk",
            "latest.risk_score AS last_risk",
            "peak_risk",
            f"IF(lowest_risk = peak_risk, 0D, per_day * {DAYS_PER_YEAR}D) AS risk_per_year",
        )
    )


def compute_patient_flow(records: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate department transitions between each customer's consecutive dated records."""
    dated_records = records.select(
        "health_data_id", "customer_id", "collection_date"
    ).dropna()
    visits = dated_records.join(
        measures(features, "department").dropna(), "health_data_id"
    )
    order_by = ["collection_date", "health_data_id"]
    return (
        with_previous_row(visits, ["customer_id"], order_by, ["department"], "previous")
        .filter("previous IS NOT NULL")
        .groupBy(
            expr("previous.department AS from_department"),
            expr("department AS to_department"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg(datediff("collection_date", "previous.collection_date")).alias(
                "avg_gap_days"
            ),
        )
    )


def compute_disease_cooccurrence(records: DataFrame) -> DataFrame:
    """Compute the customer count and lift for each pair of co-occurring disease categories.

    Customers are first grouped by their set of categories, so pairs are generated once per distinct
    set rather than per record or customer, and every generated pair appears in the result.
    Large sets are split into chunks and distributed across tasks.
    """
    category_sets = materialize_if_large(
        records.select("customer_id", "disease_category")
        .dropna()
        .groupBy("customer_id")
        .agg(sort_array(collect_set("disease_category")).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("customers"))
    )
    chunk_size = _CATEGORIES_PER_TASK
    pair_counts = (
        category_sets.selectExpr(
            "*", f"explode(sequence(1, size(categories), {chunk_size})) AS start"
        )
        .repartition("categories", "start")
        .selectExpr(
            "*",
            f"posexplode(slice(categories, start, {chunk_size})) AS (i, category_a)",
        )
        .selectExpr(
            "category_a",
            "explode(slice(categories, start + i + 1, size(categories))) AS category_b",
            "customers",
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("customers").alias("customers"))
    )
    category_counts = materialize_if_large(
        category_sets.select(explode_outer("categories").alias("category"), "customers")
        .groupBy("category")
        .sum("customers")
    )
    for side in ("a", "b"):
        join_key = f"category_{side}"
        pair_counts = lookup_join(
            pair_counts, category_counts.toDF(join_key, f"with_{side}"), [join_key]
        )
    total_customers = category_sets.selectExpr("sum(customers) AS everyone")
    return join_group_summary(pair_counts, total_customers, []).selectExpr(
        "category_a",
        "category_b",
        "customers",
        "double(customers) * everyone / (double(with_a) * with_b) AS lift",
    )
