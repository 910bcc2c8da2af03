"""Insurance reports that join patient risk to contracts and group accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    covar_pop,
    expr,
    lit,
    var_pop,
)

from carestrata.operators.joins import lookup_join
from carestrata.operators.records import get_latest_per_customer

UNSEGMENTED = -1

# Relative tolerance below which variation is treated as floating-point noise.
_EPSILON = 1e-12


def filter_priced_contracts(contracts: DataFrame) -> DataFrame:
    """Return the distinct contract rows with a finite, non-negative premium."""
    return contracts.filter(
        "premium_amount >= 0 AND premium_amount < double('inf')"
    ).distinct()


def summarize_premiums_by_segment(labels: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate active premiums by contract type and the segment of the customer's latest labelled record."""
    active_contracts = filter_priced_contracts(
        contracts.filter("status = 'ACTIVE'")
    ).select("customer_id", "contract_type", "premium_amount")
    segments = get_latest_per_customer(labels, "cluster").select(
        "customer_id", "cluster"
    )
    return (
        lookup_join(active_contracts, segments, ["customer_id"], "left")
        .fillna({"cluster": UNSEGMENTED})
        .groupBy("cluster", "contract_type")
        .agg(
            count("*").alias("contracts"),
            count_distinct("customer_id").alias("customers"),
            F.sum("premium_amount").alias("total_premium"),
            avg("premium_amount").alias("avg_premium"),
        )
    )


def fit_premium_model(
    cases: DataFrame, contracts: DataFrame, min_contracts: int
) -> DataFrame:
    """Fit a least-squares regression of premium on the customer's mean age and risk, per contract type.

    A single aggregation computes each type's central moments, from which the two-variable normal
    equations are solved in closed form. The fit is null if age or risk is constant or they are collinear.
    """
    customer_means = cases.groupBy("customer_id").agg(
        avg("age").alias("age"), avg("risk_score").alias("risk")
    )
    premiums = filter_priced_contracts(
        contracts.filter("contract_type IS NOT NULL")
    ).selectExpr("customer_id", "contract_type", "premium_amount AS premium")
    variables = ("age", "risk", "premium")
    covariance_pairs = (("age", "risk"), ("age", "premium"), ("risk", "premium"))
    determinant = "var_age * var_risk - age_risk * age_risk"
    has_unique_solution = (
        f"sqrt(var_age) > {_EPSILON} * abs(mean_age) AND sqrt(var_risk) > {_EPSILON} * abs(mean_risk)"
        f" AND {determinant} > {_EPSILON} * var_age * var_risk"
    )
    residual_variance = (
        "var_premium - age_coef * age_premium - risk_coef * risk_premium"
    )
    return (
        lookup_join(premiums, customer_means, ["customer_id"])
        .groupBy("contract_type")
        .agg(
            count("*").alias("contracts"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(var_pop(name).alias(f"var_{name}") for name in variables),
            *(
                covar_pop(left, right).alias(f"{left}_{right}")
                for left, right in covariance_pairs
            ),
        )
        .filter(f"contracts >= {min_contracts}")
        .selectExpr(
            "*", f"IF({has_unique_solution}, {determinant}, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(var_risk * age_premium - age_risk * risk_premium) / determinant AS age_coef",
            "(var_age * risk_premium - age_risk * age_premium) / determinant AS risk_coef",
        )
        .selectExpr(
            "contract_type",
            "contracts",
            "mean_premium - age_coef * mean_age - risk_coef * mean_risk AS intercept",
            "age_coef",
            "risk_coef",
            f"IF({residual_variance} < {_EPSILON} * var_premium, 0, sqrt({residual_variance})) AS rmse",
        )
    )


def contract_totals(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each account's status, total and active contract row counts, and total active premium."""
    totals = contracts.groupBy("account_id").agg(
        count("*").alias("contract_rows"),
        expr("count_if(status = 'ACTIVE') AS active_rows"),
        expr("sum(IF(status = 'ACTIVE', premium_amount, NULL)) AS active_premium"),
    )
    account_statuses = accounts.select("account_id", "status")
    return account_statuses.join(totals, "account_id", "left").fillna(
        {"contract_rows": 0, "active_rows": 0}
    )


def build_account_profiles(
    accounts: DataFrame,
    memberships: DataFrame,
    patient_summary: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Aggregate risk and symptoms from the patient summary over each account's distinct members on `as_of_date`."""
    as_of = lit(as_of_date)
    is_current = as_of.between(
        coalesce("start_date", as_of), coalesce("end_date", as_of)
    )
    members = (
        memberships.filter(is_current)
        .select("account_id", "customer_id")
        .dropna()
        .distinct()
    )
    patients = patient_summary.select("customer_id", "avg_risk_score", "symptom_count")
    profiles = (
        lookup_join(members, patients, ["customer_id"], "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("members"),
            count("avg_risk_score").alias("scored_members"),
            avg("avg_risk_score").alias("avg_risk"),
            F.max("avg_risk_score").alias("max_risk"),
            F.sum("symptom_count").alias("symptom_count"),
        )
    )
    return (
        accounts.select("account_id")
        .join(profiles, "account_id", "left")
        .fillna(0, ["members", "scored_members", "symptom_count"])
    )
