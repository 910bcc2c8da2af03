"""Data quality audits that check stored ids and values against the rules the jobs apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from carestrata.functions.names import stable_id
from carestrata.functions.values import gender_code, plain_number
from carestrata.operators.joins import lookup_join
from carestrata.operators.matrix import filter_measure_features
from carestrata.operators.replies import EXTRACTION_METHOD

# Maps each audited attribute to its feature name.
_AUDITED_FEATURES = {"age": "age", "gender": "gender", "diagnosis": "primary_diagnosis"}
# Captures whole years from values such as `45`, `45.5`, `45 years` and `45-year-old`.
_AGE_PATTERN = r"\A0*([0-9]+)(?:[.][0-9]*)?(?:[ -]?(?:years?|yrs?)(?:[ -]old)?)?\z"


def find_mismatched_record_ids(records: DataFrame) -> DataFrame:
    """Return records whose id is not the hash of their file path, which the catalog job would not recognise."""
    records_with_path = records.filter("file_path IS NOT NULL")
    return records_with_path.select(
        "health_data_id",
        "data_type",
        "file_path",
        stable_id("file_path").alias("expected_id"),
    ).filter("health_data_id <> expected_id")


def audit_feature_ids(features: DataFrame) -> DataFrame:
    """Count the features per extraction method, and how many have the deterministic id a replay would generate."""
    expected_id = stable_id(
        "health_data_id", "feature_type", "feature_name", "feature_value"
    )
    return features.groupBy("extraction_method").agg(
        count("*").alias("features"),
        count_if(col("feature_id") == expected_id).alias("hashed_ids"),
    )


def find_non_numeric_values(features: DataFrame) -> DataFrame:
    """Count the age and risk score values that are not plain numbers and so exclude records from clustering."""
    measures = filter_measure_features(features, "age", "risk_score")
    non_numeric = measures.filter(plain_number(col("feature_value")).isNull())
    return non_numeric.groupBy("feature_name", "feature_value").agg(_feature_count())


def count_gender_values(features: DataFrame) -> DataFrame:
    """Return each stored gender value with its code and count. Anything but `male` or `female` is encoded as -1."""
    encoded_gender = gender_code(col("feature_value")).alias("gender_encoded")
    return (
        filter_measure_features(features, "gender_encoded")
        .groupBy("feature_value")
        .agg(encoded_gender, _feature_count())
    )


def compute_coder_agreement(
    records: DataFrame, features: DataFrame, method: str = EXTRACTION_METHOD
) -> DataFrame:
    """Compute how often the ages, genders and diagnoses extracted by `method` match the coder-entered values.

    An extracted value is included if its record has a parseable coder-entered value. Both sides are
    normalized before comparison, so `M` matches ` male` and `45 years` matches 45. Extracted values that
    cannot be normalized, such as a gender of `Unknown`, count as `unreadable` rather than as errors.
    """
    extracted = (
        features.filter(
            (col("extraction_method") == method)
            & col("feature_name").isin(*_AUDITED_FEATURES.values())
        )
        .groupBy("health_data_id", "feature_name", "feature_value")
        .agg(_feature_count())
    )
    coded = records.selectExpr(
        "health_data_id", "string(age) AS age", "sex AS gender", "diagnosis"
    )

    def build_agreement_counts(attribute: str) -> Column:
        model_value = _normalize_value(attribute, "feature_value")
        coder_value = _normalize_value(attribute, attribute)
        is_audited = (
            col("feature_name") == _AUDITED_FEATURES[attribute]
        ) & coder_value.isNotNull()
        conditions = {
            "compared": model_value.isNotNull(),
            "agreeing": model_value == coder_value,
            "unreadable": model_value.isNull(),
        }
        totals = {
            name: F.sum(when(is_audited & condition, col("features")))
            for name, condition in conditions.items()
        }
        return struct(
            lit(attribute).alias("attribute"),
            *(zeroifnull(total).alias(name) for name, total in totals.items()),
        )

    return (
        lookup_join(extracted, coded, ["health_data_id"])
        .select(array(*map(build_agreement_counts, _AUDITED_FEATURES)).alias("counts"))
        .selectExpr("inline(counts)")
        .selectExpr("*", "try_divide(agreeing, compared) AS agreement")
    )


def _normalize_value(attribute: str, column: str) -> Column:
    """Return the canonical form of a value for comparison, or null if it cannot be normalized."""
    text = lower(regexp_replace(column, r"\A\s+|\s+\z", ""))
    if attribute == "gender":
        return when(text.isin("m", "male", "man"), "m").when(
            text.isin("f", "female", "woman"), "f"
        )
    return nullif(
        regexp_extract(text, _AGE_PATTERN, 1) if attribute == "age" else text, lit("")
    )


def _feature_count() -> Column:
    return count("*").alias("features")
