"""Encode and standardize complete cases into z-score feature vectors for clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from carestrata.operators.joins import lookup_join, join_group_summary
from carestrata.operators.ordering import with_rank
from carestrata.operators.sizing import materialize_if_large

# Maps each z-score column to its source column. This order determines how segments are numbered.
RECORD_Z_SCORE_COLUMNS = {
    "z_risk": "risk_score",
    "z_age": "age",
    "z_gender": "gender_encoded",
    "z_category": "category_code",
}


def build_category_codes(
    cases: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Label-encode each group's distinct disease categories, starting from 0 in code point order."""
    categories = materialize_if_large(
        cases.select(*group_columns, "disease_category").distinct()
    )
    ranked = with_rank(categories, group_columns, ["disease_category"], "category_code")
    return ranked.withColumn("category_code", col("category_code").cast("int"))


def standardize(
    df: DataFrame,
    z_score_columns: Mapping[str, str],
    group_columns: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Add `z_score_columns`, using each group's mean and population standard deviation.

    Groups with fewer than `min_rows` rows are dropped because they are too small to cluster.

    A constant column gets a z-score of 0. It is detected by comparing min and max, because floating-point
    error can give it a tiny nonzero standard deviation. A column whose moments overflow also gets 0.
    """
    return with_z_scores(
        df,
        fit_scales(df, z_score_columns, group_columns, min_rows),
        z_score_columns,
        group_columns,
    )


def fit_scales(
    df: DataFrame,
    z_score_columns: Mapping[str, str],
    group_columns: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Compute each source column's `mean` and standard deviation (`spread`) per group of at least `min_rows` rows."""
    moments = df.groupBy(*group_columns).agg(
        count("*").alias("_rows"),
        *(
            expr(
                f"named_struct('mean', avg({source}),"
                f" 'spread', IF(min({source}) < max({source}), stddev_pop({source}), NULL))"
            ).alias(z_column)
            for z_column, source in z_score_columns.items()
        ),
    )
    return moments.filter(f"_rows >= {min_rows}").drop("_rows")


def with_z_scores(
    df: DataFrame,
    scales: DataFrame,
    z_score_columns: Mapping[str, str],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `z_score_columns` using the fitted `scales`, dropping groups without any. Nulls get a z-score of 0."""
    return join_group_summary(df, scales, group_columns).withColumns(
        {
            z_column: expr(
                f"coalesce(nanvl(try_divide({source} - {z_column}.mean, {z_column}.spread), 0D), 0D)"
            )
            for z_column, source in z_score_columns.items()
        }
    )


def build_record_vectors(
    cases: DataFrame, group_columns: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Add `category_code` and the four z-scores, fitted within each group of at least `min_rows` rows.

    `cases` is scanned three times, so it should be materialized first.
    """
    codes = materialize_if_large(build_category_codes(cases, group_columns))
    encoded = lookup_join(cases, codes, [*group_columns, "disease_category"])
    return standardize(encoded, RECORD_Z_SCORE_COLUMNS, group_columns, min_rows)
