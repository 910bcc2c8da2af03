"""Assign new records to fitted segments and detect drift.

Centroids are z-score vectors, so they are only meaningful with the category codes, means and standard
deviations from the same fit. The model stores all of these. Each record is therefore assigned independently
of other new records, and scoring a nightly batch does not require rescanning earlier data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from carestrata.operators.joins import lookup_join
from carestrata.operators.kmeans import KMeans
from carestrata.operators.scaling import (
    RECORD_Z_SCORE_COLUMNS,
    build_category_codes,
    fit_scales,
    with_z_scores,
)
from carestrata.sources.scratch import materialize

# The tables that make up a model, in write order.
MODEL_COMPONENTS = ("codes", "scales", "shapes")

_EPSILON = 1e-12


@dataclass(frozen=True)
class DriftThresholds:
    """Refit thresholds. With `min_records` records in four segments, sampling noise rarely exceeds `max_shift`."""

    max_shift: float = 0.25
    max_distance_ratio: float = 1.5
    min_records: int = 50


@dataclass(frozen=True)
class SegmentModel:
    """Per-group category encodings (`codes`), scaling parameters (`scales`) and cluster summaries (`shapes`).

    `shapes` holds each cluster's centroid, number of `records` and `inertia` (sum of squared distances).
    All three are DataFrames, so the model supports any number of groups and categories.
    """

    codes: DataFrame
    scales: DataFrame
    shapes: DataFrame
    groups: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        labelled_cases: DataFrame,
        group_columns: Sequence[str] = (),
        persist: Callable[
            [str, DataFrame], DataFrame
        ] = lambda component, df: materialize(df),
    ) -> SegmentModel:
        """Build a model from materialized complete cases with a `cluster`. `persist` saves each of `MODEL_COMPONENTS`."""
        codes = persist("codes", build_category_codes(labelled_cases, group_columns))
        encoded = lookup_join(
            labelled_cases, codes, [*group_columns, "disease_category"]
        )
        scales = persist(
            "scales", fit_scales(encoded, RECORD_Z_SCORE_COLUMNS, group_columns)
        )
        total_variance = " + ".join(
            f"var_pop({name})" for name in RECORD_Z_SCORE_COLUMNS
        )
        cluster_stats = (
            with_z_scores(encoded, scales, RECORD_Z_SCORE_COLUMNS, group_columns)
            .groupBy(*group_columns, "cluster")
            .agg(
                *(avg(name).alias(name) for name in RECORD_Z_SCORE_COLUMNS),
                count("*").alias("records"),
                expr(f"count(*) * ({total_variance}) AS inertia"),
            )
        )
        return cls(codes, scales, persist("shapes", cluster_stats), group_columns)

    def place(self, cases: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and its `distance` to materialized complete `cases`. The lowest id breaks ties.

        A disease category not seen during fitting is imputed with the mean and flagged as `new_category`.
        All three columns are null for groups without fitted segments.
        """
        kmeans = KMeans(
            tuple(RECORD_Z_SCORE_COLUMNS),
            self.groups,
            1 + (self.shapes.agg(F.max("cluster")).first()[0] or 0),
        )
        encoded = lookup_join(
            cases, self.codes, [*self.groups, "disease_category"], "left"
        )
        vectors = with_z_scores(
            encoded, self.scales, RECORD_Z_SCORE_COLUMNS, self.groups
        )
        assignments = kmeans.assign(
            vectors, kmeans.means(self.shapes, "cluster")
        ).selectExpr(
            *cases.columns,
            "cluster",
            "sqrt(squared_distance) AS distance",
            "category_code IS NULL AS new_category",
        )
        return assignments.unionByName(
            self._without_segments(cases), allowMissingColumns=True
        )

    def drift(
        self, assignments: DataFrame, thresholds: DriftThresholds = DriftThresholds()
    ) -> DataFrame:
        """Compute per-group drift between the `assignments` returned by `place` and the training records.

        - `shift` is the population stability index of the segment proportions. Every count is smoothed
          by adding 0.5, so the index stays finite when a segment is empty.
        - `distance_ratio` compares the mean squared distances to the centroids. It detects records that are
          far from every centroid, even when the segment proportions are unchanged.
        - `verdict` is `refit` if either metric exceeds its threshold, otherwise `stable`. It is `unfitted` for
          a group without segments, and `too_few` if the sample is too small to evaluate.
        """
        baseline = self.shapes.selectExpr(
            *self.groups, "cluster", "records AS fitted", "inertia AS old_inertia"
        )
        current = assignments.selectExpr(
            *self.groups,
            "cluster",
            "1L AS placed",
            "pow(distance, 2) AS new_inertia",
            "int(new_category) AS unseen",
        )
        metric_columns = ("fitted", "placed", "unseen", "old_inertia", "new_inertia")
        totals = [expr(f"zeroifnull(sum({name})) AS {name}") for name in metric_columns]
        cluster_totals = (
            baseline.unionByName(current, allowMissingColumns=True)
            .groupBy(*self.groups, "cluster")
            .agg(*totals)
        )

        # Both distributions sum to 1, so the totals inside the logarithm cancel and one aggregation is enough.
        def mean_log_ratio(count_column: str) -> str:
            return f"sum(({count_column} + 0.5D) * ln((placed + 0.5D) / (fitted + 0.5D))) / sum({count_column} + 0.5D)"

        psi = expr(f"{mean_log_ratio('placed')} - {mean_log_ratio('fitted')} AS shift")
        exceeds_distance_ratio = f"new_inertia / placed > {thresholds.max_distance_ratio}D * old_inertia / fitted + {_EPSILON}"
        return (
            cluster_totals.groupBy(*self.groups)
            .agg(*totals, psi)
            .filter("fitted + placed > 0")
            .selectExpr(
                *self.groups,
                "fitted",
                "placed",
                "unseen AS in_new_categories",
                "IF(least(fitted, placed) > 0, shift, NULL) AS shift",
                f"IF(old_inertia > {_EPSILON}, try_divide(new_inertia * fitted, old_inertia * placed), NULL)"
                " AS distance_ratio",
                f"""CASE WHEN fitted = 0 THEN 'unfitted'
                    WHEN placed < {max(thresholds.min_records, 1)} THEN 'too_few'
                    WHEN shift > {thresholds.max_shift}D OR {exceeds_distance_ratio} THEN 'refit'
                    ELSE 'stable' END AS verdict""",
            )
        )

    def _without_segments(self, cases: DataFrame) -> DataFrame:
        if not self.groups:
            return cases.filter(lit(self.scales.isEmpty()))
        return lookup_join(
            cases, self.scales.select(*self.groups), self.groups, "left_anti"
        )
