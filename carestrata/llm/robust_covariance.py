"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the
smallest determinant. A concentration step (C-step) refits on the points nearest the current fit, which lowers
the determinant (Rousseeuw and Van Driessen, Technometrics 1999). Here each step is one aggregation over all
points: moments are summed in narrow distance buckets, which are selected in order of increasing distance. No
group is sorted or collected, and the fits stay in a DataFrame regardless of the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
)

from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize, materialize_counting

_BANDS_PER_LOG_UNIT = 32
_REWEIGHT_QUANTILE = 0.975


def fit(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.6,
    tolerance: float = 0.01,
    max_steps: int = 30,
    priors: DataFrame | None = None,
) -> DataFrame:
    """Return one `(group, fit)` row per non-null `group` in `points`, where `point` is an array of doubles.

    A `fit` holds the `centre`, the covariance's Cholesky `factor` packed in row-major order, and `log_det`.
    The square of each value in `floors` is added to the corresponding variance. This keeps the covariance
    invertible and provides a natural scale when a coordinate is constant across most of a group.

    C-steps run on `support_fraction` of each group until no log determinant decreases by more than `tolerance`,
    from two initial estimates: the empirical covariance, and a diagonal one of the squared floors, both centred
    on the mean. The better result is then refitted on all its inliers, and is consistent for normal data.

    `priors` optionally supplies a prior `fit` per `group`. It counts as `points` pseudo-observations in every
    estimate, so it stabilises small groups and has little effect on large ones.
    """
    moments = _Moments(floors)
    prior_sums = None if priors is None else materialize(moments.implied_by(priors))
    initial_sums = moments.added_up(
        points.groupBy("group").agg(*moments.sums()), prior_sums, ["group"]
    )
    fits = materialize(
        _collect_fits_by_group(
            moments.fitted(_explode_starts(initial_sums), scale="start")
        )
    )
    for step in range(max_steps):
        refitted = _run_concentration_step(
            points, fits, moments, support_fraction, prior_sums
        )
        is_improving = bool_or(col("before") - col("fit.log_det") > tolerance).alias(
            "moving"
        )
        fits, improving_counts = materialize_counting(
            _collect_fits_by_group(refitted, is_improving), "moving", [True]
        )
        if step and not improving_counts[True]:
            break

    best_fits = fits.select("group", array_min("fits.fit").alias("fit"))
    max_squared_distance = chi_squared_quantile(_REWEIGHT_QUANTILE, moments.size)
    inliers = lookup_join(points, best_fits, ["group"]).filter(
        squared_distance(moments.size) <= max_squared_distance
    )
    sums = moments.added_up(
        inliers.groupBy("group").agg(*moments.sums()), prior_sums, ["group"]
    )
    return materialize(
        moments.fitted(
            sums, f"{_consistency_factor(_REWEIGHT_QUANTILE, moments.size)}D"
        ).select("group", "fit")
    )


def squared_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of the `point` column from `fit` using forward substitution."""
    whitened = []
    for row in range(n_dims):
        solved_terms = "".join(
            f" - fit.factor[{_triangular_index(row, k)}] * {value}"
            for k, value in enumerate(whitened)
        )
        whitened.append(
            f"((point[{row}] - fit.centre[{row}]{solved_terms}) / fit.factor[{_triangular_index(row, row)}])"
        )
    return expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1_000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class _Moments:
    """Builds SQL expressions for the moment sums of a set of points and for the fit derived from them."""

    def __init__(self, floors: Sequence[float]):
        self.floors, self.size = floors, len(floors)
        self.cells = [
            (row, column) for row in range(self.size) for column in range(row + 1)
        ]
        self.terms = (
            {"n": "1D"}
            | {f"s{row}": f"point[{row}]" for row in range(self.size)}
            | {
                f"s{row}_{column}": f"point[{row}] * point[{column}]"
                for row, column in self.cells
            }
        )

    def sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self.terms.items()]

    def added_up(
        self,
        sums: DataFrame,
        other_sums: DataFrame | None,
        keys: Sequence[str],
        *extra_aggs: Column,
    ) -> DataFrame:
        combined = (
            sums
            if other_sums is None
            else sums.unionByName(other_sums, allowMissingColumns=True)
        )
        return combined.groupBy(*keys).agg(
            *extra_aggs, *(F.sum(name).alias(name) for name in self.terms)
        )

    def implied_by(self, priors: DataFrame) -> DataFrame:
        """Convert each prior to the moment sums of `points` pseudo-observations whose final fit would be `fit`."""
        means = {"n": "1D"} | {
            f"s{row}": f"fit.centre[{row}]" for row in range(self.size)
        }
        for row, column in self.cells:
            terms = (
                f"fit.factor[{_triangular_index(row, k)}] * fit.factor[{_triangular_index(column, k)}]"
                for k in range(column + 1)
            )
            covariance = (
                f"{' + '.join(terms)} - {self.floors[row] ** 2 * (row == column)}D"
            )
            mean_product = f"fit.centre[{row}] * fit.centre[{column}]"
            means[f"s{row}_{column}"] = (
                f"({covariance}) / {_consistency_factor(_REWEIGHT_QUANTILE, self.size)}D + {mean_product}"
            )
        return priors.selectExpr(
            "group", *(f"points * ({mean}) AS {name}" for name, mean in means.items())
        )

    def fitted(self, sums: DataFrame, scale: str) -> DataFrame:
        """Convert `sums` to a `fit`, multiplying the covariance by the SQL expression `scale` and adding the floors."""
        cholesky_exprs = []
        for row, column in self.cells:
            residual = f"{scale} * (s{row}_{column} / n - s{row} / n * s{column} / n)"
            residual += "".join(f" - l{row}_{k} * l{column}_{k}" for k in range(column))
            if row == column:
                cholesky_exprs.append(
                    f"sqrt({self.floors[row] ** 2}D + greatest({residual}, 0D)) AS l{row}_{row}"
                )
            else:
                cholesky_exprs.append(
                    f"({residual}) / l{column}_{column} AS l{row}_{column}"
                )
        log_det = " + ".join(f"2 * ln(l{row}_{row})" for row in range(self.size))
        centre = ", ".join(f"s{row} / n" for row in range(self.size))
        factor = ", ".join(f"l{row}_{column}" for row, column in self.cells)
        return sums.selectExpr("*", *cholesky_exprs).selectExpr(
            *(f"`{name}`" for name in sums.columns if name not in self.terms),
            f"struct({log_det} AS log_det, array({centre}) AS centre, array({factor}) AS factor) AS fit",
        )


def _run_concentration_step(
    points: DataFrame,
    fits: DataFrame,
    moments: _Moments,
    support_fraction: float,
    prior_sums: DataFrame | None,
) -> DataFrame:
    """Refit each candidate on its nearest points. The boundary bucket gets a fractional weight, so ties count equally."""
    points_with_fits = lookup_join(
        points, fits.select("group", "fits"), ["group"]
    ).select("group", "point", inline("fits"))
    bucket = floor(log1p(squared_distance(moments.size)) * _BANDS_PER_LOG_UNIT)
    bucket_sums = points_with_fits.groupBy("group", "start", bucket.alias("band")).agg(
        F.max("fit.log_det").alias("before"), *moments.sums()
    )
    distance_window = Window.partitionBy("group", "start").orderBy("band")
    group_size = F.sum("n").over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    support_size = greatest(
        group_size * support_fraction, (group_size + moments.size + 1) / 2
    )
    raw_weight = (support_size - F.sum("n").over(distance_window)) / col("n") + 1
    support_buckets = bucket_sums.withColumn(
        "weight", least(raw_weight, lit(1.0))
    ).filter("weight > 0")
    weighted_sums = support_buckets.selectExpr(
        "group",
        "start",
        "before",
        *(f"weight * {name} AS {name}" for name in moments.terms),
    )
    prior_sums = None if prior_sums is None else _explode_starts(prior_sums)
    sums = moments.added_up(
        weighted_sums, prior_sums, ["group", "start"], F.max("before").alias("before")
    )
    return moments.fitted(
        sums, f"{_consistency_factor(support_fraction, moments.size)}D"
    )


def _explode_starts(sums: DataFrame) -> DataFrame:
    return sums.withColumn("start", explode(array(lit(0), lit(1))))


def _collect_fits_by_group(fits: DataFrame, *extra_aggs: Column) -> DataFrame:
    return fits.groupBy("group").agg(
        collect_list(struct("start", "fit")).alias("fits"), *extra_aggs
    )


def _triangular_index(row: int, column: int) -> int:
    return row * (row + 1) // 2 + column


def _consistency_factor(fraction: float, n_dims: int) -> float:
    """Return the ratio of the covariance of normal data to that of the `fraction` nearest its centre."""
    return fraction / _chi_squared_cdf(
        chi_squared_quantile(fraction, n_dims), n_dims + 2
    )


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    total = 0.0
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    while term > total * 1e-17:
        total, shape = total + term, shape + 1
        term *= half_value / shape
    return total
