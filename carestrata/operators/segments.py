"""Risk segmentation of records, departments and patients, with cluster quality metrics.

Every function takes complete cases or their feature vectors and scans them more than once, so callers
should pass materialized DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
    struct,
)

from carestrata.operators import matrix
from carestrata.operators.joins import join_group_summary
from carestrata.operators.kmeans import KMeans
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.operators.replies import SYMPTOM_TYPE
from carestrata.operators.scaling import (
    RECORD_Z_SCORE_COLUMNS,
    build_record_vectors,
    standardize,
)
from carestrata.operators.stability import RESAMPLES, cluster_stability
from carestrata.sources.scratch import materialize

SEED = 42
# The audit compares squared distances at this precision, so that any tool can reproduce the result.
AUDIT_DECIMALS = 9

PATIENT_Z_SCORE_COLUMNS = {
    "z_risk": "avg_risk",
    "z_age": "age",
    "z_symptoms": "symptoms_per_record",
}

_VECTOR_COLUMNS = tuple(RECORD_Z_SCORE_COLUMNS)
_DEPARTMENT_KEYS = ("department",)
# Mean squared distances below this are floating-point noise around zero.
_DISTANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class Segmentation:
    """A clustering result: the input rows labelled with `cluster`, and one row per centroid, in z-scores."""

    labels: DataFrame
    centres: DataFrame


def get_clustering_cases(
    records: DataFrame, features: DataFrame, *extra_columns: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return complete cases with the columns needed to build record vectors, plus `stored_cluster`."""
    labelled_records = records.withColumn("stored_cluster", matrix.stored_cluster(k))
    passthrough_columns = ("disease_category", "stored_cluster")
    return matrix.get_complete_cases(
        labelled_records,
        features,
        "gender_encoded",
        *extra_columns,
        keep=passthrough_columns,
    )


def build_department_vectors(cases: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Build feature vectors standardized within each department that has at least `k` cases."""
    return build_record_vectors(
        cases.filter("department IS NOT NULL"), _DEPARTMENT_KEYS, min_rows=k
    )


def segment_records(
    cases: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Cluster all cases into `k` segments, numbered by ascending risk. Fewer than `k` cases yield no segments."""
    model = KMeans(_VECTOR_COLUMNS, k=k, seed=seed)
    return _fit_segmentation(
        model, build_record_vectors(cases, min_rows=k), "health_data_id"
    )


def segment_departments(
    cases: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Fit `k` segments independently for each department that has at least `k` cases."""
    model = KMeans(_VECTOR_COLUMNS, _DEPARTMENT_KEYS, k, seed)
    return _fit_segmentation(
        model, build_department_vectors(cases, k), "health_data_id"
    )


def compute_record_stability(
    cases: DataFrame,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute `cluster_stability` for `segment_records`. Every resample reuses the full dataset's scaling."""
    labels = segment_records(cases, k, seed).labels
    return cluster_stability(
        KMeans(_VECTOR_COLUMNS, k=k, seed=seed), labels, "health_data_id", resamples
    )


def compute_department_stability(
    cases: DataFrame,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute `cluster_stability` for `segment_departments`, fitting all departments' resamples in shared passes."""
    labels = segment_departments(cases, k, seed).labels
    return cluster_stability(
        KMeans(_VECTOR_COLUMNS, _DEPARTMENT_KEYS, k, seed),
        labels,
        "health_data_id",
        resamples,
    )


def build_patient_profiles(records: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate each customer's complete cases into maximum age, mean risk and mean symptoms per record."""
    is_symptom = col("feature_type") == SYMPTOM_TYPE
    cases = (
        features.filter(is_symptom | col("feature_name").isin("age", "risk_score"))
        .groupBy("health_data_id")
        .agg(
            matrix.measure("age"),
            matrix.measure("risk_score"),
            count_if(is_symptom).alias("symptoms"),
        )
        .join(records.select("health_data_id", "customer_id"), "health_data_id")
        .filter(
            "age IS NOT NULL AND risk_score IS NOT NULL AND customer_id IS NOT NULL"
        )
    )
    return cases.groupBy("customer_id").agg(
        F.max("age").alias("age"),
        # Clamp the mean to [min, max], or rounding error could give a constant column non-zero variance.
        expr(
            "least(greatest(avg(risk_score), min(risk_score)), max(risk_score)) AS avg_risk"
        ),
        avg("symptoms").alias("symptoms_per_record"),
    )


def segment_patients(
    profiles: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Cluster the output of `build_patient_profiles` into `k` segments, weighting patients equally."""
    model = KMeans(tuple(PATIENT_Z_SCORE_COLUMNS), k=k, seed=seed)
    return _fit_segmentation(
        model, standardize(profiles, PATIENT_Z_SCORE_COLUMNS, min_rows=k), "customer_id"
    )


def assign_to_stored_segments(vectors: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each vector to the stored segment with the nearest centroid, adding `cluster` and `distance`."""
    model = KMeans(_VECTOR_COLUMNS, k=k)
    assignments = model.assign(vectors, model.means(vectors, "stored_cluster"))
    return assignments.withColumn("distance", sqrt("squared_distance"))


def refit_stored_segments(vectors: DataFrame, k: int = NUM_SEGMENTS) -> Segmentation:
    """Warm-start k-means from the stored segments' centroids, so that cluster IDs are stable across runs."""
    model = KMeans(_VECTOR_COLUMNS, k=k)
    centroids = model.fit_from(vectors, model.means(vectors, "stored_cluster"))
    return Segmentation(model.assign(vectors, centroids), model.centre_rows(centroids))


def count_segment_transitions(labels: DataFrame) -> DataFrame:
    """Count records per (stored, new) segment pair, using -1 for records with no stored segment."""
    transitions = labels.fillna({"stored_cluster": -1}).groupBy(
        "stored_cluster", "cluster"
    )
    return transitions.agg(count("*").alias("records"))


def audit_departments(
    vectors: DataFrame, iterations: int, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Summarize department segments fitted with deterministic initialization and a fixed iteration count."""
    model = KMeans(
        _VECTOR_COLUMNS,
        _DEPARTMENT_KEYS,
        k,
        max_iterations=iterations,
        tolerance=0,
        distance_decimals=AUDIT_DECIMALS,
    )
    scale = f"1e{AUDIT_DECIMALS}"
    return (
        model.assign(vectors, model.fit_from_first(vectors, "health_data_id"))
        .groupBy("department", "cluster")
        .agg(
            count("*").alias("records"),
            avg("age").alias("avg_age"),
            avg("risk_score").alias("avg_risk"),
            expr(f"sum(rint(squared_distance * {scale}) / {scale}) AS inertia"),
        )
    )


def compare_cluster_counts(
    vectors: DataFrame, k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Compute inertia, explained variance and min/max cluster size for each k up to the distinct vector count."""
    model = KMeans(_VECTOR_COLUMNS, seed=seed)
    distinct_count = vectors.select(*_VECTOR_COLUMNS).distinct().count()
    centroids = model.fit_each(vectors, "health_data_id", k_values)
    vectors_by_k = vectors.select(
        *_VECTOR_COLUMNS, explode(lit(list(k_values))).alias("k")
    )
    fit_metrics = (
        model.for_each(k_values)
        .assign(vectors_by_k.filter(col("k") <= distinct_count), centroids)
        .groupBy("k", "cluster")
        .agg(count("*").alias("size"), expr(_total_variance_sql()).alias("spread"))
        .groupBy("k")
        .agg(
            F.sum("size").alias("records"),
            expr("sum(size * spread) AS inertia"),
            F.min("size").alias("smallest_cluster"),
            F.max("size").alias("largest_cluster"),
        )
    )
    total_sum_of_squares = vectors.selectExpr(
        f"count(*) * ({_total_variance_sql()}) AS total"
    )
    return join_group_summary(fit_metrics, total_sum_of_squares, []).selectExpr(
        "k",
        "records",
        "inertia",
        "1 - try_divide(inertia, total) AS explained",
        "smallest_cluster",
        "largest_cluster",
    )


def compute_separation_metrics(
    labelled_vectors: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Compute the size, mean silhouette score and inertia of each `cluster`.

    The silhouette uses squared distances. A point's mean squared distance to a cluster is its
    squared distance to the centroid plus the cluster's total variance, so no pairwise distances are needed.
    """
    cluster_stats = labelled_vectors.groupBy("cluster").agg(
        struct(
            count("*").alias("size"),
            array(*map(avg, _VECTOR_COLUMNS)).alias("mean"),
            expr(_total_variance_sql()).alias("spread"),
        ).alias("shape")
    )
    # The collected map has only one entry per cluster.
    stats_by_cluster = cluster_stats.selectExpr(
        "map_from_entries(collect_list(struct(*))) AS shapes"
    )

    def squared_distance_sql(centroid: str) -> str:
        return " + ".join(
            f"pow({name} - {centroid}[{i}], 2)"
            for i, name in enumerate(_VECTOR_COLUMNS)
        )

    def mean_squared_distance_sql(cluster: object) -> str:
        return f"({squared_distance_sql(f'shapes[{cluster}].mean')} + shapes[{cluster}].spread)"

    other_distances_sql = ", ".join(
        f"IF(cluster = {i}, NULL, {mean_squared_distance_sql(i)})" for i in range(k)
    )
    size_sql = "shapes[cluster].size"
    silhouette_sql = f"IF(greatest(own, other) > {_DISTANCE_EPSILON}, (other - own) / greatest(own, other), NULL)"
    return (
        join_group_summary(labelled_vectors, stats_by_cluster, [])
        .selectExpr(
            "cluster",
            f"{squared_distance_sql('shapes[cluster].mean')} AS squared_distance",
            f"try_divide({mean_squared_distance_sql('cluster')} * {size_sql}, {size_sql} - 1) AS own",
            f"array_min(array({other_distances_sql})) AS other",
        )
        .groupBy("cluster")
        .agg(
            count("*").alias("records"),
            expr(f"avg(coalesce({silhouette_sql}, 0)) AS avg_silhouette"),
            F.sum("squared_distance").alias("inertia"),
        )
    )


def _fit_segmentation(
    model: KMeans, vectors: DataFrame, id_column: str
) -> Segmentation:
    vectors = materialize(vectors)
    centroids = model.fit(vectors, id_column)
    return Segmentation(model.assign(vectors, centroids), model.centre_rows(centroids))


def _total_variance_sql() -> str:
    """Return SQL for a group's total variance: the mean squared distance to its centroid."""
    return " + ".join(f"var_pop({name})" for name in _VECTOR_COLUMNS)
