"""Queries that fit, refresh and evaluate risk segments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.operators import matrix, segments
from carestrata.operators.inference import Model, TextHashReplayModel
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.operators.scaling import build_record_vectors
from carestrata.operators.segment_model import SegmentModel
from carestrata.operators.segments import SEED, Segmentation
from carestrata.operators.stability import RESAMPLES
from carestrata.plans import runs, segment
from carestrata.queries import AS_OF
from carestrata.schema import CORPUS, CORPUS_REPLIES, FEATURES, RECORDS
from carestrata.sources.scratch import materialize
from carestrata.sources.tables import read_table, read_tables
from carestrata.sources.warehouse import Warehouse

BACKTEST_FROM = date(2023, 1, 1)


def risk_segmentation(
    spark: SparkSession,
    folder: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Segment all records, write the labels back, publish every report, and return the labels."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    return segment.segment(warehouse, warehouse.root, k, seed, run_time).labels


def department_analysis(
    spark: SparkSession,
    folder: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Segment each department independently, publish the department reports, and return the labels."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    return segment.analyse_departments(
        warehouse, warehouse.root, k, seed, run_time
    ).labels


def kmeans_segments(
    spark: SparkSession, folder: str, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Fit k-means on all records without publishing, and return each record's segment and centroid distance."""
    labels = segments.segment_records(
        _load_clustering_cases(spark, folder), k, seed
    ).labels
    return labels.selectExpr(
        "health_data_id", "cluster", "sqrt(squared_distance) AS distance"
    )


def department_segments(
    spark: SparkSession, folder: str, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Fit k-means per department without publishing, and return each record's segment and centroid distance."""
    labels = segments.segment_departments(
        _load_clustering_cases(spark, folder, "department"), k, seed
    ).labels
    return labels.selectExpr(
        "health_data_id", "department", "cluster", "sqrt(squared_distance) AS distance"
    )


def corpus_to_segments(
    spark: SparkSession,
    folder: str,
    model: Model | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline on the corpus, starting from an empty warehouse, and return each note's segment.

    If no `model` is given, the recorded `corpus_replies` are replayed.
    """
    model = model or TextHashReplayModel(read_table(spark, folder, CORPUS_REPLIES))
    warehouse = Warehouse.working_copy(spark, folder)
    corpus = read_table(spark, folder, CORPUS)
    labels = runs.run_full_pipeline(
        corpus, warehouse, model, warehouse.root, run_time=run_time
    ).labels
    records = warehouse.read(RECORDS.name).select(
        "health_data_id", "customer_id", "collection_date"
    )
    return records.join(labels.drop("disease_category"), "health_data_id")


def patient_segments(
    spark: SparkSession, folder: str, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster patient-level risk profiles rather than individual records."""
    profiles = materialize(
        segments.build_patient_profiles(*read_tables(spark, folder, RECORDS, FEATURES))
    )
    return segments.segment_patients(profiles, k, seed).labels.select(
        *profiles.columns, "cluster"
    )


def assign_nearest_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every complete record, new or existing, to the nearest stored segment without refitting."""
    assignments = segments.assign_to_stored_segments(
        _load_record_vectors(spark, folder)
    )
    return assignments.select("health_data_id", "stored_cluster", "cluster", "distance")


def refresh_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the stored segments on the current records, and count transitions between segments."""
    warehouse = Warehouse.working_copy(spark, folder, RECORDS, FEATURES)
    return segments.count_segment_transitions(segment.refresh(warehouse))


def department_kmeans_audit(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Fit department segments from deterministic initial centroids, so runs can be reproduced and compared."""
    vectors = materialize(
        segments.build_department_vectors(
            _load_clustering_cases(spark, folder, "department")
        )
    )
    return segments.audit_departments(vectors, iterations)


def choose_cluster_count(
    spark: SparkSession,
    folder: str,
    counts: Sequence[int] = range(2, 9),
    seed: int = SEED,
) -> DataFrame:
    """Compare fit quality for each k in `counts` (default: 2 to 8), to validate the choice of four segments."""
    return segments.compare_cluster_counts(
        _load_record_vectors(spark, folder), counts, seed
    )


def cluster_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohesion and separation metrics for each stored segment."""
    labelled_df = build_record_vectors(_load_clustering_cases(spark, folder)).filter(
        "stored_cluster IS NOT NULL"
    )
    return segments.compute_separation_metrics(
        materialize(labelled_df.withColumnRenamed("stored_cluster", "cluster"))
    )


def segment_stability(
    spark: SparkSession,
    folder: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Measure the stability of each overall segment by refitting on resampled records."""
    return segments.compute_record_stability(
        _load_clustering_cases(spark, folder), k, seed, resamples
    )


def department_stability(
    spark: SparkSession,
    folder: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Measure the stability of each department's segments under resampling, to identify the reliable ones."""
    return segments.compute_department_stability(
        _load_clustering_cases(spark, folder, "department"), k, seed, resamples
    )


def place_unlabelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each complete, unlabelled record to the nearest segment, using scaling fitted on the labelled records."""
    cases = _load_clustering_cases(spark, folder).withColumnRenamed(
        "stored_cluster", "cluster"
    )
    assignments = SegmentModel.of(cases.filter("cluster IS NOT NULL")).place(
        cases.filter("cluster IS NULL").drop("cluster")
    )
    return assignments.select("health_data_id", "cluster", "distance", "new_category")


def segment_drift(
    spark: SparkSession,
    folder: str,
    since: date = BACKTEST_FROM,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Backtest segments fitted as of `since` for drift on the records collected on or after that date."""
    return _backtest(
        spark, folder, since, [], partial(segments.segment_records, k=k, seed=seed)
    )


def department_drift(
    spark: SparkSession,
    folder: str,
    since: date = BACKTEST_FROM,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute `segment_drift` per department, to find the departments that need a refit."""
    return _backtest(
        spark,
        folder,
        since,
        ["department"],
        partial(segments.segment_departments, k=k, seed=seed),
    )


def _backtest(
    spark: SparkSession,
    folder: str,
    since: date,
    groups: Sequence[str],
    fit: Callable[[DataFrame], Segmentation],
) -> DataFrame:
    """Fit on records that are undated or collected before `since`, and measure drift on the remaining records."""
    records, features = read_tables(spark, folder, RECORDS, FEATURES)
    passthrough_cols = ("disease_category", "collection_date")
    cases = matrix.get_complete_cases(
        records, features, "gender_encoded", *groups, keep=passthrough_cols
    )
    cases = materialize(cases.dropna(subset=["health_data_id", *groups]))
    is_recent = (col("collection_date") >= since).eqNullSafe(True)
    labels = fit(cases.filter(~is_recent)).labels
    model = SegmentModel.of(
        materialize(labels.select(*cases.columns, "cluster")), groups
    )
    return model.drift(model.place(cases.filter(is_recent)))


def _load_clustering_cases(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    records, features = read_tables(spark, folder, RECORDS, FEATURES)
    return materialize(segments.get_clustering_cases(records, features, *extra))


def _load_record_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(build_record_vectors(_load_clustering_cases(spark, folder)))
