"""Segmentation: fit risk segments, write the labels back to the catalog and publish reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from carestrata.functions.values import as_utc
from carestrata.operators import department_reports, matrix, segments
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.operators.scaling import build_record_vectors
from carestrata.operators.segments import SEED, Segmentation
from carestrata.operators.sizing import materialize_if_large
from carestrata.plans.publish import (
    Publication,
    build_overall_reports,
    build_department_reports,
    publish,
)
from carestrata.plans.storage import rewrite_table
from carestrata.schema import FEATURES, RECORDS
from carestrata.session import run_concurrently
from carestrata.sources.scratch import materialize
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED_DEPARTMENTS = "skipped_departments"

_MEASURE_COLUMNS = (
    "health_data_id",
    "age",
    "risk_score",
    "gender_encoded",
    "disease_category",
)


@dataclass(frozen=True)
class SegmentationResult:
    """The labels stored by a run and the result of publishing each report."""

    labels: DataFrame
    publications: list[Publication]


def segment(
    warehouse: Warehouse,
    report_root: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    run_time: datetime | None = None,
) -> SegmentationResult:
    """Segment all records, write the labels to the catalog, analyse departments and publish reports.

    The feature store is pivoted once, and both analyses run concurrently on the result.
    Labels and centroids are also stored in `segment_labels` and `segment_centres`.
    """
    args = (
        warehouse,
        _materialize_cases(warehouse, k),
        report_root,
        k,
        seed,
        as_utc(run_time),
    )
    overall, by_department = run_concurrently(
        warehouse.spark,
        [
            partial(_run_overall_segmentation, *args),
            partial(_run_department_segmentation, *args),
        ],
    )
    return SegmentationResult(
        overall.labels, overall.publications + by_department.publications
    )


def analyse_departments(
    warehouse: Warehouse,
    report_root: str,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    run_time: datetime | None = None,
) -> SegmentationResult:
    """Segment each department independently and publish the department reports.

    Writes `department_labels`, `department_centres` and `skipped_departments`. No reports are
    published if no department is large enough. The catalog is not modified.
    """
    cases = _materialize_cases(warehouse, k)
    return _run_department_segmentation(
        warehouse, cases, report_root, k, seed, as_utc(run_time)
    )


def refresh(warehouse: Warehouse, k: int = NUM_SEGMENTS) -> DataFrame:
    """Refit starting from the stored segments, and write `refreshed_labels` and `refreshed_centres`.

    Returns the labels with each record's old and new segment. Use `write_back` to apply them to the catalog.
    """
    records = warehouse.read(RECORDS.name)
    features = warehouse.read(FEATURES.name)
    cases = materialize(segments.get_clustering_cases(records, features, k=k))
    segmentation = segments.refit_stored_segments(
        materialize(build_record_vectors(cases)), k
    )
    return _write_segmentation(
        warehouse, "refreshed", segmentation, "health_data_id", "stored_cluster"
    )


def write_back(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Atomically merge `(health_data_id, cluster)` labels into the catalog and return the updated catalog."""
    return rewrite_table(
        warehouse,
        RECORDS.name,
        matrix.apply_cluster_labels(warehouse.read(RECORDS.name), labels),
    )


def publish_stored_segments(
    warehouse: Warehouse,
    report_root: str,
    k: int = NUM_SEGMENTS,
    run_time: datetime | None = None,
) -> list[Publication]:
    """Publish all eleven reports from the segments stored in the catalog, without refitting."""
    records = warehouse.read(RECORDS.name)
    features = warehouse.read(FEATURES.name)
    points = materialize(
        matrix.get_labelled_points(
            records,
            features,
            "gender_encoded",
            "department",
            keep=("disease_category",),
            k=k,
        )
    )
    stats = materialize_if_large(department_reports.cluster_stats(points, k))
    reports = build_department_reports(points, stats, k) | build_overall_reports(points)
    return publish(warehouse.spark, reports, report_root, run_time)


def _materialize_cases(warehouse: Warehouse, k: int) -> DataFrame:
    records = warehouse.read(RECORDS.name)
    features = warehouse.read(FEATURES.name)
    return materialize(
        segments.get_clustering_cases(records, features, "department", k=k)
    )


def _run_overall_segmentation(
    warehouse: Warehouse,
    cases: DataFrame,
    report_root: str,
    k: int,
    seed: int,
    run_time: datetime,
) -> SegmentationResult:
    labels = _write_segmentation(
        warehouse,
        "segment",
        segments.segment_records(cases, k, seed),
        *_MEASURE_COLUMNS,
    )
    if labels.isEmpty():
        log.warning(
            "Fewer than %d records have an age and a risk; nothing was segmented", k
        )
        return SegmentationResult(labels, [])
    _, publications = run_concurrently(
        warehouse.spark,
        [
            partial(write_back, warehouse, labels),
            partial(
                publish,
                warehouse.spark,
                build_overall_reports(labels),
                report_root,
                run_time,
            ),
        ],
    )
    return SegmentationResult(labels, publications)


def _run_department_segmentation(
    warehouse: Warehouse,
    cases: DataFrame,
    report_root: str,
    k: int,
    seed: int,
    run_time: datetime,
) -> SegmentationResult:
    def fit_and_write() -> DataFrame:
        segmentation = segments.segment_departments(cases, k, seed)
        columns = ("health_data_id", "department", "age", "risk_score")
        placement_columns = ("gender_encoded", "disease_category")
        return _write_segmentation(
            warehouse, "department", segmentation, *columns, *placement_columns
        ).drop(*placement_columns)

    skipped = (
        matrix.compute_department_sizes(cases, k)
        .filter("NOT eligible")
        .drop("eligible")
    )
    labels, _ = run_concurrently(
        warehouse.spark,
        [fit_and_write, partial(warehouse.replace, SKIPPED_DEPARTMENTS, skipped)],
    )
    if labels.isEmpty():
        log.warning("No department has %d complete records; no department reports", k)
        return SegmentationResult(labels, [])
    stats = materialize_if_large(department_reports.cluster_stats(labels, k))
    reports = build_department_reports(labels, stats, k) | {
        "department_cluster_stats": lambda: stats,
        "department_digest": partial(department_reports.digest, stats),
    }
    return SegmentationResult(
        labels, publish(warehouse.spark, reports, report_root, run_time)
    )


def _write_segmentation(
    warehouse: Warehouse, prefix: str, segmentation: Segmentation, *columns: str
) -> DataFrame:
    labels, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                f"{prefix}_labels",
                segmentation.labels.select(*columns, "cluster"),
            ),
            partial(warehouse.replace, f"{prefix}_centres", segmentation.centres),
        ],
    )
    return labels
