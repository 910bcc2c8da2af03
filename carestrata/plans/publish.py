"""Publish report tables to a directory named for the run's date and time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.functions.values import as_utc
from carestrata.operators import department_reports, segment_reports
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.session import run_concurrently
from carestrata.sources import filesystem
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_FOLDER = "processed_analytics"

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


class Publication(NamedTuple):
    """The result of publishing one report. `row_count` is read back from the written table."""

    report: str
    run_date: str
    run_time: str
    status: str
    row_count: int | None


def build_overall_reports(points: DataFrame) -> ReportBuilders:
    """Return builders for the six segment reports that cover all records."""
    return {
        "cluster_sizes": partial(segment_reports.sizes, points),
        "age_risk_points": partial(segment_reports.scatter, points),
        "risk_histogram": partial(segment_reports.risk_histogram, points),
        "age_histogram": partial(segment_reports.age_histogram, points),
        "cluster_stats": partial(segment_reports.statistics, points),
        "cluster_disease_crosstab": partial(segment_reports.disease_crosstab, points),
    }


def build_department_reports(
    points: DataFrame, stats: DataFrame, k: int = NUM_SEGMENTS
) -> ReportBuilders:
    """Return builders for the five department reports, given the points and their `cluster_stats`."""
    return {
        "department_risk_box": partial(department_reports.risk_box, points, k),
        "department_cluster_counts": partial(
            department_reports.cluster_counts, stats, k
        ),
        "department_risk_pivot": partial(department_reports.risk_pivot, stats, k),
        "department_age_pivot": partial(department_reports.age_pivot, stats, k),
        "department_summary": partial(department_reports.summary, stats),
    }


def get_report_warehouse(
    spark: SparkSession, root: str, run_time: datetime
) -> Warehouse:
    """Return the warehouse for a run's reports, at `<root>/processed_analytics/<yyyy-MM-dd>/<HHmmss>`."""
    return Warehouse(spark, filesystem.join(root, REPORT_FOLDER, *_labels(run_time)))


def publish(
    spark: SparkSession,
    reports: ReportBuilders,
    root: str,
    run_time: datetime | None = None,
) -> list[Publication]:
    """Build and write `reports` concurrently. A failure is logged and does not block the other reports.

    Each row gets `run_date` and `run_time` string columns. Republishing a run overwrites its reports
    without affecting other runs.
    """
    run_time = as_utc(run_time)
    date_str, time_str = _labels(run_time)
    destination = get_report_warehouse(spark, root, run_time)

    def write_report(name: str) -> Publication:
        try:
            report = reports[name]().withColumns(
                {"run_date": lit(date_str), "run_time": lit(time_str)}
            )
            return Publication(
                name,
                date_str,
                time_str,
                "published",
                destination.replace(name, report).count(),
            )
        except Exception:
            log.exception("Could not publish %s", name)
            return Publication(name, date_str, time_str, "failed", None)

    results = run_concurrently(spark, (partial(write_report, name) for name in reports))
    failed_count = sum(result.status == "failed" for result in results)
    log.info(
        "%s: %d published, %d failed",
        destination.root,
        len(results) - failed_count,
        failed_count,
    )
    return results


def _labels(run_time: datetime) -> tuple[str, str]:
    return f"{as_utc(run_time):%Y-%m-%d}", f"{as_utc(run_time):%H%M%S}"
