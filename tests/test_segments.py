"""Test the segmentation queries and jobs against a NumPy reference implementation of k-means."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from carestrata.operators import segment_reports, segments
from carestrata.operators.scaling import build_record_vectors
from carestrata.plans import publish, segment
from carestrata.queries import (
    AS_OF,
    clustering,
    clustering_sql,
    preparation_sql,
    reports_sql,
)
from carestrata.queries.shared_sql import MATRIX_CTES
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.tables import create_local_df, read_table
from carestrata.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    frame,
    run_sql,
    settings,
    tuples,
)


@pytest.fixture(params=["given", "awkward"])
def folder(request, data_dir, awkward_dir):
    return f"{data_dir}/sf0.1" if request.param == "given" else awkward_dir


def query_cases(folder):
    return run_sql(folder, f"WITH {MATRIX_CTES} FROM cases").to_pylist()


def populate_warehouse(warehouse, feature_values):
    """Populate `warehouse` with one record per `(age, risk, department)` tuple."""
    record_ids = [f"h{n}" for n in range(len(feature_values))]
    feature_rows = [
        {
            "feature_id": record_id + name,
            "health_data_id": record_id,
            "feature_name": name,
            "feature_value": value,
        }
        for record_id, values in zip(record_ids, feature_values)
        for name, value in zip(("age", "risk_score", "medical_department"), values)
    ]
    spark = warehouse.spark
    warehouse.replace(
        RECORDS.name,
        frame(
            spark, RECORDS, [{"health_data_id": record_id} for record_id in record_ids]
        ),
    )
    warehouse.replace(FEATURES.name, frame(spark, FEATURES, feature_rows))


def test_risk_segmentation_converges_near_best_inertia(spark, folder):
    labelled_df = clustering.risk_segmentation(spark, folder)
    assert_matches_sql(
        labelled_df.drop("cluster"), folder, preparation_sql.COMPLETE_CASES
    )
    rows = labelled_df.collect()
    points = brute_force.record_vectors(rows)
    labels = np.array([row.cluster for row in rows])
    brute_force.assert_converged(points, labels)
    assert brute_force.inertia(points, labels) <= 1.15 * brute_force.best_inertia(
        points, 4
    )


def test_department_segments_converge_near_best_inertia(spark, folder):
    cluster_by_id = dict(
        tuples(
            clustering.department_analysis(spark, folder), "health_data_id", "cluster"
        )
    )
    rows = query_cases(folder)
    department_sizes = Counter(
        row["department"] for row in rows if row["department"] is not None
    )
    eligible_departments = [
        name for name, size in department_sizes.items() if size >= 4
    ]
    assert len(cluster_by_id) == sum(
        department_sizes[name] for name in eligible_departments
    )
    total_inertia = best_inertia = 0
    for name in eligible_departments:
        department_rows = [row for row in rows if row["department"] == name]
        points = brute_force.record_vectors(department_rows)
        labels = np.array(
            [cluster_by_id[row["health_data_id"]] for row in department_rows]
        )
        brute_force.assert_converged(points, labels)
        total_inertia += brute_force.inertia(points, labels)
        best_inertia += brute_force.best_inertia(points, 4)
    assert total_inertia <= 1.15 * best_inertia


@pytest.mark.parametrize(
    "trial, job",
    [
        (clustering.kmeans_segments, clustering.risk_segmentation),
        (clustering.department_segments, clustering.department_analysis),
    ],
)
def test_dry_run_labels_match_job_labels(spark, awkward_dir, trial, job):
    columns = ("health_data_id", "cluster")
    with settings(spark, LARGE_DATA_SETTINGS):
        dry_run_labels = tuples(trial(spark, awkward_dir), *columns)
    assert tuples(job(spark, awkward_dir), *columns) == dry_run_labels


@pytest.mark.parametrize(
    "trial", [clustering.kmeans_segments, clustering.department_segments]
)
def test_dry_run_returns_distance_to_assigned_centroid(spark, awkward_dir, trial):
    cases_by_id = {row["health_data_id"]: row for row in query_cases(awkward_dir)}
    fitted_rows = [row.asDict() for row in trial(spark, awkward_dir).collect()]
    for department in {row.get("department") for row in fitted_rows}:
        department_rows = [
            row for row in fitted_rows if row.get("department") == department
        ]
        points = brute_force.record_vectors(
            [cases_by_id[row["health_data_id"]] for row in department_rows]
        )
        labels = np.array([row["cluster"] for row in department_rows])
        centroids = np.array([points[labels == label].mean(axis=0) for label in labels])
        assert [row["distance"] for row in department_rows] == pytest.approx(
            np.linalg.norm(points - centroids, axis=1), abs=1e-6
        )


def test_extreme_outlier_does_not_drop_clusters_or_k_values(warehouse):
    populate_warehouse(
        warehouse, [(str(age), "0.5", "A") for age in (*range(20, 90, 10), 19850412000)]
    )
    cases_df = segments.get_clustering_cases(
        warehouse.read(RECORDS.name), warehouse.read(FEATURES.name)
    )
    ages, labels = np.array(
        tuples(segments.segment_records(cases_df).labels, "age", "cluster")
    ).T
    brute_force.assert_converged(ages[:, None], labels.astype(int))
    fits_df = segments.compare_cluster_counts(
        build_record_vectors(cases_df), range(2, 10)
    )
    assert [
        (k, min_size >= 1) for k, min_size in tuples(fits_df, "k", "smallest_cluster")
    ] == [(k, True) for k in range(2, 9)]


def test_patient_segments_converge_near_best_inertia(spark, folder):
    labelled_df = clustering.patient_segments(spark, folder)
    assert_matches_sql(
        labelled_df.drop("cluster"), folder, clustering_sql.PATIENT_PROFILES
    )
    rows = np.array([row[1:] for row in labelled_df.collect()])
    points = brute_force.z_scores(rows[:, :3])
    labels = rows[:, 3].astype(int)
    brute_force.assert_converged(points, labels)
    assert brute_force.inertia(points, labels) <= 1.15 * brute_force.best_inertia(
        points, 4
    )


def test_refresh_matches_lloyd_iteration_from_stored_centroids(spark, folder):
    rows = query_cases(folder)
    points = brute_force.record_vectors(rows)
    stored_labels = np.array(
        [-1 if row["cluster"] is None else row["cluster"] for row in rows]
    )
    cluster_ids = np.array(sorted(set(stored_labels) - {-1}))
    initial_centroids = np.array(
        [points[stored_labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    transitions = Counter(
        zip(
            stored_labels,
            cluster_ids[
                brute_force.run_lloyd(points, initial_centroids, tolerance=1e-4)
            ],
        )
    )
    expected = sorted((*transition, count) for transition, count in transitions.items())
    assert tuples(clustering.refresh_clusters(spark, folder)) == expected


def test_every_cluster_count_is_near_best_inertia(spark, folder):
    points = brute_force.record_vectors(query_cases(folder))
    fits = sorted(clustering.choose_cluster_count(spark, folder).collect())
    assert [fit.k for fit in fits] == list(range(2, 9))
    for fit in fits:
        assert fit.records == len(points)
        assert 1 <= fit.smallest_cluster <= fit.records / fit.k <= fit.largest_cluster
        assert fit.explained == pytest.approx(1 - fit.inertia / (points**2).sum())
        assert fit.inertia == pytest.approx(
            brute_force.best_inertia(points, fit.k), rel=0.15
        )


def test_job_writes_labels_back_and_publishes_reports(spark, awkward_dir, tmp_path):
    warehouse = Warehouse.working_copy(spark, awkward_dir, RECORDS, FEATURES)
    result = segment.segment(warehouse, str(tmp_path), run_time=AS_OF)

    labels = dict(tuples(result.labels, "health_data_id", "cluster"))
    expected = [
        row.asDict() for row in read_table(spark, awkward_dir, RECORDS).collect()
    ]
    for row in expected:
        if row["health_data_id"] in labels:
            row["annotation_status"] = "CLUSTERED"
            row["data_quality_score"] = float(labels[row["health_data_id"]])
    assert_same_rows(
        tuples(warehouse.read(RECORDS.name)), [tuple(r.values()) for r in expected]
    )

    assert Counter(publication.status for publication in result.publications) == {
        "published": 13
    }
    snapshot_dir = tmp_path / "after"
    for table in (RECORDS, FEATURES):
        warehouse.read(table.name).write.parquet(f"{snapshot_dir}/{table.name}.parquet")
    report_warehouse = publish.get_report_warehouse(spark, str(tmp_path), AS_OF)
    for name in publish.build_overall_reports(result.labels):
        report_df = report_warehouse.read(name).drop("run_date", "run_time")
        assert_matches_sql(report_df, snapshot_dir, getattr(reports_sql, name.upper()))


def test_too_few_records_produce_no_labels_or_reports(warehouse, tmp_path):
    populate_warehouse(
        warehouse,
        [("30", "0.1", "A"), ("40", "0.2", "A"), ("50", "0.3", "A"), ("?", "1", "A")],
    )
    original_rows = tuples(warehouse.read(RECORDS.name))
    result = segment.segment(warehouse, str(tmp_path / "reports"))
    assert result.labels.isEmpty() and not result.publications
    assert not (tmp_path / "reports").exists()
    assert tuples(warehouse.read(segment.SKIPPED_DEPARTMENTS)) == [("A", 3)]
    assert tuples(warehouse.read(RECORDS.name)) == original_rows


def test_overflowing_age_does_not_fail_job(warehouse, tmp_path):
    populate_warehouse(
        warehouse,
        [("9" * 400, "0.5", "A"), *((f"{n}", f"0.{n}", "A") for n in range(9))],
    )
    result = segment.segment(warehouse, str(tmp_path))
    assert {row.cluster for row in result.labels.collect()} == {0, 1, 2, 3}
    assert {publication.status for publication in result.publications} == {"published"}


def test_custom_k_propagates_to_reports(spark, warehouse, tmp_path):
    populate_warehouse(
        warehouse, [(f"{n}", f"0.{n}", "A") for n in range(9)] + [("1", "1", "B")] * 5
    )
    result = segment.analyse_departments(warehouse, str(tmp_path), k=6, run_time=AS_OF)
    assert {row.cluster for row in result.labels.collect()} == set(range(6))
    counts_df = publish.get_report_warehouse(spark, str(tmp_path), AS_OF).read(
        "department_cluster_counts"
    )
    assert (
        tuples(counts_df, "department", "clusters") == [("A", 6)]
        and "cluster_5" in counts_df.columns
    )
    assert tuples(warehouse.read(segment.SKIPPED_DEPARTMENTS)) == [("B", 5)]


def test_failed_report_does_not_block_others_and_runs_are_isolated(spark, tmp_path):
    root = str(tmp_path)
    earlier_run_time = datetime(2024, 5, 31, 23, 0)
    publish.publish(spark, {"good": lambda: spark.range(5)}, root, earlier_run_time)
    reports = {
        "bad": lambda: spark.range(1).selectExpr("string(raise_error('broken')) AS id"),
        "good": lambda: spark.range(2),
        "empty": lambda: spark.range(0),
    }
    for _ in range(2):
        results = publish.publish(spark, reports, root, AS_OF)
        assert [r[3:] for r in results] == [
            ("failed", None),
            ("published", 2),
            ("published", 0),
        ]
    report_df = publish.get_report_warehouse(spark, root, AS_OF).read("good")
    assert tuples(report_df) == [
        (0, "2024-06-01", "090500"),
        (1, "2024-06-01", "090500"),
    ]
    assert (
        publish.get_report_warehouse(spark, root, earlier_run_time).read("good").count()
        == 5
    )


def test_histograms_match_numpy(spark):
    values_by_cluster = {0: [n / 100 for n in range(101)], 1: [3.0, 3.0]}
    rows = [
        (cluster, value)
        for cluster, values in values_by_cluster.items()
        for value in values
    ]
    bins = tuples(
        segment_reports.compute_histogram(
            create_local_df(spark, rows, "cluster INT, x DOUBLE"), "x"
        )
    )
    for cluster, values in values_by_cluster.items():
        counts, edges = np.histogram(values, 20)
        expected = [(cluster, i, edges[i], edges[i + 1], counts[i]) for i in range(20)]
        assert bins[20 * cluster : 20 * cluster + 20] == expected
