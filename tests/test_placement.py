"""Test assigning records to fitted segments against a NumPy reference. All patient data is synthetic."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from carestrata import cli
from carestrata.operators.segment_model import DriftThresholds, SegmentModel
from carestrata.plans import placement, segment
from carestrata.queries import clustering
from carestrata.queries.shared_sql import MATRIX_CTES
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.tables import create_local_df
from carestrata.sources.warehouse import MissingTable
from tests.helpers import assert_matches_sql, assert_same_rows, frame, tuples
from tests.stops import stopped_at

CASES_SCHEMA = """health_data_id STRING, department STRING, risk_score DOUBLE, age DOUBLE, gender_encoded INT,
    disease_category STRING"""
LABELLED_SCHEMA = f"{CASES_SCHEMA}, cluster INT"
PLACEMENT_COLUMNS = ("health_data_id", "cluster", "distance", "new_category")


def patients(id_prefix, department, cluster_sizes, older_by=0):
    """Generate `LABELLED_SCHEMA` rows, with `cluster_sizes[i]` rows around the centroid of cluster `i`."""
    rng = random.Random(id_prefix)
    return [
        (
            f"{id_prefix}{cluster}.{n}",
            department,
            round(0.1 + 0.25 * cluster + rng.uniform(-0.05, 0.05), 3),
            float(20 + 15 * cluster + rng.randint(-4, 4) + older_by * (-1) ** n),
            cluster % 2,
            "bdfh"[cluster],
            cluster,
        )
        for cluster, size in enumerate(cluster_sizes)
        for n in range(size)
    ]


def compute_reference_placements(labelled_rows, cases):
    """Return each case's expected `PLACEMENT_COLUMNS`, the population stability index and the distance ratio."""
    categories = sorted({row[5] for row in labelled_rows})

    def to_matrix(rows):
        return np.array(
            [
                [
                    *row[2:5],
                    categories.index(row[5]) if row[5] in categories else np.nan,
                ]
                for row in rows
            ]
        )

    mean = to_matrix(labelled_rows).mean(axis=0)
    stddev = to_matrix(labelled_rows).std(axis=0)
    fitted_points, new_points = (
        np.nan_to_num((to_matrix(rows) - mean) / stddev)
        for rows in (labelled_rows, cases)
    )
    clusters, fitted_indices = np.unique(
        [row[6] for row in labelled_rows], return_inverse=True
    )
    centroids = np.array(
        [fitted_points[fitted_indices == i].mean(axis=0) for i in range(len(clusters))]
    )
    sq_distances = ((new_points[:, None] - centroids) ** 2).sum(axis=2)
    counts = [
        np.bincount(indices, minlength=len(clusters)) + 0.5
        for indices in (fitted_indices, sq_distances.argmin(axis=1))
    ]
    fitted_shares, new_shares = (count / count.sum() for count in counts)
    placements = [
        (
            row[0],
            int(clusters[sq_dist.argmin()]),
            float(sq_dist.min() ** 0.5),
            row[5] not in categories,
        )
        for row, sq_dist in zip(cases, sq_distances)
    ]
    distance_ratio = (
        sq_distances.min(axis=1).mean()
        / ((fitted_points - centroids[fitted_indices]) ** 2).sum(axis=1).mean()
    )
    return (
        placements,
        float(
            ((new_shares - fitted_shares) * np.log(new_shares / fitted_shares)).sum()
        ),
        float(distance_ratio),
    )


def make_unlabelled_df(spark, rows):
    return create_local_df(spark, [row[:6] for row in rows], CASES_SCHEMA)


def append_cases(warehouse, rows):
    records = [{"health_data_id": row[0], "disease_category": row[5]} for row in rows]
    features = [
        {
            "feature_id": f"{record_id}{name}",
            "health_data_id": record_id,
            "feature_name": name,
            "feature_value": str(value),
        }
        for record_id, department, risk, age, gender, *_ in rows
        for name, value in zip(
            ("medical_department", "risk_score", "age", "gender"),
            (department, risk, age, ("female", "male")[gender]),
        )
    ]
    for table, new_rows in ((RECORDS, records), (FEATURES, features)):
        warehouse.append(
            table.name, frame(warehouse.spark, table, new_rows).coalesce(1)
        )


def test_placements_and_drift_match_reference(spark, either_route):
    scenarios = {
        "same": (patients("s", "same", [20] * 4), "stable"),
        "sicker": (patients("k", "sicker", [2, 8, 0, 70]), "refit"),
        "scattered": (patients("c", "scattered", [20] * 4, older_by=9), "refit"),
        "quiet": (
            [
                *patients("q", "quiet", [1, 1, 1]),
                ("unseen", "quiet", 0.6, 50.0, 0, "a"),
            ],
            "too_few",
        ),
    }
    fitted_rows = {
        name: patients(name, name, [9, 0, 5, 7] if name == "quiet" else [40] * 4)
        for name in scenarios
    }
    expected_placements = [("lone", None, None, None)]
    expected_drift = [("opened", 0, 1, 0, None, None, "unfitted")]
    for name, (rows, verdict) in scenarios.items():
        placements, psi, distance_ratio = compute_reference_placements(
            fitted_rows[name], rows
        )
        expected_placements += placements
        expected_drift.append(
            (
                name,
                len(fitted_rows[name]),
                len(rows),
                sum(row[3] for row in placements),
                psi,
                distance_ratio,
                verdict,
            )
        )
    expected_drift.append(("closed", 4, 0, 0, None, None, "too_few"))

    labelled_rows = sum(fitted_rows.values(), patients("x", "closed", [1] * 4))
    cases = sum(
        (rows for rows, _ in scenarios.values()),
        [("lone", "opened", 0.5, 40.0, 1, "b")],
    )
    model = SegmentModel.of(
        create_local_df(spark, labelled_rows, LABELLED_SCHEMA), ["department"]
    )
    placed_df = model.place(make_unlabelled_df(spark, cases))
    assert_same_rows(tuples(placed_df, *PLACEMENT_COLUMNS), expected_placements)
    assert_same_rows(tuples(model.drift(placed_df)), expected_drift)


def test_ties_use_lowest_segment_and_zero_inertia_fit_can_drift(spark):
    labelled_rows = [("a", "d", 0.5, 20.0, 0, "b", 1), ("b", "d", 0.5, 40.0, 0, "b", 5)]
    model = SegmentModel.of(create_local_df(spark, labelled_rows, LABELLED_SCHEMA))
    placed_df = model.place(
        make_unlabelled_df(
            spark, [("between", "d", 0.9, 30.0, 1, "b"), ("on", "d", 0.5, 40.0, 0, "b")]
        )
    )
    assert tuples(placed_df, *PLACEMENT_COLUMNS) == [
        ("between", 1, 1.0, False),
        ("on", 5, 0.0, False),
    ]
    assert tuples(model.drift(placed_df, DriftThresholds(min_records=2))) == [
        (2, 2, 0, 0.0, None, "refit")
    ]


def test_empty_model_preserves_all_records(spark, warehouse):
    model = SegmentModel.of(create_local_df(spark, [], LABELLED_SCHEMA))
    placed_df = model.place(make_unlabelled_df(spark, patients("n", "d", [1])))
    assert tuples(placed_df, *PLACEMENT_COLUMNS) == [("n0.0", None, None, None)]
    assert tuples(model.drift(placed_df)) == [(0, 1, 0, None, None, "unfitted")]
    with pytest.raises(MissingTable):
        placement.assign_new_records(warehouse)


def test_job_assigns_new_records_to_department_segments(warehouse, tmp_path):
    fitted_rows = patients("old", "heart", [6] * 4)
    new_rows = patients("new", "heart", [1, 2, 3, 4])
    append_cases(warehouse, fitted_rows)
    labels_df = segment.analyse_departments(warehouse, str(tmp_path / "reports")).labels
    assert labels_df.columns == [
        "health_data_id",
        "department",
        "age",
        "risk_score",
        "cluster",
    ]
    append_cases(warehouse, new_rows)
    result = placement.assign_new_records(warehouse, placement.BY_DEPARTMENT)
    assert_same_rows(
        tuples(result.placements, *PLACEMENT_COLUMNS),
        compute_reference_placements(fitted_rows, new_rows)[0],
    )
    assert tuples(result.drift, "department", "fitted", "placed", "verdict") == [
        ("heart", 24, 10, "too_few")
    ]


def test_interruption_does_not_mix_model_versions_and_cli_writes_labels_back(
    spark, warehouse
):
    first_fit_rows = patients("a", "d", [3, 3])
    second_fit_rows = patients("b", "d", [4] * 4)
    new_rows = patients("n", "d", [1, 0, 2, 5])
    append_cases(warehouse, second_fit_rows + new_rows)
    warehouse.replace(
        "segment_labels",
        create_local_df(spark, first_fit_rows, LABELLED_SCHEMA).coalesce(1),
    )
    placement.load_latest_model(warehouse)
    warehouse.replace(
        "segment_labels",
        create_local_df(spark, second_fit_rows, LABELLED_SCHEMA).coalesce(1),
    )
    with stopped_at("segment_scales"):
        placement.assign_new_records(warehouse)

    assert cli.main(["place", "--warehouse", warehouse.root, "--write-back"]) == 0
    assert_same_rows(
        tuples(warehouse.read("segment_placements"), *PLACEMENT_COLUMNS),
        compute_reference_placements(second_fit_rows, new_rows)[0],
    )
    score_counts = Counter(
        row.data_quality_score for row in warehouse.read(RECORDS.name).collect()
    )
    assert score_counts == {None: len(second_fit_rows), 0: 1, 2: 2, 3: 5}
    assert placement.load_latest_model(warehouse).shapes.count() == 4
    assert [write.tag for write in warehouse.history("segment_codes")] == [
        "fit.1",
        "fit.2",
    ]


def test_backtest_fits_or_places_every_complete_record(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    counts_sql = f"""WITH {MATRIX_CTES} SELECT count(*) FILTER (collection_date >= DATE '2022-07-01') AS placed,
        count(*) - placed AS fitted FROM cases"""
    drift_df = clustering.segment_drift(spark, input_dir, since=date(2022, 7, 1))
    assert_matches_sql(drift_df.select("placed", "fitted"), input_dir, counts_sql)
