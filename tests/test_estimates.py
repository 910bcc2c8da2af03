"""Tests for sketch and sample error bounds, and for the premium model's fit on known linear data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carestrata.operators import cohorts, insurance, segment_reports, sketches
from carestrata.queries import patients, patients_sql, reports, reports_sql
from carestrata.schema import CONTRACTS, RECORDS
from carestrata.sources.tables import create_local_df
from tests.helpers import assert_same_rows, frame, run_sql, tuples


@pytest.fixture(params=["given", "awkward"])
def folder(request, data_dir, awkward_dir):
    return f"{data_dir}/sf0.1" if request.param == "given" else awkward_dir


def compute_exact_results(folder, query):
    rows = (list(row.values()) for row in run_sql(folder, query).to_pylist())
    return {row[0]: row[1:] for row in rows}


def test_risk_percentiles_are_within_rank_error(spark, folder):
    exact_results = compute_exact_results(folder, patients_sql.DEPARTMENT_RISKS)
    rows = patients.approx_risk_quartiles(spark, folder).collect()
    assert {row.department for row in rows} == set(exact_results)
    for department, size, *estimates in rows:
        (risks,) = exact_results[department]
        assert size == len(risks)
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            assert estimate in risks
            assert bisect_left(risks, estimate) <= (percentile / 100 + 0.002) * size + 1
            assert (
                bisect_right(risks, estimate) >= (percentile / 100 - 0.002) * size - 1
            )


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    exact_results = compute_exact_results(
        folder, patients_sql.EXACT_PATIENTS_PER_SYMPTOM
    )
    rows = patients.approx_patients_per_symptom(spark, folder).collect()
    assert {row.symptom for row in rows} == set(exact_results)
    for symptom, mentions, estimate in rows:
        assert mentions == exact_results[symptom][0]
        assert estimate >= 1 and estimate == pytest.approx(
            exact_results[symptom][1], rel=0.04, abs=1
        )


def assert_frequent_item_estimates(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = dict(estimates_df.collect())
    assert {
        name for name, count in exact_counts.items() if count > 0.01 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.005 * total
        assert abs(estimate - exact_counts[name]) <= 0.0025 * total


def test_finds_all_frequent_diagnoses(spark, folder):
    exact_results = compute_exact_results(folder, patients_sql.EXACT_DIAGNOSIS_MENTIONS)
    exact_counts = {name: count for name, (count,) in exact_results.items()}
    assert_frequent_item_estimates(
        patients.approx_frequent_diagnoses(spark, folder), exact_counts
    )


def test_finds_frequent_diagnoses_when_cardinality_exceeds_sketch_capacity(spark):
    features_df = spark.range(0, 200_000, 1, 5).selectExpr(
        "'primary_diagnosis' AS feature_name",
        """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 65 = 1 THEN 'just above'
            WHEN id % 140 = 2 THEN 'too rare' ELSE string(id) END AS feature_value""",
    )
    exact_counts = Counter(row.feature_value.lower() for row in features_df.collect())
    assert_frequent_item_estimates(
        sketches.find_frequent_diagnoses(features_df), exact_counts
    )


def test_stratified_sample_is_balanced_and_representative(spark, folder):
    points_by_id = compute_exact_results(folder, reports_sql.AGE_RISK_POINTS)
    sampled_rows = reports.age_risk_sample(spark, folder).collect()
    assert len({row.health_data_id for row in sampled_rows}) == len(sampled_rows)
    assert all(
        points_by_id[row.health_data_id] == [row.age, row.risk_score, row.cluster]
        for row in sampled_rows
    )
    for cluster in {point[2] for point in points_by_id.values()}:
        population = np.array(
            [point[:2] for point in points_by_id.values() if point[2] == cluster]
        )
        sample = np.array([row[2:] for row in sampled_rows if row.cluster == cluster])
        assert len(sample) == min(len(population), 500)
        assert sample[:, 2].sum() == pytest.approx(len(population))
        error = abs(sample[:, :2].mean(axis=0) - population.mean(axis=0))
        assert (error <= 4 * population.std(axis=0) / np.sqrt(len(sample))).all()


def test_sample_depends_on_seed_not_partitioning(spark, large_data):
    points_df = spark.range(900).selectExpr(
        "string(id) AS health_data_id",
        "id AS age",
        "id AS risk_score",
        "id % 2 AS cluster",
    )
    sampled_rows = tuples(segment_reports.sample(points_df, 20, seed=1))
    assert (
        tuples(segment_reports.sample(points_df.repartition(7, "age"), 20, seed=1))
        == sampled_rows
    )
    assert tuples(segment_reports.sample(points_df, 20, seed=2)) != sampled_rows


def test_premium_fit_is_exact_or_null(spark):
    points_by_type = {
        "plane": [(20.0 + n, n * n % 7 / 10) for n in range(12)],
        "collinear": [(20.0 + n, 0.1 + n / 30) for n in range(12)],
        "constant": [(20.0 + n, 0.1) for n in range(12)],
        "too few": [(20.0 + n, n * n % 7 / 10) for n in range(9)],
    }
    rows = [
        (kind, f"{kind}{n}", *point)
        for kind in points_by_type
        for n, point in enumerate(points_by_type[kind])
    ]
    cases_df = create_local_df(
        spark, rows, "kind STRING, customer_id STRING, age DOUBLE, risk_score DOUBLE"
    )
    contracts = [
        {
            "customer_id": customer_id,
            "contract_type": kind,
            "premium_amount": 50 + 2 * age + 300 * risk,
        }
        for kind, customer_id, age, risk in rows
    ]
    fits_df = insurance.fit_premium_model(
        cases_df, frame(spark, CONTRACTS, contracts * 2), 10
    )
    null_fit = (12, None, None, None, None)
    expected = [
        ("plane", 12, 50.0, 2.0, 300.0, 0.0),
        ("collinear", *null_fit),
        ("constant", *null_fit),
    ]
    assert_same_rows(tuples(fits_df), expected)


def test_cooccurrence_includes_all_pairs_for_customer_with_many_categories(spark):
    categories = [f"c{n:03d}" for n in range(150)]
    rows = [{"customer_id": "many", "disease_category": name} for name in categories]
    cooccurrence_df = cohorts.compute_disease_cooccurrence(frame(spark, RECORDS, rows))
    assert tuples(cooccurrence_df) == [
        (*pair, 1, 1.0) for pair in combinations(categories, 2)
    ]
