"""Tests for segment stability under resampling."""

import math
from dataclasses import replace

import numpy as np
import pytest
from carestrata.queries import clustering
from tests.helpers import tuples


@pytest.mark.parametrize(
    ("judge", "fit", "segment"),
    [
        (clustering.segment_stability, clustering.kmeans_segments, ["cluster"]),
        (
            clustering.department_stability,
            clustering.department_segments,
            ["department", "cluster"],
        ),
    ],
)
def test_stability_report_matches_fitted_segments(
    spark, awkward_dir, judge, fit, segment
):
    stability_df = judge(spark, awkward_dir).filter(
        "0 < min_jaccard AND mean_jaccard <= 1"
    )
    assert tuples(stability_df, *segment, "records") == tuples(
        fit(spark, awkward_dir).groupBy(segment).count()
    )
