"""Assign records added since the last fit to existing segments, and measure drift to decide when to refit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carestrata.operators import matrix
from carestrata.operators.joins import prefilter_by_keys
from carestrata.operators.segment_model import (
    MODEL_COMPONENTS,
    DriftThresholds,
    SegmentModel,
)
from carestrata.schema import FEATURES, RECORDS
from carestrata.sources.scratch import materialize
from carestrata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SegmentationSpec:
    """A segmentation's table name `prefix` and its grouping columns. Each group is fitted separately."""

    prefix: str
    groups: tuple[str, ...] = ()

    def table(self, suffix: str) -> str:
        return f"{self.prefix}_{suffix}"


OVERALL = SegmentationSpec("segment")
BY_DEPARTMENT = SegmentationSpec("department", ("department",))


@dataclass(frozen=True)
class PlacementResult:
    """The stored results of `SegmentModel.place` and `SegmentModel.drift`."""

    placements: DataFrame
    drift: DataFrame


def load_latest_model(
    warehouse: Warehouse, spec: SegmentationSpec = OVERALL
) -> SegmentModel:
    """Load the model for the latest fit, deriving it from the fit's labels and storing it on first use.

    Each component is tagged with the labels' write number, so an interruption cannot mix components of two fits.
    """
    tag = f"fit.{warehouse.current(spec.table('labels'))[-1].number}"
    if warehouse.has(spec.table(MODEL_COMPONENTS[-1]), tag):
        return SegmentModel(
            *(warehouse.read(spec.table(component)) for component in MODEL_COMPONENTS),
            spec.groups,
        )
    labels = warehouse.read(spec.table("labels"))
    return SegmentModel.of(
        labels,
        spec.groups,
        lambda component, df: warehouse.replace(spec.table(component), df, tag),
    )


def assign_new_records(
    warehouse: Warehouse,
    spec: SegmentationSpec = OVERALL,
    thresholds: DriftThresholds = DriftThresholds(),
) -> PlacementResult:
    """Assign a segment to each complete record not in the latest fit, and write the `placements` and `drift` tables.

    Both tables are overwritten, so they reflect deletions and late-arriving features, and an interrupted run
    is safe to retry. Features of already fitted records are filtered out during the scan. The catalog is not modified.
    """
    model = load_latest_model(warehouse, spec)
    key = "health_data_id"
    records = warehouse.read(RECORDS.name).select(key, "disease_category")
    new_records = materialize(
        records.join(warehouse.read(spec.table("labels")).select(key), key, "left_anti")
    )
    features = prefilter_by_keys(warehouse.read(FEATURES.name), new_records, [key])
    cases = matrix.get_complete_cases(
        new_records,
        features,
        "gender_encoded",
        *spec.groups,
        keep=("disease_category",),
    )
    assignable_cases = materialize(cases.dropna(subset=[key, *spec.groups]))
    placements = warehouse.replace(
        spec.table("placements"), model.place(assignable_cases)
    )
    return PlacementResult(
        placements,
        warehouse.replace(spec.table("drift"), model.drift(placements, thresholds)),
    )
