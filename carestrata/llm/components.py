"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import IterationState

EDGE_SCHEMA = "node BIGINT, root BIGINT"

_MAX_EDGES_IN_MEMORY = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node in `edges`. A component's root is its smallest node.

    Each iteration runs two steps that preserve connectivity and never increase the edge count. Each task
    contracts its local edges into stars, then each star's centre is replaced by its smallest neighbour.
    Edges are partitioned by leaf node to avoid skew: a huge star is not shuffled to a single task.
    """
    stars_state = IterationState()
    updates_state = IterationState()
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = stars_state.store(
            partitioned_edges.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        endpoints = stars.select(explode(array("node", "root")).alias("end"), "root")
        root_updates = updates_state.store(
            endpoints.groupBy("end")
            .agg(F.min("root").alias("smallest"), F.max("root").alias("largest"))
            .filter("smallest < largest")
            .select(col("end").alias("root"), "smallest")
        )
        if root_updates.isEmpty():
            return stars.distinct()
        joined = lookup_join(stars, root_updates, ["root"], "left")
        edges = joined.select("node", coalesce("smallest", "root").alias("root"))


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union `left` with `right` (vectorized union-find) and return the smallest index in each index's set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    leaves = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, merge(np.arange(len(nodes)), *indices.reshape(2, -1))
    )
