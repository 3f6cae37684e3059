"""Connected components of a graph with 64-bit node ids, using iterative contraction.

In each iteration, every task reduces its edges to star graphs. Each node is then merged into its
lowest-ordered star centre, and the edges between merged nodes form a smaller graph. Nodes are
ordered by a hash of their id, so even a long path shrinks by a constant factor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tillwise.llm.texts import batch_by_size
from tillwise.operators.joins import join_to_one
from tillwise.runtime.scratch import materialize
from tillwise.runtime.workers import ship_package

STAR_SCHEMA = "node bigint, centre bigint, priority bigint"

_EDGE_BATCH_SIZE = 2**20
# An odd multiplier permutes the 64-bit integers, so hashes never collide.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``'s representative."""
    ship_package(edges.sparkSession)
    return connected_components_from_stars(
        edges.mapInArrow(_partition_to_star_edges, STAR_SCHEMA)
    )


def connected_components_from_stars(stars: DataFrame) -> DataFrame:
    """Compute ``connected_components`` from the output of ``to_star_edges``."""
    mappings = []
    stars = materialize(stars)
    while not mappings or not stars.isEmpty():
        mapping = stars.groupBy("node").agg(
            min_by("centre", "priority").alias("component")
        )
        mappings.append(materialize(mapping))
        stars = materialize(
            _contract_edges(stars, mappings[-1]).mapInArrow(
                _partition_to_star_edges, STAR_SCHEMA
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        joined = join_to_one(mapping, final_labels, "component", ["node"], "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def to_star_edges(edges: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Convert 2-by-n edge arrays to ``STAR_SCHEMA`` rows with the same connectivity.

    Each batch of about a million edges yields one row per node, regardless of graph density.
    """
    for arrays in batch_by_size(
        edges, lambda array: array.shape[1] + 64, _EDGE_BATCH_SIZE
    ):
        endpoints = np.concatenate(arrays, axis=1).ravel()
        priorities, first_idx, inverse = np.unique(
            endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = _find_component_roots(len(first_idx), *inverse.reshape(2, -1))
        columns = {"node": nodes, "centre": nodes[roots], "priority": priorities[roots]}
        yield pa.record_batch(columns)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each 0-based node to its component's lowest node, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _partition_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return to_star_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes. The joins salt high-degree nodes."""
    edges = stars.select("node", "centre")
    for key_col, other_col in (("node", "centre"), ("centre", "node")):
        edges = join_to_one(
            edges, mapping.toDF(key_col, f"merged_{key_col}"), key_col, [other_col]
        )
    cross_edges = edges.filter("merged_node != merged_centre")
    return cross_edges.select("merged_node", "merged_centre").distinct()
