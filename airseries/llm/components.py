"""Connected components, by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from airseries.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edges `(a, b)` a `label` that identifies its component.

    Each iteration reorders the nodes and merges each into its minimum neighbour, itself included.
    The graph shrinks by a constant factor, so even a chain needs only O(log n) iterations.
    Adjacency lists are never collected: high-degree nodes go through partial aggregation and skewed
    joins that adaptive execution can split. Every iteration is checkpointed to shared storage.
    """
    label_maps = []
    edges = materialize(edges)
    for iteration in count():
        # Use natural order first, so the stars from `to_star_edges` contract in one iteration.
        sort_key = xxhash64("label", lit(iteration)) if iteration else col("label")
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select("node", explode(array("a", "b")).alias("label"))
        min_labels = neighbours.groupBy("node").agg(
            min_by("label", sort_key).alias("label")
        )
        label_maps.append(materialize(min_labels))
        contracted = _relabel(
            _relabel(edges, "a", label_maps[-1]), "b", label_maps[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel(label_maps.pop(), "label", labels)
    return labels


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges linking each component's minimum node to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.column_stack([nodes[roots], nodes])[nodes[roots] != nodes]


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_map = labels.select(col("node").alias(column), col("label").alias("merged"))
    joined = df.join(label_map, column, "left")
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)
