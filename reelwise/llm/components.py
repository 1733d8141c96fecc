"""Distributed connected components for graphs whose edges do not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reelwise.llm.rows import store
from reelwise.operators.groups import prepare_for_skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node IDs. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes a logarithmic number of steps even for
    a long chain. Each step is an aggregation and a join, so the neighbours of a high-degree node
    are never collected in a single task.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a task's ``(2, n)`` edge array to a star forest with fewer edges than nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(prepare_for_skew_join(min_neighbours), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(prepare_for_skew_join(min_neighbours), "node")
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    violates_star = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("crowded"))
        .filter("crowded")
        .count()
        == 0
    )
