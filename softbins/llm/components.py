"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from softbins.operators.pinned import MaterializedTable, materialize_as_table


def connected_components(input_edges: DataFrame) -> MaterializedTable:
    """Return ``node, root`` for the endpoints of edges ``a, b``, where root is the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star.
    This converges in a logarithmic number of steps, even for a path graph, and never adds edges.
    Neighbours are only processed by aggregations or salted joins, so high-degree nodes cause no task skew.
    """
    edges = materialize_as_table(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while edges.n_rows:
        grandparents = edges.reduced_to(
            _parents(edges.df).withColumnRenamed("node", "root")
        )
        large_star = materialize_as_table(
            grandparents.attach(edges.df, ["root"], "left").withColumn(
                "root", coalesce("parent", "root")
            ),
            n_lifted=count("parent"),
        )
        small_star = (
            large_star.reduced_to(_parents(large_star.df))
            .attach(large_star.df.drop("parent"), ["node"])
            .selectExpr(
                "if(root = parent, node, root) AS node",
                "parent AS root",
                "root != parent AS is_moved",
            )
        )
        edges = materialize_as_table(
            small_star.groupBy("node", "root").agg(F.max("is_moved").alias("is_moved")),
            n_moved=count_if("is_moved"),
        )
        if not large_star.stats["n_lifted"] and not edges.stats["n_moved"]:
            break
    roots = edges.df.selectExpr("root AS node", "root").distinct()
    return materialize_as_table(edges.df.select("node", "root").unionByName(roots))


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges ``src[i], dst[i]`` to one edge from each non-root node to its root, preserving components."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))
