"""Similarity search for 64-bit fingerprints within a Hamming radius, using sharded BK-trees.

A node's children are keyed by their distance to it. By the triangle inequality, a query at
distance ``d`` from a node only needs to follow the edges ``d - radius`` to ``d + radius``.

A query still visits a few percent of a large tree, so searching every tree for every fingerprint
would be nearly quadratic. Instead, a subset of the bits is divided into blocks. Two matching
fingerprints differ in at most ``radius`` blocks, so each combination of the remaining number of
blocks is used as a shard key. Keys use only enough bits to keep each shard close to an efficient
tree size. Each fingerprint is queried only against the trees of its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, explode, expr, lit

from softbins.llm.components import spanning_stars
from softbins.llm.tasks import list_array, map_partitions, ranges
from softbins.operators.pinned import MaterializedTable, materialize
from softbins.session import max_tasks

BITS = 64

# A node's edge is encoded as one integer: parent index * _FAN_OUT + distance to the parent.
_FAN_OUT = BITS + 1
_LINK_SCHEMA = "a bigint, b bigint"
_SHARD_SIZE = 1024
_MAX_FRONTIER_PAIRS = 2**21


def hamming_links(
    fingerprints: MaterializedTable,
    radius: int,
    tree_size: int = 8192,
    shard_size: int = _SHARD_SIZE,
    visited: Accumulator | None = None,
) -> DataFrame:
    """Return links ``a, b`` with the same connected components as all distinct ``fingerprint`` pairs within the radius.

    Shards average at most ``shard_size`` members, and any shard larger than ``tree_size`` is split
    into several trees. Each tree is queried locally with its own members. The trees of oversized
    shards are also broadcast to the shard's other members, or shuffle-joined to them if they exceed
    the broadcast limit. The number of nodes visited is added to the ``visited`` accumulator.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in shard_masks(fingerprints.n_rows, radius, shard_size)
        )
    )
    members_df = fingerprints.df.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS shard", "fingerprint")
    tree_counts_df = members_df.groupBy("shard").agg(
        F.ceil(count("*") / tree_size).alias("n_trees")
    )
    oversized_shards = materialize(tree_counts_df.filter("n_trees > 1"))
    # The search is CPU-heavy relative to its input size, so repartition the trees across all tasks.
    n_tasks = max_tasks(members_df.sparkSession)
    tree_nodes_df = (
        oversized_shards.attach(members_df, ["shard"], "left")
        .withColumn("tree", expr("pmod(xxhash64(fingerprint), coalesce(n_trees, 1))"))
        .repartition(n_tasks, "shard", "tree")
        .groupBy("shard", "n_trees", "tree")
        .agg(collect_set("fingerprint").alias("nodes"))
    )
    multi_node_df = tree_nodes_df.filter("size(nodes) > 1").select("nodes")
    local_links_df = map_partitions(
        multi_node_df, partial(_build_and_search_trees, radius, visited), _LINK_SCHEMA
    )
    if not oversized_shards.n_rows:
        return local_links_df

    oversized_df = tree_nodes_df.filter("n_trees > 1").drop("n_trees")
    trees = materialize(
        map_partitions(
            oversized_df,
            _build_trees,
            f"{oversized_df.schema.toDDL()}, edges array<bigint>",
        )
    )
    probes_df = (
        trees.df.filter("tree > 0")
        .selectExpr(
            "shard",
            "tree AS home",
            "nodes AS probes",
            "explode(sequence(0, tree - 1)) AS tree",
        )
        .repartition(n_tasks, "shard", "home", "tree")
    )
    cross_tree_df = trees.attach(probes_df, ["shard", "tree"], skewed=False).select(
        "probes", "nodes", "edges"
    )
    return local_links_df.unionByName(
        map_partitions(cross_tree_df, partial(_search, radius, visited), _LINK_SCHEMA)
    )


def shard_masks(
    n_fingerprints: int, radius: int, shard_size: int = _SHARD_SIZE
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius are equal under at least one.

    As the corpus grows, masks get wider and then more numerous, which maintains shard size without missing links.
    """
    if not 0 <= radius <= BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4}, not {radius}")
    if n_fingerprints <= (radius + 1) * shard_size:
        return [0]
    n_bits = ceil(log2(n_fingerprints / shard_size))
    n_key_blocks = next((n for n in (1, 2) if n * (BITS // (radius + n)) >= n_bits), 3)
    block_width = min(ceil(n_bits / n_key_blocks), BITS // (radius + n_key_blocks))
    blocks = [
        (2**block_width - 1) << (block_width * block)
        for block in range(radius + n_key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def build_forest(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per run of ``sizes`` values, level by level, and return the encoded edges (-1 for roots)."""
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    edges = np.full(len(values), -1)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _FAN_OUT + _hamming_distance(
            values[pending], values[parents]
        )
        unique_keys, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = unique_keys - roots[children] * _FAN_OUT
        is_pending = children[inverse_idx] != pending
        pending = pending[is_pending]
        parents = children[inverse_idx][is_pending]
    return edges


def search_forest(
    values: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    tree_idx: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Search each probe's tree within the radius, yielding batches of (probes, matched values, visited node count)."""
    roots = np.cumsum(sizes) - sizes
    edge_keys = np.where(edges < 0, -1, edges + np.repeat(roots, sizes) * _FAN_OUT)
    children = np.argsort(edge_keys)
    sorted_keys = edge_keys[children]
    batch_ids = np.cumsum(sizes[tree_idx]) // _MAX_FRONTIER_PAIRS
    for probe_idx in np.split(
        np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        probe = probes[probe_idx]
        node = roots[tree_idx[probe_idx]]
        while len(probe):
            distance = _hamming_distance(probe, values[node])
            yield probe[distance <= radius], values[node[distance <= radius]], len(node)
            start = np.searchsorted(
                sorted_keys, node * _FAN_OUT + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                sorted_keys,
                node * _FAN_OUT + np.minimum(distance + radius, BITS),
                "right",
            )
            probe = np.repeat(probe, stop - start)
            node = children[ranges(start, stop - start)]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes = _unnest(batch["nodes"])
        yield batch.append_column(
            "edges", list_array(build_forest(values, sizes), sizes)
        )


def _build_and_search_trees(
    radius: int, visited: Accumulator | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _search(
        radius,
        visited,
        (
            batch.append_column("probes", batch["nodes"])
            for batch in _build_trees(batches)
        ),
    )


def _search(
    radius: int, visited: Accumulator | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the trees, reducing matched pairs within the task to star graphs with the same connected components."""
    for batch in batches:
        (values, sizes), (edges, _), (probes, n_probes) = (
            _unnest(batch[c]) for c in ("nodes", "edges", "probes")
        )
        tree_idx = np.repeat(np.arange(len(batch)), n_probes)
        a = b = np.empty(0, np.int64)
        for matched_probes, matched_values, n_visited in search_forest(
            values, edges, sizes, probes, tree_idx, radius
        ):
            a, b = spanning_stars(
                np.concatenate([a, matched_probes]), np.concatenate([b, matched_values])
            )
            if visited is not None:
                visited.add(n_visited)
        yield pa.record_batch({"a": a, "b": b})
