"""Executor-side functions for the split search over histogram blocks.

Each function takes one Arrow struct that describes a node (``depth, lo, hi, min_rows, min_gain,
crisp``) and holds some of its ``blocks``. A block covers the bins from ``start`` to ``stop`` and
contains their ``edges`` and non-empty ``cells`` (``bin, class, n``).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from softbins.functions.kernels import (
    Split,
    find_split_candidates,
    endpoint_masses,
    split_tree,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_subtree_splits(node: pa.StructScalar) -> list[Split]:
    """Return all accepted splits of a node and its descendants. Requires all of the node's blocks."""
    depth, min_rows, min_gain, crisp = _fields(
        node, "depth", "min_rows", "min_gain", "crisp"
    )
    bins, edges, cells = _unpack_node(node, whole=True)
    _, counts = _dense_counts(bins, *cells)
    return list(
        split_tree(edges, counts, node["lo"].as_py(), depth, min_rows, min_gain, crisp)
    )


def summarize_block(node: pa.StructScalar) -> list[tuple]:
    """Distribute a block's counts between its first and last bin, returning ``bin, class, n, edge`` rows.

    Every membership function is linear across a block that doesn't contain the peak, so this summary
    is an exact substitute for the block when another block is scored.
    """
    return _endpoint_rows(*_unpack_node(node))


def find_block_candidates(node: pa.StructScalar) -> list[tuple]:
    """Return one block's candidates for its node's best split, using the block summaries in ``outline``.

    Rows are ``start, outline, k, entropy, gain, threshold``. Each candidate includes summaries of the
    block on both sides of the split, and one row without a split summarizes the whole block. This
    allows the child nodes' summaries to be built without another pass.
    """
    depth, min_rows, crisp = _fields(node, "depth", "min_rows", "crisp")
    block_bins, block_edges, block_cells = _unpack_node(node)
    node_summary = _struct_to_arrays(node["outline"])
    outside_block = (node_summary[0] < block_bins[0]) | (
        node_summary[0] > block_bins[-1]
    )
    *other_cells, other_edges = (column[outside_block] for column in node_summary)

    bins, first_idx = np.unique(
        np.concatenate([block_bins, other_cells[0]]), return_index=True
    )
    edges = np.concatenate([block_edges, other_edges])[first_idx]
    _, counts = _dense_counts(bins, *map(np.concatenate, zip(block_cells, other_cells)))
    in_block = (block_bins[0] <= bins) & (bins <= block_bins[-1])
    rows = [
        (
            block_bins[0],
            _endpoint_rows(block_bins, block_edges, block_cells),
            None,
            None,
            None,
            None,
        )
    ]
    for peak, *scores in find_split_candidates(
        edges, counts, depth == 0, min_rows, crisp, in_block
    ):
        masks = [
            mask
            for mask in (block_bins <= bins[peak], block_bins > bins[peak])
            if mask.any()
        ]
        summary = [
            row
            for mask in masks
            for row in _endpoint_rows(block_bins[mask], block_edges[mask], block_cells)
        ]
        rows.append((block_bins[0], summary, bins[peak] + 1, *scores))
    return rows


def _endpoint_rows(
    bins: np.ndarray, edges: np.ndarray, cells: list[np.ndarray]
) -> list[tuple]:
    in_range = (bins[0] <= cells[0]) & (cells[0] <= bins[-1])
    classes, counts = _dense_counts(bins, *(column[in_range] for column in cells))
    return [
        (bins[endpoint], label, mass, edges[endpoint])
        for endpoint, masses in zip((0, -1), endpoint_masses(edges, counts))
        for label, mass in zip(classes, masses)
    ] or [(bins[endpoint], 0, 0.0, edges[endpoint]) for endpoint in (0, -1)]


def _unpack_node(
    node: pa.StructScalar, whole: bool = False
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the node's bins that its blocks cover, along with their edges and cell columns.

    With ``whole``, use the node's full range. This may include the top bin, which has no edge and, if empty, no block.
    """
    blocks = sorted(node["blocks"], key=lambda block: block["start"].as_py())
    start = blocks[0]["start"].as_py()
    stop = blocks[-1]["stop"].as_py()
    lo, hi = _fields(node, "lo", "hi")
    if not whole:
        lo, hi = max(lo, start), min(hi, stop)
    edges = np.concatenate(
        [*(block["edges"].values.to_numpy() for block in blocks), [np.nan]]
    )
    cells = [
        np.concatenate(parts)
        for parts in zip(*(_struct_to_arrays(block["cells"]) for block in blocks))
    ]
    in_range = (lo <= cells[0]) & (cells[0] < hi)
    return (
        np.arange(lo, hi),
        edges[lo - start : hi - start],
        [column[in_range] for column in cells],
    )


def _dense_counts(
    bins: np.ndarray,
    cell_bins: np.ndarray,
    cell_classes: np.ndarray,
    cell_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct classes of sparse cells and a dense class-by-bin count matrix."""
    classes, class_idx = np.unique(cell_classes, return_inverse=True)
    counts = np.zeros((len(classes), len(bins)))
    np.add.at(
        counts.ravel(),
        class_idx * len(bins) + np.searchsorted(bins, cell_bins),
        cell_counts.astype(np.float64),
    )
    return classes, counts


def _struct_to_arrays(structs: pa.ListScalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in structs.values.flatten()]


def _fields(node: pa.StructScalar, *names: str) -> list:
    return [node[name].as_py() for name in names]
