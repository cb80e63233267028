"""NumPy kernels that run inside a task on inputs of bounded size.

``frequency_edges`` computes candidate edges for an input split without a shuffle. The remaining
functions score histogram splits: ``counts`` has one row per class and one column per bin, and bin
``b`` is located at ``edges[b]``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Entropies within this tolerance are treated as tied. Ties resolve to the leftmost candidate.
TIE = 1e-12

_GAPS_PER_STRETCH = 2**16

# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Split(NamedTuple):
    """An accepted split of the bins ``[lo, hi)`` into ``[lo, k)`` and ``[k, hi)`` at ``edge``."""

    k: int
    depth: int
    lo: int
    hi: int
    gain: float
    threshold: float
    edge: float


class SplitCandidate(NamedTuple):
    """A candidate split just above bin ``peak``, with its information gain and MDL threshold."""

    peak: int
    entropy: float
    gain: float
    threshold: float


def frequency_edges(
    distinct_values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the minimum, equal-frequency cut points and maximum, given ascending values and their counts.

    Gaps between consecutive values are evaluated in chunks to limit additional memory use.
    """
    total = int(counts.sum())
    count_offset = 0
    min_slack = 0
    cut_idx_chunks = [np.empty(0, np.int64)]
    for start in range(0, len(distinct_values) - 1, _GAPS_PER_STRETCH):
        cum_counts = count_offset + np.cumsum(
            counts[start : start + _GAPS_PER_STRETCH + 1], dtype=np.int64
        )
        n_target_cuts = (n_bins * (cum_counts[:-1] + cum_counts[1:]) - 1) // (2 * total)
        slack = n_target_cuts - np.arange(start + 1, start + len(cum_counts))
        running_min = np.minimum.accumulate(np.concatenate([[min_slack], slack]))
        cut_idx_chunks.append(start + np.flatnonzero(slack >= running_min[:-1]))
        count_offset = cum_counts[-2]
        min_slack = running_min[-1]
    cut_idx = np.concatenate(cut_idx_chunks)
    low = distinct_values[cut_idx].astype(np.float64)
    high = distinct_values[cut_idx + 1].astype(np.float64)
    with np.errstate(over="ignore"):
        cut_points = np.where(
            np.isfinite(low + high), (low + high) / 2, low / 2 + high / 2
        )
    return np.concatenate([distinct_values[:1], cut_points, distinct_values[-1:]])


def membership_matrix(values: np.ndarray, peaks: list[float]) -> np.ndarray:
    """Return each value's membership degree in each triangular fuzzy set defined by ``peaks``."""
    if len(peaks) == 1:
        return np.ones((len(values), 1))
    # Halve the inputs so that their differences can't overflow.
    scaled_peaks = np.asarray(peaks) / 2
    scaled_values = np.clip(values, peaks[0], peaks[-1]) / 2
    upper = np.maximum(np.searchsorted(scaled_peaks, scaled_values), 1)
    upper_degree = (scaled_values - scaled_peaks[upper - 1]) / (
        scaled_peaks[upper] - scaled_peaks[upper - 1]
    )
    degrees = np.zeros((len(values), len(peaks)))
    row_idx = np.arange(len(values))
    degrees[row_idx, upper - 1], degrees[row_idx, upper] = (
        1 - upper_degree,
        upper_degree,
    )
    return degrees


def split_tree(
    edges: np.ndarray,
    counts: np.ndarray,
    lo: int,
    depth: int,
    min_rows: int,
    min_gain: float,
    crisp: bool,
) -> Iterator[Split]:
    """Yield all accepted splits of the node starting at bin ``lo`` and of its descendants."""
    stack = [(0, len(edges), depth)]
    while stack:
        start, stop, level = stack.pop()
        best = next(
            find_split_candidates(
                edges[start:stop], counts[:, start:stop], level == 0, min_rows, crisp
            ),
            None,
        )
        if best and best.gain > min_gain and best.gain >= best.threshold:
            k = start + best.peak + 1
            edge = edges[k - 1 if crisp else k]
            yield Split(
                lo + k, level, lo + start, lo + stop, best.gain, best.threshold, edge
            )
            stack += [(start, k, level + 1), (k, stop, level + 1)]


def find_split_candidates(
    edges: np.ndarray,
    counts: np.ndarray,
    is_root: bool,
    min_rows: int,
    crisp: bool,
    bin_mask: np.ndarray | bool = True,
) -> Iterator[SplitCandidate]:
    """Yield a node's leftmost best split within ``bin_mask``, then later ties with strictly decreasing entropy."""
    counts = counts[counts.any(axis=1)]
    n_classes = len(counts)
    if n_classes < 2:
        return
    left_counts = counts.cumsum(axis=1)
    totals = left_counts[:, -1]
    n_left = np.rint(left_counts.sum(axis=0))
    n_rows = n_left[-1]
    is_eligible = bin_mask & (n_left > min_rows) & (n_rows - n_left > min_rows)
    if not crisp:
        is_eligible &= (edges[0] < edges) & (edges < edges[-1])
    if not is_eligible.any():
        return
    first_peak = int(is_eligible.argmax())
    peaks = slice(first_peak, first_peak + int(is_eligible.sum()))

    if crisp:
        set_masses = [left_counts[:, peaks], totals[:, None] - left_counts[:, peaks]]
    else:
        set_masses = _triangle_masses(_rescale_edges(edges), counts, left_counts, peaks)
    prior_entropy = (
        sum(
            map(
                _weighted_entropy,
                [totals] if crisp or is_root else endpoint_masses(edges, counts),
            )
        )
        / n_rows
    )
    scores = sum(map(_weighted_entropy, set_masses)) / n_rows
    fixed_cost = (
        math.log2(n_rows - 1) + math.log2(3**n_classes - 2) - n_classes * prior_entropy
    )

    tied_idx = np.flatnonzero(scores <= scores.min() + TIE)
    previous_min = np.minimum.accumulate(
        np.concatenate([[np.inf], scores[tied_idx[:-1]]])
    )
    for i in tied_idx[scores[tied_idx] < previous_min]:
        nonempty_sets = [masses[:, i] for masses in set_masses if masses[:, i].any()]
        set_cost = sum(
            np.count_nonzero(masses) * _weighted_entropy(masses) / masses.sum()
            for masses in nonempty_sets
        )
        yield SplitCandidate(
            first_peak + int(i),
            scores[i],
            prior_entropy - scores[i],
            (fixed_cost + set_cost) / n_rows,
        )


def endpoint_masses(edges: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return per-class masses of the two sets peaking at the endpoints. If the span is 0, the first has all mass."""
    if not edges[0] < edges[-1]:
        return [counts.sum(axis=1), np.zeros(len(counts))]
    edges = _rescale_edges(edges)
    span = edges[-1] - edges[0]
    return [
        (counts * (distance / span)).sum(axis=1)
        for distance in (edges[-1] - edges, edges - edges[0])
    ]


def _triangle_masses(
    edges: np.ndarray, counts: np.ndarray, left_counts: np.ndarray, peaks: slice
) -> list[np.ndarray]:
    """Return the masses of the three triangular sets, indexed by class and candidate middle peak.

    Every mass is a cumulative sum of non-negative terms, so all peaks are evaluated in one pass and a
    class that is absent from a set has a mass of exactly 0.
    """
    left_dist = edges - edges[0]
    right_dist = edges[-1] - edges
    bin_widths = edges[1:] - edges[:-1]
    prev_bins, next_bins = (
        slice(peaks.start + step, peaks.stop + step) for step in (-1, 1)
    )
    rising_sums = (counts * left_dist).cumsum(axis=1)
    falling_sums = _suffix_sums(counts * right_dist)
    return [
        (left_counts[:, :-1] * bin_widths).cumsum(axis=1)[:, prev_bins]
        / left_dist[peaks],
        rising_sums[:, peaks] / left_dist[peaks]
        + falling_sums[:, next_bins] / right_dist[peaks],
        _suffix_sums((left_counts[:, -1:] - left_counts[:, :-1]) * bin_widths)[:, peaks]
        / right_dist[peaks],
    ]


def _rescale_edges(edges: np.ndarray) -> np.ndarray:
    """Divide edges by a power of two, which is exact and prevents their sums from overflowing."""
    return np.ldexp(edges, -math.frexp(max(abs(edges[0]), abs(edges[-1])))[1])


def _suffix_sums(terms: np.ndarray) -> np.ndarray:
    return terms[:, ::-1].cumsum(axis=1)[:, ::-1]


def _weighted_entropy(masses: np.ndarray) -> np.ndarray:
    """Return a set's total mass times its class entropy, with classes along the first axis."""
    proportions = masses / np.maximum(masses.sum(axis=0), sys.float_info.min)
    return -(masses * np.log2(np.maximum(proportions, sys.float_info.min))).sum(axis=0)
