"""Brute-force reference implementation of the discretization algorithm for small lists."""

import math
from collections import Counter
from itertools import pairwise


def compute_equal_frequency_edges(values, n_bins):
    if not values:
        return []
    cuts = []
    for low, high in pairwise(sorted(set(values))):
        twice_rank = sum(x <= low for x in values) + sum(x <= high for x in values)
        if n_bins * twice_rank > 2 * len(values) * (len(cuts) + 1):
            cuts.append((low + high) / 2)
    return sorted({min(values), *cuts, max(values)})


def compute_equal_width_edges(values, n_bins):
    low, high = min(values), max(values)
    return [
        low + (high - low) / n_bins * i for i in range(n_bins if low < high else 1)
    ] + [high]


def find_right_closed_bin(x, edges):
    return sum(edge < x for edge in edges)


def find_uniform_bin(x, edges):
    n_bins = len(edges) - 1
    span = edges[-1] - edges[0]
    return (
        max(min(math.floor((x - edges[0]) / span * n_bins), n_bins - 1), 0)
        if span
        else 0
    )


def membership(x, peaks, set_id):
    neighbour = set_id - 1 if x < peaks[set_id] else set_id + 1
    if not 0 <= neighbour < len(peaks):
        return 1.0
    return max((peaks[neighbour] - x) / (peaks[neighbour] - peaks[set_id]), 0.0)


def entropy(masses):
    total = sum(masses)
    return -sum(mass / total * math.log2(mass / total) for mass in masses if mass > 0)


def compute_class_masses(points, peaks):
    """Return the positive class masses of each fuzzy set, given ``(x, label)`` pairs."""
    masses_by_set = [Counter() for _ in peaks]
    for (x, label), n in Counter(points).items():
        for set_id, masses in enumerate(masses_by_set):
            masses[label] += n * membership(x, peaks, set_id)
    return [list((+masses).values()) for masses in masses_by_set]


def weighted_entropy(masses_by_set):
    return sum(sum(masses) * entropy(masses) for masses in masses_by_set) / sum(
        map(sum, masses_by_set)
    )


def label_entropy(points):
    return entropy(Counter(label for _, label in points).values())


def gain(points, peaks):
    return (
        label_entropy(points) - weighted_entropy(compute_class_masses(points, peaks))
        if peaks
        else 0.0
    )


def find_splits(binned, edges, lo, hi, min_rows=0, min_gain=1e-6, crisp=False, depth=0):
    """Recursively split ``(bin, label)`` pairs and return the accepted ``(k, depth, lo, hi, gain, threshold)``."""
    in_range = [(b, label) for b, label in binned if lo <= b < hi]
    edge_points = [] if crisp else [(edges[b], label) for b, label in in_range]
    candidates = {}
    for k in range(lo + 1, hi):
        side_counts = [
            Counter(label for b, label in in_range if (b < k) == is_left)
            for is_left in (True, False)
        ]
        if min(counts.total() for counts in side_counts) <= min_rows:
            continue
        if crisp:
            candidates[k] = [list(counts.values()) for counts in side_counts]
        elif edges[lo] < edges[k - 1] < edges[hi - 1]:
            candidates[k] = compute_class_masses(
                edge_points, [edges[lo], edges[k - 1], edges[hi - 1]]
            )
    if not candidates:
        return []
    scores = {
        k: weighted_entropy(masses_by_set) for k, masses_by_set in candidates.items()
    }
    min_score = min(scores.values())
    k = min(k for k, score in scores.items() if score <= min_score + 1e-12)
    parent_entropy = label_entropy(in_range)
    if depth and not crisp:
        parent_entropy = weighted_entropy(
            compute_class_masses(edge_points, [edges[lo], edges[hi - 1]])
        )
    n_classes = len({label for _, label in in_range})
    cost = (
        sum(len(masses) * entropy(masses) for masses in candidates[k])
        - n_classes * parent_entropy
    )
    threshold = (
        math.log2(len(in_range) - 1) + math.log2(3**n_classes - 2) + cost
    ) / len(in_range)
    if parent_entropy - scores[k] <= min_gain or parent_entropy - scores[k] < threshold:
        return []
    splits = [(k, depth, lo, hi, parent_entropy - scores[k], threshold)]
    for subrange in ((lo, k), (k, hi)):
        splits += find_splits(
            in_range, edges, *subrange, min_rows, min_gain, crisp, depth + 1
        )
    return splits


def cores(points, edges, find_bin=find_right_closed_bin, min_ratio=0.0, min_gain=1e-6):
    """Return the fuzzy set peaks learned from ``(x, label)`` pairs with the given bin edges."""
    binned = [(find_bin(x, edges), label) for x, label in points]
    splits = find_splits(
        binned, edges, 0, len(edges) - 1, math.floor(min_ratio * len(points)), min_gain
    )
    return (
        [edges[0], *sorted(edges[split[0]] for split in splits), edges[-1]]
        if splits
        else []
    )
