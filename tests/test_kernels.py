"""Test the task-local NumPy kernels against reference implementations on generated input."""

import tracemalloc
from collections import Counter
from functools import reduce
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from softbins.functions import kernels
from softbins.functions.kernels import frequency_edges, split_tree
from softbins.functions.splits import ValueCounts, edges_or_value_counts
from tests import brute_force

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
repeated_values = st.lists(
    st.tuples(st.integers(-30, 30), st.sampled_from([1, 1, 2, 40]))
)
histograms = st.lists(
    st.tuples(
        st.integers(0, 40),
        st.lists(st.sampled_from([0, 0, 0, 1, 7, 40]), min_size=3, max_size=3),
    ),
    min_size=1,
    max_size=12,
)


@deterministic_settings
@given(repeated_values, st.integers(1, 40), st.integers(1, 70))
def test_frequency_edges_match_greedy_reference(runs, n_bins, chunk_size):
    values = [value / 4 for value, count in runs for _ in range(count)]
    with patch.object(kernels, "_GAPS_PER_STRETCH", chunk_size):
        actual = frequency_edges(
            *ValueCounts.of(np.array([*values, np.nan, np.inf])), n_bins
        )
    assert sorted(set(actual)) == brute_force.compute_equal_frequency_edges(
        values, n_bins
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.tuples(st.floats(-4, 4).map(np.round), st.sampled_from([1, 2, 200]))
        ),
        min_size=1,
    )
)
def test_merged_value_counts_match_global_counts(batches):
    batches = [
        [value for value, count in runs for _ in range(count)] for runs in batches
    ]
    merged = reduce(
        ValueCounts.plus, (ValueCounts.of(np.array(batch, float)) for batch in batches)
    )
    assert list(zip(*merged)) == sorted(
        Counter(value for batch in batches for value in batch).items()
    )


@pytest.mark.parametrize("n_distinct, is_whole", [(1000, True), (2**50, False)])
def test_peak_memory_stays_near_budget_for_large_input_split(n_distinct, is_whole):
    def generate_batches():
        for seed in range(400):
            values = (
                np.random.default_rng(seed)
                .integers(0, n_distinct, 12_000)
                .astype(float)
            )
            features = pa.ListArray.from_arrays(np.arange(0, 12_001, 12), values)
            yield pa.record_batch({"n_bins": [10] * 1000, "features": features})

    def get_edge_flags(batches):
        return [
            output["counts"].null_count > 0
            for output in edges_or_value_counts(batches, [], [], 4_000_000)
        ]

    get_edge_flags([next(generate_batches())])
    tracemalloc.start()
    try:
        edge_flags, (_, peak_bytes) = (
            get_edge_flags(generate_batches()),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert set(edge_flags) == {is_whole} and peak_bytes < 1.5 * 4_000_000


@deterministic_settings
@given(histograms, st.sampled_from([0, 10]), st.booleans())
def test_split_tree_matches_reference(bins, min_rows, crisp):
    edges = np.cumsum([gap / 7 for gap, _ in bins])
    counts = np.array([class_counts for _, class_counts in bins], dtype=float).T
    binned = [
        (b, label)
        for b, (_, class_counts) in enumerate(bins)
        for label, n in enumerate(class_counts)
        for _ in range(n)
    ]
    expected = sorted(
        brute_force.find_splits(
            binned, list(edges), 0, len(bins), min_rows, crisp=crisp
        )
    )
    actual = sorted(
        split[:6] for split in split_tree(edges, counts, 0, 0, min_rows, 1e-6, crisp)
    )
    assert actual == [pytest.approx(split) for split in expected]


@pytest.mark.parametrize("scale", [2.0**-1060, 2.0**1021])
def test_splits_are_scale_invariant(scale):
    edges = np.arange(-4.0, 5.0)
    counts = np.array(
        [[90, 90, 90, 0, 0, 0, 90, 90, 90], [0, 0, 0, 90, 90, 90, 0, 0, 0]], dtype=float
    )
    baseline, scaled = (
        [s[:6] for s in split_tree(e, counts, 0, 0, 0, 1e-6, False)]
        for e in (edges, edges * scale)
    )
    assert baseline and baseline == scaled


def test_threshold_does_not_overflow_with_many_classes():
    counts = np.zeros((700, 4))
    counts[:350, :2] = counts[350:, 2:] = 1000
    assert list(split_tree(np.arange(4.0), counts, 0, 0, 0, 1e-6, False))
