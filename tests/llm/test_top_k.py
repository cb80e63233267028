"""Tests that the pruned top-k inner product search exactly matches the brute-force ranking."""

import numpy as np
import pyarrow as pa
import pytest

from softbins.llm import top_k
from softbins.llm.top_k import top_inner_products
from tests.comparing import assert_rows, collect_sorted_rows, track_shuffle_writes
from tests.llm import brute_force
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    create_df,
    with_conflicting_columns,
)


def make_skewed_vectors(n_vectors, dim=12):
    """Generate vectors with widely varying norms and most variance in a few non-axis-aligned directions."""
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(dim, dim)))
    return (
        rng.normal(size=(n_vectors, dim))
        * 0.6 ** np.arange(dim)
        @ rotation
        * rng.lognormal(size=(n_vectors, 1))
    )


def assert_matches_brute_force(spark, queries, candidates, k, **size_options):
    input_dfs = (
        with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        for rows in (queries, candidates)
    )
    assert_rows(
        top_inner_products(*input_dfs, k, **size_options),
        brute_force.top_inner_products(queries, candidates, k),
    )


def test_matches_brute_force_across_many_bands_and_blocks(spark, either_plan):
    rows = list(enumerate(make_skewed_vectors(900).tolist()))
    assert_matches_brute_force(spark, rows[::20], rows, 10, block_rows=8, band_rows=100)


@pytest.mark.parametrize("k, band_rows", [(3, 1000), (7, 5), (500, 20)])
def test_handles_ties_and_edge_case_rows(spark, k, band_rows):
    small_vectors = np.random.default_rng(1).integers(-1, 2, (60, 3)) / 1024
    vectors = [
        *small_vectors.tolist(),
        *INVALID_VECTORS,
        [],
        [0.0] * 3,
        [-1e-9],
        [1e4, -1e4, 0.5, 2.0],
    ]
    rows = [(100 - i, vector) for i, vector in enumerate(vectors)]
    rows += [rows[0], rows[0], (None, [1.0, 1.0, 1.0]), (99, [-5.0, 0.0, 0.0])]
    assert_matches_brute_force(
        spark, [*rows, (500, [1.0] * 9)], rows, k, block_rows=16, band_rows=band_rows
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_int64_overflow(spark):
    large_value = 2.0**30
    candidates = [
        (1, [large_value, 0.0]),
        (2, [large_value, 1.0]),
        (3, [large_value * 2**20, 0.0]),
        (4, [-1e300, 0.0]),
    ]
    queries_df = create_df(spark, [(0, [large_value, 1.0])], EMBEDDINGS_SCHEMA)
    result_df = top_inner_products(
        queries_df, create_df(spark, candidates, EMBEDDINGS_SCHEMA), scale=1
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (3, 2**63 - 1),
        (2, 2**60 + 1),
        (1, 2**60),
        (4, 1 - 2**63),
    ]


def test_pruning_skips_most_inner_products(monkeypatch):
    vectors = np.floor(1024 * make_skewed_vectors(5000)).astype(np.int64)
    product_counts = []
    exact_products = top_k._exact_products
    monkeypatch.setattr(
        top_k,
        "_exact_products",
        lambda *args: product_counts.append(len(args[1])) or exact_products(*args),
    )
    table = pa.table({"id": range(5000), "vector": list(vectors)})
    scan = top_k._BandScan(10, True, np.linalg.svd(vectors.T @ vectors)[0], 3)
    [hits] = scan(table[:50], np.full(50, -np.inf), table.to_batches())
    assert len(hits) == 500 and sum(product_counts) < 0.03 * 50 * 5000


def test_band_scan_ranks_chunked_queries_over_unsorted_batches(monkeypatch):
    monkeypatch.setattr(top_k, "_QUERY_CHUNK", 7)
    vectors = np.floor(1024 * make_skewed_vectors(300)).astype(np.int64)
    table = pa.table({"id": range(300), "vector": list(vectors)})
    rows = list(enumerate((vectors / 1024).tolist()))
    hit_batches = top_k._BandScan(4, True, np.eye(12), 5)(
        table[:30], np.full(30, -np.inf), table.to_batches(45)
    )
    expected = sorted(brute_force.top_inner_products(rows[:30], rows, 4))
    actual = [tuple(hit.values()) for batch in hit_batches for hit in batch.to_pylist()]
    assert actual == [
        (query_id, candidate_id, score) for query_id, _, candidate_id, score in expected
    ]


@pytest.mark.parametrize("block_rows", [6, 1])
def test_equal_norm_candidates_are_shuffled_once_regardless_of_block_count(
    spark, block_rows
):
    vectors = np.random.default_rng(2).normal(size=(8000, 8))
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    with track_shuffle_writes(spark) as shuffle_writes:
        assert_matches_brute_force(
            spark, rows[:6], rows, 3, block_rows=block_rows, band_rows=1000
        )
    assert 8000 <= sum(shuffle_writes) < 8500


@pytest.mark.parametrize(
    "queries, candidates",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_handles_empty_or_self_match_only_inputs(spark, queries, candidates):
    assert_matches_brute_force(spark, queries, candidates, 10)
