"""Tests for NN-descent and exact dense cluster counts against a brute-force all-pairs comparison."""

from itertools import permutations
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from softbins.llm import recall_audit
from softbins.llm.crowds import find_nearby_balls, count_dense_cluster_links
from softbins.llm.embedding_dedup import embedding_groups
from softbins.llm.neighbour_descent import NeighbourDescent, DescentSettings
from softbins.llm.neighbour_lists import NO_THRESHOLD, NeighbourListPolicy
from softbins.llm.vectors import pack_vectors, quantize_unit_vectors, unpack_vectors
from softbins.operators.pinned import materialize
from tests.comparing import assert_rows, collect_sorted_rows, track_shuffle_writes
from tests.conftest import tight_limits
from tests.llm import brute_force
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    make_vector_cluster,
    create_df,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, settings=None):
    result_df = embedding_groups(
        with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA)),
        settings=settings,
    )
    assert_rows(
        result_df.drop("audited_recall"), brute_force.group_similar_embeddings(rows)
    )
    return result_df.first().audited_recall


def build_descent(spark, vectors, **settings):
    nodes = create_df(
        spark, enumerate(vectors.tolist()), "node bigint, vector array<double>"
    )
    return NeighbourDescent(
        materialize(nodes), vectors.shape[1], 0.9, DescentSettings(**settings)
    )


def compute_exact_links(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        (a, b)
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.9).tolist()
        if a != b
    }


def test_groups_match_brute_force_for_mixed_cluster_sizes_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    cluster_sizes = [1] * 150 + [2] * 20 + [25, 300]
    vectors = np.vstack(
        [make_vector_cluster(rng, n, 0.1) for n in cluster_sizes]
    ).tolist()
    vectors += (
        [vectors[0]] * 200
        + [vectors[-1]] * 5
        + [[x * scale for x in vectors[1]] for scale in (1e300, 1e-300)]
    )
    vectors += [
        *INVALID_VECTORS * 2,
        [],
        [0.0] * 16,
        [-0.0] * 16,
        [1.0],
        [2.0, 0.1],
        [1.0, -0.0],
        [1.0, 0.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert_matches_brute_force(
        spark,
        [*rows, rows[2], (None, vectors[3]), (None, None), (rows[4][0], vectors[5])],
    )


@pytest.mark.parametrize("kind", [pa.float32(), pa.float64()])
def test_pack_vectors_round_trips_valid_vectors_and_nulls_invalid_ones(kind):
    valid_vectors = [[0.1, -0.0, 1e-40], [0.1, 0.0, 1e-40], [3e38], list(range(1000))]
    vectors = pa.array(
        [[9.0], *valid_vectors, *INVALID_VECTORS, [], [0.0, -0.0]], pa.list_(kind)
    ).slice(1)
    packed = pack_vectors(vectors)
    assert packed[0] == packed[1] and packed.null_count == len(vectors) - len(
        valid_vectors
    )
    assert (
        unpack_vectors(packed[: len(valid_vectors)]).to_pylist()
        == vectors[: len(valid_vectors)].to_pylist()
    )


def test_result_join_does_not_shuffle_vectors_when_broadcast_is_disabled(spark):
    rows = [(vec_id, [7, 0, 0]) for vec_id in range(90)] + [
        (90, [70, 1, 0]),
        (91, [0, 1, 0]),
        (92, [0, None, 1]),
        (93, None),
    ]
    with tight_limits(spark):
        result_df = embedding_groups(
            create_df(spark, rows, "vec_id bigint, embedding array<int>")
        ).drop("audited_recall")
        assert_rows(result_df, brute_force.group_similar_embeddings(rows))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert any("digest#" in line for line in exchanges) and not any(
        "vector#" in line for line in exchanges
    )


@pytest.mark.parametrize("batch_rows, load_bytes", [(1, 1), (3, 150), (100, 2**20)])
def test_each_pair_in_a_group_is_emitted_once_regardless_of_batch_size(
    batch_rows, load_bytes
):
    groups = {-(2**63): [3, 1, 3, 0], 0: [2], 5: [4, 4], 2**63 - 1: [0, 5, 6, 7, 5, 1]}
    group_ids, node_ids = zip(
        *(
            (group_id, member)
            for group_id, members in groups.items()
            for member in members
        )
    )
    sketches = quantize_unit_vectors(
        pa.array(make_vector_cluster(np.random.default_rng(13), 8, 0.01).tolist()), 16
    ).field("sketch")
    table = pa.table(
        {
            "group": group_ids,
            "node": node_ids,
            "sketch": sketches.take(list(node_ids)),
            "bar": [NO_THRESHOLD] * len(node_ids),
        }
    )
    candidates = NeighbourListPolicy(0.9, 8, 64).offers_in_groups(
        iter(table.to_batches(batch_rows)), load_bytes
    )
    actual = [
        (row["node"], neighbour)
        for batch in candidates
        for row in batch.to_pylist()
        for neighbour in row["others"]
    ]
    assert sorted(actual) == sorted(
        pair for members in groups.values() for pair in permutations(set(members), 2)
    )


def test_descent_finds_links_missed_by_leaves_and_grows_full_neighbour_lists(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([make_vector_cluster(rng, 20, 0.25) for _ in range(25)])
    descent = build_descent(spark, vectors, n_neighbours=3, n_trees=2, leaf_rows=8)
    expected = compute_exact_links(vectors)
    initial_graph = descent.merge(None, descent.leaf_neighbours(0))
    before = set(collect_sorted_rows(descent.links(initial_graph), "node", "other"))
    after = set(
        collect_sorted_rows(
            descent.links(descent.descend(initial_graph)), "node", "other"
        )
    )
    assert (
        before <= after <= expected
        and len(before) < 0.6 * len(expected)
        and len(after) > 0.95 * len(expected)
    )


def test_pairs_within_quantization_error_of_threshold_use_exact_similarity(
    spark, either_plan
):
    rng, vectors = np.random.default_rng(5), []
    for cosine in 0.9 + np.outer([-1, 1], np.logspace(-11, -2, 20)).ravel():
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        vectors += [base, 7 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    descent = build_descent(spark, np.array(vectors))
    expected = compute_exact_links(np.array(vectors))
    links = descent.links(descent.merge(None, descent.leaf_neighbours(0)))
    assert (
        collect_sorted_rows(links, "node", "other") == sorted(expected)
        and len(expected) == 40
    )


def test_candidates_are_capped_for_vectors_with_identical_sketches(spark):
    vectors = make_vector_cluster(np.random.default_rng(6), 400, 1e-9)
    candidates = build_descent(
        spark, vectors, n_trees=1, max_neighbours=8
    ).leaf_neighbours(0)
    assert collect_sorted_rows(candidates.selectExpr("node", "size(others)")) == [
        (node, 8) for node in range(400)
    ]


def test_audit_measures_recall_and_triggers_additional_forests(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [make_vector_cluster(rng, 2, 0.3, width=64) for _ in range(500)]
    )
    exact_links = compute_exact_links(vectors)
    recalls = []
    for max_forests in (1, 8):
        low_recall_settings = {
            "n_neighbours": 2,
            "n_trees": 3,
            "leaf_rows": 24,
            "n_wide_rounds": 0,
            "min_recall": 0.9,
        }
        links, recall = build_descent(
            spark,
            vectors,
            max_forests=max_forests,
            required_recall=0,
            **low_recall_settings
        ).run()
        assert recall == pytest.approx(links.count() / len(exact_links))
        recalls.append(recall)
    assert recalls[0] < 0.9 <= recalls[1]


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(8)
    pairs = np.vstack([make_vector_cluster(rng, 2, 0.3, width=64) for _ in range(20)])
    low_recall_settings = {
        "n_neighbours": 2,
        "max_neighbours": 4,
        "n_trees": 1,
        "leaf_rows": 8,
        "n_wide_rounds": 0,
        "max_forests": 1,
    }
    vectors = np.vstack([pairs, make_vector_cluster(rng, 400, 1e-9, width=64)])
    links, recall = build_descent(
        spark, vectors, required_recall=0, audit_linked=10, **low_recall_settings
    ).run()
    actual_degrees = dict(
        collect_sorted_rows(links.filter("node != other").groupBy("node").count())
    )
    dense_nodes = {
        node for (node,) in collect_sorted_rows(links.filter("node = other"), "node")
    }
    expected_degrees = {node: 1 for node, _ in compute_exact_links(pairs)} | {
        node: 399 for node in range(40, 440) if node not in dense_nodes
    }
    assert recall < 0.9 and recall == pytest.approx(
        np.mean(
            [actual_degrees.get(node, 0) / n for node, n in expected_degrees.items()]
        )
    )


def test_coarse_quantization_of_high_dimensional_vectors_preserves_links(spark):
    rng, rows = np.random.default_rng(10), []
    for pair_index in range(20):
        base, orthogonal = rng.normal(size=(2, 4096))
        base[pair_index] = 200
        base /= np.linalg.norm(base)
        orthogonal -= orthogonal @ base * base
        neighbour = 0.902 * base + np.sqrt(
            1 - 0.902**2
        ) * orthogonal / np.linalg.norm(orthogonal)
        rows += [
            (2 * pair_index, base.tolist()),
            (2 * pair_index + 1, neighbour.tolist()),
        ]
    assert assert_matches_brute_force(spark, rows) == 1


def test_low_recall_falls_back_to_exact_search(spark, caplog):
    rng = np.random.default_rng(11)
    vectors = np.vstack(
        [make_vector_cluster(rng, n, 0.3, width=64) for n in [1, 2, 2, 5] * 40]
    )
    low_recall_settings = DescentSettings(
        n_neighbours=2, n_trees=1, leaf_rows=4, n_wide_rounds=0, max_forests=1
    )
    assert (
        assert_matches_brute_force(
            spark, list(enumerate(vectors.tolist())), low_recall_settings
        )
        == 1
        and "completed exactly" in caplog.text
    )


@pytest.mark.parametrize("n_vectors", [1500, 6000])
def test_input_without_links_is_audited_in_one_pass_using_synthetic_duplicates(
    spark, n_vectors
):
    vectors = np.random.default_rng(9).normal(size=(n_vectors, 64))
    with patch.object(
        recall_audit, "sum_partitions", wraps=recall_audit.sum_partitions
    ) as sum_partitions_spy:
        links, recall = build_descent(spark, vectors, audit_rows=100).run()
    assert [call.args[2] for call in sum_partitions_spy.call_args_list] == [(100,)]
    assert links.isEmpty() and recall >= 0.98


def test_synthetic_duplicates_detect_low_recall(spark):
    low_recall_settings = {
        "n_trees": 1,
        "leaf_rows": 8,
        "n_wide_rounds": 0,
        "max_forests": 1,
        "required_recall": 0,
    }
    _, recall = build_descent(
        spark, np.random.default_rng(9).normal(size=(1000, 64)), **low_recall_settings
    ).run()
    assert 0 < recall < 0.7


def test_merge_shuffles_once_and_deletes_previous_graph_files(spark):
    descent = build_descent(spark, np.random.default_rng(12).normal(size=(50, 8)))
    graph = descent.merge(None, descent.leaf_neighbours(0))
    candidates = materialize(descent.leaf_neighbours(1))
    files = [Path(urlparse(file).path) for file in graph.df.inputFiles()]
    with track_shuffle_writes(spark) as shuffle_writes:
        descent.merge(graph, candidates.df)
    assert sum(shuffle_writes) == graph.n_rows + candidates.n_rows and not any(
        map(Path.exists, files)
    )


@pytest.mark.parametrize("n_vectors, recall", [(1, None), (3, 1)])
def test_recall_is_null_only_when_search_is_skipped(spark, n_vectors, recall):
    result_df = embedding_groups(
        create_df(spark, enumerate(np.eye(n_vectors).tolist()), EMBEDDINGS_SCHEMA)
    )
    assert (
        collect_sorted_rows(result_df, "audited_recall") == [(recall,)] * n_vectors
        and ("audited_recall", "double") in result_df.dtypes
    )


def test_dense_cluster_link_counts_are_exact_for_noisy_and_overlapping_clusters(
    spark, either_plan
):
    rng, axes = np.random.default_rng(3), np.eye(16)
    cluster_specs = [
        (0.05, axes[0]),
        (0.05, axes[0] + 0.48 * axes[1]),
        (0.33, axes[2]),
        (0.01, axes[3]),
        (0.01, axes[3]),
    ]
    vectors = np.vstack(
        [
            make_vector_cluster(rng, 60, noise, centre=centre)
            for noise, centre in cluster_specs
        ]
    )
    rows = [
        (node, node // 60 * 60, 1 + node % 3, vector)
        for node, vector in enumerate(vectors.tolist())
    ]
    members = create_df(
        spark, rows, "node bigint, root bigint, weight bigint, vector array<double>"
    )
    expected = {}
    for node, neighbour in compute_exact_links(vectors) | {
        (node, node) for node in range(300)
    }:
        expected[node, rows[neighbour][1]] = (
            expected.get((node, rows[neighbour][1]), 0) + rows[neighbour][2]
        )
    counts = (
        count_dense_cluster_links(members, 16, 0.9, block_rows=50)
        .groupBy("node", "other_root")
        .sum("weight")
    )
    assert_rows(counts, [(*key, weight) for key, weight in expected.items()])


def test_find_nearby_balls_prunes_pairs_that_cannot_contain_links(spark):
    arcs = [(0.0, 0.1), (0.69, 0.1), (1.31, 0.0), (2.0, 0.3), (4.0, 0.0)]
    rows = [
        (ball, [np.cos(angle), np.sin(angle)], radius)
        for ball, (angle, radius) in enumerate(arcs)
    ]
    balls = materialize(
        create_df(spark, rows, "ball bigint, centre array<double>, radius double")
    )
    expected = [(0, 1), (1, 0), (2, 3), (3, 2), *((ball, ball) for ball in range(5))]
    assert_rows(find_nearby_balls(balls, 2, 0.5, block_rows=2), expected)


def test_linked_dense_clusters_with_disjoint_neighbour_lists_are_merged(spark):
    rng, axes = np.random.default_rng(4), np.eye(16)
    vectors = np.vstack(
        [
            make_vector_cluster(rng, 40, 0.03, centre=centre)
            for centre in (axes[0], axes[0] + 0.48 * axes[1])
        ]
    )
    assert_matches_brute_force(
        spark,
        list(enumerate(vectors.tolist())),
        DescentSettings(n_neighbours=4, max_neighbours=8),
    )


def test_finds_all_boundary_vector_links_when_clusters_exceed_leaf_size(spark):
    rng, axes = np.random.default_rng(7), np.eye(32)

    def make_boundary_vectors(centre, cosine, orthogonal_axes):
        return cosine * centre + np.sqrt(1 - cosine**2) * orthogonal_axes

    # Similarity to the boundary vectors is just below the threshold, except for one member offset towards each of the first five.
    tight_cluster = (
        make_vector_cluster(rng, 600, 0.015, 32, axes[0]),
        axes[0] + 0.015 * axes[1:6],
        make_boundary_vectors(axes[0], 0.895, axes[1:8]),
    )
    # So few members are close to these boundary vectors that their neighbour lists may not fill up.
    loose_cluster = make_vector_cluster(
        rng, 600, 0.14, 32, -axes[0]
    ), make_boundary_vectors(-axes[0], 0.883, axes[8:16])
    rows = list(enumerate(np.vstack([*tight_cluster, *loose_cluster]).tolist()))
    assert_matches_brute_force(
        spark,
        rows,
        DescentSettings(n_neighbours=4, max_neighbours=32, n_trees=2, leaf_rows=64),
    )


@pytest.mark.parametrize("rows", [[(1, None)], [(2, [1.0]), (1, [1.0])]])
def test_too_few_distinct_vectors_to_search(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
