"""Tests for chunking, partition sums, global row numbering and connected components."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from softbins.llm.components import connected_components, spanning_stars
from softbins.llm.ordering import assign_blocks, sort_across_partitions
from softbins.llm.tasks import iter_chunks, sum_partitions
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import create_df


def test_iter_chunks_respects_size_limit_and_preserves_values():
    texts = pa.array(["x" * n for n in (1, 5000, 3, 400, 400, 400, 0)])
    chunks = list(iter_chunks(texts, 1000))
    assert pa.concat_arrays(chunks) == texts and all(
        chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks
    )
    assert not list(iter_chunks(texts[:0], 1000))


def test_partition_sums(spark):
    def compute_moments(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum(), 0.0])

    assert sum_partitions(
        spark.range(0, 100, numPartitions=7), compute_moments, (3,)
    ).tolist() == [100, 4950, 0]


def test_assign_blocks_creates_fixed_size_blocks_in_sort_order(spark, either_plan):
    blocks = assign_blocks(
        spark.range(0, 100, numPartitions=4).selectExpr("id * 37 % 100 AS key"),
        "block",
        30,
        "key",
    )
    assert collect_sorted_rows(blocks, "key", "block") == [
        (key, key // 30) for key in range(100)
    ]


def test_skewed_sort_key_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 3000, numPartitions=12).selectExpr("id div 10000 AS key")
    partition_sizes = (
        sort_across_partitions(skewed_df, "key")
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert max(collect_sorted_rows(partition_sizes, "count"))[0] <= 1500


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    links = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (-7, -9),
        (-9, -7),
        (9999, 9999),
    ]
    expected = (
        [(n, 0) for n in chain]
        + [(n, 1000) for n in [5000, *range(1000, 1400)]]
        + [(-7, -9), (-9, -9)]
    )
    assert collect_sorted_rows(
        connected_components(create_df(spark, links, "a bigint, b bigint")).df
    ) == sorted(expected)


@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=40))
def test_spanning_stars_preserve_connected_components(links):
    src, dst = np.array(links, np.int64).reshape(-1, 2).T
    adjacency = np.zeros((26, 26), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    expected = {
        node: root
        for node, root in enumerate(brute_force.find_connected_components(adjacency))
        if node != root
    }
    assert dict(zip(*spanning_stars(src, dst))) == expected
