"""Test sliced running aggregates, size-aware joins and grid lookups against naive implementations."""

import math
import random
from bisect import bisect_left
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from softbins.operators.grid import Grid
from softbins.operators.ordered import (
    SLICE,
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
    with_slices,
)
from softbins.operators.pinned import materialize
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows
from tests.conftest import override_spark_conf, tight_limits
from tests.samples import INF, NAN, create_df


def test_running_aggregates(spark, either_plan):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randrange(-50, 50) for _ in range(300)],
        "cold": [4, -1],
        "single": [7],
    }
    df = create_df(
        spark,
        [(g, i, x) for g, xs in groups.items() for i, x in enumerate(xs)],
        "g string, i int, x int",
    )
    actual_df = with_running_aggregates(
        with_slices(df, ["g"], "i", 300),
        ["g"],
        "i",
        a=RunningAggregate("sum", "x", "before"),
        b=RunningAggregate("sum", "x", "after"),
        c=RunningAggregate("min", "x", "through"),
        d=RunningAggregate("max", "x", "before"),
        e=RunningAggregate("sum", "x", "whole"),
    )
    expected = [
        (
            g,
            i,
            x,
            sum(xs[:i]),
            sum(xs[i + 1 :]),
            min(xs[: i + 1]),
            max(xs[:i], default=None),
            sum(xs),
        )
        for g, xs in groups.items()
        for i, x in enumerate(xs)
    ]
    assert_rows(actual_df.select("g", "i", "x", *"abcde"), expected)


def test_with_slices_splits_only_oversized_groups_and_respects_row_limit(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS g", "exp(id / 100) AS x"
    )
    with tight_limits(spark, task_rows=800):
        slice_sizes = collect_sorted_rows(
            with_slices(df, ["g"], "x", 30_000).groupBy("g", SLICE).count()
        )
    assert max(n for _, _, n in slice_sizes) <= 800
    assert {g for g, slice_id, _ in slice_sizes if slice_id} == {-1}


def test_row_index_without_partition_keys(spark, either_plan):
    names = sorted(f"class {i}" for i in range(200))
    actual_df = with_row_index(
        create_df(spark, [(name,) for name in names], "name string"),
        [],
        "name",
        "pos",
        200,
    )
    assert_rows(actual_df, [(name, pos) for pos, name in enumerate(names)])


def test_table_is_broadcast_only_within_size_limit(spark):
    lookup = materialize(
        spark.range(50).selectExpr("id AS key", "array_repeat(1D, 100) AS payload")
    )
    assert lookup.n_rows == 50 and lookup.n_bytes > 50 * 800
    df = spark.range(100).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_physical_plan(lookup.attach(df, ["key"]))
    with tight_limits(spark):
        assert "Broadcast" not in get_physical_plan(
            lookup.attach(df, ["key"], skewed=False)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_join_distributes_skewed_key_across_partitions(spark, how):
    lookup = materialize(spark.range(900).selectExpr("id AS key", "-id AS payload"))
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")
    with tight_limits(spark, 100), override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup.attach(df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup.df, "key", how)
        )
        assert (
            max(
                n
                for _, n in collect_sorted_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 2250
        )


def test_grid_lookup_finds_adjacent_edges(spark, either_plan):
    rng = random.Random(3)
    edges_by_feature = {
        f: list(accumulate(rng.random() for _ in range(n)))
        for f, n in enumerate([1, 2, 8, 9, 16, 17, 150])
    }
    edges_by_feature[7] = [-1.0, 0.0, math.nextafter(0, 1)]
    edge_rows = [
        (f, edge) for f, edges in edges_by_feature.items() for edge in edges * 2
    ]
    edge_rows += [(7, -0.0), (7, NAN), (7, INF), (7, None), (8, NAN)]
    grid = Grid.of_points(
        create_df(spark, edge_rows, "feature int, edge double"), "edge"
    )
    assert_rows(
        grid.edges(),
        [
            (f, pos, edge)
            for f, edges in edges_by_feature.items()
            for pos, edge in enumerate(edges)
        ],
    )
    assert_rows(
        grid.extents.df,
        [(f, len(edges), edges[0], edges[-1]) for f, edges in edges_by_feature.items()],
    )

    probes = [
        (f, edge + offset)
        for f, edges in edges_by_feature.items()
        for edge in edges
        for offset in (-0.01, 0, 0.01)
    ]
    expected = []
    for feature, x in probes:
        position = bisect_left(edges_by_feature[feature], x)
        padded = [None, *edges_by_feature[feature], None]
        expected.append((feature, x, position, padded[position], padded[position + 1]))
    assert_rows(
        grid.locate(create_df(spark, [*probes, (8, 1.0)], "feature int, value double")),
        expected,
    )


def test_bin_filter_on_large_grid_plans_quickly(spark):
    values_df = spark.range(200_000).selectExpr(
        "int(id div 1000000) AS feature", "double(id) AS value"
    )
    binned_df = Grid.of_points(values_df, "value").locate(values_df)
    assert collect_sorted_rows(binned_df.filter("bin = 123456"), "value") == [
        (123456.0,)
    ]
