"""Test computing per-group bin edges and counts in a single sort, and grid positions beyond 32 bits."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from softbins.operators import own_bins
from softbins.operators.ordered import SLICE, UNSLICED
from softbins.operators.pinned import materialize
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.conftest import tight_limits
from tests.samples import make_grid, create_df

SCHEMA = "site int, feature int, value double, label string"


@pytest.mark.parametrize("n_bins", [7, 1000])
def test_edges_and_counts_match_reference(spark, either_plan, n_bins):
    rng = random.Random(3)
    values_by_site = [
        [rng.gauss(0, 1) for _ in range(150)],
        [0.0] * 200 + [float(rng.randrange(-5, 90)) for _ in range(200)],
        [1 + rng.randrange(70) * math.ulp(1) for _ in range(200)],
        [1 + rng.randrange(6) * math.ulp(1) for _ in range(20)],
        [3.0] * 100,
        [4.0],
    ]
    rows = [
        (site, 0, x, rng.choice("abc"))
        for site, values in enumerate(values_by_site)
        for x in values
    ]
    edges_by_site = [
        brute_force.compute_equal_frequency_edges(values, n_bins)
        for values in values_by_site
    ]
    contingency = own_bins.count_on_own_edges(
        create_df(spark, rows, SCHEMA), n_bins, ["site"], 400
    )
    assert_rows(
        contingency.grid.edges(),
        [
            (site, 0, *indexed_edge)
            for site, edges in enumerate(edges_by_site)
            for indexed_edge in enumerate(edges)
        ],
    )
    expected_counts = Counter(
        (site, 0, brute_force.find_right_closed_bin(x, edges_by_site[site]), label)
        for site, _, x, label in rows
    )
    assert_rows(contingency.counts, [(*cell, n) for cell, n in expected_counts.items()])


def test_only_largest_group_is_sliced(spark, monkeypatch):
    captured_dfs = []
    original_fn = own_bins.judge_gaps
    monkeypatch.setattr(
        own_bins,
        "judge_gaps",
        lambda ranked_df, *args: captured_dfs.append(ranked_df)
        or original_fn(ranked_df, *args),
    )
    values_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) site", "0 feature", "sin(id) value", "1 label"
    )
    with tight_limits(spark, task_rows=400):
        own_bins.cells_and_edges(values_df, 10, ["site", "feature"], 3000)
    slice_sizes = [
        row
        for ranked_df in captured_dfs
        for row in ranked_df.groupBy("site", *{SLICE} & {*ranked_df.columns})
        .count()
        .collect()
    ]
    assert (
        max(row["count"] for row in slice_sizes) <= 400
        and sum(row["count"] for row in slice_sizes) == 9000
    )
    assert {
        row.site for row in slice_sizes if row.asDict().get(SLICE, UNSLICED) != UNSLICED
    } == {-1}


def test_grid_positions_beyond_32_bits_do_not_overflow(spark):
    small_grid = make_grid(spark, [1, 2, 3])
    page = 20_000
    start = page * small_grid.page_size
    last_page_grid = replace(
        small_grid,
        pages=materialize(small_grid.pages.df.withColumn("page", lit(page))),
        longest=start + 3,
    )
    assert start > 2**32 and collect_sorted_rows(last_page_grid.edges(), "pos") == [
        (start,),
        (start + 1,),
        (start + 2,),
    ]
    assert collect_sorted_rows(
        last_page_grid.edge_at(last_page_grid.extents.df, "n_edges - 2", "edge"), "edge"
    ) == [(2,)]
