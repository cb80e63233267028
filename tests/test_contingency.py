"""Tests for binning, contingency tables, fuzzy cardinalities and split scoring over bin ranges."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from softbins import InvalidInput
from softbins.operators import contingency, scoring, search
from softbins.session import TASK_ROWS
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.conftest import override_spark_conf
from tests.samples import (
    make_contingency_table,
    make_grid,
    points,
    create_df,
    make_valid_rows,
)

EDGES = [0, 1.5, 2.5, 19.5, 98.5, 99]
COUNTS = {0: [1, 0, 1, 8, 40, 0, 0], 1: [0, 1, 0, 9, 39, 1, 0]}
CELLS = [
    (bin_id, label, n)
    for label, counts in COUNTS.items()
    for bin_id, n in enumerate(counts)
]


def make_alternating_label_counts(spark, values=range(100), edges=EDGES, **options):
    return make_contingency_table(spark, [(i, i % 2) for i in values], edges, **options)


def create_ranges_df(spark, bounds):
    return create_df(
        spark,
        [(i, 0, *pair) for i, pair in enumerate(bounds)],
        "range_id int, feature int, lo int, hi int",
    )


def collect_rounded_cardinalities(df, *keys):
    return [
        round(row[-1], 3)
        for row in collect_sorted_rows(df, *keys, "set_id", "label", "cardinality")
    ]


def test_bins_are_right_closed_and_empty_cells_are_included(spark, either_plan):
    assert_rows(
        make_alternating_label_counts(spark).cells.select("bin", "label", "n"), CELLS
    )


def test_uniform_bins_are_left_closed(spark):
    grid = make_grid(spark, range(101))
    values_df = spark.range(-1, 102).selectExpr("0 AS feature", "double(id) AS value")
    expected = [
        (0, x, brute_force.find_uniform_bin(x, range(101))) for x in range(-1, 102)
    ]
    assert_rows(contingency.assign_uniform_bins(values_df, grid, clamp=True), expected)
    assert_rows(
        contingency.assign_uniform_bins(
            values_df.filter("value BETWEEN 0 AND 100"), grid
        ),
        expected[1:-1],
    )
    with pytest.raises(SparkRuntimeException, match="outside the range"):
        contingency.assign_uniform_bins(values_df, grid).collect()


def test_merged_partial_counts_match_full_counts(spark):
    merged = make_alternating_label_counts(spark, [])
    for batch in (range(30), range(30, 100)):
        merged = contingency.merge_contingency(
            merged, make_alternating_label_counts(spark, batch)
        )
    assert_rows(merged.cells.select("bin", "label", "n"), CELLS)


def test_merge_rejects_mismatched_edges_or_classes(spark):
    with pytest.raises(InvalidInput, match="edges differ"):
        contingency.merge_contingency(
            make_alternating_label_counts(spark),
            make_alternating_label_counts(spark, edges=[0, 1.5, 3, 19.5, 98.5, 99]),
        )
    with pytest.raises(InvalidInput, match="classes differ"):
        contingency.merge_contingency(
            make_alternating_label_counts(spark, num_classes=2),
            make_alternating_label_counts(spark, num_classes=3),
        )


def test_range_counts(spark, either_plan):
    valid_ranges = {
        (0, 1): (1, 0),
        (6, 7): (0, 0),
        (0, 7): (50, 50),
        (3, 5): (48, 48),
        (3, 6): (48, 49),
        (2, 2): (0, 0),
    }
    invalid_ranges = [
        (3, 2),
        (-1, 2),
        (0, 8),
        (7, 7),
        (None, 2),
        (0, None),
        (0, 2**31 - 1),
        (-(2**31), -(2**31)),
    ]
    counts = make_alternating_label_counts(spark)
    ranges_df = create_ranges_df(spark, [*valid_ranges, *invalid_ranges])
    expected_totals = [
        (True, sum(class_counts)) for class_counts in valid_ranges.values()
    ] + [(False, None)] * len(invalid_ranges)
    assert_rows(
        contingency.range_counts(counts, ranges_df),
        [(i, *total) for i, total in enumerate(expected_totals)],
    )
    expected_by_class = [
        (i, label, n)
        for i, class_counts in enumerate(valid_ranges.values())
        for label, n in enumerate(class_counts)
    ]
    assert_rows(contingency.range_class_counts(counts, ranges_df), expected_by_class)


def test_range_counts_across_multiple_bin_blocks(spark):
    bounds = [(0, 3001), (1023, 1025), (1024, 2048), (2999, 3000)]
    result_df = contingency.range_counts(
        make_alternating_label_counts(spark, range(3000), edges=range(3000)),
        create_ranges_df(spark, bounds),
    )
    assert [n for _, _, n in collect_sorted_rows(result_df)] == [3000, 2, 1024, 1]


def test_fuzzy_cardinalities_match_known_values(spark, either_plan):
    counts = make_alternating_label_counts(spark)
    expected_two_set = {
        (0, 1): [0, 0, 0, 0],
        (0, 2): [1, 0, 0, 1],
        (0, 3): [1, 0.4, 1, 0.6],
        (4, 6): [40, 39, 0, 1],
        (5, 6): [0, 0, 0, 0],
        (0, 6): [8.601, 8.409, 41.399, 41.591],
    }
    nodes_df = scoring.valid_nodes(
        counts, create_ranges_df(spark, [*expected_two_set, (0, 7), (2, 2), (-1, 3)])
    )
    assert collect_rounded_cardinalities(
        scoring.two_set_cardinality(counts, nodes_df), "range_id"
    ) == sum(expected_two_set.values(), [])
    three_set_df = scoring.three_set_cardinality(
        counts, create_ranges_df(spark, [(0, 6)])
    ).filter("k <= 3")
    assert collect_rounded_cardinalities(three_set_df, "k") == [
        1,
        0,
        7.718,
        8.538,
        41.282,
        41.462,
        1,
        0.4,
        7.798,
        8.217,
        41.202,
        41.383,
    ]


def test_eligible_splits_exceed_min_ratio_on_both_sides(spark):
    result_df = scoring.eligible_splits(
        make_alternating_label_counts(spark),
        create_ranges_df(spark, [(0, 6)]),
        min_ratio=0.02,
    )
    assert_rows(result_df.select("k", "n_left", "n_right"), [(3, 3, 97), (4, 20, 80)])


def test_pure_node_selects_first_tied_candidate_and_fails_mdl_test(spark, either_plan):
    counts = make_contingency_table(
        spark, [(x, 0) for x in range(50)] + [(59, 1)], range(60)
    )
    mdl_df = scoring.mdl_test(
        scoring.best_split(counts, create_ranges_df(spark, [(3, 50), (51, 58)])),
        min_gain=0.0,
    )
    assert collect_sorted_rows(
        mdl_df, "range_id", "k", "split_entropy", "gain", "accepted"
    ) == [(0, 5, 0.0, 0.0, False)]


@pytest.mark.parametrize("crisp", [False, True])
def test_recursive_splits_match_brute_force(spark, either_plan, crisp):
    pairs = points(make_valid_rows(900), 0)
    edges = [x / 4 for x in range(-6, 28)]
    binned = [
        (brute_force.find_right_closed_bin(x, edges), label) for x, label in pairs
    ]
    expected = brute_force.find_splits(
        binned, edges, 0, len(edges) + (1 if crisp else -1), 9, crisp=crisp
    )
    assert len(expected) > 2
    result_df = search.recursive_splits(
        make_contingency_table(spark, pairs, edges), min_ratio=0.01, crisp=crisp
    )
    assert_rows(result_df, [(0, *split, edges[split[0] - crisp]) for split in expected])


@pytest.mark.parametrize("crisp", [False, True])
@pytest.mark.parametrize("n_classes, n_edges", [(3, 160), (11, 147)])
def test_blockwise_search_with_empty_blocks_and_many_classes(
    spark, crisp, n_classes, n_edges
):
    rng = random.Random(n_classes)
    values = [
        rng.choice([rng.uniform(45, 80), rng.uniform(125, 170)]) for _ in range(4000)
    ]
    pairs = [(x, int(rng.gauss(x, 2)) // 8 % n_classes) for x in values]
    expected = collect_sorted_rows(
        search.recursive_splits(
            make_contingency_table(spark, pairs, range(n_edges)), crisp=crisp
        )
    )
    assert len(expected) > 5
    with override_spark_conf(spark, {TASK_ROWS: 160}):
        assert_rows(
            search.recursive_splits(
                make_contingency_table(spark, pairs, range(n_edges)), crisp=crisp
            ),
            expected,
        )


def test_distributed_search_handles_deep_recursion(spark):
    pairs = [(x, x // 2 % 2) for x in range(40) for _ in range(100)]
    expected_df = search.recursive_splits(
        make_contingency_table(spark, pairs, range(40)), crisp=True
    )
    assert expected_df.filter("hi - lo > 16").count() > 10
    with override_spark_conf(spark, {TASK_ROWS: 32}):
        assert_rows(
            search.recursive_splits(
                make_contingency_table(spark, pairs, range(40)), crisp=True
            ),
            collect_sorted_rows(expected_df),
        )


@pytest.mark.parametrize("crisp", [False, True])
def test_scoring_operators_match_recursive_search_at_every_node(
    spark, either_plan, crisp
):
    counts = make_contingency_table(
        spark, points(make_valid_rows(900), 0), [x / 4 for x in range(-6, 28)]
    )
    splits = collect_sorted_rows(
        search.recursive_splits(counts, crisp=crisp),
        "lo",
        "hi",
        "k",
        "gain",
        "threshold",
    )
    visited_ranges = {
        bounds for lo, hi, k, *_ in splits for bounds in [(lo, hi), (lo, k), (k, hi)]
    }
    mdl_df = scoring.mdl_test(
        scoring.best_split(counts, create_ranges_df(spark, visited_ranges), crisp)
    )
    assert_rows(
        mdl_df.filter("accepted").select("lo", "hi", "k", "gain", "threshold"), splits
    )


def test_feature_without_rows_has_empty_cores(spark):
    assert collect_sorted_rows(
        search.partition_cores(make_alternating_label_counts(spark, []))
    ) == [(0, [])]
