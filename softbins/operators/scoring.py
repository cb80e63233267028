"""One step of the split search, for any number of nodes at once: masses, entropies and the MDL test.

A node is a range of bins ``[lo, hi)`` of a contingency table. Splitting it at ``k`` defines three
triangular fuzzy sets that peak at edges ``lo``, ``k - 1`` and ``hi - 1``. All columns of ``nodes``
form a composite key and are passed through. Running sums evaluate every ``k`` in one pass, and a
node with too many bins for one task is processed in slices.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, zeroifnull

from softbins.functions.entropy import entropy, mdl_threshold, weighted_entropy
from softbins.functions.kernels import TIE
from softbins.functions.numeric import interpolation_fraction
from softbins.operators.contingency import ContingencyTable
from softbins.operators.ordered import (
    SLICE,
    RunningAggregate,
    with_running_aggregates,
    with_local_running_aggregates,
    slice_keys,
)
from softbins.session import Limits

# A gain below this is floating-point error and is reported as 0.
NEGLIGIBLE_GAIN = 1e-9


def valid_nodes(table: ContingencyTable, ranges: DataFrame) -> DataFrame:
    """Return the ranges that can be scored: non-empty, with an edge for every bin."""
    with_extents = table.grid.extents.attach(ranges, table.grid.keys)
    return with_extents.filter("0 <= lo AND lo < hi AND hi <= n_edges").select(
        *ranges.columns
    )


def eligible_splits(
    table: ContingencyTable, nodes: DataFrame, min_ratio: float = 0.0
) -> DataFrame:
    """Return the positions ``k`` with more than ``min_ratio`` of all rows on each side, with both counts."""
    node = [*nodes.columns, "min_rows"]
    cells = _node_cells(table, table.with_min_rows(nodes, min_ratio), node)
    bin_counts = cells.groupBy(*slice_keys(cells, node), expr("bin AS k")).agg(
        expr("sum(n) AS n")
    )
    split_counts = with_running_aggregates(
        bin_counts,
        node,
        "k",
        n_left=RunningAggregate("sum", "n", "before"),
        total=RunningAggregate("sum", "n", "whole"),
    )
    eligible = split_counts.filter("least(n_left, total - n_left) > min_rows")
    return eligible.select(
        *nodes.columns, "k", "n_left", expr("total - n_left AS n_right")
    )


def two_set_cardinality(table: ContingencyTable, nodes: DataFrame) -> DataFrame:
    """Compute each class's mass in the two sets that peak at a node's endpoints: ``set_id, label, cardinality``."""
    class_totals = _class_totals(_triangle_cells(table, nodes), nodes.columns)
    masses = class_totals.selectExpr(
        "*", "posexplode(array(fall, rise)) AS (set_id, cardinality)"
    )
    return masses.select(*nodes.columns, "set_id", "label", "cardinality")


def three_set_cardinality(table: ContingencyTable, nodes: DataFrame) -> DataFrame:
    """Compute each class's mass in the three sets of every split: ``k, set_id, label, cardinality``."""
    masses = _fuzzy_masses(_triangle_cells(table, nodes), nodes.columns)
    return masses.select(*nodes.columns, "k", "set_id", "label", "cardinality")


def weighted_fuzzy_entropy(table: ContingencyTable, nodes: DataFrame) -> DataFrame:
    """Compute the mass-weighted mean class entropy of every split of a non-empty node: ``k, entropy``."""
    node = nodes.columns
    scores = _score_splits(_fuzzy_masses(_triangle_cells(table, nodes), node), node)
    return scores.filter("n_left + n_right > 0").select(*node, "k", "entropy")


def best_split(
    table: ContingencyTable, nodes: DataFrame, crisp: bool = False
) -> DataFrame:
    """Return the lowest-entropy split of each node that has a candidate, breaking ties by lowest ``k``.

    A candidate has more than ``min_rows`` rows on each side (0 if ``nodes`` has no such column).
    Adds ``k``, ``prior_entropy``, ``split_entropy`` and ``gain``, plus ``n_rows``, ``n_classes``
    and ``set_cost`` for ``mdl_test``. With ``crisp``, each split produces two disjoint sets.

    The prior is the plain class entropy, except for non-root fuzzy nodes, which already have two
    sets and use the entropy of those sets.
    """
    node = nodes.columns
    cells = _triangle_cells(table, nodes)
    scores = _score_splits(
        (_crisp_masses if crisp else _fuzzy_masses)(cells, node), node
    )
    scores = scores.filter(
        f"least(n_left, n_right) > {'min_rows' if 'min_rows' in node else 0}"
    )
    if SLICE in scores.columns:
        scores = _best_split_candidates(scores, [*node, SLICE])
    leftmost_split = expr("min(struct(k, entropy AS split_entropy, set_cost)) AS best")
    best_splits = (
        _best_split_candidates(scores, node).groupBy(*node).agg(leftmost_split)
    )

    node_stats = (
        _class_totals(cells, node)
        .groupBy(*node)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count_if(n > 0) AS n_classes"),
            entropy("n").alias("plain"),
            (weighted_entropy("fall") + weighted_entropy("rise")).alias("two_set_bits"),
        )
    )
    prior_expr = f"if({crisp} OR (lo = 0 AND hi = n_edges - 1), plain, two_set_bits / n_rows) AS prior_entropy"
    return (
        table.grid.extents.attach(
            best_splits.join(node_stats.hint("merge"), node),
            table.grid.keys,
            skewed=False,
        )
        .select(*node, "best.*", "n_rows", "n_classes", expr(prior_expr))
        .selectExpr("*", "prior_entropy - split_entropy AS gain")
    )


def mdl_test(best_splits: DataFrame, min_gain: float | Column = 1e-6) -> DataFrame:
    """Add ``threshold`` and ``accepted``: whether a split meets the minimum description length criterion."""
    with_threshold = best_splits.withColumn(
        "threshold", mdl_threshold("n_rows", "n_classes", "prior_entropy", "set_cost")
    )
    return with_threshold.withColumn(
        "accepted", (with_threshold["gain"] > min_gain) & expr("gain >= threshold")
    )


def reported_gain(gain: str) -> Column:
    """Return the gain, replacing nulls, negative values and floating-point noise with 0."""
    return expr(f"if({gain} >= {NEGLIGIBLE_GAIN}, {gain}, 0D)")


def _node_cells(
    table: ContingencyTable, nodes: DataFrame, node: Sequence[str]
) -> DataFrame:
    """Return each node's cells, repartitioned once for all downstream windows and aggregations."""
    cells = table.within(nodes)
    limits = Limits.of(nodes.sparkSession)
    if (table.grid.longest + 1) * table.n_classes > limits.task_rows:
        cells = cells.withColumn(
            SLICE, expr(f"bin div {max(limits.slice_rows // table.n_classes, 1)}")
        )
    return cells.repartition(*slice_keys(cells, node))


def _triangle_cells(table: ContingencyTable, nodes: DataFrame) -> DataFrame:
    """Return node cells with their memberships ``fall`` and ``rise`` in the node's endpoint sets."""
    endpoints = table.grid.edge_at(
        table.grid.edge_at(nodes, "lo", "low_end"), "hi - 1", "high_end"
    )
    return _node_cells(table, endpoints, nodes.columns).withColumns(
        {
            "rise": zeroifnull(interpolation_fraction("edge", "low_end", "high_end")),
            "fall": zeroifnull(interpolation_fraction("edge", "high_end", "low_end")),
        }
    )


def _class_totals(cells: DataFrame, node: Sequence[str]) -> DataFrame:
    """Sum the row count ``n`` and the endpoint set masses ``fall`` and ``rise`` by node and class."""
    sum_exprs = ("sum(n) AS n", "sum(n * fall) AS fall", "sum(n * rise) AS rise")
    return cells.groupBy(*node, "label").agg(*map(expr, sum_exprs))


def _fuzzy_masses(cells: DataFrame, node: Sequence[str]) -> DataFrame:
    """Compute three masses per cell, using the cell's bin as the peak of the middle set."""
    peaks = with_running_aggregates(
        cells,
        [*node, "label"],
        "bin",
        n_before=RunningAggregate("sum", "n", "before"),
        n_after=RunningAggregate("sum", "n", "after"),
        risen=RunningAggregate("sum", "n * rise", "before"),
        fallen=RunningAggregate("sum", "n * fall", "after"),
    ).filter("rise > 0 AND fall > 0")

    def build_outer_mass_expr(n_rows: str, middle_mass: str) -> str:
        # Class presence must be determined by exact counts, not by a floating-point difference.
        return f"if({n_rows} > 0, greatest({n_rows} - {middle_mass}, {sys.float_info.min}), 0D)"

    return _explode_sets(
        peaks,
        build_outer_mass_expr("n_before", "risen / rise"),
        "risen / rise + n + fallen / fall",
        build_outer_mass_expr("n_after", "fallen / fall"),
    )


def _crisp_masses(cells: DataFrame, node: Sequence[str]) -> DataFrame:
    """Compute two masses per cell, splitting just above the cell's bin."""
    count_specs = {
        "n_before": RunningAggregate("sum", "n", "before"),
        "n_after": RunningAggregate("sum", "n", "after"),
    }
    return _explode_sets(
        with_running_aggregates(cells, [*node, "label"], "bin", **count_specs),
        "n_before + n",
        "n_after",
    )


def _explode_sets(cells: DataFrame, *mass_exprs: str) -> DataFrame:
    explode_expr = (
        f"posexplode(array({', '.join(mass_exprs)})) AS (set_id, cardinality)"
    )
    return cells.selectExpr("*", "bin + 1 AS k", explode_expr)


def _score_splits(masses: DataFrame, node: Sequence[str]) -> DataFrame:
    """Return one row per split: ``k, n_left, n_right, entropy, set_cost``."""
    split_keys = [*slice_keys(masses, node), "k"]
    set_stats = masses.groupBy(*split_keys, "set_id").agg(
        expr("sum(n_before + n) AS n_left"),
        expr("sum(n_after) AS n_right"),
        expr("sum(cardinality) AS mass"),
        expr("count_if(cardinality > 0) AS n_classes"),
        entropy("cardinality").alias("bits"),
    )
    return set_stats.groupBy(*split_keys, "n_left", "n_right").agg(
        expr("try_divide(sum(mass * bits), n_left + n_right) AS entropy"),
        expr("sum(n_classes * bits) AS set_cost"),
    )


def _best_split_candidates(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return splits whose entropy is within ``TIE`` of the group minimum and below that of every earlier split."""
    min_entropy_specs = {
        "earlier": RunningAggregate("min", "entropy", "before"),
        "lowest": RunningAggregate("min", "entropy", "whole"),
    }
    with_min_entropy = with_local_running_aggregates(
        scores, group_keys, "k", **min_entropy_specs
    )
    return with_min_entropy.filter(
        f"entropy <= lowest + {TIE} AND (earlier IS NULL OR entropy < earlier)"
    )
