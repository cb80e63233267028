"""Per-group equal-frequency binning, with edges and bin counts computed in the same sort.

With many groups the edge table grows with the data, so joining it back to the values would need a
large broadcast or two more shuffles. Instead, each edge is inserted as a separate row among the
sorted values, and a value's bin is the number of edge rows that precede it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, lit, posexplode, when

from softbins.operators.contingency import ContingencyTable
from softbins.operators.edges import (
    MAY_HOLD_EDGE,
    RANKS,
    propagate_min_slack,
    edge_columns_for_value,
    judge_gaps,
)
from softbins.operators.grid import Grid
from softbins.operators.ordered import (
    SLICE,
    RunningAggregate,
    dealt_by,
    with_running_aggregates,
    slice_keys,
    repartition_for_explode,
    with_slices,
)
from softbins.operators.pinned import materialize
from softbins.operators.tallies import materialize_counts
from softbins.session import Limits


class PackedLayout(NamedTuple):
    """Describes how to explode rows of ``width`` feature values into one row per value."""

    width: int
    unpack: Callable[[DataFrame], DataFrame]


def count_on_own_edges(
    values: DataFrame,
    max_bins: int,
    by: Sequence[str],
    n_rows: int,
    num_classes: int | None = None,
    weight: str | None = None,
    n_values: int | None = None,
    packing: PackedLayout | None = None,
) -> ContingencyTable:
    """Build a contingency table of labelled values using each group's ``equi_frequency_edges``.

    No group may exceed ``n_rows`` rows. ``weight`` optionally names a frequency weight column.
    ``n_values`` is a known upper bound on the total rows across groups and features, which avoids
    a count. With ``packing`` the input holds vectors, and each task unpacks a bounded share.
    """
    binned = materialize(
        cells_and_edges(
            values, max_bins, [*by, "feature"], n_rows, weight, n_values, packing
        )
    ).df
    edges = binned.filter("is_edge").withColumnsRenamed({"bin": "pos", "value": "edge"})
    grid = Grid.of_edges(edges, by, min(max_bins, n_rows) + 1)
    return ContingencyTable(
        grid, binned.filter("NOT is_edge").drop("is_edge", "value"), num_classes
    )


def cells_and_edges(
    values: DataFrame,
    max_bins: int,
    keys: Sequence[str],
    n_rows: int,
    weight: str | None = None,
    n_values: int | None = None,
    packing: PackedLayout | None = None,
) -> DataFrame:
    """Return the non-empty cells and the bins' upper edges as ``keys, bin, is_edge, label, n, value``.

    Groups of up to half a task's row limit are shuffled directly. Larger ones are pre-aggregated.
    """
    limits = Limits.of(values.sparkSession)
    # Several groups can hash to the same partition, so each must be well below the per-task limit.
    max_rows = min(limits.task_rows, limits.sort_rows // 2)
    group_keys, width = (
        ([key for key in keys if key != "feature"], packing.width)
        if packing
        else (keys, 1)
    )
    if n_values is None:
        n_values = values.count() * width

    def unpack_values(df: DataFrame, n_output_rows: int) -> DataFrame:
        return (
            packing.unpack(repartition_for_explode(df, n_output_rows))
            if packing
            else df
        )

    large_groups = None
    if n_rows > max_rows:
        large_groups = materialize(
            values.groupBy(*group_keys).count().filter(col("count") > max_rows),
            n_rows=F.sum("count"),
        )
    if large_groups is None or not large_groups.n_rows:
        return _cells_and_edges_unsliced(
            unpack_values(values, n_values), max_bins, keys, weight, n_values
        )

    n_large_group_values = large_groups.stats["n_rows"] * width
    small_group_values = unpack_values(
        large_groups.attach(values, group_keys, "anti"), n_values - n_large_group_values
    )
    small_group_result = _cells_and_edges_unsliced(
        small_group_values, max_bins, keys, weight, n_values - n_large_group_values
    )
    large_group_values = unpack_values(
        large_groups.attach(values, group_keys, "semi"), n_large_group_values
    )
    counts = materialize_counts(
        large_group_values, [*keys, "value", "label"], "count", weight
    )
    sliced = with_slices(counts.df, keys, "value", min(n_rows, counts.n_rows), max_rows)
    compute_bins = (
        _cells_and_edges_sliced
        if SLICE in sliced.columns
        else _cells_and_edges_unsliced
    )
    return small_group_result.unionByName(
        compute_bins(sliced, max_bins, keys, "count", counts.n_rows)
    )


def _cells_and_edges_unsliced(
    values: DataFrame,
    max_bins: int,
    keys: Sequence[str],
    weight: str | None,
    n_values: int,
) -> DataFrame:
    """Compute ``cells_and_edges`` for groups that each fit in a task, using one shuffle to count and sort."""
    return _assign_bins_by_sort(
        _union_values_and_edges(
            _class_counts_with_gaps(
                dealt_by(values, keys, n_values), max_bins, keys, weight
            ),
            keys,
        ),
        keys,
    )


def _cells_and_edges_sliced(
    values: DataFrame,
    max_bins: int,
    keys: Sequence[str],
    weight: str | None,
    n_values: int,
) -> DataFrame:
    """Compute ``cells_and_edges`` for sliced groups."""
    partition_keys = [*keys, SLICE]
    aggregated = materialize(
        _aggregate_between_candidates(
            _class_counts_with_gaps(
                dealt_by(values, partition_keys, n_values), max_bins, keys, weight
            ),
            partition_keys,
        )
    )
    values_and_edges = with_slices(
        _union_values_and_edges(
            propagate_min_slack(aggregated.df, partition_keys), keys
        ),
        keys,
        "value",
        2 * aggregated.n_rows,
    )
    return _assign_bins_by_sort(
        dealt_by(
            values_and_edges, slice_keys(values_and_edges, keys), aggregated.n_rows
        ),
        keys,
    )


def _count_by_value_and_label(
    values: DataFrame, keys: Sequence[str], weight: str | None
) -> DataFrame:
    return values.groupBy(*keys, "value", "label").agg(
        (F.sum(weight) if weight else count("*")).alias("count")
    )


def _class_counts_with_gaps(
    values: DataFrame, max_bins: int, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Apply ``judge_gaps`` to counts by value and class. Only one row per value holds its total ``n``."""
    partition_keys = slice_keys(values, keys)
    value_window = Window.partitionBy(*partition_keys).orderBy("value")
    is_duplicate = lag("value").over(value_window) == col("value")
    n = when(is_duplicate, 0).otherwise(
        F.sum("count").over(value_window.rangeBetween(0, 0))
    )
    counts = _count_by_value_and_label(values, partition_keys, weight).withColumn(
        "n", n
    )
    return judge_gaps(
        with_running_aggregates(counts, keys, "value", **RANKS),
        partition_keys,
        lit(max_bins),
    )


def _aggregate_between_candidates(
    gaps: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Aggregate the values between consecutive edge candidates into one row per class."""
    last_candidate = F.max(when(expr(MAY_HOLD_EDGE), col("value"))).over(
        Window.partitionBy(*partition_keys).orderBy("value")
    )
    gap_cols = [
        column
        for column in gaps.columns
        if column not in (*partition_keys, "value", "label", "count")
    ]
    return (
        gaps.withColumn("anchor", last_candidate)
        .groupBy(*partition_keys, "anchor", expr("value = anchor"), "label")
        .agg(
            F.max("value").alias("value"),
            F.sum("count").alias("count"),
            *(
                F.max(when(expr(MAY_HOLD_EDGE), col(name))).alias(name)
                for name in gap_cols
            ),
        )
    )


def _union_values_and_edges(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the value counts and distinct edges as ``keys, value, is_edge, label, n``."""
    exploded = gaps.select(
        *keys,
        "label",
        "count",
        posexplode(array("value", *edge_columns_for_value())).alias("i", "value"),
    )
    return (
        exploded.dropna(subset="value")
        .groupBy(
            *keys,
            "value",
            expr("i > 0").alias("is_edge"),
            expr("if(i = 0, label, NULL)").alias("label"),
        )
        .agg(F.sum("count").alias("n"))
    )


def _assign_bins_by_sort(values_and_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign bins by counting preceding edges. Edges sort after equal values, so bins are right-closed."""
    binned = with_running_aggregates(
        values_and_edges,
        keys,
        ["value", "is_edge"],
        bin=RunningAggregate("sum", "int(is_edge)", "before"),
    )
    cells = binned.groupBy(*keys, expr("int(bin)").alias("bin"), "is_edge", "label")
    return cells.agg(F.sum("n").alias("n"), F.max("value").alias("value"))
