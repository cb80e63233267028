"""Top-down split search that derives fuzzy set peaks from a contingency table.

Counts are grouped into blocks of adjacent bins. Nodes with too many cells for a single task use a
distributed, level-by-level search: each block is summarized, then its candidate splits are scored
against the summaries of the other blocks, without moving the blocks. Once a node fits in a task,
that task searches its entire subtree, which avoids a Spark job per remaining level. Tasks only
receive aggregated counts, never raw rows. ``scoring`` exposes each step as a DataFrame operator.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    expr,
    floor,
    inline_outer,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from softbins.functions.blocks import (
    find_block_candidates,
    summarize_block,
    find_subtree_splits,
)
from softbins.functions.kernels import TIE
from softbins.operators.contingency import ContingencyTable
from softbins.operators.grid import Grid
from softbins.operators.ordered import (
    RunningAggregate,
    with_row_index,
    position_type,
    with_local_running_aggregates,
)
from softbins.operators.pinned import MaterializedTable, materialize
from softbins.session import Limits, max_tasks

_SPLIT_SCHEMA = "k bigint, depth int, lo bigint, hi bigint, gain double, threshold double, edge double"
_SUMMARY_CELL_SCHEMA = "bin bigint, class bigint, n double, edge double"
_CANDIDATE_SCHEMA = f"start bigint, outline array<struct<{_SUMMARY_CELL_SCHEMA}>>, k bigint, entropy double, gain double, threshold double"
_BLOCK_EXPR = "struct(start, stop, edges, cells)"
_CELLS_EXPR = "collect_list(struct(bin, xxhash64(label) AS class, n)) AS cells"

# The search is compute-heavy relative to its input, so size tasks by cell count rather than bytes.
_CELLS_PER_TASK = 50_000


def recursive_splits(
    table: ContingencyTable,
    min_ratio: float | Column = 0.0,
    min_gain: float | Column = 1e-6,
    crisp: bool = False,
) -> DataFrame:
    """Recursively split each feature's bins until the minimum description length (MDL) test fails.

    Returns one row per accepted split: ``keys, k, depth, lo, hi, gain, threshold, edge``.

    The fuzzy search starts from all bins below the one that ends at the last edge. It scores a
    split with its peak at edge ``k - 1`` and reports edge ``k``. If ``crisp`` is set, the classical
    search runs over all bins and the cut point is edge ``k - 1``.

    Both sides of a split must exceed ``min_ratio`` of the feature's rows, and its gain must
    exceed ``min_gain``. Either threshold may be an expression over the key columns.
    """
    root_columns = {
        "depth": expr("0"),
        "lo": expr("0"),
        "hi": expr("n_edges + 1" if crisp else "n_edges - 1"),
        "min_gain": lit(min_gain),
        "crisp": lit(crisp),
    }
    max_bins = max(
        Limits.of(table.counts.sparkSession).task_rows // max(table.n_classes, 1), 1
    )
    if table.grid.longest < max_bins and not table.grid.is_paged:
        splits = _flat_map_nodes(
            _single_block_features(table, min_ratio).withColumns(root_columns),
            find_subtree_splits,
            _SPLIT_SCHEMA,
            table.grid.keys,
        )
    else:
        roots = table.grid.extents.df.withColumns(root_columns).select(
            *table.grid.keys, *root_columns
        )
        splits = _search_by_level(
            table, table.with_min_rows(roots, min_ratio), max_bins
        )
    return splits.withColumns(
        {
            name: col(name).cast(position_type(table.grid.longest))
            for name in ("k", "lo", "hi")
        }
    )


def partition_cores(
    table: ContingencyTable,
    min_ratio: float | Column = 0.0,
    min_gain: float | Column = 1e-6,
) -> DataFrame:
    """Return the peaks of each feature's fuzzy sets: ``keys, cores``.

    The peaks are the first edge, the edge of each accepted split and the last edge. A feature with
    no accepted split is discarded and gets an empty list.
    """
    keys = list(table.grid.keys)
    splits = recursive_splits(table, min_ratio, min_gain)
    peaks = splits.groupBy(*keys).agg(expr("sort_array(collect_list(edge)) AS peaks"))
    cores = expr(
        "coalesce(concat(array(first_edge), peaks, array(last_edge)), array()) AS cores"
    )
    return table.grid.extents.df.join(peaks.hint("merge"), keys, "left").select(
        *keys, cores
    )


def crisp_cuts(
    table: ContingencyTable, min_ratio: float = 0.0, min_gain: float = 1e-6
) -> DataFrame:
    """Return the classical (crisp) MDL cut points: ``keys, pos, cut``."""
    keys = table.grid.keys
    splits = materialize(recursive_splits(table, min_ratio, min_gain, crisp=True))
    return with_row_index(splits.df, keys, "k", "pos", splits.n_rows).select(
        *keys, "pos", expr("edge AS cut")
    )


def _single_block_features(
    table: ContingencyTable, min_ratio: float | Column
) -> DataFrame:
    """Return one row per feature with all its bins in one block. The caller must check that it fits in a task."""
    keys = list(table.grid.keys)
    counts = table.counts if table.num_classes else table.saved.df
    min_rows = floor(F.sum("n") * min_ratio).alias("min_rows")
    cells = (
        counts.repartition(_n_tasks(table), *keys)
        .groupBy(*keys)
        .agg(expr(_CELLS_EXPR), min_rows)
    )
    edges = table.grid.pages.df.withColumnRenamed("points", "edges")
    return (
        cells.join(edges.hint("merge"), keys)
        .selectExpr(
            "*", "size(edges) AS n_edges", "0 AS start", "size(edges) + 1 AS stop"
        )
        .selectExpr("*", f"array({_BLOCK_EXPR}) AS blocks")
    )


def _search_by_level(
    table: ContingencyTable, roots: DataFrame, max_bins: int
) -> DataFrame:
    """Split nodes with more than ``max_bins`` bins level by level, then search each remaining subtree in one task."""
    grid, node_columns = table.grid, roots.columns
    blocks = materialize(_split_into_blocks(table, min(max_bins, grid.page_size))).df
    is_wide = expr(f"hi - lo > {max_bins}")

    def get_child_nodes(splits: DataFrame) -> DataFrame:
        children = splits.selectExpr(
            "*", "explode(array(struct(lo, k AS hi), struct(k AS lo, hi))) AS half"
        )
        child_summary = expr(
            "filter(outline, stand_in -> half.lo <= stand_in.bin AND stand_in.bin < half.hi)"
        )
        child_columns = {
            "depth": expr("depth + 1"),
            "lo": expr("half.lo"),
            "hi": expr("half.hi"),
            "outline": child_summary,
        }
        return children.withColumns(child_columns).select(*node_columns, "outline")

    # Checkpoint the accepted splits once per level and derive the next level from that checkpoint.
    root_level = materialize(roots, n_wide=count_if(is_wide))
    splits_by_level = []
    nodes = root_level.df
    n_wide = root_level.stats["n_wide"]
    level = (
        _with_node_summaries(
            replace(root_level, df=root_level.df.where(is_wide)), blocks, grid
        )
        if n_wide
        else root_level
    )
    while n_wide:
        wide_split_count = count_if(expr(f"greatest(k - lo, hi - k) > {max_bins}"))
        level = materialize(
            _accepted_splits(level, blocks, grid), n_wide=wide_split_count
        )
        splits_by_level.append(level.df)
        level, n_wide = (
            replace(level, df=get_child_nodes(level.df).where(is_wide)),
            level.stats["n_wide"],
        )
    if splits_by_level:
        nodes = nodes.unionByName(
            get_child_nodes(reduce(DataFrame.unionByName, splits_by_level)).drop(
                "outline"
            )
        )

    node_blocks = _join_overlapping_blocks(
        materialize(nodes.where(~is_wide)), blocks, grid
    )
    grouped_blocks = node_blocks.repartition(_n_tasks(table), *node_columns).groupBy(
        *node_columns
    )
    splits = _flat_map_nodes(
        grouped_blocks.agg(expr(f"collect_list({_BLOCK_EXPR}) AS blocks")),
        find_subtree_splits,
        _SPLIT_SCHEMA,
        grid.keys,
    )
    if splits_by_level:
        edge = expr(
            "filter(outline, stand_in -> stand_in.bin = if(crisp, k - 1, k))[0].edge"
        )
        wide_node_splits = reduce(DataFrame.unionByName, splits_by_level).withColumn(
            "edge", edge
        )
        splits = splits.unionByName(wide_node_splits.select(*splits.columns))
    return splits


def _split_into_blocks(table: ContingencyTable, block_size: int) -> DataFrame:
    """Split the table into blocks of up to ``block_size`` bins that don't cross grid page boundaries."""
    keys = list(table.grid.keys)
    page_size = table.grid.page_size
    length_expr = f"least({block_size}, {page_size} - start % {page_size})"
    starts_expr = f"explode(sequence({table.grid.page_start}, {table.grid.page_start} + size(points) - 1, {block_size}))"
    edges = (
        table.grid.pages.df.selectExpr("*", f"{starts_expr} AS start")
        .where(f"start div {page_size} = page")
        .select(
            *keys,
            "start",
            expr(f"slice(points, start % {page_size} + 1, {length_expr}) AS edges"),
        )
    )
    counts = table.saved.df.selectExpr(
        "*", f"bin - bin % {page_size} % {block_size} AS start"
    )
    cells = (
        counts.repartition(_n_tasks(table), *keys, "start")
        .groupBy(*keys, "start")
        .agg(expr(_CELLS_EXPR))
    )
    return cells.join(edges, [*keys, "start"], "full").withColumns(
        {
            "page": expr(f"int(start div {page_size})"),
            "stop": expr(f"start + {length_expr}"),
            "edges": expr("coalesce(edges, array())"),
            "cells": expr("coalesce(cells, array())"),
        }
    )


def _join_overlapping_blocks(
    nodes: MaterializedTable, blocks: DataFrame, grid: Grid
) -> DataFrame:
    """Return one row per (node, block) pair with overlapping bin ranges."""
    pages_expr = f"explode(sequence(int(lo div {grid.page_size}), int((hi - 1) div {grid.page_size}))) AS page"
    non_empty_nodes = nodes.df.where("lo < hi")
    if nodes.is_small:
        joined = nodes.reduced_to(non_empty_nodes).attach(blocks, grid.keys)
    else:
        joined = blocks.join(
            non_empty_nodes.selectExpr("*", pages_expr).hint("merge"),
            [*grid.keys, "page"],
        )
    return joined.where("start < hi AND lo < stop").selectExpr(
        "*", f"array({_BLOCK_EXPR}) AS blocks"
    )


def _with_node_summaries(
    nodes: MaterializedTable, blocks: DataFrame, grid: Grid
) -> MaterializedTable:
    node_columns = nodes.df.columns
    summary_cells = _flat_map_nodes(
        _join_overlapping_blocks(nodes, blocks, grid),
        summarize_block,
        _SUMMARY_CELL_SCHEMA,
        node_columns,
    )
    return materialize(
        summary_cells.groupBy(*node_columns).agg(
            expr("collect_list(struct(bin, class, n, edge)) AS outline")
        )
    )


def _accepted_splits(
    nodes: MaterializedTable, blocks: DataFrame, grid: Grid
) -> DataFrame:
    """Return the summarized nodes whose best split passes the MDL test.

    Adds ``k, gain, threshold`` and splits the summary in ``outline`` at ``k``.
    """
    node_columns = nodes.df.drop("outline").columns
    candidates = _flat_map_nodes(
        _join_overlapping_blocks(nodes, blocks, grid),
        find_block_candidates,
        _CANDIDATE_SCHEMA,
        node_columns,
    )
    other_summaries_expr = (
        "flatten(filter(blocks, block -> block.start != best.start).outline)"
    )
    return (
        with_local_running_aggregates(
            candidates,
            [*grid.keys, "lo"],
            "k",
            lowest=RunningAggregate("min", "entropy", "whole"),
        )
        .groupBy(*node_columns)
        .agg(
            expr(
                f"min(struct(k, gain, threshold, start, outline)) FILTER (WHERE entropy <= lowest + {TIE}) AS best"
            ),
            expr(
                "collect_list(struct(start, outline)) FILTER (WHERE k IS NULL) AS blocks"
            ),
        )
        .select(
            *node_columns,
            "best.k",
            "best.gain",
            "best.threshold",
            expr(f"concat({other_summaries_expr}, best.outline) AS outline"),
        )
        .where("gain > min_gain AND gain >= threshold")
    )


def _flat_map_nodes(
    nodes: DataFrame,
    func: Callable[[pa.StructScalar], list],
    schema: str,
    keep: list[str] | tuple[str, ...],
) -> DataFrame:
    """Apply a function from ``functions.blocks`` to each row and explode the results."""
    result_type = DataType.fromDDL(f"array<struct<{schema}>>")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def search(batch: pa.Array) -> pa.Array:
        return pa.array([func(node) for node in batch], arrow_type)

    input_columns = {
        "depth",
        "lo",
        "hi",
        "min_rows",
        "min_gain",
        "crisp",
        "blocks",
        "outline",
    } & set(nodes.columns)
    # Use `inline_outer` because `inline` adds a filter that would evaluate the UDF twice.
    return nodes.select(
        *keep, inline_outer(search(struct(*sorted(input_columns))))
    ).dropna(subset=schema.split()[0])


def _n_tasks(table: ContingencyTable) -> int:
    spark = table.counts.sparkSession
    n_cells = table.grid.pages.n_bytes // 8 * table.n_classes
    return max(
        min(n_cells // _CELLS_PER_TASK + 1, max_tasks(spark)),
        n_cells // Limits.of(spark).sort_rows,
    )
