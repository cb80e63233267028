"""Candidate bin edges: the positions at which a fit may place a fuzzy set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from softbins.functions.numeric import as_double, is_finite, midpoint
from softbins.functions.splits import LIST_FIELDS, edges_or_value_counts
from softbins.operators.grid import Grid
from softbins.operators.ordered import (
    SLICE,
    RunningAggregate,
    dealt_by,
    max_group_size,
    with_row_index,
    with_running_aggregates,
    with_local_running_aggregates,
    slice_keys,
    with_slices,
)
from softbins.operators.pinned import materialize
from softbins.operators.tallies import materialize_counts
from softbins.operators.values import finite_values
from softbins.session import Limits, max_tasks
from softbins.settings import EQUI_WIDTH, canonical_name, require_in_range

# By default a task may hold 400 MB of value counts: three times a 128 MiB split, or 44 million distinct doubles.
_TALLY_BYTES_PER_TASK_ROW = 400
# The rank error of an approximate quantile is at most the row count divided by this number.
_QUANTILE_ACCURACY = 10_000
_EDGES_PER_BLOCK = 2**16

# ``n`` is a value's frequency. Extra rows for the same value with ``n = 0`` don't affect the ranks.
RANKS = {
    "index": RunningAggregate("sum", "int(n > 0)", "before"),
    "previous": RunningAggregate("max", "if(n > 0, value, NULL)", "before"),
    "below": RunningAggregate("sum", "n", "before"),
    "total": RunningAggregate("sum", "n", "whole"),
}
_IS_CUT = "n > 0 AND coalesce(due - index >= lowest, true)"
# Cuts carried over from earlier slices can only fall in the first `due` gaps of a slice, so only
# values matching this predicate need the minimum slack propagated across slices.
MAY_HOLD_EDGE = f"{_IS_CUT} OR place <= due OR is_last"


def candidate_edges(
    rows: DataFrame,
    strategy: str,
    max_bins: int | Column,
    categorical: Sequence[int] = (),
    *,
    by: Sequence[str] = (),
    shard_by: Sequence[str] | None = None,
    drawn: Column | bool = True,
    n_rows: int | None = None,
    shard_rows: int | None = None,
) -> Grid:
    """Compute candidate edges for each continuous feature and ``by`` group using the given strategy.

    Args:
        rows: A DataFrame with equal-length vectors in ``features``.
        strategy: ``EquiFreqPerPartition`` or ``EquiWidth``.
        max_bins: The maximum number of bins: an integer, or an expression over the ``by`` columns.
        categorical: Indices of the categorical features, which are excluded.
        by: Grouping columns that identify each model.
        shard_by: Columns that identify the equal-frequency shards; ``None`` to use the input splits.
        drawn: A predicate selecting the sampled rows from which edges are computed.
        n_rows: An upper bound on the row count per group, if known. Avoids computing it.
        shard_rows: An upper bound on the row count per shard, if known. May avoid an extra pass.
    """
    is_uniform = canonical_name("strategy", strategy) == EQUI_WIDTH
    rows = rows.withColumn("drawn", lit(drawn))
    if shard_by is None and not is_uniform:
        return split_frequency_edges(
            rows.filter("drawn"), max_bins, categorical, by, n_rows
        )
    values = finite_values(rows, [*by, *(shard_by or ()), "drawn"], categorical)
    if not is_uniform:
        return equi_frequency_edges(
            values.filter("drawn"), max_bins, by, shard_by, n_rows, shard_rows
        )
    n_bins = max_bins if isinstance(max_bins, int) else n_rows
    return Grid.of_edges(
        equi_width_edges(values, max_bins, by, col("drawn")), by, n_bins and n_bins + 1
    )


def equi_width_edges(
    values: DataFrame,
    max_bins: int | Column,
    by: Sequence[str] = (),
    drawn: Column | None = None,
) -> DataFrame:
    """Compute evenly spaced edges over the range of the ``drawn`` sample: ``by, feature, pos, edge``.

    The bin count is the number of values, sampled or not, capped at ``max_bins``.
    """
    value = col("value") if drawn is None else when(drawn, col("value"))
    ranges = values.groupBy(*by, "feature").agg(
        count("*").alias("n_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    repartition = isinstance(max_bins, Column) or max_bins > _EDGES_PER_BLOCK
    return spaced_edges(
        ranges, least(_max_bins_column(max_bins), col("n_rows")), by, repartition
    )


def spaced_edges(
    ranges: DataFrame,
    n_bins: int | Column,
    by: Sequence[str] = (),
    repartition: bool = False,
) -> DataFrame:
    """Split each range from ``min_value`` to ``max_value`` into equal-width bins.

    The last edge is exactly the maximum, and a constant feature gets two identical edges. A reversed
    range raises an error. Edges are generated in blocks; set ``repartition`` for long edge lists to
    distribute the blocks across all tasks.
    """
    last_pos_sql = """CASE WHEN min_value < max_value THEN int(n_bins) WHEN min_value = max_value THEN 1
                   ELSE raise_error('the maximum of a range is below its minimum') END"""
    edge_sql = """CASE WHEN pos = last_pos THEN max_value
                   WHEN max_value - min_value < double('inf')
                   THEN min_value + (max_value - min_value) / last_pos * pos
                   ELSE min_value * (1 - pos / last_pos) + max_value * (pos / last_pos) END"""
    blocks = (
        ranges.filter("min_value IS NOT NULL")
        .withColumn("n_bins", _max_bins_column(n_bins))
        .selectExpr("*", f"{last_pos_sql} AS last_pos")
        .selectExpr("*", f"explode(sequence(0, last_pos, {_EDGES_PER_BLOCK})) AS start")
    )
    pos_sql = f"explode(sequence(start, start + least(last_pos - start, {_EDGES_PER_BLOCK - 1}))) AS pos"
    partitioned = (
        blocks.repartition(max_tasks(ranges.sparkSession), *by, "feature", "start")
        if repartition
        else blocks
    )
    return partitioned.selectExpr("*", pos_sql).select(
        *by, "feature", "pos", expr(f"{edge_sql} AS edge")
    )


def equi_frequency_edges(
    values: DataFrame,
    max_bins: int | Column,
    by: Sequence[str] = (),
    shard_by: Sequence[str] = (),
    n_rows: int | None = None,
    shard_rows: int | None = None,
) -> Grid:
    """Compute exact equal-frequency edges per shard and return their union.

    A shard's edges are its minimum, its maximum and midpoints between adjacent distinct values.
    In ascending order, a gap is cut when the target cut count at its middle rank exceeds the number
    of cuts so far. These aren't quantiles: after a very frequent value, every gap is cut until the
    target is reached. A shard with fewer rows than bins has every gap cut, so ``max_bins`` needs no cap.
    """
    n_bins = _max_bins_column(max_bins)
    if n_rows is None:
        n_rows = max_group_size(values, [*by, "feature"])
    max_edges = 2 * n_rows
    if not shard_by and isinstance(max_bins, int):
        max_edges = min(max_edges, max_bins + 1)
    ranked = rank_values(values, by, shard_by, shard_rows or n_rows, all_rows=n_rows)
    return Grid.of_points(cut_ranked_values(ranked, n_bins), "edge", by, max_edges)


def rank_values(
    values: DataFrame,
    by: Sequence[str],
    shard_by: Sequence[str],
    n_rows: int,
    weight: str | None = None,
    all_rows: int | None = None,
    n_budgets: int = 1,
) -> DataFrame:
    """Rank the distinct values per shard and feature, given at most ``n_rows`` values in each.

    Returns one row per distinct value with its ``index``, the ``previous`` value, its frequency ``n``,
    the count of values ``below`` it and the ``total`` count. Each input row counts ``weight`` times.

    ``all_rows`` bounds the row count across all shards, if ``n_rows`` doesn't. For large inputs, the
    value counts are materialized and their size determines the number of sort tasks, allowing for
    each value to be evaluated against ``n_budgets`` bin limits downstream.
    """
    shard_cols = {"shard_key": struct(*shard_by)} if shard_by else {}
    keys = [*by, "feature", *shard_cols]
    sort_rows = Limits.of(values.sparkSession).sort_rows
    if (all_rows or n_rows) <= sort_rows:
        count_expr = F.sum(weight) if weight else count("*")
        value_counts = (
            values.withColumns(shard_cols)
            .groupBy(*keys, "value")
            .agg(count_expr.alias("n"))
        )
        return with_running_aggregates(
            with_slices(value_counts, keys, "value", n_rows), keys, "value", **RANKS
        )
    materialized = materialize_counts(
        values, list(dict.fromkeys([*by, "feature", *shard_by, "value"])), "n", weight
    )
    value_counts = materialized.df.withColumns(shard_cols).select(*keys, "value", "n")
    # Hash partitioning can put several slices in one task, so keep each well below the per-task limit.
    sliced = with_slices(
        value_counts, keys, "value", n_rows, sort_rows // (2 * n_budgets)
    )
    return with_running_aggregates(
        dealt_by(sliced, slice_keys(sliced, keys), materialized.n_rows * n_budgets),
        keys,
        "value",
        **RANKS,
    )


def cut_ranked_values(ranked: DataFrame, n_bins: Column) -> DataFrame:
    """Compute each shard's equal-frequency edges from the output of ``rank_values``.

    The resulting ``edge`` column may contain duplicates. Any column added to ``ranked`` acts as an
    extra partition key, so several bin limits can share one sort.
    """
    partition_keys = [
        column for column in ranked.columns if column not in ("value", "n", *RANKS)
    ]
    gaps = judge_gaps(ranked, partition_keys, n_bins)
    if SLICE in partition_keys:
        gaps = propagate_min_slack(
            materialize(gaps.filter(MAY_HOLD_EDGE)).df, partition_keys
        )
    edge = explode(array(*edge_columns_for_value())).alias("edge")
    return (
        gaps.filter(f"{_IS_CUT} OR is_last")
        .select(*partition_keys, edge)
        .dropna(subset="edge")
    )


def judge_gaps(ranked: DataFrame, piece: Sequence[str], n_bins: Column) -> DataFrame:
    """Add the columns required by ``edge_columns_for_value`` to values that have the ``RANKS`` columns.

    ``piece`` lists the window partition keys. Sliced input also requires ``propagate_min_slack``.

    The cut count follows ``made[i] = min(made[i-1] + 1, due[i])``, where ``due`` is the target count.
    The gap below value ``i`` is therefore cut exactly when its slack ``due[i] - i`` sets no new minimum.
    """
    target_cuts_sql = "CASE WHEN n > 0 THEN if(below > 0, (n_bins * (2 * below + n) - 1) div (2 * total), 0) END AS due"
    return with_local_running_aggregates(
        ranked.withColumn("n_bins", n_bins).selectExpr(
            "*", target_cuts_sql, "n > 0 AND below + n = total AS is_last"
        ),
        piece,
        "value",
        lowest=RunningAggregate("min", "due - index", "before"),
        piece_lowest=RunningAggregate("min", "due - index", "whole"),
        place=RunningAggregate("sum", "int(n > 0)", "before"),
    )


def propagate_min_slack(gaps: DataFrame, piece: Sequence[str]) -> DataFrame:
    """Update each slice's running minimum slack to include the preceding slices."""
    shard_keys = [column for column in piece if column != SLICE]
    prefix_mins = with_local_running_aggregates(
        gaps.filter("place = 0"),
        shard_keys,
        SLICE,
        carried=RunningAggregate("min", "piece_lowest", "before"),
    )
    return gaps.join(prefix_mins.select(*piece, "carried"), list(piece)).withColumn(
        "lowest", least("lowest", "carried")
    )


def edge_columns_for_value() -> tuple[Column, Column]:
    """Return the two edge expressions for a row of ``judge_gaps`` output.

    The first is the shard minimum or the cut just below the value, and the second is the shard
    maximum. Each is null where it doesn't apply.
    """
    cut = when(expr(_IS_CUT), coalesce(midpoint("previous", "value"), "value"))
    return cut, expr("if(is_last, value, NULL)")


def split_frequency_edges(
    rows: DataFrame,
    max_bins: int | Column,
    categorical: Sequence[int] = (),
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> Grid:
    """Compute equal-frequency edges per physical input split and return their union.

    Each task counts the values in its own split, so only edges are materialized and shuffled, which
    isn't possible with a window function. A split whose distinct values exceed the per-task limit is
    treated as a shard, and Spark aggregates and sorts its partial counts. The result therefore
    depends on the input partitioning, but not on any resource limit.
    """
    max_bytes = _TALLY_BYTES_PER_TASK_ROW * Limits.of(rows.sparkSession).task_rows
    skipped = sorted(set(categorical))
    slice_exprs = [
        f"slice(features, {left + 2}, {right - left - 1})"
        for left, right in pairwise([-1, *skipped])
    ]
    slice_exprs.append(
        f"slice(features, {max(skipped, default=-1) + 2}, size(features))"
    )
    projected = rows.select(
        *by,
        _max_bins_column(max_bins).cast("bigint").alias("n_bins"),
        expr(f"concat({', '.join(slice_exprs)}) AS features"),
    )
    schema = StructType(
        [*projected.schema[: len(by)], *StructType.fromDDL(LIST_FIELDS)]
    )
    mapped = projected.mapInArrow(
        partial(edges_or_value_counts, by=by, skipped=skipped, max_bytes=max_bytes),
        schema,
    )
    # Ranking scans its input several times, and a value must be in the same split each time.
    split_results = materialize(
        mapped.withColumn("shard_key", spark_partition_id()),
        n_left=expr("sum(array_size(counts))"),
    )
    points = split_results.df.filter("counts IS NULL").select(
        *by, "feature", explode("values").alias("edge")
    )
    if split_results.stats["n_left"]:
        inline_expr = inline(arrays_zip("values", "counts")).alias("value", "n")
        partial_counts = split_results.df.filter("counts IS NOT NULL").select(
            *by, "shard_key", "feature", inline_expr
        )
        ranked = rank_values(
            partial_counts,
            [],
            [*by, "shard_key"],
            split_results.stats["n_left"],
            weight="n",
        )
        with_group_keys = ranked.select(
            "*", *(col("shard_key")[name].alias(name) for name in by)
        )
        with_n_bins = with_group_keys.withColumn(
            "n_bins", _max_bins_column(max_bins).cast("bigint")
        ).drop(*by)
        cuts = cut_ranked_values(with_n_bins, col("n_bins"))
        points = points.unionByName(
            cuts.select("shard_key.*", "feature", "edge").drop("shard_key")
        )
    return Grid.of_points(points, "edge", by, n_rows and 2 * n_rows)


def approx_frequency_edges(
    values: DataFrame, max_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate equal-frequency edges with a mergeable sketch: ``by, feature, pos, edge``.

    Runs in a single pass without sorting. The bin count is the number of values, capped at
    ``max_bins``, regardless of the number of shards. The outer edges are the exact minimum and
    maximum, every edge occurs in the data, and frequent values produce duplicate edges.
    """
    require_in_range("max_bins", max_bins)
    quantiles = [array(F.min("value")), array(F.max("value"))]
    if max_bins > 1:
        probabilities = ", ".join(f"{pos / max_bins!r}D" for pos in range(1, max_bins))
        quantiles.insert(
            1,
            expr(
                f"percentile_approx(value, array({probabilities}), {_QUANTILE_ACCURACY})"
            ),
        )
    return (
        values.groupBy(*by, "feature")
        .agg(
            concat(*quantiles).alias("edges"),
            expr(f"int(least(count(*), {max_bins})) AS n_bins"),
        )
        .selectExpr("*", "explode(sequence(0, n_bins)) AS pos")
        .select(
            *by, "feature", "pos", expr(f"edges[pos * {max_bins}L div n_bins] AS edge")
        )
    )


def merge_edges(edges: DataFrame, source_col: str) -> DataFrame:
    """Merge and deduplicate edge lists: ``feature, pos, edge, n_sources``.

    ``n_sources`` is the number of distinct non-null ``source_col`` values for each edge.
    Non-finite edges are dropped.
    """
    merged = materialize(
        edges.filter(is_finite("edge"))
        .groupBy("feature", as_double("edge").alias("edge"))
        .agg(count_distinct(source_col).cast("int").alias("n_sources"))
    )
    indexed = with_row_index(merged.df, ["feature"], "edge", "pos", merged.n_rows)
    return indexed.select("feature", "pos", "edge", "n_sources")


def _max_bins_column(max_bins: int | Column) -> Column:
    if not isinstance(max_bins, Column):
        require_in_range("max_bins", max_bins)
    return lit(max_bins)
