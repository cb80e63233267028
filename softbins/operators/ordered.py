"""Running aggregates over groups that may be far too large for one task.

A plain window sorts an entire group in one task. Here an oversized group is range-partitioned
into slices. Each slice is aggregated independently, and a second window over one summary row
per slice provides the offsets from the other slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lit, xxhash64

from softbins.operators.pinned import materialize
from softbins.session import SLICES_PER_TASK, Limits

SLICE = "slice"
# Slice ID for groups that don't need slicing. Slices of other groups are numbered from 1.
UNSLICED = 0

# Together these bound the sample collected for a group, regardless of the group's size.
_MAX_SLICES_PER_GROUP = 50_000
_SAMPLES_PER_SLICE = 32
# A task can shuffle this many rows in less memory than a chain of sorts needs for one row.
_SHUFFLE_ROWS_PER_SORT_ROW = 8
# Spark evaluates a frame that ends at the last row in quadratic time, so "after" sorts descending.
_WINDOW_FRAMES = {
    "before": ("ASC", "UNBOUNDED PRECEDING AND 1 PRECEDING"),
    "through": ("ASC", "UNBOUNDED PRECEDING AND CURRENT ROW"),
    "after": ("DESC", "UNBOUNDED PRECEDING AND 1 PRECEDING"),
    "whole": ("ASC", "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"),
}
_MERGE_EXPRS = {"sum": "{} + {}", "min": "least({}, {})", "max": "greatest({}, {})"}


class RunningAggregate(NamedTuple):
    """A window aggregate of a SQL expression, with a frame relative to the current row."""

    aggregate: Literal["sum", "min", "max"]
    expression: str
    frame: Literal["before", "through", "after", "whole"]


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    largest = rows.groupBy(*keys).count().select("count").orderBy(desc("count")).first()
    return largest["count"] if largest else 0


def dealt_by(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` so that each task sorts or aggregates a bounded share of ``n_rows``.

    By default Spark starts with a fixed partition count and coalesces by compressed size, which is
    a poor estimate of the memory a chain of sorts needs. An explicit count is not coalesced.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(n_rows / Limits.of(spark).sort_rows)
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_for_explode(rows: DataFrame, n_values: int) -> DataFrame:
    """Repartition to bound each task's output before exploding to ``n_values`` rows and shuffling.

    A task buffers everything it writes to a wide shuffle, and an input split of vectors is many
    times larger once exploded. The input is returned unchanged if the share per core is small enough.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(
        n_values / (_SHUFFLE_ROWS_PER_SORT_ROW * Limits.of(spark).sort_rows)
    )
    return (
        rows.repartition(n_partitions)
        if n_partitions > spark.sparkContext.defaultParallelism
        else rows
    )


def count_below(
    rows: DataFrame, array_col: str, value_col: str, output_col: str, longest: int
) -> DataFrame:
    """Add ``output_col``: the number of elements in the sorted ``array_col`` less than ``value_col``.

    This is a binary search unrolled into one projection per step, so it stays in generated code.
    No array may be longer than ``longest``.
    """
    rows = rows.withColumn(output_col, lit(0))
    for bit in reversed(range(longest.bit_length())):
        probe = f"get({array_col}, {output_col} + {2**bit - 1})"
        rows = rows.withColumn(
            output_col, expr(f"{output_col} + if({probe} < `{value_col}`, {2**bit}, 0)")
        )
    # The explode blocks predicate pushdown, which would double a later filter's size at each step.
    return rows.withColumn(output_col, explode(array(output_col)))


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    longest: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a ``slice`` column if a group is too large for one task; otherwise return ``rows`` unchanged.

    A slice has a bounded number of distinct ``order`` values, and no group may exceed ``longest``
    rows. The boundaries are quantiles of a hash-based sample, so they adapt to any distribution.
    ``max_rows`` lowers the group size threshold for slicing.
    """
    limits = Limits.of(rows.sparkSession)
    limits = replace(
        limits, task_rows=min(limits.task_rows, max_rows or limits.task_rows)
    )
    if longest <= limits.task_rows:
        return rows
    slice_rows = max(limits.slice_rows, longest // _MAX_SLICES_PER_GROUP)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    pivots_expr = f"filter(sort_array(collect_set(`{order}`)), (_, i) -> (i + 1) % {samples_per_slice} = 0) AS pivots"
    pivots = materialize(
        rows.filter(xxhash64(*keys, order) % (slice_rows // samples_per_slice) == 0)
        .groupBy(*keys)
        .agg(expr(pivots_expr))
        .filter(f"size(pivots) >= {SLICES_PER_TASK}"),
        longest=expr("max(size(pivots))"),
    )
    if not pivots.n_rows:
        return rows
    if keys:
        rows = pivots.attach(rows, keys, "left")
    else:
        rows = rows.withColumn("pivots", pivots.df.scalar())
    sliced = count_below(rows, "pivots", order, SLICE, pivots.stats["longest"])
    return sliced.withColumn(
        SLICE, expr(f"if(pivots IS NULL, {UNSLICED}, {SLICE} + 1)")
    ).drop("pivots")


def slice_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys of task-sized partitions: ``keys``, plus the slice column if present."""
    return [*keys, SLICE] if SLICE in rows.columns else list(keys)


def with_local_running_aggregates(
    rows: DataFrame,
    partition_keys: Sequence[str],
    order: str | Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within window partitions that are known to fit in a task."""
    partition_clause = (
        "PARTITION BY " + ", ".join(f"`{column}`" for column in partition_keys)
        if partition_keys
        else ""
    )

    def build_window_expr(aggregate: str, expression: str, frame: str) -> str:
        direction, bounds = _WINDOW_FRAMES[frame]
        order_by = ", ".join(
            f"`{column}` {direction}"
            for column in ([order] if isinstance(order, str) else order)
        )
        window_expr = f"{aggregate}({expression}) OVER ({partition_clause} ORDER BY {order_by} ROWS BETWEEN {bounds})"
        return f"coalesce({window_expr}, 0)" if aggregate == "sum" else window_expr

    return rows.withColumns(
        {name: expr(build_window_expr(*spec)) for name, spec in columns.items()}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, sliced or not. An empty frame gives 0 for sum and null for min/max."""
    partition_keys = slice_keys(rows, keys)
    local_aggregates = with_local_running_aggregates(
        rows, partition_keys, order, **columns
    )
    if SLICE not in partition_keys:
        return local_aggregates

    total_exprs = []
    offset_specs = {}
    merge_exprs = {}
    for name, (aggregate, expression, frame) in columns.items():
        offset_col = f"carried_{name}"
        total_exprs.append(expr(f"{aggregate}({expression}) AS {offset_col}"))
        offset_specs[offset_col] = RunningAggregate(
            aggregate, offset_col, "before" if frame == "through" else frame
        )
        merge_exprs[name] = expr(
            offset_col
            if frame == "whole"
            else _MERGE_EXPRS[aggregate].format(name, offset_col)
        )
    offsets = with_local_running_aggregates(
        rows.groupBy(*partition_keys).agg(*total_exprs), keys, SLICE, **offset_specs
    )
    return (
        local_aggregates.join(offsets, partition_keys)
        .withColumns(merge_exprs)
        .drop(*offset_specs)
    )


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order: str, output_col: str, longest: int
) -> DataFrame:
    """Add ``output_col``: each row's zero-based index within its group."""
    sliced = with_slices(rows, keys, order, longest)
    indexed = with_running_aggregates(
        sliced, keys, order, **{output_col: RunningAggregate("sum", "1", "before")}
    )
    return indexed.withColumn(
        output_col, col(output_col).cast(position_type(longest))
    ).drop(SLICE)


def position_type(longest: int) -> str:
    """Return a SQL type for list indices that can hold the sum of two without overflow."""
    return "int" if longest < 2**30 else "bigint"
