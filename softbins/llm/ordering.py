"""Global sorting and row numbering without sending the whole table, or any single key, to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from softbins.operators.ordered import RunningAggregate, with_local_running_aggregates
from softbins.operators.pinned import materialize, stage_as_parquet

POSITION_COLUMN = "_softbins_place"

_SPLIT_COLUMN = "_softbins_split"
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def sort_across_partitions(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally. The input partition id is added to the range key so a hot key spans multiple partitions."""
    with_split_df = df.withColumn(_SPLIT_COLUMN, spark_partition_id())
    return (
        with_split_df.repartitionByRange(*sort_cols, _SPLIT_COLUMN)
        .sortWithinPartitions(*sort_cols)
        .drop(_SPLIT_COLUMN)
    )


def with_sort_positions(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and add an increasing position with gaps only between partitions. Write the result once before reuse."""
    return sort_across_partitions(df, *sort_cols).withColumn(
        POSITION_COLUMN, monotonically_increasing_id()
    )


def with_contiguous_index(
    staged_df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert staged sort positions to a contiguous, zero-based index in ``output_col``.

    The index restarts per ``by`` group (the leading sort columns). The only window runs over per-partition counts.
    """
    with_partition_df = staged_df.withColumn(
        "_part", shiftright(POSITION_COLUMN, _ROW_BITS)
    )
    counts_df = with_partition_df.groupBy(*by, "_part").agg(
        count("*").alias("n"), F.min(POSITION_COLUMN).alias("first")
    )
    cumulative_df = with_local_running_aggregates(
        counts_df, by, "_part", before=RunningAggregate("sum", "n", "before")
    )
    offsets = materialize(
        cumulative_df.select(*by, "_part", expr("first - before AS _gap"))
    )
    indexed_df = offsets.attach(
        with_partition_df, [*by, "_part"], skewed=False
    ).withColumn(output_col, col(POSITION_COLUMN) - col("_gap"))
    return indexed_df.drop(POSITION_COLUMN, "_part", "_gap")


def assign_blocks(
    df: DataFrame, output_col: str, block_size: int, *sort_cols: Column | str
) -> DataFrame:
    """Stage the sorted rows and add ``output_col``, a zero-based block id that increments every ``block_size`` rows."""
    return with_contiguous_index(
        stage_as_parquet(with_sort_positions(df, *sort_cols)), output_col
    ).withColumn(output_col, expr(f"{output_col} div {block_size}"))
