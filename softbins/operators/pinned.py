"""Materialized tables with size statistics, and size-based join strategy selection."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from softbins.session import (
    Limits,
    max_tasks,
    unique_temp_path,
    resolve,
    get_checkpoint_dir,
)
from softbins.sources.tables import write_table

_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class MaterializedTable:
    """A table that was computed once and saved to the shared directory, with its statistics.

    After ``reduced_to`` the sizes are upper bounds. ``release`` deletes the files written by
    ``materialize_as_table`` early; call it only after all derived tables have been materialized.
    """

    df: DataFrame
    n_rows: int
    n_bytes: int
    stats: dict[str, Any]
    release: Callable[[], object] = lambda: None

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        return self.n_bytes <= Limits.of(self.df.sparkSession).broadcast_bytes

    def attach(
        self,
        left_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        skewed: bool = True,
    ) -> DataFrame:
        """Join this table to ``left_df``, using a broadcast join if it is small and a shuffle join otherwise.

        The shuffle join detects and salts hot keys in ``left_df``, unless ``skewed`` is false.
        A stream's keys can't be counted in advance, so all of them are salted.
        """
        if self.is_small:
            return left_df.join(broadcast(self.df), list(on), how)
        if not skewed:
            return left_df.join(self.df.hint("merge"), list(on), how)
        if left_df.isStreaming:
            n_salts = lit(self._affordable_copies())
            return _salted_join(
                left_df.withColumn("ways", n_salts),
                self.df.withColumn("ways", n_salts),
                on,
                how,
            )
        hot_keys = broadcast(_find_hot_keys(left_df, on))
        return _salted_join(
            left_df.join(hot_keys, list(on), "left"),
            self.df.join(hot_keys, list(on), "left"),
            on,
            how,
        )

    def reduced_to(self, df: DataFrame) -> MaterializedTable:
        """Wrap a derived table no larger than this one, materializing it only if this one is too large to broadcast."""
        return replace(self, df=df) if self.is_small else materialize(df)

    def _affordable_copies(self) -> int:
        """Return the replication factor that keeps each task's share within the broadcast limit.

        The result is always at least the square root of the task count.
        """
        n_tasks = max_tasks(self.df.sparkSession)
        return max(
            n_tasks * Limits.of(self.df.sparkSession).broadcast_bytes // self.n_bytes,
            math.isqrt(n_tasks) + 1,
        )


def materialize(df: DataFrame, **stats: Column) -> MaterializedTable:
    """Checkpoint a table, computing its size and the given aggregates in the same pass."""
    get_checkpoint_dir(df.sparkSession)
    return _measure(df, lambda observed: observed.checkpoint(), stats)


def materialize_as_table(df: DataFrame, **stats: Column) -> MaterializedTable:
    """Like ``materialize``, but for a table that is joined back to tables derived from it.

    A checkpoint keeps Spark's size estimate, which multiplies with every join until planning
    stalls on the arithmetic. Writing the table resets the estimate to its actual size.
    """
    staging_dir, release = _create_staging_dir(df.sparkSession)
    return replace(
        _measure(df, lambda observed: write_table(observed, staging_dir), stats),
        release=release,
    )


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Compute a large table once, write it as Parquet to the shared directory, and read it back.

    The staging directory created by this call is deleted when the application exits.
    """
    staging_dir, _ = _create_staging_dir(df.sparkSession)
    return write_table(df, staging_dir)


def _create_staging_dir(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    """Create a directory that is deleted on exit. Return an output path in it and an early cleanup callback."""
    staging_dir = unique_temp_path(spark, "stage")
    file_system, path = resolve(spark, staging_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{staging_dir}/rows", lambda: file_system.delete(path, True)


def _measure(
    df: DataFrame, save: Callable[[DataFrame], DataFrame], stats: dict[str, Column]
) -> MaterializedTable:
    observation = Observation()
    observed = df.observe(
        observation,
        expr("count(*) AS pinned_rows"),
        expr(f"sum({_row_size_expr(df.schema)}) AS pinned_bytes"),
        *(aggregate.alias(name) for name, aggregate in stats.items()),
    )
    materialized = save(observed)
    metrics = dict(observation.get)
    return MaterializedTable(
        materialized,
        metrics.pop("pinned_rows"),
        metrics.pop("pinned_bytes") or 0,
        metrics,
    )


def _row_size_expr(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in a hash table, in bytes."""
    return " + ".join(
        [
            "32L",
            *(_value_size_expr(f"`{field.name}`", field.dataType) for field in schema),
        ]
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    element_size = _value_size_expr("entry", data_type.elementType)
    if element_size == "8L":
        return f"8L + 8L * coalesce(array_size({value_expr}), 0)"
    return f"8L + coalesce(aggregate({value_expr}, 0L, (total, entry) -> total + {element_size}), 0)"


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the join keys with too many rows for one task, with their salt bucket counts in ``ways``.

    A hot key holds more than ``1 / _MAX_HOT_KEYS`` of the rows, which bounds the number of hot keys.
    """
    key_counts = materialize_as_table(df.groupBy(*on).count(), total=F.sum("count"))
    task_rows = Limits.of(df.sparkSession).task_rows
    rows_per_salt = max(task_rows, (key_counts.stats["total"] or 0) / _MAX_HOT_KEYS)
    return key_counts.df.select(
        *on, ceil(col("count") / rows_per_salt).alias("ways")
    ).filter("ways > 1")


def _salted_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a salted shuffle join. On both sides, ``ways`` is the key's salt bucket count (1 if null).

    The salt depends only on a row's content and partition, so it is stable across task retries.
    """
    n_salts = coalesce("ways", lit(1))
    hashable_cols = [
        name
        for name, data_type in left_df.dtypes
        if not re.search(r"\bmap<|\bvariant\b", data_type)
    ]
    salted = left_df.withColumn(
        "salt", pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated = right_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return (
        salted.drop("ways")
        .join(replicated.drop("ways").hint("merge"), [*on, "salt"], how)
        .drop("salt")
    )
