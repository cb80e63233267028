"""Grouped counts with bounded task size, regardless of key cardinality.

A standard aggregation holds all distinct rows of an input split in one task, then shuffles the
results into a fixed number of partitions. This scales poorly for measurements, where nearly every
value is often distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from softbins.functions.splits import partial_counts
from softbins.operators.ordered import dealt_by
from softbins.operators.pinned import MaterializedTable, materialize_as_table
from softbins.session import Limits

# Aggregating this many rows takes much less memory than a chain of sorts needs for one row.
_ROWS_PER_SORT_ROW = 2
# By default, a task aggregates its input in 64 MB batches.
_BATCH_BYTES_PER_SORT_ROW = 128
_PLAIN_TYPES = (BooleanType(), DateType(), StringType(), TimestampType())


def materialize_counts(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    weight_column: str | None = None,
) -> MaterializedTable:
    """Group by ``keys`` and materialize the row count, or the sum of ``weight_column``, as ``count_column``.

    Rows are pre-aggregated map-side in batches, so a hot key doesn't overload a single task. The
    number of partial counts then determines how many tasks run the final aggregation.
    """
    partials = df.select(
        *keys,
        (col(weight_column) if weight_column else lit(1))
        .cast("bigint")
        .alias(count_column),
    )
    # Arrow can't group by every type, so skip pre-aggregation for unsupported key types.
    if all(
        isinstance(field.dataType, NumericType) or field.dataType in _PLAIN_TYPES
        for field in partials.schema
    ):
        max_bytes = _BATCH_BYTES_PER_SORT_ROW * Limits.of(df.sparkSession).sort_rows
        partials = partials.mapInArrow(
            partial(partial_counts, max_bytes=max_bytes), partials.schema.toNullable()
        )
    partials_table = materialize_as_table(partials)
    partitioned = dealt_by(
        partials_table.df, keys, partials_table.n_rows // _ROWS_PER_SORT_ROW
    )
    counts = materialize_as_table(
        partitioned.groupBy(*keys).agg(F.sum(count_column).alias(count_column))
    )
    partials_table.release()
    return counts
