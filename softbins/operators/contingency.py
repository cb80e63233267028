"""Bin assignment, bin-by-class contingency tables, and range queries over bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, when, zeroifnull

from softbins.functions.numeric import count_classes, interpolation_fraction
from softbins.operators.grid import Grid
from softbins.operators.pinned import MaterializedTable, materialize, stage_as_parquet
from softbins.operators.validation import InvalidInput

# Ranges are matched to their bins with an equi-join on blocks of this many bins.
_BLOCK_BINS = 1024


def assign_bins(values: DataFrame, grid: Grid) -> DataFrame:
    """Add each value's right-closed ``bin``: the number of its feature's edges strictly below it."""
    return grid.locate(values).drop("lower", "upper")


def assign_uniform_bins(
    values: DataFrame, grid: Grid, clamp: bool = False
) -> DataFrame:
    """Add each value's left-closed ``bin``, computed arithmetically for an equal-width grid.

    The last bin includes its upper edge. An out-of-range value raises an error unless ``clamp``
    is set, in which case it is assigned to the nearest bin.
    """
    out_of_range_sql = "raise_error('a value lies outside the range of its edges')"
    if clamp:
        out_of_range_sql = "if(value < first_edge, first_edge, last_edge)"
    return (
        grid.extents.attach(values, grid.keys)
        .selectExpr(
            "*",
            f"if(first_edge <= value AND value <= last_edge, value, {out_of_range_sql}) AS inside",
        )
        .withColumn(
            "share",
            zeroifnull(interpolation_fraction("inside", "first_edge", "last_edge")),
        )
        .select(
            *values.columns,
            expr("int(least(floor(share * (n_edges - 1)), n_edges - 2)) AS bin"),
        )
    )


def count_cells(
    binned: DataFrame, keys: Sequence[str] = ("feature",), weight: str | None = None
) -> DataFrame:
    """Count binned values per non-empty cell, or sum their ``weight``: ``keys, bin, label, n``.

    Also supports streaming DataFrames.
    """
    return binned.groupBy(*keys, "bin", "label").agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )


def aggregate_by_bin(values: DataFrame, grid: Grid, by: Sequence[str]) -> DataFrame:
    """Aggregate each bin and group to its maximum value, with the row count as ``weight``.

    The result bins the same way as the input on any grid whose edges are a subset of this grid's.
    """
    grouped = assign_bins(values, grid).groupBy(*by, *grid.keys, "bin")
    return grouped.agg(expr("max(value) AS value"), expr("count(*) AS weight")).drop(
        "bin"
    )


@dataclass(frozen=True)
class ContingencyTable:
    """Row counts per bin and class for a grid.

    Attributes:
        grid: The bin edges. A key with ``m`` edges has bins 0 to ``m``; bin ``b`` maps to edge ``b``.
        counts: The non-empty cells ``keys, bin, label, n``.
        num_classes: The declared number of classes, if any. Avoids estimating it from the data.
    """

    grid: Grid
    counts: DataFrame
    num_classes: int | None = None

    @cached_property
    def saved(self) -> MaterializedTable:
        """The counts, materialized once for reuse by downstream steps."""
        return materialize(self.counts, n_classes=count_classes("label"))

    @property
    def n_classes(self) -> int:
        """The declared or estimated number of classes. Used only for task sizing."""
        return self.num_classes or self.saved.stats["n_classes"]

    def classes(self) -> DataFrame:
        """Return the distinct labels for each key."""
        return self.saved.df.select(*self.grid.keys, "label").distinct()

    @cached_property
    def cells(self) -> DataFrame:
        """All cells, including empty ones: ``keys, bin, edge, label, n``. The top bin's edge is null."""
        keys = self.grid.keys
        top_bins = self.grid.extents.df.select(*keys, col("n_edges").alias("bin"))
        bins = self.grid.edges().withColumnRenamed("pos", "bin")
        bins = bins.unionByName(top_bins, allowMissingColumns=True)
        all_cells = self.saved.reduced_to(self.classes()).attach(bins, keys)
        dense_counts = all_cells.join(
            self.saved.df, [*keys, "bin", "label"], "left"
        ).fillna(0, "n")
        return (
            materialize(dense_counts).df
            if self.saved.is_small
            else stage_as_parquet(dense_counts)
        )

    def within(self, nodes: DataFrame, dense: bool = True) -> DataFrame:
        """Join each node to the cells in its bin range ``[lo, hi)``, including empty cells if ``dense``."""
        block_sql = f"explode(sequence(lo div {_BLOCK_BINS}, (hi - 1) div {_BLOCK_BINS})) AS block"
        node_blocks = nodes.filter("lo < hi").selectExpr("*", block_sql)
        cells = (self.cells if dense else self.saved.df).selectExpr(
            "*", f"bin div {_BLOCK_BINS} AS block"
        )
        joined = cells.join(node_blocks, [*self.grid.keys, "block"])
        return joined.filter("lo <= bin AND bin < hi").drop("block")

    def with_min_rows(self, nodes: DataFrame, ratio: float | Column) -> DataFrame:
        """Add ``min_rows``: ``ratio`` times the total row count for the node's key, rounded down."""
        keys = list(self.grid.keys)
        totals = self.saved.df.groupBy(*keys).agg(F.sum("n").alias("total"))
        min_rows = floor(lit(ratio) * zeroifnull("total"))
        return (
            nodes.join(totals, keys, "left")
            .withColumn("min_rows", min_rows)
            .drop("total")
        )


def contingency_table(
    values: DataFrame,
    grid: Grid,
    uniform: bool = False,
    num_classes: int | None = None,
    weight: str | None = None,
) -> ContingencyTable:
    """Count labelled values by bin and class; ``uniform`` selects clamped, left-closed bins."""
    if weight is None and not (grid.extents if uniform else grid.pages).is_small:
        # Joining to the edges requires a shuffle, so pre-aggregate duplicate values to reduce its size.
        values = stage_as_parquet(values.groupBy(*grid.keys, "value", "label").count())
        weight = "count"
    binned = (
        assign_uniform_bins(values, grid, clamp=True)
        if uniform
        else assign_bins(values, grid)
    )
    return ContingencyTable(grid, count_cells(binned, grid.keys, weight), num_classes)


def merge_counts(
    stored: DataFrame, added: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Sum two count tables cell by cell: ``keys, bin, label, n_stored, n_added, n``."""
    cell_keys = [*keys, "bin", "label"]
    combined = stored.select(*cell_keys, col("n").alias("n_stored")).unionByName(
        added.select(*cell_keys, col("n").alias("n_added")), allowMissingColumns=True
    )
    sum_exprs = (
        zeroifnull(F.sum(column)).alias(column) for column in ("n_stored", "n_added")
    )
    return (
        combined.groupBy(*cell_keys)
        .agg(*sum_exprs)
        .withColumn("n", col("n_stored") + col("n_added"))
    )


def merge_contingency(
    stored: ContingencyTable, added: ContingencyTable
) -> ContingencyTable:
    """Merge two contingency tables, raising ``InvalidInput`` if their edges or declared classes differ."""
    if stored.num_classes != added.num_classes:
        raise InvalidInput("can't merge tables whose declared classes differ")
    require_same_rows(stored.grid.edges(), added.grid.edges(), "edges")
    merged = merge_counts(stored.counts, added.counts, stored.grid.keys)
    return ContingencyTable(
        stored.grid, merged.drop("n_stored", "n_added"), stored.num_classes
    )


def require_same_rows(stored: DataFrame, added: DataFrame, description: str) -> None:
    """Raise ``InvalidInput`` if two tables differ in schema or rows. Assumes neither has duplicates."""
    schemas_match = sorted(stored.dtypes) == sorted(added.dtypes)
    if schemas_match:
        row_counts = stored.unionByName(added).groupBy(*stored.columns).count()
        if row_counts.filter("count != 2").isEmpty():
            return
    raise InvalidInput(f"can't merge tables whose {description} differ")


def range_counts(
    table: ContingencyTable, ranges: DataFrame, range_id: str = "range_id"
) -> DataFrame:
    """Count the rows in each bin range: ``range_id, is_legal, n_rows``.

    A range is invalid, and its count is null, if it is incomplete, negative or reversed, or if it
    extends beyond its feature's bins.
    """
    validated = _validate_ranges(table, ranges)
    cells = table.within(validated.filter("is_legal"), dense=False)
    range_totals = validated.join(
        cells.groupBy(range_id).agg(F.sum("n").alias("n")), range_id, "left"
    )
    n_rows = when(col("is_legal"), zeroifnull("n"))
    return range_totals.select(range_id, "is_legal", n_rows.alias("n_rows"))


def range_class_counts(
    table: ContingencyTable, ranges: DataFrame, range_id: str = "range_id"
) -> DataFrame:
    """Count the rows per class in each valid range, including zero counts: ``range_id, label, n_rows``."""
    valid_ranges = _validate_ranges(table, ranges).filter("is_legal")
    zero_counts = valid_ranges.join(table.classes(), list(table.grid.keys)).withColumn(
        "n", lit(0)
    )
    cells = table.within(valid_ranges, dense=False).drop("bin").unionByName(zero_counts)
    return cells.groupBy(range_id, "label").agg(F.sum("n").alias("n_rows"))


def _validate_ranges(table: ContingencyTable, ranges: DataFrame) -> DataFrame:
    with_extents = table.grid.extents.attach(ranges, table.grid.keys, "left")
    is_valid = expr("0 <= lo AND lo <= hi AND lo <= n_edges AND hi <= n_edges + 1")
    return with_extents.select(
        *ranges.columns, is_valid.eqNullSafe(True).alias("is_legal")
    )
