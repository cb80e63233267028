"""Storage and lookup of sorted per-feature points, such as bin edges or fuzzy set peaks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    collect_set,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from softbins.functions.numeric import as_double, is_finite
from softbins.operators.ordered import (
    count_below,
    max_group_size,
    with_row_index,
    position_type,
)
from softbins.operators.pinned import MaterializedTable, materialize
from softbins.session import Limits


@dataclass(frozen=True)
class Grid:
    """An immutable list of edges for each key, sorted in ascending order.

    The edges are packed into arrays ("pages") so that a lookup is an equi-join and a binary
    search instead of a range join. Page ``p`` holds positions ``p * page_size`` through
    ``(p + 1) * page_size``; adjacent pages overlap by one edge. Most grids need one page per key.

    Attributes:
        pages: A table with columns ``keys, page, points``.
        keys: The columns that identify an edge list; the last one is ``feature``.
        longest: The number of edges in the longest list.
        page_size: The number of intervals between the edges of a full page.
    """

    pages: MaterializedTable
    keys: tuple[str, ...]
    longest: int
    page_size: int

    @classmethod
    def of_points(
        cls,
        points: DataFrame,
        column: str,
        by: Sequence[str] = (),
        longest: int | None = None,
    ) -> Grid:
        """Build a grid from the distinct finite values of ``column`` per feature. The input may be unsorted.

        ``longest`` is an upper bound on the edge count per feature. Passing it avoids computing one.
        """
        keys = (*by, "feature")
        page_size = Limits.of(points.sparkSession).slice_rows
        edges = points.filter(is_finite(column)).select(
            *keys, as_double(column).alias("edge")
        )
        if longest is None or longest > page_size:
            edges, longest = _materialize_edges(edges.distinct(), keys, page_size)
        if longest > page_size:
            return cls._paged(
                with_row_index(edges, keys, "edge", "pos", longest), keys, page_size
            )
        return cls._packed(
            edges.withColumn("page", lit(0)), keys, page_size, collect_set
        )

    @classmethod
    def of_edges(
        cls, edges: DataFrame, by: Sequence[str] = (), longest: int | None = None
    ) -> Grid:
        """Build a grid from already indexed edges (``pos``, ``edge``), preserving duplicates."""
        keys = (*by, "feature")
        page_size = Limits.of(edges.sparkSession).slice_rows
        if longest is None or longest > page_size:
            edges, longest = _materialize_edges(edges, keys, page_size)
        if longest > page_size:
            return cls._paged(edges, keys, page_size)
        return cls._packed(
            edges.withColumn("page", lit(0)), keys, page_size, collect_list
        )

    @classmethod
    def of_arrays(
        cls, edge_arrays: MaterializedTable, column: str, longest: int
    ) -> Grid:
        """Build a grid from one ascending array per key, each with at most ``longest`` edges."""
        keys = tuple(name for name in edge_arrays.df.columns if name != column)
        page_size = Limits.of(edge_arrays.df.sparkSession).slice_rows
        if longest > page_size:
            edges = edge_arrays.df.select(
                *keys, posexplode(column).alias("pos", "edge")
            )
            return cls._paged(edges, keys, page_size)
        pages = edge_arrays.df.withColumnRenamed(column, "points").filter(
            "size(points) > 0"
        )
        return cls(
            replace(edge_arrays, df=pages.withColumn("page", lit(0))),
            keys,
            longest,
            page_size,
        )

    @classmethod
    def _paged(cls, edges: DataFrame, keys: tuple[str, ...], page_size: int) -> Grid:
        page_ids = expr(
            f"sequence(int(greatest(pos - 1, 0) div {page_size}), int(pos div {page_size}))"
        )
        return cls._packed(
            edges.withColumn("page", explode(page_ids)), keys, page_size, collect_list
        )

    @classmethod
    def _packed(
        cls,
        edges: DataFrame,
        keys: tuple[str, ...],
        page_size: int,
        agg_fn: Callable[[str], Column],
    ) -> Grid:
        pages = materialize(
            edges.groupBy(*keys, "page").agg(
                sort_array(agg_fn("edge")).alias("points")
            ),
            longest=expr(f"max(page * {page_size}L + size(points))"),
        )
        return cls(pages, keys, pages.stats["longest"] or 0, page_size)

    @property
    def is_paged(self) -> bool:
        """Whether any key needs more than one page."""
        return self.longest > self.page_size

    @property
    def page_start(self) -> str:
        """SQL for the position of the first edge in ``page``. Uses 64-bit positions when required."""
        return f"{position_type(self.longest)}(page) * {self.page_size}"

    def edges(self) -> DataFrame:
        """Return one row per edge: ``keys, pos, edge``."""
        exploded = self.pages.df.selectExpr("*", "posexplode(points) AS (i, edge)")
        pos = expr(f"{self.page_start} + i AS pos")
        return exploded.filter(f"i < {self.page_size}").select(*self.keys, pos, "edge")

    @cached_property
    def extents(self) -> MaterializedTable:
        """The edge count and bounds for each key: ``keys, n_edges, first_edge, last_edge``."""
        bounds = self.pages.df.select(
            *self.keys,
            expr(f"{self.page_start} + size(points) AS n_edges"),
            expr("element_at(points, 1) AS first_edge"),
            expr("element_at(points, -1) AS last_edge"),
        )
        if self.is_paged:
            agg_fns = {"n_edges": F.max, "first_edge": F.min, "last_edge": F.max}
            bounds = bounds.groupBy(*self.keys).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
            )
        return self.pages.reduced_to(bounds)

    def locate(self, values: DataFrame) -> DataFrame:
        """Look up each ``value`` in its key's edges, such that ``lower < value <= upper``.

        Adds ``bin``, the number of edges strictly below the value, and the adjacent edges ``lower``
        and ``upper``, each null if there is no such edge. Rows whose key has no edges are dropped.
        """
        join_keys = list(self.keys)
        if self.is_paged:
            values = self._with_pages(values)
            join_keys.append("page")
        page_length = min(self.longest, self.page_size + 1)
        located = count_below(
            self.pages.attach(values, join_keys), "points", "value", "bin", page_length
        )
        return located.withColumns(
            {
                "bin": expr(f"{self.page_start} + bin"),
                "lower": expr("get(points, bin - 1)"),
                "upper": expr("get(points, bin)"),
            }
        ).drop("page", "points")

    def edge_at(self, rows: DataFrame, pos_sql: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the edge at position ``pos_sql`` for each row's key."""
        with_page = rows.selectExpr(
            "*", f"int(({pos_sql}) div {self.page_size}) AS page"
        )
        joined = self.pages.attach(
            with_page, [*self.keys, "page"], "left", skewed=False
        )
        return joined.select(
            *rows.columns,
            expr(f"get(points, ({pos_sql}) % {self.page_size}) AS {output_col}"),
        )

    def united(self) -> Grid:
        """Return a grid with the union of each feature's edges across all groups."""
        return Grid.of_points(self.edges(), "edge", longest=self.pages.n_bytes // 8)

    def repeated_for(self, groups: DataFrame) -> Grid:
        """Replicate the edges for each row of ``groups``, whose columns are a superset of this grid's keys."""
        keys = (
            *(column for column in groups.columns if column not in self.keys),
            *self.keys,
        )
        return replace(
            self, pages=materialize(self.pages.attach(groups, self.keys)), keys=keys
        )

    def _with_pages(self, values: DataFrame) -> DataFrame:
        """Add each value's ``page`` using a binary search over the first edge of each page."""
        boundaries = materialize(
            self.pages.df.filter("page > 0")
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(element_at("points", 1))).alias("fences"))
        )
        joined = boundaries.attach(values, self.keys, "left")
        n_boundaries = self.longest // self.page_size
        return count_below(joined, "fences", "value", "page", n_boundaries).drop(
            "fences"
        )


def _materialize_edges(
    edges: DataFrame, keys: Sequence[str], page_size: int
) -> tuple[DataFrame, int]:
    """Return the materialized edges and an upper bound on the edge count per key.

    A tight bound is computed only when it could avoid paging.
    """
    materialized = materialize(edges, n_keys=approx_count_distinct(xxhash64(*keys)))
    needs_tight_bound = (
        page_size < materialized.n_rows <= page_size * materialized.stats["n_keys"]
    )
    return materialized.df, (
        max_group_size(materialized.df, keys)
        if needs_tight_bound
        else materialized.n_rows
    )
