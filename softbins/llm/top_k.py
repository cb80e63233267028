"""Exact top-k inner-product search with candidate pruning (based on LEMP and FEXIPRO).

Candidates are sorted once by descending norm and never shuffled again. Queries are broadcast in
bounded-size blocks and scored against one norm band at a time. Bands grow geometrically, but earlier
bands set a score threshold for every query, so even a large band yields few hits.
A query terminates early once candidate norms are too small to reach its threshold.

Vectors are rotated onto the candidates' singular vectors, so that a partial product over the leading
dimensions plus the Cauchy-Schwarz bound on the rest prunes most pairs. Bounds allow for rounding
error and are used only for pruning; every reported score is an exact integer inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
)

from softbins.llm.ordering import (
    POSITION_COLUMN,
    with_contiguous_index,
    assign_blocks,
    with_sort_positions,
)
from softbins.llm.tasks import map_partitions, sum_partitions
from softbins.llm.vectors import is_usable, to_padded_matrix
from softbins.operators.pinned import MaterializedTable, materialize_as_table

_HITS = "query_id bigint, vec_id bigint, score bigint"
_MAX_SCORE = 2**63 - 1
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_SLACK = 1e-9
# Use enough leading dimensions to capture this fraction of the candidates' total squared norm.
_HEAD_ENERGY = 0.8
_BAND_GROWTH = 16
# Maximum number of values (32 MiB) in a query block. The same limit applies to its top-k hits.
_MAX_BLOCK_VALUES = 2**22
# Maximum number of queries and candidates in a single matrix multiplication.
_QUERY_CHUNK, _MAX_CHUNK = 2048, 512
_MAX_GATHERED_VALUES = 2**21


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    exclude_self: bool = True,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 65536,
    band_rows: int = 16384,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id, rank, vec_id, score``, breaking ties by smaller id.

    Each component ``x`` is quantized to ``floor(scale * x)``, and values beyond 64 bits saturate. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Queries are deduplicated by id, keeping the smallest vector; candidates are not
    deduplicated. The result is empty if either input is. Only the id and vector columns are read.

    Args:
        exclude_self: Whether to exclude candidates with the same id as the query.
        block_rows: Maximum queries per broadcast; reduced if they would exceed 32 MiB.
        band_rows: Number of candidates in the first band.
    """
    if min(k, block_rows, band_rows) < 1:
        raise ValueError("k, block_rows and band_rows must be positive")
    quantized_df = _quantize_vectors(candidates, vec_id, vector, scale).withColumn(
        "length", _l2_norm()
    )
    candidate_table = materialize_as_table(
        with_sort_positions(quantized_df, desc("length"), "id"),
        width=F.max(size("vector")),
    )
    width = candidate_table.stats["width"] or 1
    spark = candidates.sparkSession
    queries_by_id = _quantize_vectors(queries, vec_id, vector, scale).groupBy("id")
    query_table = materialize_as_table(
        queries_by_id.agg(F.slice(F.min("vector"), 1, width).alias("vector"))
    )
    empty_df = _best(spark.createDataFrame([], _HITS), k)
    if not candidate_table.n_rows or not query_table.n_rows:
        return empty_df

    scan = _BandScan(
        k, exclude_self, *_svd_rotation(candidate_table.df.select("vector"), width)
    )
    bands = _build_norm_bands(candidate_table, band_rows)
    blocks = _iter_query_blocks(
        query_table, max(min(block_rows, _MAX_BLOCK_VALUES // max(width, 3 * k)), 1)
    )
    files = [
        file
        for block in blocks
        for file in _rank_query_block(block, bands, scan).inputFiles()
    ]
    candidate_table.release()
    return spark.read.schema(empty_df.schema).parquet(*files)


class _NormBand(NamedTuple):
    rows: DataFrame
    longest: float


class _PreparedVectors(NamedTuple):
    """Vectors with their reduced forms, ``bounds``, whose inner products are upper bounds on the exact ones."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    def at(self, rows: slice | np.ndarray) -> _PreparedVectors:
        return _PreparedVectors(*(column[rows] for column in self))


def _build_norm_bands(
    candidate_table: MaterializedTable, band_rows: int
) -> list[_NormBand]:
    """Split candidates into bands by stored position range, so each band's filter is pushed down to the scan."""
    start_indices = [0]
    while (
        next_start := start_indices[-1] * _BAND_GROWTH + band_rows
    ) < candidate_table.n_rows:
        start_indices.append(next_start)
    indexed_df = with_contiguous_index(
        candidate_table.df.select(
            POSITION_COLUMN, col(POSITION_COLUMN).alias("start"), "length"
        ),
        "position",
    )
    first_rows = sorted(
        indexed_df.filter(col("position").isin(start_indices))
        .select("start", "length")
        .collect()
    )
    ends = (row.start - 1 for row in first_rows[1:])
    return [
        _NormBand(
            candidate_table.df.filter(
                col(POSITION_COLUMN).between(row.start, end)
            ).select("id", "vector"),
            row.length,
        )
        for row, end in zip_longest(first_rows, ends, fillvalue=_MAX_SCORE)
    ]


def _iter_query_blocks(
    query_table: MaterializedTable, block_rows: int
) -> Iterator[pa.Table]:
    n_blocks = -(-query_table.n_rows // block_rows)
    blocks_df = query_table.df.withColumn("block", lit(0))
    if n_blocks > 1:
        blocks_df = assign_blocks(query_table.df, "block", block_rows, "id")
    for block_id in range(n_blocks):
        yield blocks_df.filter(col("block") == block_id).select(
            "id", "vector"
        ).toArrow().sort_by("id")


def _rank_query_block(
    block: pa.Table, bands: list[_NormBand], scan: _BandScan
) -> DataFrame:
    """Materialize the ranking for one query block. Only per-partition top hits that reach the thresholds are shuffled."""
    broadcast_block = bands[0].rows.sparkSession.sparkContext.broadcast(block)
    ids, _, _, norms = scan.prepare(block)

    def scan_band(band: _NormBand, thresholds: np.ndarray) -> DataFrame:
        return map_partitions(
            band.rows,
            lambda batches: scan(broadcast_block.value, thresholds, batches),
            _HITS,
        )

    thresholds = np.full(len(block), -np.inf)
    top_hits = materialize_as_table(_best(scan_band(bands[0], thresholds), scan.k))
    for band in bands[1:]:
        kth_hits = (
            top_hits.df.filter(col("rank") == scan.k)
            .select("query_id", "score")
            .toArrow()
        )
        thresholds[np.searchsorted(ids, kth_hits["query_id"].to_numpy())] = kth_hits[
            "score"
        ].to_numpy()
        if (norms * band.longest * (1 + _SLACK) < thresholds).all():
            break
        previous_hits = top_hits
        top_hits = materialize_as_table(
            _best(
                top_hits.df.drop("rank").unionByName(scan_band(band, thresholds)),
                scan.k,
            )
        )
        previous_hits.release()
    broadcast_block.destroy()
    return top_hits.df


@dataclass(frozen=True)
class _BandScan:
    """Finds one partition's top ``k`` hits for each query in a block, dropping scores below the query's threshold."""

    k: int
    exclude_self: bool
    rotation: np.ndarray
    n_leading: int

    def __call__(
        self, block: pa.Table, thresholds: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators, chunk_size = [], min(2 * self.k, _MAX_CHUNK)
        for batch in batches:
            accumulators = accumulators or [
                _TopKAccumulator(
                    self,
                    self.prepare(block.slice(offset, _QUERY_CHUNK)),
                    thresholds[offset : offset + _QUERY_CHUNK].copy(),
                )
                for offset in range(0, len(block), _QUERY_CHUNK)
            ]
            candidates, start, active = self.prepare(batch), 0, accumulators
            norm_order = np.lexsort((candidates.ids, -candidates.lengths))
            while active and start < len(batch):
                chunk = candidates.at(norm_order[start : start + chunk_size])
                active = [acc for acc in active if acc.meet(chunk)]
                start = start + chunk_size
                chunk_size = min(2 * chunk_size, _MAX_CHUNK)
        return (acc.result() for acc in accumulators)

    def prepare(self, rows: pa.Table | pa.RecordBatch) -> _PreparedVectors:
        vectors = to_padded_matrix(rows["vector"], len(self.rotation), np.int64)
        rotated = vectors @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, self.n_leading :], axis=1)
        bounds = np.column_stack(
            [rotated[:, : self.n_leading], residual_norms, norms * np.sqrt(_SLACK)]
        )
        return _PreparedVectors(rows["id"].to_numpy(), vectors, bounds, norms)


class _TopKAccumulator:
    """Running top-k hits for a chunk of queries, with one (query index, candidate id, score) column per hit."""

    def __init__(
        self, scan: _BandScan, queries: _PreparedVectors, thresholds: np.ndarray
    ) -> None:
        self.scan = scan
        self.queries = queries
        self.bars = thresholds
        self.hits = [np.empty((3, 0), np.int64)]
        self.n_unranked = 0

    def meet(self, chunk: _PreparedVectors) -> bool:
        """Score candidates sorted by descending norm, and return whether any pair passed the norm bound."""
        active_queries = np.flatnonzero(
            self.queries.lengths * chunk.lengths[0] * (1 + _SLACK) >= self.bars
        )
        active_idx, candidate_idx = np.nonzero(
            self.queries.bounds[active_queries] @ chunk.bounds.T
            >= self.bars[active_queries, None]
        )
        query_idx = active_queries[active_idx]
        if self.scan.exclude_self:
            query_idx, candidate_idx = np.compress(
                self.queries.ids[query_idx] != chunk.ids[candidate_idx],
                [query_idx, candidate_idx],
                axis=1,
            )
        scores = _exact_products(
            self.queries.vectors, query_idx, chunk.vectors, candidate_idx
        )
        self.hits.append(
            np.compress(
                scores >= self.bars[query_idx],
                [query_idx, chunk.ids[candidate_idx], scores],
                axis=1,
            )
        )
        self.n_unranked += self.hits[-1].shape[1]
        if self.n_unranked >= len(self.bars):
            self._rank()
        return len(active_queries) > 0

    def result(self) -> pa.RecordBatch:
        query_idx, vec_id, score = np.ascontiguousarray(self._rank())
        return pa.record_batch(
            {"query_id": self.queries.ids[query_idx], "vec_id": vec_id, "score": score}
        )

    def _rank(self) -> np.ndarray:
        hits = np.hstack(self.hits)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
        self.bars[hits[0, rank == self.scan.k]] = hits[2, rank == self.scan.k]
        self.hits, self.n_unranked = [hits[:, rank <= self.scan.k]], 0
        return self.hits[0]


def _exact_products(
    left: np.ndarray, of_left: np.ndarray, right: np.ndarray, of_right: np.ndarray
) -> np.ndarray:
    """Compute exact int64 inner products, saturating on overflow. A floating-point estimate detects wraparound."""
    scores = np.empty(len(of_left), np.int64)
    step = max(_MAX_GATHERED_VALUES // left.shape[1], 1)
    for start in range(0, len(scores), step):
        a = left[of_left[start : start + step]]
        b = right[of_right[start : start + step]]
        exact = np.vecdot(a, b)
        approx = np.vecdot(a, b, dtype=float)
        saturated = np.where(approx > 0, _MAX_SCORE, -_MAX_SCORE)
        scores[start : start + step] = np.where(
            np.abs(approx - exact) < 2.0**63, exact, saturated
        ).clip(-_MAX_SCORE)
    return scores


def _quantize_vectors(
    rows: DataFrame, vec_id: str, vector: str, scale: float
) -> DataFrame:
    projected_df = rows.select(
        col(vec_id).cast("bigint").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    valid_df = projected_df.filter(isnotnull("id") & is_usable("vector"))
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def _l2_norm() -> Column:
    return expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")


def _svd_rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, computed from the Gram matrix, and the number of leading dimensions."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_padded_matrix(batch["vector"], width)
        return matrix.T @ matrix

    rotation, energy, _ = np.linalg.svd(
        sum_partitions(vectors, compute_gram_matrix, (width, width))
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
