"""Exact link counts for dense vector clusters that have too many links to enumerate.

Each cluster is covered by two balls centred on its mean direction: an inner ball for members within
half the threshold angle, and an outer ball for the rest. The triangle inequality prunes distant
ball pairs using their centres, so each vector is compared only with nearby balls. Its angle to the
centre usually proves that it links to all of a ball's members or to none, so a tight cluster of any
size takes linear time. Only the undecided vectors are compared with individual members, block by
block, and those tasks emit only counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from softbins.llm.ordering import assign_blocks
from softbins.llm.tasks import list_array, map_column, meet
from softbins.llm.vectors import to_unit_vectors, to_padded_matrix
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
    stage_as_parquet,
)

_COUNT_SCHEMA = "node bigint, root bigint, other_root bigint, weight bigint"
_BOUND_CHECK_SCHEMA = "node bigint, root bigint, block bigint, ball bigint, other_root bigint, weight bigint, is_sure boolean"
# An angle computed from a cosine near 1 can be off by about 1e-8.
_MARGIN = 1e-6


def count_dense_cluster_links(
    members: DataFrame, dim: int, threshold: float, block_rows: int = 2048
) -> DataFrame:
    """Sum the weights of each vector's linked members per cluster, as ``node, root, other_root, weight``.

    ``members`` has columns ``node, vector, weight`` and the cluster's ``root``. Self-links are
    included, and a vector may have multiple output rows for the same cluster.
    """
    max_angle = math.acos(threshold)
    assigned_members, balls = _build_ball_cover(members, dim, max_angle, block_rows)
    blocks = assigned_members.selectExpr("ball AS own", "block").distinct()
    nearby_balls = stage_as_parquet(
        find_nearby_balls(balls, dim, max_angle, block_rows)
        .join(blocks, "own")
        .select("block", "ball")
        .distinct()
    )
    bucket_counts = materialize(
        nearby_balls.groupBy("block").agg(ceil(count("*") / block_rows).alias("n_sets"))
    )

    def check_bounds(vector_batch: pa.Table, ball_batch: pa.Table) -> pa.Table:
        centre_angles = _angles(
            to_padded_matrix(vector_batch["unit"], dim),
            to_padded_matrix(ball_batch["centre"], dim),
        )
        radius = ball_batch["radius"].to_numpy() + _MARGIN
        vector_idx, ball_idx = np.nonzero(centre_angles - radius <= max_angle)
        is_fully_linked = pa.array(
            centre_angles[vector_idx, ball_idx] + radius[ball_idx] <= max_angle
        )
        vector_rows = vector_batch.select(["node", "root", "block"]).take(vector_idx)
        ball_rows = ball_batch.select(["ball", "root", "weight"]).take(ball_idx)
        column_names = [
            *vector_rows.column_names,
            "ball",
            "other_root",
            "weight",
            "is_sure",
        ]
        return pa.table(
            [*vector_rows.columns, *ball_rows.columns, is_fully_linked], column_names
        )

    vectors, candidate_balls = (
        bucket_counts.attach(df, ["block"], skewed=False)
        for df in (assigned_members, balls.attach(nearby_balls, ["ball"]))
    )
    replicated_vectors = vectors.withColumn(
        "set", expr("explode(sequence(0, n_sets - 1))")
    )
    bucketed_balls = candidate_balls.withColumn(
        "set", expr("pmod(xxhash64(ball), n_sets)")
    )
    bound_checks_df = meet(
        replicated_vectors,
        bucketed_balls,
        ["block", "set"],
        check_bounds,
        _BOUND_CHECK_SCHEMA,
    )
    bound_checks = materialize_as_table(
        bound_checks_df, n_undecided=expr("count_if(NOT is_sure)")
    )
    counts = bound_checks.df.filter("is_sure").select(
        "node", "root", "other_root", "weight"
    )
    if not bound_checks.stats["n_undecided"]:
        return counts
    return stage_as_parquet(
        counts.unionByName(
            _count_undecided(
                bound_checks.df.filter("NOT is_sure"), assigned_members, dim, threshold
            )
        )
    )


def find_nearby_balls(
    balls: MaterializedTable, dim: int, max_angle: float, block_rows: int
) -> DataFrame:
    """Return ``own, ball`` pairs of balls within ``max_angle`` of each other, including self-pairs.

    Balls are compared block by block using only their ``centre`` and ``radius``, not their members.
    """

    def compare_balls(left: pa.Table, right: pa.Table) -> pa.Table:
        centre_angles = _angles(
            to_padded_matrix(left["centre"], dim),
            to_padded_matrix(right["centre"], dim),
        )
        radius_sums = np.add.outer(
            left["radius"].to_numpy(), right["radius"].to_numpy()
        )
        left_idx, right_idx = np.nonzero(
            centre_angles - radius_sums <= max_angle + 2 * _MARGIN
        )
        return pa.table(
            {"own": left["ball"].take(left_idx), "ball": right["ball"].take(right_idx)}
        )

    n_buckets = -(-balls.n_rows // block_rows)
    hash_bucket = pmod(xxhash64("ball"), n_buckets)
    all_buckets = expr(f"explode(sequence(0L, {n_buckets - 1}L))")
    left_df = balls.df.withColumn("row", hash_bucket).withColumn("column", all_buckets)
    right_df = balls.df.withColumn("column", hash_bucket).withColumn("row", all_buckets)
    return meet(
        left_df, right_df, ["row", "column"], compare_balls, "own bigint, ball bigint"
    )


def _angles(left_units: np.ndarray, right_units: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left_units @ right_units.T, -1, 1))


def _build_ball_cover(
    members: DataFrame, dim: int, max_angle: float, block_rows: int
) -> tuple[DataFrame, MaterializedTable]:
    """Return the members as ``unit`` vectors assigned to a ``ball`` and ``block``, and the table of balls."""

    def normalize(vectors: pa.ListArray) -> pa.ListArray:
        return list_array(
            to_unit_vectors(vectors, dim).ravel(), np.full(len(vectors), dim)
        )

    unit_col = map_column("vector", normalize, "array<double>")
    unit_vectors = stage_as_parquet(
        members.select("node", "root", "weight", unit_col.alias("unit"))
    )
    dimension_sums = (
        unit_vectors.selectExpr("root", "posexplode(unit)")
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
    )
    cluster_sums = dimension_sums.groupBy("root").agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS total")
    )
    centres = materialize(
        cluster_sums.select(
            "root", map_column("total", normalize, "array<double>").alias("centre")
        )
    )
    cosine_sql = "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    ball_members = (
        centres.attach(unit_vectors, ["root"])
        .withColumn("radius", expr(f"acos(greatest(least({cosine_sql}, 1), -1))"))
        .withColumn(
            "ball",
            2 * col("root") + (col("radius") > max_angle / 2 - _MARGIN).cast("int"),
        )
    )
    assigned_members = assign_blocks(
        ball_members.drop("centre"), "block", block_rows, "ball", "node"
    )
    balls = assigned_members.groupBy("ball", "root").agg(
        F.max("radius").alias("radius"), F.sum("weight").alias("weight")
    )
    return assigned_members, materialize_as_table(
        centres.attach(balls, ["root"], skewed=False)
    )


def _count_undecided(
    undecided: DataFrame, assigned_members: DataFrame, dim: int, threshold: float
) -> DataFrame:
    def count_links(vectors: pa.Table, tile: pa.Table) -> pa.Table:
        is_linked = (
            to_padded_matrix(vectors["unit"], dim)
            @ to_padded_matrix(tile["unit"], dim).T
            >= threshold
        )
        is_linked |= vectors["node"].to_numpy()[:, None] == tile["node"].to_numpy()
        weight = is_linked @ tile["weight"].to_numpy()
        return (
            vectors.select(["node", "root", "other_root"])
            .append_column("weight", [weight])
            .filter(weight > 0)
        )

    tiles = assigned_members.selectExpr(
        "ball", "block AS tile", "node", "unit", "weight"
    )
    block_pairs = materialize(
        undecided.select("ball", "block")
        .distinct()
        .join(tiles.select("ball", "tile").distinct(), "ball")
    )
    queries = block_pairs.attach(
        undecided.join(assigned_members.select("node", "unit"), "node"),
        ["ball", "block"],
        skewed=False,
    )
    candidates = block_pairs.attach(tiles, ["ball", "tile"], skewed=False)
    return meet(
        queries, candidates, ["ball", "block", "tile"], count_links, _COUNT_SCHEMA
    )
