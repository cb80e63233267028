"""Jobs that compute candidate bin edges for the labelled points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from softbins.functions.sampling import is_sampled
from softbins.operators import edges
from softbins.operators.profile import feature_ranges
from softbins.operators.values import feature_values
from softbins.plans import inputs
from softbins.plans.inputs import BY_BATCH_SETTINGS
from softbins.settings import ALLOWED_NAMES, canonical_name
from softbins.sources.tables import read_table


def equi_width_edges(
    spark: SparkSession, data_dir: str, max_bins: int = BY_BATCH_SETTINGS.max_bins
) -> DataFrame:
    """Compute equal-width edges between each continuous feature's minimum and maximum."""
    return edges.equi_width_edges(
        _continuous_values(inputs.labeled_points(spark, data_dir)), max_bins
    )


def equi_frequency_edges(
    spark: SparkSession, data_dir: str, max_bins: int = BY_BATCH_SETTINGS.max_bins
) -> DataFrame:
    """Compute exact equal-frequency edges over the whole table."""
    values = _continuous_values(inputs.labeled_points(spark, data_dir))
    return edges.equi_frequency_edges(
        values, max_bins, n_rows=_stored_row_count(spark, data_dir)
    ).edges()


def sharded_frequency_edges(
    spark: SparkSession, data_dir: str, max_bins: int = BY_BATCH_SETTINGS.max_bins
) -> DataFrame:
    """Compute equal-frequency edges per batch and return their union."""
    values = _continuous_values(inputs.labeled_points(spark, data_dir), "batch_id")
    n_rows = _stored_row_count(spark, data_dir)
    return edges.equi_frequency_edges(
        values, max_bins, shard_by=["batch_id"], n_rows=n_rows
    ).edges()


def candidate_edges(
    spark: SparkSession,
    data_dir: str,
    strategies: Sequence[str] = ALLOWED_NAMES["strategy"],
) -> DataFrame:
    """Compute candidate edges for each strategy from a reproducible 10% sample of the points."""
    strategy_names = [canonical_name("strategy", strategy) for strategy in strategies]
    points = inputs.labeled_points(spark, data_dir)
    n_rows = _stored_row_count(spark, data_dir)

    def compute_edges(strategy: str) -> DataFrame:
        grid = edges.candidate_edges(
            points,
            strategy,
            BY_BATCH_SETTINGS.max_bins,
            BY_BATCH_SETTINGS.categorical,
            shard_by=BY_BATCH_SETTINGS.shard_by,
            drawn=is_sampled(inputs.SAMPLE_FRACTION, BY_BATCH_SETTINGS.sample_key),
            n_rows=n_rows,
        )
        return grid.edges().select(lit(strategy).alias("strategy"), "*")

    return reduce(DataFrame.unionByName, map(compute_edges, strategy_names))


def approx_frequency_edges(
    spark: SparkSession, data_dir: str, max_bins: int = BY_BATCH_SETTINGS.max_bins
) -> DataFrame:
    """Compute approximate equal-frequency edges. The edge count doesn't grow with the number of shards."""
    return edges.approx_frequency_edges(
        _continuous_values(inputs.labeled_points(spark, data_dir)), max_bins
    )


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the preset grids with each feature's minimum and maximum into one grid that covers every value."""
    boundary_edges = feature_ranges(inputs.point_values(spark, data_dir)).select(
        "feature", explode(array("min_value", "max_value")).alias("edge")
    )
    preset_edges = inputs.filter_known_features(
        read_table(spark, data_dir, "preset_edges")
    )
    merged = edges.merge_edges(
        preset_edges.unionByName(boundary_edges, allowMissingColumns=True), "grid_name"
    )
    return merged.withColumnRenamed("n_sources", "n_grids")


def _continuous_values(points: DataFrame, *keep: str) -> DataFrame:
    return feature_values(points, keep, BY_BATCH_SETTINGS.categorical)


def _stored_row_count(spark: SparkSession, data_dir: str) -> int:
    """Return the row count from Parquet metadata, an upper bound on the number of valid points."""
    return read_table(spark, data_dir, "labeled_points").count()
