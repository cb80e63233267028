"""Feature selection jobs that fit a model on the wide scan table and drop uninformative features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, size, sort_array

from softbins.fitting import fit_model
from softbins.operators import values
from softbins.operators.profile import feature_ranges
from softbins.operators.validation import TrainingSet
from softbins.plans import inputs
from softbins.redundancy import LABEL, rank_features_mrmr, mutual_information
from softbins.settings import FitSettings
from softbins.sources.tables import read_table

SCAN_SETTINGS = FitSettings(
    num_features=160, min_instances_ratio=inputs.MIN_RATIO, shard_by=()
)


def fit_wide_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit all features of the scans in one job."""
    return fit_model(_load_scans(spark, data_dir, out_dir), SCAN_SETTINGS).list_cores()


def discarded_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the features with no accepted split and flag those that are constant."""
    scans = _load_scans(spark, data_dir, out_dir)
    discarded_df = fit_model(scans, SCAN_SETTINGS).discarded_features()
    ranges_df = feature_ranges(values.feature_values(scans.rows, []))
    is_constant = col("min_value") == col("max_value")
    return discarded_df.join(ranges_df, "feature").select(
        "feature", is_constant.alias("is_constant")
    )


def select_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scans without their discarded features, and the mapping to the original indexes."""
    output_path = inputs.resolve_output_dir(spark, out_dir)
    scans = _load_scans(spark, data_dir, output_path)
    nonempty_cores_df = fit_model(scans, SCAN_SETTINGS).cores.filter(size("cores") > 0)
    selected_df = nonempty_cores_df.agg(
        sort_array(collect_list("feature")).alias("features")
    )
    mapping_df = selected_df.select(
        posexplode("features").alias("new_feature", "original_feature")
    )
    inputs.output_table(spark, output_path, "feature_mapping").publish(mapping_df)
    reduced_df = values.select_features(scans.rows, selected_df.first().features)
    return inputs.output_table(spark, output_path, "reduced").publish(reduced_df)


def feature_redundancy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the features that have fuzzy sets by minimum redundancy, maximum relevance (mRMR).

    Also writes the mutual information of each feature pair to the ``shared_information`` table.
    """
    output_path = inputs.resolve_output_dir(spark, out_dir)
    scans = _load_scans(spark, data_dir, output_path)
    mi_df = mutual_information(fit_model(scans, SCAN_SETTINGS), scans.rows)
    inputs.output_table(spark, output_path, "shared_information").publish(
        mi_df.filter(col("feature_a") != LABEL)
    )
    return rank_features_mrmr(mi_df)


def _load_scans(spark: SparkSession, data_dir: str, out_dir: str | None) -> TrainingSet:
    return inputs.build_training_set(
        read_table(spark, data_dir, "wide_points"), SCAN_SETTINGS.num_features, out_dir
    )
