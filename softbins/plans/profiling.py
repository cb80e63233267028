"""Jobs that validate and profile the labelled readings before fitting."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from softbins.operators import profile, validation
from softbins.operators.values import feature_values
from softbins.plans import inputs
from softbins.sources.tables import read_table


def validate_input(
    spark: SparkSession, data_dir: str, num_classes: int = 4, strict: bool = False
) -> DataFrame:
    """Count the invalid labelled readings by type of validation failure."""
    points = read_table(spark, data_dir, "labeled_points")
    return validation.validate_input(points, inputs.POINT_WIDTH, num_classes, strict)


def validate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each row of ``fit_settings`` against the parameter constraints and the data."""
    n_classes = (
        inputs.labeled_points(spark, data_dir).select("label").distinct().count()
    )
    settings_df = read_table(spark, data_dir, "fit_settings")
    validated_df = validation.validate_settings(
        settings_df, inputs.POINT_WIDTH, n_classes
    )
    return validated_df.select("setting_id", "is_valid", "problems")


def dataset_profile(
    spark: SparkSession, data_dir: str, num_classes: int | None = None
) -> DataFrame:
    """Count rows, features and classes, and derive the bin count and subset size used for fitting."""
    points = read_table(spark, data_dir, "labeled_points")
    settings = replace(
        inputs.BY_BATCH_SETTINGS,
        num_classes=num_classes,
        min_instances_ratio=inputs.MIN_RATIO,
    )
    return profile.dataset_profile(
        validation.screen(points, inputs.POINT_WIDTH, num_classes), settings
    )


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels in ascending order and count the readings per label."""
    return profile.class_index(inputs.labeled_points(spark, data_dir))


def class_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class entropy for each station."""
    entropy_df = profile.class_entropy(
        inputs.labeled_points(spark, data_dir), ["station_id"]
    )
    return entropy_df.withColumnRenamed("mass", "n_rows")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each feature."""
    return profile.feature_ranges(inputs.point_values(spark, data_dir)).drop("n_rows")


def merge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch feature ranges and merge them into running ranges in delivery order."""
    points = read_table(spark, data_dir, "labeled_points")
    # Null out invalid rows instead of dropping them, so batches with no valid rows still appear.
    null_features = array_repeat(lit(None).cast("double"), inputs.POINT_WIDTH)
    is_valid = validation.is_usable(points, inputs.POINT_WIDTH)
    points = points.withColumn(
        "features", when(is_valid, col("features")).otherwise(null_features)
    )
    batch_ranges = profile.feature_ranges(
        feature_values(points, ["batch_id"]), ["batch_id"]
    )
    merged_ranges = profile.running_ranges(batch_ranges.drop("n_rows"), "batch_id")
    return merged_ranges.withColumnsRenamed(
        {"min_value": "batch_min", "max_value": "batch_max"}
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to help identify constant and categorical features."""
    return profile.approx_distinct_values(inputs.point_values(spark, data_dir))
