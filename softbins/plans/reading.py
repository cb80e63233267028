"""Jobs that parse, unpivot and sample input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins.operators import values
from softbins.plans import inputs
from softbins.sources import text
from softbins.sources.tables import read_table


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse LibSVM lines into labelled dense vectors, marking each line as good, skipped or bad."""
    parsed_df = text.parse_libsvm(
        read_table(spark, data_dir, "libsvm_lines"), inputs.LIBSVM_WIDTH
    )
    return parsed_df.select("line_id", "status", "label", "features")


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless CSV lines (label in the last column), marking each line as good, skipped or bad."""
    parsed_df = text.parse_csv(
        read_table(spark, data_dir, "csv_lines"), inputs.CSV_WIDTH
    )
    return parsed_df.select("line_id", "status", "label", "features")


def feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the assay measurement columns into one row per finite value."""
    assays_df = values.as_vectors(
        read_table(spark, data_dir, "lab_assays"), inputs.ASSAY_MEASURES
    )
    finite_values_df = values.finite_values(assays_df, ["assay_id", "grade"])
    named_values_df = values.with_feature_names(finite_values_df, inputs.ASSAY_MEASURES)
    return named_values_df.select(
        "assay_id", "feature", "feature_name", "value", "grade"
    )


def continuous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each labelled point into one row per continuous feature."""
    points_df = inputs.labeled_points(spark, data_dir)
    continuous_df = values.feature_values(
        points_df, ["point_id", "label"], inputs.BY_BATCH_SETTINGS.categorical
    )
    return continuous_df.select("point_id", "feature", "value", "label")


def sample_rows(
    spark: SparkSession, data_dir: str, fraction: float = inputs.SAMPLE_FRACTION
) -> DataFrame:
    """Return a deterministic row-level sample of the labelled points."""
    sampled_df = values.sample_rows(
        inputs.labeled_points(spark, data_dir), fraction, "point_id"
    )
    return sampled_df.select("point_id", "batch_id", "label", "features")
