"""Jobs that evaluate models fitted on the labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins import evaluation
from softbins.fitting import fit_model
from softbins.plans import inputs


def rank_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the continuous features by the information gain of their fitted fuzzy sets."""
    data = inputs.load_training_set(spark, data_dir, out_dir)
    return evaluation.rank_features(
        fit_model(data, inputs.BY_BATCH_SETTINGS), data.rows
    )


def compare_strategies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare both binning strategies by model size and information gain at three ``max_bins`` values."""
    data = inputs.load_training_set(spark, data_dir, out_dir)
    return evaluation.compare_strategies(
        data, inputs.BY_BATCH_SETTINGS, budgets=(30, 100, 1000)
    )


def complexity_by_data_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how the number of fuzzy sets grows with the amount of training data."""
    data = inputs.load_training_set(spark, data_dir, out_dir)
    complexity = evaluation.complexity_by_data_size(
        data, inputs.BY_BATCH_SETTINGS, (25, 50, 75, 100), "point_id"
    )
    return complexity.select(
        "data_percent",
        "n_rows",
        "total_sets",
        "average_sets",
        "max_sets",
        "n_discarded",
    )


def cross_validate_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the fuzzy sets' stability and held-out information gain with five-fold cross-validation."""
    data = inputs.load_training_set(spark, data_dir, out_dir)
    return evaluation.cross_validate(
        data, inputs.SINGLE_SHARD_SETTINGS, "point_id", n_folds=5
    )
