"""Jobs that expose each step of the split search on the preset bin edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins.operators import scoring, search
from softbins.operators.contingency import ContingencyTable
from softbins.operators.reports import list_cores
from softbins.plans import inputs
from softbins.sources.tables import read_table


def eligible_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the split positions in each requested range where both sides exceed the minimum row count."""
    splits_df = scoring.eligible_splits(
        *_requested_nodes(spark, data_dir), inputs.MIN_RATIO
    )
    return splits_df.select("range_id", "k", "n_left", "n_right")


def two_set_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class cardinality of the two triangular fuzzy sets that peak at each range's endpoints."""
    cardinality_df = scoring.two_set_cardinality(*_requested_nodes(spark, data_dir))
    return cardinality_df.select("range_id", "set_id", "label", "cardinality")


def three_set_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class cardinality of the three triangular fuzzy sets for every candidate split in each range."""
    cardinality_df = scoring.three_set_cardinality(*_requested_nodes(spark, data_dir))
    return cardinality_df.select("range_id", "k", "set_id", "label", "cardinality")


def weighted_fuzzy_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate split in each range by the weighted entropy of its three fuzzy sets."""
    scores_df = scoring.weighted_fuzzy_entropy(*_requested_nodes(spark, data_dir))
    return scores_df.select("range_id", "k", "entropy")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best split in each range with its prior entropy, split entropy and information gain."""
    best_splits_df = scoring.best_split(*_requested_nodes(spark, data_dir))
    gain = scoring.reported_gain("gain").alias("gain")
    return best_splits_df.select(
        "range_id", "k", "prior_entropy", "split_entropy", gain
    )


def mdl_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each range's best split against the minimum description length (MDL) criterion."""
    mdl_df = scoring.mdl_test(scoring.best_split(*_requested_nodes(spark, data_dir)))
    gain = scoring.reported_gain("gain").alias("gain")
    return mdl_df.select("range_id", "k", "n_rows", gain, "threshold", "accepted")


def recursive_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feature's bins top-down and list every accepted split."""
    return search.recursive_splits(inputs.preset_counts(spark, data_dir)).drop("edge")


def partition_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fuzzy sets whose cores are chosen from the preset edges."""
    return list_cores(search.partition_cores(inputs.preset_counts(spark, data_dir)))


def crisp_mdl_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the crisp MDL cut points, as a baseline for the fuzzy sets."""
    return search.crisp_cuts(inputs.preset_counts(spark, data_dir))


def _requested_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[ContingencyTable, DataFrame]:
    contingency = inputs.preset_counts(spark, data_dir)
    return contingency, scoring.valid_nodes(
        contingency, read_table(spark, data_dir, "bin_ranges")
    )
