"""Data profiling for labelled tables: sizes, class distributions and value ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    when,
    xxhash64,
)

from softbins.functions.entropy import entropy
from softbins.operators.ordered import (
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
    with_slices,
)
from softbins.operators.pinned import materialize
from softbins.operators.validation import InvalidInput, TrainingSet
from softbins.settings import FitSettings

# An HLL sketch with 2**16 buckets has a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16


def dataset_profile(training_set: TrainingSet, settings: FitSettings) -> DataFrame:
    """Return one row with a training set's dimensions and the fit limits derived from them."""
    n_bins = min(settings.max_bins, training_set.n_rows)
    min_instances = math.floor(settings.min_instances_ratio * training_set.n_rows)
    return training_set.rows.sparkSession.range(0, 1, numPartitions=1).select(
        lit(training_set.n_rows).cast("long").alias("n_rows"),
        lit(training_set.n_features).alias("n_features"),
        lit(len(settings.continuous(training_set.n_features))).alias("n_continuous"),
        lit(training_set.n_classes).alias("n_classes"),
        lit(n_bins).alias("n_bins"),
        lit(n_bins - 1).alias("n_splits"),
        lit(min_instances).cast("long").alias("min_instances"),
    )


def class_index(df: DataFrame) -> DataFrame:
    """Index the labels in ascending order: ``label, class_id, n_rows``."""
    class_counts = materialize(df.groupBy("label").agg(count("*").alias("n_rows")))
    indexed = with_row_index(
        class_counts.df, [], "label", "class_id", class_counts.n_rows
    )
    return indexed.select("label", "class_id", "n_rows")


def class_entropy(
    df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the class entropy of each group: ``by, mass, n_classes, entropy``.

    Each row has weight 1 unless ``weight`` names a column, such as a membership degree.
    """
    mass = col("class_mass")
    class_masses = df.groupBy(*by, "label").agg(
        (F.sum(weight) if weight else count("*")).alias("class_mass")
    )
    return class_masses.groupBy(*by).agg(
        F.sum(mass).alias("mass"),
        count_if(mass > 0).cast("int").alias("n_classes"),
        entropy("class_mass").alias("entropy"),
    )


def feature_ranges(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's range: ``by, feature, n_rows, min_value, max_value``. Supports streaming."""
    return values.groupBy(*by, "feature").agg(
        count("value").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def merge_ranges(*summaries: DataFrame) -> DataFrame:
    """Merge ``feature_ranges`` results, ignoring empty ones and rejecting mismatched feature counts."""
    tagged_summaries = (
        summary.withColumn("part", lit(i)) for i, summary in enumerate(summaries)
    )
    combined = materialize(reduce(DataFrame.unionByName, tagged_summaries)).df
    _require_same_width(combined, "part")
    return combined.groupBy("feature").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def running_ranges(summaries: DataFrame, order: str) -> DataFrame:
    """Add ``merged_min`` and ``merged_max``: each feature's cumulative min and max across summaries.

    The ``order`` column identifies and orders the summaries. Mismatched feature counts are rejected.
    """
    materialized = materialize(summaries)
    _require_same_width(materialized.df, order)
    merged = with_running_aggregates(
        with_slices(materialized.df, ["feature"], order, materialized.n_rows),
        ["feature"],
        order,
        merged_min=RunningAggregate("min", "min_value", "through"),
        merged_max=RunningAggregate("max", "max_value", "through"),
    )
    return merged.select(*summaries.columns, "merged_min", "merged_max")


def approx_distinct_values(values: DataFrame) -> DataFrame:
    """Estimate each feature's number of distinct values: ``feature, n_rows, n_distinct``.

    The estimate is 1 if and only if the feature is constant, and never exceeds ``n_rows``.
    """
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), _DISTINCT_SKETCH_BITS)
    )
    clamped_estimate = least(greatest(estimate, lit(2)), count("*"))
    return values.groupBy("feature").agg(
        count("*").alias("n_rows"),
        when(F.min("value") < F.max("value"), clamped_estimate)
        .otherwise(1)
        .alias("n_distinct"),
    )


def _require_same_width(summaries: DataFrame, id_col: str) -> None:
    min_features, max_features = (
        summaries.groupBy(id_col).count().agg(F.min("count"), F.max("count")).first()
    )
    if min_features != max_features:
        raise InvalidInput(
            f"can't merge summaries of {min_features} and of {max_features} features"
        )
