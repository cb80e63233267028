"""Complexity reports on a table of cores (``by, feature, cores``), computed per ``by`` group.

Each core represents one fuzzy set. A feature without cores is discarded. Ties between features are
broken by lowest index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)


def list_cores(cores: DataFrame) -> DataFrame:
    """Explode ``cores`` into ``pos, core``. A discarded feature keeps one row, with a null core."""
    other_cols = [column for column in cores.columns if column != "cores"]
    return cores.select(
        *other_cols, posexplode_outer("cores").alias("pos", "core")
    ).fillna(0, "pos")


def with_features(
    cores: DataFrame, features: Column, groups: DataFrame | None = None
) -> DataFrame:
    """List all ``features``, for each of ``groups`` if given. Features without edges get empty ``cores``."""
    if groups is None:
        groups = cores.sparkSession.range(0, 1, numPartitions=1).drop("id")
    expected = groups.withColumn("feature", explode(features))
    joined = expected.join(cores, expected.columns, "left")
    return joined.withColumn("cores", coalesce("cores", array()))


def model_complexity(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all complexity metrics in one row per group. See the reports below for definitions."""
    feature = col("feature")
    n_sets = size("cores")
    has_sets = n_sets > 0
    return cores.groupBy(*by).agg(
        count("*").cast("int").alias("n_continuous"),
        count_if(~has_sets).cast("int").alias("n_discarded"),
        zeroifnull(F.sum(n_sets)).cast("int").alias("total_sets"),
        avg(n_sets).alias("average_sets"),
        max_by(feature, struct(n_sets, -feature)).alias("max_feature"),
        F.max(n_sets).alias("max_sets"),
        min_by(feature, when(has_sets, struct(n_sets, feature))).alias("min_feature"),
        F.min(when(has_sets, n_sets)).alias("min_sets"),
    )


def total_fuzzy_sets(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total number of sets across all features."""
    return model_complexity(cores, by).select(*by, "total_sets")


def average_fuzzy_sets(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean number of sets per continuous feature, including discarded features."""
    return model_complexity(cores, by).select(*by, "average_sets")


def max_fuzzy_sets(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the feature with the most sets, or no row if there are no continuous features."""
    return (
        model_complexity(cores, by)
        .select(*by, "max_feature", "max_sets")
        .dropna(subset="max_sets")
    )


def min_fuzzy_sets(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-discarded feature with the fewest sets, or no row if all are discarded."""
    return (
        model_complexity(cores, by)
        .select(*by, "min_feature", "min_sets")
        .dropna(subset="min_sets")
    )


def discarded_features(cores: DataFrame) -> DataFrame:
    """Return the continuous features with no accepted split."""
    return cores.filter(size("cores") == 0).drop("cores")


def describe_model(cores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each feature's ``n_sets`` and ``cores``, along with model-level feature counts."""
    # A model has one row per feature, so each window partition is bounded by the vector size.
    model_window = Window.partitionBy(*by)
    n_sets = size("cores")
    count_conditions = {
        "n_continuous": n_sets >= 0,
        "n_partitioned": n_sets > 0,
        "n_discarded": n_sets == 0,
    }
    return cores.select(
        *by,
        "feature",
        n_sets.alias("n_sets"),
        "cores",
        *(
            count_if(condition).over(model_window).cast("int").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
