"""Fit sparse data with named features, where the number of features may grow with the data.

Only non-zero entries are read. Zeros count like any other value, but their counts are derived from
the class sizes by subtraction, so cost scales with the entries rather than rows times features.
Most sparse features are too rare to justify a split and can be pruned from their class counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline_outer,
    least,
    lit,
    log2,
    lower,
    map_entries,
    regexp_extract_all,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import MapType

from softbins.functions.numeric import MAX_EXACT_CLASSES, as_double, is_finite
from softbins.operators.own_bins import count_on_own_edges
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
    stage_as_parquet,
)
from softbins.operators.search import partition_cores
from softbins.operators.validation import InvalidInput
from softbins.settings import FitSettings, require_in_range

# Prune a feature only if it misses the split threshold by this many bits, well above any rounding error.
_MARGIN_BITS = 0.5
# A higher power of 3 would overflow a double.
_MAX_POWER = 646


def fit_sparse(
    rows: DataFrame,
    entries: str = "entries",
    label: str = "label",
    *,
    max_bins: int = FitSettings.max_bins,
    min_info_gain: float = FitSettings.min_info_gain,
    min_instances_ratio: float = FitSettings.min_instances_ratio,
) -> DataFrame:
    """Fit every feature that has a non-zero value and return ``feature, cores, n_nonzero``.

    The result matches a single-shard dense fit. The ``entries`` column is a map from feature name to
    value, or an array of such pairs with distinct names. Missing and non-finite values are treated
    as 0. Rows with a null label are dropped. See ``FitSettings`` for the other parameters.
    """
    require_in_range("max_bins", max_bins)
    require_in_range("min_info_gain", min_info_gain)
    require_in_range("min_instances_ratio", min_instances_ratio)
    entry_array = (
        map_entries(entries)
        if isinstance(rows.schema[entries].dataType, MapType)
        else col(entries)
    )
    labelled_df = rows.select(
        col(label).alias("label"), entry_array.alias("entries")
    ).filter("label IS NOT NULL")
    classes = materialize(
        labelled_df.groupBy("label").count(),
        n=F.sum("count"),
        n_log_n=F.sum(_x_log_x(col("count"))),
    )
    if classes.n_rows > MAX_EXACT_CLASSES:
        raise InvalidInput(
            f"a sparse fit takes at most {MAX_EXACT_CLASSES} classes, not {classes.n_rows}"
        )

    # Duplicate entries are rare, so defer aggregation to the sort, where task size is bounded.
    counts_df = stage_as_parquet(
        labelled_df.select("label", inline_outer("entries").alias("feature", "value"))
        .withColumn("value", as_double("value"))
        .filter(is_finite("value") & (col("value") != 0))
        .selectExpr("feature", "value", "label", "1L AS count")
    )
    features = materialize_as_table(
        _screen_features(counts_df, classes), longest=F.max("n_tallies")
    )
    candidate_features = materialize_as_table(
        features.df.filter("may_split").select("feature")
    )
    values = materialize_as_table(
        _add_zero_value_counts(counts_df, candidate_features, classes)
    )
    max_rows_per_feature = (features.stats["longest"] or 0) + classes.n_rows
    table = count_on_own_edges(
        values.df,
        max_bins,
        [],
        max_rows_per_feature,
        classes.n_rows,
        "count",
        values.n_rows,
    )
    cores_df = partition_cores(table, min_instances_ratio, min_info_gain)
    fitted_df = features.df.join(cores_df.hint("merge"), "feature", "left")
    return fitted_df.select(
        "feature", coalesce("cores", array()).alias("cores"), "n_nonzero"
    )


def compute_word_frequencies(
    docs: DataFrame, text: str = "text", label: str = "label"
) -> DataFrame:
    """Compute each document's relative word frequencies as ``label, entries`` for ``fit_sparse``.

    Words are runs of Unicode letters in the lower-cased text; null text has no words. They are
    counted by sorting within each row, which avoids a shuffle.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)
    bounds_sql = (
        "filter(sequence(0, size(words)), i -> NOT get(words, i - 1) <=> get(words, i))"
    )
    frequencies_sql = """transform(slice(bounds, 2, size(bounds)),
        (stop, i) -> struct(words[stop - 1] AS word, (stop - bounds[i]) / size(words) AS share))"""
    return (
        docs.select(col(label).alias("label"), sort_array(words).alias("words"))
        .selectExpr("*", f"{bounds_sql} AS bounds")
        .selectExpr("label", f"{frequencies_sql} AS entries")
    )


def _screen_features(counts_df: DataFrame, classes: MaterializedTable) -> DataFrame:
    """Flag the features that might split, returning ``feature, n_nonzero, n_tallies, may_split``.

    The search would discard every feature where ``may_split`` is false. An interior core requires
    three distinct values. Also, when 0 is the minimum, all zeros stay in the first set, so the
    information gain is at most that of perfectly classifying every non-zero row. The class counts
    of the zeros give a lower bound on the split's minimum description length (MDL) cost.
    """
    n_rows = lit(classes.stats["n"] or 0)
    n_log_n = lit(classes.stats["n_log_n"] or 0.0)
    agg_exprs = (
        "sum(count) AS n",
        "count(*) AS n_tallies",
        "min(value) AS least",
        "max(value) AS most",
    )
    class_stats_df = classes.attach(
        counts_df.groupBy("feature", "label").agg(*map(expr, agg_exprs)), ["label"]
    )
    feature_stats_df = class_stats_df.groupBy("feature").agg(
        *map(
            expr,
            (
                "sum(n) AS n_nonzero",
                "sum(n_tallies) AS n_tallies",
                "min(least) AS least",
            ),
        ),
        expr("min(least) < max(most) AS varies"),
        expr(f"{classes.n_rows} - count_if(n = count) AS zero_classes"),
        F.sum(_x_log_x(col("count")) - _x_log_x(expr("count - n"))).alias(
            "n_log_n_lost"
        ),
    )
    n_zeros = n_rows - col("n_nonzero")
    zero_classes = col("zero_classes")
    total_bits = _x_log_x(n_rows) - n_log_n
    zero_bits = _x_log_x(n_zeros) - n_log_n + col("n_log_n_lost")
    min_mdl_cost = (
        log2(n_zeros - 1)
        + log2(F.pow(3, least(zero_classes, lit(_MAX_POWER))) - 2)
        - classes.n_rows * try_divide(total_bits, n_zeros)
        + zero_classes * try_divide(zero_bits, n_rows)
    )
    is_too_rare = (
        (col("least") > 0)
        & (n_zeros > 1)
        & (total_bits - zero_bits + _MARGIN_BITS < min_mdl_cost)
    )
    return feature_stats_df.select(
        "feature",
        "n_nonzero",
        "n_tallies",
        (col("varies") & ~is_too_rare).alias("may_split"),
    )


def _x_log_x(count: Column) -> Column:
    return when(count > 0, count * log2(count)).otherwise(0.0)


def _add_zero_value_counts(
    counts_df: DataFrame, features: MaterializedTable, classes: MaterializedTable
) -> DataFrame:
    """Filter the counts to ``features`` and add a row for each feature and class that has zero values."""
    nonzero_counts_df = features.attach(counts_df, ["feature"], "semi")
    class_sizes = classes.df.agg(expr("collect_list(struct(label, count))")).scalar()
    zero_counts_df = (
        features.df.withColumn("classes", class_sizes)
        .selectExpr("feature", "inline(classes)")
        .union(nonzero_counts_df.selectExpr("feature", "label", "-count"))
        .groupBy("feature", "label")
        .agg(lit(0.0).alias("value"), F.sum("count").alias("count"))
    )
    return nonzero_counts_df.unionByName(zero_counts_df.filter("count > 0"))
