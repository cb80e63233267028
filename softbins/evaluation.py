"""Model evaluation: feature ranking, strategy comparison, data size experiments and cross-validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, row_number, size

from softbins.functions.numeric import index_array
from softbins.functions.sampling import sampling_value
from softbins.model import FuzzyModel
from softbins.operators.membership import aggregate_at_peaks, information_gain
from softbins.operators.scoring import reported_gain
from softbins.operators.validation import TrainingSet
from softbins.operators.values import feature_values
from softbins.settings import ALLOWED_NAMES, FitSettings
from softbins.sweeps import fit_each

# Gains are rounded to this many decimal places before ranking.
_RANK_DECIMALS = 9


def model_gains(model: FuzzyModel, rows: DataFrame) -> DataFrame:
    """Compute each feature's information gain on valid rows, returning ``by, feature, n_sets, gain``."""
    return _join_set_counts(
        model, information_gain(feature_values(rows, [*model.by, "label"]), model.sets)
    )


def rank_features(model: FuzzyModel, rows: DataFrame) -> DataFrame:
    """Return ``model_gains`` with a ``gain_rank`` column, where 1 is a model's most informative feature."""
    # Each model has one row per feature, so window partitions are bounded by the feature count.
    rank_window = Window.partitionBy(*model.by).orderBy(
        F.round("gain", _RANK_DECIMALS).desc(), "feature"
    )
    return model_gains(model, rows).withColumn(
        "gain_rank", row_number().over(rank_window)
    )


def compare_strategies(
    data: TrainingSet, settings: FitSettings, budgets: Sequence[int]
) -> DataFrame:
    """Fit every strategy at every bin budget and return ``strategy, max_bins, feature, n_sets, gain``."""
    trials = [
        replace(settings, strategy=strategy, max_bins=max_bins)
        for strategy, max_bins in product(ALLOWED_NAMES["strategy"], budgets)
    ]
    models = fit_each(data, dict(enumerate(trials)), "trial")
    values = _weighted_values_per_model(models, range(len(trials)), data.rows)
    gains = _join_set_counts(
        models, information_gain(values, models.sets, weight="weight")
    )
    setting_cols = (
        lit([getattr(trial, name) for trial in trials])[col("trial")].alias(name)
        for name in ("strategy", "max_bins")
    )
    return gains.select(*setting_cols, "feature", "n_sets", "gain")


def complexity_by_data_size(
    data: TrainingSet, settings: FitSettings, percents: Sequence[int], key: str
) -> DataFrame:
    """Fit models on nested samples drawn by ``key`` and report model complexity for each non-empty sample."""
    rows = data.rows.withColumn("share_ticket", sampling_value(key, settings.seed))
    sample_filters = {
        percent: f"share_ticket < {percent} / 100" for percent in percents
    }
    models = fit_each(
        replace(data, rows=rows),
        dict.fromkeys(sample_filters, settings),
        "data_percent",
        sample_filters,
    )
    counts_sql = ", ".join(
        f"{percent}, count_if({predicate})"
        for percent, predicate in sample_filters.items()
    )
    sizes = rows.selectExpr(f"map({counts_sql}) AS sizes").selectExpr(
        "explode(sizes) AS (data_percent, n_rows)"
    )
    return sizes.filter("n_rows > 0").join(models.complexity(), "data_percent")


def cross_validate(
    data: TrainingSet, settings: FitSettings, key: str, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return ``fold, feature, n_sets, train_gain, test_gain``.

    A row's fold is its integer ``key`` modulo ``n_folds``, so duplicate rows stay in the same fold.
    """
    rows = data.rows.withColumn("own_fold", pmod(key, lit(n_folds)))
    train_filters = {fold: f"own_fold != {fold}" for fold in range(n_folds)}
    models = fit_each(
        replace(data, rows=rows),
        dict.fromkeys(train_filters, settings),
        "fold",
        train_filters,
    )
    values = _weighted_values_per_model(
        models, train_filters, rows, ["own_fold"]
    ).selectExpr("*", "own_fold = fold AS held_out")
    gains = (
        information_gain(values, models.sets, ["held_out"], weight="weight")
        .withColumn("gain", reported_gain("gain"))
        .groupBy("fold", "feature")
        .agg(
            expr("max(gain) FILTER (WHERE NOT held_out) AS train_gain"),
            expr("max(gain) FILTER (WHERE held_out) AS test_gain"),
        )
    )
    return _join_set_counts(models, gains).withColumn("fold", expr("int(fold)"))


def _weighted_values_per_model(
    models: FuzzyModel,
    model_ids: Iterable[int],
    rows: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate rows into a few weighted values valid for all models, then replicate them per model."""
    weighted_values = aggregate_at_peaks(
        feature_values(rows, [*by, "label"]), models.sets.united(), [*by, "label"]
    )
    return weighted_values.withColumn(
        models.by[0], explode(index_array(model_ids).cast("array<bigint>"))
    )


def _join_set_counts(model: FuzzyModel, gains: DataFrame) -> DataFrame:
    """Return every feature's ``n_sets`` and gains, filling gains with 0 for features with no sets or rows."""
    set_counts = model.cores.select(*model.by, "feature", size("cores").alias("n_sets"))
    metric_cols = [
        column for column in gains.columns if column not in set_counts.columns
    ]
    return set_counts.join(gains, [*model.by, "feature"], "left").fillna(
        0.0, metric_cols
    )
