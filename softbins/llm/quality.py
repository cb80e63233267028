"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting is a single
aggregation of normal equations across partitions and can use every labelled row. Aggregating per
fold provides cross-validation errors for selecting the penalty and out-of-fold scores for
isotonic calibration, without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    stddev_pop,
    struct,
)

from softbins.llm.rows import text_or_empty
from softbins.llm.tasks import map_column, sum_partitions
from softbins.llm.text_statistics import (
    TextStatistics,
    compute_batch_statistics,
    text_statistics,
)
from softbins.operators.pinned import (
    materialize,
    materialize_as_table,
    stage_as_parquet,
)

DEFAULT_THRESHOLD = 0.3

_N_STATISTICS = len(TextStatistics._fields)
_N_FOLDS = 4
_PENALTIES = np.logspace(-3, 1, 9)
# Clip standardized statistics to this bound, since the kernel can't extrapolate far from the training data.
_MAX_DEVIATIONS = 3.5
# Bin width for ridge scores before calibration. Binning bounds the rows collected to the driver.
_SCORE_STEP = 0.005
_ROWS_PER_SUM = 200_000


@dataclass(frozen=True)
class FourierMap:
    """Features whose inner products approximate a Gaussian kernel of the standardized statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        phases = z_scores @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive class prior as its intercept and a monotonic probability calibration curve."""

    features: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: str = "text") -> Column:
        """Return the probability that the full text is labelled high quality. Null is scored as an empty string."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = (
                self.prior
                + self.features(compute_batch_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(scores, self.knots, self.probabilities))

        return map_column(text_or_empty(text), predict_batch, "double")

    def score(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, computed from the text alone. No rows are dropped."""
        return docs_df.withColumn("score", self.probability(text))

    def keep(
        self,
        docs_df: DataFrame,
        text: str = "text",
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving their columns unchanged."""
        return docs_df.filter(self.probability(text) >= threshold)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    seed: int = 0,
) -> QualityModel:
    """Fit on every document labelled 0 or 1 in ``labels_df``. Only statistics are shuffled, not the raw text.

    Other labels and null ids are ignored. Multiple labels for an id are averaged, and duplicate
    documents each count as an example. If there is only one class, every text gets that label as
    its score; if there are no labelled documents, every text scores 0.5.

    Args:
        n_frequencies: Number of random frequencies, each giving two features. More approximate the kernel better.
        bandwidth: The kernel width, in standard deviations of the statistics.
    """
    targets_df = (
        labels_df.filter(col(label).isin(0, 1))
        .groupBy(col(doc_id).alias("id"))
        .agg(avg(label).alias("target"))
    )
    labelled_df = _build_training_examples(
        docs_df.select(col(doc_id).alias("id"), col(text).alias("text")), targets_df
    )
    stat_cols = [col("statistics")[i] for i in range(_N_STATISTICS)]
    # Duplicate texts hash to the same fold, which prevents leakage into out-of-fold scores.
    examples = materialize_as_table(
        labelled_df.selectExpr(
            "statistics", "target", f"pmod(hash(statistics), {_N_FOLDS}) AS fold"
        ),
        prior=coalesce(avg("target"), lit(0.5)),
        centre=array(*(coalesce(avg(stat_col), lit(0.0)) for stat_col in stat_cols)),
        spread=array(
            *(greatest(stddev_pop(stat_col), lit(0.01)) for stat_col in stat_cols)
        ),
    )
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (_N_STATISTICS, n_frequencies)
    )
    feature_map = FourierMap(
        np.array(examples.stats["centre"]),
        np.array(examples.stats["spread"]),
        frequencies,
    )
    prior = examples.stats["prior"]
    if not examples.n_rows:
        return QualityModel(
            feature_map,
            prior,
            np.zeros(2 * n_frequencies),
            np.zeros(1),
            np.array([prior]),
        )

    n_partitions = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        examples.n_rows // _ROWS_PER_SUM,
    )
    train_df = examples.df.coalesce(n_partitions)
    weights, fold_weights = _solve_ridge_cv(
        _normal_equations(train_df, feature_map, prior)
    )
    return QualityModel(
        feature_map,
        prior,
        weights,
        *_calibrate(train_df, feature_map, prior, fold_weights),
    )


def isotonic_curve(
    scores: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on points sorted by score; return each pool's mean score and target."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * weights, targets * weights, weights]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, target_sums, weight_sums = np.transpose(pools)
    return score_sums / weight_sums, np.clip(target_sums / weight_sums, 0, 1)


def _build_training_examples(texts_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return ``statistics`` and ``target`` for each labelled text.

    If the targets fit the broadcast limit, join first and compute statistics only for matching texts.
    Otherwise, compute statistics for all texts before the join to avoid shuffling the raw text.
    """
    materialized_targets = materialize(targets_df)
    statistics = text_statistics().alias("statistics")
    if materialized_targets.is_small:
        return materialized_targets.attach(texts_df, ["id"]).select(
            statistics, "target"
        )
    return materialized_targets.attach(
        stage_as_parquet(texts_df.select("id", statistics)), ["id"]
    )


def _statistics_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _N_STATISTICS)


def _normal_equations(
    train_df: DataFrame, feature_map: FourierMap, prior: float
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the centred target appended as the last column."""
    n_cols = 2 * feature_map.frequencies.shape[1] + 1

    def compute_fold_grams(batch: pa.RecordBatch) -> np.ndarray:
        design = np.column_stack(
            [
                feature_map(_statistics_matrix(batch["statistics"])),
                batch["target"].to_numpy() - prior,
            ]
        )
        folds = (design[batch["fold"].to_numpy() == fold] for fold in range(_N_FOLDS))
        return np.stack([rows.T @ rows for rows in folds])

    return sum_partitions(train_df, compute_fold_grams, (_N_FOLDS, n_cols, n_cols))


def _solve_ridge_cv(fold_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-data and leave-one-fold-out weights for the penalty with the lowest cross-validation error."""
    total_gram = fold_grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = [
            np.append(solve_ridge(total_gram - gram, penalty), -1)
            for gram in fold_grams
        ]
        return sum(
            coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams)
        )

    best_penalty = min(_PENALTIES, key=compute_cv_error)
    return solve_ridge(total_gram, best_penalty), np.array(
        [solve_ridge(total_gram - gram, best_penalty) for gram in fold_grams]
    )


def _calibrate(
    train_df: DataFrame, feature_map: FourierMap, prior: float, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def predict_out_of_fold(batch: pa.StructArray) -> pa.Array:
        weights = fold_weights[batch.field("fold").to_numpy()]
        return pa.array(
            np.clip(
                prior
                + np.vecdot(
                    feature_map(_statistics_matrix(batch.field("statistics"))), weights
                ),
                -1,
                2,
            )
        )

    score_bins_df = (
        train_df.select(
            "target",
            map_column(
                struct("statistics", "fold"), predict_out_of_fold, "double"
            ).alias("score"),
        )
        .groupBy(floor(col("score") / _SCORE_STEP))
        .agg(avg("score"), avg("target"), count("*"))
    )
    return isotonic_curve(*np.transpose(sorted(score_bins_df.collect()))[1:])
