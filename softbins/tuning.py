"""Tune fit settings by the classification accuracy of their fuzzy sets on a holdout set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, try_divide, zeroifnull

from softbins.classifiers.bayes import FuzzyBayes
from softbins.classifiers.votes import with_constant_feature
from softbins.fitting import fit_model
from softbins.model import FuzzyModel
from softbins.operators.pinned import materialize
from softbins.operators.validation import TrainingSet
from softbins.settings import FitSettings
from softbins.sweeps import fit_each


@dataclass(frozen=True)
class FuzzyClassifier:
    """Fitted fuzzy sets with their settings, and the naive Bayes classifier trained on them."""

    model: FuzzyModel
    bayes: FuzzyBayes

    @classmethod
    def train(cls, data: TrainingSet, settings: FitSettings) -> FuzzyClassifier:
        """Fit the fuzzy sets, then train the classifier on the same rows."""
        model = fit_model(data, settings)
        return cls(model, FuzzyBayes.train(data.rows, model.sets))

    def predict(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Predict the most likely class for each valid row, returning ``row_id, predicted, probability``."""
        return self.bayes.predict(df, row_id)

    def save(self, folder: str) -> None:
        """Save the classifier to a new folder. ``FuzzyModel.load`` can read just the fuzzy sets from it."""
        self.model.save(folder)
        self.bayes.factors.df.write.parquet(f"{folder}/factors")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FuzzyClassifier:
        """Load a classifier written by ``save``."""
        model = FuzzyModel.load(spark, folder)
        return cls(
            model,
            FuzzyBayes(
                with_constant_feature(model.sets),
                materialize(spark.read.parquet(f"{folder}/factors")),
            ),
        )


def compare_settings(
    data: TrainingSet,
    settings: Mapping[int, FitSettings],
    holdout_condition: str,
    row_id: str,
) -> DataFrame:
    """Evaluate each setting, returning ``setting_id, n_cores, n_points, n_right, accuracy``.

    Rows matching the SQL predicate ``holdout_condition`` are scored; only the rest are used to fit the
    sets and the classifier. Rows with the same ``row_id`` must be duplicates, and each is counted. All
    settings share the same passes over the data. A setting with no cores predicts the majority class.
    """
    train_condition = f"NOT coalesce({holdout_condition}, false)"
    models = fit_each(
        data, settings, "setting_id", dict.fromkeys(settings, train_condition)
    )
    classifiers = FuzzyBayes.train(
        data.rows.filter(train_condition), models.sets, list(settings)
    )
    holdout_df = (
        data.rows.filter(holdout_condition)
        .groupBy(row_id, "label", "features")
        .agg(count("*").alias("n_points"))
    )
    scored_df = classifiers.predict(
        holdout_df, [row_id, "label", "n_points"]
    ).selectExpr(
        "setting_id", "n_points", "if(predicted = label, n_points, 0) AS n_right"
    )
    core_counts_df = classifiers.sets.extents.df.selectExpr(
        "setting_id", "if(feature < 0, 0, n_edges) AS n_cores"
    )
    totals_df = (
        core_counts_df.unionByName(scored_df, allowMissingColumns=True)
        .groupBy("setting_id")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_cores", "n_points", "n_right")
            )
        )
    )
    return totals_df.withColumn("accuracy", try_divide("n_right", "n_points"))


def select_best_setting(comparison_df: DataFrame) -> int | None:
    """Return the setting id with the most correct predictions, breaking ties by fewest cores, then lowest id."""
    best_row = comparison_df.orderBy(desc("n_right"), "n_cores", "setting_id").first()
    return best_row and best_row.setting_id
