"""Naive Bayes on fuzzy set memberships."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, log, when, zeroifnull

from softbins.classifiers.votes import (
    CONSTANT_FEATURE,
    select_best_label,
    replicate_per_model,
    with_constant_feature,
)
from softbins.operators.grid import Grid
from softbins.operators.membership import (
    aggregate_at_peaks,
    list_sets,
    memberships,
    set_masses,
)
from softbins.operators.ordered import dealt_by
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
)
from softbins.operators.values import feature_values


@dataclass(frozen=True)
class FuzzyBayes:
    """A trained fuzzy naive Bayes classifier, or one per model when there are several.

    Attributes:
        sets: The fuzzy sets, including a constant feature for the class prior.
        factors: Table of ``keys, set_id, candidate, factor``. ``factor`` is the smoothed fraction
            of a class's rows in a set, or the class's row count for the prior.
        models: The model IDs, if the sets come from ``fit_each``.
    """

    sets: Grid
    factors: MaterializedTable
    models: Sequence[int] = ()

    @classmethod
    def train(
        cls, rows: DataFrame, sets: Grid, models: Sequence[int] = ()
    ) -> FuzzyBayes:
        """Train all ``models`` in one pass over valid labelled rows, using add-one smoothing."""
        sets = with_constant_feature(sets, models)
        values = _values(rows, ["label"])
        weight_col = None
        keys = list(sets.keys)
        if len(models) > 1:
            values = aggregate_at_peaks(values, sets.united(), ["label"])
            weight_col = "weight"
        masses = materialize(
            set_masses(
                replicate_per_model(values, sets, models), sets, ["label"], weight_col
            )
        ).df
        is_prior = col("feature") == CONSTANT_FEATURE
        class_counts = masses.groupBy(*keys, "label").agg(
            F.round(F.sum("mass")).alias("n_rows")
        )
        set_class_pairs = sets.extents.attach(list_sets(sets), keys).join(
            class_counts, keys
        )
        likelihood = (zeroifnull("mass") + 1) / (col("n_rows") + col("n_edges"))
        factors = set_class_pairs.join(
            masses, [*keys, "set_id", "label"], "left"
        ).withColumn("factor", when(is_prior, col("n_rows")).otherwise(likelihood))
        return cls(
            sets,
            materialize(
                factors.selectExpr(*keys, "set_id", "label AS candidate", "factor")
            ),
            models,
        )

    def predict(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Predict the most likely class per valid row and model, returning ``id_cols, by, predicted, probability``.

        Each row expands to one term per model, feature and class. Rows are repartitioned by ID
        before this expansion, so the terms are aggregated within the task that produces them.
        """
        input_table = materialize_as_table(
            rows.select(*dict.fromkeys([*id_cols, "features"]))
        )
        n_terms = (
            self.factors.df.select(*self.sets.keys, "candidate").distinct().count()
        )
        values = _values(
            dealt_by(input_table.df, id_cols, input_table.n_rows * n_terms), id_cols
        )
        memberships_df = memberships(
            replicate_per_model(values, self.sets, self.models), self.sets, above=0.0
        )
        group_cols = [*id_cols, *self.sets.keys[:-1]]
        log_scores = (
            self.factors.attach(memberships_df, [*self.sets.keys, "set_id"])
            .groupBy(*group_cols, "candidate", "feature")
            .agg(F.sum(col("membership") * col("factor")).alias("factor"))
            .groupBy(*group_cols, "candidate")
            .agg(F.sum(log("factor")).alias("score"))
        )
        return select_best_label(log_scores, group_cols, logarithmic=True).select(
            *group_cols,
            col("winner").alias("predicted"),
            col("share").alias("probability"),
        )


def _values(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    padded = rows.withColumn("features", concat(array(lit(0.0)), "features"))
    return feature_values(padded, keep).withColumn(
        "feature", col("feature") + CONSTANT_FEATURE
    )
