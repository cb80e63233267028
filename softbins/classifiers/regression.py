"""Regression with interpretable fuzzy rules that map combinations of input sets to target estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt, when

from softbins.functions.numeric import as_double, is_finite
from softbins.operators.grid import Grid
from softbins.operators.membership import memberships
from softbins.operators.pinned import MaterializedTable, materialize

# Wildcard set ID representing all sets of a missing input.
_ANY_SET = -1
# Predictions fall back to the training mean when a row's total rule weight is at most this value.
_NEGLIGIBLE_WEIGHT = 1e-9


@dataclass(frozen=True)
class FuzzyRegression:
    """A regression model with rules ``set_<feature>..., weight, output``, each using one set per input.

    A row's matching degree for a rule is the product of its memberships. A rule's weight is the sum
    of the training rows' matching degrees, and its output is their degree-weighted mean target.
    A row matches up to 2 ** len(inputs) rules, so this is only suitable for a few inputs.
    """

    sets: Grid
    inputs: Sequence[int]
    rules: MaterializedTable

    @classmethod
    def train(
        cls, rows: DataFrame, sets: Grid, inputs: Sequence[int], target_col: str
    ) -> FuzzyRegression:
        """Train on rows whose target and selected ``features`` are all finite."""
        train_df = rows.select(
            "features", as_double(target_col).alias("target")
        ).filter(is_finite("target"))
        for feature in inputs:
            train_df = train_df.filter(is_finite(f"get(features, {feature})"))
        rules = (
            _match_rules(train_df, sets, inputs)
            .groupBy(*_condition_columns(inputs))
            .agg(
                F.sum("match").alias("weight"),
                expr("try_divide(sum(match * target), sum(match)) AS output"),
            )
        )
        mean = expr("try_divide(sum(weight * output), sum(weight))")
        return cls(sets, inputs, materialize(rules.filter("weight > 0"), mean=mean))

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``keep, predicted``, averaging rule outputs weighted by matching degree times rule weight.

        ``keep`` must uniquely identify a row. A missing input has full membership in every set.
        Rules are pre-aggregated over that input, so it reduces join fan-out instead of increasing it.
        """
        mean = lit(self.rules.stats["mean"]).cast("double")
        condition_cols = _condition_columns(self.inputs)
        if not condition_cols:
            return rows.select(*keep, mean.alias("predicted"))
        agg_exprs = expr("sum(weight) AS weight"), expr("sum(weight * output) AS total")
        rule_cube = self.rules.df.cube(*condition_cols).agg(*agg_exprs)
        matches = _match_rules(rows.select(*keep, "features"), self.sets, self.inputs)
        weight = expr("sum(match * weight)")
        predicted = when(
            weight > _NEGLIGIBLE_WEIGHT, expr("sum(match * total)") / weight
        ).otherwise(mean)
        joined_df = materialize(rule_cube.fillna(_ANY_SET, condition_cols)).attach(
            matches, condition_cols, "left"
        )
        return joined_df.groupBy(*keep).agg(predicted.alias("predicted"))


def prediction_error(predictions: DataFrame, target_col: str) -> DataFrame:
    """Compute ``n_rows, mean_absolute_error, root_mean_squared_error`` over rows with a non-null target."""
    error = col("predicted") - col(target_col)
    return predictions.agg(
        count(error).alias("n_rows"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        sqrt(avg(error * error)).alias("root_mean_squared_error"),
    )


def _condition_columns(inputs: Sequence[int]) -> list[str]:
    return [f"set_{feature}" for feature in inputs]


def _match_rules(rows: DataFrame, sets: Grid, inputs: Sequence[int]) -> DataFrame:
    matches = rows.withColumn("match", lit(1.0))
    for feature, condition_col in zip(inputs, _condition_columns(inputs)):
        value_sql = f"get(features, {feature})"
        # A null value gets full membership in exactly one set.
        values = matches.withColumns(
            {
                "feature": lit(feature),
                "value": when(is_finite(value_sql), as_double(value_sql)),
            }
        )
        matches = (
            memberships(values, sets, above=0.0)
            .withColumn(
                condition_col,
                when(is_finite(value_sql), col("set_id")).otherwise(_ANY_SET),
            )
            .withColumn("match", col("match") * col("membership"))
            .drop("feature", "set_id", "membership")
        )
    return matches
