"""If-then rules over the fuzzy sets of a few features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from softbins.classifiers.votes import select_best_label
from softbins.operators.grid import Grid
from softbins.operators.membership import memberships
from softbins.operators.values import feature_values


def learn_rule_base(
    rows: DataFrame, sets: Grid, features: Sequence[int], min_support: float = 1e-6
) -> DataFrame:
    """Learn one rule per combination of sets, returning ``set_<feature>..., rule_label, support, confidence``.

    A row's matching degree for a rule is the product of its memberships, and it matches at most two
    sets per feature. ``support`` is the sum of matching degrees, ``rule_label`` is the class with
    the largest sum, and ``confidence`` is that class's fraction of the support.
    """
    antecedents: list[str] = []
    matches = rows.select(
        col("label").alias("candidate"), "features", lit(1.0).alias("match")
    )
    for feature in features:
        values = feature_values(matches, matches.columns).filter(
            col("feature") == feature
        )
        antecedents.append(f"set_{feature}")
        matches = (
            memberships(values, sets, above=0.0)
            .withColumn("match", col("match") * col("membership"))
            .withColumnRenamed("set_id", antecedents[-1])
            .drop("feature", "membership")
        )
    scores = matches.groupBy(*antecedents, "candidate").agg(
        F.sum("match").alias("score")
    )
    rename_map = {"winner": "rule_label", "total": "support", "share": "confidence"}
    rules = select_best_label(scores, antecedents).withColumnsRenamed(rename_map)
    return rules.filter(col("support") > min_support).select(
        *antecedents, *rename_map.values()
    )
