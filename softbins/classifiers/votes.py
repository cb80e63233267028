"""Helpers for selecting a class from scores and measuring accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from softbins.operators.grid import Grid

# Scores within this relative tolerance of the best score are treated as tied.
RELATIVE_TIE_TOLERANCE = 1e-9
# A synthetic feature with a single set in which every row has full membership.
CONSTANT_FEATURE = -1


def with_constant_feature(sets: Grid, model_ids: Sequence[int] = ()) -> Grid:
    """Add the ``CONSTANT_FEATURE`` set to ``sets``, once per model ID if there are multiple models."""
    constant_edge = sets.pages.df.sparkSession.sql(
        f"SELECT {CONSTANT_FEATURE} AS feature, 0 AS pos, 0D AS edge"
    )
    edges = sets.edges().unionByName(
        replicate_per_model(constant_edge, sets, model_ids)
    )
    return Grid.of_edges(edges, sets.keys[:-1], max(sets.longest, 1))


def replicate_per_model(
    rows: DataFrame, sets: Grid, model_ids: Sequence[int]
) -> DataFrame:
    """Replicate the rows for each model ID if ``sets`` is keyed by model."""
    if len(sets.keys) == 1:
        return rows
    id_col, _ = sets.keys
    return rows.withColumn(id_col, explode(lit(list(model_ids)).cast("array<bigint>")))


def select_best_label(
    scores: DataFrame, by: Sequence[str], logarithmic: bool = False
) -> DataFrame:
    """Select each group's top label, given one ``score`` per ``candidate``. Ties go to the smallest label.

    Returns ``by, winner, share, total``: the group, the label, its normalized score and the sum of
    scores. Log scores are shifted by the group maximum before exponentiation to avoid underflow.
    """
    max_score = F.max("score").over(Window.partitionBy(*by))
    if logarithmic:
        scores = scores.withColumns(
            {"score": exp(col("score") - max_score), "best": lit(1.0)}
        )
    else:
        scores = scores.withColumn("best", max_score)
    is_top_score = col("score") >= col("best") * (1 - RELATIVE_TIE_TOLERANCE)
    best_labels = scores.groupBy(*by).agg(
        F.min(when(is_top_score, struct("candidate", "score"))).alias("first"),
        F.sum("score").alias("total"),
    )
    normalized_score = try_divide("first.score", "total").alias("share")
    return best_labels.select(
        *by, col("first.candidate").alias("winner"), normalized_score, "total"
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare ``predicted`` with ``label`` and return ``by, n_points, n_right, accuracy``."""
    n_correct = count_if(col("predicted") == col("label"))
    return predictions.groupBy(*by).agg(
        count("*").alias("n_points"),
        n_correct.alias("n_right"),
        try_divide(n_correct, count("*")).alias("accuracy"),
    )
