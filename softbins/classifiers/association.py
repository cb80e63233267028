"""Fuzzy class association rules: frequent combinations of fuzzy sets that predict a class.

Adding a set to a pattern never increases its support, so frequent patterns are extended level by
level, as in Apriori. Each level takes one pass and shuffles only partial sums. Rows are expanded
only along prefixes of candidates, which are patterns whose subpatterns are all frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from softbins.operators.grid import Grid
from softbins.operators.membership import membership_baskets
from softbins.operators.pinned import (
    MaterializedTable,
    materialize_as_table,
    stage_as_parquet,
)
from softbins.operators.validation import TrainingSet

_THRESHOLD_TOLERANCE = 1e-12
_MIN_IMPROVEMENT = 1e-9
_SUBPATTERNS_SQL = "explode(transform(items, item -> array_remove(items, item)))"


def association_rules(
    data: TrainingSet, sets: Grid, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine association rules and return ``pattern, label, n_conditions, support, confidence``.

    A pattern, such as ``0:3,4:12``, has any number of ``feature:set_id`` items on distinct features.
    A row's matching degree is the product of its memberships. Support is a class's total matching
    degree divided by the row count; confidence divides it by the total across all classes. A rule
    is pruned unless its confidence exceeds that of every subpattern rule for the same class.
    """
    if min_support <= _THRESHOLD_TOLERANCE:
        raise ValueError(f"min_support must be positive, not {min_support}")
    baskets = stage_as_parquet(membership_baskets(data.rows, sets, ["label"]))
    singletons = _extend_patterns(
        baskets.selectExpr("*", "0L AS key", "-1 AS feature", "1D AS match")
    )

    levels, matches = [], singletons
    while True:
        frequent = (
            matches.groupBy("key", "prefix", "feature", "set_id", "label")
            .agg((F.sum("match") / data.n_rows).alias("support"))
            .withColumn(
                "confidence",
                try_divide("support", F.sum("support").over(Window.partitionBy("key"))),
            )
            .filter(col("support") >= min_support - _THRESHOLD_TOLERANCE)
            .withColumn(
                "as_rule",
                when(
                    col("confidence") >= min_confidence - _THRESHOLD_TOLERANCE,
                    col("confidence"),
                ),
            )
        )
        level = materialize_as_table(
            _with_best_subrule_confidence(frequent, levels[-1] if levels else None)
        )
        levels.append(level.df)
        if not level.n_rows:
            break
        if len(levels) == 1:
            # Skip candidate generation: every pair of frequent sets qualifies, so it would prune nothing.
            matches = _extend_patterns(
                level.reduced_to(level.df.select("key")).attach(
                    singletons, ["key"], "semi"
                )
            )
            continue
        prefixes = materialize_as_table(_prefix_keys(_generate_candidates(level.df)))
        if not prefixes.n_rows:
            break
        matches = _extend_along_prefixes(singletons, prefixes, len(levels))

    rules = reduce(DataFrame.unionByName, levels).filter(
        col("as_rule") > expr("coalesce(rival, -1)") + _MIN_IMPROVEMENT
    )
    pattern_sql = "array_join(transform(items, item -> concat_ws(':', item.feature, item.set_id)), ',') AS pattern"
    return rules.selectExpr(
        pattern_sql, "label", "size(items) AS n_conditions", "support", "confidence"
    )


def _extend_patterns(matches: DataFrame) -> DataFrame:
    """Extend each row's pattern with each item in its basket that has a higher feature index."""
    return (
        matches.selectExpr(
            "label", "basket", "key AS prefix", "feature AS last_feature", "match"
        )
        .selectExpr("*", "inline(basket)")
        .filter("feature > last_feature")
        .withColumns(
            {
                "match": expr("match * membership"),
                "key": xxhash64("prefix", "feature", "set_id"),
            }
        )
    )


def _extend_along_prefixes(
    singletons: DataFrame, prefixes: MaterializedTable, n_steps: int
) -> DataFrame:
    """Extend single-item patterns ``n_steps`` times, keeping only keys in ``prefixes`` at each step."""
    matches = prefixes.attach(singletons, ["key"], "semi")
    for _ in range(n_steps):
        matches = prefixes.attach(_extend_patterns(matches), ["key"], "semi")
    return matches


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Return the ``items`` of next-level patterns whose subpatterns are all frequent in the same class."""
    split = frequent.selectExpr(
        "label",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS tip",
    )
    return (
        split.join(split.withColumnRenamed("tip", "added"), ["label", "stem"])
        .filter("tip.feature < added.feature")
        .selectExpr("label", "concat(stem, array(tip, added)) AS items")
        .withColumn("part", expr(_SUBPATTERNS_SQL))
        .join(frequent.selectExpr("items AS part", "label"), ["part", "label"], "semi")
        .groupBy("label", "items")
        .count()
        .filter("count = size(items)")
        .select("items")
    )


def _prefix_keys(patterns: DataFrame) -> DataFrame:
    """Return the distinct hash keys of the patterns and all their prefixes."""
    key_sql = "aggregate(slice(items, 1, n), 0L, (prefix, item) -> xxhash64(prefix, item.feature, item.set_id)) AS key"
    return (
        patterns.selectExpr("items", "explode(sequence(1, size(items))) AS n")
        .selectExpr(key_sql)
        .distinct()
    )


def _with_best_subrule_confidence(
    frequent: DataFrame, previous_level: DataFrame | None
) -> DataFrame:
    """Add each pattern's ``items`` and ``rival``, the highest confidence of any rule on a proper subpattern."""
    last_item = array(struct("feature", "set_id"))
    base_cols = ["key", "label", "support", "confidence", "as_rule"]
    if previous_level is None:
        return frequent.select(
            *base_cols,
            last_item.alias("items"),
            lit(None).cast("double").alias("rival"),
        )
    return (
        frequent.join(
            previous_level.selectExpr("key AS prefix", "label", "items"),
            ["prefix", "label"],
        )
        .select(*base_cols, concat("items", last_item).alias("items"))
        .withColumn("part", expr(_SUBPATTERNS_SQL))
        .join(
            previous_level.selectExpr(
                "items AS part", "label", "greatest(as_rule, rival) AS best"
            ),
            ["part", "label"],
        )
        .groupBy(*base_cols, "items")
        .agg(F.max("best").alias("rival"))
    )
