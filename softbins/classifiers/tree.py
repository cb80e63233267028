"""A multiway fuzzy decision tree, grown one level per pass over the data.

An internal node splits on one feature and has a child for each of its fuzzy sets. A row's weight at
a node is the product of its memberships along the path, so it can reach several leaves, which all
vote. A node's ID is its path of ``/feature:set_id`` segments; the root's ID is the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from softbins.classifiers.votes import (
    CONSTANT_FEATURE,
    select_best_label,
    with_constant_feature,
)
from softbins.functions.entropy import entropy
from softbins.operators.grid import Grid
from softbins.operators.membership import memberships, vector_masses
from softbins.operators.ordered import dealt_by
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
)
from softbins.session import Limits

_CHILD = "concat(node, '/', feature, ':', set_id)"


@dataclass(frozen=True)
class FuzzyTree:
    """A trained fuzzy decision tree.

    Attributes:
        sets: The fuzzy sets.
        nodes: Table of ``node, depth, feature, label, mass`` with the training mass of each class
            in each non-empty node. ``feature`` is the split feature, or null for a leaf.
    """

    sets: Grid
    nodes: MaterializedTable

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        sets: Grid,
        max_depth: int = 3,
        min_mass: float = 20.0,
        min_gain: float = 0.01,
    ) -> FuzzyTree:
        """Train a tree on valid labelled rows.

        Each node splits on the feature with the highest fuzzy information gain among those not yet
        used on its path. It remains a leaf if that gain is at most ``min_gain`` or the node's mass
        is below ``min_mass``.
        """
        level = materialize(
            rows.groupBy("label")
            .count()
            .selectExpr("'' AS node", "label", "double(count) AS mass")
        )
        masses = level.df
        splits = level.df.selectExpr("node", "0 AS feature").limit(0)
        assignments = _assign_to_root(rows, ["label"])
        for _ in range(max_depth):
            level = materialize_as_table(
                _split_level(assignments, level, sets, min_mass, min_gain)
            )
            if not level.n_rows:
                break
            new_splits = level.reduced_to(
                level.df.selectExpr("parent AS node", "feature").distinct()
            )
            masses = masses.unionByName(level.df.select("node", "label", "mass"))
            splits = splits.unionByName(new_splits.df)
            assignments = _route_to_children(
                new_splits.attach(assignments, ["node"]), sets
            )
        nodes = masses.join(splits, "node", "left")
        return cls._of(
            sets,
            nodes.selectExpr(
                "node", "regexp_count(node, '/') AS depth", "feature", "label", "mass"
            ),
        )

    def predict(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Predict each valid row's class by weighted vote, returning ``id_cols, predicted``.

        Each leaf contributes its class proportions, scaled by the row's weight at that leaf.
        A branch with no training rows falls back to its parent's proportions.
        """
        nodes = self.nodes.df
        sets = with_constant_feature(self.sets)
        splits = self.nodes.reduced_to(
            nodes.selectExpr("node", "feature", "true AS is_known").distinct()
        )
        proportion_sql = "mass / sum(mass) OVER (PARTITION BY node) AS share"
        class_proportions = self.nodes.reduced_to(
            nodes.selectExpr("node", "label AS candidate", proportion_sql)
        )

        def join_splits(assignments: DataFrame) -> DataFrame:
            # Route rows with no further split through the constant feature to preserve their weight.
            voting_node = expr("if(is_known, node, voter)")
            feature = expr(f"coalesce(feature, {CONSTANT_FEATURE})")
            joined_df = splits.attach(assignments, ["node"], "left")
            return joined_df.withColumns(
                {"voter": voting_node, "feature": feature}
            ).drop("is_known")

        assignments = join_splits(
            _assign_to_root(rows, id_cols).selectExpr("*", "node AS voter")
        )
        for _ in range(self.nodes.stats["depth"]):
            assignments = join_splits(_route_to_children(assignments, sets))
        votes = class_proportions.attach(
            assignments.select(*id_cols, "weight", expr("voter AS node")), ["node"]
        )
        scores = votes.groupBy(*id_cols, "candidate").agg(
            expr("sum(weight * share) AS score")
        )
        return select_best_label(scores, id_cols).select(
            *id_cols, expr("winner AS predicted")
        )

    def save(self, folder: str) -> None:
        """Write the nodes, their class masses and the fuzzy sets to a new directory."""
        self.nodes.df.write.parquet(f"{folder}/nodes")
        self.sets.edges().write.parquet(f"{folder}/sets")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FuzzyTree:
        """Load a tree written by ``save``."""
        sets = Grid.of_edges(spark.read.parquet(f"{folder}/sets"))
        return cls._of(sets, spark.read.parquet(f"{folder}/nodes"))

    @classmethod
    def _of(cls, sets: Grid, nodes: DataFrame) -> FuzzyTree:
        return cls(sets, materialize(nodes, depth=F.max("depth")))


def _assign_to_root(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Spark would constant-fold a literal join key and turn the first lookup into a nested-loop join.
    return rows.select(
        *keep, "features", expr("explode(array('')) AS node"), expr("1D AS weight")
    )


def _route_to_children(assignments: DataFrame, sets: Grid) -> DataFrame:
    """Route rows from their current ``node``, which splits on ``feature``, to the matching children."""
    values = assignments.selectExpr(
        "*", "coalesce(double(get(features, feature)), 0D) AS value"
    )
    child_exprs = {"node": expr(_CHILD), "weight": expr("weight * membership")}
    return (
        memberships(values, sets)
        .withColumns(child_exprs)
        .drop("feature", "set_id", "membership")
    )


def _repartition_by_node(rows: DataFrame, n_aggregates: int) -> DataFrame:
    """Repartition by node if a level has too many partial aggregates for each task to hold them all.

    Nodes with a large ``total`` mass are salted to spread them across several tasks.
    """
    limits = Limits.of(rows.sparkSession)
    if n_aggregates <= limits.task_rows:
        return rows
    salt = pmod(xxhash64("features"), ceil(col("total") / limits.slice_rows)).alias(
        "salt"
    )
    return dealt_by(
        rows.select("node", "label", "weight", "features", salt),
        ["node", "salt"],
        n_aggregates,
    )


def _split_level(
    assignments: DataFrame,
    level: MaterializedTable,
    sets: Grid,
    min_mass: float,
    min_gain: float,
) -> DataFrame:
    """Split the nodes of a level and return ``parent, feature, node, label, mass`` for each new child."""
    node_stats = level.df.groupBy("node").agg(
        F.sum("mass").alias("total"), entropy("mass").alias("prior")
    )
    parents = level.reduced_to(
        node_stats.filter(
            (node_stats["total"] >= min_mass) & (node_stats["prior"] > min_gain)
        )
    )
    rows = _repartition_by_node(
        parents.attach(assignments, ["node"]), level.n_rows * (sets.pages.n_bytes // 8)
    )
    candidate_splits = vector_masses(rows, sets, ["node", "label"], "weight")

    # Each node has one candidate row per set and class, so window partitions are bounded by the model size.
    set_mass = F.sum("mass").over(Window.partitionBy("node", "feature", "set_id"))
    weighted_entropy = F.sum(expr("mass * log2(set_mass / mass)")).over(
        Window.partitionBy("node", "feature")
    )
    eligible_split = expr(
        "if(contains(node, concat('/', feature, ':')), NULL, struct(bits, feature))"
    )
    return (
        parents.attach(candidate_splits.repartition("node"), ["node"], skewed=False)
        .withColumn("set_mass", set_mass)
        .withColumn("bits", weighted_entropy)
        .withColumn("best", F.min(eligible_split).over(Window.partitionBy("node")))
        .filter(
            expr("feature = best.feature") & (expr("prior - bits / total") > min_gain)
        )
        .selectExpr("node AS parent", "feature", f"{_CHILD} AS node", "label", "mass")
    )
