"""Test task-local aggregation of membership degrees over feature vectors."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from softbins import FuzzyModel
from softbins.classifiers import tree
from softbins.operators import membership
from softbins.operators.values import feature_values
from softbins.session import TASK_ROWS
from tests.comparing import assert_rows, collect_sorted_rows
from tests.conftest import override_spark_conf
from tests.samples import ROW_SCHEMA, create_df, make_valid_rows


def make_fuzzy_sets(spark, cores):
    return FuzzyModel(
        create_df(spark, cores.items(), "feature int, cores array<double>")
    ).sets


@pytest.mark.parametrize("max_cells", [1, 50, 10_000])
def test_vector_masses_match_set_masses_of_exploded_values(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(membership, "_MASSES_PER_TASK", max_cells)
    sets = make_fuzzy_sets(
        spark,
        {
            0: [-1.0, 0.0, 5e-324, 2.0],
            1: [-1.5e308, 1.5e308],
            2: [3.0],
            3: [],
            9: [0.0, 1.0],
        },
    )
    rng = random.Random(1)
    values = [-1.7e308, -1.0, -0.3, -0.0, 0.0, 5e-324, 0.7, 2.0, 3.0, 1e308]
    rows = [
        (rng.choice(["a", "b", None]), n % 3, rng.random(), rng.choices(values, k=4))
        for n in range(300)
    ]
    rows = create_df(
        spark, rows, "node string, label int, weight double, features array<double>"
    )
    group_cols = ["node", "label"]
    expected_df = membership.set_masses(
        feature_values(rows, [*group_cols, "weight"]), sets, group_cols, "weight"
    )
    assert_rows(
        membership.vector_masses(rows, sets, group_cols, "weight"),
        collect_sorted_rows(expected_df),
    )


def test_wide_tree_level_aggregates_each_small_node_in_one_partition(
    spark, monkeypatch
):
    sets = make_fuzzy_sets(
        spark, dict.fromkeys(range(3), [peak / 4 for peak in range(-8, 32)])
    )
    df = create_df(spark, make_valid_rows(400), ROW_SCHEMA).repartition(4)
    captured_dfs = []
    options = {"max_depth": 2, "min_mass": 3.0, "min_gain": -1.0}
    baseline_tree = tree.FuzzyTree.train(df, sets, **options)
    monkeypatch.setattr(
        tree,
        "vector_masses",
        lambda *args: captured_dfs.append(args[0]) or membership.vector_masses(*args),
    )
    with override_spark_conf(spark, {TASK_ROWS: 1000}):
        repartitioned_tree = tree.FuzzyTree.train(df, sets, **options)
    partition_nodes = collect_sorted_rows(
        captured_dfs[-1].select("node", spark_partition_id()).distinct(), "node"
    )
    assert len(partition_nodes) == len(set(partition_nodes)) > 1
    assert_rows(
        repartitioned_tree.nodes.df, collect_sorted_rows(baseline_tree.nodes.df)
    )
