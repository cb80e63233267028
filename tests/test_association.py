"""Tests that association rule mining prunes itemsets that cannot be frequent."""

from softbins import FuzzyModel
from softbins.classifiers.association import association_rules
from softbins.operators.validation import screen
from tests.comparing import assert_rows, track_shuffle_writes
from tests.samples import create_df


def test_long_itemsets_with_infrequent_item_are_pruned_before_aggregation(spark):
    n_rare_items = 500
    cores = dict.fromkeys(range(4), [0.0, 1.0]) | {
        4: [float(peak) for peak in range(n_rare_items)]
    }
    fuzzy_sets = FuzzyModel(
        create_df(spark, cores.items(), "feature int, cores array<double>")
    ).sets
    data = screen(
        spark.range(n_rare_items).selectExpr(
            "1D AS label", "array(0D, 0D, 0D, 0D, double(id)) AS features"
        )
    )
    with track_shuffle_writes(spark) as shuffle_writes:
        rules_df = association_rules(
            data, fuzzy_sets, min_support=0.1, min_confidence=0.6
        )
    assert_rows(rules_df, [(f"{feature}:0", 1.0, 1, 1.0, 1.0) for feature in range(4)])
    assert sum(shuffle_writes) < 16 * n_rare_items
