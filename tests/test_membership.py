"""Test fuzzification, model reports and model evaluation."""

import math

import pytest

from softbins import FitSettings, FuzzyModel, evaluation, screen
from softbins.operators import membership, reports
from softbins.operators.values import feature_values
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import (
    NAN,
    ROW_SCHEMA,
    INVALID_ROWS,
    points,
    create_df,
    make_valid_rows,
)

CORES = {
    0: [-1.0, 0.0, 1.5, 2.0, 3.0, 4.5, 7.0],
    1: [0.0, 2.0, 50.0, 60.0],
    2: [],
    3: [3.3],
}
ROWS = make_valid_rows(120)


def make_fuzzy_model(spark, cores=CORES):
    return FuzzyModel(
        create_df(spark, cores.items(), "feature int, cores array<double>")
    )


def test_fuzzify_matches_triangular_membership_functions(spark, either_plan):
    rows = [*ROWS, (500, 0, 1.0, [1.5, NAN, 0.0, None]), (501, 0, 1.0, None)]
    expected = [
        (row_id, feature, set_id, degree)
        for row_id, _, _, features in rows
        for feature, x in enumerate(features or [])
        for set_id in range(len(CORES[feature]))
        if x is not None
        and math.isfinite(x)
        and (degree := brute_force.membership(x, CORES[feature], set_id))
    ]
    assert_rows(
        make_fuzzy_model(spark).fuzzify(create_df(spark, rows, ROW_SCHEMA), ["row_id"]),
        expected,
    )


def test_strongest_sets_selects_lower_set_on_tie_and_matching_set_at_peak(spark):
    low = math.nextafter(1, 2)
    high = math.nextafter(low, 2)
    model = make_fuzzy_model(spark, {0: [-4.0, 0.0, low, high]})
    expected_by_value = {
        -9.0: (0, 1.0),
        -2.0: (0, 0.5),
        -1.0: (1, 0.75),
        -0.0: (1, 1.0),
    }
    expected_by_value |= {low: (2, 1.0), high: (3, 1.0), 9.0: (3, 1.0)}
    df = create_df(
        spark, [(x, [x]) for x in expected_by_value], "x double, features array<double>"
    )
    assert [
        row[2:] for row in collect_sorted_rows(model.strongest_sets(df, ["x"]))
    ] == list(expected_by_value.values())


def test_with_terms_selects_smallest_term_per_set(spark):
    sets = make_fuzzy_model(spark, {0: [0.0, 1.0]}).sets
    terms = [
        (0, -0.0, "Zero "),
        (0, 0.0, "nil"),
        (0, 0.0, None),
        (0, 1.0, None),
        (0, NAN, "A"),
    ]
    terms_df = create_df(spark, terms, "feature int, core double, term string")
    actual_df = membership.with_terms(membership.list_sets(sets), sets, terms_df)
    assert collect_sorted_rows(actual_df, "set_id", "term") == [(0, "Zero "), (1, None)]


def test_triangles_are_bounded_by_adjacent_peaks(spark, either_plan):
    expected = [
        (feature, i, peaks[max(i - 1, 0)], peak, peaks[min(i + 1, len(peaks) - 1)])
        for feature, peaks in CORES.items()
        for i, peak in enumerate(peaks)
    ]
    assert_rows(make_fuzzy_model(spark).triangles(), expected)


def test_score_sets_computes_entropy(spark, either_plan):
    values_df = feature_values(create_df(spark, ROWS, ROW_SCHEMA))
    sets = make_fuzzy_model(spark).sets
    expected = []
    for feature, peaks in CORES.items():
        masses = brute_force.compute_class_masses(points(ROWS, feature), peaks)
        for set_id, class_masses in enumerate(masses):
            entropies = brute_force.entropy(class_masses), brute_force.weighted_entropy(
                masses
            )
            expected.append((feature, set_id, sum(class_masses), *entropies))
    assert_rows(membership.score_sets(values_df, sets), expected)
    assert_rows(
        membership.score_sets(values_df.limit(0), sets),
        [(*row[:2], 0.0, 0.0, 0.0) for row in expected],
    )


def test_drift_is_distance_between_mean_memberships(spark):
    sets = make_fuzzy_model(spark, {0: [0.0, 4.0, 8.0]}).sets
    train_df, new_df = (
        create_df(spark, [(0, x) for x in xs], "feature int, value double")
        for xs in ([0.0, 2.0], [4.0])
    )
    expected = [(0, 0, 0.75, 0, 0.75), (0, 1, 0.25, 1, 0.75), (0, 2, 0, 0, 0.75)]
    assert_rows(membership.membership_drift(train_df, new_df, sets), expected)
    assert (
        collect_sorted_rows(
            membership.membership_drift(train_df, new_df.limit(0), sets),
            "new_share",
            "drift",
        )
        == [(None, None)] * 3
    )


def test_reports_include_discarded_features_in_mean_but_not_minimum(spark):
    three_cores = [0.0, 1.0, 2.5]
    four_cores = [0.0, 1.0, 2.0, 3.0]
    model = make_fuzzy_model(
        spark, {7: three_cores, 5: four_cores, 0: [], 2: three_cores, 3: four_cores}
    )
    assert collect_sorted_rows(reports.total_fuzzy_sets(model.cores)) == [(14,)]
    assert collect_sorted_rows(reports.average_fuzzy_sets(model.cores)) == [(2.8,)]
    assert collect_sorted_rows(reports.max_fuzzy_sets(model.cores)) == [(3, 4)]
    assert collect_sorted_rows(reports.min_fuzzy_sets(model.cores)) == [(2, 3)]
    assert collect_sorted_rows(model.discarded_features()) == [(0,)]
    assert collect_sorted_rows(model.describe())[0] == (0, 0, [], 5, 4, 1)
    assert collect_sorted_rows(model.list_cores())[:2] == [(0, 0, None), (2, 0, 0.0)]
    assert model.listing().splitlines()[:3] == [
        "5 continuous features: 4 partitioned, 1 discarded",
        "feature 0: discarded",
        "feature 2: 0.0, 1.0, 2.5",
    ]
    assert reports.min_fuzzy_sets(model.cores.filter("feature = 0")).isEmpty()


def test_features_are_ranked_by_gain(spark):
    gains = {
        feature: brute_force.gain(points(ROWS, feature), peaks)
        for feature, peaks in CORES.items()
    }
    ranked_features = sorted(
        gains, key=lambda feature: (-round(gains[feature], 9), feature)
    )
    expected = [
        (feature, len(CORES[feature]), gains[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    assert_rows(
        evaluation.rank_features(
            make_fuzzy_model(spark), create_df(spark, ROWS, ROW_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("step", [-1, 3], ids=["negative ids", "one fold only"])
def test_cross_validation_excludes_holdout_fold_from_training(spark, step):
    rows = [(row_id * step, *rest) for row_id, *rest in ROWS]
    expected = []
    for fold in range(3):
        train, test = (
            points([row for row in rows if (row[0] % 3 == fold) == is_holdout], 0)
            for is_holdout in (False, True)
        )
        cores = brute_force.cores(
            train, brute_force.compute_equal_frequency_edges([x for x, _ in train], 20)
        )
        gains = (
            brute_force.gain(subset, cores) if subset else 0.0
            for subset in (train, test)
        )
        expected.append((fold, 0, len(cores), *gains))
    settings = FitSettings(categorical=[1, 2, 3], max_bins=20, shard_by=())
    data = screen(create_df(spark, rows + INVALID_ROWS, ROW_SCHEMA))
    assert_rows(
        evaluation.cross_validate(data, settings, "row_id", n_folds=3), expected
    )
