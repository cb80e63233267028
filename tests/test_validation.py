"""Tests for row validation, settings validation, profiling and sampling."""

import math

import pytest

from softbins import FitSettings, InvalidInput, screen
from softbins.operators import profile, validation
from softbins.operators.values import feature_values, sample_rows
from softbins.sources.tables import SCHEMAS
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import (
    INF,
    NAN,
    ROW_SCHEMA,
    INVALID_ROWS,
    NUM_FEATURES,
    create_df,
    hash_to_unit_interval,
    make_valid_rows,
)


def create_linear_features_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "1D AS label", "array(id, 999 - id) AS features"
    )


def test_invalid_rows_are_quarantined_with_all_failure_reasons(spark, tmp_path):
    rows = [
        (1, 0, 0.0, [1.0] * NUM_FEATURES),
        (2, 0, -0.0, [2.0] * NUM_FEATURES),
        *INVALID_ROWS,
    ]
    dataset = screen(create_df(spark, rows, ROW_SCHEMA), quarantine=str(tmp_path))
    assert (dataset.n_rows, dataset.n_features, dataset.n_classes) == (
        2,
        NUM_FEATURES,
        1,
    )
    assert collect_sorted_rows(dataset.rows, "row_id") == [(1,), (2,)]
    assert dict(
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "row_id", "reason")
    ) == {
        -1: "null_label",
        -2: "non_finite_label",
        -3: "non_finite_label",
        -4: "null_features",
        -5: "wrong_width",
        -6: "wrong_width",
        -7: "null_value",
        -8: "nan_value",
        -9: "wrong_width,null_value,nan_value,infinite_value",
    }


@pytest.mark.parametrize(
    "rows, message", [([], "empty"), (INVALID_ROWS, "no row has a proper label")]
)
@pytest.mark.parametrize("with_quarantine", [False, True])
def test_input_without_valid_rows_is_rejected(
    spark, tmp_path, rows, message, with_quarantine
):
    with pytest.raises(InvalidInput, match=message):
        screen(
            create_df(spark, rows, ROW_SCHEMA),
            NUM_FEATURES,
            quarantine=str(tmp_path) if with_quarantine else None,
        )


def test_violations_are_counted_by_type(spark):
    df = create_df(spark, make_valid_rows(50) + INVALID_ROWS, ROW_SCHEMA)
    assert dict(
        collect_sorted_rows(validation.validate_input(df, NUM_FEATURES, 5))
    ) == {
        "null_label": 1,
        "non_finite_label": 2,
        "null_features": 1,
        "wrong_width": 3,
        "null_value": 2,
        "nan_value": 2,
        "infinite_value": 1,
        "invalid_rows": 9,
        "unknown_label": 1,
        "class_count": 2,
    }


def test_strict_validation_raises_on_any_violation(spark):
    valid_df = create_df(spark, make_valid_rows(50), ROW_SCHEMA)
    assert (
        validation.validate_input(valid_df, NUM_FEATURES, 3, strict=True).count() == 10
    )
    with pytest.raises(InvalidInput, match="class_count"):
        validation.validate_input(valid_df, NUM_FEATURES, 2, strict=True)
    with pytest.raises(InvalidInput, match="empty"):
        validation.validate_input(valid_df.limit(0), NUM_FEATURES, 3)


def test_settings_validation_reports_each_failed_rule(spark):
    settings_rows = [
        (1, 4, 3, None, None, None, None, None, None, None),
        (2, 4, 3, [3, 0, 3], "ENTROPY", 1, "equiwidth", INF, 1.0, 1.0),
        (3, None, 2, [1, None], "entropy\n", 0, "EquiWİdth", NAN, NAN, NAN),
        (4, 4, 3, [4], None, None, "", -0.0, 0.0, None),
    ]
    validated_df = validation.validate_settings(
        create_df(spark, settings_rows, SCHEMAS["fit_settings"]), 4, 3
    )
    assert collect_sorted_rows(validated_df, "setting_id", "is_valid", "problems") == [
        (1, True, ""),
        (2, True, ""),
        (3, False, ",".join(validation.SETTING_COLUMNS)),
        (4, False, "categorical,strategy,sample_fraction"),
    ]


@pytest.mark.parametrize(
    "settings, expected",
    [
        (
            FitSettings(max_bins=100, categorical=[0], min_instances_ratio=0.5),
            (1, 2, 100, 99, 1500),
        ),
        (FitSettings(max_bins=5000, categorical=[0, 1]), (0, 2, 3001, 3000, 0)),
    ],
)
def test_profile(spark, settings, expected):
    df = spark.range(3001).selectExpr(
        "if(id < 2000, 2D, 1D) AS label", "array(2D, id) AS features"
    )
    assert collect_sorted_rows(profile.dataset_profile(screen(df), settings)) == [
        (3001, 2, *expected)
    ]


def test_classes_are_indexed_by_value_and_entropy_is_in_bits(spark):
    df = create_df(
        spark,
        [("a", 10.0, 0.5), ("a", 2.0, 1.5), (None, 2.0, 0.3)],
        "site string, label double, w double",
    )
    assert collect_sorted_rows(profile.class_index(df)) == [(2.0, 0, 2), (10.0, 1, 1)]
    assert collect_sorted_rows(profile.class_entropy(df, ["site"])) == [
        ("a", 2, 2, 1.0),
        (None, 1, 1, 0.0),
    ]
    expected_weighted = [("a", 2.0, 2, 2 - 0.75 * math.log2(3)), (None, 0.3, 1, 0.0)]
    assert_rows(profile.class_entropy(df, ["site"], "w"), expected_weighted)


def test_merge_ranges_combines_summaries_and_ignores_empty_ones(spark):
    batch_dfs = (
        create_linear_features_df(spark, *id_range)
        for id_range in [(0, 500), (0, 0), (999, 1000)]
    )
    first_ranges_df, empty_ranges_df, last_ranges_df = (
        profile.feature_ranges(feature_values(batch_df)) for batch_df in batch_dfs
    )
    assert collect_sorted_rows(first_ranges_df) == [
        (0, 500, 0, 499),
        (1, 500, 500, 999),
    ]
    assert collect_sorted_rows(
        profile.merge_ranges(first_ranges_df, empty_ranges_df, last_ranges_df)
    ) == [(0, 501, 0, 999), (1, 501, 0, 999)]
    with pytest.raises(InvalidInput, match="1 and of 2 features"):
        profile.merge_ranges(first_ranges_df, last_ranges_df.filter("feature = 0"))


def test_running_ranges_over_many_batches(spark, either_plan):
    batch_ranges_df = profile.feature_ranges(
        feature_values(create_linear_features_df(spark, 0, 200), ["id"]), ["id"]
    )
    merged_df = profile.running_ranges(batch_ranges_df, "id").select(
        "id", "feature", "merged_min", "merged_max"
    )
    assert_rows(
        merged_df,
        [row for i in range(200) for row in [(i, 0, 0, i), (i, 1, 999 - i, 999)]],
    )
    with pytest.raises(InvalidInput, match="can't merge"):
        profile.running_ranges(batch_ranges_df.filter("id + feature > 0"), "id")


def test_approx_distinct_counts_are_within_tolerance(spark):
    df = spark.range(300_000).selectExpr(
        "array(if(id % 2 = 0, 0D, -0D), id % 2, id % 5000, sqrt(id)) AS features"
    )
    distinct_counts = [
        n
        for _, _, n in collect_sorted_rows(
            profile.approx_distinct_values(feature_values(df, []))
        )
    ]
    assert distinct_counts[:2] == [1, 2] and distinct_counts[3] <= 300_000
    assert distinct_counts[2:] == pytest.approx([5000, 300_000], rel=0.02)


def test_sampling_is_deterministic(spark):
    df = spark.range(4000)
    assert collect_sorted_rows(sample_rows(df.repartition(3), 0.1, "id")) == [
        (i,) for i in range(4000) if hash_to_unit_interval(i) < 0.1
    ]
    for key in ("id", None):
        sample, same_seed_sample, other_seed_sample = (
            collect_sorted_rows(sample_rows(df, 0.1, key, seed)) for seed in (1, 1, 2)
        )
        assert (
            sample == same_seed_sample != other_seed_sample and 300 < len(sample) < 500
        )
        assert sample_rows(df, 1.0, key).count() == 4000


@pytest.mark.parametrize("fraction", [0.0, -0.5, 1.5, NAN])
def test_out_of_range_sample_fraction_is_rejected(spark, fraction):
    with pytest.raises(ValueError, match="sample_fraction"):
        sample_rows(spark.range(1), fraction)


@pytest.mark.parametrize("n_classes", [32_768, 200_000])
def test_class_count_is_exact_for_high_cardinality_labels(spark, n_classes):
    df = spark.range(2 * n_classes).selectExpr(
        "id div 2 AS label", "array(1D) AS features"
    )
    assert screen(df, 1, num_classes=n_classes).n_classes == n_classes
    with pytest.raises(InvalidInput, match=f"there are {n_classes}"):
        screen(df, 1, num_classes=n_classes - 1)
