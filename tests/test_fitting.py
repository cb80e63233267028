"""End-to-end model fitting tests against known results and a brute-force reference."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import udf

from softbins import (
    FitSettings,
    FuzzyModel,
    InvalidInput,
    fit,
    fit_each,
    fit_model,
    screen,
)
from softbins.fitting import fit_approx, fit_columns, fit_rolling
from softbins.operators import reports
from softbins.operators.grid import Grid
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.conftest import tight_limits
from tests.samples import (
    INF,
    NAN,
    ROW_SCHEMA,
    INVALID_ROWS,
    NUM_FEATURES,
    make_iris_rows,
    points,
    create_df,
    hash_to_unit_interval,
    make_valid_rows,
)

ROWS = make_valid_rows()


@pytest.fixture(scope="module")
def labeled(spark):
    return create_df(spark, ROWS + INVALID_ROWS, ROW_SCHEMA)


def expected_cores(rows, settings):
    n_bins = min(settings.max_bins, len(rows))
    sampled_rows = [
        row for row in rows if hash_to_unit_interval(row[0]) < settings.sample_fraction
    ]
    shards = (
        [[row for row in sampled_rows if row[1] == shard] for shard in (0, 1, None)]
        if settings.shard_by
        else [sampled_rows]
    )
    thresholds = {
        "min_ratio": settings.min_instances_ratio,
        "min_gain": settings.min_info_gain,
    }
    cores = {}
    for feature in settings.continuous(NUM_FEATURES):
        if settings.strategy == "EquiWidth":
            edges = brute_force.compute_equal_width_edges(
                [row[3][feature] for row in sampled_rows], n_bins
            )
            cores[feature] = brute_force.cores(
                points(rows, feature), edges, brute_force.find_uniform_bin, **thresholds
            )
        else:
            shard_edges = [
                brute_force.compute_equal_frequency_edges(
                    [row[3][feature] for row in shard], n_bins
                )
                for shard in shards
            ]
            cores[feature] = brute_force.cores(
                points(rows, feature), sorted(set().union(*shard_edges)), **thresholds
            )
    return cores


@pytest.mark.parametrize("shard_by", [None, ()])
@pytest.mark.parametrize(
    "categorical, n_features, total", [((), 4, 16), ((1, 2), 2, 8)]
)
def test_iris_fit_matches_known_results(
    spark, shard_by, categorical, n_features, total
):
    iris_df = create_df(
        spark, make_iris_rows(), "label double, features array<double>"
    ).coalesce(1)
    model = fit(iris_df, 4, 3, categorical, max_bins=30, shard_by=shard_by)
    assert model.to_dict()[0] == pytest.approx([4.3, 5.85, 7.9])
    assert model.to_dict()[3] == pytest.approx([0.1, 1.05, 1.45, 1.95, 2.5])
    report_df = model.complexity().drop("max_feature", "min_feature")
    assert collect_sorted_rows(report_df) == [(n_features, 0, total, 4.0, 5, 3)]


@pytest.mark.parametrize("strategy", ["EquiFreqPerPartition", "EquiWidth"])
def test_fit_matches_brute_force_under_any_plan(labeled, either_plan, strategy):
    settings = FitSettings(max_bins=12, strategy=strategy, shard_by=["shard"])
    expected = expected_cores(ROWS, settings)
    assert expected[0] and not expected[3]
    assert fit(labeled, **vars(settings)).to_dict() == expected


def test_fit_each_matches_separate_fits(labeled):
    common_options = {"shard_by": ["shard"], "sample_key": "row_id"}
    settings_by_id = {
        5: FitSettings(
            max_bins=20, categorical=[2, 1, 2], impurity="ENTROPY", **common_options
        ),
        -3: FitSettings(
            max_bins=8, sample_fraction=0.4, min_instances_ratio=0.2, **common_options
        ),
        2
        ** 40: FitSettings(
            max_bins=49,
            strategy="equiwidth",
            sample_fraction=0.2,
            min_info_gain=0,
            **common_options,
        ),
        7: FitSettings(max_bins=1, strategy="EquiWidth", **common_options),
        8: FitSettings(max_bins=30, min_info_gain=0.3, shard_by=()),
        9: FitSettings(categorical=range(NUM_FEATURES)),
        10: FitSettings(sample_fraction=1e-9, min_info_gain=INF, **common_options),
    }
    expected = [
        (i, *entry)
        for i, settings in settings_by_id.items()
        for entry in expected_cores(ROWS, settings).items()
    ]
    assert_rows(fit_each(screen(labeled), settings_by_id, "setting_id").cores, expected)


def test_overlapping_subsets_with_shared_sort_match_separate_fits(labeled, either_plan):
    base_settings = FitSettings(
        categorical=[2, 3], shard_by=(), min_instances_ratio=0.05
    )
    trial_settings = [replace(base_settings, max_bins=n_bins) for n_bins in (5, 9, 9)]
    trial_settings.append(replace(base_settings, max_bins=8, strategy="EquiWidth"))
    row_id_limits = [250, 250, 120, 200]
    subset_filters = {i: f"row_id < {limit}" for i, limit in enumerate(row_id_limits)}
    expected = []
    for i, (settings, limit) in enumerate(zip(trial_settings, row_id_limits)):
        expected += [
            (i, *entry)
            for entry in expected_cores(
                [row for row in ROWS if row[0] < limit], settings
            ).items()
        ]
    assert_rows(
        fit_each(
            screen(labeled), dict(enumerate(trial_settings)), "trial", subset_filters
        ).cores,
        expected,
    )


def test_parameter_sweep_sharded_by_input_partition_matches_separate_fits(labeled):
    data = screen(labeled)
    settings_by_id = {n_bins: FitSettings(max_bins=n_bins) for n_bins in (2, 7)}
    expected = [
        (i, *row)
        for i, settings in settings_by_id.items()
        for row in collect_sorted_rows(fit_model(data, settings).cores)
    ]
    assert_rows(fit_each(data, settings_by_id, "trial").cores, expected)


def test_fits_one_model_per_group(spark):
    single_row_group = [(1000, 5, 1.0, [1.0, 2.0, 3.0, 4.0])]
    settings = FitSettings(
        max_bins=25,
        shard_by=(),
        min_instances_ratio=0.05,
        sample_fraction=0.6,
        sample_key="row_id",
    )
    model = fit(
        create_df(spark, ROWS + single_row_group + INVALID_ROWS, ROW_SCHEMA),
        by=["shard"],
        **vars(settings),
    )
    groups = {
        shard: [row for row in ROWS + single_row_group if row[1] == shard]
        for shard in (0, 1, 5)
    }
    expected = [
        (group_key, *entry)
        for group_key, rows in groups.items()
        for entry in expected_cores(rows, settings).items()
    ]
    assert_rows(model.cores, expected)


def test_fit_with_one_shard_per_group_matches_brute_force_under_any_plan(
    spark, either_plan
):
    rows = (
        ROWS
        + [(1000 + i, 5 + i % 3, *row[2:]) for i, row in enumerate(ROWS[:75])]
        + [(2000, 9, 1.0, [1.0] * 4)]
    )
    settings = FitSettings(max_bins=25, shard_by=(), min_instances_ratio=0.05)
    groups = {
        shard: [row for row in rows if row[1] == shard] for shard in (0, 1, 5, 6, 7, 9)
    }
    expected = [
        (group_key, *entry)
        for group_key, group_rows in groups.items()
        for entry in expected_cores(group_rows, settings).items()
    ]
    assert_rows(
        fit(
            create_df(spark, rows + INVALID_ROWS, ROW_SCHEMA),
            by=["shard"],
            **vars(settings),
        ).cores,
        expected,
    )


def test_default_fit_with_fixed_partitioning_is_independent_of_size_limits(spark):
    input_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id % 3 AS label", "array(id % 3 + sin(id)) AS features"
    )
    with tight_limits(spark, task_rows=500):
        tight_limit_cores = fit(input_df, max_bins=40).to_dict()
    assert (
        tight_limit_cores == fit(input_df, max_bins=40).to_dict()
        and tight_limit_cores[0]
    )


def test_fit_is_independent_of_partitioning_label_names_and_feature_format(spark):
    options = {"max_bins": 20, "shard_by": ()}
    expected = expected_cores(ROWS, FitSettings(**options))
    input_df = create_df(spark, ROWS, ROW_SCHEMA).repartition(5)
    wide_df = input_df.selectExpr(
        "md5(string(label)) AS kind", "features[0] AS a", "features[1] AS b"
    )
    assert fit(wide_df, features=["b", "a"], label="kind", **options).to_dict() == {
        0: expected[1],
        1: expected[0],
    }
    sparse_rows = [
        (
            label,
            Vectors.sparse(NUM_FEATURES, {i: x for i, x in enumerate(features) if x}),
        )
        for _, _, label, features in ROWS
    ]
    assert (
        fit(
            spark.createDataFrame(sparse_rows, ["label", "features"]), **options
        ).to_dict()
        == expected
    )


@pytest.mark.parametrize("strategy", ["EquiFreqPerPartition", "EquiWidth"])
def test_empty_sample_discards_all_features(labeled, strategy):
    assert fit(
        labeled, categorical=[1], strategy=strategy, sample_fraction=1e-12
    ).to_dict() == {0: [], 2: [], 3: []}


def test_fit_without_continuous_features_returns_empty_model(labeled):
    model = fit(labeled, categorical=range(NUM_FEATURES))
    assert collect_sorted_rows(model.complexity()) == [
        (0, 0, 0, None, None, None, None, None)
    ]
    assert reports.max_fuzzy_sets(model.cores).isEmpty()


def test_handles_bin_width_below_double_precision(spark):
    rows = [
        (i, 0, float(i % 8 // 3), [2.0**53 + 2 * (i % 8)] * NUM_FEATURES)
        for i in range(200)
    ]
    settings = FitSettings(strategy="EquiWidth", max_bins=40, categorical=[1, 2, 3])
    assert fit(
        create_df(spark, rows, ROW_SCHEMA), **vars(settings)
    ).to_dict() == expected_cores(rows, settings)


def test_fit_columns_ignores_null_and_non_finite_values_per_column(spark):
    rows = [
        (label, features[0] if i % 3 else NAN, features[1] if i % 4 else None, INF)
        for i, _, label, features in ROWS
    ]
    input_df = create_df(
        spark,
        [*rows, (None, 99.0, 99.0, 1.0)],
        "label double, a double, b double, c double",
    )
    expected = {2: []}
    for feature in (0, 1):
        pairs = [
            (x, row[0])
            for row in rows
            if (x := row[feature + 1]) is not None and x == x
        ]
        expected[feature] = brute_force.cores(
            pairs, brute_force.compute_equal_frequency_edges([x for x, _ in pairs], 20)
        )
    assert (
        fit_columns(
            input_df, ["a", "b", "c"], FitSettings(max_bins=20, shard_by=())
        ).to_dict()
        == expected
    )


def test_fit_approx_gain_is_within_tolerance_of_exact_fit(labeled):
    settings = FitSettings(max_bins=100, shard_by=())
    exact_cores = expected_cores(ROWS, settings)
    for feature, cores in fit_approx(screen(labeled), settings).to_dict().items():
        pairs = points(ROWS, feature)
        assert set(cores) <= {x for x, _ in pairs}
        assert (
            brute_force.gain(pairs, cores)
            >= brute_force.gain(pairs, exact_cores[feature]) - 0.05
        )


def test_rolling_window_covers_calendar_months(spark):
    months = {0: date(2024, 12, 1), 1: date(2025, 1, 1), 2: date(2025, 3, 1), 3: None}
    rows = [(months[i % 4], label, features[:1]) for i, _, label, features in ROWS]
    edges = [x / 2 for x in range(-6, 20)]
    grid = Grid.of_points(
        create_df(spark, [(0, edge) for edge in edges], "feature int, edge double"),
        "edge",
    )
    model = fit_rolling(
        create_df(spark, rows, "month date, label double, features array<double>"),
        grid,
        "month",
        2,
    )
    windows = {
        months[0]: [months[0]],
        months[1]: [months[0], months[1]],
        months[2]: [months[2]],
    }
    rows_by_window = {
        month: [row for row in rows if row[0] in window]
        for month, window in windows.items()
    }
    assert_rows(
        model.cores,
        [
            (month, 0, brute_force.cores(points(window_rows, 0), edges))
            for month, window_rows in rows_by_window.items()
        ],
    )


@pytest.mark.parametrize(
    "declared, message",
    [({"num_features": 7}, "no row has 7 features"), ({"num_classes": 4}, "4 classes")],
)
def test_rejects_mismatched_feature_or_class_count(labeled, declared, message):
    with pytest.raises(InvalidInput, match=message):
        fit(labeled, **declared)


@pytest.mark.parametrize(
    "parameters",
    [
        {"max_bins": 0},
        {"min_info_gain": -0.1},
        {"min_info_gain": NAN},
        {"sample_fraction": 0.0},
        {"sample_fraction": 1.01},
        {"min_instances_ratio": 2.0},
        {"impurity": "gini"},
        {"strategy": " EquiWidth"},
        {"num_features": 0},
        {"categorical": [-1]},
        {"categorical": [4], "num_features": 4},
    ],
)
def test_rejects_invalid_parameters_before_reading_data(parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        fit(None, **parameters)


def test_fitted_model_does_not_rescan_training_data(spark):
    read_counter = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(label):
        read_counter.add(1)
        return label

    model = fit(
        create_df(spark, ROWS, ROW_SCHEMA).withColumn("label", count_reads("label")),
        max_bins=10,
    )
    reads_after_fit = read_counter.value
    assert model.listing() and model.triangles().count() and model.describe().count()
    assert read_counter.value == reads_after_fit > 0


def test_task_retries_do_not_affect_results(spark, labeled, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    settings = FitSettings(NUM_FEATURES, max_bins=12, shard_by=["shard"])
    data = screen(
        labeled.coalesce(2).mapInArrow(fail_first_attempt, labeled.schema),
        NUM_FEATURES,
        quarantine=str(tmp_path),
    )
    assert (data.n_rows, spark.read.parquet(str(tmp_path)).count()) == (
        len(ROWS),
        len(INVALID_ROWS),
    )
    assert fit_model(data, settings).to_dict() == expected_cores(ROWS, settings)


def test_rejects_group_column_with_reserved_name(labeled):
    with pytest.raises(ValueError, match="rename.*Page"):
        fit(labeled.withColumnRenamed("shard", "Page"), by=["Page"])


def test_model_save_load_round_trip(spark, labeled, tmp_path):
    model = fit(
        labeled,
        categorical=[2],
        max_bins=20,
        shard_by=["shard"],
        min_instances_ratio=0.01,
    )
    model.save(str(tmp_path))
    loaded_model = FuzzyModel.load(spark, str(tmp_path))
    assert (loaded_model.to_dict(), loaded_model.settings) == (
        model.to_dict(),
        model.settings,
    )
    assert (loaded_model.settings.num_features, loaded_model.settings.num_classes) == (
        NUM_FEATURES,
        3,
    )
    assert collect_sorted_rows(loaded_model.discarded_features()) == [(3,)]
