"""Tests for hyperparameter tuning and classification against a pure Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from softbins.plans import classifying, inputs
from softbins.sources.tables import SCHEMAS
from softbins.tuning import FuzzyClassifier, select_best_setting
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import create_df, hash_to_unit_interval

POINTS_SCHEMA = "point_id bigint, batch_id bigint, label double, features array<double>"
# Setting ID -> (number of leading continuous features, max bins, strategy, sample fraction).
SETTINGS = {
    0: (0, 9, "EquiWidth", 1.0),
    3: (1, 12, "EquiFreqPerPartition", 1.0),
    4: (3, 10, "EquiFreqPerPartition", 0.5),
    5: (2, 16, "EquiWidth", 1.0),
    2**40: (2, 16, "EquiWidth", 1.0),
}


def make_feature_vector(rng, label):
    return [
        rng.gauss(label, 0.5),
        rng.gauss(label % 2, 0.3),
        *(rng.random() for _ in range(10)),
    ]


def write_tables(spark, data_dir, points, new_points, n_classes):
    settings_rows = [
        (
            setting_id,
            12,
            n_classes,
            list(range(n_continuous, 12)),
            None,
            max_bins,
            strategy,
            None,
            sample_fraction,
            None,
        )
        for setting_id, (n_continuous, max_bins, strategy, sample_fraction) in (
            SETTINGS | {9: (2, 0, "EquiWidth", 1.0)}
        ).items()
    ]
    create_df(spark, settings_rows, SCHEMAS["fit_settings"]).write.parquet(
        f"{data_dir}/fit_settings.parquet"
    )
    create_df(spark, points, POINTS_SCHEMA).write.parquet(
        f"{data_dir}/labeled_points.parquet"
    )
    create_df(
        spark, new_points, "point_id bigint, features array<double>"
    ).write.parquet(f"{data_dir}/new_points.parquet")


def fit_reference_cores(points, n_continuous, max_bins, strategy, sample_fraction):
    for feature in range(n_continuous):
        pairs = [(row[3][feature], row[2]) for row in points]
        if strategy == "EquiWidth":
            edges = brute_force.compute_equal_width_edges(
                [x for x, _ in pairs], max_bins
            )
            yield brute_force.cores(pairs, edges, brute_force.find_uniform_bin)
        else:
            shards = (
                [
                    row[3][feature]
                    for row in points
                    if row[1] == batch_id
                    and hash_to_unit_interval(row[0]) < sample_fraction
                ]
                for batch_id in range(3)
            )
            edges = {
                edge
                for shard in shards
                for edge in brute_force.compute_equal_frequency_edges(shard, max_bins)
            }
            yield brute_force.cores(pairs, sorted(edges))


def train_reference_classifier(points, setting):
    """Return the number of cores and a function that predicts a vector's class and its probability."""
    feature_cores = [
        (feature, cores)
        for feature, cores in enumerate(fit_reference_cores(points, *setting))
        if cores
    ]
    class_counts = Counter(row[2] for row in points)
    membership_sums = Counter()
    for _, _, label, features in points:
        for feature, cores in feature_cores:
            for set_index in range(len(cores)):
                membership_sums[label, feature, set_index] += brute_force.membership(
                    features[feature], cores, set_index
                )

    def likelihood(x, label, feature, cores):
        terms = (
            brute_force.membership(x, cores, set_index)
            * (membership_sums[label, feature, set_index] + 1)
            for set_index in range(len(cores))
        )
        return sum(terms) / (class_counts[label] + len(cores))

    def classify(features):
        scores = {
            c: n
            * math.prod(
                likelihood(features[f], c, f, cores) for f, cores in feature_cores
            )
            for c, n in class_counts.items()
        }
        best_label = max(sorted(scores), key=scores.get)
        return best_label, scores[best_label] / sum(scores.values())

    return sum(len(cores) for _, cores in feature_cores), classify


def test_best_setting_is_recorded_retrained_saved_and_used(spark, tmp_path):
    rng = random.Random(0)
    output_dir = str(tmp_path / "out")
    labels = rng.choices([1.0, 2.0, 3.0], [3, 2, 2], k=400)
    points = [
        (n, n % 3, label, make_feature_vector(rng, label))
        for n, label in enumerate(labels)
    ]
    points += [
        points[10],
        points[10],
        points[11],
        (1000, 0, 7.0, make_feature_vector(rng, 7)),
    ]
    new_points = [(n, make_feature_vector(rng, n % 5)) for n in range(25)]
    write_tables(
        spark,
        tmp_path,
        [*points, (999, 0, None, None)],
        [*new_points, new_points[0], (99, [1.0])],
        4,
    )
    predictions_df = classifying.tune_and_classify(spark, str(tmp_path), output_dir)

    train_rows = [row for row in points if row[0] % 10]
    holdout_rows = [row for row in points if not row[0] % 10]
    scores = []
    for setting_id, setting in SETTINGS.items():
        n_cores, classify = train_reference_classifier(train_rows, setting)
        n_correct = sum(
            classify(features)[0] == label for _, _, label, features in holdout_rows
        )
        scores.append(
            (
                setting_id,
                n_cores,
                len(holdout_rows),
                n_correct,
                n_correct / len(holdout_rows),
            )
        )
    assert_rows(inputs.output_table(spark, output_dir, "comparison").snapshot(), scores)
    rejected_df = inputs.output_table(spark, output_dir, "refused_settings").snapshot()
    assert collect_sorted_rows(rejected_df, "setting_id", "problems") == [
        (9, "max_bins")
    ]

    best_setting_id = min(scores, key=lambda score: (-score[3], score[1], score[0]))[0]
    _, classify = train_reference_classifier(points, SETTINGS[best_setting_id])
    assert_rows(
        predictions_df,
        [(n, best_setting_id, *classify(features)) for n, features in new_points],
    )
    loaded_classifier = FuzzyClassifier.load(
        spark, inputs.output_table(spark, output_dir, "classifier").folder_of(0)
    )
    assert loaded_classifier.model.settings.max_bins == SETTINGS[best_setting_id][1]
    loaded_predictions_df = loaded_classifier.predict(
        inputs.new_points(spark, str(tmp_path)), ["point_id"]
    )
    assert_rows(
        loaded_predictions_df, collect_sorted_rows(predictions_df.drop("setting_id"))
    )


def test_best_setting_breaks_ties_by_fewest_cores_then_lowest_id(spark):
    scores = [(1, 0, 8), (2, 9, 9), (4, 5, 9), (3, 5, 9)]
    assert (
        select_best_setting(
            create_df(
                spark, scores, "setting_id bigint, n_cores bigint, n_right bigint"
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "ids, n_classes, expected",
    [([], 0, []), ([10], 1, []), ([1], 2, []), ([1], 1, [(5, 0, 2.0, 1.0)])],
)
def test_tuning_without_training_rows_valid_settings_or_holdout_rows(
    spark, tmp_path, ids, n_classes, expected
):
    write_tables(
        spark,
        tmp_path,
        [(n, 0, 2.0, [0.0] * 12) for n in ids],
        [(5, [1.0] * 12)],
        n_classes,
    )
    assert (
        collect_sorted_rows(classifying.tune_and_classify(spark, str(tmp_path)))
        == expected
    )
