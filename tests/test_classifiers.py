"""Tests for the classifiers and Spark ML pipeline stages."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.ml import Pipeline, PipelineModel

from softbins import FuzzyModel
from softbins.classifiers.bayes import FuzzyBayes
from softbins.classifiers.linear import train_linear
from softbins.classifiers.rules import learn_rule_base
from softbins.classifiers.tree import FuzzyTree
from softbins.classifiers.votes import accuracy, select_best_label
from softbins.ml import ENCODINGS, FuzzyDiscretizer, FuzzyEncoder
from tests.brute_force import membership
from tests.comparing import assert_rows, collect_sorted_rows, track_shuffle_writes
from tests.samples import NAN, ROW_SCHEMA, make_iris_rows, create_df, make_valid_rows

CORES = {
    0: [-1.0, 0.0, 1.5, 3.0, 4.5, 6.0, 40.0],
    1: [0.0, 3.0, 7.0],
    2: [0.0, 2.0, 4.0],
    3: [],
}
TRAINING = make_valid_rows(400)
HELD_OUT = make_valid_rows(150, seed=2)[:150]


def make_fuzzy_sets(spark, cores=CORES):
    return FuzzyModel(
        create_df(spark, cores.items(), "feature int, cores array<double>")
    ).sets


def get_row_membership(row, feature, set_id):
    return membership(row[3][feature], CORES[feature], set_id)


def test_select_best_label_breaks_near_ties_by_smallest_label_and_avoids_underflow(
    spark,
):
    schema = "g int, candidate double, score double"
    scores_df = create_df(
        spark, [(0, 10.0, 1 + 1e-12), (0, 2.0, 1.0), (0, 1.0, 0.5)], schema
    )
    assert_rows(select_best_label(scores_df, ["g"]), [(0, 2.0, 0.4, 2.5)])
    log_scores_df = create_df(
        spark, [(0, 1.0, -5000.0), (0, 2.0, -5000 + math.log(3))], schema
    )
    assert_rows(
        select_best_label(log_scores_df, ["g"], logarithmic=True).drop("total"),
        [(0, 2.0, 0.75)],
    )


@pytest.mark.parametrize("cores", [CORES, {0: []}], ids=["with sets", "prior only"])
def test_bayes_matches_brute_force(spark, cores):
    rows_by_label = {
        label: [row for row in TRAINING if row[2] == label]
        for label in (1.0, 2.0, 10.0)
    }
    likelihood = {
        (label, feature, set_id): (
            sum(get_row_membership(row, feature, set_id) for row in rows) + 1
        )
        / (len(rows) + len(peaks))
        for label, rows in rows_by_label.items()
        for feature, peaks in cores.items()
        for set_id in range(len(peaks))
    }
    expected = []
    for row in HELD_OUT:
        scores = {label: float(len(rows)) for label, rows in rows_by_label.items()}
        for label, (feature, peaks) in product(rows_by_label, cores.items()):
            scores[label] *= (
                sum(
                    get_row_membership(row, feature, i) * likelihood[label, feature, i]
                    for i in range(len(peaks))
                )
                or 1
            )
        best_label = max(scores, key=scores.get)
        expected.append((row[0], best_label, scores[best_label] / sum(scores.values())))
    bayes = FuzzyBayes.train(
        create_df(spark, TRAINING, ROW_SCHEMA), make_fuzzy_sets(spark, cores)
    )
    assert_rows(
        bayes.predict(create_df(spark, HELD_OUT, ROW_SCHEMA), ["row_id"]), expected
    )


def test_bayes_predict_does_not_shuffle_individual_likelihood_terms(spark):
    bayes = FuzzyBayes.train(
        create_df(spark, TRAINING, ROW_SCHEMA), make_fuzzy_sets(spark)
    )
    with track_shuffle_writes(spark) as shuffle_writes:
        assert len(
            collect_sorted_rows(
                bayes.predict(create_df(spark, HELD_OUT, ROW_SCHEMA), ["row_id"])
            )
        ) == len(HELD_OUT)
    assert sum(shuffle_writes) < 2 * len(HELD_OUT)


def test_rule_base_matches_brute_force(spark, either_plan):
    expected = []
    for first_set_id, second_set_id in product(
        range(len(CORES[0])), range(len(CORES[2]))
    ):
        mass_by_label = Counter()
        for row in TRAINING:
            mass_by_label[row[2]] += get_row_membership(
                row, 0, first_set_id
            ) * get_row_membership(row, 2, second_set_id)
        label, mass = mass_by_label.most_common(1)[0]
        if mass_by_label.total() > 1e-6:
            expected.append(
                (
                    first_set_id,
                    second_set_id,
                    label,
                    mass_by_label.total(),
                    mass / mass_by_label.total(),
                )
            )
    assert_rows(
        learn_rule_base(
            create_df(spark, TRAINING, ROW_SCHEMA), make_fuzzy_sets(spark), [0, 2]
        ),
        expected,
    )


def test_tree_learns_feature_interaction_and_predicts_after_reload(
    spark, tmp_path, either_plan
):
    rng = random.Random(4)
    vectors = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(2500)]
    rows = [
        (i, 0, float((x > -0.4) == (y > -0.4)), [x, y, z])
        for i, (x, y, z) in enumerate(vectors)
    ]
    fuzzy_sets = make_fuzzy_sets(
        spark, dict.fromkeys(range(3), [-1.0, -0.5, -0.3, 1.0, 5.0, 9.0])
    )
    FuzzyTree.train(create_df(spark, rows[:2000], ROW_SCHEMA), fuzzy_sets).save(
        str(tmp_path)
    )
    tree = FuzzyTree.load(spark, str(tmp_path))

    nodes = collect_sorted_rows(tree.nodes.df, "node", "feature", "mass")
    assert sum(mass for _, feature, mass in nodes if feature is None) == pytest.approx(
        2000
    )
    assert not any(f"/{feature}:" in node for node, feature, _ in nodes)
    unseen_branch_row = (-1, 0, 1.0, [9.0, 9.0, 9.0])
    held_out_df = create_df(spark, [*rows[2000:], unseen_branch_row], ROW_SCHEMA)
    [(n_points, _, accuracy_score)] = collect_sorted_rows(
        accuracy(tree.predict(held_out_df, ["row_id", "label"]))
    )
    assert n_points == 501 and accuracy_score > 0.95


def test_trains_deep_tree(spark):
    binary_vectors = list(product([0.0, 1.0], repeat=9))
    train_df = create_df(
        spark,
        [(i, 0, min(vector), list(vector)) for i, vector in enumerate(binary_vectors)],
        ROW_SCHEMA,
    )
    fuzzy_sets = make_fuzzy_sets(spark, dict.fromkeys(range(9), [0.0, 1.0]))
    tree = FuzzyTree.train(
        train_df, fuzzy_sets, max_depth=9, min_mass=0.0, min_gain=0.0
    )
    assert collect_sorted_rows(
        accuracy(tree.predict(train_df, ["row_id", "label"]))
    ) == [(512, 512, 1.0)]


def test_tree_without_fuzzy_sets_predicts_majority_class(spark):
    tree = FuzzyTree.train(
        create_df(spark, TRAINING, ROW_SCHEMA), make_fuzzy_sets(spark, {0: []})
    )
    assert (
        collect_sorted_rows(
            tree.predict(create_df(spark, HELD_OUT, ROW_SCHEMA), ["row_id"]),
            "predicted",
        )
        == [(1.0,)] * 150
    )


def test_encoder_outputs_fuzzy_crisp_and_raw_vectors(spark):
    cores = {0: [0.0, 2.0, 4.0], 1: [], 2: [-1.0, 0.0, 1.0]}
    raw_features = [[1.0, 7.0, 9.0], [3.5, 7.0, 0.0], [-5.0, 7.0, NAN]]
    input_df = create_df(
        spark, enumerate(raw_features), "id int, features array<double>"
    )
    expected = {
        "fuzzy": [[0.5, 0.5, 0, 0, 0, 1], [0, 0.25, 0.75, 0, 1, 0], [1, 0, 0, 0, 0, 0]],
        "crisp": [[1, 0, 0, 0, 0, 1], [0, 0, 1, 0, 1, 0], [1, 0, 0, 0, 0, 0]],
        "raw": [[1, 9], [3.5, 0], pytest.approx([-5, NAN], nan_ok=True)],
    }
    for encoding, vectors in expected.items():
        encoded_df = (
            FuzzyEncoder.of(cores, encoding=encoding).transform(input_df).orderBy("id")
        )
        assert [
            row.encoded.toArray().tolist() for row in encoded_df.collect()
        ] == vectors


def test_discretizer_supports_pipeline_persistence(spark, tmp_path):
    iris_df = create_df(spark, make_iris_rows(), "species double, sizes array<double>")
    stage = FuzzyDiscretizer(
        featuresCol="sizes",
        labelCol="species",
        outputCol="sets",
        maxBins=30,
        shardBy=[],
    )
    Pipeline(stages=[stage]).save(str(tmp_path / "pipeline"))
    Pipeline.load(str(tmp_path / "pipeline")).fit(iris_df).save(str(tmp_path / "model"))
    for row in PipelineModel.load(str(tmp_path / "model")).transform(iris_df).collect():
        assert row.sets.size == 16 and row.sets.toArray().sum() == pytest.approx(4)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_linear_pipeline_accepts_unencoded_rows(spark, tmp_path, encoding):
    encoder = FuzzyEncoder.of(CORES, encoding=encoding)
    train_linear(create_df(spark, TRAINING, ROW_SCHEMA), encoder).save(
        str(tmp_path / "m")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "m")).transform(
        create_df(spark, HELD_OUT, ROW_SCHEMA)
    )
    assert collect_sorted_rows(accuracy(predictions_df))[0][2] > 0.85


def test_linear_pipeline_without_fuzzy_sets_predicts_majority_class(spark):
    pipeline = train_linear(
        create_df(spark, TRAINING, ROW_SCHEMA), FuzzyEncoder.of({0: []})
    )
    assert (
        collect_sorted_rows(
            pipeline.transform(create_df(spark, HELD_OUT, ROW_SCHEMA)), "predicted"
        )
        == [(1.0,)] * 150
    )
