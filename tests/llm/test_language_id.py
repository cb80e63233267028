"""Tests for language identification against a reference n-gram naive Bayes model and on held-out sentences."""

import pytest
from pyspark.sql.functions import lit

from softbins.llm import language_id
from softbins.llm.language_id import fit_language_model
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import create_df, with_conflicting_columns

TEXTS_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (
        "The weather was fine, and the children were playing with their neighbours in the street.",
        "en",
    ),
    ("Nobody knows where the old woman keeps the things that she has bought.", "en"),
    (
        "Das Wetter war schön, und die Kinder spielten mit ihren Nachbarn auf der Straße.",
        "de",
    ),
    (
        "Niemand weiß, wo die alte Frau die Sachen aufbewahrt, die sie sich gekauft hat.",
        "de",
    ),
    ("Погода была хорошая, и дети играли с соседями на улице.", "ru"),
    ("मौसम अच्छा था और बच्चे गली में खेल रहे थे।", "hi"),
    ("天気が良くて、子供たちは通りで遊んでいました。", "ja"),
]
HELD_OUT_ROWS = [
    ("WHAT WERE THEY THINKING OF?", "en"),
    ("Sie kaufte sich eine schöne Tasche.", "de"),
    ("Они были дома", "ru"),
    ("वे घर में थे", "hi"),
    ("雨でした", "ja"),
]


def predict_languages(spark, model, texts):
    predictions_df = model.identify(
        create_df(spark, enumerate(texts), "id int, text string")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "id", "lang_pred", "score")
    ]


def test_identifies_held_out_sentences(spark):
    predictions = predict_languages(
        spark,
        fit_language_model(create_df(spark, TRAINING_ROWS, TEXTS_SCHEMA)),
        [text for text, _ in HELD_OUT_ROWS],
    )
    assert [lang for lang, _ in predictions] == [lang for _, lang in HELD_OUT_ROWS]


def test_posteriors_match_reference_naive_bayes(spark):
    rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        (None, "de"),
        ("12 !", "ru"),
        ("unlabelled words", None),
        ("", "xx"),
    ]
    texts = ["a", "in", "war", "Die  2 the", "x", "wa-s", "ß", "i̇ e"]
    model = fit_language_model(
        create_df(spark, rows, TEXTS_SCHEMA), bucket_bits=20, smoothing=0.5
    )
    expected = brute_force.predict_naive_bayes(rows, texts, 4, 2**20, 0.5)
    assert predict_languages(spark, model, texts) == [
        (lang, pytest.approx(score, abs=1e-4)) for lang, score in expected
    ]


def test_identify_preserves_edge_case_rows_and_uses_only_text(spark):
    rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS,
        (TRAINING_ROWS[2][0] * 30_000, None),
        (None, "en"),
        ("", "en"),
        ("12 ... 😀 ́", "de"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA)).withColumns(
        {"score": lit("old"), "prediction": lit(1)}
    )
    predictions_df = fit_language_model(docs).identify(
        docs.withColumn("lang", lit("ja"))
    )
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("EvalPython") == 1
    )
    assert predictions_df.drop("score", "lang_pred").dtypes == docs.drop("score").dtypes
    assert collect_sorted_rows(predictions_df, "lang_pred") == sorted(
        (lang,) for lang in [*dict(TRAINING_ROWS).values()] * 2 + ["de"] + ["und"] * 3
    )
    assert predictions_df.filter(
        "score < 0 OR score > 1 OR (score = 0) != (lang_pred = 'und')"
    ).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        create_df(spark, [("same", "b"), ("same", "a")], TEXTS_SCHEMA)
    )
    assert predict_languages(spark, model, ["same"]) == [("a", 0.5)]


def test_probability_matrix_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_MAX_CELLS", 2**12)
    assert fit_language_model(
        create_df(spark, TRAINING_ROWS, TEXTS_SCHEMA)
    ).log_probabilities.shape == (5, 512)
    with pytest.raises(ValueError, match="can't hold languages"):
        fit_language_model(
            spark.range(10_000).selectExpr("id AS lang", "'word' AS text")
        )


@pytest.mark.parametrize("rows", [[], [("words", None)], [("42", "en")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs = create_df(spark, rows, TEXTS_SCHEMA)
    model = fit_language_model(docs)
    assert model.identify(docs).count() == len(rows) and predict_languages(
        spark, model, ["words"]
    ) == [("und", 0)]
