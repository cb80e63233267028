"""Test the sparse fit against a dense reference implementation with explicit zeros."""

import random
from collections import Counter
from itertools import groupby, product

import pytest

from softbins import fit_sparse, sparse
from softbins.plans import fits
from softbins.sparse import compute_word_frequencies
from tests import brute_force
from tests.comparing import assert_rows, get_physical_plan
from tests.samples import NAN, create_df

DOCUMENTS_SCHEMA = "text string, lang string"
ENTRIES_SCHEMA = "label int, entries map<string, double>"


def fit_dense_cores(rows, feature, max_bins, **options):
    pairs = [(entries.get(feature, 0.0), label) for label, entries in rows]
    edges = brute_force.compute_equal_frequency_edges(
        [x for x, _ in pairs], min(max_bins, len(pairs))
    )
    return brute_force.cores(pairs, edges, **options)


def test_implicit_zeros_are_equivalent_to_explicit_zeros(spark, either_plan):
    rng, rows = random.Random(0), []
    for n in range(300):
        values = {
            "signed": rng.gauss(3 * (n % 3) - 2, 0.6),
            "rare": rng.random() + n % 3,
            "flag": 1.0,
        }
        densities = {"signed": 0.8, "rare": 0.03, "flag": 0.9 * (n % 3 == 0)}
        sampled_entries = {
            name: value
            for name, value in values.items()
            if rng.random() < densities[name]
        }
        rows.append(
            (n % 3, sampled_entries | {"always": 5 + n % 3 + round(rng.random(), 1)})
        )
    rows += [(0, {}), (1, {}), (2, {})]
    input_rows = [
        *rows[:-3],
        (0, None),
        (1, {"signed": -0.0, "never": 0.0}),
        (2, {"rare": NAN}),
        (None, {"ghost": 1.0}),
    ]
    actual_df = fit_sparse(
        create_df(spark, input_rows, ENTRIES_SCHEMA),
        max_bins=40,
        min_instances_ratio=0.02,
    )
    counts = Counter(name for _, entries in rows for name in entries)
    expected = [
        (name, fit_dense_cores(rows, name, 40, min_ratio=0.02), n)
        for name, n in counts.items()
    ]
    assert_rows(actual_df, expected)
    assert {name for name, cores, _ in expected if cores} == {"signed", "always"}


@pytest.mark.parametrize("sizes", [(150, 150), (240, 50, 7, 3), (30,) * 10])
def test_rare_features_are_pruned_from_split_search_without_losing_cores(
    spark, monkeypatch, sizes
):
    rng = random.Random(2)
    rows = [(label, {}) for label, size in enumerate(sizes) for _ in range(size)]
    for n_nonzero, label, sign in product(
        range(2, 26), {0, len(sizes) - 2, len(sizes) - 1, None}, (1, -1)
    ):
        candidates = [
            entries for row_label, entries in rows if label in (row_label, None)
        ]
        for entries in rng.sample(candidates, min(n_nonzero, len(candidates))):
            entries[f"{n_nonzero} {label} {sign}"] = sign * (5 + rng.random())
    searched_features = []
    original_fn = sparse.count_on_own_edges

    def record_searched_features(values_df, *args, **kwargs):
        searched_features.extend(
            name for (name,) in values_df.select("feature").distinct().collect()
        )
        return original_fn(values_df, *args, **kwargs)

    monkeypatch.setattr(sparse, "count_on_own_edges", record_searched_features)
    counts = Counter(name for _, entries in rows for name in entries)
    expected = [
        (name, fit_dense_cores(rows, name, 1000), n) for name, n in counts.items()
    ]
    assert_rows(fit_sparse(create_df(spark, rows, ENTRIES_SCHEMA)), expected)
    assert (
        sum(bool(cores) for _, cores, _ in expected) > 10
        and len(searched_features) < len(counts) - 5
    )
    assert "2 None 1" not in searched_features


def test_fit_sparse_words(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = {
        "en": "the The of a 𝒜b".split(),
        "de": "der ÜBER über a straße".split(),
        "EN": "the x² é ǅ".split(),
    }
    docs = [
        (
            rng.choice(" -1").join(rng.choices(vocabulary[lang], k=rng.randint(1, 30))),
            lang,
        )
        for lang in rng.choices(list(vocabulary), k=120)
    ]
    docs += [
        docs[0],
        (None, "en"),
        ("", "de"),
        ("12 !", "de"),
        ("once", "en"),
        ("unlabelled the", None),
    ]
    create_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def compute_expected_frequencies(text):
        word_counts = Counter(
            "".join(run)
            for is_word, run in groupby((text or "").lower(), str.isalpha)
            if is_word
        )
        return {word: n / word_counts.total() for word, n in word_counts.items()}

    rows = [
        (lang, compute_expected_frequencies(text))
        for text, lang in docs
        if lang is not None
    ]
    expected = [
        (word, pos, core, n_docs)
        for word, n_docs in Counter(
            word for _, entries in rows for word in entries
        ).items()
        for pos, core in enumerate(fit_dense_cores(rows, word, 1000) or [None])
    ]
    assert_rows(fits.fit_sparse_words(spark, str(tmp_path)), expected)
    assert ("once", 0, None, 1) in expected and sum(
        core is not None for _, _, core, _ in expected
    ) > 10


def test_long_text_is_tokenized_once_without_shuffle(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS label", "repeat('b a a c ', id + 100000) AS text"
    )
    exploded_df = compute_word_frequencies(docs_df).selectExpr("inline_outer(entries)")
    assert get_physical_plan(exploded_df).count(
        "regexp_extract_all"
    ) == 1 and "Exchange" not in get_physical_plan(exploded_df)
    assert_rows(exploded_df, [("a", 0.5), ("b", 0.25), ("c", 0.25)])


@pytest.mark.parametrize("docs", [[], [("words", None)], [(None, "en")]])
def test_fit_sparse_returns_no_rows_without_features(spark, docs):
    assert (
        fit_sparse(
            compute_word_frequencies(
                create_df(spark, docs, DOCUMENTS_SCHEMA), label="lang"
            )
        ).collect()
        == []
    )
