"""Tests for phrase counts and collocations against the brute-force reference implementation."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from softbins.llm import collocations
from softbins.llm.collocations import find_collocations, phrase_counts
from softbins.llm.word_runs import _pair_counts, word_runs
from softbins.operators.pinned import materialize
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import create_df, prose, with_conflicting_columns

TEXTS_SCHEMA = "text string, lang string"


def make_random_text(seed, n_tokens=300):
    """Generate text from a small mixed-case vocabulary, every kind of separator and some non-separator characters."""
    rng = random.Random(seed)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "x\xa0y",
        "new York",
        "as a matter of fact",
        "ha ha ha",
        "\x00",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r", ". ", "-"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(n_tokens))


ROWS = [
    (make_random_text(seed), ["en", "EN", None, "und"][seed % 4]) for seed in range(24)
]
ROWS += [
    (None, "en"),
    ("", "xx"),
    (" .\n", "xx"),
    ("alone", "yy"),
    (prose(1, 60_000), "zz"),
    ROWS[0],
    ROWS[0],
]


def test_single_rollup_counts_all_phrase_lengths(spark):
    counts_df = phrase_counts(create_df(spark, ROWS, TEXTS_SCHEMA), 4, 3)
    expected = brute_force.count_phrases(ROWS, 4).items()
    assert (
        get_physical_plan(counts_df).count("Generate")
        == get_physical_plan(counts_df).count("Expand")
        == 1
    )
    assert_rows(
        counts_df,
        [
            (lang, len(p), " ".join(p), n)
            for (lang, p), n in expected
            if n >= 3 or not p
        ],
    )


@pytest.mark.parametrize("max_words", [1, 2, 3])
def test_prefix_counts_include_rare_max_length_phrases(spark, max_words):
    rows = [(text, "en") for text in ["a b c", "a b d", "x b c", "y b d", "z"] * 2]
    expected = brute_force.count_phrases(rows, max_words).items()
    counts_df = phrase_counts(create_df(spark, rows, TEXTS_SCHEMA), max_words, 4)
    assert_rows(
        counts_df,
        [
            (lang, len(p), " ".join(p), n)
            for (lang, p), n in expected
            if n >= 4 or not p
        ],
    )


def test_pair_counts_use_one_shuffle_and_are_independent_of_batch_size(spark):
    texts = [" ".join(f"w{i % (50 + n)}" for i in range(80_000)) for n in range(4)]
    seeded_df = create_df(
        spark, [(text, 0) for text in [*texts, ""]], "text string, seed bigint"
    ).coalesce(1)
    expected = Counter(pair for text in texts for pair in pairwise(text.split()))
    assert get_physical_plan(_pair_counts(seeded_df)).count("Exchange") == 1
    assert collect_sorted_rows(
        _pair_counts(seeded_df, load_pairs=1)
    ) == collect_sorted_rows(_pair_counts(seeded_df))
    assert collect_sorted_rows(_pair_counts(seeded_df), "n") == sorted(
        (n,) for n in expected.values()
    )


@pytest.mark.parametrize(
    "options",
    [
        {"min_count": 4},
        {"min_count": 1, "max_words": 3, "absorb_percent": 60, "top": 25},
    ],
)
def test_collocations_match_brute_force_on_edge_cases_and_ties(
    spark, either_plan, options
):
    result_df = find_collocations(
        with_conflicting_columns(create_df(spark, ROWS, TEXTS_SCHEMA)), **options
    )
    assert_rows(result_df, brute_force.collocations(ROWS, **options))


def test_drops_phrase_fully_subsumed_by_longer_phrase(spark):
    rows = [("One two three four five six.", None)] * 100 + [
        ("two three", None),
        ("seven eight, " * 99, None),
    ]
    actual = collect_sorted_rows(
        find_collocations(create_df(spark, rows, TEXTS_SCHEMA)),
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )
    assert actual == [
        (1, "one two three four five", 100, 100, 100, 800, 8000),
        (2, "two three", 101, 101, 101, 800, 7920),
        (3, "two three four five six", 100, 101, 100, 800, 7920),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    left_count = 10**13 + 10
    right_count = 10**14 + 1
    rows = [
        ("en", 0, "", 7 * right_count - 1),
        ("en", 1, "x", left_count),
        ("en", 1, "y", right_count),
        ("en", 2, "x y", phrase_count),
    ]
    counts = materialize(
        create_df(spark, rows, "lang string, n_words int, phrase string, count bigint")
    )
    candidates_df = counts.df.filter("n_words = 2").selectExpr(
        "*", "split(phrase, ' ') AS words"
    )
    assert collect_sorted_rows(
        collocations._score_weakest_splits(candidates_df, counts), "score"
    ) == [(699,)]


def test_word_runs_preserve_all_words_and_split_at_most_rare_pairs(spark):
    rows = [(f"only{n} Very common, pair rare{n}", "en") for n in range(300)]
    runs = [
        words
        for _, words in collect_sorted_rows(
            word_runs(create_df(spark, rows, TEXTS_SCHEMA), 100)
        )
    ]
    assert (
        sum(map(len, runs)) == 1500
        and Counter(map(tuple, runs))["very", "common"] > 270
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert find_collocations(create_df(spark, rows, TEXTS_SCHEMA)).collect() == []
