"""Tests for spelling variant grouping against a brute-force reference. The misspellings are synthetic."""

import random
from itertools import product

import pytest

from softbins.llm import spelling
from softbins.llm.spelling import group_variants, word_occurrences
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import create_df, with_conflicting_columns


def create_words_df(spark, words):
    return with_conflicting_columns(create_df(spark, zip(words), "word string"))


def test_word_occurrences_extracts_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉTÉ Straße-2×B Œuf ab"),
        (2, None),
        (3, ""),
        (None, "Z" * 200_000),
        (4, "Twice"),
        (4, "Twice"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id int, text string")
    ).selectExpr("*", "0 AS word", "0 AS run")
    result_df = word_occurrences(docs_df, 2)
    expected = (
        [(1, word) for word in "ÉtÉ straße ×b uf ab".split()]
        + [(None, "z" * 200_000)]
        + [(4, "twice")] * 2
    )
    assert result_df.columns == docs_df.drop("text").columns
    assert_rows(result_df.select("doc_id", "word"), expected)


def test_group_variants_resolves_ties_and_chains(spark):
    counts = {
        "necessary": 2000,
        "necesary": 200,
        "neccesary": 20,
        "neccesarry": 2,
        "necessery": 201,
        "necesery": 1,
    }
    counts |= {
        "letterz": 3,
        "letteré": 30,
        "letters": 30,
        "letter": 900,
        "solitary": 2,
        None: 5,
    }
    result_df = group_variants(
        create_words_df(spark, [word for word, n in counts.items() for _ in range(n)])
    )
    expected = [
        ("neccesarry", "neccesary", "necessary", 2, 1, 20),
        ("neccesary", "necesary", "necessary", 20, 2, 200),
        ("necesary", "necessary", "necessary", 200, 2, 2000),
        ("necessary", None, "necessary", 2000, 2, None),
        ("necessery", None, "necessery", 201, 1, None),
        ("letters", None, "letters", 30, 2, None),
        ("letterz", "letters", "letters", 3, 2, 30),
        ("letteré", None, "letteré", 30, 2, None),
        ("solitary", None, "solitary", 2, 0, None),
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("bucket_words", [1, 12, 10**6])
def test_small_alphabet_matches_brute_force_for_any_bucket_size(spark, bucket_words):
    rng = random.Random(0)
    all_words = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé😀", repeat=length)
    ]
    sampled_words = [word for word in all_words if len(word) < 3 or rng.random() < 0.6]
    words = [word for word in sampled_words for _ in range(rng.choice([1, 3, 9, 27]))]
    result_df = group_variants(
        create_words_df(spark, words),
        min_length=0,
        min_count=1,
        min_ratio=3,
        bucket_words=bucket_words,
    )
    assert_rows(result_df, brute_force.find_spelling_variants(words, 0, 1, 3))


def test_common_prefix_does_not_skew_buckets(spark, either_plan):
    rng = random.Random(1)
    suffixes = {
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 4))) for _ in range(900)
    }
    words = [f"counterrevolution{suffix}" for suffix in sorted(suffixes)]
    signatures_df = spelling._assign_buckets(
        create_df(spark, [(word, 2) for word in words], "word string, n bigint"), 20
    )
    bucket_sizes = collect_sorted_rows(
        signatures_df.groupBy(*spelling._BUCKET_KEYS)
        .count()
        .selectExpr("hi - lo", "count")
    )
    assert all(
        size <= (20 if span_length > 1 else 8 + 8 * 8)
        for span_length, size in bucket_sizes
    )
    result_df = group_variants(create_words_df(spark, words * 2), bucket_words=20)
    assert_rows(result_df, brute_force.find_spelling_variants(words * 2))


def test_handles_very_long_words(spark):
    word = "abé" * 3000
    result_df = group_variants(
        create_words_df(
            spark, [word] * 20 + [word[:4000] + word[4001:], f"x{word}y"] * 2
        )
    )
    assert sorted(
        collect_sorted_rows(
            result_df.selectExpr("length(word)", "length(root)", "n_near")
        )
    ) == [
        (8999, 9000, 1),
        (9000, 9000, 1),
        (9002, 9002, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(word_occurrences(create_df(spark, [], "text string"))).collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(create_words_df(spark, []), min_ratio=1)
