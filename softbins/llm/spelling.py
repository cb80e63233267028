"""Find spelling variants at edit distance 1 and map them to a more frequent canonical form.

Candidate pairs come from asymmetric chunk and gram signatures (Qin et al., 2011). The shorter word
of a pair is split into two disjoint chunks. One edit affects at most one of them, so the other
matches a positional gram of the longer word, at the same position or shifted by one. Chunks are
joined to these grams, and each candidate is verified.

A common prefix or suffix would make that join quadratic. Words that share one chunk must differ
in the other, so oversized buckets are subdivided by splitting that other chunk in half again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
    zeroifnull,
)

from softbins.llm.rows import pack_columns, text_or_empty, unpack
from softbins.operators.pinned import (
    materialize,
    materialize_as_table,
    stage_as_parquet,
)
from softbins.session import max_tasks

# Regex character class for ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Join keys: the shift-adjusted length in code points (`size`), the edit range (`lo` to `hi`) and the text outside it (`same`).
_BUCKET_KEYS = ["size", "lo", "hi", "same"]


def word_occurrences(
    docs: DataFrame, min_length: int = 1, text: str = "text"
) -> DataFrame:
    """Explode texts into one row per ``word``, with A to Z lowercased.

    A word is a maximal run of at least ``min_length`` ``LETTERS``. Input columns are preserved,
    except for the text column and any existing ``word`` column. Texts are never truncated,
    duplicate rows are processed separately, and null or empty texts produce no rows.
    """
    words = regexp_extract_all(
        text_or_empty(text), lit(f"{LETTERS}{{{max(min_length, 1)},}}"), 0
    )
    # For plain ASCII, Spark's lower() is much faster than translate().
    lowercased = expr(
        f"if(octet_length(run) = length(run), lower(run), translate(run, '{_UPPER}', '{_LOWER}'))"
    )
    exploded = (
        pack_columns(docs, runs=words)
        .withColumn("run", explode_outer("runs"))
        .dropna(subset="run")
    )
    occurrences = unpack(exploded, word=lowercased)
    return occurrences if text.lower() == "word" else occurrences.drop(text)


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    word: str = "word",
    bucket_words: int = 64,
) -> DataFrame:
    """Group spelling variants, returning ``word, form, root, n, n_near, form_n`` per distinct word.

    Words are included if they have at least ``min_length`` code points and ``n >= min_count``
    occurrences. ``n_near`` counts the neighbours one code point insertion, deletion or substitution
    away. The most frequent neighbour, with ties broken by code-point order, is the word's ``form``
    if its count ``form_n`` is at least ``min_ratio * n``; otherwise both are null. ``root`` is the
    end of the chain of forms, or the word itself if it has no form.

    Null words are excluded, word length is unlimited, empty input returns no rows, and no other
    column is read. See ``find_one_edit_pairs`` for ``bucket_words``.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"min_ratio must exceed 1, or forms could lead in a circle; it is {min_ratio}"
        )
    eligible = occurrences.select(col(word).alias("word")).filter(
        length("word") >= min_length
    )
    word_counts = stage_as_parquet(
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    neighbours = (
        find_one_edit_pairs(word_counts, bucket_words)
        .selectExpr("stack(2, a, b, b_n, b, a, a_n) AS (word, other, other_n)")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-other_n, other, other_n)) AS best"),
        )
    )
    has_form = col("best.other_n") >= col("n") * min_ratio
    variants = word_counts.join(neighbours, "word", "left").select(
        "word",
        when(has_form, col("best.other")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(has_form, col("best.other_n")).alias("form_n"),
    )
    return _with_roots(stage_as_parquet(variants)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(word_counts: DataFrame, bucket_words: int = 64) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``a, a_n, b, b_n``.

    The input has one ``word, n`` row per distinct word. Buckets larger than ``bucket_words`` are
    split until the edit range is a single position, where the alphabet bounds the bucket size.
    The setting limits the number of comparisons and does not affect the result.
    """
    if bucket_words < 1:
        raise ValueError(f"bucket_words must be positive, not {bucket_words}")
    signatures = _assign_buckets(word_counts, bucket_words).repartition(
        max_tasks(word_counts.sparkSession), *_BUCKET_KEYS
    )
    chunks = signatures.filter("shift = 0").selectExpr(
        *_BUCKET_KEYS, "word AS a", "n AS a_n", "rest AS a_rest"
    )
    grams = signatures.selectExpr(
        *_BUCKET_KEYS, "word AS b", "n AS b_n", "rest AS b_rest", "shift"
    )
    candidates = chunks.join(grams.hint("merge"), _BUCKET_KEYS)
    # If an inserted letter repeats an adjacent one, both chunks match, so the pairs need deduplicating.
    verified = candidates.filter(
        "(shift = 1 OR a_rest < b_rest) AND levenshtein(a_rest, b_rest, 1) = 1"
    )
    return verified.select("a", "a_n", "b", "b_n").distinct()


def _assign_buckets(word_counts: DataFrame, bucket_words: int) -> DataFrame:
    """Assign each word to every bucket that could contain a neighbour, splitting oversized buckets.

    A row with ``shift`` 0 is both a chunk and a gram of its word. A row with ``shift`` 1 is only a
    gram, and joins to the chunks of words that are one code point shorter.
    """
    pending = word_counts.selectExpr(
        "word", "n", "explode(array(0, 1)) AS shift"
    ).selectExpr("*", "0 AS lo", "length(word) - shift AS hi")
    midpoint = "int((lo + hi) div 2)"
    halves = (
        f"inline(array(struct(lo, {midpoint} AS hi), struct({midpoint} AS lo, hi)))"
    )
    finalized = []
    while True:
        signatures = _with_signatures(
            stage_as_parquet(
                pending.filter("hi >= 0").selectExpr("word", "n", "shift", halves)
            )
        )
        bucket_sizes = (
            signatures.filter("hi - lo > 1")
            .groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("n"), F.min("shift").alias("least"))
        )
        oversized = materialize(
            bucket_sizes.filter(col("n") > bucket_words).select(
                *_BUCKET_KEYS, expr("least = 0 AS has_chunks")
            )
        )
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, finalized, signatures)
        finalized.append(oversized.attach(signatures, _BUCKET_KEYS, "anti"))
        pending = oversized.attach(signatures, _BUCKET_KEYS).filter("has_chunks")


def _with_signatures(df: DataFrame) -> DataFrame:
    """Add ``size``, ``same`` (the text that must match exactly) and ``rest`` (the substring containing the edit)."""
    return df.selectExpr(
        "*",
        "length(word) - shift AS size",
        "concat(left(word, lo), substr(word, hi + shift + 1)) AS same",
        "substr(word, lo + 1, hi + shift - lo) AS rest",
    )


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add each word's ``root`` by pointer jumping. Counts grow geometrically along a chain, so chains are short."""
    pointers = materialize_as_table(
        variants.dropna(subset="form").selectExpr("word", "form AS root"),
        n_moved=count("*"),
    )
    while pointers.stats["n_moved"]:
        next_hops = pointers.reduced_to(
            pointers.df.selectExpr("word AS root", "root AS further")
        )
        joined = next_hops.attach(pointers.df.select("word", "root"), ["root"], "left")
        pointers = materialize_as_table(
            joined.withColumn("root", coalesce("further", "root")),
            n_moved=count("further"),
        )
    resolved = variants.join(pointers.df.select("word", "root"), "word", "left")
    return resolved.withColumn("root", coalesce("root", "word"))
