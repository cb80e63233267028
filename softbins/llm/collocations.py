"""Collocation extraction: find phrases whose words co-occur far more often than expected by chance.

Only maximum-length n-grams are counted, one per word position, null-padded at the end of a word run.
Every shorter phrase is a prefix of these n-grams, so a single ROLLUP yields the counts for all
lengths, including unigrams and the total word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from softbins.llm.rows import text_or_empty
from softbins.llm.word_runs import word_runs
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
)
from softbins.session import Limits

UNKNOWN_LANGUAGE = "und"


def find_collocations(
    docs: DataFrame,
    *,
    max_words: int = 5,
    min_count: int = 100,
    absorb_percent: int = 100,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` phrases per language as ``lang, rank, phrase, a, l, r, n, score``.

    A candidate has 2 to ``max_words`` words and occurs ``a >= min_count`` times among the
    language's ``n`` words. Each two-way split, with left and right counts ``l`` and ``r``, scores
    ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The lowest-scoring split is used, taking
    the first on ties. A candidate is dropped if a longer one containing it accounts for at least
    ``absorb_percent`` percent of its occurrences. The rest are ranked by score descending, then
    ``a`` descending, then phrase in byte order.

    See ``phrase_counts`` for tokenization rules. Languages without candidates produce no rows.
    """
    if max_words < 2 or top < 1:
        raise ValueError("max_words must be at least 2, and top positive")
    counts = materialize_as_table(phrase_counts(docs, max_words, min_count, text, lang))
    candidates = counts.df.filter("n_words >= 2").withColumn(
        "words", split("phrase", " ")
    )
    scored = materialize_as_table(
        _score_weakest_splits(
            _drop_subsumed_phrases(candidates, absorb_percent), counts
        )
    )
    return _rank_top_phrases(scored, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_counts(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang, n_words, phrase, count``. Each language with at least one word also gets an
    empty-phrase row holding its total word count.

    ASCII letters are lowercased and words are split on spaces and tabs. Phrases never cross a line
    break or any of ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted, and text
    is never truncated. Null text is treated as empty and a null language as ``und``. Empty input
    produces no rows. Only the text and language columns are read.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("max_words and min_count must be positive")
    language = coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    runs = word_runs(
        docs.select(language.alias("lang"), text_or_empty(text).alias("text")),
        min_count,
    )
    # Each run is a single row, so index into its array to avoid the sort that lead() over a window would need.
    word_cols = {f"word_{i}": get("words", col("pos") + i) for i in range(max_words)}
    ngram_counts = (
        runs.selectExpr("lang", "words", "posexplode(words) AS (pos, word)")
        .groupBy(
            "lang", *(word_col.alias(name) for name, word_col in word_cols.items())
        )
        .agg(count("*").alias("n"))
    )
    # Full-length counts are final. Rare n-grams only contribute to prefixes, so null their last word to reduce the shuffle.
    last_word_col = f"word_{max_words - 1}"
    ngram_counts = ngram_counts.withColumn(
        last_word_col, when(col("n") >= min_count, col(last_word_col))
    )
    # grouping_id sets one bit per rolled-up word, which distinguishes rollup nulls from padding nulls.
    n_words = (max_words - bit_count(grouping_id())).alias("n_words")
    return (
        ngram_counts.rollup("lang", *word_cols)
        .agg(n_words, F.sum("n").alias("count"))
        .filter(
            col("n_words") == sum(isnotnull(name).cast("int") for name in word_cols)
        )
        .filter((col("count") >= min_count) | (col("n_words") == 0))
        .select("lang", "n_words", concat_ws(" ", *word_cols).alias("phrase"), "count")
    )


def _subphrase(start: str, length: str) -> Column:
    return expr(f"array_join(slice(words, {start}, {length}), ' ')")


def _drop_subsumed_phrases(candidates: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop candidates contained in a longer phrase with at least ``absorb_percent`` percent of their count.

    Counts never increase with phrase length, so only phrases one word longer need to be checked.
    """
    subphrase = explode(
        array(_subphrase("1", "n_words - 1"), _subphrase("2", "n_words - 1"))
    )
    extension_counts = candidates.filter("n_words > 2").select(
        "lang", subphrase.alias("phrase"), "count"
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    return candidates.join(max_extension_counts, ["lang", "phrase"], "left").filter(
        isnull("around") | (100 * col("around") < absorb_percent * col("count"))
    )


def _score_weakest_splits(
    candidates: DataFrame, counts: MaterializedTable
) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).select(
        "lang",
        "phrase",
        "k",
        col("count").alias("a"),
        _subphrase("1", "k").alias("head"),
        _subphrase("k + 1", "n_words").alias("tail"),
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.reduced_to(
            counts.df.select(
                "lang", col("phrase").alias(part_col), col("count").alias(count_col)
            )
        )
        splits = part_counts.attach(splits, ["lang", part_col])
    totals = materialize(
        counts.df.filter("n_words = 0").selectExpr("lang", "count AS n")
    )
    score_sql = "(1000 * CAST(a AS decimal(19)) * n) div (CAST(l AS decimal(19)) * r)"
    return (
        totals.attach(splits, ["lang"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({score_sql} AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")
    )


def _rank_top_phrases(scored: MaterializedTable, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language, first pruning by hash bucket until the rows fit in one task."""
    df, n_rows = scored.df, scored.n_rows
    rows_per_bucket = max(Limits.of(df.sparkSession).task_rows, 4 * top)
    while True:
        n_buckets = max(-(-n_rows // rows_per_bucket), 1)
        bucket_window = Window.partitionBy("lang", pmod(xxhash64("phrase"), n_buckets))
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        df = df.withColumn("rank", rank.cast("bigint")).filter(col("rank") <= top)
        n_rows = n_buckets * top
        if n_buckets == 1:
            return df
