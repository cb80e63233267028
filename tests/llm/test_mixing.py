"""Tests that the mixing exponent meets its targets and that sampling matches the source weights."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from softbins.llm.mixing import mix_sources, plan_mixture
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id bigint, source string, n bigint"
SOURCES = ["web"] * 3000 + ["books"] * 600 + [None] * 300 + ["code"] * 100
ROWS = [(doc_id, source, 5 + doc_id % 11) for doc_id, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    source: sum(n for _, row_source, n in ROWS if row_source == source)
    for source in set(SOURCES)
}


def plan(spark, rows=ROWS, n_partitions=3, **options):
    docs = create_df(spark, rows, DOC_SIZES_SCHEMA, n_partitions)
    return plan_mixture(docs, tokens=col("n"), block_tokens=200, **options), docs


def compute_source_weights(exponent):
    return {
        source: n**exponent / sum(m**exponent for m in TOKENS_BY_SOURCE.values())
        for source, n in TOKENS_BY_SOURCE.items()
    }


def test_weights_match_target_entropy_and_sample_matches_weights(spark, either_plan):
    mixture, docs = plan(spark, target_entropy=1.7, max_epochs=10, budget=50_000)
    weights = compute_source_weights(mixture.exponent)
    assert dict(
        collect_sorted_rows(mixture.weights(), "source", "weight")
    ) == pytest.approx(weights)
    assert -sum(w * math.log2(w) for w in weights.values()) == pytest.approx(
        1.7, abs=1e-6
    )

    sampled_rows = collect_sorted_rows(mixture.draw(docs))
    sample_counts = Counter(doc_id for doc_id, _, _ in sampled_rows)
    for source, weight in weights.items():
        assert sum(
            n for _, row_source, n in sampled_rows if row_source == source
        ) == pytest.approx(50_000 * weight, abs=8)
        epochs = 50_000 * weight / TOKENS_BY_SOURCE[source]
        assert {
            sample_counts[doc_id]
            for doc_id, row_source, _ in ROWS
            if row_source == source
        } == {math.floor(epochs), math.ceil(epochs)}


def test_sample_matches_brute_force_block_sampling(spark):
    mixture, docs = plan(spark, seed=3)
    hashed_rows = collect_sorted_rows(
        docs.selectExpr("source", "doc_id", "xxhash64(doc_id, 3)", "n")
    )
    epoch_hashes_expr = (
        "transform(sequence(0, 4), epoch -> xxhash64(struct(source), epoch, 3))"
    )
    expected = []
    for source, epoch_hashes in collect_sorted_rows(
        docs.selectExpr("source", epoch_hashes_expr).distinct()
    ):
        quota = round(
            compute_source_weights(mixture.exponent)[source]
            * sum(TOKENS_BY_SOURCE.values())
        )
        source_rows = [row[1:] for row in hashed_rows if row[0] == source]
        expected += brute_force.sample_documents(
            source_rows,
            quota,
            2 ** math.ceil(math.log2(TOKENS_BY_SOURCE[source] / 200)),
            epoch_hashes,
        )
    assert collect_sorted_rows(mixture.schedule(docs), "doc_id", "epoch") == sorted(
        expected
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    mixture, _ = plan(spark, flatten=1, max_epochs=2)
    assert (
        max(collect_sorted_rows(mixture.weights(), "epochs"))[0]
        == pytest.approx(2, abs=1e-3)
        and mixture.entropy < 2
    )
    with pytest.raises(ValueError, match="can't fill"):
        plan(spark, max_epochs=2, budget=10**6)


def test_flatten_extremes_give_proportional_or_uniform_weights(spark):
    proportional, docs = plan(spark, flatten=0)
    assert proportional.exponent == 1 and collect_sorted_rows(
        proportional.draw(docs)
    ) == collect_sorted_rows(docs)
    uniform, _ = plan(spark, flatten=1, max_epochs=100)
    assert uniform.exponent == 0 and uniform.entropy == pytest.approx(2)


def test_schedule_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_schedule(*args, **options):
        mixture, docs = plan(spark, *args, **options)
        return collect_sorted_rows(
            mixture.schedule(docs), "doc_id", "epoch", "position"
        )

    assert (
        collect_schedule()
        == collect_schedule(ROWS[::-1], 1)
        != collect_schedule(seed=1)
    )


def test_schedule_prefix_matches_weights_and_each_epoch_is_reshuffled(spark):
    mixture, docs = plan(spark)
    schedule = mixture.schedule(docs)
    prefix_tokens = dict(
        collect_sorted_rows(
            schedule.filter("position < 0.5").groupBy("source").sum("n")
        )
    )
    shares = {
        source: n / sum(prefix_tokens.values()) for source, n in prefix_tokens.items()
    }
    assert shares == pytest.approx(compute_source_weights(mixture.exponent), abs=0.03)
    code_rows = collect_sorted_rows(
        schedule.filter("source = 'code'"), "epoch", "position", "doc_id"
    )
    first_epoch_ids, second_epoch_ids = (
        [doc_id for row_epoch, _, doc_id in code_rows if row_epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = with_conflicting_columns(
        create_df(
            spark,
            make_edge_case_documents() + [(99, None, "wordless")],
            DOCUMENTS_SCHEMA,
        )
    )
    expected_df = docs.filter("NOT source <=> 'wordless'")
    assert Counter(map(str, mix_sources(docs, flatten=0).collect())) == Counter(
        map(str, expected_df.collect())
    )
    assert mix_sources(docs).filter("doc_id = 5").count() % 3 == 0


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(create_df(spark, rows, DOCUMENTS_SCHEMA)).collect() == []
