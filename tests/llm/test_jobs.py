"""Tests for the built-in jobs on sample tables and the pipeline on documents with injected defects."""

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from softbins.sources.versioned import VersionedTable
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_low_quality_text,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_stored_rows(folder, table, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read_stored_rows(folder, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer):
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def assert_native(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
    return df


def run_pipeline(spark, tmp_path, rows, labels):
    """Run the pipeline on the given rows and labels and return each stage's output."""
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
            "n_chars", length("text").cast("bigint")
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    final_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    intermediate_dfs = [
        VersionedTable(spark, f"{tmp_path}/out/{name}").snapshot()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    return *intermediate_dfs, final_df


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    # This is a dummy token, not a real credential.
    secret_row = (900, f"{prose(900, 300)} token = '{'0badc0de' * 4}'", "small")
    clean_rows = [
        (100 + n, prose(100 + n, 40 + n), "small" if n % 8 == 0 else "large")
        for n in range(400)
    ]
    low_quality_rows = [
        (600 + n, make_low_quality_text(n, 40 + 4 * n), "large") for n in range(60)
    ]
    duplicate_rows = [
        (700, clean_rows[0][1], "large"),
        (701, clean_rows[399][1].replace(" ", "  ", 3), "large"),
    ]
    labels = [(row[0], 1) for row in clean_rows[::2]] + [
        (row[0], 0) for row in low_quality_rows[::2]
    ]
    rows = [
        *make_edge_case_documents(),
        secret_row,
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
    ]
    filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = run_pipeline(
        spark, tmp_path, rows, labels
    )

    clean_ids = [(row[0],) for row in clean_rows]
    assert collect_sorted_rows(filtered_df.where("doc_id >= 100"), "doc_id") == [
        *clean_ids,
        (700,),
        (701,),
        (900,),
    ]
    assert collect_sorted_rows(
        deduped_df.where("doc_id >= 100 OR doc_id = 5"), "doc_id"
    ) == [(5,), *clean_ids, (900,)]
    changed_rows = set(
        collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars")
    ) - set(collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars"))
    redacted_text = secret_row[1].replace("0badc0de" * 4, "[REDACTED]")
    assert (
        changed_rows == {(900, redacted_text, len(redacted_text))}
        and redacted_df.count() == deduped_df.count()
    )
    before, after = (
        dict(collect_sorted_rows(df.groupBy("source").count()))
        for df in (redacted_df, mixed_df)
    )
    assert after["small"] > before["small"] and after["large"] < before["large"]
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in sampled_rows
    ]
    assert_rows(encoded_df.select("doc_id", "ids"), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    rows = [(doc_id, text, None) for doc_id, text, _ in make_edge_case_documents()]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumn("n_chars", lit(None).cast("bigint"))
    create_df(spark, [(1, 1)], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = stage(spark, docs, str(tmp_path))
    if name == "bpe_encoding":
        expected = [(doc_id, bool(text and text.strip())) for doc_id, text, _ in rows]
        assert_rows(result_df.selectExpr("doc_id", "n_tokens > 0"), expected)
    else:
        # Document 1 has a duplicate with a negative ID, and documents 40 to 42 contain no words.
        expected = (
            {row for row in rows if row[0] not in (1, 41, 42)}
            if name == "simhash_near_dedup"
            else rows
        )
        assert result_df.dtypes == docs.dtypes
        assert_rows(result_df.select("doc_id", "text", "source"), expected)


def test_pipeline_resumes_after_failure_and_reruns_all_stages_after_success(
    spark, folder, texts, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name):
        def stage(session, docs, sf_dir):
            calls.append(name)
            value = (
                raise_error("broken off") if calls == ["a", "b"] else lit(len(calls))
            )
            return docs.withColumn(name, value.cast("int"))

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    with pytest.raises(Exception, match="broken off"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    resumed_df, rerun_df = (
        corpus_pipeline.run(spark, folder, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(resumed_df, "doc_id", "a", "b", "c") == [
        (doc_id, 1, 3, 4) for doc_id in texts
    ]
    assert collect_sorted_rows(rerun_df, "doc_id", "a", "b", "c") == [
        (doc_id, 5, 6, 7) for doc_id in texts
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert all(df.isEmpty() for df in run_pipeline(spark, tmp_path, [], []))
