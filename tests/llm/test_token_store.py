"""Tests for the ORC token store: round trips, splittable reads and predicate pushdown."""

import struct
import zlib
from itertools import accumulate

import pyarrow.orc
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from softbins.llm.token_store import checksum, write_token_store
from tests.comparing import collect_sorted_rows
from tests.conftest import override_spark_conf
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def odd_store(spark, tokenizer, tmp_path_factory):
    """Return a store of the edge-case documents and the expected ``(doc_id, token_ids)`` pairs in order."""
    docs_df = with_conflicting_columns(
        create_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)
    )
    sorted_docs = (
        docs_df.orderBy("doc_id", xxhash64("text")).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID],
        )
        for doc_id, text in sorted_docs
    ]
    return (
        write_token_store(docs_df, str(tmp_path_factory.mktemp("odd")), END_TOKEN_ID),
        expected,
    )


@pytest.fixture(scope="module")
def even_store(spark, tmp_path_factory):
    """Return a store of many short documents with even IDs, written in small ORC stripes."""
    docs_df = spark.range(0, 120_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    return write_token_store(
        docs_df, str(tmp_path_factory.mktemp("even")), END_TOKEN_ID, stripe_bytes=2**16
    )


def count_scanned_rows(spark, build_query):
    """Run the query and return the number of rows output by its ORC scan."""
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = build_query()
        result_df.collect()
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    [scan] = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "orc" in leaves.apply(i).nodeName()
    ]
    return scan.metrics().apply("numOutputRows").value()


def test_documents_round_trip_in_order_with_offsets(odd_store, either_plan):
    store, expected = odd_store
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert collect_sorted_rows(
        store.documents().select("start", "doc_id", "n_tokens", "ids", checksum())
    ) == [
        (start, doc_id, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for start, (doc_id, ids) in zip(offsets, expected)
    ]
    assert store.manifest().count() == 3


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (100, 9000), (50, 50), (5000, 10**12), (10**12, 10**13)]
)
def test_span_returns_slice_of_token_stream(odd_store, start, stop):
    store, expected = odd_store
    actual = [
        token
        for _, ids in collect_sorted_rows(store.span(start, stop), "start", "ids")
        for token in ids
    ]
    assert actual == [token for _, ids in expected for token in ids][start:stop]


def test_stripes_are_read_by_separate_tasks(spark, even_store):
    files = [
        pyarrow.orc.ORCFile(uri.removeprefix("file://"))
        for uri in even_store.stripes().inputFiles()
    ]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2**16}):
        partition_counts = collect_sorted_rows(
            even_store.stripes().groupBy(spark_partition_id()).count()
        )
    assert (
        len(partition_counts) > len(files)
        and sum(n for _, n in partition_counts) == 60_000
    )


def test_lookups_skip_row_groups_by_range_and_by_bloom_filter(spark, even_store):
    assert collect_sorted_rows(even_store.lookup([70_000, 70_001]), "doc_id") == [
        (70_000,)
    ]
    assert count_scanned_rows(spark, lambda: even_store.lookup([70_000])) <= 1000
    # These odd IDs fall within the min/max ranges of ten row groups, so only a Bloom filter can skip them.
    assert (
        count_scanned_rows(
            spark, lambda: even_store.lookup(range(501, 100_000, 10_000))
        )
        <= 2000
    )


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = write_token_store(
        create_df(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), END_TOKEN_ID
    )
    assert store.documents().collect() == store.span(0, 10).collect() == []
