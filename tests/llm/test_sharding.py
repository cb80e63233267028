"""Tests for jump consistent hashing and shard write/read round trips."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from softbins.llm.sharding import (
    jump_hash,
    moved_rows,
    read_shards,
    shard_for_key,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

KEYS = [
    0,
    1,
    -1,
    2**63 - 1,
    -(2**63),
    2**32 - 1,
    *(random.Random(n).getrandbits(64) - 2**63 for n in range(300)),
]


@pytest.mark.parametrize("n_shards", [1, 2, 9, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, n_shards):
    result_df = create_df(spark, zip(KEYS), "key bigint").withColumn(
        "shard", jump_hash(col("key"), n_shards)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, brute_force.jump_hash(key, n_shards)) for key in KEYS
    )


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    docs = spark.range(18_000).toDF("doc_id")
    shard_sizes = [
        n
        for _, n in collect_sorted_rows(
            docs.groupBy(shard_for_key("doc_id", 8)).count()
        )
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.15 * min(shard_sizes)
    [(new_shard, n_moved)] = collect_sorted_rows(
        moved_rows(docs, 8, 9).groupBy("new_shard").count()
    )
    assert new_shard == 8 and n_moved == pytest.approx(2000, rel=0.1)


def test_resharding_edge_case_rows_depends_only_on_shard_key(spark):
    docs = with_conflicting_columns(
        create_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("new_shard", lit("old"))
    hashed_rows = collect_sorted_rows(docs.select("doc_id", "text", xxhash64("doc_id")))
    assignments = [
        (doc_id, text, brute_force.jump_hash(key, 2), brute_force.jump_hash(key, 5))
        for doc_id, text, key in hashed_rows
    ]
    moved_df = moved_rows(docs, 2, 5)
    assert collect_sorted_rows(moved_df, "doc_id", "text", "shard", "new_shard") == [
        row for row in assignments if row[2] != row[3]
    ]
    assert (
        moved_df.columns == [*docs.columns, "shard"]
        and moved_rows(docs.limit(0), 2, 5).isEmpty()
    )


def test_edge_case_rows_round_trip_with_contiguous_slots(spark, tmp_path, either_plan):
    docs = with_conflicting_columns(
        create_df(
            spark,
            make_edge_case_documents() + [(7, "hot", None)] * 50,
            DOCUMENTS_SCHEMA,
        )
    )
    write_shards(
        docs.withColumns({"shard": lit("old"), "slot": lit("old")}),
        str(tmp_path),
        4,
        ties=["text"],
    )
    stored_df = read_shards(spark, str(tmp_path))
    assert Counter(map(str, stored_df.drop("shard", "slot").collect())) == Counter(
        map(str, docs.collect())
    )
    assert stored_df.filter(col("shard") != shard_for_key("doc_id", 4)).isEmpty()
    assignments = collect_sorted_rows(stored_df, "shard", "slot", "doc_id", "text")
    for shard in range(4):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert shard_rows == sorted(
            shard_rows, key=lambda row: (row[2] is not None, row[2], row[3] or "")
        )


def test_empty_input_round_trips_with_expected_columns(spark, tmp_path):
    write_shards(create_df(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), 4)
    stored_df = read_shards(spark, str(tmp_path))
    assert (
        stored_df.columns == ["doc_id", "text", "source", "shard", "slot"]
        and stored_df.isEmpty()
    )


def test_shard_count_must_be_positive(spark):
    with pytest.raises(ValueError, match="n_shards"):
        shard_for_key("doc_id", 0)
