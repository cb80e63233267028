"""Test that table writes are idempotent and atomic, and that intermediate data uses shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from softbins import InvalidInput
from softbins.plans.inputs import resolve_output_dir
from softbins.session import (
    CHECKPOINT_DIR,
    OUTPUT_DIR,
    unique_temp_path,
    get_checkpoint_dir,
)
from softbins.sources.stores import add_counts, upsert_models
from softbins.sources.versioned import BATCHES_PER_SNAPSHOT, ChangeLog, VersionedTable
from tests.comparing import collect_sorted_rows
from tests.conftest import override_spark_conf
from tests.samples import make_contingency_table, create_df


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        table.snapshot()
    table.commit(spark.range(2).selectExpr("id", "'old' AS word"), 9)
    with pytest.raises(SparkRuntimeException):
        table.commit(
            spark.range(1, 3).selectExpr(
                "id", "if(id = 2, raise_error('stop'), 'lost') AS word"
            ),
            10,
        )
    assert list(table.versions()) == [9]
    table.commit(spark.range(1, 3).selectExpr("id", "'new' AS word"), 10)
    table.commit(spark.range(7).selectExpr("id", "'again' AS word"), 10)
    assert collect_sorted_rows(table.snapshot()) == [(1, "new"), (2, "new")]
    assert collect_sorted_rows(table.current(["id"])) == [
        (0, "old"),
        (1, "new"),
        (2, "new"),
    ]
    assert table.history().count() == 4


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.publish(spark.range(2).filter("assert_true(id = 0) IS NULL"))
    assert table.snapshot().count() == 1
    assert table.publish(spark.range(3)).count() == table.snapshot().count() == 3


def test_change_log_reads_bounded_number_of_directories(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), ["key"])
    expected = {}
    for batch_id in range(2 * BATCHES_PER_SNAPSHOT + 2):
        changes = [(-1, batch_id), (batch_id, batch_id)]
        expected.update(changes)
        log.changes.commit(
            create_df(spark, changes, "key int, n int").coalesce(1), batch_id
        )
        for _ in range(2):
            log.compact(batch_id)
        if batch_id % BATCHES_PER_SNAPSHOT in (1, BATCHES_PER_SNAPSHOT - 1):
            assert collect_sorted_rows(log.current()) == sorted(expected.items())
            assert (
                len({path.rpartition("/")[0] for path in log.current().inputFiles()})
                <= 3
            )


def test_add_counts_is_idempotent_and_rejects_invalid_loads(spark, tmp_path):
    store_dir = str(tmp_path)
    classes_df = spark.range(2).selectExpr("double(id) AS label")
    first_counts = make_contingency_table(spark, [(0, 0), (5, 1)], [1, 9])
    second_counts = make_contingency_table(spark, [(5, 1), (10, 0)], [1, 9])
    add_counts(store_dir, 0, first_counts, classes_df)
    expected = [(0, 0, 0.0, 1, 0, 1), (0, 1, 1.0, 1, 1, 2), (0, 2, 0.0, 0, 1, 1)]
    for load_id, counts in [(2, second_counts), (2, second_counts), (0, first_counts)]:
        assert (
            collect_sorted_rows(add_counts(store_dir, load_id, counts, classes_df))
            == expected
        )
    with pytest.raises(InvalidInput, match="can't follow"):
        add_counts(store_dir, 1, second_counts, classes_df)
    with pytest.raises(InvalidInput, match="edges differ"):
        add_counts(
            store_dir, 3, make_contingency_table(spark, [(5, 1)], [1, 8]), classes_df
        )
    with pytest.raises(InvalidInput, match="classes differ"):
        add_counts(
            store_dir,
            3,
            second_counts,
            spark.range(3).selectExpr("double(id) AS label"),
        )
    with pytest.raises(InvalidInput, match="not declared"):
        add_counts(
            store_dir, 3, make_contingency_table(spark, [(5, 2)], [1, 9]), classes_df
        )


def test_upsert_replaces_entire_models(spark, tmp_path):
    schema = "site string, feature int, cores array<double>"
    initial_rows = [
        ("a", 0, [1.0, 2.0, 3.0]),
        ("b", 0, [1.0, 2.0, 3.0]),
        ("b", 1, [4.0, 5.0, 6.0]),
    ]
    updates = [("b", 0, []), ("c", 0, [7.0, 8.0, 9.0])]
    upsert_models(str(tmp_path), 0, create_df(spark, initial_rows, schema))
    for _ in range(2):
        stored_df = upsert_models(str(tmp_path), 1, create_df(spark, updates, schema))
        assert collect_sorted_rows(stored_df) == [
            (*initial_rows[0], "kept"),
            (*updates[0], "replaced"),
            (*updates[1], "added"),
        ]


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert unique_temp_path(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR))
    assert unique_temp_path(spark, "job") != unique_temp_path(spark, "job")


def test_resolve_output_dir_defaults_to_configured_dir(spark):
    with override_spark_conf(spark, {OUTPUT_DIR: "/results"}):
        assert (
            resolve_output_dir(spark, None).startswith("/results/")
            and resolve_output_dir(spark, "/mine") == "/mine"
        )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(cluster_session)
