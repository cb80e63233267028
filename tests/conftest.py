"""Fixtures for the shared Spark session, the sample tables, and limits that force large-data plans on small inputs."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from softbins.session import BROADCAST_BYTES, CHECKPOINT_DIR, TASK_ROWS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    # Retry a failed task once, to mimic retries on a cluster.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@contextmanager
def override_spark_conf(spark, options):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tight_limits(spark, task_rows=32):
    """Lower the size limits to force group splitting, grid paging, level-by-level searches and shuffle joins."""
    return override_spark_conf(spark, {TASK_ROWS: task_rows, BROADCAST_BYTES: 0})


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request, spark):
    """Run a test once with the default limits and once with ``tight_limits``."""
    with (
        tight_limits(spark)
        if request.param == "large_plan"
        else override_spark_conf(spark, {})
    ):
        yield
