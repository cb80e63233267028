"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}

# Doubles in these columns are copied or follow a fixed order of operations, so they match exactly.
_EXACT_COLUMNS = {
    "label",
    "value",
    "edge",
    "core",
    "cut",
    "peak",
    "min_value",
    "max_value",
}

# All threads share standard output, so only one may redirect it at a time.
_STDOUT_LOCK = Lock()


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def track_shuffle_writes(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    counts += [
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def assert_rows(df, expected):
    """Assert that the DataFrame has the expected rows, ignoring order and rounding error in computed doubles."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    columns = df.columns
    for left, right in zip(actual, expected):
        assert left == right or all(
            map(_values_match, columns, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_rows(df, result.fetchall())


def _values_match(name, left, right):
    if isinstance(left, float) and right is not None and name not in _EXACT_COLUMNS:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]
