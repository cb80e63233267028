"""Test that counts aggregated in batches match a plain groupBy aggregation."""

import pytest
from pyspark.sql import functions as F

from softbins.operators.tallies import materialize_counts
from softbins.session import SORT_ROWS
from tests.comparing import collect_sorted_rows, track_shuffle_writes
from tests.conftest import override_spark_conf

SMALL_BATCH_CONFIG = {
    SORT_ROWS: 50,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
}
KEY_EXPRESSIONS = [
    "array(double('nan'), NULL, 0D, -0D, 1.5D)[id % 5]",
    "array('a', '', NULL)[id % 3]",
    "array('a', 'A', 'b')[id % 3] COLLATE UTF8_LCASE",
    "CAST(id % 3 AS decimal(5, 2))",
    "id % 3 = 0",
    "timestamp_seconds(id % 3)",
    "struct(array(id % 3))",
]


@pytest.mark.parametrize("key", KEY_EXPRESSIONS)
def test_weighted_counts_support_any_key_type(spark, key):
    df = spark.range(0, 1000, numPartitions=2).selectExpr(
        f"{key} AS site", "id % 7 AS value", "id AS weight"
    )
    with override_spark_conf(spark, SMALL_BATCH_CONFIG):
        actual = materialize_counts(df, ["site", "value"], "n", "weight")
    expected_df = df.groupBy("site", "value").agg(F.sum("weight").alias("n"))
    assert actual.df.dtypes == expected_df.dtypes
    assert (
        actual.n_rows == expected_df.count()
        and expected_df.subtract(actual.df).isEmpty()
    )


def test_duplicates_are_aggregated_before_shuffle(spark):
    with track_shuffle_writes(spark) as shuffle_writes:
        actual = materialize_counts(
            spark.range(0, 100_000, numPartitions=2).selectExpr("id % 2 AS value"),
            ["value"],
            "n",
        )
    assert (
        collect_sorted_rows(actual.df) == [(0, 50_000), (1, 50_000)]
        and sum(shuffle_writes) == 4
    )


def test_empty_input_returns_empty_counts(spark):
    actual = materialize_counts(spark.range(10).filter("id < 0"), ["id"], "n")
    assert actual.n_rows == 0 and collect_sorted_rows(actual.df) == []
