"""Tests that the number of rows per sort task stays bounded regardless of input size."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from softbins.operators import edges, own_bins
from softbins.plans import experiments, fits, upkeep, upkeep_sql
from softbins.session import SORT_ROWS, TASK_ROWS
from softbins.sources.tables import SCHEMAS, write_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.conftest import override_spark_conf
from tests.samples import create_df

ROWS_PER_TASK = 1000
JOBS = [
    upkeep.apply_station_models,
    upkeep.average_fuzzy_sets,
    upkeep.fit_per_station,
    upkeep.max_fuzzy_sets,
    upkeep.min_fuzzy_sets,
    upkeep.total_fuzzy_sets,
    upkeep.upsert_station_models,
    fits.fit_sparse_words,
    fits.fit_by_settings,
    experiments.compare_strategies,
]
STATION_JOBS = [
    "fit_per_station",
    "average_fuzzy_sets",
    "max_fuzzy_sets",
    "min_fuzzy_sets",
    "total_fuzzy_sets",
    "upsert_station_models",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic readings and documents that each yield about 10,000 values in small groups."""
    data_dir = tmp_path_factory.mktemp("tables")
    points_df = spark.range(0, 1100, numPartitions=1).selectExpr(
        "id AS point_id",
        "id % 25 AS batch_id",
        "id % 25 AS station_id",
        "timestamp'2025-02-01' AS received_at",
        "double(id % 2) AS label",
        "transform(sequence(1, 12), i -> id % 2 + sin(id * i)) AS features",
    )
    text_expr = "array_join(transform(sequence(0, 9), i -> repeat('a', int(id * 7 + i) % 101 + 1)), ' ')"
    docs_df = spark.range(1000).selectExpr(
        "id doc_id", f"{text_expr} || repeat(' b', int(id)) text", "string(id % 2) lang"
    )
    settings_df = create_df(
        spark,
        [(1, 12, 2, [1, 2], None, 8, None, None, None, None)],
        SCHEMAS["fit_settings"],
    )
    tables = {
        "labeled_points": points_df,
        "new_points": points_df,
        "documents": docs_df,
        "fit_settings": settings_df,
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def large_station(spark, tmp_path_factory):
    """Write skewed synthetic readings: one station with 4 * ROWS_PER_TASK distinct values and two small ones."""
    data_dir = tmp_path_factory.mktemp("large_station")
    spark.range(0, 4 * ROWS_PER_TASK + 100, numPartitions=1).selectExpr(
        "id AS point_id",
        "id % 2 AS batch_id",
        "if(id < 100, id div 50, 9) AS station_id",
        "timestamp'2025-02-01' AS observed_at",
        "timestamp'2025-02-01' AS received_at",
        "double(id % 2) AS label",
        "transform(sequence(1, 12), i -> round(id % 2 + sin(id * i), 1) + if(i = 1, id * 1e-6, 0)) AS features",
    ).write.parquet(f"{data_dir}/labeled_points.parquet")
    return str(data_dir)


def count_rows_per_partition(df):
    return [n for _, n in collect_sorted_rows(df.groupBy(spark_partition_id()).count())]


@pytest.fixture
def sorted_rows(monkeypatch):
    """Return a list that records the number of values ranked by each task."""
    partition_sizes = []
    original_judge_gaps = edges.judge_gaps

    def judge_gaps_spy(ranked_df, *args):
        partition_sizes.extend(
            n
            for _, n in collect_sorted_rows(
                ranked_df.filter("below >= 0").groupBy(spark_partition_id()).count()
            )
        )
        return original_judge_gaps(ranked_df, *args)

    for module in (edges, own_bins):
        monkeypatch.setattr(module, "judge_gaps", judge_gaps_spy)
    return partition_sizes


@pytest.mark.parametrize("job", JOBS)
def test_sort_task_count_scales_with_input_size(spark, folder, sorted_rows, job):
    with override_spark_conf(
        spark, {SORT_ROWS: ROWS_PER_TASK, "spark.sql.shuffle.partitions": 2}
    ):
        assert collect_sorted_rows(job(spark, folder))
    assert sum(sorted_rows) > 9 * ROWS_PER_TASK and max(sorted_rows) < 3 * ROWS_PER_TASK


def test_small_groups_are_repartitioned_alongside_skewed_group(
    spark, sorted_rows, tmp_path
):
    values_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) site", "0 feature", "sin(id) value", "1 label"
    )
    values_df = write_table(values_df, str(tmp_path / "values"))
    with override_spark_conf(
        spark, {SORT_ROWS: 500, TASK_ROWS: 400, "spark.sql.shuffle.partitions": 2}
    ):
        repartitioned = own_bins.count_on_own_edges(values_df, 10, ["site"], 3000)
    assert sum(sorted_rows) == 9000 and max(sorted_rows) < 1500
    baseline = own_bins.count_on_own_edges(values_df, 10, ["site"], 3000)
    assert collect_sorted_rows(repartitioned.counts) == collect_sorted_rows(
        baseline.counts
    ) and collect_sorted_rows(repartitioned.grid.edges()) == collect_sorted_rows(
        baseline.grid.edges()
    )


@pytest.mark.parametrize("name", STATION_JOBS)
def test_skewed_station_is_sorted_across_multiple_tasks(
    spark, large_station, sorted_rows, name
):
    with override_spark_conf(
        spark, {SORT_ROWS: ROWS_PER_TASK, "spark.sql.shuffle.partitions": 2}
    ):
        actual_df = getattr(upkeep, name)(spark, large_station)
        assert_matches_sql(actual_df, getattr(upkeep_sql, name.upper()), large_station)
    assert sum(sorted_rows) > 4 * ROWS_PER_TASK and max(sorted_rows) < 2 * ROWS_PER_TASK


def test_vectors_in_one_input_split_are_exploded_across_multiple_tasks(
    spark, folder, monkeypatch
):
    partition_sizes = []
    original_dealt_by = own_bins.dealt_by
    monkeypatch.setattr(
        own_bins,
        "dealt_by",
        lambda *args: partition_sizes.extend(count_rows_per_partition(args[0]))
        or original_dealt_by(*args),
    )
    sort_row_limit = ROWS_PER_TASK // max(spark.sparkContext.defaultParallelism, 8)
    with override_spark_conf(spark, {SORT_ROWS: sort_row_limit}):
        actual = collect_sorted_rows(upkeep.fit_per_station(spark, folder))
    assert sum(partition_sizes) >= 11_000 and max(partition_sizes) < 2 * ROWS_PER_TASK
    assert actual == collect_sorted_rows(upkeep.fit_per_station(spark, folder))


def test_value_count_tasks_scale_with_cardinality(spark, folder, monkeypatch):
    rows_per_file = []
    original_with_slices = edges.with_slices

    def with_slices_spy(value_counts_df, *args):
        rows_per_file.extend(
            n
            for _, n in collect_sorted_rows(
                value_counts_df.groupBy(input_file_name()).count()
            )
        )
        return original_with_slices(value_counts_df, *args)

    monkeypatch.setattr(edges, "with_slices", with_slices_spy)
    with override_spark_conf(
        spark, {SORT_ROWS: ROWS_PER_TASK, "spark.sql.shuffle.partitions": 2}
    ):
        assert (
            len(collect_sorted_rows(experiments.compare_strategies(spark, folder)))
            == 60
        )
    assert sum(rows_per_file) == 11_000 and max(rows_per_file) < 3 * ROWS_PER_TASK
