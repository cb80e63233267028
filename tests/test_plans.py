"""Test the physical plan properties that the library relies on at scale."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from softbins import fit
from softbins.operators import membership, search
from softbins.operators.contingency import assign_bins, contingency_table
from softbins.operators.own_bins import cells_and_edges
from softbins.plans import fits, inputs, profiling, reading
from softbins.session import get_checkpoint_dir
from tests.comparing import get_physical_plan, collect_sorted_rows, track_shuffle_writes
from tests.conftest import override_spark_conf, tight_limits


@pytest.fixture
def folder(spark, data_root):
    with override_spark_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield str(data_root / "sf0.001")


def test_scans_prune_unused_columns(spark, folder):
    assert (
        "ReadSchema: struct<label:double,features:array<double>>"
        in get_physical_plan(profiling.feature_ranges(spark, folder))
    )
    assert "remark" not in get_physical_plan(reading.feature_values(spark, folder))


@pytest.mark.parametrize(
    "look_up", [assign_bins, membership.memberships, membership.strongest_sets]
)
def test_lookup_uses_single_codegen_stage_to_avoid_copying_edges(
    spark, folder, look_up
):
    plan = get_physical_plan(
        look_up(
            inputs.point_values(spark, folder, "point_id"),
            inputs.preset_grid(spark, folder),
        )
    )
    post_scan_lines = plan[: plan.index("FileScan")].splitlines()[1:-1]
    stages = [re.findall(r"\*\(\d+\)", line) for line in post_scan_lines]
    assert (
        "BroadcastHashJoin" in plan
        and stages[0]
        and all(stage == stages[0] for stage in stages)
    )


def test_python_is_evaluated_once_after_aggregation(spark, folder):
    values_df = inputs.point_values(spark, folder, "label")
    grid = inputs.preset_grid(spark, folder)
    plan = get_physical_plan(
        search.partition_cores(contingency_table(values_df, grid, num_classes=4))
    )
    assert plan.count("EvalPython") == plan.count("FileScan") == 1
    assert (
        plan.index("EvalPython") < plan.index("partial_count") < plan.index("FileScan")
    )


def test_per_group_bin_counts_require_no_join(spark, folder):
    values_df = inputs.point_values(spark, folder, "station_id", "label")
    with tight_limits(spark, task_rows=10_000):
        plan = get_physical_plan(
            cells_and_edges(values_df, 1000, ["station_id", "feature"], 10_000)
        )
    assert (
        "Join" not in plan
        and plan.count("FileScan") == 1
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("load", inputs.LOADS)
def test_load_filter_is_pushed_down_to_scan(spark, folder, load):
    assert re.search(
        r"PushedFilters: \[[^]]*Than\w*\(received_at",
        get_physical_plan(inputs.read_points_for_load(spark, folder, load)),
    )


def get_part_file_sizes(directory):
    return {file: file.stat().st_size for file in Path(directory).rglob("part-*")}


def write_single_row_group(spark, n_rows, output_dir):
    """Write rows with 12 near-unique features as a single Parquet row group and return the path."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, n_rows).astype(float)
    values = (labels[:, None] + rng.normal(size=(n_rows, 12))).ravel()
    features = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, 12), values)
    path = f"{output_dir}/labeled_points.parquet"
    pq.write_table(
        pa.table({"label": labels, "features": features}),
        path,
        row_group_size=n_rows,
        use_dictionary=False,
    )
    return path


def test_default_fit_does_not_checkpoint_or_shuffle_values_of_full_input_split(
    spark, tmp_path
):
    df = spark.read.parquet(write_single_row_group(spark, 2_500_000, tmp_path))
    existing_files = get_part_file_sizes(get_checkpoint_dir(spark))
    with track_shuffle_writes(spark) as shuffle_writes:
        model = fit(df)
        checkpoint_bytes = sum(
            size
            for file, size in get_part_file_sizes(get_checkpoint_dir(spark)).items()
            if file not in existing_files
        )
    assert (
        all(model.to_dict().values())
        and 0 < checkpoint_bytes < 2**20
        and 0 < sum(shuffle_writes) < 100_000
    )


def test_fit_by_input_layout_shuffles_only_edges_and_counts(spark, tmp_path):
    write_single_row_group(spark, 200_000, tmp_path)
    with track_shuffle_writes(spark) as shuffle_writes:
        assert fits.fit_by_input_layout(spark, str(tmp_path)).dropna().count()
    assert 0 < sum(shuffle_writes) < 100_000


def test_membership_baskets_avoid_shuffle_unless_sets_are_too_large(spark, folder):
    points_df = inputs.labeled_points(spark, folder)
    unshuffled_df = membership.membership_baskets(
        points_df, inputs.expert_sets(spark, folder), ["point_id"]
    )
    with tight_limits(spark):
        shuffled_df = membership.membership_baskets(
            points_df, inputs.expert_sets(spark, folder), ["point_id"]
        )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        unshuffled_df
    ) and "Exchange hashpartitioning" in get_physical_plan(shuffled_df)
    unshuffled_rows, shuffled_rows = (
        collect_sorted_rows(df.selectExpr("point_id", "inline(basket)"))
        for df in (unshuffled_df, shuffled_df)
    )
    assert unshuffled_rows == shuffled_rows != []
