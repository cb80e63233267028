"""Jobs that bin the labelled readings and count them by bin and class."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from softbins.operators import contingency
from softbins.operators.edges import candidate_edges
from softbins.operators.pinned import materialize
from softbins.operators.validation import usable_rows
from softbins.operators.values import feature_values
from softbins.plans import inputs
from softbins.settings import EQUI_WIDTH
from softbins.sources.stores import add_counts, pending_loads
from softbins.sources.tables import read_table
from softbins.sources.versioned import VersionedTable


def assign_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each value to a right-closed bin using the preset edges."""
    values = inputs.point_values(spark, data_dir, "point_id")
    return contingency.assign_bins(values, inputs.preset_grid(spark, data_dir)).select(
        "point_id", "feature", "bin"
    )


def assign_uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each continuous value to an equal-width, left-closed bin over its feature's range."""
    points = inputs.labeled_points(spark, data_dir)
    grid = candidate_edges(
        points,
        EQUI_WIDTH,
        inputs.BY_BATCH_SETTINGS.max_bins,
        inputs.BY_BATCH_SETTINGS.categorical,
    )
    return contingency.assign_uniform_bins(
        feature_values(points, ["point_id"]), grid
    ).drop("value")


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings by preset bin and class, including empty cells."""
    return inputs.preset_counts(spark, data_dir).cells.select(
        "feature", "bin", "label", "n"
    )


def merge_contingency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the counts of pending loads into the stored table without rereading processed loads.

    The classes found in the first run are stored as the declared classes.
    """
    store_dir = f"{inputs.resolve_output_dir(spark, out_dir)}/contingency"
    counts_table, classes_table = (
        VersionedTable(spark, f"{store_dir}/{name}") for name in ("counts", "classes")
    )
    grid = inputs.preset_grid(spark, data_dir)

    def compute_load_counts(load_id: int) -> DataFrame:
        points = usable_rows(
            inputs.read_points_for_load(spark, data_dir, load_id), inputs.POINT_WIDTH
        )
        return materialize(
            contingency.count_cells(
                contingency.assign_bins(feature_values(points), grid)
            )
        ).df

    increments = {
        load_id: compute_load_counts(load_id)
        for load_id in pending_loads(counts_table, inputs.LOADS)
    }
    for load_id, counts in increments.items():
        labels = (
            classes_table.snapshot()
            if classes_table.versions()
            else reduce(DataFrame.union, increments.values())
        )
        add_counts(
            store_dir,
            load_id,
            contingency.ContingencyTable(grid, counts),
            labels.select("label").distinct(),
        )
    return counts_table.snapshot()


def range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each requested bin range and flag invalid ranges."""
    ranges = read_table(spark, data_dir, "bin_ranges")
    return contingency.range_counts(inputs.preset_counts(spark, data_dir), ranges)


def range_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each valid bin range."""
    ranges = read_table(spark, data_dir, "bin_ranges")
    return contingency.range_class_counts(inputs.preset_counts(spark, data_dir), ranges)
