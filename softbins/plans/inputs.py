"""Table metadata and the loading, validation and output helpers shared by the jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, lower, nullif, trim

from softbins.fitting import fit_model
from softbins.model import FuzzyModel
from softbins.operators.contingency import ContingencyTable, contingency_table
from softbins.operators.grid import Grid
from softbins.operators.validation import (
    SETTING_COLUMNS,
    TrainingSet,
    screen,
    usable_rows,
    validate_settings,
)
from softbins.operators.values import feature_values
from softbins.session import OUTPUT_DIR, unique_temp_path
from softbins.settings import FitSettings
from softbins.sources.tables import read_table
from softbins.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

POINT_WIDTH = 12
LIBSVM_WIDTH = 20
CSV_WIDTH = 4
ASSAY_MEASURES = ("density", "moisture", "hardness", "mass_ug", "purity")

# Station readings have two categorical features and are sharded by delivery batch.
BY_BATCH_SETTINGS = FitSettings(
    POINT_WIDTH, categorical=(1, 2), shard_by=["batch_id"], sample_key="point_id"
)
SINGLE_SHARD_SETTINGS = replace(BY_BATCH_SETTINGS, shard_by=())

# The recommended fraction of rows that each side of a split must exceed.
MIN_RATIO = 1e-4
SAMPLE_FRACTION = 0.1
LOADS = (0, 1)
SECOND_LOAD_STARTS = datetime(2025, 4, 1, tzinfo=UTC)

# The row count of a pass scales with its number of settings, so long lists are fitted in batches.
_SETTINGS_PER_PASS = 16


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir``, or else a new path under ``spark.softbins.outputDir``.

    If neither is set, the output is treated as temporary and stored with the intermediate data.
    """
    if out_dir:
        return out_dir
    root = spark.conf.get(OUTPUT_DIR, None)
    job_dir = (
        f"{root}/job-{uuid.uuid4().hex}" if root else unique_temp_path(spark, "job")
    )
    log.info(
        "writing to %s%s",
        job_dir,
        "" if root else ", among intermediate data that may expire",
    )
    return job_dir


def output_table(spark: SparkSession, out_dir: str | None, name: str) -> VersionedTable:
    """Return a job's output table. Each run adds a complete version, so reruns can use the same directory."""
    return VersionedTable(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")


def build_training_set(
    df: DataFrame,
    num_features: int,
    out_dir: str | None,
    num_classes: int | None = None,
    allow_empty: bool = False,
) -> TrainingSet:
    """Build a training set from the valid labelled rows, writing invalid rows to the ``quarantine`` table."""
    with output_table(
        df.sparkSession, out_dir, "quarantine"
    ).next_version() as quarantine_dir:
        return screen(df, num_features, num_classes, quarantine_dir, allow_empty)


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid labelled readings, including duplicates."""
    return usable_rows(read_table(spark, data_dir, "labeled_points"), POINT_WIDTH)


def point_values(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Explode the valid labelled readings into one row per feature value."""
    return feature_values(labeled_points(spark, data_dir), keep)


def new_points(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Return the valid unlabelled readings as ``point_id, *keep, features``, deduplicated by ``point_id``."""
    valid_df = usable_rows(
        read_table(spark, data_dir, "new_points"), POINT_WIDTH, labeled=False
    )
    return valid_df.select("point_id", *keep, "features").dropDuplicates(["point_id"])


def graded_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assays and add the trimmed, lower-cased grade as ``label`` (null if blank)."""
    return read_table(spark, data_dir, "lab_assays").withColumn(
        "label", nullif(lower(trim("grade")), lit(""))
    )


def load_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    num_classes: int | None = None,
) -> TrainingSet:
    """Load and validate the labelled readings, writing invalid rows to the ``quarantine`` table."""
    return build_training_set(
        read_table(spark, data_dir, "labeled_points"), POINT_WIDTH, out_dir, num_classes
    )


def fit_default_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    num_classes: int | None = None,
) -> FuzzyModel:
    """Fit a model on the labelled readings with default parameters, sharded by delivery batch."""
    return fit_model(
        load_training_set(spark, data_dir, out_dir, num_classes), BY_BATCH_SETTINGS
    )


def valid_settings(data: TrainingSet, data_dir: str, out_dir: str) -> DataFrame:
    """Return the submitted settings that are valid for the data, writing the rest to ``refused_settings``."""
    spark = data.rows.sparkSession
    validated_df = validate_settings(
        read_table(spark, data_dir, "fit_settings"), data.n_features, data.n_classes
    )
    output_table(spark, out_dir, "refused_settings").publish(
        validated_df.filter("NOT is_valid")
    )
    return validated_df.filter("is_valid")


def iter_settings_batches(settings_df: DataFrame) -> Iterator[dict[int, FitSettings]]:
    """Yield the output of ``valid_settings`` keyed by ID, in batches sized for one pass over the readings."""
    for batch in batched(settings_df.toLocalIterator(), _SETTINGS_PER_PASS):
        yield {
            row.setting_id: replace(
                BY_BATCH_SETTINGS, **{name: row[name] for name in SETTING_COLUMNS}
            )
            for row in batch
        }


def preset_grid(spark: SparkSession, data_dir: str) -> Grid:
    """Load the preset bin edges."""
    return _build_manual_grid(read_table(spark, data_dir, "preset_edges"), "edge")


def preset_counts(spark: SparkSession, data_dir: str) -> ContingencyTable:
    """Build the contingency table of the labelled readings using the preset edges."""
    return contingency_table(
        point_values(spark, data_dir, "label"), preset_grid(spark, data_dir)
    )


def expert_sets(spark: SparkSession, data_dir: str) -> Grid:
    """Load the expert-defined fuzzy sets."""
    return _build_manual_grid(read_table(spark, data_dir, "expert_cores"), "core")


def filter_known_features(df: DataFrame) -> DataFrame:
    """Filter a manually maintained table to rows whose feature index exists in the readings."""
    return df.filter(col("feature").between(0, POINT_WIDTH - 1))


def read_points_for_load(spark: SparkSession, data_dir: str, load_id: int) -> DataFrame:
    """Read the labelled readings for load 0 (before the cutoff) or load 1 (all others), with predicate pushdown."""
    is_second_load = isnull("received_at") | (
        col("received_at") >= lit(SECOND_LOAD_STARTS)
    )
    return read_table(spark, data_dir, "labeled_points").filter(
        is_second_load if load_id else ~is_second_load
    )


def _build_manual_grid(df: DataFrame, column: str) -> Grid:
    return Grid.of_points(filter_known_features(df), column, longest=df.count())
