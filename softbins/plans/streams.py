"""Jobs that replay historical data through a streaming job and return its final table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoints.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from softbins.model import FuzzyModel
from softbins.plans import inputs
from softbins.plans.inputs import POINT_WIDTH
from softbins.sources.tables import SCHEMAS, read_table, table_path
from softbins.sources.text import write_line_files
from softbins.sources.versioned import VersionedTable
from softbins.streaming import jobs
from softbins.streaming.run import (
    get_files_per_batch,
    process_available_data,
    replay_table,
    read_line_stream,
)

N_BATCHES = 3


def stream_ingest_libsvm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming LibSVM files into a table of vectors, and count each file's lines by status."""
    job = jobs.LibsvmIngest(
        spark, inputs.resolve_output_dir(spark, out_dir), inputs.LIBSVM_WIDTH
    )
    write_files = partial(write_line_files, read_table(spark, data_dir, "libsvm_lines"))
    landing_path = VersionedTable(spark, f"{job.folder}/inbox").write_once(write_files)
    n_files = len(spark.read.text(landing_path).inputFiles())
    process_available_data(
        spark,
        job.writers(
            read_line_stream(
                spark, landing_path, get_files_per_batch(n_files, N_BATCHES)
            )
        ),
    )
    return job.file_report()


def stream_feature_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the running minimum and maximum of every feature per station."""
    job = jobs.RunningRanges(
        spark, inputs.resolve_output_dir(spark, out_dir), POINT_WIDTH, ["station_id"]
    )
    process_available_data(
        spark, job.writers(_replay_as_stream(job, data_dir, "labeled_points"))
    )
    return job.ranges()


def stream_contingency_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update bin-by-class counts, deduplicating redelivered points by ``point_id``."""
    output_path = inputs.resolve_output_dir(spark, out_dir)
    grid = inputs.preset_grid(spark, data_dir)
    job = jobs.RunningCounts(spark, output_path, POINT_WIDTH, grid, "point_id")
    process_available_data(
        spark, job.writers(_replay_as_stream(job, data_dir, "labeled_points"))
    )
    return job.counts()


def stream_refit_cores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit and publish the model after each micro-batch of labelled points, and return the final cores."""
    output_path = inputs.resolve_output_dir(spark, out_dir)
    grid = inputs.preset_grid(spark, data_dir)
    job = jobs.RunningFit(spark, output_path, POINT_WIDTH, grid, inputs.MIN_RATIO)
    process_available_data(
        spark, job.writers(_replay_as_stream(job, data_dir, "labeled_points"))
    )
    return job.model().list_cores()


def stream_fuzzify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each value in a stream of new points to its highest-membership set in the saved default model."""
    output_path = inputs.resolve_output_dir(spark, out_dir)
    model_path = VersionedTable(spark, f"{output_path}/model").write_once(
        lambda path: inputs.fit_default_model(spark, data_dir, path).save(path)
    )
    model = FuzzyModel.load(spark, model_path)
    job = jobs.Discretizer(spark, output_path, POINT_WIDTH, model, "point_id")
    process_available_data(
        spark, job.writers(_replay_as_stream(job, data_dir, "new_points"))
    )
    return job.strongest_sets()


def stream_daily_set_mass(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the daily distribution of new points over the expert-defined sets, quarantining late data."""
    output_path = inputs.resolve_output_dir(spark, out_dir)
    expert_sets = inputs.expert_sets(spark, data_dir)
    job = jobs.DailySetMass(spark, output_path, POINT_WIDTH, expert_sets, "point_id")
    process_available_data(
        spark, job.writers(_replay_as_stream(job, data_dir, "new_points"))
    )
    return job.masses()


def _replay_as_stream(job: jobs.StreamJob, data_dir: str, table_name: str) -> DataFrame:
    source_path = table_path(data_dir, table_name)
    staging_path = f"{job.folder}/arrivals"
    return replay_table(
        job.spark, source_path, SCHEMAS[table_name], staging_path, N_BATCHES
    )
