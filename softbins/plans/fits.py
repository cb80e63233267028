"""Jobs that fit a model. Each returns ``feature, pos, core`` unless documented otherwise."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from softbins.fitting import fit_approx, fit_columns, fit_model
from softbins.model import FuzzyModel
from softbins.operators.reports import list_cores
from softbins.operators.validation import screen
from softbins.operators.values import with_feature_names
from softbins.plans import inputs
from softbins.plans.inputs import BY_BATCH_SETTINGS, SINGLE_SHARD_SETTINGS
from softbins.settings import EQUI_WIDTH, FitSettings
from softbins.sources import text
from softbins.sources.tables import read_table
from softbins.sparse import fit_sparse, compute_word_frequencies
from softbins.sweeps import fit_each

log = logging.getLogger(__name__)

LIBSVM_SETTINGS = FitSettings(
    inputs.LIBSVM_WIDTH,
    categorical=(1, 2),
    min_instances_ratio=inputs.MIN_RATIO,
    shard_by=["file_id"],
)
CSV_SETTINGS = FitSettings(inputs.CSV_WIDTH, max_bins=30, shard_by=())


def fit_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit the default model, computing equal-frequency candidate edges per delivery batch."""
    return inputs.fit_default_model(spark, data_dir, out_dir, num_classes).list_cores()


def describe_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the default model as text and return a per-feature summary with model-level totals."""
    model = inputs.fit_default_model(spark, data_dir, out_dir)
    log.info("%s", model.listing())
    return model.describe()


def fit_by_input_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit without shard columns, computing candidate edges per physical input partition."""
    data = inputs.load_training_set(spark, data_dir, out_dir, num_classes)
    return fit_model(data, replace(BY_BATCH_SETTINGS, shard_by=None)).list_cores()


def fit_single_shard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit on one global set of equal-frequency edges, independent of the input partitioning."""
    data = inputs.load_training_set(spark, data_dir, out_dir, num_classes)
    return fit_model(data, SINGLE_SHARD_SETTINGS).list_cores()


def fit_equi_width(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit on equal-width bins between each feature's minimum and maximum."""
    data = inputs.load_training_set(spark, data_dir, out_dir, num_classes)
    return fit_model(data, replace(BY_BATCH_SETTINGS, strategy=EQUI_WIDTH)).list_cores()


def fit_sampled_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
    fraction: float = inputs.SAMPLE_FRACTION,
) -> DataFrame:
    """Fit on candidate edges from a deterministic sample to reduce cost. All rows are still counted."""
    settings = replace(BY_BATCH_SETTINGS, sample_fraction=fraction)
    return fit_model(
        inputs.load_training_set(spark, data_dir, out_dir, num_classes), settings
    ).list_cores()


def fit_approx_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit on approximate quantiles to avoid a sort, and return ``feature, n_sets, cores``."""
    model = fit_approx(
        inputs.load_training_set(spark, data_dir, out_dir, num_classes),
        SINGLE_SHARD_SETTINGS,
    )
    return model.cores.select("feature", size("cores").alias("n_sets"), "cores")


def fit_by_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one model per valid row of ``fit_settings`` and return ``setting_id, feature, pos, core``.

    Invalid settings are written to the ``refused_settings`` table with their validation errors.
    """
    job_dir = inputs.resolve_output_dir(spark, out_dir)
    data = inputs.load_training_set(spark, data_dir, job_dir)
    batches = inputs.iter_settings_batches(
        inputs.valid_settings(data, data_dir, job_dir)
    )
    models = [fit_each(data, batch, "setting_id") for batch in batches] or [
        fit_each(data, {}, "setting_id")
    ]
    return reduce(DataFrame.unionByName, (model.list_cores() for model in models))


def fit_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the assay measurement columns with the text grade as label, and return ``feature_name, pos, core``."""
    model = fit_columns(
        inputs.graded_assays(spark, data_dir),
        inputs.ASSAY_MEASURES,
        FitSettings(shard_by=()),
    )
    named_cores = with_feature_names(model.list_cores(), inputs.ASSAY_MEASURES)
    return named_cores.select("feature_name", "pos", "core")


def fit_sparse_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit relative word frequencies with the document language as label, and return ``word, pos, core, n_docs``.

    A word absent from a document has frequency 0. ``n_docs`` counts the documents that contain it.
    """
    cores = fit_sparse(
        compute_word_frequencies(read_table(spark, data_dir, "documents"), label="lang")
    )
    return list_cores(cores).selectExpr(
        "feature AS word", "pos", "core", "n_nonzero AS n_docs"
    )


def fit_libsvm_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit on LibSVM files, one shard per file, and publish ``complexity`` and ``discarded_features``."""
    job_dir = inputs.resolve_output_dir(spark, out_dir)
    model = _fit_libsvm_model(spark, data_dir, job_dir, num_classes)
    inputs.output_table(spark, job_dir, "complexity").publish(model.complexity())
    inputs.output_table(spark, job_dir, "discarded_features").publish(
        model.discarded_features()
    )
    return model.list_cores()


def model_complexity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit on the LibSVM files and return one row with the counts of fuzzy sets and discarded features."""
    return _fit_libsvm_model(
        spark, data_dir, inputs.resolve_output_dir(spark, out_dir), None
    ).complexity()


def fit_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_classes: int | None = None,
) -> DataFrame:
    """Fit on headerless CSV files as a single shard. The last column is the label."""
    lines = read_table(spark, data_dir, "csv_lines")
    settings = replace(CSV_SETTINGS, num_classes=num_classes)
    job_dir = inputs.resolve_output_dir(spark, out_dir)
    return _export_and_fit(lines, text.read_labeled_csv, settings, job_dir).list_cores()


def _fit_libsvm_model(
    spark: SparkSession, data_dir: str, job_dir: str, num_classes: int | None
) -> FuzzyModel:
    lines = read_table(spark, data_dir, "libsvm_lines")
    settings = replace(LIBSVM_SETTINGS, num_classes=num_classes)
    return _export_and_fit(lines, text.read_libsvm, settings, job_dir)


def _export_and_fit(
    lines: DataFrame,
    reader: Callable[[SparkSession, str, int], DataFrame],
    settings: FitSettings,
    job_dir: str,
) -> FuzzyModel:
    """Export stored lines to text files, read them back and fit a model, quarantining malformed lines."""
    spark = lines.sparkSession
    with inputs.output_table(spark, job_dir, "files").next_version() as export_dir:
        text.write_line_files(lines, export_dir)
    with inputs.output_table(
        spark, job_dir, "quarantine"
    ).next_version() as quarantine_dir:
        valid_df = text.stage_valid_lines(
            reader(spark, export_dir, settings.num_features), quarantine_dir
        )
    return fit_model(
        screen(valid_df, settings.num_features, settings.num_classes), settings
    )
