"""Jobs that fit and refresh grouped models, one per station or per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins.fitting import fit_model, fit_rolling
from softbins.functions.dates import utc_month
from softbins.model import FuzzyModel
from softbins.operators import reports
from softbins.operators.validation import screen
from softbins.plans import inputs
from softbins.sources.stores import pending_loads, upsert_models
from softbins.sources.tables import read_table

STATION = ("station_id",)


def fit_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for every station in one job."""
    return _load_and_fit_station_models(spark, data_dir).list_cores()


def apply_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each value of a new point to its highest-membership set in the model for that point's station."""
    new_points_df = inputs.new_points(spark, data_dir, *STATION)
    return _load_and_fit_station_models(spark, data_dir).strongest_sets(
        new_points_df, ["point_id"]
    )


def total_fuzzy_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fuzzy sets of each station's model."""
    return reports.total_fuzzy_sets(
        _load_and_fit_station_models(spark, data_dir).cores, STATION
    )


def average_fuzzy_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean number of fuzzy sets per continuous feature, including discarded features."""
    return reports.average_fuzzy_sets(
        _load_and_fit_station_models(spark, data_dir).cores, STATION
    )


def max_fuzzy_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the most fuzzy sets for each station."""
    return reports.max_fuzzy_sets(
        _load_and_fit_station_models(spark, data_dir).cores, STATION
    )


def min_fuzzy_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the fewest fuzzy sets for each station, ignoring discarded features."""
    return reports.min_fuzzy_sets(
        _load_and_fit_station_models(spark, data_dir).cores, STATION
    )


def upsert_station_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and upsert the models of the stations present in each pending load."""
    models_table = inputs.output_table(spark, out_dir, "station_models")
    for load_id in pending_loads(models_table, inputs.LOADS):
        upsert_models(
            models_table.path,
            load_id,
            _fit_station_models(
                inputs.read_points_for_load(spark, data_dir, load_id)
            ).cores,
        )
    return reports.list_cores(models_table.snapshot()).select(
        *STATION, "feature", "pos", "core", "model_state"
    )


def rolling_refit_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the preset edges over a trailing two-month window to track drift in the fuzzy sets."""
    points_df = inputs.labeled_points(spark, data_dir).withColumn(
        "month_start", utc_month("observed_at")
    )
    grid = inputs.preset_grid(spark, data_dir)
    return fit_rolling(points_df, grid, "month_start", n_months=2).list_cores()


def _load_and_fit_station_models(spark: SparkSession, data_dir: str) -> FuzzyModel:
    return _fit_station_models(read_table(spark, data_dir, "labeled_points"))


def _fit_station_models(points_df: DataFrame) -> FuzzyModel:
    """Fit one model per station with valid rows. Input with no valid rows is allowed."""
    return fit_model(
        screen(points_df, inputs.POINT_WIDTH, allow_empty=True),
        inputs.SINGLE_SHARD_SETTINGS,
        STATION,
    )
