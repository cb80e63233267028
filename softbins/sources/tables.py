"""Parquet input tables for the built-in jobs, each stored as ``NAME.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_id bigint, raw_line string"

SCHEMAS = {
    "labeled_points": (
        "point_id bigint, batch_id bigint, station_id bigint, observed_at timestamp,"
        " received_at timestamp, label double, features array<double>"
    ),
    "new_points": (
        "point_id bigint, station_id bigint, observed_at timestamp, received_at timestamp,"
        " features array<double>"
    ),
    "wide_points": "scan_id bigint, label double, features array<float>",
    "lab_assays": (
        "assay_id bigint, grade string, density double, moisture float, hardness int,"
        " mass_ug bigint, purity decimal(5,2), remark string"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "libsvm_lines": _LINES_SCHEMA,
    "csv_lines": _LINES_SCHEMA,
    "preset_edges": "feature int, grid_name string, edge double",
    "bin_ranges": "range_id bigint, feature int, lo int, hi int",
    "expert_cores": "feature int, core double, term string",
    "fit_settings": (
        "setting_id bigint, num_features int, num_classes int, categorical array<int>,"
        " impurity string, max_bins int, strategy string, min_info_gain double,"
        " sample_fraction double, min_instances_ratio double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return the rows read back from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
