"""Parse labelled vectors from LibSVM and headerless CSV text.

Spark's built-in readers fail on a malformed LibSVM line and accept ``NaN`` or ``1d`` in a CSV file.
These parsers instead assign every line a ``status``: ``good``, ``skipped``, or ``bad`` with a
``reason``. They use column expressions, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    ltrim,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from softbins.functions.numeric import all_finite
from softbins.operators.pinned import stage_as_parquet

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Matches an ASCII decimal number. Possessive quantifiers keep matching linear on very long lines.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_WHITESPACE_CHARS = " \t\r"
_BYTE_ORDER_MARK = "\ufeff"


def parse_libsvm(lines: DataFrame, num_features: int) -> DataFrame:
    """Parse lines of the form ``label index:value ...``, adding ``status, reason, label, features``.

    Indexes range from 1 to ``num_features`` and must be strictly ascending; missing entries default
    to 0. Empty lines and lines that start with ``#`` are skipped.
    """
    line = col("line")
    numbers = col("numbers")
    indexes = col("indexes")
    is_well_formed = line.rlike(
        rf"\A{_NUMBER_PATTERN}(?: ++[0-9]++:{_NUMBER_PATTERN})*+\z"
    )
    # Splitting on a single character is much cheaper than on a regex, which is compiled for every line.
    tokens = expr("array_remove(split(replace(line, ':', ' '), ' '), '')")
    tokenized_df = (
        lines.withColumn("line", _trim_raw_line())
        .withColumn("numbers", when(is_well_formed, tokens.try_cast("array<double>")))
        .withColumn("indexes", F.filter(numbers, lambda _, i: i % 2 == 1))
    )

    def zeros_between(prev_index: Column, next_index: Column | int) -> Column:
        return array_repeat(
            lit(0.0), (next_index - zeroifnull(prev_index) - 1).cast("int")
        )

    def pad_entry(index: Column, i: Column) -> Column:
        return array_append(
            zeros_between(get(indexes, i - 1), index), numbers[2 * i + 2]
        )

    trailing_zeros = zeros_between(array_max(indexes), num_features + 1)
    error_conditions = {
        "malformed_line": numbers.isNull(),
        "index_out_of_range": (array_min(indexes) < 1)
        | (array_max(indexes) > num_features),
        "indexes_not_ascending": indexes != sort_array(array_distinct(indexes)),
        "number_too_large": ~all_finite("numbers"),
    }
    features = concat(flatten(transform(indexes, pad_entry)), trailing_zeros)
    skipped = (line == "") | line.startswith("#")
    return _add_parse_results(
        tokenized_df, lines.columns, skipped, error_conditions, numbers[0], features
    )


def parse_csv(lines: DataFrame, num_features: int) -> DataFrame:
    """Parse lines of comma-separated numbers, adding ``status, reason, label, features``.

    The label is the last field. Whitespace around a number is ignored, and empty lines are skipped.
    """
    line, numbers = col("line"), col("numbers")
    is_well_formed = line.rlike(
        rf"\A{_NUMBER_PATTERN}(?:[{_WHITESPACE_CHARS}]*+,[{_WHITESPACE_CHARS}]*+{_NUMBER_PATTERN})*+\z"
    )
    tokenized_df = (
        lines.withColumn("line", _trim_raw_line())
        .withColumn("fields", split(line, ","))
        .withColumn(
            "numbers", when(is_well_formed, col("fields").try_cast("array<double>"))
        )
    )
    error_conditions = {
        "wrong_field_count": size("fields") != num_features + 1,
        "not_a_number": numbers.isNull(),
        "number_too_large": ~all_finite("numbers"),
    }
    label = numbers[num_features]
    features = F.slice(numbers, 1, num_features)
    return _add_parse_results(
        tokenized_df, lines.columns, line == "", error_conditions, label, features
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``raw_line`` column, plus any partition columns."""
    return spark.read.schema("raw_line string").text(path, lineSep="\n")


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read and parse a LibSVM file or folder."""
    return parse_libsvm(read_lines(spark, path), num_features)


def read_labeled_csv(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read and parse a headerless CSV file or folder with ``num_features`` features and a label per line."""
    return parse_csv(read_lines(spark, path), num_features)


def stage_valid_lines(
    parsed_df: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Return the valid labelled vectors, appending invalid lines to ``quarantine_path`` if given.

    The lines are staged as Parquet in the shared folder, so a multi-pass fit parses them only once.
    """
    raw_line_if_invalid = when(col("status") == BAD, col("raw_line"))
    staged_df = stage_as_parquet(parsed_df.withColumn("raw_line", raw_line_if_invalid))
    if quarantine_path is not None:
        get_invalid_lines(staged_df).write.parquet(quarantine_path, "append")
    return vectors(staged_df)


def vectors(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines without their raw text and parse status columns."""
    return parsed_df.filter(col("status") == GOOD).drop("raw_line", "status", "reason")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed_df.filter(col("status") == BAD).drop("status", "label", "features")


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``file_id, line_id, raw_line`` as text partitioned by ``file_id``, one file per partition.

    Null lines are written as empty lines. Adaptive query execution splits a file only when it is
    too large for one task.
    """
    sorted_df = lines.hint("rebalance", "file_id").sortWithinPartitions(
        "file_id", "line_id"
    )
    sorted_df.select("file_id", "raw_line").fillna("").write.partitionBy(
        "file_id"
    ).text(folder)


def _trim_raw_line() -> Column:
    without_bom = ltrim(coalesce("raw_line", lit("")), lit(_BYTE_ORDER_MARK))
    return btrim(without_bom, lit(_WHITESPACE_CHARS))


def _add_parse_results(
    tokenized_df: DataFrame,
    keep: list[str],
    skipped: Column,
    error_conditions: dict[str, Column],
    label: Column,
    features: Column,
) -> DataFrame:
    """Add each line's status, its first matching error as the reason and, if valid, its label and features."""
    first_error = coalesce(
        *(when(condition, reason) for reason, condition in error_conditions.items())
    )
    status = when(skipped, SKIPPED).when(col("reason").isNull(), GOOD).otherwise(BAD)
    validated_df = tokenized_df.withColumn(
        "reason", when(~skipped, first_error)
    ).withColumn("status", status)
    is_valid = col("status") == GOOD
    return validated_df.select(
        *keep,
        "status",
        "reason",
        when(is_valid, label).alias("label"),
        when(is_valid, features).alias("features"),
    )
