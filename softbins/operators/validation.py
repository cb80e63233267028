"""Validation of input rows and submitted settings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    forall,
    lit,
    mode,
    nullifzero,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from softbins.functions.numeric import MAX_EXACT_CLASSES, all_finite, count_classes
from softbins.operators.ordered import max_group_size
from softbins.operators.pinned import materialize
from softbins.session import Limits
from softbins.settings import ALLOWED_NAMES, RANGE_CHECKS, FitSettings

log = logging.getLogger(__name__)

# Columns of the settings table, in the order validation errors are reported.
SETTING_COLUMNS = (
    "num_features",
    "num_classes",
    "categorical",
    "impurity",
    "max_bins",
    "strategy",
    "min_info_gain",
    "sample_fraction",
    "min_instances_ratio",
)


class InvalidInput(ValueError):
    """Raised when the input is empty or doesn't match its declared properties."""


@dataclass(frozen=True)
class TrainingSet:
    """The valid rows of a labelled table, with the counts used to plan a fit.

    The counts are exact, and are also upper bounds for each group of a grouped fit. ``source`` is
    the unfiltered input, including invalid rows.
    """

    rows: DataFrame
    n_rows: int
    n_features: int
    n_classes: int
    source: DataFrame

    def group_rows(self, columns: Sequence[str]) -> int:
        """Return an upper bound on group size for ``columns``, scanning only if it could affect the plan.

        Validating a row requires every feature, so invalid rows are counted too and only ``columns`` are read.
        """
        if not columns or self.n_rows <= Limits.of(self.rows.sparkSession).task_rows:
            return self.n_rows
        return max_group_size(
            self.source if set(columns) <= set(self.source.columns) else self.rows,
            columns,
        )

    def require_shape(self, num_features: int | None, num_classes: int | None) -> None:
        """Raise ``InvalidInput`` if a declared feature or class count doesn't match the data."""
        shape = {
            "features": (num_features, self.n_features),
            "classes": (num_classes, self.n_classes),
        }
        for dimension, (declared, actual) in shape.items():
            if declared not in (None, actual):
                raise InvalidInput(
                    f"{declared} {dimension} were declared, but there are {actual}"
                )


def is_usable(df: DataFrame, width: int, labeled: bool = True) -> Column:
    """Return a predicate for rows with exactly ``width`` finite features and, if ``labeled``, a valid label."""
    has_label = (
        f"label IS NOT NULL AND NOT {_non_finite_label_expr(df)}" if labeled else "true"
    )
    return (
        expr(f"{has_label} AND size(features) = {width}") & all_finite("features")
    ).eqNullSafe(True)


def usable_rows(df: DataFrame, width: int, labeled: bool = True) -> DataFrame:
    """Return the rows that are valid for fitting or applying a model."""
    return df.filter(is_usable(df, width, labeled))


def rejected_rows(df: DataFrame, width: int, labeled: bool = True) -> DataFrame:
    """Return the invalid rows, with a ``reason`` column listing the failed checks."""
    return _with_rejection_reason(
        df.filter(~is_usable(df, width, labeled)), width, labeled
    )


def screen(
    df: DataFrame,
    num_features: int | None = None,
    num_classes: int | None = None,
    quarantine: str | None = None,
    allow_empty: bool = False,
) -> TrainingSet:
    """Collect statistics for a labelled table and filter out its invalid rows in one pass.

    Invalid rows are appended to the Parquet table ``quarantine``, if given. Raises ``InvalidInput``
    if a declared feature or class count doesn't match the data, or if there are no valid rows and
    ``allow_empty`` is false.
    """
    width = num_features or _most_common_width(df)
    is_valid = is_usable(df, width)
    flagged = df.withColumn("is_usable", is_valid)
    metrics = [
        expr("count(*) AS n_read"),
        expr(f"count_if(size(features) = {width}) AS n_of_width"),
        expr("count_if(is_usable) AS n_rows"),
        count_classes("if(is_usable, label, NULL)").alias("n_classes"),
    ]
    if quarantine is None:
        stats = flagged.agg(*metrics).first()
    else:
        observation = Observation()
        rejected = flagged.observe(observation, *metrics).filter("NOT is_usable")
        _with_rejection_reason(rejected.drop("is_usable"), width).write.parquet(
            quarantine, "append"
        )
        stats = observation.get

    zero_count_errors = {
        "n_read": "the input is empty",
        "n_of_width": f"no row has {width} features",
        "n_rows": "no row has a proper label and finite features",
    }
    for metric, message in zero_count_errors.items():
        if not stats[metric] and not allow_empty:
            raise InvalidInput(message)
    if stats["n_rows"] < stats["n_read"]:
        level = logging.INFO if quarantine else logging.WARNING
        log.log(
            level,
            "%d of %d rows are unusable",
            stats["n_read"] - stats["n_rows"],
            stats["n_read"],
        )
    n_classes = stats["n_classes"]
    if n_classes > MAX_EXACT_CLASSES:
        n_classes = df.filter(is_valid).select("label").distinct().count()
    training_set = TrainingSet(
        df.filter(is_valid), stats["n_rows"], width, n_classes, df
    )
    training_set.require_shape(num_features, num_classes)
    return training_set


def validate_input(
    df: DataFrame, num_features: int, num_classes: int, strict: bool = False
) -> DataFrame:
    """Count the violations of each check in a labelled table: ``check_name, violations``.

    In addition to the row-level checks, ``invalid_rows`` counts rows that fail any of them,
    ``unknown_label`` counts rows whose label appears in no valid row, and ``class_count`` is the
    absolute difference from the declared number of classes. Raises ``InvalidInput`` on empty input
    or, if ``strict`` is set, on any violation.
    """
    checks = {**_row_checks(df, num_features), "invalid_rows": "true"}
    counts = (
        expr(f"count_if(NOT is_usable AND ({condition})) AS {name}")
        for name, condition in checks.items()
    )
    per_class = (
        df.withColumn("is_usable", is_usable(df, num_features))
        .groupBy(expr(f"if({_non_finite_label_expr(df)}, NULL, label) AS class"))
        .agg(count("*").alias("n"), *counts)
    )
    has_valid_rows = col("n") > col("invalid_rows")
    unknown_label_count = when(
        col("class").isNotNull() & ~has_valid_rows, col("n")
    ).otherwise(0)
    totals = per_class.agg(
        *(F.sum(name).alias(name) for name in checks),
        F.sum(unknown_label_count).alias("unknown_label"),
        F.abs(count_if(has_valid_rows) - num_classes).alias("class_count"),
    )
    report = materialize(
        totals.unpivot([], totals.columns, "check_name", "violations"),
        is_empty=bool_or(col("violations").isNull()),
        failed=collect_list(when(col("violations") > 0, col("check_name"))).cast(
            "string"
        ),
        n_failed=count_if(col("violations") > 0),
    )
    if report.stats["is_empty"]:
        raise InvalidInput("the input is empty")
    if strict and report.stats["n_failed"]:
        raise InvalidInput(f"the input fails these checks: {report.stats['failed']}")
    return report.df


def validate_settings(
    settings: DataFrame, n_features: int, n_classes: int
) -> DataFrame:
    """Apply defaults to the submitted settings and validate each row.

    Adds ``is_valid`` and ``problems``, a comma-separated list of the columns that fail their rule
    or don't match the data.
    """
    defaults = {
        name: lit(getattr(FitSettings, name))
        for name in (*ALLOWED_NAMES, *RANGE_CHECKS)
    }
    defaults["categorical"] = array().cast("array<int>")
    rules = {
        "num_features": col("num_features") == n_features,
        "num_classes": col("num_classes") == n_classes,
        "categorical": forall(
            "categorical", lambda feature: feature.between(0, n_features - 1)
        ),
        **{
            name: col(name).rlike(rf"(?i)\A({'|'.join(ALLOWED_NAMES[name])})\z")
            for name in ALLOWED_NAMES
        },
        **{name: rule(col(name)) for name, rule in RANGE_CHECKS.items()},
    }
    violations = (when(~rules[name].eqNullSafe(True), name) for name in SETTING_COLUMNS)
    return (
        settings.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )
        .withColumn("problems", concat_ws(",", *violations))
        .withColumn("is_valid", col("problems") == "")
    )


def _with_rejection_reason(
    df: DataFrame, width: int, labeled: bool = True
) -> DataFrame:
    reason_exprs = (
        f"if({condition}, '{name}', NULL)"
        for name, condition in _row_checks(df, width, labeled).items()
    )
    return df.withColumn("reason", expr(f"concat_ws(',', {', '.join(reason_exprs)})"))


def _row_checks(df: DataFrame, width: int, labeled: bool = True) -> dict[str, str]:
    """Map each check name to a SQL condition that is true for rows that fail it."""
    checks = (
        {"null_label": "label IS NULL", "non_finite_label": _non_finite_label_expr(df)}
        if labeled
        else {}
    )
    return checks | {
        "null_features": "features IS NULL",
        "wrong_width": f"array_size(features) != {width}",
        "null_value": "exists(features, entry -> entry IS NULL)",
        "nan_value": "array_contains(features, double('nan'))",
        "infinite_value": "arrays_overlap(features, array(double('inf'), double('-inf')))",
    }


def _non_finite_label_expr(df: DataFrame) -> str:
    is_float = isinstance(df.schema["label"].dataType, (DoubleType, FloatType))
    return (
        "(label IN (double('nan'), double('inf'), double('-inf')))"
        if is_float
        else "false"
    )


def _most_common_width(df: DataFrame) -> int:
    width = nullifzero(array_size("features"))
    most_common = df.agg(mode(width, deterministic=True)).first()[0]
    if most_common is None:
        raise InvalidInput("the input is empty or has no features")
    return most_common
