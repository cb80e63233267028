"""Triangular fuzzy set memberships, and metrics for how well the sets separate the classes.

A feature's sets are stored as a grid of peaks, indexed by ``set_id`` from 0. Membership is 1 at a
set's peak, falls linearly to 0 at the adjacent peaks, and stays at 1 beyond the outermost peaks.
A value therefore belongs to one or two sets, and its memberships sum to 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from softbins.functions.entropy import entropy, weighted_entropy
from softbins.functions.masses import MASS_FIELDS, partial_masses
from softbins.functions.numeric import as_double, midpoint, interpolation_fraction_sql
from softbins.operators.grid import Grid
from softbins.operators.pinned import materialize
from softbins.operators.values import feature_values

# Memberships at or below this threshold are treated as floating-point error and dropped.
NEGLIGIBLE_MEMBERSHIP = 1e-9

# Sentinel set_id that can't collide with a real set.
_ALL_SETS = -2
# Limits each task to 32 MiB of partial sums.
_MASSES_PER_TASK = 2**22


def memberships(
    values: DataFrame, sets: Grid, above: float = NEGLIGIBLE_MEMBERSHIP
) -> DataFrame:
    """Replace ``value`` with ``set_id, membership``, returning one row per set that the value belongs to."""
    stack_expr = expr(
        "stack(2, bin - 1, in_lower, bin, in_upper) AS (set_id, membership)"
    )
    unpivoted = _with_memberships(values, sets).select(
        *_non_value_columns(values), stack_expr
    )
    return unpivoted.filter(col("membership") > above)


def membership_baskets(rows: DataFrame, sets: Grid, keep: Sequence[str]) -> DataFrame:
    """Return ``keep, basket`` for each valid row, listing its sets as ``feature, set_id, membership``.

    If the sets are small enough to broadcast, they are looked up within each row to avoid a shuffle.
    """
    if sets.is_paged or not sets.pages.is_small:
        values = feature_values(
            rows.withColumn("row", monotonically_increasing_id()), ["row", *keep]
        )
        basket = expr("collect_list(struct(feature, set_id, membership)) AS basket")
        return (
            memberships(values, sets, above=0.0)
            .groupBy("row", *keep)
            .agg(basket)
            .drop("row")
        )

    search_steps = ", ".join(
        str(2**bit) for bit in reversed(range(max(sets.longest, 1).bit_length()))
    )
    value_sql = "double(features[own.feature])"
    in_lower, in_upper = _membership_exprs(
        value_sql, "get(own.points, bin - 1)", "get(own.points, bin)"
    )
    adjacent_sets_sql = f"""aggregate(array({search_steps}), 0,
        (bin, step) -> bin + if(get(own.points, bin + step - 1) < {value_sql}, step, 0),
        bin -> array(struct(own.feature AS feature, bin - 1 AS set_id, {in_lower} AS membership),
                     struct(own.feature AS feature, bin AS set_id, {in_upper} AS membership)))"""
    basket = f"filter(flatten(transform(peaks, own -> {adjacent_sets_sql})), entry -> entry.membership > 0) AS basket"
    peaks = sets.pages.df.agg(expr("collect_list(struct(feature, points))")).scalar()
    return rows.withColumn("peaks", peaks).select(*keep, expr(basket))


def strongest_sets(values: DataFrame, sets: Grid) -> DataFrame:
    """Replace ``value`` with ``set_id, membership`` of its highest-membership set. Ties go to the lower set."""
    use_lower_sql = "upper IS NULL OR (value <= middle AND value < upper)"
    located = _with_memberships(values, sets).withColumn(
        "middle", midpoint("lower", "upper")
    )
    return located.select(
        *_non_value_columns(values),
        expr(f"if({use_lower_sql}, bin - 1, bin) AS set_id"),
        expr(f"if({use_lower_sql}, in_lower, in_upper) AS membership"),
    )


def list_sets(sets: Grid) -> DataFrame:
    """Return one row per set: ``keys, set_id, peak``."""
    return sets.edges().withColumnsRenamed({"pos": "set_id", "edge": "peak"})


def triangles(sets: Grid) -> DataFrame:
    """Return the sets as ``keys, set_id, left_foot, peak, right_foot``. The outermost feet equal their peaks."""
    peaks = sets.edge_at(list_sets(sets), "greatest(set_id - 1, 0)", "left_foot")
    right_foot = coalesce("next_peak", "peak").alias("right_foot")
    return sets.edge_at(peaks, "set_id + 1", "next_peak").select(
        *sets.keys, "set_id", "left_foot", "peak", right_foot
    )


def with_terms(rows: DataFrame, sets: Grid, core_terms: DataFrame) -> DataFrame:
    """Add each set's ``term`` from ``core_terms`` (``keys, core, term``), taking the minimum if several match."""
    peak_terms = core_terms.groupBy(*sets.keys, as_double("core").alias("peak")).agg(
        F.min("term").alias("term")
    )
    set_terms = materialize(
        list_sets(sets).join(peak_terms, [*sets.keys, "peak"]).drop("peak")
    )
    return set_terms.attach(rows, [*sets.keys, "set_id"], "left")


def interval_masses(
    values: DataFrame, sets: Grid, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Sum the memberships in each interval between adjacent peaks, optionally scaled by ``weight``.

    Returns ``keys, by, bin, n, in_lower, in_upper`` and also supports streaming DataFrames. Summing
    before unpivoting each value into its two sets halves the number of rows to aggregate.
    """
    factor = weight or 1
    sum_exprs = (
        f"sum({factor}) AS n",
        f"sum(in_lower * {factor}) AS in_lower",
        f"sum(in_upper * {factor}) AS in_upper",
    )
    return (
        _with_memberships(values, sets)
        .groupBy(*sets.keys, *by, "bin")
        .agg(*map(expr, sum_exprs))
    )


def interval_to_set_masses(intervals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Convert the output of ``interval_masses`` to ``group, set_id, mass``, excluding empty sets."""
    stack_expr = expr("stack(2, bin - 1, in_lower, bin, in_upper) AS (set_id, mass)")
    unpivoted = intervals.select(*group, stack_expr).filter("mass > 0")
    return unpivoted.groupBy(*group, "set_id").agg(F.sum("mass").alias("mass"))


def set_masses(
    values: DataFrame, sets: Grid, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Sum the memberships in each non-empty set: ``keys, by, set_id, mass``."""
    return interval_to_set_masses(
        interval_masses(values, sets, by, weight), [*sets.keys, *by]
    )


def vector_masses(
    rows: DataFrame, sets: Grid, by: Sequence[str], weight: str
) -> DataFrame:
    """Compute ``set_masses`` over the feature vectors of valid rows, for a single model's sets.

    If the sets are small enough to broadcast, each task aggregates whole vectors, which avoids an
    exploded row and a hash lookup per value.
    """
    if sets.is_paged or not sets.pages.is_small or not sets.longest:
        return set_masses(feature_values(rows, [*by, weight]), sets, by, weight)
    peaks = {page.feature: np.array(page.points) for page in sets.pages.df.collect()}
    projected = rows.select(
        *by,
        xxhash64(*by).alias("group"),
        col(weight).cast("double").alias("weight"),
        col("features").cast("array<double>"),
    )
    schema = StructType(
        [*projected.schema[: len(by)], *StructType.fromDDL(MASS_FIELDS)]
    )
    partial_sums = projected.mapInArrow(
        partial(partial_masses, peaks=peaks, by=list(by), max_cells=_MASSES_PER_TASK),
        schema,
    )
    return partial_sums.groupBy("feature", *by, "set_id").agg(
        F.sum("mass").alias("mass")
    )


def aggregate_at_peaks(values: DataFrame, sets: Grid, by: Sequence[str]) -> DataFrame:
    """Aggregate values onto their adjacent peaks, weighted by membership: ``keys, by, value, weight``.

    The result has the same masses as the input for any sets whose peaks are a subset of these.
    """
    masses = set_masses(values, sets, by).withColumnRenamed("mass", "weight")
    return sets.edge_at(masses, "set_id", "value").drop("set_id")


def score_sets(values: DataFrame, sets: Grid) -> DataFrame:
    """Compute each set's ``mass`` and class ``entropy``, and the mass-weighted mean ``feature_entropy``."""
    keys, mass = list(sets.keys), col("mass")
    scored = (
        set_masses(values, sets, ["label"])
        .groupBy(*keys, "set_id")
        .agg(F.sum(mass).alias("mass"), entropy("mass").alias("entropy"))
    )
    all_sets = list_sets(sets).drop("peak").join(scored, [*keys, "set_id"], "left")
    all_sets = materialize(all_sets.fillna(0.0, ["mass", "entropy"])).df
    mean_entropy = zeroifnull(try_divide(F.sum(mass * col("entropy")), F.sum(mass)))
    return all_sets.join(
        all_sets.groupBy(*keys).agg(mean_entropy.alias("feature_entropy")), keys
    )


def information_gain(
    values: DataFrame, sets: Grid, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the reduction in class entropy from each feature's sets, in bits: ``keys, by, gain``."""
    group_keys = [*sets.keys, *by]
    mass = col("mass")
    # Treat all rows as one extra set, so the prior and conditional entropies are computed in one pass.
    stack_expr = expr(
        f"stack(3, bin - 1, in_lower, bin, in_upper, {_ALL_SETS}, double(n)) AS (set_id, mass)"
    )
    per_set = (
        interval_masses(values, sets, [*by, "label"], weight)
        .select(*group_keys, "label", stack_expr)
        .groupBy(*group_keys, "set_id", "label")
        .agg(F.sum(mass).alias("mass"))
        .groupBy(*group_keys, "set_id")
        .agg(F.sum(mass).alias("mass"), weighted_entropy("mass").alias("bits"))
    )
    is_total = col("set_id") == _ALL_SETS
    gain_bits = F.sum(when(is_total, col("bits")).otherwise(-col("bits")))
    return per_set.groupBy(*group_keys).agg(
        (gain_bits / F.sum(when(is_total, mass))).alias("gain")
    )


def membership_drift(train: DataFrame, new: DataFrame, sets: Grid) -> DataFrame:
    """Compare the membership distributions of two DataFrames over the same sets.

    Returns ``keys, set_id, train_share, new_share, drift``. A share is the mean membership, and
    ``drift`` is the total variation distance between a feature's two distributions. Shares are
    null for an input with no rows.
    """
    keys = list(sets.keys)
    sides = {"train": train, "new": new}
    tagged = [
        df.select(*keys, "value", lit(side).alias("side")) for side, df in sides.items()
    ]
    masses = set_masses(tagged[0].unionByName(tagged[1]), sets, ["side"])
    pivoted = masses.groupBy(*keys, "set_id").agg(
        *(F.sum(when(col("side") == side, col("mass"))).alias(side) for side in sides)
    )
    all_sets = (
        list_sets(sets)
        .join(pivoted, [*keys, "set_id"], "left")
        .fillna(0.0, list(sides))
    )
    all_sets = materialize(all_sets).df
    totals = all_sets.groupBy(*keys).agg(
        *(F.sum(side).alias(f"all_{side}") for side in sides)
    )
    shares = all_sets.join(totals, keys).select(
        *keys,
        "set_id",
        *(try_divide(side, f"all_{side}").alias(f"{side}_share") for side in sides),
    )
    distance = F.sum(F.abs(col("train_share") - col("new_share"))) / 2
    return shares.join(shares.groupBy(*keys).agg(distance.alias("drift")), keys)


def _with_memberships(values: DataFrame, sets: Grid) -> DataFrame:
    """Locate each value in the grid and add its memberships ``in_lower`` (set ``bin - 1``) and ``in_upper``."""
    in_lower, in_upper = map(expr, _membership_exprs("value", "lower", "upper"))
    return sets.locate(values).withColumns({"in_lower": in_lower, "in_upper": in_upper})


def _membership_exprs(value: str, lower: str, upper: str) -> tuple[str, str]:
    """Build SQL for a value's memberships in the sets that peak below and above it. A missing peak is null."""
    return (
        f"coalesce({interpolation_fraction_sql(value, upper, lower)}, double({upper} IS NULL))",
        f"coalesce({interpolation_fraction_sql(value, lower, upper)}, double({lower} IS NULL))",
    )


def _non_value_columns(values: DataFrame) -> list[str]:
    return [column for column in values.columns if column != "value"]
