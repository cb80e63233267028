"""Floating-point expressions that safely handle null, NaN, infinite and very large inputs.

Arguments are column names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INFINITY = "double('inf')"
_CLASS_SKETCH_BITS = 16
# The sketch retains every label until it reaches capacity, so counts up to this limit are exact.
MAX_EXACT_CLASSES = 2**_CLASS_SKETCH_BITS // 2


def is_finite(value: str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return expr(f"abs({value}) < {_INFINITY}")


def all_finite(vector: str) -> Column:
    """Return true if every element of a non-empty array is finite, and false or null otherwise.

    This avoids ``forall``, whose lambda would disable whole-stage code generation for the scan.
    Null elements are handled too, because they make ``array_contains`` return null.
    """
    return expr(
        f"""NOT array_contains({vector}, float('nan'))
            AND array_min({vector}) > -{_INFINITY} AND array_max({vector}) < {_INFINITY}"""
    )


def as_double(value: str) -> Column:
    """Cast to double, normalizing -0.0 to 0.0 so that the two are never counted separately."""
    return expr(f"double({value}) + 0D")


def midpoint(low: str, high: str) -> Column:
    """Compute ``(low + high) / 2`` without overflow."""
    return expr(
        f"if(abs({low} + {high}) < {_INFINITY}, ({low} + {high}) / 2, {low} / 2 + {high} / 2)"
    )


def interpolation_fraction(value: str, start: str, end: str) -> Column:
    """Return the relative position of ``value`` between ``start`` (0) and ``end`` (1), or null if ``start == end``."""
    return expr(interpolation_fraction_sql(value, start, end))


def interpolation_fraction_sql(value: str, start: str, end: str) -> str:
    """Return ``interpolation_fraction`` as a SQL string, for use inside a lambda function."""
    return f"""abs(if(abs({end} - {start}) < {_INFINITY},
                      try_divide({value} - {start}, {end} - {start}),
                      try_divide({value} / 2 - {start} / 2, {end} / 2 - {start} / 2)))"""


def index_array(indexes: Iterable[int]) -> Column:
    """Build an array literal that has type ``array<int>`` even when empty."""
    return expr(
        f"CAST(array({', '.join(str(int(index)) for index in indexes)}) AS array<int>)"
    )


def count_classes(label: str) -> Column:
    """Count distinct non-null labels, approximately above ``MAX_EXACT_CLASSES``. Also works as an observed metric."""
    hash_sql = f"if({label} IS NULL, NULL, xxhash64({label}))"
    return expr(
        f"theta_sketch_estimate(theta_sketch_agg({hash_sql}, {_CLASS_SKETCH_BITS}))"
    )
