"""Column expressions for entropy and minimum description length (MDL). Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def entropy(mass: str) -> Column:
    """Aggregate one row per class into the entropy in bits. Returns exactly 0 for fewer than two classes."""
    return expr(_entropy_sql(mass))


def weighted_entropy(mass: str) -> Column:
    """Aggregate one row per class into the entropy multiplied by the total mass."""
    return expr(f"sum({mass}) * {_entropy_sql(mass)}")


def mdl_threshold(
    n_rows: str, n_classes: str, prior_entropy: str, set_cost: str
) -> Column:
    """Return the minimum information gain per row for a split to satisfy the MDL criterion.

    ``set_cost`` is the sum, over the split's sets, of each set's number of classes times its entropy.
    ``log2(3^c - 2)`` is factored so that it doesn't overflow with hundreds of classes.
    """
    class_cost_sql = f"{n_classes} * log2(3) + log2(1 - 2 * pow(3, -{n_classes}))"
    return expr(
        f"(log2({n_rows} - 1) + {class_cost_sql} - {n_classes} * {prior_entropy} + {set_cost}) / {n_rows}"
    )


def _entropy_sql(mass: str) -> str:
    bits_sql = (
        f"log2(sum({mass})) - try_divide(sum({mass} * log2({mass})), sum({mass}))"
    )
    return f"if(count_if({mass} > 0) > 1, greatest({bits_sql}, 0D), 0D)"
