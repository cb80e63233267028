"""Convert input tables to labelled feature vectors, and explode vectors into one row per value."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.types import ArrayType

from softbins.functions.numeric import as_double, is_finite
from softbins.functions.sampling import is_sampled

# Column names used internally by the operators. Passthrough columns must not collide with them.
_RESERVED_COLUMNS = frozenset(
    """anchor below bin blocks carried cells core cores count counts crisp depth drawn due edge edges feature features
    fences first_edge gain half hi i in_lower in_upper index inside is_cut is_edge is_last k last_edge last_pos lo
    lower lowest membership middle min_gain min_rows n n_bins n_edges n_rows outline page peak peaks pivots place
    points pos previous row salt set_id shard_key share slack slice start stop threshold total upper value values
    ways""".split()
)


def require_unreserved_names(columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if a group, shard or ID column would be overwritten by an operator."""
    if conflicts := [
        column for column in columns if column.lower() in _RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"rename these columns, whose names the library uses itself: {', '.join(conflicts)}"
        )


def vector_column(df: DataFrame, features: str | Sequence[str]) -> Column:
    """Build a feature array from an array column, a dense or sparse ML vector, or named numeric columns."""
    if not isinstance(features, str):
        return array(*(col(name).cast("double") for name in features))
    if isinstance(df.schema[features].dataType, ArrayType):
        return col(features)
    return vector_to_array(col(features))


def as_vectors(df: DataFrame, features: str | Sequence[str] = "features") -> DataFrame:
    """Add a ``features`` column built by ``vector_column``."""
    return df.withColumn("features", vector_column(df, features))


def feature_values(
    rows: DataFrame, keep: Sequence[str] = ("label",), categorical: Sequence[int] = ()
) -> DataFrame:
    """Explode feature vectors into ``keep, feature, value`` rows, excluding categorical features."""
    values = rows.select(
        *dict.fromkeys(keep), expr("posexplode(features) AS (feature, value)")
    )
    return continuous_features(values, categorical).withColumn(
        "value", as_double("value")
    )


def finite_values(
    rows: DataFrame, keep: Sequence[str] = ("label",), categorical: Sequence[int] = ()
) -> DataFrame:
    """Return the finite ``feature_values`` of unvalidated rows. A missing value doesn't affect the rest of its row."""
    return feature_values(rows, keep, categorical).filter(is_finite("value"))


def continuous_features(df: DataFrame, categorical: Sequence[int]) -> DataFrame:
    """Filter out the ``categorical`` features. The remaining features keep their original indexes."""
    return (
        df.filter(f"feature NOT IN ({', '.join(map(str, categorical))})")
        if categorical
        else df
    )


def select_features(rows: DataFrame, features: Sequence[int]) -> DataFrame:
    """Select the given features from each vector, in the order listed."""
    elements_sql = ", ".join(f"features[{int(feature)}]" for feature in features)
    return rows.withColumn(
        "features", expr(f"array({elements_sql})").cast("array<double>")
    )


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``feature_name`` to a DataFrame with a ``feature`` column."""
    return df.withColumn("feature_name", lit(list(names))[col("feature")])


def sample_rows(
    rows: DataFrame, fraction: float, key: str | None = None, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of rows without replacement. Rows with the same key are kept or dropped together."""
    return rows.filter(is_sampled(fraction, key, seed))
