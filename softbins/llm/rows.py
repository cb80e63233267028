"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

ROW_COLUMN = "row"


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the operator's working columns."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add the result columns, replacing same-named columns as ``withColumn`` does."""
    columns = {
        name.lower(): col(ROW_COLUMN)[name].alias(name)
        for name in packed.schema[ROW_COLUMN].dataType.names
    }
    return packed.select(
        *(
            columns
            | {
                name.lower(): column.alias(name)
                for name, column in result_columns.items()
            }
        ).values()
    )
