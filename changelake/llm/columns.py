"""Helpers for adding columns to a DataFrame without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unpack_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``outputs``, replacing any of the same name."""
    passthrough_columns = exclude_column_names(df.schema["row"].dataType.names, outputs)
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns], *outputs
    )


def exclude_column_names(names: Sequence[str], outputs: Sequence[str]) -> list[str]:
    """Return the ``names`` not in ``outputs``, comparing case-insensitively as Spark does."""
    excluded_names = {name.lower() for name in outputs}
    return [name for name in names if name.lower() not in excluded_names]


def quoted(name: str) -> Column:
    """Return the column with this exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
