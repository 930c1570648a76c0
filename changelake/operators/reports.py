"""Helpers for building small report DataFrames from metrics and schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that the executors don't need Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_entries(entries: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one output row per entry."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in entry.items()])
                for entry in entries
            ]
        )
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type, non-null count and the total row count."""
    counts = df.agg(
        F.count("*").alias("total"),
        F.array(*[F.count(name) for name in df.columns]).alias("filled"),
    )
    return counts.select(
        explode_entries(
            {
                "position": F.lit(index + 1),
                "column_name": F.lit(field.name),
                "data_type": F.lit(field.dataType.simpleString()),
                "filled_rows": F.col("filled")[index],
                "row_count": F.col("total"),
            }
            for index, field in enumerate(df.schema)
        )
    )
