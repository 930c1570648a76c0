"""Deduplicate rows in the same shuffle that clusters them by partition for a write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from changelake.session import task_bytes
from changelake.storage.layouts import PartitionLayout


@dataclass(frozen=True)
class DistinctWrite:
    """Write option that drops duplicate rows.

    ``sizes`` maps each partition to its ``total_bytes``. It only affects how evenly the tasks are balanced.
    """

    sizes: Mapping[str | None, int]

    def clustered(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Return the rows of ``df.distinct()``, with each partition in as few tasks as its size allows."""
        # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
        float_cols = [
            name for name, sql_type in df.dtypes if sql_type in ("float", "double")
        ]
        repartitioned_df = self._dealt(
            df.withColumns({name: F.col(name) + 0 for name in float_cols}), layout
        )
        # The window reuses the sort that the write needs anyway; an aggregation would buffer the rows a second time.
        dedup_window = Window.partitionBy(
            *dict.fromkeys([layout.column, layout.source, *repartitioned_df.columns])
        ).orderBy("_task")
        is_first = F.lag("_task").over(dedup_window).isNull()
        return (
            repartitioned_df.withColumn("_is_first", is_first)
            .where("_is_first")
            .select(*df.columns)
        )

    def _dealt(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Repartition so that each ``_task`` covers an equal byte range of the concatenated partitions.

        A row's hash is its offset within its partition, so duplicates go to the same task. A rebalance could split them.
        """
        bytes_per_task = task_bytes(df.sparkSession)
        start_offsets = dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=0))
        )
        partition_bytes = F.greatest(_lookup_by_partition(self.sizes, layout), F.lit(1))
        row_offset = _lookup_by_partition(start_offsets, layout) + F.pmod(
            F.xxhash64(*df.columns), partition_bytes
        )
        num_tasks = sum(self.sizes.values()) // bytes_per_task + 1
        return df.withColumn(
            "_task", (row_offset / bytes_per_task).cast("int")
        ).repartitionById(num_tasks, "_task")


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``df`` in bytes."""
    return sum(_total_bytes(F.col(field.name), field.dataType) for field in df.schema)


def _total_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _total_bytes(column[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.sum(F.octet_length(column)))
    return 8 * F.count(column)


def _lookup_by_partition(
    values_by_partition: Mapping[str | None, int], layout: PartitionLayout
) -> Column:
    """Look up each row's partition in ``values_by_partition``."""
    non_null = {
        partition: value
        for partition, value in values_by_partition.items()
        if partition is not None
    }
    partitions = F.lit(list(non_null)).cast(f"array<{layout.sql_type}>")
    lookup = F.map_from_arrays(
        partitions, F.lit(list(non_null.values())).cast("array<bigint>")
    )
    return F.coalesce(
        F.try_element_at(lookup, layout.column), F.lit(values_by_partition.get(None, 0))
    )
