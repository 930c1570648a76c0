"""Split a corpus into contiguous shards of approximately equal byte size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.columns import pack_columns, quoted, unpack_columns
from changelake.operators.timeline import with_slice
from changelake.session import materialize, shuffle_partitions

# Per-partition totals are embedded in the query plan, so cap the partition count. Past the cap, partitions get larger.
_MAX_PARTITIONS = 2**18
_SKEW_FACTOR = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order: Column | None = None,
    text: str = "text",
    record_overhead: int = 16,
    partition_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``num_shards - 1``) and ``slot`` (consecutive 0-based index within the shard).

    A document's size is its UTF-8 byte length plus ``record_overhead``. Documents are sorted by the integer
    ``order`` (``doc_id`` by default; pass a hash to randomise them) and split into equal byte ranges. Each document
    is assigned to the shard containing its midpoint, so every shard is within one document of the mean size.

    The sizes are range-partitioned first to get each partition's lower bound and totals. The full rows are then
    shuffled once into those ranges, where running sums plus partition offsets give global prefix sums.

    Null text counts as zero bytes and a null order sorts first. Ties are broken by a hash of the id and text; rows
    equal in both get consecutive slots. Shards may be empty if there are too few documents or one exceeds the shard size.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError("shards and record_overhead must be at least 1")
    order = F.col("doc_id") if order is None else order
    packed = pack_columns(
        docs,
        position=F.array(order.cast("bigint"), F.xxhash64("doc_id", quoted(text))),
        size=F.zeroifnull(F.octet_length(quoted(text))).cast("bigint")
        + record_overhead,
    )
    sizes = materialize(packed.select("position", "size"))
    ranges = _PartitionRanges.of(sizes, partition_bytes)
    if ranges.is_lopsided:
        # Range partitioning cannot split identical sort keys, so materialize a unique row id as a tiebreaker.
        unique_key = F.array_append("position", F.col("serial"))
        packed = materialize(
            packed.withColumn("serial", F.monotonically_increasing_id())
        ).withColumn("position", unique_key)
        sizes = materialize(packed.select("position", "size"))
        ranges = _PartitionRanges.of(sizes, partition_bytes)
    shard_offsets = dict(
        ranges.place(sizes, num_shards).groupBy("shard").agg(F.min("number")).collect()
    )
    shard_offset = _lookup_by_index(
        [shard_offsets.get(shard) for shard in range(num_shards)], F.col("shard")
    )
    assigned = ranges.place(packed, num_shards).withColumn(
        "slot", F.col("number") - shard_offset
    )
    return unpack_columns(assigned, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory at ``path`` and return the written rows.

    Each shard is a ``shard=<n>`` partition. Reading its Parquet files in name order yields documents in slot order.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        assigned.sparkSession.read.schema(assigned.schema)
        .parquet(path)
        .select(*map(quoted, assigned.columns))
    )


@dataclass(frozen=True)
class _PartitionRanges:
    """Range partition lower bounds (excluding the first), with each partition's starting byte and row offsets."""

    cuts: list[list[int | None]]
    bytes_before: list[int]
    rows_before: list[int]
    is_lopsided: bool

    @classmethod
    def of(cls, sizes: DataFrame, partition_bytes: int) -> _PartitionRanges:
        required_partitions = math.ceil(
            (sizes.agg(F.sum("size")).first()[0] or 0) / partition_bytes
        )
        num_partitions = min(
            max(required_partitions, shuffle_partitions(sizes.sparkSession)),
            _MAX_PARTITIONS,
        )
        partition_stats = sorted(
            sizes.repartitionByRange(num_partitions, "position")
            .groupBy(F.spark_partition_id())
            .agg(
                F.min("position").alias("start"),
                F.sum("size").alias("bytes"),
                F.count("*").alias("rows"),
            )
            .collect()
        )
        skew_threshold = (
            _SKEW_FACTOR * sum(stats.rows for stats in partition_stats) / num_partitions
        )
        return cls(
            [stats.start for stats in partition_stats[1:]],
            list(accumulate((stats.bytes for stats in partition_stats), initial=0)),
            list(accumulate((stats.rows for stats in partition_stats), initial=0)),
            any(
                stats.rows > skew_threshold and stats.bytes > partition_bytes
                for stats in partition_stats
            ),
        )

    def place(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Add each row's global 0-based row ``number`` and its ``shard``."""
        partition_id = F.col("_slice")
        position = F.col("position")
        window = Window.partitionBy(partition_id).orderBy(position[0], position, "size")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        midpoint = (
            _lookup_by_index(self.bytes_before, partition_id)
            + F.sum("size").over(window)
            - F.col("size") / 2
        )
        shard = F.least(
            F.floor(midpoint * num_shards / max(self.bytes_before[-1], 1)),
            F.lit(num_shards - 1),
        )
        row_number = (
            _lookup_by_index(self.rows_before, partition_id)
            + F.row_number().over(window)
            - 1
        )
        partitioned = with_slice(df, position, self.cuts).repartitionById(
            len(self.cuts) + 1, partition_id
        )
        return partitioned.withColumns(
            {"shard": shard.cast("int"), "number": row_number}
        )


def _lookup_by_index(values: Sequence[int | None], index: Column) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<bigint>"), index)
