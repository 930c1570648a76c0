"""Parquet table maintenance: file inventory, compaction, cleanup and statistics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changelake.operators.keyed import skew_aware_join
from changelake.operators.reports import create_literal_df
from changelake.session import shuffle_partitions
from changelake.storage import folders
from changelake.storage.parquet import ParquetTable
from changelake.storage.table import Partition

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    """Counts of compacted partitions and rows, and every partition's file count before compaction."""

    partitions: int
    rows: int
    files_before: Mapping[Partition, int] = field(repr=False)


@dataclass(frozen=True)
class CleanupResult:
    """Files and bytes freed, plus unused directories from earlier runs, which are left for their owner to delete."""

    files_freed: int
    bytes_freed: int
    left: tuple[str, ...]
    files_left: int = 0
    bytes_left: int = 0


@dataclass(frozen=True)
class TableStatistics:
    """A table's row count and size, as recorded in the catalog for the query planner."""

    rows: int
    bytes: int


def list_data_files(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return each data file's partition, path, size, row count, modification time and small-file flag.

    Uses only file metadata; no data columns are decoded.
    """
    return (
        table.stored()
        .groupBy(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
        .agg(F.count("*").alias("row_count"))
        .select(table.partition_of_file(F.col("file_path")).alias("partition"), "*")
        .withColumn("is_small", F.col("file_bytes") < target_bytes / 2)
    )


def get_partition_sizes(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return each partition's file count, size and target file count (``packed_files``) without opening any files.

    The target count is lower if at least two files are under half of ``target_bytes``, or several total less than it.
    """
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table.location())
    )
    size = F.col("length")
    is_small = size < target_bytes / 2
    count_after_merge = F.count_if(~is_small) + F.ceil(
        F.sum(F.when(is_small, size).otherwise(0)) / target_bytes
    )
    count_from_size = F.greatest(F.floor(F.sum(size) / target_bytes), F.lit(1))
    is_fragmented = (F.count_if(is_small) > 1) | (F.sum(size) < target_bytes)
    return files_df.groupBy(
        table.partition_of_file(F.col("path")).alias("partition")
    ).agg(
        F.count("*").alias("files"),
        F.sum(size).alias("bytes"),
        F.when(is_fragmented, F.least(count_after_merge, count_from_size))
        .otherwise(F.count("*"))
        .alias("packed_files"),
    )


def compact(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each fragmented partition into files of about ``target_bytes``, leaving other partitions untouched.

    Very small files take less space once merged, so compaction repeats until no partition's file count can be
    reduced. A second run is therefore a no-op. Other writers are blocked until it finishes.
    """
    with table.writing():
        partition_stats = get_partition_sizes(table, target_bytes).collect()
        files_before = {stats.partition: stats.files for stats in partition_stats}
        passes = []
        while plan := [
            stats for stats in partition_stats if stats.packed_files < stats.files
        ]:
            distribute = partial(_dealt, table, plan=plan, target_bytes=target_bytes)
            passes.append(
                (
                    len(plan),
                    table.rewrite(
                        table.stored(), {stats.partition for stats in plan}, distribute
                    ),
                )
            )
            multi_file_counts = {
                stats.partition: stats.files for stats in plan if stats.packed_files > 1
            }
            partition_stats = (
                get_partition_sizes(table, target_bytes).collect()
                if multi_file_counts
                else []
            )
            partition_stats = [
                stats
                for stats in partition_stats
                if stats.files < multi_file_counts.get(stats.partition, 0)
            ]
    num_partitions, num_rows = passes[0] if passes else (0, 0)
    logger.info(
        "%s: packed %d rows in %d partitions", table.name, num_rows, num_partitions
    )
    return CompactionResult(num_partitions, num_rows, files_before)


def _dealt(
    table: ParquetTable, rows: DataFrame, plan: Sequence[Row], target_bytes: int
) -> DataFrame:
    """Distribute each partition's rows evenly across one task per target file. Small partitions share a task."""
    partitions, _, sizes, file_counts = zip(*plan)
    num_tasks = min(
        sum(file_counts),
        max(sum(sizes) // target_bytes, shuffle_partitions(table.spark)),
    )
    file_offsets = accumulate(file_counts, initial=0)
    plan_df = create_literal_df(
        table.spark,
        zip(partitions, file_counts, file_offsets),
        "_part string, _files int, _first int",
    )
    row_hash = F.xxhash64("_metadata.file_size", "_metadata.row_index")
    keyed_df = rows.select(
        "*", row_hash.alias("_hash"), table.partition_value().alias("_part")
    )
    file_id = (F.col("_first") + F.pmod("_hash", "_files")).cast("int")
    assigned_df = skew_aware_join(
        keyed_df, plan_df, ["_part"], nulls_match=True
    ).select(*rows.columns, file_id.alias("_file"))
    return assigned_df.repartitionById(num_tasks, F.col("_file") % num_tasks).drop(
        "_file"
    )


def vacuum(table: ParquetTable) -> CleanupResult:
    """Clean up temporary and staging directories left by interrupted writes. Waits for any active write to finish."""
    with table.writing():
        return remove_unused_folders(table.spark, table.unused_folders())


def remove_unused_folders(
    spark: SparkSession, unused_dirs: Iterable[str]
) -> CleanupResult:
    """Delete the unused directories that this process created, and report any others that contain files."""
    freed, skipped = {}, {}
    for folder in unused_dirs:
        num_files, num_bytes = folders.get_disk_usage(spark, folder)
        if folders.is_owned_dir(folder):
            folders.remove_owned_dir(spark, folder)
            freed[folder] = num_files, num_bytes
        elif num_files:
            logger.warning(
                "%s is unused and can be deleted: %d files, %d bytes",
                folder,
                num_files,
                num_bytes,
            )
            skipped[folder] = num_files, num_bytes
    result = CleanupResult(*_sum_usage(freed), tuple(skipped), *_sum_usage(skipped))
    logger.info("freed %d files, %d bytes", result.files_freed, result.bytes_freed)
    return result


def _sum_usage(usage_by_dir: Mapping[str, tuple[int, int]]) -> tuple[int, int]:
    return sum(num_files for num_files, _ in usage_by_dir.values()), sum(
        num_bytes for _, num_bytes in usage_by_dir.values()
    )


def analyze(table: ParquetTable) -> TableStatistics:
    """Compute the table's row count and size, store them in the catalog, and return them."""
    table.spark.sql(f"ANALYZE TABLE {table.name} COMPUTE STATISTICS")
    stats = table.details()["statistics"]
    logger.info(
        "%s: %d rows, %d bytes", table.name, stats["num_rows"], stats["size_in_bytes"]
    )
    return TableStatistics(stats["num_rows"], stats["size_in_bytes"])
