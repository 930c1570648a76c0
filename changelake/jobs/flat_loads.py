"""Load a topic of flat order records into a table, a Parquet export or an archive."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from changelake.functions.times import MICROSECOND, micros_to_datetime, add_duration
from changelake.operators.flat_rows import to_archive_rows, parse_orders
from changelake.operators.json_objects import parse_object
from changelake.operators.lag import collect_offsets, group_positions, unread_ranges
from changelake.operators.topics import filter_by_offset_ranges
from changelake.schemas import COMMITS, FLAT_ORDER, MESSAGE_ID, TOPIC_PARTITION
from changelake.session import materialize
from changelake.sources.topics import TopicSource
from changelake.storage import folders
from changelake.storage.table import Table, write_and_count
from changelake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

FLAT_ORDERS = "flat_orders"
ARCHIVE = "order_archive"
_EXPORT_ENTRIES = ("part-", "_SUCCESS", "_temporary")
_SAMPLE_ROWS = 5
_ARCHIVED_ROW_BYTES = 16
# 512 MiB of JSON produces about 128 MiB of Parquet.
_PAYLOAD_PER_FILE = 512 * 1024 * 1024


@dataclass(frozen=True)
class LoadReport:
    """Read and write metrics for a load. Only some jobs populate ``sample``, ``files`` or ``schema``."""

    messages_read: int = 0
    rows_parsed: int = 0
    rows_written: int = 0
    sample: tuple[Row, ...] = ()
    files: tuple[str, ...] = ()
    schema: str | None = None


def load_table(
    source: TopicSource, warehouse: Warehouse, table_name: str = FLAT_ORDERS
) -> LoadReport:
    """Overwrite a table with all orders in the topic. An empty topic leaves existing rows unchanged."""
    table = warehouse.table(table_name)
    messages_df = source.read(warehouse.spark)
    table.prepare(parse_orders(messages_df).schema)
    report = _run_load(messages_df, table.overwrite, table.read)
    sample = tuple(table.read().take(_SAMPLE_ROWS))
    logger.info(
        "%s: %s, starting with\n%s", table.name, report, "\n".join(map(str, sample))
    )
    return replace(report, sample=sample)


def export_folder(spark: SparkSession, source: TopicSource, folder: str) -> LoadReport:
    """Overwrite a Parquet export with all orders in the topic. An empty topic leaves the folder unchanged.

    Raises ``ValueError`` if the folder contains anything but a previous export, to avoid overwriting the wrong path.
    """
    if unexpected := [
        name
        for name in folders.list_entry_names(spark, folder)
        if not name.startswith(_EXPORT_ENTRIES)
    ]:
        raise ValueError(f"{folder} is not a Parquet export: it holds {unexpected[0]}")
    messages_df = source.read(spark)
    report = _run_load(
        messages_df,
        lambda df: _save(df, folder, "overwrite"),
        lambda: spark.read.parquet(folder),
    )
    if report.messages_read:
        report = replace(
            report, files=tuple(sorted(spark.read.parquet(folder).inputFiles()))
        )
    logger.info("%s: %s", folder, report)
    return report


def _run_load(
    messages: DataFrame,
    write: Callable[[DataFrame], int],
    read_back: Callable[[], DataFrame],
) -> LoadReport:
    """Parse and write in a single pass so the counts cover the same messages, even on a live topic."""
    if messages.isEmpty():
        return LoadReport()
    observation = Observation()
    rows_parsed = write(
        parse_orders(messages.observe(observation, F.count("*").alias("messages")))
    )
    return LoadReport(observation.get["messages"], rows_parsed, read_back().count())


def archive_messages(
    source: TopicSource,
    warehouse: Warehouse,
    name: str = ARCHIVE,
    payload_per_file: int = _PAYLOAD_PER_FILE,
) -> LoadReport:
    """Append all messages, including malformed ones, to the archive, coalescing files by payload size.

    The topic is read once. Rows are materialized in shared storage to measure their size before writing.
    """
    observation = Observation()
    messages_df = source.read(warehouse.spark)
    total_bytes = F.sum(
        F.zeroifnull(F.octet_length("msg_value")) + _ARCHIVED_ROW_BYTES
    ).alias("bytes")
    archive_df = materialize(
        to_archive_rows(messages_df.observe(observation, total_bytes))
    )
    num_files = math.ceil((observation.get["bytes"] or 0) / payload_per_file)
    rows_written = (
        _save(archive_df.coalesce(num_files), warehouse.folder(name), "append")
        if num_files
        else 0
    )
    report = LoadReport(
        rows_written,
        rows_written,
        rows_written,
        schema=archive_df.schema.simpleString(),
    )
    logger.info("%s: %s", warehouse.folder(name), report)
    return report


def load_from_saved_offsets(
    source: TopicSource, offsets_table: Table, group: str, folder: str
) -> int:
    """Append the consumer group's unread messages to ``folder``, then commit its new offsets.

    End offsets are captured up front, so messages that arrive during the load are left for the next run.
    Delivery is at-least-once: a failure between the data write and the offset commit causes a reload.
    """
    offsets_table.prepare(COMMITS)
    positions_df = materialize(group_positions(offsets_table.read(), group))
    messages_df = source.read(
        offsets_table.spark, skippable=collect_offsets(positions_df)
    )
    ranges_df = materialize(unread_ranges(messages_df, positions_df))
    min_unread_time = micros_to_datetime(
        ranges_df.agg(F.unix_micros(F.min("oldest_time"))).first()[0]
    )
    if min_unread_time is None:
        return 0
    # The timestamp filter keeps every unread message and lets the scan skip payloads in older files.
    unread_df = filter_by_offset_ranges(
        messages_df.where(F.col("msg_time") >= min_unread_time), ranges_df
    )
    parsed_df = parse_object(unread_df, F.col("msg_value"), FLAT_ORDER).select(
        *MESSAGE_ID,
        "msg_time",
        "doc.*",
        F.col("msg_value").isNull().alias("is_tombstone"),
    )
    rows_written = _save(parsed_df.distinct(), folder, "append")
    # The latest commit takes precedence, so this one must be later than the previous one despite clock skew.
    committed_at = F.greatest(
        F.current_timestamp(), add_duration("committed_at", MICROSECOND)
    )
    offsets_table.append(
        ranges_df.select(
            F.lit(group).alias("consumer_group"),
            *TOPIC_PARTITION,
            F.col("end_offset").alias("next_offset"),
            committed_at.alias("committed_at"),
        )
    )
    logger.info("%s: loaded %d messages for %s", folder, rows_written, group)
    return rows_written


def _save(rows: DataFrame, folder: str, mode: str) -> int:
    options = {"compression": "snappy"} | folders.isolated_write_options()
    return write_and_count(
        rows, lambda df: df.write.options(**options).parquet(folder, mode)
    )
