"""Commands for table maintenance, retention and row deletion."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from changelake.cli.arguments import (
    UsageError,
    clock_options,
    log_option,
    option,
    topic_options,
    build_topic_source,
    build_warehouse,
    warehouse_options,
)
from changelake.cli.commands import CommandRegistry
from changelake.jobs import retention, scheduled
from changelake.operators.flat_rows import filter_table_messages
from changelake.schemas import CAPTURED_CUSTOMERS
from changelake.storage import edits, maintenance

command = CommandRegistry()


@command(
    warehouse_options,
    log_option,
    option(
        "--file-bytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
        help="target size (default: %(default)s)",
    ),
)
def nightly(spark: SparkSession, args: Namespace) -> scheduled.NightlyReport | None:
    """Compact, vacuum and analyze a table."""
    return scheduled.nightly_run(
        build_warehouse(spark, args).open(args.table), args.file_bytes
    )


@command(
    warehouse_options,
    option("--table", required=True),
    option("--where", required=True, help="an SQL condition"),
)
def delete(spark: SparkSession, args: Namespace) -> edits.DeleteResult:
    """Delete the rows that match a SQL predicate."""
    return edits.delete_where(build_warehouse(spark, args).open(args.table), args.where)


@command(
    warehouse_options,
    log_option,
    clock_options,
    option(
        "--keep-days",
        type=int,
        default=retention.DATA_RETENTION.days,
        help="default: %(default)s",
    ),
)
def trim(spark: SparkSession, args: Namespace) -> edits.DeleteResult:
    """Delete change log history older than the retention period, preserving each order's state."""
    log = build_warehouse(spark, args).open(args.table)
    return retention.trim_change_log(log, args.now - timedelta(days=args.keep_days))


@command(
    warehouse_options,
    clock_options,
    option("--table", required=True, help="a table of stored messages"),
    option("--keep-days", type=int, required=True),
)
def expire(spark: SparkSession, args: Namespace) -> edits.DeleteResult:
    """Delete stored messages older than the retention period."""
    messages_table = build_warehouse(spark, args).open(args.table)
    return retention.expire_messages(
        messages_table, args.now, timedelta(days=args.keep_days)
    )


@command(
    warehouse_options,
    log_option,
    option("--into", required=True, help="the table to write the repaired log to"),
)
def remove_replays(spark: SparkSession, args: Namespace) -> edits.DeleteResult:
    """Copy the change log to another table, deduplicating replayed changes."""
    if args.into.lower() == args.table.lower():
        raise UsageError("--into must name another table")
    warehouse = build_warehouse(spark, args)
    return retention.deduplicate_change_log(
        warehouse.open(args.table).rows(), warehouse.change_log(args.into)
    )


@command(topic_options, warehouse_options, log_option)
def erase_customers(spark: SparkSession, args: Namespace) -> retention.ErasureReport:
    """Delete the order history of customers whose latest message is a tombstone."""
    messages = filter_table_messages(
        build_topic_source(args).read(spark), CAPTURED_CUSTOMERS
    )
    return retention.erase_deleted_customers(
        messages, build_warehouse(spark, args).open(args.table)
    )
