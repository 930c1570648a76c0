"""Commands that publish order statistics, standalone or as part of a scheduled run."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changelake.cli.arguments import (
    clock_options,
    read_committed_offsets,
    commits_option,
    log_option,
    moment,
    option,
    topic_options,
    build_topic_source,
    build_warehouse,
    warehouse_options,
)
from changelake.cli.commands import CheckFailedError, CommandRegistry
from changelake.jobs import daily_stats, scheduled

command = CommandRegistry()


@command(
    warehouse_options,
    log_option,
    option(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="backfill only these days",
    ),
)
def stats(spark: SparkSession, args: Namespace) -> int:
    """Publish the daily order statistics from the change log."""
    warehouse = build_warehouse(spark, args)
    log_df = warehouse.open(args.table).read()
    target = warehouse.daily_stats()
    return (
        daily_stats.backfill(log_df, target, *args.days)
        if args.days
        else daily_stats.publish(log_df, target)
    )


@command(warehouse_options, log_option, clock_options)
def checked_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish statistics for days that pass the data quality checks and show the quarantined days."""
    warehouse = build_warehouse(spark, args)
    log_df = warehouse.open(args.table).read()
    quarantine = warehouse.table(daily_stats.QUARANTINED_DAYS)
    daily_stats.publish_validated(log_df, warehouse.daily_stats(), quarantine, args.now)
    return quarantine.read()


@command(warehouse_options, log_option)
def current_stats(spark: SparkSession, args: Namespace) -> int:
    """Refresh current-order statistics for the days affected by new changes."""
    warehouse = build_warehouse(spark, args)
    return daily_stats.refresh_current_stats(
        warehouse.open(args.table).read(), warehouse
    )


@command(
    topic_options,
    warehouse_options,
    clock_options,
    commits_option,
    option(
        "--group",
        default=scheduled.INGEST_GROUP,
        help="whose lag to measure (default: %(default)s)",
    ),
    option(
        "--since",
        type=moment,
        help="refresh only the order days with rows landed from this ISO time on",
    ),
)
def hourly(spark: SparkSession, args: Namespace) -> scheduled.HourlyReport:
    """Check CDC liveness, measure consumer lag, refresh the statistics and validate the change log."""
    commits = read_committed_offsets(spark, args)
    warehouse = build_warehouse(spark, args)
    report = scheduled.run_hourly_job(
        build_topic_source(args),
        commits,
        warehouse,
        args.now,
        group=args.group,
        since=args.since,
    )
    if not report.capture_ok:
        raise CheckFailedError("capture is not alive")
    return report


@command(topic_options, warehouse_options, clock_options)
def end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new changes, report data quality and publish the statistics."""
    return scheduled.run_stats_pipeline(
        build_topic_source(args), build_warehouse(spark, args), args.now
    )
