"""Commands that report on topics and tables."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changelake.cli.arguments import (
    UsageError,
    clock_options,
    read_committed_offsets,
    commits_option,
    log_option,
    option,
    output_option,
    read_source_snapshot,
    snapshot_options,
    topic_options,
    build_topic_source,
    build_warehouse,
    warehouse_options,
)
from changelake.cli.commands import CommandRegistry
from changelake.functions.times import MINUTE
from changelake.jobs import scheduled
from changelake.operators import history, sketches, state, topics
from changelake.operators.lag import batch_metrics, consumer_lag
from changelake.operators.quality import (
    column_statistics,
    duplicate_keys,
    impossible_sequences,
    lost_updates,
)
from changelake.operators.reconcile import compare_daily_totals, compare_rows
from changelake.operators.statistics import order_totals
from changelake.plans.catalog import MODULES, discover_queries
from changelake.plans.monitoring import HOT_KEY_SHARE, LONGEST_SILENCE, PROBED_MESSAGES
from changelake.schemas import CAPTURED_ORDERS, FLAT_ORDER, ORDER_IMAGE
from changelake.storage import maintenance

command = CommandRegistry()

TOPIC_REPORTS = {
    "extent": topics.topic_extent,
    "probe": partial(topics.probe, needle="order_id", depth=PROBED_MESSAGES),
    "offset-gaps": topics.offset_gaps,
    "hot-keys": partial(sketches.hot_keys, share=HOT_KEY_SHARE),
    "moved-keys": topics.moved_keys,
    "envelope-fields": partial(
        topics.schema_drift, declared=ORDER_IMAGE.names, inside="after"
    ),
    "flat-fields": partial(topics.schema_drift, declared=FLAT_ORDER.names),
    "lost-updates": lost_updates,
    "dead-letters": topics.dead_letter_summary,
}
LOG_REPORTS = {
    "current": state.current_orders,
    "versions": history.order_versions,
    "transitions": history.status_transitions,
    "duplicates": duplicate_keys,
    "sequences": impossible_sequences,
    "columns": column_statistics,
    "batches": batch_metrics,
    "delays": sketches.ingest_delay,
}
_QUERIES = discover_queries(*MODULES)


@command(warehouse_options, log_option, clock_options)
def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report data quality metrics for the change log. Warnings don't fail the command."""
    return scheduled.report_quality(
        build_warehouse(spark, args).open(args.table).read(), args.now
    )


@command(snapshot_options)
def source_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the source table's order count and total revenue."""
    return order_totals(read_source_snapshot(spark, args, CAPTURED_ORDERS))


@command(warehouse_options, log_option)
def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a Parquet table's file count and size per partition, highest file count first."""
    if args.iceberg_catalog:
        raise UsageError(
            "an Iceberg table lists its files in its 'partitions' metadata table"
        )
    return maintenance.get_partition_sizes(
        build_warehouse(spark, args).open(args.table)
    ).sort("files", ascending=False)


@command(option("report", choices=TOPIC_REPORTS), topic_options, output_option)
def topic_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the selected report on the topic messages."""
    return TOPIC_REPORTS[args.report](
        build_topic_source(args, with_headers=True).read(spark)
    )


@command(
    option("report", choices=LOG_REPORTS), warehouse_options, log_option, output_option
)
def log_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the selected state, history or data quality report on the change log."""
    return LOG_REPORTS[args.report](
        build_warehouse(spark, args).open(args.table).rows()
    )


@command(topic_options, warehouse_options, commits_option, output_option)
def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure consumer lag per group and partition."""
    return consumer_lag(
        build_topic_source(args).read(spark), read_committed_offsets(spark, args)
    )


@command(
    topic_options,
    clock_options,
    option(
        "--minutes",
        type=float,
        default=LONGEST_SILENCE / MINUTE,
        help="tolerated silence (default: %(default)s)",
    ),
    output_option,
)
def silences(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find capture gaps, during which a topic received no messages."""
    return topics.capture_gaps(
        build_topic_source(args).read(spark), args.now, args.minutes * MINUTE
    )


@command(
    snapshot_options,
    warehouse_options,
    log_option,
    option(
        "--rows",
        action="store_true",
        help="list the orders that differ instead of daily totals",
    ),
    output_option,
)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare source orders with the current order state in the change log."""
    compare = compare_rows if args.rows else compare_daily_totals
    return compare(
        read_source_snapshot(spark, args, CAPTURED_ORDERS),
        build_warehouse(spark, args).open(args.table).rows(),
    )


@command(
    option("name", choices=_QUERIES, metavar="NAME", help="one of: %(choices)s"),
    option("--data", required=True, help="the folder of exports and topic dumps"),
    output_option,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of exports."""
    return _QUERIES[args.name](spark, args.data)
