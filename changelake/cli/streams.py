"""Commands that start streaming queries."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changelake.cli.arguments import (
    UsageError,
    log_option,
    option,
    stream_options,
    table_option,
    build_topic_source,
    build_warehouse,
    warehouse_options,
)
from changelake.cli.commands import CommandRegistry
from changelake.jobs import change_loads
from changelake.operators.flat_rows import filter_table_messages
from changelake.schemas import CAPTURED_ITEMS, CAPTURED_ORDERS
from changelake.storage.layouts import BY_EVENT_DAY
from changelake.storage.warehouse import CONSUMER_COMMITS
from changelake.streaming import aggregates, change_log, current, router
from changelake.streaming.item_join import ItemJoin

command = CommandRegistry()


@command(
    stream_options,
    warehouse_options,
    log_option,
    option(
        "--quarantine", action="store_true", help="keep the messages that name no order"
    ),
    option(
        "--group", help="store the offsets read as the commits of this consumer group"
    ),
    option(
        "--record-progress",
        action="store_true",
        help="store each batch's offsets, rows and duration",
    ),
    option(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="pack small files between batches",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream order envelopes into the change log."""
    if args.compact_every and args.iceberg_catalog:
        raise UsageError(
            "an Iceberg table is compacted by 'nightly', which can run beside the stream"
        )
    warehouse = build_warehouse(spark, args)
    log, hooks = warehouse.change_log(args.table), []
    if args.group:
        hooks.append(
            change_log.make_offset_commit_hook(
                warehouse.table(CONSUMER_COMMITS), args.group
            )
        )
    if args.record_progress:
        hooks.append(
            change_log.record_progress(warehouse.table(f"{args.table}_progress"))
        )
    if args.compact_every:
        hooks.append(change_log.compact_every(args.compact_every, log))
    quarantine = (
        change_loads.open_quarantine_table(warehouse) if args.quarantine else None
    )
    return change_log.ingest_changes(
        build_topic_source(args),
        log,
        quarantine=quarantine,
        after_batch=hooks,
        every=args.every,
    )


@command(stream_options, warehouse_options)
def route(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream each captured table's flat topic into its own typed table."""
    return router.route_topics(
        build_topic_source(args), build_warehouse(spark, args), every=args.every
    )


@command(stream_options, warehouse_options, table_option("order_events"))
def distinct_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream order envelopes into a table, deduplicating by payload."""
    events_table = build_warehouse(spark, args).table(args.table, BY_EVENT_DAY)
    return change_log.ingest_distinct_events(
        build_topic_source(args), events_table, args.every
    )


@command(stream_options, warehouse_options, table_option(current.LIVE_ORDERS))
def live_orders(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert streamed changes into a table of current orders."""
    return current.upsert_orders(
        build_topic_source(args), build_warehouse(spark, args), args.table, args.every
    )


@command(stream_options, warehouse_options, table_option(current.LIVE_REVENUE))
def live_revenue(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the count and revenue of current orders by day and status."""
    return current.track_revenue(
        build_topic_source(args), build_warehouse(spark, args), args.table, args.every
    )


@command(stream_options, warehouse_options, table_option("live_order_stats"))
def live_stats(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily statistics over all change events."""
    return aggregates.track_daily_stats(
        build_topic_source(args),
        build_warehouse(spark, args).daily_stats(args.table),
        args.every,
    )


@command(stream_options, warehouse_options, table_option("hourly_changes"))
def live_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain counts of total, late and invalid events per event-time hour."""
    counts_table = build_warehouse(spark, args).table(args.table)
    return aggregates.track_hourly_changes(
        build_topic_source(args), counts_table, every=args.every
    )


@command(
    stream_options,
    warehouse_options,
    table_option(current.STUCK_ORDERS),
    option(
        "--hours",
        type=float,
        default=24,
        help="how long an order may wait (default: %(default)s)",
    ),
)
def stuck_orders(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track pending or processing orders that have not changed within the timeout."""
    timeout = timedelta(hours=args.hours)
    return current.watch_stuck_orders(
        build_topic_source(args),
        build_warehouse(spark, args),
        args.table,
        timeout,
        args.every,
    )


@command(stream_options, warehouse_options)
def pair_items(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join streamed order items to their order's create event."""
    messages = build_topic_source(args).read_stream(spark)
    items = filter_table_messages(messages, CAPTURED_ITEMS)
    orders = filter_table_messages(messages, CAPTURED_ORDERS)
    return ItemJoin(build_warehouse(spark, args)).start(items, orders, args.every)
