"""Commands for batch loads and merges."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from changelake.cli.arguments import (
    clock_options,
    log_option,
    moment,
    option,
    read_source_snapshot,
    snapshot_options,
    table_option,
    topic_options,
    build_topic_source,
    build_warehouse,
    warehouse_options,
)
from changelake.cli.commands import CommandRegistry
from changelake.jobs import change_loads, flat_loads, intake, merges
from changelake.operators.flat_rows import filter_table_messages
from changelake.schemas import (
    CAPTURED_CUSTOMERS,
    CAPTURED_ORDERS,
    CAPTURED_TABLES,
    CUSTOMER_REQUESTS,
    ORDER_REQUESTS,
)
from changelake.storage.layouts import BY_ORDER_BLOCK

command = CommandRegistry()

_CAPTURED = {table.name: table for table in CAPTURED_TABLES}
_REQUESTS = option(
    "--requests", required=True, metavar="PATH", help="the waiting requests, as Parquet"
)
_TAKEN_AT = option(
    "--taken-at",
    type=moment,
    required=True,
    help="ISO time at which the snapshot began",
)


@command(topic_options, warehouse_options, table_option(flat_loads.FLAT_ORDERS))
def load_table(spark: SparkSession, args: Namespace) -> flat_loads.LoadReport:
    """Overwrite a table with a full load of a flat orders topic."""
    return flat_loads.load_table(
        build_topic_source(args), build_warehouse(spark, args), args.table
    )


@command(topic_options, option("--output", required=True, help="the folder to replace"))
def export_folder(spark: SparkSession, args: Namespace) -> flat_loads.LoadReport:
    """Overwrite a Parquet folder with a full load of a flat orders topic."""
    return flat_loads.export_folder(spark, build_topic_source(args), args.output)


@command(topic_options, warehouse_options)
def archive(spark: SparkSession, args: Namespace) -> flat_loads.LoadReport:
    """Append all flat order messages to the archive, including malformed ones."""
    return flat_loads.archive_messages(
        build_topic_source(args), build_warehouse(spark, args)
    )


@command(
    topic_options,
    warehouse_options,
    option(
        "--group", required=True, help="the name under which the bookmarks are kept"
    ),
    option("--output", required=True, help="the folder to append to"),
)
def resume(spark: SparkSession, args: Namespace) -> int:
    """Incrementally load flat order messages from the offsets saved by the last run."""
    offsets_table = build_warehouse(spark, args).table("bookmarks")
    return flat_loads.load_from_saved_offsets(
        build_topic_source(args), offsets_table, args.group, args.output
    )


@command(snapshot_options, _TAKEN_AT, topic_options, warehouse_options, log_option)
def snapshot(spark: SparkSession, args: Namespace) -> int:
    """Bootstrap a change log from an orders snapshot and the change events."""
    orders = read_source_snapshot(spark, args, CAPTURED_ORDERS)
    log = build_warehouse(spark, args).change_log(args.table)
    return change_loads.bootstrap_from_snapshot(
        orders, args.taken_at, build_topic_source(args).read(spark), log
    )


@command(snapshot_options, _TAKEN_AT, warehouse_options, log_option)
def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append corrections that reconcile the change log with an orders snapshot."""
    orders = read_source_snapshot(spark, args, CAPTURED_ORDERS)
    log = build_warehouse(spark, args).open(args.table)
    return change_loads.repair_from_snapshot(orders, args.taken_at, log)


@command(topic_options, warehouse_options)
def sort_out(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Load valid changes from order envelopes and quarantine invalid messages."""
    return change_loads.load_with_quarantine(
        build_topic_source(args).read(spark), build_warehouse(spark, args)
    )


@command(topic_options, warehouse_options, log_option)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the changes that can be recovered from the dead-letter topic."""
    dead_letters = build_topic_source(args, with_headers=True).read(spark)
    warehouse = build_warehouse(spark, args)
    unrecoverable_table = warehouse.table(change_loads.UNRECOVERABLE_DEAD_LETTERS)
    return change_loads.replay_dead_letters(
        dead_letters, warehouse.change_log(args.table), unrecoverable_table
    )


@command(snapshot_options, warehouse_options, table_option(merges.ORDER_REPLICA))
def copy_orders(spark: SparkSession, args: Namespace) -> None:
    """Initialize the orders replica that merge-orders keeps up to date."""
    merges.copy_orders(
        read_source_snapshot(spark, args, CAPTURED_ORDERS),
        build_warehouse(spark, args),
        args.table,
    )


@command(option("captured", choices=_CAPTURED), snapshot_options, warehouse_options)
def copy_rows(spark: SparkSession, args: Namespace) -> int:
    """Initialize a captured table's replica, which merge-rows keeps up to date."""
    source_table = _CAPTURED[args.captured]
    return merges.open_replica_table(
        source_table, build_warehouse(spark, args)
    ).overwrite(read_source_snapshot(spark, args, source_table))


@command(topic_options, warehouse_options, table_option(merges.ORDER_REPLICA))
def merge_orders(spark: SparkSession, args: Namespace) -> merges.MergeReport:
    """Merge order envelopes into the orders replica."""
    replica = build_warehouse(spark, args).table(args.table, BY_ORDER_BLOCK)
    return merges.merge_order_changes(build_topic_source(args).read(spark), replica)


@command(option("captured", choices=_CAPTURED), topic_options, warehouse_options)
def merge_rows(spark: SparkSession, args: Namespace) -> merges.MergeReport:
    """Merge a captured table's flat messages into its replica, current_<name>."""
    source_table = _CAPTURED[args.captured]
    replica = merges.open_replica_table(source_table, build_warehouse(spark, args))
    return merges.merge_row_changes(
        filter_table_messages(build_topic_source(args).read(spark), source_table),
        replica,
        source_table,
    )


@command(
    topic_options,
    warehouse_options,
    table_option(merges.CUSTOMER_HISTORY),
    option(
        "--export",
        metavar="PATH",
        help="a Parquet export of the customers, for their first versions",
    ),
)
def customer_history(spark: SparkSession, args: Namespace) -> None:
    """Merge customer messages into the history table, which retains every version."""
    messages = filter_table_messages(
        build_topic_source(args).read(spark), CAPTURED_CUSTOMERS
    )
    initial_snapshot = (
        read_source_snapshot(spark, args, CAPTURED_CUSTOMERS) if args.export else None
    )
    merges.merge_customer_history(
        messages, build_warehouse(spark, args), initial_snapshot, args.table
    )


@command(_REQUESTS, warehouse_options)
def insert_customers(spark: SparkSession, args: Namespace) -> intake.InsertReport:
    """Insert pending customers into the customers replica, skipping existing IDs."""
    requests = spark.read.schema(CUSTOMER_REQUESTS).parquet(args.requests)
    return intake.insert_customers(
        requests,
        merges.open_replica_table(CAPTURED_CUSTOMERS, build_warehouse(spark, args)),
    )


@command(_REQUESTS, warehouse_options)
def load_orders(spark: SparkSession, args: Namespace) -> intake.InsertReport:
    """Load pending orders that satisfy the database constraints and store the rest with a rejection reason."""
    requests = spark.read.schema(ORDER_REQUESTS).parquet(args.requests)
    warehouse = build_warehouse(spark, args)
    accepted = warehouse.table(intake.ACCEPTED_ORDERS)
    rejected = warehouse.table(intake.REJECTED_ORDERS)
    return intake.load_orders(
        requests,
        merges.open_replica_table(CAPTURED_CUSTOMERS, warehouse).read(),
        accepted,
        rejected,
    )


@command(
    snapshot_options,
    warehouse_options,
    table_option("trial_orders"),
    clock_options,
    option("--seed", type=int, default=0),
)
def trial_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert one synthetic order per source customer into a lake table."""
    orders_table = build_warehouse(spark, args).table(args.table, BY_ORDER_BLOCK)
    return intake.insert_synthetic_orders(
        read_source_snapshot(spark, args, CAPTURED_CUSTOMERS),
        orders_table,
        args.now,
        args.seed,
    )
