"""Queries that run a streaming job to completion over a topic dump and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs.scheduled import run_stats_pipeline
from changelake.plans.calendar import DUMPED_AT
from changelake.schemas import ORDER_FIELDS
from changelake.sources.exports import ITEM_TOPIC, ExportReader
from changelake.storage.layouts import BY_EVENT_DAY
from changelake.storage.warehouse import Warehouse
from changelake.streaming import aggregates, change_log, current, router
from changelake.streaming.item_join import ItemJoin


def stream_orders_to_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic into the change log, writing one row per consumed change."""
    table = Warehouse.scratch(spark).change_log()
    change_log.ingest_changes(
        ExportReader(spark, data_dir).source("order_topic"), table
    ).awaitTermination()
    return table.read().select(
        "order_id", *ORDER_FIELDS, "operation", "event_time", "processed_time"
    )


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into the existing change log and return the resulting daily statistics."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.change_log().append(reader.table("order_log"))
    run_stats_pipeline(reader.source("order_topic"), warehouse, DUMPED_AT)
    return warehouse.daily_stats().rows()


def route_topics_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the flattened messages of the four captured tables and return each message's target table."""
    source = ExportReader(spark, data_dir).source("order_flat_topic", "shop_topics")
    warehouse = Warehouse.scratch(spark)
    router.route_topics(source, warehouse).awaitTermination()
    return router.read_routed_messages(warehouse)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return the distinct order events."""
    table = Warehouse.scratch(spark).table("order_events", BY_EVENT_DAY)
    change_log.ingest_distinct_events(
        ExportReader(spark, data_dir).source("order_topic"), table
    ).awaitTermination()
    return table.read().select(
        "order_id", "operation", "event_time", "status", "total_amount"
    )


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed changes and return the current orders."""
    warehouse = Warehouse.scratch(spark)
    current.upsert_orders(
        ExportReader(spark, data_dir).source("order_topic"), warehouse
    ).awaitTermination()
    return current.live_orders(warehouse)


def stream_current_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the count and revenue of current orders by day and status."""
    warehouse = Warehouse.scratch(spark)
    current.track_revenue(
        ExportReader(spark, data_dir).source("order_topic"), warehouse
    ).awaitTermination()
    return current.live_revenue(warehouse)


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending or processing orders that have not changed for 24 hours."""
    warehouse = Warehouse.scratch(spark)
    current.watch_stuck_orders(
        ExportReader(spark, data_dir).source("order_topic"), warehouse
    ).awaitTermination()
    return current.stuck_orders(warehouse)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics over the change stream, with approximate distinct customer counts."""
    table = Warehouse.scratch(spark).daily_stats()
    aggregates.track_daily_stats(
        ExportReader(spark, data_dir).source("order_topic"), table
    ).awaitTermination()
    return table.rows()


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, late arrivals and data quality violations by event hour and operation."""
    table = Warehouse.scratch(spark).table("hourly_changes")
    aggregates.track_hourly_changes(
        ExportReader(spark, data_dir).source("order_topic"), table
    ).awaitTermination()
    return table.read()


def stream_order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join streamed order items to the order creation events that arrive within the join window."""
    reader = ExportReader(spark, data_dir)
    item_join = ItemJoin(Warehouse.scratch(spark))
    item_stream = (
        reader.source("shop_topics")
        .read_stream(spark)
        .where(F.col("topic") == ITEM_TOPIC)
    )
    item_join.start(
        item_stream, reader.source("order_topic").read_stream(spark)
    ).awaitTermination()
    return item_join.result()
