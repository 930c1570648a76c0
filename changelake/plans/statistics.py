"""Queries that compute and publish order statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.money import sum_double_amounts
from changelake.jobs import daily_stats
from changelake.operators import marts, sketches, statistics
from changelake.operators.keyed import union_all
from changelake.operators.state import current_orders
from changelake.plans.calendar import DUMPED_AT
from changelake.schemas import MONEY_TOTAL
from changelake.sources.exports import ITEM_TOPIC, PRODUCT_TOPIC, ExportReader
from changelake.storage.layouts import BY_ORDER_DAY, BY_STATS_DAY
from changelake.storage.warehouse import DAILY_STATS, Warehouse

CUSTOMER_SPANS = (1, 7, 30)


def daily_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return statistics by order day and status, computed over the full change log."""
    stats_table = Warehouse.scratch(spark).daily_stats()
    daily_stats.publish(ExportReader(spark, data_dir).table("order_log"), stats_table)
    return stats_table.rows()


def write_hidden_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and its statistics with hidden day partitioning; return row counts and amounts per partition."""
    changes = ExportReader(spark, data_dir).table("order_log").drop("log_id")
    warehouse = Warehouse.scratch(spark)
    warehouse.table("orders", BY_ORDER_DAY.hidden()).prepare(changes.schema)
    warehouse.table(DAILY_STATS, BY_STATS_DAY.hidden()).prepare(
        statistics.daily_order_stats(changes).schema
    )

    orders_table = warehouse.open("orders")
    stats_table = warehouse.open(DAILY_STATS)
    orders_table.append(changes)
    for _ in range(2):
        daily_stats.publish(orders_table.read(), stats_table)
    return union_all(
        table.stored()
        .groupBy(
            F.lit(table.short_name).alias("table_name"),
            F.col(table.layout.column).alias("partition_day"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.col(amount_col).cast(MONEY_TOTAL))
            .cast(MONEY_TOTAL)
            .alias("amount"),
        )
        for table, amount_col in [
            (orders_table, "total_amount"),
            (stats_table, "total_revenue"),
        ]
    )


def daily_stats_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics over current orders, so updates and deletes are not counted as orders."""
    log_df = ExportReader(spark, data_dir).table("order_log")
    return statistics.daily_order_stats(current_orders(log_df, statistics.STATS_FIELDS))


def quality_gated_publish(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Publish the days that pass data quality checks; return each day's check result and published totals."""
    log_df = ExportReader(spark, data_dir).table("order_log")
    warehouse = Warehouse.scratch(spark)
    stats_table = warehouse.daily_stats()
    checks = daily_stats.publish_validated(
        log_df, stats_table, warehouse.table(daily_stats.QUARANTINED_DAYS), now
    )
    published_totals = (
        stats_table.read()
        .groupBy("stats_day")
        .agg(
            F.count("*").alias("stats_rows"),
            sum_double_amounts(F.col("total_revenue")).alias("published_revenue"),
        )
    )
    return (
        checks.join(published_totals, F.equal_null("order_day", "stats_day"), "left")
        .drop("stats_day")
        .fillna(0)
    )


def source_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source order count and revenue as control totals for a load."""
    return statistics.order_totals(ExportReader(spark, data_dir).table("shop_orders"))


def order_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up source orders by day, by month and overall, both per status and across all statuses."""
    return statistics.rollup_order_stats(
        ExportReader(spark, data_dir).table("shop_orders")
    )


def order_details_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return denormalized orders with customer details and line item aggregates."""
    reader = ExportReader(spark, data_dir)
    table = Warehouse.scratch(spark).table("order_details", BY_ORDER_DAY)
    sources = ("shop_orders", "shop_customers", "shop_order_items", "shop_products")
    table.overwrite(marts.order_details(*[reader.table(name) for name in sources]))
    return table.rows()


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue by day and product category."""
    reader = ExportReader(spark, data_dir)
    return marts.daily_category_revenue(
        reader.table("shop_order_items"),
        reader.table("shop_orders"),
        reader.table("shop_products"),
    )


def item_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each captured order item to the catalog price as of its creation time."""
    reader = ExportReader(spark, data_dir)
    item_messages = reader.shop_topic(ITEM_TOPIC)
    product_messages = reader.shop_topic(PRODUCT_TOPIC)
    return marts.item_prices_as_of(
        item_messages, product_messages, reader.table("shop_products")
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over rolling 1-, 7- and 30-day windows from stored daily sketches."""
    table = Warehouse.scratch(spark).table("customer_sketches")
    table.overwrite(
        sketches.daily_customer_sketches(
            ExportReader(spark, data_dir).table("order_log")
        )
    )
    return sketches.estimate_rolling_customers(table.read(), CUSTOMER_SPANS)
