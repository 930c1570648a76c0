"""Reconciliation of source database orders against the lake's current state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import sum_decimal_amounts
from changelake.functions.times import SECOND, period_start, utc_day
from changelake.functions.values import differing_fields
from changelake.operators.keyed import union_all
from changelake.operators.state import current_orders, snapshot_rows
from changelake.schemas import DELETE, MONEY_TOTAL, ORDER_FIELDS


def compare_daily_totals(source: DataFrame, log: DataFrame) -> DataFrame:
    """Compare order counts and revenue between the source and the lake for each order day."""
    orders_by_side = {
        "source": source,
        "lake": current_orders(log, ("order_date", "total_amount")),
    }
    day = utc_day("order_date").alias("order_day")
    amount = F.col("total_amount").try_cast(MONEY_TOTAL).alias("amount")
    side = F.col("side")
    return (
        union_all(
            orders.select(day, amount, F.lit(name).alias("side"))
            for name, orders in orders_by_side.items()
        )
        .groupBy("order_day")
        .agg(
            *[
                F.count_if(side == name).alias(f"{name}_orders")
                for name in orders_by_side
            ],
            *[
                sum_decimal_amounts(F.when(side == name, F.col("amount"))).alias(
                    f"{name}_revenue"
                )
                for name in orders_by_side
            ],
        )
        .withColumn(
            "matches",
            F.expr("source_orders = lake_orders AND source_revenue = lake_revenue"),
        )
    )


def compare_rows(source: DataFrame, log: DataFrame) -> DataFrame:
    """Find orders that are missing from either side or differ at the log's precision (seconds and cents)."""
    mismatched_fields = differing_fields(F.col("source"), F.col("lake"), ORDER_FIELDS)
    mismatch_type = (
        F.when(F.col("lake").isNull(), "missing_in_lake")
        .when(F.col("source").isNull(), "missing_in_source")
        .when(mismatched_fields != "", "different")
    )
    return (
        _normalize_for_comparison(source, "source")
        .join(
            _normalize_for_comparison(current_orders(log), "lake"), "order_id", "full"
        )
        .select(
            "order_id",
            mismatch_type.alias("problem"),
            F.when(mismatch_type == "different", mismatched_fields).alias("differing"),
        )
        .where(F.col("problem").isNotNull())
    )


def build_corrections(
    source: DataFrame, snapshot_time: datetime, log: DataFrame
) -> DataFrame:
    """Build log rows that compensate for lost changes: snapshot reads for wrong or missing orders, deletes for extras.

    Orders that have changed since the ``source`` snapshot are skipped because the lake has newer data.
    """
    event_time = period_start(F.lit(snapshot_time), SECOND)
    changed_order_ids = (
        log.where(F.col("event_time") >= event_time).select("order_id").distinct()
    )
    return (
        compare_rows(source, log)
        .select("order_id")
        .join(changed_order_ids, "order_id", "left_anti")
        .join(snapshot_rows(source, snapshot_time), "order_id", "left")
        .withColumns(
            {
                "operation": F.coalesce("operation", F.lit(DELETE)),
                "event_time": event_time,
            }
        )
    )


def _normalize_for_comparison(orders: DataFrame, alias: str) -> DataFrame:
    normalized_columns = {
        "order_date": period_start("order_date", SECOND),
        "total_amount": F.col("total_amount").try_cast(MONEY_TOTAL),
    }
    return orders.withColumns(normalized_columns).select(
        "order_id", F.struct(*ORDER_FIELDS).alias(alias)
    )
