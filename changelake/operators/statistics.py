"""Order statistics: daily aggregates by status, rollups and control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import sum_double_amounts, sum_decimal_amounts
from changelake.functions.times import DAY, period_start, utc_day
from changelake.schemas import MONEY_TOTAL

STATS_FIELDS = ("customer_id", "order_date", "status", "total_amount")


def daily_order_stats(orders: DataFrame, customers: Column | None = None) -> DataFrame:
    """Compute the row count, revenue, average order value and distinct customers per UTC order day and status.

    Every row is counted, so on a change log an updated order is counted once per change; pass
    ``state.current_orders`` to count it once. The distinct customer count is exact and distributed
    across tasks by customer, unless ``customers`` overrides it with another aggregate expression.
    """
    revenue = sum_double_amounts(F.col("total_amount"))
    return orders.groupBy(period_start("order_date", DAY).alias("date"), "status").agg(
        F.count("*").alias("order_count"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue, F.count("total_amount")).alias("avg_order_value"),
        (F.count_distinct("customer_id") if customers is None else customers).alias(
            "unique_customers"
        ),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Return one row of control totals: the order count, and revenue as a decimal and a formatted string."""
    totals = orders.agg(
        F.count("*").alias("total_orders"),
        sum_decimal_amounts("total_amount").alias("total_revenue"),
    )
    return totals.withColumn("revenue_text", F.format_number("total_revenue", 2))


def rollup_order_stats(orders: DataFrame) -> DataFrame:
    """Roll up order statistics at daily, monthly and overall grain, both per status and across all statuses."""
    day = utc_day("order_date")
    grouping_sets = [
        (*period, *status)
        for period in (["day"], ["month"], [])
        for status in (["status"], [])
    ]
    grain = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    revenue = F.sum("total_amount")
    return (
        orders.select(
            day.alias("day"),
            F.trunc(day, "month").alias("month"),
            "status",
            "customer_id",
            "total_amount",
        )
        .groupingSets(grouping_sets, "day", "month", "status")
        .agg(
            grain.alias("grain"),
            F.coalesce("day", "month").alias("period_start"),
            (F.grouping("status") == 1).alias("all_statuses"),
            F.count("*").alias("order_count"),
            revenue.cast(MONEY_TOTAL).alias("total_revenue"),
            F.try_divide(revenue.cast("double"), F.count("total_amount")).alias(
                "avg_order_value"
            ),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .select(
            "grain",
            "period_start",
            "all_statuses",
            "status",
            "order_count",
            "total_revenue",
            "avg_order_value",
            "unique_customers",
        )
    )
