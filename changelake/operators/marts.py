"""Data marts built by joining the four CDC source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import sum_decimal_amounts
from changelake.functions.times import utc_day
from changelake.operators.flat_rows import parse_row_changes
from changelake.operators.keyed import skew_aware_join, first_per_key
from changelake.operators.timeline import as_of_join_max
from changelake.schemas import ARRIVAL_ORDER, CAPTURED_ITEMS, CAPTURED_PRODUCTS


def order_details(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order with the customer's email, line item totals and the highest-subtotal item's product."""
    sort_key = F.struct(F.col("subtotal").isNull(), -F.col("subtotal"), "order_item_id")
    item_totals = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("quantity").alias("units"),
            sum_decimal_amounts("subtotal").alias("items_total"),
            F.min_by("product_id", sort_key).alias("product_id"),
        )
    )
    catalog = products.select("product_id", "product_name", "category")
    item_totals = skew_aware_join(
        item_totals, catalog, ["product_id"], "left", costly_rows=True
    )
    orders = skew_aware_join(
        orders, customers.select("customer_id", "email"), ["customer_id"], "left"
    )
    return orders.join(item_totals, "order_id", "left").select(
        "order_id",
        "order_date",
        "status",
        "total_amount",
        "customer_id",
        "email",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("item_count", "units", "items_total")
        ],
        F.col("product_name").alias("top_product_name"),
        F.col("category").alias("top_category"),
    )


def daily_category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct customers, units and revenue by order day and product category."""
    # Pre-aggregate line items by order and category so that a very large order can't skew the join.
    order_category_totals = (
        skew_aware_join(
            items, products.select("product_id", "category"), ["product_id"], "left"
        )
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    return (
        order_category_totals.join(
            orders.select(
                "order_id", "customer_id", utc_day("order_date").alias("order_day")
            ),
            "order_id",
        )
        .groupBy("order_day", "category")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("units").alias("units"),
            sum_decimal_amounts("revenue").alias("revenue"),
        )
    )


def item_prices_as_of(
    item_messages: DataFrame, product_messages: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each captured line item with the catalog price as of its creation time.

    Uses the product's latest change at or before that time, falling back to the exported price if there is none.
    """
    items = parse_row_changes(
        item_messages, CAPTURED_ITEMS.only("product_id", "created_at", "unit_price")
    )
    items = first_per_key(
        items.where(~F.col("is_delete")).drop("topic", "is_delete"),
        ["order_item_id"],
        ARRIVAL_ORDER,
    )
    price_changes = (
        parse_row_changes(
            product_messages, CAPTURED_PRODUCTS.only("price", "updated_at")
        )
        .withColumn(
            "change", F.struct("updated_at", "msg_partition", "msg_offset", "price")
        )
        .withColumnRenamed("updated_at", "created_at")
    )
    priced_items = as_of_join_max(
        items.drop(*ARRIVAL_ORDER),
        price_changes,
        ["product_id"],
        "created_at",
        "change",
    )
    exported_prices = products.select("product_id", F.struct("price").alias("export"))
    change, export = F.col("change"), F.col("export")
    return skew_aware_join(
        priced_items, exported_prices, ["product_id"], "left", costly_rows=True
    ).select(
        "order_item_id",
        "product_id",
        "created_at",
        "unit_price",
        F.when(change.isNotNull(), change["price"])
        .otherwise(export["price"])
        .alias("list_price"),
        F.when(change.isNotNull(), "change")
        .when(export.isNotNull(), "export")
        .alias("price_source"),
    )
