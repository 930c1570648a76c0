"""Queries over pending customer and order insert requests."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs.intake import (
    ACCEPTED_ORDERS,
    REJECTED_ORDERS,
    insert_customers,
    insert_rows,
    load_orders,
    insert_synthetic_orders,
)
from changelake.jobs.merges import open_replica_table
from changelake.operators import components, conflicts, intake
from changelake.operators.keyed import union_all
from changelake.plans.calendar import DUMPED_AT, EXPORTED_AT
from changelake.schemas import (
    CAPTURED_CUSTOMERS,
    CAPTURED_ITEMS,
    CAPTURED_PRODUCTS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
)
from changelake.session import run_concurrently
from changelake.sources.exports import ExportReader
from changelake.storage.layouts import BY_CUSTOMER_BLOCK, BY_ORDER_BLOCK
from changelake.storage.warehouse import Warehouse


def insert_customers_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending customers with new IDs and return the resulting customer table."""
    reader = ExportReader(spark, data_dir)
    customers = Warehouse.scratch(spark).table("customers", BY_CUSTOMER_BLOCK)
    customers.append(reader.table("shop_customers"))
    insert_customers(reader.table("customer_intake"), customers)
    return customers.read().select("customer_id", *CUSTOMER_FIELDS, "request_id")


def insert_customers_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending customer's insert outcome under unique constraints on both ID and email."""
    reader = ExportReader(spark, data_dir)
    return conflicts.resolve_insert_conflicts(
        reader.table("shop_customers"), reader.table("customer_intake")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared emails or phone numbers."""
    return components.resolve_identities(
        ExportReader(spark, data_dir).table("shop_customers")
    )


def apply_order_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parseable order requests with the table's column defaults applied."""
    orders_df = intake.with_order_columns(
        ExportReader(spark, data_dir).table("order_intake")
    )
    return orders_df.where("is_readable").select(
        "request_id", *ORDER_FIELDS, "created_at", "updated_at"
    )


def insert_with_table_defaults(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Insert customers, products and order items with column defaults and return the stored stock and timestamps."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers, products, items = (
        open_replica_table(spec, warehouse)
        for spec in (CAPTURED_CUSTOMERS, CAPTURED_PRODUCTS, CAPTURED_ITEMS)
    )
    run_concurrently(
        spark,
        partial(
            insert_rows,
            reader.table("customer_intake").distinct(),
            customers,
            CAPTURED_CUSTOMERS,
            "received_at",
        ),
        partial(
            insert_rows,
            reader.table("shop_products"),
            products,
            CAPTURED_PRODUCTS,
            now,
            nulls_left_out=True,
        ),
        partial(
            insert_rows,
            reader.table("shop_order_items"),
            items,
            CAPTURED_ITEMS,
            now,
            nulls_left_out=True,
        ),
    )
    inserted_df = union_all(
        table.read().withColumns(
            {"table_name": F.lit(spec.name), "source_id": F.col(id_col)}
        )
        for spec, table, id_col in [
            (CAPTURED_CUSTOMERS, customers, "request_id"),
            (CAPTURED_PRODUCTS, products, "product_id"),
            (CAPTURED_ITEMS, items, "order_item_id"),
        ]
    )
    return inserted_df.select(
        "table_name", "source_id", "stock_quantity", "created_at", "updated_at"
    )


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive order IDs to pending requests."""
    reader = ExportReader(spark, data_dir)
    requests_df = reader.table("order_intake").select("request_id", "received_at")
    return intake.assign_ids(requests_df, reader.table("shop_orders"), "order_id")


def validated_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order requests and return their validation results from the accepted and rejected tables."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    accepted = warehouse.table(ACCEPTED_ORDERS)
    rejected = warehouse.table(REJECTED_ORDERS)
    load_orders(
        reader.table("order_intake"), reader.table("shop_customers"), accepted, rejected
    )
    results_df = union_all(
        [accepted.read().withColumn("verdict", F.lit(intake.ACCEPTED)), rejected.read()]
    )
    return results_df.select(
        "request_id", "verdict", "customer_id", "total_amount", "status"
    )


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one synthetic smoke-test order per customer into a copy of the orders table and return the new rows."""
    reader = ExportReader(spark, data_dir)
    orders = Warehouse.scratch(spark).table("orders", BY_ORDER_BLOCK)
    orders.append(reader.table("shop_orders"))
    return insert_synthetic_orders(reader.table("shop_customers"), orders, EXPORTED_AT)
