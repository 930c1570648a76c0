"""Queries for data quality checks, constraint validation and source reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs.scheduled import report_quality
from changelake.operators import constraints, intake, quality, reconcile
from changelake.operators.keyed import union_all
from changelake.plans.calendar import DUMPED_AT
from changelake.schemas import CREATE
from changelake.sources.exports import ExportReader

PRIMARY_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_items": "order_item_id",
    "customer_intake": "customer_id",
}
REQUIRED_ORDER_FIELDS = ("customer_id", "total_amount")
REQUIRED_FIELDS = {
    "customer_intake": ("email",),
    "shop_products": ("product_name",),
    "shop_order_items": ("quantity",),
    "shop_orders": REQUIRED_ORDER_FIELDS,
}
# Rule name -> (child table, child row ID column, parent table, join key).
FOREIGN_KEYS = {
    "order_customer": ("shop_orders", "order_id", "shop_customers", "customer_id"),
    "item_order": ("shop_order_items", "order_item_id", "shop_orders", "order_id"),
    "item_product": (
        "shop_order_items",
        "order_item_id",
        "shop_products",
        "product_id",
    ),
}


def order_quality_report(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Compute the change log's five data quality metrics, with a warning flag on each failed check."""
    return report_quality(ExportReader(spark, data_dir).table("order_log"), now)


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that trigger the duplicate warning."""
    return quality.duplicate_keys(ExportReader(spark, data_dir).table("order_log"))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each change log column: null count, distinct count, value range and maximum length."""
    return quality.column_statistics(ExportReader(spark, data_dir).table("order_log"))


def check_change_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change log rows whose operation is invalid given the order's previous operation."""
    return quality.impossible_sequences(
        ExportReader(spark, data_dir).table("order_log")
    )


def check_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose before image differs from the previous after image, indicating a lost change."""
    return quality.lost_updates(ExportReader(spark, data_dir).table("order_topic"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's primary key is non-null and unique. For the change log, only creates are checked."""
    reader = ExportReader(spark, data_dir)
    checks = [
        constraints.check_primary_key(name, reader.table(name), key)
        for name, key in PRIMARY_KEYS.items()
    ]
    creates_df = reader.table("order_log").where(F.col("operation") == CREATE)
    return union_all(
        [*checks, constraints.check_primary_key("order_log", creates_df, "order_id")]
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that would violate uniqueness if the pending accounts were added to the existing customers."""
    reader = ExportReader(spark, data_dir)
    return constraints.find_unique_violations(
        reader.table("shop_customers"), reader.table("customer_intake"), "email"
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    reader = ExportReader(spark, data_dir)
    checks = [
        constraints.check_not_null(name, reader.table(name), cols)
        for name, cols in REQUIRED_FIELDS.items()
    ]
    payloads_df = intake.extract_payload_fields(
        reader.table("order_intake"), *REQUIRED_ORDER_FIELDS
    )
    return union_all(
        [
            *checks,
            constraints.check_not_null(
                "order_intake", payloads_df, REQUIRED_ORDER_FIELDS
            ),
        ]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and line items that reference a nonexistent customer, order or product."""
    reader = ExportReader(spark, data_dir)
    return union_all(
        constraints.check_foreign_key(
            rule, reader.table(child), row_id, reader.table(parent), join_key
        )
        for rule, (child, row_id, parent, join_key) in FOREIGN_KEYS.items()
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns against the maximum lengths declared in the database schema."""
    reader = ExportReader(spark, data_dir)
    payloads_df = intake.extract_payload_fields(
        reader.table("order_intake"), *constraints.ORDER_MAX_LENGTHS
    )
    return union_all(
        [
            constraints.check_lengths(
                "customer_intake",
                reader.table("customer_intake"),
                constraints.CUSTOMER_MAX_LENGTHS,
            ),
            constraints.check_lengths(
                "shop_products",
                reader.table("shop_products"),
                constraints.PRODUCT_MAX_LENGTHS,
            ),
            constraints.check_lengths(
                "order_intake", payloads_df, constraints.ORDER_MAX_LENGTHS
            ),
        ]
    )


def check_decimal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming amounts that the target decimal column cannot represent exactly."""
    return intake.find_inexact_amounts(
        ExportReader(spark, data_dir).table("order_intake")
    )


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not reconcile with their line items."""
    reader = ExportReader(spark, data_dir)
    return constraints.find_unreconciled_orders(
        reader.table("shop_orders"), reader.table("shop_order_items")
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order counts and revenue between the source export and the lake."""
    reader = ExportReader(spark, data_dir)
    return reconcile.compare_daily_totals(
        reader.table("shop_orders"), reader.table("order_log")
    )


def reconcile_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the source export and the lake, and list the mismatched columns."""
    reader = ExportReader(spark, data_dir)
    return reconcile.compare_rows(
        reader.table("shop_orders"), reader.table("order_log")
    )
