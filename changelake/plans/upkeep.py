"""Maintenance queries that write a table, delete rows from it or inspect it, and return the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.money import sum_decimal_amounts
from changelake.jobs import retention
from changelake.operators.keyed import union_all
from changelake.operators.reports import create_literal_df
from changelake.operators.topics import message_counts
from changelake.plans.calendar import DUMPED_AT, EXPORTED_AT
from changelake.schemas import BIGINT, INT, MONEY_TOTAL, TOPIC_PARTITION, build_struct
from changelake.session import run_concurrently
from changelake.sources.exports import (
    ALL_DUMPS,
    CUSTOMER_TOPIC,
    DATA_DUMPS,
    ExportReader,
)
from changelake.storage import maintenance
from changelake.storage.edits import delete_where
from changelake.storage.layouts import BY_ARRIVAL_DAY, BY_ORDER_BLOCK
from changelake.storage.table import Table
from changelake.storage.warehouse import Warehouse

HISTORY_HORIZON = EXPORTED_AT - retention.DATA_RETENTION
# A test database keeps only its three seeded orders.
TEST_DATA = "order_id > 3"
CLEANUP_CONDITIONS = ("status = 'cancelled'", TEST_DATA, TEST_DATA)
_DELETE_FIGURES = build_struct(
    delete_number=INT,
    deleted_rows=BIGINT,
    remaining_rows=BIGINT,
    remaining_amount=MONEY_TOTAL,
)


def delete_orders_by_predicate(
    spark: SparkSession, data_dir: str, conditions: Sequence[str] = CLEANUP_CONDITIONS
) -> DataFrame:
    """Apply each delete predicate in turn to a copy of the orders; report deleted row counts and remaining totals."""
    table = Warehouse.scratch(spark).table("orders", BY_ORDER_BLOCK)
    table.append(ExportReader(spark, data_dir).table("shop_orders"))
    metrics = []
    for number, condition in enumerate(conditions, start=1):
        deleted = delete_where(table, condition).removed
        metrics.append(
            (
                number,
                deleted,
                *table.read()
                .agg(F.count("*"), sum_decimal_amounts("total_amount"))
                .first(),
            )
        )
    return create_literal_df(spark, metrics, _DELETE_FIGURES)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log after erasing the orders of deleted customers."""
    reader = ExportReader(spark, data_dir)
    log_table = _create_log_table(reader)
    retention.erase_deleted_customers(reader.shop_topic(CUSTOMER_TOPIC), log_table)
    return log_table.rows()


def change_log_retention(
    spark: SparkSession, data_dir: str, horizon: datetime = HISTORY_HORIZON
) -> DataFrame:
    """Retain changes since ``horizon`` (the last week by default), plus each order's state at that cutoff."""
    log_table = _create_log_table(ExportReader(spark, data_dir))
    retention.trim_change_log(log_table, horizon)
    return log_table.rows()


def remove_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with replayed changes deduplicated."""
    deduplicated_table = Warehouse.scratch(spark).change_log()
    retention.deduplicate_change_log(
        ExportReader(spark, data_dir).table("order_log"), deduplicated_table
    )
    return deduplicated_table.rows()


def topic_retention(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Apply retention to a stored copy of the topics and count expired and retained messages per partition."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def store_and_expire(
        table_name: str, messages: DataFrame, retention_period: timedelta
    ) -> DataFrame:
        table = warehouse.table(table_name, BY_ARRIVAL_DAY)
        table.append(messages)
        retention.expire_messages(table, now, retention_period)
        return table.rows()

    retained_dfs = run_concurrently(
        spark,
        lambda: store_and_expire(
            "data_messages", reader.messages(*DATA_DUMPS), retention.DATA_RETENTION
        ),
        lambda: store_and_expire(
            "error_messages", reader.table("dead_letters"), retention.ERROR_RETENTION
        ),
    )
    before_df = message_counts(reader.messages(*ALL_DUMPS)).select(
        *TOPIC_PARTITION, F.col("message_count").alias("before")
    )
    retained_count = F.zeroifnull("message_count")
    return before_df.join(
        message_counts(union_all(retained_dfs)), list(TOPIC_PARTITION), "left"
    ).select(
        *TOPIC_PARTITION,
        (F.col("before") - retained_count).alias("expired_messages"),
        retained_count.alias("kept_messages"),
        F.col("first_offset").alias("first_kept_offset"),
        F.col("first_time").alias("oldest_kept_time"),
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change log's data files to identify compaction candidates."""
    return maintenance.list_data_files(_create_log_table(ExportReader(spark, data_dir)))


def _create_log_table(data: ExportReader) -> Table:
    log_table = Warehouse.scratch(data.spark).change_log()
    log_table.append(data.table("order_log"))
    return log_table
