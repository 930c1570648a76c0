"""Queries that run a batch load or merge and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.jobs import change_loads, flat_loads, merges
from changelake.operators.reports import describe_schema, create_literal_df
from changelake.plans.calendar import EXPORTED_AT
from changelake.schemas import (
    ARCHIVED_ORDER,
    BIGINT,
    BOOLEAN,
    CAPTURED_ITEMS,
    CAPTURED_PRODUCTS,
    DOUBLE,
    FLAT_ORDER,
    INT,
    ORDER_FIELDS,
    STRING,
    TIMESTAMP,
    CapturedTable,
    extend_schema,
    build_struct,
)
from changelake.sources.exports import (
    CUSTOMER_TOPIC,
    ITEM_TOPIC,
    PRODUCT_TOPIC,
    ExportReader,
)
from changelake.storage import folders
from changelake.storage.warehouse import Warehouse

ARCHIVE_GROUP = "archiver"


def batch_orders_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flat orders table after two loads, the second overwriting the first."""
    source = ExportReader(spark, data_dir).source("order_flat_topic")
    warehouse = Warehouse.scratch(spark)
    flat_loads.load_table(source, warehouse)
    flat_loads.load_table(source, warehouse)
    return warehouse.table(flat_loads.FLAT_ORDERS).read()


def batch_orders_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flat orders to a Parquet folder and read them back."""
    source = ExportReader(spark, data_dir).source("order_flat_topic")
    folder = Warehouse.scratch(spark).folder("export")
    flat_loads.export_folder(spark, source, folder)
    return _read_folder(
        spark,
        folder,
        extend_schema(FLAT_ORDER, total_amount=DOUBLE, processed_time=TIMESTAMP),
    )


def batch_orders_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all flat order messages, including unparseable ones, to the archive and return its contents."""
    source = ExportReader(spark, data_dir).source("order_flat_topic")
    warehouse = Warehouse.scratch(spark)
    flat_loads.archive_messages(source, warehouse)
    schema = extend_schema(ARCHIVED_ORDER, kafka_timestamp=TIMESTAMP, topic=STRING)
    return _read_folder(spark, warehouse.folder(flat_loads.ARCHIVE), schema)


def archive_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name, data type and non-null count of each column in the archive files."""
    archive_df = batch_orders_to_archive(spark, data_dir)
    files = archive_df.inputFiles()
    return describe_schema(
        spark.read.parquet(*files, mergeSchema=True) if files else archive_df
    )


def batch_read_from_bookmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat order messages loaded when the archiver resumes from its committed offsets."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    offsets_table = warehouse.table("bookmarks")
    folder = warehouse.folder("loaded")
    offsets_table.append(reader.table("consumer_commits"))
    flat_loads.load_from_saved_offsets(
        reader.source("order_flat_topic"), offsets_table, ARCHIVE_GROUP, folder
    )
    output_schema = build_struct(
        msg_partition=INT,
        msg_offset=BIGINT,
        msg_time=TIMESTAMP,
        order_id=BIGINT,
        status=STRING,
        is_tombstone=BOOLEAN,
    )
    return _read_folder(spark, folder, output_schema)


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log bootstrapped from a snapshot of the exported orders, followed by the topic's changes."""
    reader = ExportReader(spark, data_dir)
    log = Warehouse.scratch(spark).change_log()
    change_loads.bootstrap_from_snapshot(
        reader.table("shop_orders"), EXPORTED_AT, reader.table("order_topic"), log
    )
    return log.read().select(
        "order_id", *ORDER_FIELDS, "operation", "event_time", "origin"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order messages quarantined during the load, with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    change_loads.load_with_quarantine(
        ExportReader(spark, data_dir).table("order_topic"), warehouse
    )
    return change_loads.open_quarantine_table(warehouse).rows()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters and return the recovered changes appended to the change log."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    log = warehouse.change_log()
    log.append(reader.table("order_log"))
    unrecoverable_table = warehouse.table(change_loads.UNRECOVERABLE_DEAD_LETTERS)
    appended_df = change_loads.replay_dead_letters(
        reader.table("dead_letters"), log, unrecoverable_table
    )
    return appended_df.select(
        "msg_partition",
        "msg_offset",
        "order_id",
        *ORDER_FIELDS,
        "operation",
        "event_time",
    )


def repair_log_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change log's current orders with the source export and return the appended rows."""
    reader = ExportReader(spark, data_dir)
    log = Warehouse.scratch(spark).change_log()
    log.append(reader.table("order_log"))
    return change_loads.repair_from_snapshot(
        reader.table("shop_orders"), EXPORTED_AT, log
    )


def merge_changes_into_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's inserts, updates and deletes into a copy of the exported orders and return the result."""
    reader = ExportReader(spark, data_dir)
    orders = merges.copy_orders(reader.table("shop_orders"), Warehouse.scratch(spark))
    merges.merge_order_changes(reader.table("order_topic"), orders)
    return orders.rows()


def merge_changes_into_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's upserts and tombstones into a copy of the exported products and return the result."""
    return _merge_changes_into_export(
        ExportReader(spark, data_dir), "shop_products", PRODUCT_TOPIC, CAPTURED_PRODUCTS
    )


def merge_changes_into_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's upserts and tombstones into a copy of the exported order items and return the result."""
    return _merge_changes_into_export(
        ExportReader(spark, data_dir), "shop_order_items", ITEM_TOPIC, CAPTURED_ITEMS
    )


def merge_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the export and the customer topic."""
    reader = ExportReader(spark, data_dir)
    messages_df = reader.shop_topic(CUSTOMER_TOPIC)
    return merges.merge_customer_history(
        messages_df, Warehouse.scratch(spark), reader.table("shop_customers")
    ).rows()


def _merge_changes_into_export(
    data: ExportReader, export: str, topic: str, spec: CapturedTable
) -> DataFrame:
    replica = merges.open_replica_table(spec, Warehouse.scratch(data.spark))
    replica.append(data.table(export))
    merges.merge_row_changes(data.shop_topic(topic), replica, spec)
    return replica.rows()


def _read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it is missing because the load wrote nothing."""
    if not folders.exists(spark, folder):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder)
