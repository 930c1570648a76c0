"""Queries that decode messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import envelopes, flat_rows, history, topics
from changelake.operators.keyed import union_all
from changelake.schemas import CAPTURED_ORDERS, FLAT_ORDER, ORDER_IMAGE
from changelake.sources.exports import ExportReader


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate order envelopes, with typed before and after images and millisecond timestamps."""
    return (
        envelopes.decode_envelopes(ExportReader(spark, data_dir).table("order_topic"))
        .drop("topic")
        .distinct()
    )


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the order topic into deduplicated after images and tombstones."""
    return (
        envelopes.unwrap(ExportReader(spark, data_dir).table("order_topic"))
        .drop("topic")
        .distinct()
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the fields changed by each order update."""
    return (
        history.changed_columns(ExportReader(spark, data_dir).table("order_topic"))
        .drop("topic")
        .distinct()
    )


def decode_connector_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the exact amount and timestamps of each flat order message, regardless of connector encoding."""
    return (
        flat_rows.decode_encodings(
            ExportReader(spark, data_dir).table("order_flat_topic")
        )
        .drop("topic")
        .distinct()
    )


def current_orders_from_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders in the flat topic, excluding those whose latest message is a tombstone."""
    table_spec = CAPTURED_ORDERS.only(
        "customer_id", "status", "total_amount", "shipping_address"
    )
    latest_df = flat_rows.get_latest_changes(
        ExportReader(spark, data_dir).table("order_flat_topic"), table_spec
    )
    return latest_df.where(~F.col("is_delete")).select(
        *table_spec.schema.names, "msg_time"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in both order topics against their declared schemas."""
    reader = ExportReader(spark, data_dir)
    return union_all(
        [
            topics.schema_drift(
                reader.table("order_topic"), ORDER_IMAGE.names, inside="after"
            ),
            topics.schema_drift(reader.table("order_flat_topic"), FLAT_ORDER.names),
        ]
    )
