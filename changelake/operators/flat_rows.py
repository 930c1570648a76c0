"""Decode flat CDC messages, where the value is the row after the change and deletes appear only as tombstones."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from changelake.functions.money import (
    amount_encoding,
    from_decimal_text,
    from_number_text,
    parse_amount,
)
from changelake.functions.times import from_epoch_millis, parse_instant
from changelake.operators.json_objects import parse_object
from changelake.operators.keyed import last_per_key
from changelake.schemas import (
    ARCHIVED_ORDER,
    ARRIVAL_ORDER,
    BIGINT,
    FLAT_ORDER,
    MESSAGE_ID,
    STRING,
    TIMESTAMP,
    CapturedTable,
    build_struct,
    select_fields,
)

_ORDER_TIME_FIELDS = ("order_date", "created_at", "updated_at")


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse messages that have an order id, casting the amount to double and leaving timestamps as raw strings."""
    return (
        parse_object(messages, F.col("msg_value"), FLAT_ORDER)
        .select("doc.*")
        .where(F.col("order_id").isNotNull())
        .withColumns(
            {
                "total_amount": from_number_text(F.col("total_amount")),
                "processed_time": F.current_timestamp(),
            }
        )
    )


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Return the raw fields, broker timestamp and topic of every message, including malformed ones."""
    parsed = parse_object(messages, F.col("msg_value"), ARCHIVED_ORDER)
    return parsed.select("doc.*", F.col("msg_time").alias("kafka_timestamp"), "topic")


def decode_encodings(messages: DataFrame) -> DataFrame:
    """Decode each order message's exact amount and timestamps from any of the connector's encodings."""
    amount = F.col("doc.total_amount")
    return (
        parse_object(
            messages,
            F.col("msg_value"),
            select_fields(FLAT_ORDER, "order_id", "total_amount", *_ORDER_TIME_FIELDS),
        )
        .where(F.col("doc.order_id").isNotNull())
        .select(
            *MESSAGE_ID,
            "doc.order_id",
            parse_amount(amount, DecimalType(12, 2)).alias("total_amount"),
            amount_encoding(amount).alias("amount_encoding"),
            *[
                parse_instant(F.col("doc")[name]).alias(name)
                for name in _ORDER_TIME_FIELDS
            ],
        )
    )


def with_raw_fields(
    messages: DataFrame, tables: Sequence[CapturedTable], any_encoding: bool = False
) -> DataFrame:
    """Add ``is_delete`` and ``doc``: the raw fields of all ``tables``, parsed from the key if the value is null.

    Amounts are decimal strings and timestamps are epoch milliseconds. Set ``any_encoding`` to also accept
    base64 amounts, epoch microseconds and ISO timestamps.
    """
    wire_types: dict[str, DataType] = {}
    for field in chain.from_iterable(table.schema for table in tables):
        wire_type = _wire_type(field.dataType, any_encoding)
        if wire_types.setdefault(field.name, wire_type) != wire_type:
            raise ValueError(
                f"the tables disagree on the type of {field.name}, so they can't be decoded together"
            )
    parsed = parse_object(
        messages, F.coalesce("msg_value", "msg_key"), build_struct(**wire_types)
    )
    return parsed.withColumn("is_delete", F.isnull("msg_value"))


def typed_columns(table: CapturedTable, any_encoding: bool = False) -> list[Column]:
    """Build a table's typed columns from ``with_raw_fields`` output. Tombstones populate only the primary key."""
    doc, has_value = F.col("doc"), ~F.col("is_delete")
    columns = {
        field.name: _cast_raw_field(
            F.when(has_value, doc[field.name]), field.dataType, any_encoding
        )
        for field in table.schema
    } | {table.key: doc[table.key]}
    return [value.alias(name) for name, value in columns.items()]


def parse_row_changes(messages: DataFrame, table: CapturedTable) -> DataFrame:
    """Return the position, arrival time, table columns and ``is_delete`` of each message with a valid primary key."""
    changes = with_raw_fields(messages, [table]).select(
        *MESSAGE_ID, "msg_time", *typed_columns(table), "is_delete"
    )
    return changes.where(F.isnotnull(table.key))


def get_latest_changes(messages: DataFrame, table: CapturedTable) -> DataFrame:
    """Return the latest change per primary key by arrival order. Deleted rows are flagged with ``is_delete``."""
    return last_per_key(
        parse_row_changes(messages, table).drop("topic"), [table.key], ARRIVAL_ORDER
    )


def is_table_topic(table: CapturedTable) -> Column:
    """Check whether the last dot-separated segment of a message's topic matches the table name."""
    return F.substring_index("topic", ".", -1) == table.name


def filter_table_messages(messages: DataFrame, table: CapturedTable) -> DataFrame:
    """Keep the messages whose topic belongs to ``table``."""
    return messages.where(is_table_topic(table))


def _wire_type(data_type: DataType, any_encoding: bool) -> DataType:
    if data_type == TIMESTAMP:
        return STRING if any_encoding else BIGINT
    return STRING if isinstance(data_type, DecimalType) else data_type


def _cast_raw_field(
    raw_value: Column, data_type: DataType, any_encoding: bool
) -> Column:
    if data_type == TIMESTAMP:
        return (
            parse_instant(raw_value) if any_encoding else from_epoch_millis(raw_value)
        )
    if isinstance(data_type, DecimalType):
        return (
            parse_amount(raw_value, data_type)
            if any_encoding
            else from_decimal_text(raw_value, data_type)
        )
    return raw_value
