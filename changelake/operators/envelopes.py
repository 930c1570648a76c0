"""Decode CDC envelopes: ``before`` and ``after`` row images, an operation and a timestamp.

All transformations are stateless, so they support streaming and do not deduplicate messages.
Pass only the image fields that you need; the parser skips the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.times import SECOND, from_epoch_millis, period_start
from changelake.operators.json_objects import parse_object
from changelake.schemas import (
    BIGINT,
    MESSAGE_ID,
    ORDER_IMAGE,
    ORDER_KEY,
    envelope,
    extend_schema,
    build_struct,
)

MALFORMED, MISSING_KEY, BAD_FIELD = FAULTS = ("malformed", "missing_key", "bad_field")


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object, flattening both images into typed ``before_`` and ``after_`` columns."""
    doc = F.col("doc")
    return (
        parse_object(messages, F.col("msg_value"), envelope())
        .where(doc.isNotNull())
        .select(
            *MESSAGE_ID,
            doc["op"].alias("operation"),
            from_epoch_millis(doc["ts_ms"]).alias("event_time"),
            *[
                _image_field(doc[image_name], name).alias(f"{image_name}_{name}")
                for image_name in ("before", "after")
                for name in ORDER_IMAGE.names
            ],
        )
    )


def unwrap(messages: DataFrame, keep_tombstones: bool = True) -> DataFrame:
    """Flatten after images for consumers without envelope support. Tombstones yield only the id from their key."""
    is_tombstone = F.col("msg_value").isNull()
    after = F.when(~is_tombstone, F.col("doc.after"))
    return (
        parse_object(
            messages,
            F.coalesce("msg_value", "msg_key"),
            build_struct(order_id=BIGINT, after=ORDER_IMAGE),
        )
        .where(after.isNotNull() | (is_tombstone & F.lit(keep_tombstones)))
        .select(
            *MESSAGE_ID,
            is_tombstone.alias("is_tombstone"),
            F.when(is_tombstone, F.col("doc.order_id"))
            .otherwise(after["order_id"])
            .alias("order_id"),
            *[
                after[name].alias(name)
                for name in ORDER_IMAGE.names
                if name != "order_id"
            ],
        )
    )


def with_parsed_change(
    messages: DataFrame, after: StructType = ORDER_IMAGE, before: StructType = ORDER_KEY
) -> DataFrame:
    """Add the parsed change columns to every message, plus a ``fault`` code if the message is invalid.

    ``order_id`` comes from whichever image has it and is null unless the message is a change event.
    The other order fields come from ``after``, so they are null for deletes. Timestamps keep millisecond precision.
    Tombstones are valid, and a change flagged ``bad_field`` retains its other fields.
    """
    parsed = parse_object(messages, F.col("msg_value"), envelope(before, after))
    fault = (
        F.when(F.col("doc").isNull(), MALFORMED)
        .when(F.col("order_id").isNull(), MISSING_KEY)
        .when(F.col("has_unfit_field"), BAD_FIELD)
    )
    return (
        parsed.withColumns(_change_columns(F.col("doc"), after))
        .withColumn("fault", F.when(F.col("msg_value").isNotNull(), fault))
        .drop("doc", "has_unfit_field")
    )


def parse_order_changes(
    messages: DataFrame, after: StructType = ORDER_IMAGE, before: StructType = ORDER_KEY
) -> DataFrame:
    """Parse messages using ``with_parsed_change`` and keep those with an order id."""
    return with_parsed_change(messages, after, before).where(
        F.col("order_id").isNotNull()
    )


def with_recovered_change(dead_letters: DataFrame) -> DataFrame:
    """Add the change columns of ``with_parsed_change`` to dead letters, whose envelope may be nested in ``payload``."""
    envelope_schema = envelope()
    outer_envelope = F.struct(
        *[F.col("doc")[name].alias(name) for name in envelope_schema.names]
    )
    parsed = parse_object(
        dead_letters,
        F.col("msg_value"),
        extend_schema(envelope_schema, payload=envelope_schema),
    )
    change_columns = _change_columns(
        F.coalesce("doc.payload", outer_envelope), ORDER_IMAGE
    )
    return parsed.withColumns(change_columns).drop("doc", "has_unfit_field")


def log_rows(changes: DataFrame, image_schema: StructType = ORDER_IMAGE) -> DataFrame:
    """Convert changes to change log rows, keeping the message position and truncating timestamps to seconds."""
    df = changes.where(F.col("order_id").isNotNull()).select(
        *image_schema.names, "operation", "event_time", *MESSAGE_ID
    )
    timestamp_columns = [
        name for name in ("order_date", "event_time") if name in df.columns
    ]
    return df.withColumns(
        {name: period_start(name, SECOND) for name in timestamp_columns}
    )


def select_quarantine_rows(
    messages: DataFrame, faults: tuple[str, ...] = FAULTS
) -> DataFrame:
    """Filter ``with_parsed_change`` output to ``faults``, returning each raw message with its position and reason."""
    return messages.where(F.col("fault").isin(*faults)).select(
        *MESSAGE_ID, "msg_time", F.col("fault").alias("reason"), "msg_key", "msg_value"
    )


def _change_columns(doc: Column, image_schema: StructType) -> dict[str, Column]:
    return {name: _image_field(doc["after"], name) for name in image_schema.names} | {
        "order_id": F.coalesce(doc["after"]["order_id"], doc["before"]["order_id"]),
        "operation": doc["op"],
        "ts_ms": doc["ts_ms"],
        "event_time": from_epoch_millis(doc["ts_ms"]),
        "before": doc["before"],
        "after": doc["after"],
    }


def _image_field(image: Column, name: str) -> Column:
    return from_epoch_millis(image[name]) if name == "order_date" else image[name]
