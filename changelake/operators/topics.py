"""Topic health metrics derived from message offsets and timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from changelake.functions.times import (
    MICROSECOND,
    floor_div,
    micros_between,
    period_number,
    seconds_between,
    utc_day,
)
from changelake.functions.values import get_header_value
from changelake.operators.json_objects import parse_object
from changelake.operators.keyed import skew_aware_join
from changelake.operators.timeline import Timeline, previous
from changelake.schemas import MESSAGE_ID, STRING, TOPIC_PARTITION, build_struct
from changelake.session import materialize

# Maps each output column to its dead-letter error context header.
_ERROR_HEADERS = {
    "source_topic": "errors.topic",
    "stage": "errors.stage",
    "exception": "errors.exception",
}
# Consecutive offsets per bitmap block, one for each bit of a bigint.
_BLOCK_OFFSETS = 64


def topic_extent(messages: DataFrame) -> DataFrame:
    """Summarize each partition: offset range, row, distinct message and tombstone counts, bytes and time range."""
    return (
        messages.groupBy(
            *MESSAGE_ID, "msg_time", F.octet_length("msg_value").alias("size")
        )
        .count()
        .groupBy(*TOPIC_PARTITION)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("message_count"),
            F.count_if(F.col("size").isNull()).alias("tombstones"),
            F.zeroifnull(F.sum("size")).alias("value_bytes"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )


def message_counts(messages: DataFrame) -> DataFrame:
    """Return each partition's distinct message count and minimum offset and time, without shuffling every message."""
    bitmaps_df = _build_offset_bitmaps(
        messages,
        F.min("msg_offset").alias("first_offset"),
        F.min("msg_time").alias("first_time"),
    )
    return bitmaps_df.groupBy(*TOPIC_PARTITION).agg(
        F.sum(F.bit_count("present")).alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.min("first_time").alias("first_time"),
    )


def filter_by_offset_ranges(messages: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Filter messages to ``[start_offset, end_offset)``. Expects one offset range per partition."""
    offset = F.col("msg_offset")
    return (
        skew_aware_join(
            messages,
            ranges_df.select(*TOPIC_PARTITION, "start_offset", "end_offset"),
            TOPIC_PARTITION,
        )
        .where((offset >= F.col("start_offset")) & (offset < F.col("end_offset")))
        .select(*messages.columns)
    )


def probe(messages: DataFrame, needle: str, depth: int) -> DataFrame:
    """Count how many of each partition's first ``depth`` messages contain the UTF-8 bytes of ``needle``."""

    def limit_per_partition(df: DataFrame, order_col: str) -> DataFrame:
        # Spark applies the rank limit in every task before the window's shuffle, so few rows are shuffled.
        rank = F.row_number().over(
            Window.partitionBy(*TOPIC_PARTITION).orderBy(order_col)
        )
        return df.withColumn("rank", rank).where(F.col("rank") <= depth).drop("rank")

    match_bitmap = F.bit_or(
        F.when(F.contains("msg_value", F.lit(needle.encode())), _offset_bit())
    )
    bitmaps_df = limit_per_partition(
        _build_offset_bitmaps(messages, match_bitmap.alias("found")), "block"
    )
    return (
        limit_per_partition(
            _explode_offset_bitmap(bitmaps_df, F.col("present")), "msg_offset"
        )
        .groupBy(*TOPIC_PARTITION)
        .agg(
            F.count("*").alias("probed"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.getbit("found", "bit") == 1).alias("matches"),
        )
    )


def capture_gaps(messages: DataFrame, now: datetime, max_gap: timedelta) -> DataFrame:
    """Find gaps longer than ``max_gap`` between each topic's messages, including a gap still open at ``now``.

    Such a gap cannot fit within a time bucket of that length, so each bucket is pre-aggregated to its
    first and last timestamp. The window size then scales with the time range, not the message volume.
    """
    bucket_window = Window.partitionBy("topic").orderBy("period")
    return (
        messages.where(F.col("msg_time") <= now)
        .groupBy("topic", period_number("msg_time", max_gap).alias("period"))
        .agg(
            F.min("msg_time").alias("first_time"), F.max("msg_time").alias("gap_start")
        )
        .withColumn("next_time", F.lead("first_time").over(bucket_window))
        .withColumn("gap_end", F.coalesce("next_time", F.lit(now)))
        .where(micros_between("gap_start", "gap_end") > max_gap // MICROSECOND)
        .select(
            "topic",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            F.col("next_time").isNull().alias("is_open"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the adjacent messages."""
    offset = F.col("msg_offset")
    first = F.col("first_missing")
    last = F.col("last_missing")
    adjacent_df = materialize(
        _find_missing_offset_ranges(messages).withColumn(
            "msg_offset", F.explode(F.array(first - 1, last + 1))
        )
    )
    return (
        skew_aware_join(
            messages.select(*MESSAGE_ID, "msg_time"), adjacent_df, MESSAGE_ID
        )
        .groupBy(*TOPIC_PARTITION, first, last)
        .agg(
            (last - first + 1).alias("missing_count"),
            F.max(F.when(offset < first, F.col("msg_time"))).alias("time_before"),
            F.max(F.when(offset > last, F.col("msg_time"))).alias("time_after"),
        )
    )


def _find_missing_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges by comparing only the endpoints of each block's contiguous runs."""
    present = F.col("present")
    offset = F.col("msg_offset")
    prev_present = F.shiftleft(present, 1)
    next_present = F.shiftrightunsigned(present, 1)
    endpoints = present.bitwiseAND(F.bitwise_not(prev_present.bitwiseAND(next_present)))
    return (
        Timeline.of(
            _explode_offset_bitmap(
                materialize(_build_offset_bitmaps(messages)), endpoints
            ),
            TOPIC_PARTITION,
            ["msg_offset"],
        )
        .scan(earlier=previous(offset))
        .rows.where(
            (F.getbit(prev_present, "bit") == 0) & (offset - 1 > F.col("earlier"))
        )
        .select(
            *TOPIC_PARTITION,
            (F.col("earlier") + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
        )
    )


def moved_keys(messages: DataFrame) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic. Their changes cannot be ordered by offset."""
    key_partitions_df = (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy("msg_key", *TOPIC_PARTITION)
        .agg(F.min("msg_time").alias("since"), F.max("msg_time").alias("until"))
    )
    return (
        key_partitions_df.groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("partitions"),
            F.min("since").alias("first_time"),
            F.max("since").alias("last_moved"),
            F.max("until").alias("last_time"),
        )
        .where(F.col("partitions") > 1)
    )


def dead_letter_summary(letters: DataFrame) -> DataFrame:
    """Aggregate dead-letter messages by day and by the source topic, stage and exception in their headers."""
    header_cols = [
        get_header_value(F.col("headers"), key).alias(name)
        for name, key in _ERROR_HEADERS.items()
    ]
    return (
        letters.select(*MESSAGE_ID, "msg_time", "msg_key", *header_cols)
        .distinct()
        .groupBy(utc_day("msg_time").alias("error_day"), *_ERROR_HEADERS)
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("msg_key").alias("distinct_keys"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )


def schema_drift(
    messages: DataFrame, declared: Sequence[str], inside: str | None = None
) -> DataFrame:
    """Report the fields and JSON types observed in each topic, and when each was first and last seen.

    ``inside`` names a nested object field to inspect instead of the top-level object.
    """
    map_type = MapType(STRING, VariantType())
    parsed_df = parse_object(
        messages,
        F.col("msg_value"),
        build_struct(**{inside: map_type}) if inside else map_type,
    )
    observed_schema = F.transform(
        F.map_entries(F.col("doc")[inside] if inside else F.col("doc")),
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            _json_kind(entry["value"]).alias("json_kind"),
        ),
    )
    time_range_aggs = [
        F.min("msg_time").alias("first"),
        F.max("msg_time").alias("last"),
    ]
    return (
        _build_offset_bitmaps(
            parsed_df.withColumn("shape", observed_schema),
            *time_range_aggs,
            by=["shape"],
        )
        .select("*", F.inline(F.array_distinct("shape")))
        .groupBy("topic", "field_name", "json_kind")
        .agg(
            F.sum(F.bit_count("present")).alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*declared))
    )


def _json_kind(value: Column) -> Column:
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.create_map(
        *[F.lit(type_name) for pair in json_types.items() for type_name in pair]
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number"))
    )


def _build_offset_bitmaps(
    messages: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per ``block`` of consecutive offsets, with a bit set in ``present`` for each message.

    Duplicate rows set the same bit, and a task shuffles one row for up to 64 messages.
    """
    block = floor_div(F.col("msg_offset"), _BLOCK_OFFSETS).alias("block")
    return messages.groupBy(*TOPIC_PARTITION, block, *by).agg(
        F.bit_or(_offset_bit()).alias("present"), *aggregates
    )


def _offset_bit() -> Column:
    return F.expr(f"shiftleft(1L, int(pmod(msg_offset, {_BLOCK_OFFSETS})))")


def _explode_offset_bitmap(bitmaps_df: DataFrame, mask: Column) -> DataFrame:
    """Explode each block into one row per ``bit`` set in ``mask``, with the corresponding ``msg_offset``."""
    return (
        bitmaps_df.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_OFFSETS - 1)))
        )
        .where(F.getbit(mask, "bit") == 1)
        .withColumn("msg_offset", F.col("block") * _BLOCK_OFFSETS + F.col("bit"))
    )
