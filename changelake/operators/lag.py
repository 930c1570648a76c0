"""Consumer lag and lake table freshness metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import HOUR, period_start, seconds_between
from changelake.functions.values import is_true
from changelake.operators.keyed import skew_aware_join
from changelake.operators.timeline import as_of_join_max
from changelake.schemas import (
    CREATE,
    DELETE,
    MESSAGE_ID,
    SNAPSHOT_READ,
    TOPIC_PARTITION,
    UPDATE,
)

_OPERATION_COUNTS = {
    "creates": CREATE,
    "updates": UPDATE,
    "deletes": DELETE,
    "snapshot_reads": SNAPSHOT_READ,
}


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest ``committed_offset`` per partition, even if that commit was a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("consumer_group", *TOPIC_PARTITION).agg(
        latest_commit["next_offset"].alias("committed_offset"),
        latest_commit["committed_at"].alias("committed_at"),
    )


def group_positions(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return the ``committed_offsets`` of one consumer group."""
    return committed_offsets(
        commits.where(F.col("consumer_group") == consumer_group)
    ).drop("consumer_group")


def unread_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the offset range and earliest arrival time of a consumer group's unread messages per partition.

    A partition with no committed offset in ``positions`` is unread from its first message.
    """
    return (
        skew_aware_join(
            messages.select(*MESSAGE_ID, "msg_time"), positions, TOPIC_PARTITION, "left"
        )
        .where(~is_true(F.col("msg_offset") < F.col("committed_offset")))
        .groupBy(*TOPIC_PARTITION, "committed_offset", "committed_at")
        .agg(
            F.coalesce("committed_offset", F.min("msg_offset")).alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.min("msg_time").alias("oldest_time"),
        )
    )


def collect_offsets(positions: DataFrame, rewind: int = 0) -> dict[str, dict[int, int]]:
    """Collect a consumer group's committed offsets by topic and partition, rewound by ``rewind`` messages."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, offset in positions.select(
        *TOPIC_PARTITION, "committed_offset"
    ).collect():
        offsets.setdefault(topic, {})[partition] = max(offset - rewind, 0)
    return offsets


def liveness_and_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row with the ``last_message_time`` and a consumer group's ``total_lag``, using a single scan."""
    return (
        messages.groupBy(*TOPIC_PARTITION)
        .agg(*_offset_range(), F.max("msg_time").alias("last_time"))
        .join(positions, list(TOPIC_PARTITION), "left")
        .agg(
            F.max("last_time").alias("last_message_time"),
            F.zeroifnull(F.sum(_offset_lag())).alias("total_lag"),
        )
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag and oldest unread message time for every partition of its topics.

    Messages are scanned once and pre-aggregated into offset ranges bounded by the groups' committed offsets.
    """
    positions = committed_offsets(commits).drop("committed_at")
    committed_offset = F.col("committed_offset")
    position_keys = ["consumer_group", *TOPIC_PARTITION]
    boundaries = positions.groupBy(*TOPIC_PARTITION).agg(
        F.collect_set(committed_offset).alias("marks")
    )
    offset_ranges = (
        skew_aware_join(
            messages.select(*MESSAGE_ID, "msg_time"),
            boundaries,
            TOPIC_PARTITION,
            "left",
        )
        .withColumn(
            "stretch",
            F.array_size(
                F.filter("marks", lambda boundary: boundary <= F.col("msg_offset"))
            ),
        )
        .groupBy(*TOPIC_PARTITION, "stretch")
        .agg(*_offset_range(), F.min("msg_time").alias("oldest_time"))
    )
    unread_time = F.when(
        ~is_true(F.col("first_offset") < committed_offset), F.col("oldest_time")
    )
    return (
        offset_ranges.join(
            commits.select("consumer_group", "topic").distinct(), "topic"
        )
        .join(positions, position_keys, "left")
        .groupBy(*position_keys, committed_offset)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
            F.min(unread_time).alias("oldest_unread_time"),
        )
        .select(
            *position_keys,
            committed_offset,
            "end_offset",
            _offset_lag().alias("offset_lag"),
            "oldest_unread_time",
        )
    )


def _offset_range() -> list[Column]:
    return [
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    ]


def _offset_lag() -> Column:
    return F.greatest(
        F.col("end_offset") - F.coalesce("committed_offset", "first_offset"), F.lit(0)
    )


def lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute hourly lag per consumer group and topic, comparing each commit with the end offset at commit time."""
    arrivals = messages.select(
        *TOPIC_PARTITION, F.col("msg_time").alias("committed_at"), "msg_offset"
    )
    lag = F.greatest(F.col("msg_offset") + 1 - F.col("next_offset"), F.lit(0))
    return (
        as_of_join_max(
            commits.distinct(), arrivals, TOPIC_PARTITION, "committed_at", "msg_offset"
        )
        .groupBy(
            "consumer_group",
            "topic",
            period_start("committed_at", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("commit_count"),
            F.max(lag).alias("max_lag"),
            F.avg(lag).alias("avg_lag"),
        )
    )


def freshness(
    table_name: str, df: DataFrame, time_column: str, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return one row with a table's last update time, flagged as stale if it is missing or older than ``max_age``."""
    age_seconds = F.unix_seconds(F.lit(now)) - F.unix_seconds(F.max(time_column))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.max(time_column).alias("last_update"),
        age_seconds.alias("age_seconds"),
        (~is_true(age_seconds <= max_age.total_seconds())).alias("is_stale"),
    )


def batch_metrics(log: DataFrame) -> DataFrame:
    """Compute row, operation and distinct order counts and the maximum latency for each change log batch."""
    return log.groupBy("processed_time").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.col("operation") == code).alias(name)
            for name, code in _OPERATION_COUNTS.items()
        ],
        F.count_distinct("order_id").alias("order_count"),
        seconds_between(F.min("event_time"), "processed_time").alias(
            "max_delay_seconds"
        ),
    )
