"""Streaming aggregations over the change stream.

No watermark is used, so late changes are always counted. State still stays small because it
holds one fixed-size entry per period and status or operation, rather than the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.times import HOUR, period_start, seconds_between
from changelake.operators.envelopes import parse_order_changes
from changelake.operators.sketches import distinct_sketch
from changelake.operators.statistics import STATS_FIELDS, daily_order_stats
from changelake.schemas import order_image_schema
from changelake.sources.topics import TopicSource
from changelake.storage.edits import upsert
from changelake.storage.table import Table
from changelake.streaming.batches import start

WATERMARK_DELAY = timedelta(minutes=10)


def track_daily_stats(
    source: TopicSource, stats: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain daily order statistics. Distinct customer counts are approximate; other metrics are exact."""
    changes_df = parse_order_changes(
        source.read_stream(stats.spark), order_image_schema(*STATS_FIELDS)
    )
    metrics_df = daily_order_stats(
        changes_df, customers=F.hll_sketch_estimate(distinct_sketch("customer_id"))
    )
    return _start_aggregate_upserts(metrics_df, ["date", "status"], stats, every)


def track_hourly_changes(
    source: TopicSource,
    counts: Table,
    late_after: timedelta = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain volume, late-arrival and data quality metrics per event hour and operation."""
    changes_df = parse_order_changes(
        source.read_stream(counts.spark),
        order_image_schema("order_date", "total_amount"),
    )
    delay_seconds = seconds_between("event_time", "msg_time")
    metrics_df = (
        changes_df.where(F.col("ts_ms").isNotNull())
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "operation")
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(delay_seconds > late_after.total_seconds()).alias("late_count"),
            F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
            F.count_if(F.col("order_date") > F.col("msg_time")).alias("future_dates"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
    return _start_aggregate_upserts(
        metrics_df, ["hour_start", "operation"], counts, every
    )


def _start_aggregate_upserts(
    metrics_df: DataFrame, keys: Sequence[str], table: Table, every: str | None
) -> StreamingQuery:
    """Upsert the groups updated by each batch. They hold running totals, so replays are idempotent."""
    table.prepare(metrics_df.schema)
    return start(
        metrics_df,
        lambda updates_df, _: upsert(table, updates_df, keys),
        table,
        every,
        "update",
    )
