"""Approximate aggregations using fixed-size, mergeable sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import seconds_between, utc_day

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
_MERGE_TASKS = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def daily_customer_sketches(log: DataFrame) -> DataFrame:
    """Compute the row count and a distinct customer sketch per order day, excluding rows without a customer."""
    return (
        log.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(utc_day("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_rolling_customers(
    sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Merge sketches to estimate distinct customers over trailing calendar-day windows, for each day with a sketch."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("customers")))
        ).alias(f"customers_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("order_day", age).alias("order_day"))
        .agg(F.sum(F.when(age == 0, F.col("row_count"))).alias("row_count"), *estimates)
        .where(F.col("row_count").isNotNull())
    )


def ingest_delay(log: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the maximum ingestion latency per processing day."""
    delay = seconds_between("event_time", "processed_time")
    quantiles = F.percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        log.where(F.col("event_time").isNotNull())
        .groupBy(utc_day("processed_time").alias("processed_day"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ],
            F.max(delay).alias("max_seconds"),
        )
    )


def hot_keys(messages: DataFrame, share: float) -> DataFrame:
    """Find all keys with at least ``share`` of their topic's keyed rows. Keys below ``share / 2`` are never returned.

    Uses a single scan with a frequent-items sketch per topic, whose frequency error is below
    ``share / 10``. A reporting threshold of ``0.75 * share`` allows for that error in both directions.
    Partial sketches are merged in two stages so that no single task receives all sketches of a large topic.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = 20 * top_k
    return (
        messages.where(F.col("msg_key").isNotNull())
        .select(
            "topic",
            F.hex("msg_key").alias("key"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("part"),
        )
        .groupBy("topic", "part")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("topic")
        .agg(
            F.sum("rows").alias("topic_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "topic",
            "topic_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(F.col("count") >= 0.75 * share * F.col("topic_rows"))
        .select(
            "topic",
            F.unhex("item").alias("msg_key"),
            F.col("count").alias("estimated_rows"),
            "topic_rows",
        )
    )
