"""CDC monitoring queries for topics, consumer lag, ingestion latency and table freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changelake.functions.times import HOUR
from changelake.jobs.scheduled import run_hourly_job
from changelake.operators import lag, sketches, topics
from changelake.operators.keyed import union_all
from changelake.operators.reports import create_literal_df
from changelake.plans.calendar import DUMPED_AT, EXPORTED_AT
from changelake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    ORDER_LOG,
    TIMESTAMP,
    build_struct,
)
from changelake.sources.exports import ALL_DUMPS, DATA_DUMPS, ExportReader
from changelake.storage.warehouse import CHANGE_LOG, Warehouse

LONGEST_SILENCE = timedelta(minutes=15)
PROBED_MESSAGES = 3
HOT_KEY_SHARE = 0.01
# Timestamp column used to measure each table's freshness.
UPDATE_TIMES = {
    "order_log": "processed_time",
    "shop_orders": "updated_at",
    "shop_customers": "updated_at",
    "shop_products": "updated_at",
    "shop_order_items": "created_at",
}
_HOURLY_FINDINGS = build_struct(
    last_message_time=TIMESTAMP,
    capture_ok=BOOLEAN,
    total_lag=BIGINT,
    stats_rows=BIGINT,
    stats_revenue=DOUBLE,
    log_rows=BIGINT,
    last_update=TIMESTAMP,
)


def hourly_monitoring_run(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Run the hourly job and report CDC liveness, consumer lag, refreshed statistics and change log freshness."""
    reader = ExportReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(CHANGE_LOG).attach(reader.path("order_log"), ORDER_LOG)
    report = run_hourly_job(
        reader.source("order_topic"), reader.table("consumer_commits"), warehouse, now
    )
    return create_literal_df(
        spark,
        [[getattr(report, name) for name in _HOURLY_FINDINGS.names]],
        _HOURLY_FINDINGS,
    )


def topic_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range, message volume and time range of each topic partition."""
    return topics.topic_extent(ExportReader(spark, data_dir).messages(*ALL_DUMPS))


def topic_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test CDC by checking whether each partition's first messages contain the string `order_id`."""
    return topics.probe(
        ExportReader(spark, data_dir).messages(*DATA_DUMPS), "order_id", PROBED_MESSAGES
    )


def capture_gaps(
    spark: SparkSession, data_dir: str, now: datetime = DUMPED_AT
) -> DataFrame:
    """Return intervals longer than `LONGEST_SILENCE` in which a topic received no messages."""
    return topics.capture_gaps(
        ExportReader(spark, data_dir).messages(*DATA_DUMPS), now, LONGEST_SILENCE
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic dumps."""
    return topics.offset_gaps(ExportReader(spark, data_dir).messages(*ALL_DUMPS))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appear in multiple partitions, whose changes may be consumed out of order."""
    return topics.moved_keys(ExportReader(spark, data_dir).messages(*DATA_DUMPS))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day, source topic, stage and exception."""
    return topics.dead_letter_summary(
        ExportReader(spark, data_dir).table("dead_letters")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's offset lag per partition."""
    reader = ExportReader(spark, data_dir)
    return lag.consumer_lag(
        reader.messages(*DATA_DUMPS), reader.table("consumer_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly lag statistics for each consumer group."""
    reader = ExportReader(spark, data_dir)
    return lag.lag_history(
        reader.messages(*DATA_DUMPS), reader.table("consumer_commits")
    )


def table_freshness(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each lake table's last update time, flagging it as stale if not updated in the past hour."""
    reader = ExportReader(spark, data_dir)
    return union_all(
        lag.freshness(name, reader.table(name), col, now, HOUR)
        for name, col in UPDATE_TIMES.items()
    )


def ingest_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, operation counts and latency of each ingested batch."""
    return lag.batch_metrics(ExportReader(spark, data_dir).table("order_log"))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail ingestion latency per processing date."""
    return sketches.ingest_delay(ExportReader(spark, data_dir).table("order_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's hot keys with their approximate message counts."""
    return sketches.hot_keys(
        ExportReader(spark, data_dir).messages(*DATA_DUMPS), HOT_KEY_SHARE
    )
