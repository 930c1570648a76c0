"""Scheduled jobs: hourly monitoring, quality reporting, nightly maintenance and the end-to-end pipeline."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import sum_double_amounts
from changelake.functions.times import HOUR, micros_to_datetime
from changelake.jobs import daily_stats
from changelake.jobs.change_loads import open_quarantine_table
from changelake.operators.lag import collect_offsets, group_positions, liveness_and_lag
from changelake.operators.quality import quality_report
from changelake.operators.reports import create_literal_df
from changelake.session import run_concurrently
from changelake.sources.topics import TopicSource
from changelake.storage import maintenance
from changelake.storage.iceberg import IcebergTable
from changelake.storage.table import Table
from changelake.storage.warehouse import CHANGE_LOG, Warehouse
from changelake.streaming.change_log import ingest_changes

logger = logging.getLogger(__name__)

INGEST_GROUP = "lake_writer"


@dataclass(frozen=True)
class HourlyReport:
    """Results of the hourly job. If the CDC liveness check fails, only the first two fields are populated."""

    last_message_time: datetime | None
    capture_ok: bool
    total_lag: int | None = None
    stats_rows: int | None = None
    stats_revenue: float | None = None
    log_rows: int | None = None
    last_update: datetime | None = None
    log_location: str | None = None


@dataclass(frozen=True)
class NightlyReport:
    """Results of the three maintenance steps."""

    compaction: maintenance.CompactionResult
    cleanup: maintenance.CleanupResult
    statistics: maintenance.TableStatistics


def report_quality(log: DataFrame, now: datetime) -> DataFrame:
    """Log and return the change log's data quality metrics. Warnings don't fail the job."""
    report = quality_report(log, now)
    checks = report.collect()
    for name, value, is_warning in checks:
        logger.log(
            logging.WARNING if is_warning else logging.INFO,
            "quality check %s: %d",
            name,
            value,
        )
    return create_literal_df(log.sparkSession, checks, report.schema)


def run_hourly_job(
    source: TopicSource,
    commits: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    max_idle_time: timedelta = HOUR,
    group: str = INGEST_GROUP,
    since: datetime | None = None,
) -> HourlyReport:
    """Check CDC liveness, measure consumer lag, refresh the statistics and validate the log.

    The steps run in that order, and any failure stops the job. If ``since`` is given (a time before the
    last successful run), only order days that have received rows since then are recomputed.
    """
    last_message_time, total_lag = _check_capture_health(
        source, group_positions(commits, group), now - max_idle_time
    )
    if last_message_time is None or last_message_time < now - max_idle_time:
        logger.error("capture has delivered nothing since %s", last_message_time)
        return HourlyReport(last_message_time, capture_ok=False)

    log = warehouse.open(CHANGE_LOG)
    stats = warehouse.daily_stats()
    if since:
        daily_stats.publish_incremental(log, stats, since)
    else:
        daily_stats.publish(log.read(), stats)
    stats_rows, revenue = (
        stats.read()
        .agg(F.count("*"), F.zeroifnull(sum_double_amounts(F.col("total_revenue"))))
        .first()
    )

    log_rows, last_update_micros = (
        log.read().agg(F.count("*"), F.unix_micros(F.max("processed_time"))).first()
    )
    report = HourlyReport(
        last_message_time=last_message_time,
        capture_ok=True,
        total_lag=total_lag,
        stats_rows=stats_rows,
        stats_revenue=revenue,
        log_rows=log_rows,
        last_update=micros_to_datetime(last_update_micros),
        log_location=log.location(),
    )
    logger.info("%s", report)
    return report


def _check_capture_health(
    source: TopicSource, positions: DataFrame, cutoff: datetime
) -> tuple[datetime | None, int]:
    """Return the latest message time and consumer lag from one scan starting at the last consumed offsets.

    Those offsets may have no messages, so inactivity is confirmed with a full topic scan before alerting.
    """
    spark = positions.sparkSession
    positions = spark.createDataFrame(positions.toArrow())
    for start_offsets in (collect_offsets(positions, rewind=1), None):
        metrics_df = liveness_and_lag(
            source.read(spark, start_offsets, tolerate_loss=True), positions
        )
        last_message_micros, total_lag = metrics_df.select(
            F.unix_micros("last_message_time"), "total_lag"
        ).first()
        if (
            last_message_micros is not None
            and micros_to_datetime(last_message_micros) >= cutoff
        ):
            break
    return micros_to_datetime(last_message_micros), total_lag


def nightly_run(
    table: Table, target_bytes: int = maintenance.TARGET_FILE_BYTES
) -> NightlyReport | None:
    """Compact, vacuum and analyze a table sequentially. Safe to rerun at any point.

    A stream can keep running: its next micro-batch blocks during compaction.
    Iceberg tables are compacted and analyzed by catalog procedures, which keep their own metadata.
    """
    if isinstance(table, IcebergTable):
        table.spark.sql(table.compact_statement(target_bytes))
        table.spark.sql(table.analyze_statement())
        logger.info(
            "to free unused files of %s, run: %s",
            table.name,
            "; ".join(table.cleanup_statements()),
        )
        return None
    with table.writing():
        compaction = maintenance.compact(table, target_bytes)
        cleanup = maintenance.vacuum(table)
    return NightlyReport(compaction, cleanup, maintenance.analyze(table))


def run_stats_pipeline(
    source: TopicSource, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Stream new changes into the change log, publish the statistics, and return the log's quality report."""
    log = warehouse.change_log()
    ingest_changes(
        source, log, quarantine=open_quarantine_table(warehouse)
    ).awaitTermination()
    df, stats = log.read(), warehouse.daily_stats()
    report, _ = run_concurrently(
        log.spark,
        lambda: report_quality(df, now),
        lambda: daily_stats.publish(df, stats),
    )
    return report
