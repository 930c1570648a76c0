"""Publish daily order statistics: full refresh, backfill, quality-gated and incremental loads."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import DAY, micros_to_datetime, utc, utc_day
from changelake.operators.keyed import skew_aware_join, last_per_key, union_all
from changelake.operators.quality import daily_quality
from changelake.operators.reports import create_literal_df
from changelake.operators.state import is_delete, get_log_sort_columns
from changelake.operators.statistics import STATS_FIELDS, daily_order_stats
from changelake.schemas import INT, TIMESTAMP, build_struct
from changelake.session import materialize
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_ORDER_BLOCK, BY_ORDER_DAY
from changelake.storage.table import Table, in_partitions
from changelake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUARANTINED_DAYS = "held_days"
CURRENT_STATS = "current_order_stats"
MAX_INVALID_PERCENT = 1
_LOAD_WATERMARK_SCHEMA = build_struct(load_number=INT, loaded_through=TIMESTAMP)


def publish(log: DataFrame, stats: Table) -> int:
    """Compute statistics from ``log``, overwrite the day partitions it covers, and return the written row count."""
    rows_written = stats.overwrite_partitions(daily_order_stats(log))
    logger.info("%s: wrote %d statistics rows", stats.name, rows_written)
    return rows_written


def backfill(log: DataFrame, stats: Table, first_day: date, last_day: date) -> int:
    """Republish order days from ``first_day`` to ``last_day`` inclusive, leaving other partitions untouched."""
    start, end = (
        utc(day.year, day.month, day.day) for day in (first_day, last_day + DAY)
    )
    backfill_df = log.where(
        (F.col("order_date") >= start) & (F.col("order_date") < end)
    )
    if BY_ORDER_DAY.column in log.columns:
        backfill_df = backfill_df.where(
            F.col(BY_ORDER_DAY.column).between(first_day, last_day)
        )
    return publish(backfill_df, stats)


def publish_incremental(log: Table, stats: Table, since: datetime) -> int:
    """Republish only the order days with rows processed at or after ``since``.

    Rows deleted from the log are not detected, so run a full ``publish`` after a deletion.
    """
    affected_days = log.partitions_of(
        log.read().where(F.col("processed_time") >= since)
    )
    return publish(log.rows(affected_days), stats)


def publish_validated(
    log: DataFrame,
    stats: Table,
    quarantine: Table,
    now: datetime,
    max_invalid_percent: float = MAX_INVALID_PERCENT,
) -> DataFrame:
    """Publish days within the invalid-row threshold, quarantine the rest, and return each day's check result."""
    checks = materialize(daily_quality(log, now, max_invalid_percent))
    quarantine.overwrite(
        checks.where(~F.col("published"))
        .drop("published")
        .withColumn("checked_at", F.lit(now))
    )
    stats_df = daily_order_stats(log).withColumn("order_day", utc_day("date"))
    valid_days = checks.where("published").select("order_day")
    valid_df = skew_aware_join(
        stats_df, valid_days, ["order_day"], "left_semi", nulls_match=True
    ).drop("order_day")
    logger.info(
        "%s: wrote %d checked statistics rows",
        stats.name,
        stats.overwrite_partitions(valid_df),
    )
    return checks


def refresh_current_stats(
    log: DataFrame, warehouse: Warehouse, name: str = CURRENT_STATS
) -> int:
    """Incrementally refresh current-order statistics from the rows processed since the last load.

    Recomputes only the old and new order days of changed orders, and returns the number of days.
    Two companion tables store each order's latest change and the load watermark. They are written
    last, so an interrupted load is simply rerun. The previous load's final batch is reread because
    it may have been incomplete; its orders trigger a recompute only if their state changes.
    """
    stats = warehouse.daily_stats(name)
    watermarks = warehouse.table(f"{name}_loads")
    orders = LatestStateTable(
        warehouse.table(f"{name}_orders", BY_ORDER_BLOCK),
        "order_id",
        get_log_sort_columns(log),
    )
    processed_time = F.col("processed_time")
    with watermarks.writing():
        watermarks.prepare(_LOAD_WATERMARK_SCHEMA)
        load_number, watermark = (
            watermarks.read()
            .agg(F.count("*"), F.unix_micros(F.max("loaded_through")))
            .first()
        )
        new_rows = (
            log
            if watermark is None
            else log.where(processed_time >= micros_to_datetime(watermark))
        )
        load_end = micros_to_datetime(
            new_rows.agg(F.unix_micros(F.max(processed_time))).first()[0]
        )

        # IDs increase over time, so storing the day with each order lets scans skip other days' row groups.
        day = utc_day("order_date").alias(stats.layout.column)
        columns = dict.fromkeys(
            ["order_id", *STATS_FIELDS, "operation", "processed_time", *orders.order]
        )
        changes = new_rows.where(
            F.col("order_id").isNotNull() & (processed_time <= load_end)
        ).select(*columns, day)
        has_new_rows = F.bool_or(
            ~processed_time.eqNullSafe(micros_to_datetime(watermark))
        ).alias("has_new_rows")
        latest_changes = materialize(
            last_per_key(changes, ["order_id"], orders.order, has_new_rows)
        )
        day_count = _load_changes(latest_changes, orders, stats, load_number)
        watermarks.append(
            create_literal_df(
                warehouse.spark, [(load_number, load_end)], _LOAD_WATERMARK_SCHEMA
            )
        )
    logger.info("%s: load %d touched %d days", stats.name, load_number, day_count)
    return day_count


def _load_changes(
    latest_changes: DataFrame, orders: LatestStateTable, stats: Table, load_number: int
) -> int:
    """Recompute the days affected by orders with new rows or changed state, then save those orders' state."""
    before, after = orders.before_and_after(latest_changes.drop("has_new_rows"))
    is_first_load = orders.table.is_empty()
    if not is_first_load:
        changed_df = union_all(
            [
                latest_changes.where("has_new_rows"),
                after.exceptAll(before.select(after.columns)),
            ]
        )
        changed_keys = materialize(changed_df.select("order_id").distinct())
        before, after = (
            skew_aware_join(df, changed_keys, ["order_id"], "left_semi")
            for df in (before, after)
        )
    days = stats.partitions_of(union_all([before, after]).where(~is_delete()))
    current = (
        after
        if is_first_load
        else orders.last_where(in_partitions(stats.layout, days), after)
    )
    stats.overwrite(
        daily_order_stats(current.where(~is_delete())).withColumn(
            "last_load", F.lit(load_number)
        ),
        days,
    )
    orders.store(after)
    return len(days)
