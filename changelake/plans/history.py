"""Queries that reconstruct order state and history from the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake.functions.times import DAY, utc
from changelake.operators import history, state
from changelake.plans.calendar import CAPTURE_START, EXPORTED_AT
from changelake.sources.exports import ExportReader

AUDITED_MOMENT = utc(2025, 10, 12, 15)
LAST_WEEK_START = EXPORTED_AT - 7 * DAY


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order, excluding deleted orders."""
    return state.current_orders(ExportReader(spark, data_dir).table("order_log"))


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDITED_MOMENT
) -> DataFrame:
    """Return the point-in-time order state at `moment`, with and without late-arriving changes."""
    return state.orders_as_of(ExportReader(spark, data_dir).table("order_log"), moment)


def net_changes_between(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_WEEK_START,
    until: datetime = EXPORTED_AT,
) -> DataFrame:
    """Return the net inserts, updates and deletes between two processing times in the change log."""
    return state.net_changes(
        ExportReader(spark, data_dir).table("order_log"), since, until
    )


def order_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    return history.order_versions(ExportReader(spark, data_dir).table("order_log"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in the preceding status."""
    return history.status_transitions(ExportReader(spark, data_dir).table("order_log"))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day order count and total amount per status for each day of the capture period."""
    log_df = ExportReader(spark, data_dir).table("order_log")
    return history.daily_backlog(
        log_df, CAPTURE_START.date(), (EXPORTED_AT - DAY).date()
    )
