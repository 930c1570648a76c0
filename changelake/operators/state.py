"""Derive current state, point-in-time state and net changes from a change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import SECOND, period_start
from changelake.functions.values import differing_fields
from changelake.operators.keyed import first_per_key, last_per_key
from changelake.operators.reports import explode_entries
from changelake.schemas import DELETE, ORDER_FIELDS, SNAPSHOT_READ

_LOG_ORDER = ("event_time", "msg_partition", "msg_offset", "log_id")
# Assigned when a row is appended; replays of the same change differ only in these columns.
_INGEST_METADATA_COLUMNS = ("processed_time", "batch_id", "log_id")


def get_log_sort_columns(log: DataFrame) -> list[str]:
    """Return the sort columns present in the log: event time, then message partition and offset or log id."""
    return [name for name in _LOG_ORDER if name in log.columns]


def is_delete(operation: Column | str = "operation") -> Column:
    """Return a predicate that matches deletes. It is false for unknown or null operations."""
    return F.equal_null(operation, F.lit(DELETE))


def snapshot_rows(orders: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Convert a snapshot of the orders table into the snapshot-read rows that bootstrap a change log."""
    return orders.select("order_id", *ORDER_FIELDS).withColumns(
        {
            "order_date": period_start("order_date", SECOND),
            "total_amount": F.col("total_amount").cast("double"),
            "operation": F.lit(SNAPSHOT_READ),
            "event_time": period_start(F.lit(snapshot_time), SECOND),
        }
    )


def current_orders(log: DataFrame, fields: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Return one row per non-deleted order with its latest ``fields``, latest event time and change count."""
    return (
        log.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            _last_state(log, F.lit(True), fields).alias("state"),
            F.count("*").alias("change_count"),
        )
        .where(F.col("state").isNotNull())
        .select(
            "order_id",
            *[f"state.{name}" for name in fields],
            "state.event_time",
            "change_count",
        )
    )


def orders_as_of(log: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return the orders at ``as_of_time`` in two views: with late-arriving changes ('known_now') and without ('known_then')."""
    view_filters = {
        "known_now": F.lit(True),
        "known_then": F.col("processed_time") <= as_of_time,
    }
    return (
        log.where(F.col("order_id").isNotNull() & (F.col("event_time") <= as_of_time))
        .groupBy("order_id")
        .agg(
            *[
                _last_state(log, condition).alias(view)
                for view, condition in view_filters.items()
            ]
        )
        .select(
            "order_id",
            explode_entries(
                {"view_name": F.lit(view), "state": F.col(view)}
                for view in view_filters
            ),
        )
        .where(F.col("state").isNotNull())
        .select(
            "view_name",
            "order_id",
            *[f"state.{name}" for name in ORDER_FIELDS],
            "state.event_time",
        )
    )


def net_changes(log: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Compute the net inserts, updates and deletes processed from ``since`` (inclusive) to ``until`` (exclusive)."""
    old_state, new_state = F.col("old"), F.col("new")
    change_type = (
        F.when(old_state.isNull() & new_state.isNotNull(), "insert")
        .when(old_state.isNotNull() & new_state.isNull(), "delete")
        .when(differing_fields(old_state, new_state, ORDER_FIELDS) != "", "update")
    )
    return (
        log.where(F.col("order_id").isNotNull() & (F.col("processed_time") < until))
        .groupBy("order_id")
        .agg(
            _last_state(log, F.col("processed_time") < since).alias("old"),
            _last_state(log, F.lit(True)).alias("new"),
        )
        .select(
            "order_id",
            *[
                F.coalesce(new_state, old_state)[name].alias(name)
                for name in ORDER_FIELDS
            ],
            change_type.alias("change_type"),
        )
        .where(F.col("change_type").isNotNull())
    )


def deduplicate_replays(log: DataFrame) -> DataFrame:
    """Deduplicate replayed changes, keeping the first ingested row and counting occurrences in ``copies``."""
    metadata_columns = [
        name for name in _INGEST_METADATA_COLUMNS if name in log.columns
    ]
    dedup_keys = [name for name in log.columns if name not in metadata_columns]
    return first_per_key(
        log, dedup_keys, metadata_columns, F.count("*").alias("copies")
    ).select(*log.columns, "copies")


def is_before(cutoff: datetime) -> Column:
    """Return a predicate that matches changes before ``cutoff``. A null event time is treated as the oldest."""
    return F.col("event_time").isNull() | (F.col("event_time") < cutoff)


def baseline_rows(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows needed to rebuild later states: each order's last change before ``cutoff``, unless it is a delete."""
    old_changes = log.where(is_before(cutoff) & F.col("order_id").isNotNull())
    return (
        last_per_key(old_changes, ["order_id"], get_log_sort_columns(log))
        .where(~is_delete())
        .select(*log.columns)
    )


def _last_state(
    log: DataFrame, counts: Column, fields: tuple[str, ...] = ORDER_FIELDS
) -> Column:
    """Aggregate to an order's latest row matching the ``counts`` predicate; null if there is none or it is a delete."""
    latest_change = F.max_by(
        F.struct(*fields, "event_time", "operation"),
        F.when(counts, F.struct(*get_log_sort_columns(log))),
    )
    return F.when(~is_delete(latest_change["operation"]), latest_change)
