"""Row history: SCD Type 2 versions, audit trails, status transitions and daily backlog snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.times import micros_between, utc_day
from changelake.functions.values import differing_fields
from changelake.operators.envelopes import parse_order_changes
from changelake.operators.keyed import last_per_key
from changelake.operators.reports import explode_entries
from changelake.operators.state import is_delete, get_log_sort_columns
from changelake.operators.timeline import (
    Timeline,
    exact_median,
    following,
    previous,
    running_sum,
)
from changelake.schemas import (
    MESSAGE_ID,
    MONEY,
    MONEY_TOTAL,
    ORDER_FIELDS,
    ORDER_IMAGE,
    UPDATE,
)
from changelake.session import materialize


def versions(
    changes: DataFrame,
    key: str,
    sort_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build numbered SCD Type 2 versions from changes with ``valid_from`` and ``is_delete`` columns.

    A change opens a new version unless its ``tracked_columns`` match the current one. A version is
    closed by the next version or by a delete.
    """
    state = F.when(~F.col("is_delete"), F.struct(*tracked_columns))
    return (
        Timeline.of(changes, [key], sort_columns)
        .scan(earlier=previous(state))
        .where(~state.eqNullSafe(F.col("earlier")))
        .scan(
            version=running_sum((~F.col("is_delete")).cast("bigint")),
            valid_to=following(F.col("valid_from")),
        )
        .rows.where(~F.col("is_delete"))
        .select(
            key,
            *tracked_columns,
            "version",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def order_versions(log: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 history by event time."""
    changes = _filter_timestamped_changes(log).withColumns(
        {"valid_from": F.col("event_time"), "is_delete": is_delete()}
    )
    return versions(changes, "order_id", get_log_sort_columns(log), ORDER_FIELDS)


def changed_columns(messages: DataFrame) -> DataFrame:
    """Return the changed fields, old and new status, and amount delta of each update that has both row images."""
    before, after = F.col("before"), F.col("after")
    return (
        parse_order_changes(messages, before=ORDER_IMAGE)
        .where((F.col("operation") == UPDATE) & before.isNotNull() & after.isNotNull())
        .select(
            *MESSAGE_ID,
            "order_id",
            "event_time",
            differing_fields(before, after, ORDER_FIELDS).alias("changed"),
            before["status"].alias("old_status"),
            after["status"].alias("new_status"),
            F.round(after["total_amount"] - before["total_amount"], 2).alias(
                "amount_delta"
            ),
        )
    )


def get_status_transitions(log: DataFrame) -> DataFrame:
    """Return one row per order status transition, with the time spent in the previous status as ``micros``."""
    changes = _filter_timestamped_changes(log).where(
        F.col("status").isNotNull() & ~is_delete()
    )
    return (
        Timeline.of(changes, ["order_id"], get_log_sort_columns(log))
        .scan(from_status=previous(F.col("status")))
        .where(~F.equal_null("status", "from_status"))
        .scan(since=previous(F.col("event_time")))
        .rows.where(F.col("from_status").isNotNull())
        .select(
            "order_id",
            "from_status",
            F.col("status").alias("to_status"),
            micros_between("since", "event_time").alias("micros"),
        )
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Return the transition count, distinct order count, and mean, exact median and max duration per status pair."""
    group_keys = ["from_status", "to_status"]
    transitions = materialize(get_status_transitions(log))
    totals = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(F.col("micros") / 1e6).alias("avg_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )
    medians = exact_median(transitions, group_keys, "micros").withColumn(
        "median_seconds", F.col("median") / 1e6
    )
    return totals.join(medians, group_keys).select(
        *group_keys,
        "move_count",
        "order_count",
        "avg_seconds",
        "median_seconds",
        "max_seconds",
    )


def daily_backlog(log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the end-of-day order count and total amount per status for each day in the range.

    An order contributes a positive delta on the day it enters a status and a negative one on the day it leaves.
    Deltas are aggregated per day before being carried forward, which avoids exploding each order across all days.
    """
    changes = (
        _filter_timestamped_changes(log)
        .select(
            "order_id",
            "status",
            "total_amount",
            "operation",
            *get_log_sort_columns(log),
        )
        .withColumn("day", F.greatest(utc_day("event_time"), F.lit(first_day)))
        .where(F.col("day") <= last_day)
    )
    # Deduplication leaves at most one row per order per day in the range, which bounds the window partition size.
    end_day = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    intervals = (
        last_per_key(changes, ["order_id", "day"], get_log_sort_columns(log))
        .withColumn("left_on", end_day)
        .where(~is_delete())
    )
    amount = F.coalesce(F.col("total_amount").try_cast(MONEY), F.lit(0))
    deltas = [
        {"day": F.col("day"), "sign": F.lit(1)},
        {"day": F.col("left_on"), "sign": F.lit(-1)},
    ]
    return (
        intervals.select("status", amount.alias("amount"), explode_entries(deltas))
        .where(F.col("day").isNotNull())
        .groupBy("status", "day")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * F.col("amount")).alias("amount"),
        )
        .withColumn(
            "snapshot_day",
            F.explode(F.sequence(F.unix_date("day"), F.unix_date(F.lit(last_day)))),
        )
        .groupBy(F.date_from_unix_date("snapshot_day").alias("snapshot_day"), "status")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .where(F.col("order_count") > 0)
    )


def _filter_timestamped_changes(log: DataFrame) -> DataFrame:
    """Keep the changes that have both an order id and an event time."""
    return log.where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
