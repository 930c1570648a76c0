"""Data quality checks for the change log: counters, duplicates, invalid event sequences and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from changelake.functions.times import utc_day
from changelake.functions.values import differing_fields, fingerprint, is_true
from changelake.operators.envelopes import parse_order_changes
from changelake.operators.keyed import first_per_key, has_hot_key, union_all
from changelake.operators.reports import explode_entries
from changelake.operators.state import is_delete, get_log_sort_columns
from changelake.operators.timeline import Timeline, previous
from changelake.schemas import (
    CHANGE_ORDER,
    CREATE,
    DELETE,
    OPERATIONS,
    ORDER_FIELDS,
    ORDER_IMAGE,
    UPDATE,
)
from changelake.session import materialize, shuffle_partitions

TOTAL_RECORDS = "total_records"


def row_quality_checks(now: datetime) -> dict[str, Column]:
    """Return the predicates that flag invalid log rows, keyed by counter name."""
    return {
        "null_order_ids": F.col("order_id").isNull(),
        "negative_amounts": F.col("total_amount") < 0,
        "future_dates": F.col("order_date") > now,
    }


def quality_counters(
    log: DataFrame, now: datetime, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return one row with the five quality counters, using a single scan. Duplicates are ``keys`` with multiple rows."""
    checks = row_quality_checks(now)
    counts_per_key = log.groupBy(*keys).agg(
        F.count("*").alias(TOTAL_RECORDS),
        *[F.count_if(is_invalid).alias(name) for name, is_invalid in checks.items()],
    )
    return counts_per_key.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in (TOTAL_RECORDS, *checks)],
        F.count_if(F.col(TOTAL_RECORDS) > 1).alias("duplicate_orders"),
    )


def quality_report(
    log: DataFrame, now: datetime, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Unpivot the quality counters into rows and flag failed checks as warnings."""
    counters = quality_counters(log, now, keys)
    return counters.select(
        explode_entries(
            {"check_name": F.lit(name), "value": F.col(name)}
            for name in counters.columns
        )
    ).withColumn(
        "is_warning", (F.col("value") > 0) & (F.col("check_name") != TOTAL_RECORDS)
    )


def daily_quality(
    log: DataFrame, now: datetime, max_invalid_percent: float
) -> DataFrame:
    """Count total and invalid rows per order day, and flag the days that meet the threshold for publishing."""
    return (
        log.groupBy(utc_day("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(reduce(or_, row_quality_checks(now).values())).alias("bad_rows"),
        )
        .withColumn(
            "published",
            F.col("bad_rows") * 100 <= F.col("row_count") * max_invalid_percent,
        )
    )


def duplicate_keys(log: DataFrame) -> DataFrame:
    """Find order ids that appear in multiple rows. More rows than distinct changes indicates a replay."""
    return (
        log.groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("event_time", "operation")).alias(
                "distinct_changes"
            ),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .where(F.col("row_count") > 1)
    )


def impossible_sequences(log: DataFrame) -> DataFrame:
    """Find invalid transitions from an order's previous log row, which indicate lost or replayed changes."""
    sort_columns = get_log_sort_columns(log)
    id_columns = [name for name in sort_columns if name != "event_time"]
    operation = F.col("operation")
    previous_change = F.col("earlier")
    requires_existing_row = operation.isin(UPDATE, DELETE)
    violation_type = (
        F.when(~is_true(operation.isin(*OPERATIONS)), "unknown_operation")
        .when(requires_existing_row & previous_change.isNull(), "no_create")
        .when(requires_existing_row & previous_change["deleted"], "after_delete")
        .when((operation == CREATE) & ~previous_change["deleted"], "repeated_create")
    )
    return (
        Timeline.of(
            log.where(F.col("order_id").isNotNull()), ["order_id"], sort_columns
        )
        .scan(earlier=previous(F.struct(*id_columns, is_delete().alias("deleted"))))
        .rows.select(
            *id_columns,
            "order_id",
            "operation",
            *[previous_change[name].alias(f"previous_{name}") for name in id_columns],
            violation_type.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def lost_updates(messages: DataFrame) -> DataFrame:
    """Find updates whose before image differs from the after image of the order's previous change."""
    before = F.col("before")
    previous_change = F.col("earlier")
    changes = parse_order_changes(messages, before=ORDER_IMAGE).select(
        fingerprint(F.col("msg_value")).alias("digest"),
        "order_id",
        F.when(F.col("operation") == UPDATE, before.dropFields("order_id")).alias(
            "before"
        ),
        F.col("after").dropFields("order_id").alias("after"),
        *CHANGE_ORDER,
    )
    previous_change_scan = previous(F.struct("msg_partition", "msg_offset", "after"))
    return (
        union_all(
            timeline.scan(earlier=previous_change_scan).rows
            for timeline in _build_order_timelines(materialize(changes))
        )
        .where(before.isNotNull() & previous_change["after"].isNotNull())
        .select(
            "msg_partition",
            "msg_offset",
            "order_id",
            previous_change["msg_partition"].alias("previous_partition"),
            previous_change["msg_offset"].alias("previous_offset"),
            differing_fields(before, previous_change["after"], ORDER_FIELDS).alias(
                "differing"
            ),
        )
        .where(F.col("differing") != "")
    )


def _build_order_timelines(changes: DataFrame) -> list[Timeline]:
    """Build separate timelines for regular and hot order keys, keeping the first delivery of each payload.

    Identical payloads share an order id, so one shuffle by order id covers both deduplication and sorting.
    Hot keys would skew that shuffle, so they are deduplicated across all tasks before being split into slices.
    """

    def deduplicate_payloads(rows: DataFrame) -> DataFrame:
        return first_per_key(
            rows, ["order_id", "digest"], ["msg_partition", "msg_offset"]
        ).drop("digest")

    is_hot = has_hot_key(changes, ["order_id"])
    num_partitions = shuffle_partitions(changes.sparkSession)
    # Deduplicating and ordering in one task buffers two sorts, so double the partitions to halve the rows per task.
    regular_changes = deduplicate_payloads(
        changes.where(~is_hot).repartition(2 * num_partitions, "order_id")
    )
    hot_key_changes = materialize(deduplicate_payloads(changes.where(is_hot)))
    return [
        Timeline(regular_changes, ("order_id",), CHANGE_ORDER, has_cuts=False),
        Timeline.of(hot_key_changes, ["order_id"], CHANGE_ORDER).spread_over(
            num_partitions
        ),
    ]


def column_statistics(rows: DataFrame) -> DataFrame:
    """Profile each column of a stored table: null count, exact distinct count, and min/max or maximum length.

    Each column is scanned and aggregated separately. Multiple distinct counts in one aggregation
    would replicate every full row once per column.
    """
    return union_all(_profile_column(rows, field) for field in rows.schema)


def _profile_column(rows: DataFrame, field: StructField) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    metric_specs = [
        ("min_number", NumericType, F.min(value), "double"),
        ("max_number", NumericType, F.max(value), "double"),
        ("min_time", TimestampType, F.min(value), "timestamp_ltz"),
        ("max_time", TimestampType, F.max(value), "timestamp_ltz"),
        ("max_length", StringType, F.max(F.length(value)), "bigint"),
    ]
    return (
        rows.groupBy(F.col(field.name).alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *[
                (aggregate if isinstance(field.dataType, input_type) else F.lit(None))
                .cast(sql_type)
                .alias(name)
                for name, input_type, aggregate, sql_type in metric_specs
            ],
        )
    )
