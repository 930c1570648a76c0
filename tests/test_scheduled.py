"""Tests for statistics publishing, scheduled jobs, data retention and customer erasure.

All messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import logging
from unittest import mock

import pytest

from changelake.functions.times import DAY, HOUR, MINUTE
from changelake.jobs import daily_stats, retention, scheduled
from changelake.jobs.change_loads import open_quarantine_table
from changelake.operators.state import current_orders
from changelake.operators.statistics import daily_order_stats
from changelake.plans.upkeep import HISTORY_HORIZON
from changelake.schemas import COMMITS, MESSAGE
from changelake.storage.edits import DeleteResult
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_ARRIVAL_DAY
from changelake.storage.parquet import ParquetTable
from changelake.storage.table import MissingTableError
from tests.builders import (
    NOON,
    NOON_MILLIS,
    simulate_restart,
    change,
    crash_in,
    data_files,
    make_df,
    make_change_log,
    make_message_rows,
    messages,
)
from tests.compare import assert_same_rows, rows
from tests.odd_exports import ORDER_TOPIC

TOMORROW = NOON + DAY
EARLY_CHANGES = [
    {"order_id": 1, "total_amount": 1.0},
    {"order_id": 2, "total_amount": 2.0, "order_date": TOMORROW},
]
LATE_CHANGE = {
    "order_id": 3,
    "total_amount": 4.0,
    "order_date": TOMORROW,
    "processed_time": NOON + HOUR,
}


def get_untouched_partitions(table, files_before):
    return {
        name.partition("/")[0] for name in files_before & data_files(table.location())
    }


def test_backfill_rewrites_only_partitions_in_date_range(spark, warehouse):
    stats = warehouse.daily_stats()
    log_df = make_change_log(spark, *EARLY_CHANGES, LATE_CHANGE, {"order_id": 4})
    assert daily_stats.publish(make_change_log(spark, *EARLY_CHANGES), stats) == 2
    files_before = data_files(stats.location())

    assert (
        daily_stats.backfill(
            log_df, stats, (NOON - 9 * DAY).date(), (NOON - DAY).date()
        )
        == 0
    )
    assert data_files(stats.location()) == files_before
    assert daily_stats.backfill(log_df, stats, TOMORROW.date(), TOMORROW.date()) == 1
    assert get_untouched_partitions(stats, files_before) == {"stats_day=2025-11-03"}
    assert rows(stats.read(), "order_count", "total_revenue") == [(1, 1.0), (2, 6.0)]


def test_day_failing_validation_is_recorded_and_keeps_previous_stats(spark, warehouse):
    stats = warehouse.daily_stats()
    held_days = warehouse.table("held")
    daily_stats.publish(make_change_log(spark, *EARLY_CHANGES), stats)
    daily_stats.publish_validated(
        make_change_log(spark, *EARLY_CHANGES, LATE_CHANGE, {"order_id": None}),
        stats,
        held_days,
        now=TOMORROW,
    )
    assert rows(held_days.read(), "order_day", "row_count", "bad_rows") == [
        (NOON.date(), 2, 1)
    ]
    assert rows(stats.read(), "order_count", "total_revenue") == [(1, 1.0), (2, 6.0)]


def test_refresh_clears_previous_day_of_moved_order_after_crash(spark, warehouse):
    initial_changes = [*EARLY_CHANGES, {"order_id": 9, "order_date": NOON - DAY}]
    updated_log_df = make_change_log(
        spark, *initial_changes, LATE_CHANGE | {"order_id": 1}
    )
    stats = warehouse.daily_stats(daily_stats.CURRENT_STATS)
    assert (
        daily_stats.refresh_current_stats(
            make_change_log(spark, *initial_changes), warehouse
        )
        == 3
    )
    files_before = data_files(stats.location())

    with crash_in(LatestStateTable, "store"):
        daily_stats.refresh_current_stats(updated_log_df, warehouse)
    assert [
        daily_stats.refresh_current_stats(updated_log_df, warehouse) for _ in range(2)
    ] == [2, 0]
    assert get_untouched_partitions(stats, files_before) == {"stats_day=2025-11-02"}
    assert_same_rows(
        stats.rows().drop("last_load"),
        daily_order_stats(current_orders(updated_log_df)),
    )


def test_refresh_counts_remaining_rows_of_partially_read_batch(spark, warehouse):
    daily_stats.refresh_current_stats(make_change_log(spark, *EARLY_CHANGES), warehouse)
    assert (
        daily_stats.refresh_current_stats(
            make_change_log(spark, *EARLY_CHANGES, {"order_id": 3}), warehouse
        )
        == 1
    )
    stats_df = warehouse.daily_stats(daily_stats.CURRENT_STATS).read()
    assert rows(stats_df, "stats_day", "order_count", "last_load") == [
        (NOON.date(), 2, 1),
        (TOMORROW.date(), 1, 0),
    ]


def test_refresh_tracks_moved_orders_and_ignores_stale_changes(spark, warehouse):
    changes = [{"order_id": order_id} for order_id in range(100)]
    daily_stats.refresh_current_stats(make_change_log(spark, *changes), warehouse)
    moved = {"order_id": 1, "order_date": TOMORROW}
    stale = {"order_id": 2, "order_date": TOMORROW, "event_time": None}
    for hours, batch in enumerate(
        [
            [moved, stale],
            [{"order_id": 3}],
            [{"order_id": 100, "order_date": TOMORROW}],
        ],
        1,
    ):
        changes += [row | {"processed_time": NOON + hours * HOUR} for row in batch]
        daily_stats.refresh_current_stats(make_change_log(spark, *changes), warehouse)
    stats_df = warehouse.daily_stats(daily_stats.CURRENT_STATS).read()
    assert rows(stats_df, "stats_day", "order_count", "last_load") == [
        (NOON.date(), 99, 2),
        (TOMORROW.date(), 2, 3),
    ]


def test_quality_warnings_are_logged_without_raising(spark, caplog):
    with caplog.at_level(logging.WARNING, "changelake"):
        report_df = scheduled.report_quality(
            make_change_log(spark, *EARLY_CHANGES), now=NOON
        )
    assert caplog.messages == ["quality check future_dates: 1"]
    assert report_df.count() == 5


@pytest.fixture
def topic(spark):
    return mock.Mock(
        read=mock.Mock(return_value=messages(spark, change(1), change(2), change(3)))
    )


@pytest.fixture
def run_hourly(spark, warehouse, topic):
    offset_commit = make_message_rows([None])[0] | {
        "consumer_group": "lake_writer",
        "next_offset": 1,
        "committed_at": NOON,
    }
    return lambda now, **kwargs: scheduled.run_hourly_job(
        topic, make_df(spark, COMMITS, [offset_commit]), warehouse, now, **kwargs
    )


def test_hourly_job_stops_at_first_failed_step(warehouse, run_hourly):
    report = run_hourly(NOON + 61 * MINUTE)
    assert (report.capture_ok, report.total_lag) == (False, None)
    with pytest.raises(MissingTableError):
        run_hourly(NOON)
    assert not warehouse.daily_stats().exists()


def test_hourly_job_reads_topic_once_from_last_ingested_offset(
    spark, warehouse, topic, run_hourly
):
    warehouse.change_log().append(make_change_log(spark, *EARLY_CHANGES))
    assert run_hourly(NOON).total_lag == 2
    topic.read.assert_called_once_with(spark, {ORDER_TOPIC: {0: 0}}, tolerate_loss=True)


def test_incremental_hourly_job_refreshes_only_days_with_new_rows(
    spark, warehouse, run_hourly
):
    log = warehouse.change_log()
    stats = warehouse.daily_stats()
    log.append(make_change_log(spark, *EARLY_CHANGES))
    run_hourly(NOON)
    files_before = data_files(stats.location())
    log.append(make_change_log(spark, LATE_CHANGE))

    report = run_hourly(NOON + HOUR, since=NOON + MINUTE)

    assert (
        report.total_lag,
        report.stats_rows,
        report.stats_revenue,
        report.log_rows,
    ) == (2, 2, 7.0, 3)
    assert (report.last_update, report.log_location) == (NOON + HOUR, log.location())
    assert get_untouched_partitions(stats, files_before) == {"stats_day=2025-11-03"}


def test_stats_pipeline_ingests_only_new_messages(inbox, warehouse):
    inbox.deliver(
        make_message_rows(
            [
                change(1, order_date=NOON_MILLIS, total_amount=2.5),
                None,
                b"oops",
                {"op": "u"},
            ]
        )
    )
    for _ in range(2):
        report_df = scheduled.run_stats_pipeline(inbox.source, warehouse, NOON)
    assert ("total_records", 1, False) in rows(report_df)
    assert rows(warehouse.daily_stats().read(), "order_count", "total_revenue") == [
        (1, 2.5)
    ]
    assert rows(open_quarantine_table(warehouse).read(), "reason") == [
        ("malformed",),
        ("missing_key",),
    ]


def test_message_expiry_is_idempotent_and_skips_newer_partitions(spark, warehouse):
    table = warehouse.table("messages", BY_ARRIVAL_DAY)
    table.append(
        make_df(
            spark,
            MESSAGE,
            [{"msg_time": NOON + delta} for delta in (-DAY, -HOUR, 0 * HOUR, DAY)],
        )
    )
    files_before = data_files(table.location())
    results = [
        retention.expire_messages(table, NOON + 7 * DAY, retention.DATA_RETENTION)
        for _ in range(2)
    ]
    assert results == [DeleteResult(removed=2, kept=2), DeleteResult(removed=0, kept=2)]
    assert get_untouched_partitions(table, files_before) == {"arrival_day=2025-11-04"}


def test_trim_change_log_preserves_current_orders_and_is_idempotent(odd, warehouse):
    log = warehouse.change_log()
    log.append(odd.table("order_log"))
    first_result, second_result = (
        retention.trim_change_log(log, HISTORY_HORIZON) for _ in range(2)
    )
    assert first_result.removed > 0
    assert second_result == DeleteResult(removed=0, kept=first_result.kept)
    assert_same_rows(
        *[
            current_orders(log_df).drop("change_count")
            for log_df in (log.read(), odd.table("order_log"))
        ]
    )


def test_erasure_removes_customer_from_all_warehouse_files(spark, warehouse):
    log = warehouse.change_log()
    order_customer_ids = [(1, 7), (1, None), (1, 8), (2, 8)]
    log.append(
        make_change_log(
            spark,
            *[
                {"order_id": order_id, "customer_id": customer_id}
                for order_id, customer_id in order_customer_ids
            ],
        )
    )
    log.append(
        make_change_log(
            spark, {"order_id": 3, "customer_id": 7, "order_date": TOMORROW}
        )
    )
    tombstone_df = messages(spark, None, msg_key=b'{"customer_id":7}')

    reports = [retention.erase_deleted_customers(tombstone_df, log) for _ in range(2)]

    assert reports == [
        retention.ErasureReport(customers=1, rows_removed=4),
        retention.ErasureReport(customers=1, rows_removed=0),
    ]
    paths = [warehouse.folder(name) for name in data_files(warehouse.folder())]
    assert rows(spark.read.parquet(*paths), "order_id", "customer_id") == [(2, 8)]


def test_erasure_fails_while_staged_copy_from_previous_run_exists(spark, warehouse):
    log = warehouse.change_log()
    tombstone_df = messages(spark, None, msg_key=b'{"customer_id":7}')
    for customer_id in (7, 8):
        log.append(
            make_change_log(
                spark, {"order_id": customer_id, "customer_id": customer_id}
            )
        )
    with crash_in(ParquetTable, "_insert"):
        scheduled.nightly_run(log)

    reopened_log = simulate_restart(warehouse).change_log()
    with pytest.raises(retention.IncompleteErasureError, match="_rewrites/order_log/"):
        retention.erase_deleted_customers(tombstone_df, reopened_log)
    assert rows(reopened_log.read(), "customer_id") == [(8,)]

    retention.erase_deleted_customers(tombstone_df, log)
    assert len(data_files(warehouse.folder())) == 1


def test_deduplicate_change_log_is_idempotent(odd, warehouse):
    first_target = warehouse.change_log("once")
    second_target = warehouse.change_log("twice")
    first_result = retention.deduplicate_change_log(
        odd.table("order_log"), first_target
    )
    assert first_result.removed > 0
    assert retention.deduplicate_change_log(
        first_target.rows(), second_target
    ) == DeleteResult(removed=0, kept=first_result.kept)
