"""Tests that streaming results are unaffected by micro-batch boundaries, arrival order and crashes."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest

from changelake.functions.times import DAY, HOUR
from changelake.operators.flat_rows import filter_table_messages
from changelake.plans import streams_sql
from changelake.schemas import (
    CAPTURED_ITEMS,
    CAPTURED_ORDERS,
    ORDER_IMAGE,
    STRING,
    extend_schema,
)
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_EVENT_DAY, IDS_PER_BLOCK
from changelake.storage.parquet import ParquetTable
from changelake.streaming import aggregates, change_log, current, router
from changelake.streaming.item_join import ItemJoin
from tests.builders import (
    NOON,
    NOON_MILLIS,
    change,
    crash_in,
    data_files,
    local,
    drop_last_checkpoint_commit,
    make_message_rows,
)
from tests.compare import assert_same_rows, to_records, rows, run_sql
from tests.odd_exports import MILLISECOND


@pytest.fixture
def run_roughly(odd, inbox, warehouse):
    """Return a runner that streams topic dumps in three out-of-order batches, replaying the second on restart."""

    def run(start_query, dumps=("order_topic",)):
        message_rows = [
            row for dump in dumps for row in pq.read_table(odd.path(dump)).to_pylist()
        ]
        inbox.deliver(message_rows[0::3]).deliver(message_rows[1::3])
        start_query(inbox.source).awaitTermination()
        drop_last_checkpoint_commit(warehouse)
        inbox.deliver(message_rows[2::3])
        start_query(inbox.source).awaitTermination()

    return run


@pytest.fixture
def assert_matches(odd):
    def assert_matches_sql(actual_df, reference_sql):
        expected = run_sql(reference_sql, odd.folder)
        assert_same_rows(actual_df.select(*expected.schema.names), expected)

    return assert_matches_sql


def test_change_log(warehouse, run_roughly, assert_matches):
    log = warehouse.change_log()
    run_roughly(
        partial(
            change_log.ingest_changes,
            log=log,
            after_batch=[change_log.compact_every(2, log)],
        )
    )
    assert_matches(log.read(), streams_sql.STREAMED_CHANGE_LOG)


def test_distinct_events(warehouse, run_roughly, assert_matches):
    events = warehouse.table("events", BY_EVENT_DAY)
    run_roughly(partial(change_log.ingest_distinct_events, events=events))
    assert_matches(events.read(), streams_sql.STREAM_DROP_REDELIVERIES)


def test_current_orders(warehouse, run_roughly, assert_matches):
    run_roughly(partial(current.upsert_orders, warehouse=warehouse))
    assert_matches(current.live_orders(warehouse), streams_sql.STREAM_UPSERT_ORDERS)


def test_current_revenue(warehouse, run_roughly, assert_matches):
    run_roughly(partial(current.track_revenue, warehouse=warehouse))
    assert_matches(current.live_revenue(warehouse), streams_sql.STREAM_CURRENT_REVENUE)


def test_stuck_orders(warehouse, run_roughly, assert_matches):
    run_roughly(partial(current.watch_stuck_orders, warehouse=warehouse))
    assert_matches(current.stuck_orders(warehouse), streams_sql.STREAM_STUCK_ORDERS)


def test_daily_stats(warehouse, run_roughly, assert_matches):
    run_roughly(partial(aggregates.track_daily_stats, stats=warehouse.daily_stats()))
    # The distinct-customer sketch is exact at this low cardinality.
    assert_matches(warehouse.daily_stats().read(), streams_sql.EXACT_STREAMED_STATS)


def test_hourly_counts(warehouse, run_roughly, assert_matches):
    counts = warehouse.table("counts")
    run_roughly(partial(aggregates.track_hourly_changes, counts=counts))
    assert_matches(counts.read(), streams_sql.STREAM_HOURLY_CHANGE_COUNTS)


def test_routing(warehouse, run_roughly, assert_matches):
    run_roughly(
        partial(router.route_topics, warehouse=warehouse),
        ["order_flat_topic", "shop_topics"],
    )
    assert_matches(
        router.read_routed_messages(warehouse), streams_sql.ROUTE_TOPICS_TO_TABLES
    )
    assert set(CAPTURED_ITEMS.schema) <= set(
        warehouse.open("order_items").read().schema
    )


def test_order_item_join(spark, warehouse, run_roughly, assert_matches):
    def start_query(source):
        stream_df = source.read_stream(spark)
        return ItemJoin(warehouse).start(
            filter_table_messages(stream_df, CAPTURED_ITEMS),
            filter_table_messages(stream_df, CAPTURED_ORDERS),
        )

    run_roughly(start_query, ["order_topic", "shop_topics"])
    assert_matches(ItemJoin(warehouse).result(), streams_sql.STREAM_ORDER_ITEM_JOIN)


def test_replay_completes_partially_written_batch_including_duplicates(
    inbox, warehouse
):
    log = warehouse.change_log()
    inbox.deliver(
        make_message_rows([change(1, order_date=0), change(2, order_date=NOON_MILLIS)])
        * 2
    )
    change_log.ingest_changes(inbox.source, log).awaitTermination()
    drop_last_checkpoint_commit(warehouse)
    (local(log.location()) / min(data_files(log.location()))).unlink()

    change_log.ingest_changes(inbox.source, log).awaitTermination()
    assert rows(log.read(), "order_id") == [(1,), (1,), (2,), (2,)]


def test_batch_without_changes_writes_no_files_and_schema_can_evolve_on_restart(
    inbox, warehouse
):
    log = warehouse.change_log()
    change_log.ingest_changes(
        inbox.deliver(make_message_rows([None, {}])).source, log
    ).awaitTermination()
    assert log.exists() and not data_files(log.location())

    inbox.deliver(make_message_rows([change(1, coupon_code="SAVE5")], first_offset=2))
    change_log.ingest_changes(
        inbox.source, log, image=extend_schema(ORDER_IMAGE, coupon_code=STRING)
    ).awaitTermination()
    assert rows(log.read(), "order_id", "coupon_code") == [(1, "SAVE5")]


def test_progress_and_quarantine_record_replayed_batch_once(inbox, warehouse):
    progress = warehouse.table("progress")
    quarantine = warehouse.table("quarantine")
    callbacks = [change_log.record_progress(progress)]
    start_query = partial(
        change_log.ingest_changes,
        log=warehouse.change_log(),
        quarantine=quarantine,
        after_batch=callbacks,
    )
    # The second payload is deliberately malformed JSON.
    start_query(
        inbox.deliver(
            make_message_rows([change(1), b"{", None, {}], first_offset=5)
        ).source
    ).awaitTermination()
    drop_last_checkpoint_commit(warehouse)
    start_query(inbox.source).awaitTermination()

    (batch,) = to_records(progress.read())
    assert (batch["batch_id"], batch["messages_read"], batch["rows_written"]) == (
        0,
        4,
        1,
    )
    assert '"first_offset":5,"end_offset":9' in batch["offsets"]
    assert rows(quarantine.read(), "msg_offset", "reason", "msg_value") == [
        (6, "malformed", b"{"),
        (8, "missing_key", b"{}"),
    ]


@pytest.mark.parametrize(
    "failure",
    [(ParquetTable, "_insert"), (LatestStateTable, "store")],
    ids=["storing_totals", "storing_orders"],
)
def test_revenue_counts_batch_exactly_once_after_crash(inbox, warehouse, failure):
    def run_query():
        current.track_revenue(inbox.source, warehouse).awaitTermination()

    inbox.deliver(
        make_message_rows(
            [
                change(order_id, "c", at=1, status="pending", total_amount=10)
                for order_id in (1, 2)
            ]
        )
    )
    run_query()
    inbox.deliver(
        make_message_rows(
            [change(1, at=2, status="shipped", total_amount=7), change(2, "d", at=2)], 2
        )
    )
    with crash_in(*failure):
        run_query()
    run_query()
    assert rows(current.live_revenue(warehouse)) == [(None, "shipped", 1, 7)]


def test_stuck_order_alert_fires_as_stream_time_advances_and_clears_on_update(
    inbox, warehouse
):
    def ingest_and_get_alerts(value, offset, arrival_time):
        inbox.deliver(make_message_rows([value], offset, msg_time=arrival_time))
        current.watch_stuck_orders(inbox.source, warehouse).awaitTermination()
        return rows(current.stuck_orders(warehouse), "order_id")

    assert ingest_and_get_alerts(change(1, status="pending"), 0, NOON + DAY) == []
    assert ingest_and_get_alerts(None, 1, NOON + DAY + HOUR) == [(1,)]
    assert ingest_and_get_alerts(change(1, status="shipped"), 2, NOON) == []


def test_only_partitions_with_changed_alerts_are_rewritten(inbox, warehouse):
    alerts = warehouse.table(current.STUCK_ORDERS)
    later_millis = NOON_MILLIS + 2 * DAY // MILLISECOND
    pending_orders = [
        change(1, status="pending"),
        change(IDS_PER_BLOCK, at=later_millis, status="pending"),
    ]
    inbox.deliver(make_message_rows(pending_orders, msg_time=NOON + 2 * DAY))
    current.watch_stuck_orders(inbox.source, warehouse).awaitTermination()
    files_before = data_files(alerts.location())

    inbox.deliver(make_message_rows([None], first_offset=2, msg_time=NOON + 4 * DAY))
    current.watch_stuck_orders(inbox.source, warehouse).awaitTermination()
    assert rows(current.stuck_orders(warehouse), "order_id") == [(1,), (IDS_PER_BLOCK,)]
    assert files_before and files_before < data_files(alerts.location())


def test_stuck_orders_query_has_no_stateful_operators(inbox, warehouse):
    inbox.deliver(
        make_message_rows(
            [change(order_id, status="delivered") for order_id in range(20)]
        )
    )
    query = current.watch_stuck_orders(inbox.source, warehouse)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []


def test_ingest_without_quarantine_logs_dropped_message_count_per_batch(
    inbox, warehouse, caplog
):
    log = warehouse.change_log()
    for invalid_payloads in ([b"oops", {"order_id": 2}], [b"oops"], []):
        inbox.deliver(make_message_rows([change(1), None, *invalid_payloads]))
        change_log.ingest_changes(inbox.source, log).awaitTermination()
    assert [message for message in caplog.messages if "dropped" in message] == [
        f"{log.name}: batch {batch_id} dropped {count} messages that name no order"
        for batch_id, count in [(0, 2), (1, 1)]
    ]
