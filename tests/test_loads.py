"""Tests for batch loads and merges: reported metrics and idempotency.

All messages, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
from decimal import Decimal
from functools import partial

import pytest

from changelake.functions.times import HOUR
from changelake.jobs import change_loads, flat_loads, intake, merges
from changelake.operators.reconcile import compare_rows
from changelake.plans import loads_sql
from changelake.plans.calendar import EXPORTED_AT
from changelake.schemas import (
    CAPTURED_ITEMS,
    CAPTURED_PRODUCTS,
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    MESSAGE,
    ORDER_REQUESTS,
    ORDERS,
    PRODUCTS,
)
from changelake.sources.exports import CUSTOMER_TOPIC
from changelake.sources.topics import TopicDump
from changelake.storage import folders
from changelake.storage.parquet import ParquetTable
from tests.builders import (
    NOON,
    NOON_MILLIS,
    change,
    crash_in,
    data_files,
    make_df,
    local,
    make_change_log,
    make_message_rows,
    messages,
)
from tests.compare import assert_same_rows, rows, run_sql

# The last value is intentionally truncated.
FLAT_VALUES = [
    {"order_id": 1, "total_amount": "9.50"},
    {"order_id": 2},
    None,
    b'{"order_id":',
]


@pytest.fixture
def empty_topic(data_dirs):
    return TopicDump([f"{data_dirs['empty']}/order_flat_topic.parquet"])


def counts(report):
    return report.messages_read, report.rows_parsed, report.rows_written


def test_table_load_overwrites_unless_topic_is_empty(inbox, warehouse, empty_topic):
    flat_loads.load_table(
        inbox.deliver(make_message_rows(FLAT_VALUES)).source, warehouse
    )
    report = flat_loads.load_table(
        inbox.deliver(make_message_rows([{"order_id": 3}] * 4)).source, warehouse
    )
    assert counts(report) == (8, 6, 6)
    assert len(report.sample) == 5

    assert counts(flat_loads.load_table(empty_topic, warehouse)) == (0, 0, 0)
    assert warehouse.open(flat_loads.FLAT_ORDERS).read().count() == 6


def test_export_overwrites_previous_export_and_reports_files(
    spark, inbox, tmp_path, empty_topic
):
    source = inbox.deliver(make_message_rows(FLAT_VALUES)).source
    folder = str(tmp_path / "export")
    first, second = (flat_loads.export_folder(spark, source, folder) for _ in range(2))
    flat_loads.export_folder(spark, empty_topic, folder)
    assert counts(second) == (4, 2, 2)
    assert set(first.files).isdisjoint(second.files)
    assert {local(file).name for file in second.files} == data_files(folder)


def test_export_rejects_folder_with_unrelated_content(spark, inbox, tmp_path):
    with pytest.raises(ValueError, match="not a Parquet export"):
        flat_loads.export_folder(
            spark, inbox.deliver(make_message_rows(FLAT_VALUES)).source, str(tmp_path)
        )
    assert data_files(str(inbox.folder))


def test_archive_appends_one_file_per_small_batch(inbox, warehouse, empty_topic):
    source = (
        inbox.deliver(make_message_rows(FLAT_VALUES))
        .deliver(make_message_rows(FLAT_VALUES))
        .source
    )
    reports = [
        flat_loads.archive_messages(topic, warehouse)
        for topic in (source, empty_topic, source)
    ]
    assert [report.rows_written for report in reports] == [8, 0, 8]
    assert "kafka_timestamp:timestamp" in reports[0].schema
    assert len(data_files(warehouse.folder(flat_loads.ARCHIVE))) == 2


def test_offsets_are_committed_only_after_messages_are_written(spark, inbox, warehouse):
    def load():
        return flat_loads.load_from_saved_offsets(
            inbox.source, warehouse.table("bookmarks"), "reader", folder
        )

    folder = warehouse.folder("loaded")
    inbox.deliver(make_message_rows(FLAT_VALUES, first_offset=10))
    with crash_in(flat_loads, "_save"):
        load()
    assert [load(), load()] == [4, 0]
    inbox.deliver(make_message_rows([{"order_id": 3}], first_offset=14))
    assert load() == 1
    assert rows(spark.read.parquet(folder), "msg_offset") == [
        (10,),
        (11,),
        (12,),
        (13,),
        (14,),
    ]


def test_bootstrap_loads_snapshot_once_even_if_first_run_crashes(spark, warehouse):
    orders = make_df(spark, ORDERS, [{"order_id": 1}])
    log = warehouse.change_log()
    with crash_in(folders, "write_marker", call=2):
        change_loads.bootstrap_from_snapshot(
            orders, NOON, messages(spark, change(2)), log
        )
    change_loads.bootstrap_from_snapshot(orders, NOON, messages(spark, change(2)), log)
    assert (
        change_loads.bootstrap_from_snapshot(
            orders, NOON, messages(spark, change(2), change(1, "d")), log
        )
        == 1
    )
    assert rows(log.read(), "order_id", "operation") == [(1, "d"), (1, "r"), (2, "u")]


def test_repair_reconciles_log_and_preserves_newer_changes(spark, warehouse):
    source = make_df(
        spark,
        ORDERS,
        [{"order_id": n, "order_date": NOON, "status": "shipped"} for n in (1, 2, 4)],
    )
    log = warehouse.change_log()
    log.append(
        make_change_log(
            spark,
            {"order_id": 1},
            {"order_id": 3},
            {"order_id": 4, "event_time": NOON + 2 * HOUR},
        )
    )
    first, second = (
        change_loads.repair_from_snapshot(source, NOON + HOUR, log) for _ in range(2)
    )
    assert rows(first, "order_id", "operation") == [(1, "r"), (2, "r"), (3, "d")]
    assert second.isEmpty()
    assert rows(compare_rows(source, log.read()), "order_id") == [(4,)]


def test_each_message_is_classified_once_as_valid_tombstone_or_quarantined(
    spark, warehouse
):
    topic = messages(
        spark, change(1), None, b"oops", {"op": "u"}, change(2, total_amount="AYag")
    )
    for _ in range(2):
        outcomes = change_loads.load_with_quarantine(topic.union(topic), warehouse)
    assert outcomes == dict.fromkeys(
        ["sound", "tombstone", "malformed", "missing_key", "bad_field"], 1
    )
    assert rows(warehouse.open(change_loads.VALID_CHANGES).read(), "order_id") == [(1,)]
    assert rows(change_loads.open_quarantine_table(warehouse).read(), "msg_offset") == [
        (2,),
        (3,),
        (4,),
    ]


def test_dead_letter_replay_is_idempotent(spark, warehouse):
    log = warehouse.change_log()
    raw_table = warehouse.table("raw")
    log.append(make_change_log(spark, {"order_id": 1}))
    dead_letters = messages(
        spark, change(1), {"payload": change(2)}, change(2), b"oops"
    )
    appended = [
        rows(
            change_loads.replay_dead_letters(dead_letters, log, raw_table), "msg_offset"
        )
        for _ in range(2)
    ]
    assert appended == [[(1,)], []]
    assert rows(log.read(), "order_id") == [(1,), (2,)]
    assert rows(raw_table.read(), "msg_value") == [(b"oops",)]


def test_merge_reports_outcome_counts_and_recovers_from_failure(spark, warehouse):
    replica = merges.copy_orders(
        make_df(
            spark, ORDERS, [{"order_id": n, "updated_at": NOON} for n in (1, 2, 3)]
        ),
        warehouse,
    )
    stale_change = change(3, at=NOON_MILLIS - 1, status="old")
    topic = messages(
        spark,
        change(1, status="new"),
        change(2, "d"),
        stale_change,
        change(4, "c"),
        change(5, "d"),
    )
    with crash_in(ParquetTable, "_save"):
        merges.merge_order_changes(topic, replica)
    assert rows(replica.read(), "order_id", "status") == [
        (1, None),
        (2, None),
        (3, None),
    ]

    report = merges.merge_order_changes(topic, replica)
    merges.merge_order_changes(topic, replica)
    assert report == merges.MergeReport(
        inserted=1, updated=1, deleted=1, stale=1, absent=1
    )
    assert rows(replica.read(), "order_id", "status") == [
        (1, "new"),
        (3, None),
        (4, None),
    ]


def test_late_flat_message_does_not_overwrite_newer_row(spark, warehouse):
    replica = merges.open_replica_table(CAPTURED_PRODUCTS, warehouse)
    newer, older = (
        {"product_id": 1, "price": f"{n}.00", "updated_at": NOON_MILLIS + n}
        for n in (2, 1)
    )
    merges.merge_row_changes(messages(spark, newer, older), replica, CAPTURED_PRODUCTS)
    assert merges.merge_row_changes(
        messages(spark, older), replica, CAPTURED_PRODUCTS
    ) == merges.MergeReport(stale=1)
    assert rows(replica.read(), "price") == [(Decimal("2.00"),)]


def _make_flat_change(key, row_id, hours, **fields):
    """Build a flat message arriving `hours` after noon, or a tombstone if no fields are given."""
    value = {key: row_id} | fields if fields else None
    return make_message_rows(
        [value],
        msg_key=json.dumps({key: row_id}).encode(),
        msg_time=NOON + hours * HOUR,
    )[0]


def _merge_in_batches(spark, replica, captured_table, message_rows, batches):
    for batch in batches:
        merges.merge_row_changes(
            make_df(spark, MESSAGE, [message_rows[index] for index in batch]),
            replica,
            captured_table,
        )


BATCH_SPLITS = [[range(5)], [(0, 1, 3), (2, 4)], [(2, 4), (0, 1, 3), (2, 4)]]


@pytest.mark.parametrize(
    "parts", BATCH_SPLITS, ids=["whole", "late_ones_last", "late_ones_again"]
)
def test_product_merge_is_independent_of_batch_split(spark, warehouse, parts):
    replica = merges.open_replica_table(CAPTURED_PRODUCTS, warehouse)
    make_product = partial(_make_flat_change, "product_id")
    replica.append(
        make_df(
            spark,
            PRODUCTS,
            [
                {"product_id": n, "category": "kept", "updated_at": NOON}
                for n in (1, 2, 3)
            ],
        )
    )
    message_rows = [
        make_product(1, -24),
        make_product(2, 2),
        make_product(
            2, 3, category="older than its tombstone", updated_at=NOON_MILLIS + 1
        ),
        make_product(3, 5, category="restored", updated_at=NOON_MILLIS + 5 * 3_600_000),
        make_product(3, 4),
    ]
    _merge_in_batches(spark, replica, CAPTURED_PRODUCTS, message_rows, parts)
    assert rows(replica.read(), "product_id", "category") == [
        (1, "kept"),
        (3, "restored"),
    ]


@pytest.mark.parametrize(
    "parts", BATCH_SPLITS[1:], ids=["late_ones_last", "late_ones_again"]
)
def test_order_items_without_update_time_are_merged_by_arrival_time(
    spark, warehouse, parts
):
    replica = merges.open_replica_table(CAPTURED_ITEMS, warehouse)
    make_item = partial(_make_flat_change, "order_item_id")
    message_rows = [
        make_item(1, 0, quantity=1),
        make_item(2, 2),
        make_item(2, 1, quantity=2),
        make_item(3, 4, quantity=4),
        make_item(3, 3, quantity=3),
    ]
    _merge_in_batches(spark, replica, CAPTURED_ITEMS, message_rows, parts)
    assert rows(replica.read(), "order_item_id", "quantity") == [(1, 1), (3, 4)]


def test_inserts_apply_column_defaults_and_preserve_explicit_nulls(spark, warehouse):
    customers = warehouse.table("customers")
    products = warehouse.table("products")
    noon = NOON.replace(tzinfo=None)
    request = {"request_id": 1, "customer_id": 1, "received_at": NOON}
    intake.insert_customers(make_df(spark, CUSTOMER_REQUESTS, [request]), customers)
    assert rows(customers.read(), "created_at", "updated_at") == [(noon, noon)]

    inserts = make_df(spark, PRODUCTS, [{"product_id": 1}]).drop(
        "category", "stock_quantity", "created_at"
    )
    intake.insert_rows(inserts, products, CAPTURED_PRODUCTS, NOON)
    assert rows(
        products.read(), "category", "stock_quantity", "created_at", "updated_at"
    ) == [(None, 0, noon, None)]


def test_archive_sizes_files_by_payload_bytes(inbox, warehouse):
    for _ in range(4):
        inbox.deliver(
            make_message_rows([{"order_id": 1, "shipping_address": "x" * 900}])
        )
    flat_loads.archive_messages(inbox.source, warehouse, payload_per_file=2000)
    assert len(data_files(warehouse.folder(flat_loads.ARCHIVE))) == 2


def test_customer_history_handles_late_and_duplicate_messages(odd, warehouse):
    topic = odd.shop_topic(CUSTOMER_TOPIC)
    merges.merge_customer_history(
        topic.where("msg_offset % 2 = 0"), warehouse, odd.table("shop_customers")
    )
    history = merges.merge_customer_history(topic, warehouse)
    assert_same_rows(
        history.rows(), run_sql(loads_sql.MERGE_CUSTOMER_HISTORY, odd.folder)
    )


def test_customer_inserts_are_idempotent(spark, warehouse):
    customers = warehouse.table("customers")
    customers.append(make_df(spark, CUSTOMERS, [{"customer_id": 1}]))
    request_rows = [
        {"request_id": n, "received_at": NOON, "customer_id": key}
        for n, key in enumerate([1, 2, 2, None])
    ]
    reports = [
        intake.insert_customers(
            make_df(spark, CUSTOMER_REQUESTS, request_rows * 2), customers
        )
        for _ in range(2)
    ]
    assert reports == [
        intake.InsertReport(inserted=1, skipped=3),
        intake.InsertReport(inserted=0, skipped=4),
    ]
    assert rows(customers.read(), "customer_id", "request_id") == [(1, None), (2, 1)]


def test_order_request_is_accepted_or_rejected_once(spark, warehouse):
    payloads = [
        json.dumps({"customer_id": customer_id, "total_amount": "1.005"})
        for customer_id in (1, 2)
    ]
    request_rows = [
        {"request_id": n, "received_at": EXPORTED_AT, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    requests = make_df(spark, ORDER_REQUESTS, request_rows * 2)
    customers = make_df(spark, CUSTOMERS, [{"customer_id": 1}])
    accepted = warehouse.table("accepted")
    rejected = warehouse.table("rejected")
    reports = [
        intake.load_orders(requests, customers, accepted, rejected) for _ in range(2)
    ]
    assert reports == [
        intake.InsertReport(inserted=1, skipped=1),
        intake.InsertReport(inserted=0, skipped=0),
    ]
    assert rows(accepted.read(), "total_amount", "status") == [
        (Decimal("1.01"), "pending")
    ]
    assert rows(rejected.read(), "payload", "verdict") == [
        (payloads[1], "unknown_customer")
    ]
