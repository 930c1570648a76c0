"""Tests for field-level message parsing. The corrupted values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from changelake.operators import envelopes, flat_rows
from changelake.operators.intake import with_order_columns
from changelake.operators.json_objects import parse_object
from changelake.schemas import (
    BIGINT,
    CAPTURED_PRODUCTS,
    DOUBLE,
    ORDER_IMAGE,
    ORDER_REQUESTS,
    STRING,
    build_struct,
)
from tests.builders import NOON, NOON_MILLIS, change, make_df, messages
from tests.compare import rows

SCHEMA = build_struct(id=BIGINT, amount=DOUBLE, text=STRING)


def parse_values(spark, values, column="doc"):
    parsed_df = parse_object(
        messages(spark, *values), F.col("msg_value"), SCHEMA
    ).select("msg_offset", column)
    return [value for _, value in rows(parsed_df)]


def test_parses_only_single_complete_utf8_object(spark):
    malformed = [
        None,
        b"",
        b"7",
        b"null",
        b'[{"id":1}]',
        b'{"id":1',
        b'{"id":1,}',
        b"{'id':1}",
        b'{"amount":NaN}',
    ]
    trailing_data = [
        b'{"id":1} x',
        b'{"id":1}{"id":2}',
        b'{"id":1},{"id":2}',
        b'{"id":1}}',
        b'{"id":1}]',
    ]
    not_utf8 = [b'{"id":1,"other":"\xff"}']
    assert parse_values(spark, malformed + trailing_data + not_utf8) == [None] * len(
        malformed + trailing_data + not_utf8
    )
    assert parse_values(spark, [b' {\n "id" : 1 }\r\n', b"{}"], "doc.id") == [1, None]


def test_payload_cannot_escape_json_wrapper(spark):
    suffixes = [
        b'],"x":[1',
        b'],"_closed":true} junk',
        b',1],"items":[{"id":2}',
        b',"_closed":true}]',
        b' \n],"x":[',
    ]
    assert parse_values(spark, [b'{"id":1}' + suffix for suffix in suffixes]) == [
        None
    ] * len(suffixes)
    assert parse_values(spark, [b'{"id":1,"x":[{}],"text":"}],"}'], "doc.text") == [
        "}],"
    ]
    injections = [
        b'{"after":{"order_id":1},"op":"c"}' + suffix for suffix in suffixes[:2]
    ]
    assert (
        rows(envelopes.with_parsed_change(messages(spark, *injections)), "fault")
        == [("malformed",)] * 2
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    mistyped = [
        {"id": value, "amount": 2, "text": "kept"}
        for value in ("1", 1.0, 2**63, True, [1], {"id": 1}, "")
    ]
    assert parse_values(spark, mistyped) == [
        {"id": None, "amount": 2.0, "text": "kept"}
    ] * len(mistyped)
    assert all(parse_values(spark, mistyped, "has_unfit_field"))
    assert not any(
        parse_values(
            spark, [{"id": None}, {"ID": "x"}, {"text": [1]}, b"{"], "has_unfit_field"
        )
    )


def test_number_parsed_as_string_preserves_digits(spark):
    numbers = [
        "12345678.90",
        "1.50",
        "0.00001",
        "1e2",
        "7",
        "9" * 45,
        "99999999.9949999999999",
        "1e400",
        "-0",
    ]
    assert (
        parse_values(
            spark,
            [f'{{"text": {number}, "id": 1}}'.encode() for number in numbers],
            "doc.text",
        )
        == numbers
    )


def test_number_preserves_digits_when_another_field_has_normalized_form(spark):
    assert parse_values(
        spark, [b'{"other":"12.5","text":12.50}', b'{"text":"12.5"}'], "doc.text"
    ) == ["12.50", "12.5"]


def test_log_rows_keep_only_id_for_deletes_and_truncate_to_seconds(spark):
    create_event = change(1, "c", NOON_MILLIS + 999, status="pending", order_date=-1)
    messages_df = messages(
        spark, create_event, change(2, "d", status="shipped"), None, {"order_id": 3}
    )
    log_df = envelopes.log_rows(envelopes.parse_order_changes(messages_df))
    noon = NOON.replace(tzinfo=None)
    assert rows(
        log_df, "order_id", "operation", "status", "order_date", "event_time"
    ) == [
        (1, "c", "pending", datetime(1969, 12, 31, 23, 59, 59), noon),
        (2, "d", None, None, noon),
    ]


def test_assigns_first_matching_fault_to_each_message(spark):
    messages_df = messages(
        spark,
        change(1),
        None,
        b"{",
        {"after": {"order_id": "1"}},
        change(1, total_amount="AYag"),
    )
    faults = rows(
        envelopes.with_parsed_change(messages_df, before=ORDER_IMAGE),
        "msg_offset",
        "fault",
    )
    assert [fault for _, fault in faults] == [
        None,
        None,
        "malformed",
        "missing_key",
        "bad_field",
    ]


def test_unwrap_can_drop_tombstones(spark):
    messages_df = messages(
        spark, change(1), change(1, "d"), None, msg_key=b'{"order_id":1}'
    )
    assert rows(envelopes.unwrap(messages_df), "is_tombstone", "order_id") == [
        (False, 1),
        (True, 1),
    ]
    assert rows(
        envelopes.unwrap(messages_df, keep_tombstones=False), "is_tombstone", "order_id"
    ) == [(False, 1)]


def test_tombstone_reads_only_id_from_message_key(spark):
    messages_df = messages(
        spark,
        {"product_id": 1, "price": "2.505"},
        None,
        b"{",
        msg_key=b'{"product_id":2,"price":"9"}',
    )
    changes_df = flat_rows.parse_row_changes(messages_df, CAPTURED_PRODUCTS)
    assert rows(changes_df, "product_id", "price", "is_delete") == [
        (1, Decimal("2.51"), False),
        (2, None, True),
    ]


def test_default_applies_to_missing_field_but_not_explicit_null(spark):
    payloads = [
        "{}",
        '{"status":null}',
        '{"st\\u0061tus":null}',
        '{"status":""}',
        '{"x":{"status":"inner"}}',
    ]
    requests_df = make_df(
        spark,
        ORDER_REQUESTS,
        [{"request_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    statuses = rows(with_order_columns(requests_df), "request_id", "status")
    assert [status for _, status in statuses] == ["pending", None, None, "", "pending"]
