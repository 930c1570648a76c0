"""Generate small edge-case exports. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary cases often coincide.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changelake.functions.times import DAY, EPOCH, HOUR, MINUTE, utc
from changelake.sources.exports import (
    CUSTOMER_TOPIC,
    ITEM_TOPIC,
    PRODUCT_TOPIC,
    SCHEMAS,
)

ORDER_TOPIC = "shopdb.store.orders"
FLAT_TOPIC = "shopdb.outlet.orders"
MILLISECOND = timedelta(milliseconds=1)

ORDER_IDS = [1] * 12 + list(range(-1, 30)) + [3_000_000_001, 2**62 + 1]
CUSTOMER_IDS = [1] * 6 + list(range(2, 24))
STATUSES = [
    "pending",
    "pending",
    "processing",
    "shipped",
    "cancelled",
    "Cancelled ",
    "",
    "ünïcode 😀",
    None,
]
ADDRESSES = ["1 Quay", "1 Quay", "2 Row\nTown", 'say "hi"', "", None]
AMOUNTS = ["0.00", "0.10", "0.20", "19.99", "-5.25", "99999999.99", None]
EMAILS = [f"{name}@example.test" for name in "abcdefghijklmnop"] + [
    " A@example.test",
    "É@x",
    "é@x",
    "",
    " ",
    "x" * 256,
]
PHONES = [f"+1 555 010{digit}" for digit in range(4)] + [
    "1-555-0100",
    "123",
    "٠١٢٣٤٥٦٧",
    "1" * 21,
    None,
    None,
]
AMOUNT_TEXTS = [
    *(
        "12.50",
        "0.005",
        "-0.005",
        "1.500",
        "1.5001",
        "99999999.994",
        "99999999.995",
        "007",
        "1234",
        "9" * 45,
    ),
    *(
        "",
        " 12.5 ",
        "12,50",
        "1.",
        "12.5\n",
        "NaN",
        "AYag",
        "/w==",
        "gAA=",
        "f/////8=",
        "AAAAAAAA",
        "AYa",
    ),
    *(12.25, 7, 12345678.9, True, None),
]
MISTYPED_VALUES = ["7", 1.5, True, [1], {"a": 1}, 2**70, ""]
MALFORMED_PAYLOADS = [
    b"",
    b" ",
    b"oops",
    b"[]",
    b"[{}]",
    b"null",
    b"7",
    b"\xff\xfe",
    b"{'order_id':1}",
    b'{"order_id":01}',
]

# Timestamps near the queries' reference times, at the end of daylight saving time, and in the distant past.
LOG_DAYS = [
    utc(2025, 8, 31),
    utc(2025, 10, 12, 15),
    utc(2025, 10, 20),
    utc(2025, 10, 25),
    utc(2025, 10, 31),
]
TOPIC_DAYS = [
    utc(2025, 11, 2, 6),
    utc(2025, 11, 4),
    utc(2025, 11, 8),
    utc(2025, 11, 10),
    utc(2025, 11, 11),
]
ORDER_DAYS = [
    utc(1500, 3, 1, 12),
    utc(1970, 1, 1),
    utc(2025, 10, 13),
    utc(2025, 11, 2, 6),
    utc(2025, 11, 11),
]
TIME_OFFSETS = [
    0 * HOUR,
    0 * HOUR,
    MILLISECOND,
    -MILLISECOND,
    10 * MINUTE,
    15 * MINUTE,
    -15 * MINUTE,
    HOUR,
    -HOUR,
]


def write_exports(output_dir: Path, tables: dict[str, Iterable[dict]]) -> str:
    """Write every export to ``output_dir`` as Parquet; exports missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every export, keyed by export name."""
    return _ExportGenerator(seed).tables()


class _ExportGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        shop_topics = [
            *self.messages(CUSTOMER_TOPIC, "customer_id", self.customer_message, 90),
            *self.messages(PRODUCT_TOPIC, "product_id", self.product_message, 40),
            *self.messages(ITEM_TOPIC, "order_item_id", self.item_message, 90),
            *self.messages("shopdb.store.Orders", "order_id", self.flat_order, 5),
        ]
        dead_letters = self.messages(
            "capture-errors", "order_id", self.dead_letter, 60, headers=True
        )
        return {
            "order_topic": self.messages(ORDER_TOPIC, "order_id", self.envelope, 260),
            "order_flat_topic": self.messages(
                FLAT_TOPIC, "order_id", self.flat_order, 220
            ),
            "shop_topics": shop_topics,
            "dead_letters": dead_letters,
            "consumer_commits": self.repeated([self.commit() for _ in range(40)]),
            "order_log": self.log(),
            "shop_orders": [
                self.order(order_id)
                for order_id in sorted(set(ORDER_IDS))
                if self.chance(0.8)
            ],
            "shop_order_items": [self.item(item_id) for item_id in range(70)],
            "shop_customers": [
                self.customer(customer_id) for customer_id in range(1, 13)
            ],
            "shop_products": [self.product(product_id) for product_id in range(1, 6)],
            "customer_intake": self.requests(
                lambda: self.contact() | {"customer_id": self.maybe(CUSTOMER_IDS)}
            ),
            "order_intake": self.requests(lambda: {"payload": self.payload()}),
        }

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def maybe(self, values: list) -> object:
        return None if self.chance(0.08) else self.pick(values)

    def time(self, base_times: list[datetime]) -> datetime:
        return self.pick(base_times) + self.pick(TIME_OFFSETS)

    def millis(self, base_times: list[datetime]) -> int:
        return (self.time(base_times) - EPOCH) // MILLISECOND

    def money(self) -> Decimal | None:
        amount = self.pick(AMOUNTS)
        return amount and Decimal(amount)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def spoiled(self, fields: dict) -> dict:
        """Return a copy of ``fields`` with random entries dropped, set to null or given the wrong type."""
        retained = {
            name: value for name, value in fields.items() if not self.chance(0.04)
        }
        return {
            name: self.pick([None, *MISTYPED_VALUES]) if self.chance(0.05) else value
            for name, value in retained.items()
        }

    def encoded(self, document: dict) -> bytes:
        value = json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.pick([None, None, 1])
        ).encode()
        if self.chance(0.9):
            return value
        return self.pick(
            [
                *MALFORMED_PAYLOADS,
                value[:-1],
                value[:20],
                value + b" x",
                value + value,
                value[:-1] + b',"a":"\xff"}',
            ]
        )

    def messages(
        self,
        topic: str,
        key_field: str,
        make_value: Callable[[], dict],
        count: int,
        headers: bool = False,
    ) -> list[dict]:
        offsets, rows = [5, 70, 2**40], []
        for _ in range(count):
            partition = self.random.randrange(len(offsets))
            offsets[partition] += self.pick([1, 1, 1, 1, 2, 70])
            value = (
                self.pick(rows)["msg_value"]
                if rows and self.chance(0.06)
                else self.encoded(make_value())
            )
            row = {
                "msg_key": self.maybe(
                    [self.encoded(self.spoiled({key_field: self.pick(CUSTOMER_IDS)}))]
                ),
                "msg_value": None if self.chance(0.12) else value,
                "topic": topic,
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "msg_time": self.time(TOPIC_DAYS)
                - (self.pick([0, 30]) * DAY if headers else 0 * DAY),
                "msg_time_type": 1,
            }
            rows.append(row | {"headers": self.headers()} if headers else row)
        return self.repeated(rows)

    def headers(self) -> list[dict | None] | None:
        keys = [
            "errors.topic",
            "errors.stage",
            "errors.exception",
            "Errors.topic",
            None,
        ]
        values = [ORDER_TOPIC.encode(), b"CONVERT", b"", b"\xff", None]
        count = self.pick([0, 3, 6])
        entries = [
            {"header_key": self.pick(keys), "header_value": self.pick(values)}
            for _ in range(count)
        ]
        return self.maybe([[self.maybe([entry]) for entry in entries]])

    def image(self, order_id: int) -> dict:
        amount = self.pick(AMOUNTS)
        fields = {
            "order_id": order_id,
            "customer_id": self.pick(CUSTOMER_IDS),
            "order_date": self.pick([self.millis(ORDER_DAYS)] * 9 + [2**62]),
            "status": self.pick(STATUSES),
            "total_amount": amount and float(amount),
            "shipping_address": self.pick(ADDRESSES),
            self.pick(["coupon_code", "Status"]): "SAVE5",
            "gift_wrap": self.chance(0.5),
        }
        return self.spoiled(fields)

    def envelope(self, base_times: list[datetime] = TOPIC_DAYS) -> dict:
        order_id = self.pick(ORDER_IDS)
        operation = self.pick("ccuuuudrD")
        after = None if operation == "d" else self.image(order_id)
        before = (
            None
            if operation == "c"
            else self.pick([self.image(order_id), after, {"order_id": order_id}, {}])
        )
        return self.spoiled(
            {
                "before": before,
                "after": after,
                "op": operation,
                "ts_ms": self.millis(base_times),
            }
        )

    def dead_letter(self) -> dict:
        envelope = self.envelope(LOG_DAYS)
        with_other_payload = envelope | {"payload": self.pick([{}, "x"])}
        return self.pick(
            [envelope, {"payload": envelope}, with_other_payload, self.flat_order()]
        )

    def sent_time(self) -> object:
        millis = self.millis(TOPIC_DAYS)
        time_strings = [
            "2025-11-02T06:30:00.123Z",
            "2025-11-02T05:30:00Z",
            "2025-02-30T00:00:00Z",
            "2025-11-02",
            " 5",
            "+5",
        ]
        boundary_values = [-1, 10**14, 10**14 - 1, -(10**14) + 1]
        return self.pick(
            [
                millis,
                millis,
                str(millis),
                millis * 1000 + 7,
                *boundary_values,
                *time_strings,
            ]
        )

    def flat_order(self) -> dict:
        timestamps = {
            name: self.sent_time()
            for name in ("order_date", "created_at", "updated_at")
        }
        return (
            self.image(self.pick(ORDER_IDS))
            | timestamps
            | {"total_amount": self.pick(AMOUNT_TEXTS)}
        )

    def contact(self) -> dict:
        names = {
            name: self.pick(["Al", "😀" * 100, "b" * 101, None])
            for name in ("first_name", "last_name")
        }
        return {"email": self.maybe(EMAILS), "phone": self.pick(PHONES)} | names

    def customer_message(self) -> dict:
        contact = self.pick([self.contact(), {"email": EMAILS[0]}, {}])
        return self.spoiled({"customer_id": self.pick(CUSTOMER_IDS)} | contact)

    def product_message(self) -> dict:
        fields = {
            "product_id": self.pick(range(7)),
            "price": self.pick(AMOUNTS),
            "updated_at": self.millis(TOPIC_DAYS),
        }
        return self.spoiled(fields)

    def item_message(self) -> dict:
        fields = {
            "order_item_id": self.pick(range(60)),
            "order_id": self.pick(ORDER_IDS),
            "product_id": self.pick(range(8)),
            "quantity": self.pick([1, -2, 2**31]),
            "unit_price": self.pick(AMOUNT_TEXTS),
            "created_at": self.millis(TOPIC_DAYS),
        }
        return self.spoiled(fields)

    def commit(self) -> dict:
        partition = self.pick(range(4))
        return {
            "consumer_group": self.pick(["lake_writer", "archiver"]),
            "topic": self.pick(
                [ORDER_TOPIC, ORDER_TOPIC, FLAT_TOPIC, FLAT_TOPIC, ITEM_TOPIC, "gone"]
            ),
            "msg_partition": partition,
            "next_offset": self.pick([0, 90, 300, 10**6])
            + (2**40 if partition == 2 else 0),
            "committed_at": self.time(TOPIC_DAYS[:2]),
        }

    def order(self, order_id: int | None) -> dict:
        return {
            "order_id": order_id,
            "customer_id": self.maybe(CUSTOMER_IDS),
            "order_date": self.maybe([self.time(ORDER_DAYS)]),
            "status": self.pick(STATUSES),
            "total_amount": self.money(),
            "shipping_address": self.pick(ADDRESSES),
            "created_at": self.maybe([self.time(LOG_DAYS)]),
            "updated_at": self.maybe([self.time(TOPIC_DAYS)]),
        }

    def log(self) -> list[dict]:
        rows = []
        for _ in range(220):
            row = (
                self.pick(rows)
                if rows and self.chance(0.4)
                else self.order(self.maybe(ORDER_IDS))
            )
            event_time = self.maybe([self.time(LOG_DAYS).replace(microsecond=0)])
            rows.append(
                row
                | {"operation": self.maybe(list("ccuuuudrD")), "event_time": event_time}
            )
        return [
            row
            | {
                "log_id": 1000 - index,
                "order_date": row["order_date"]
                and row["order_date"].replace(microsecond=0),
                "total_amount": (
                    None if row["total_amount"] is None else float(row["total_amount"])
                ),
                "processed_time": self.time([*LOG_DAYS, utc(2025, 11, 1)]),
            }
            for index, row in enumerate(self.repeated(rows))
        ]

    def item(self, item_id: int) -> dict:
        price = self.money()
        return {
            "order_item_id": item_id,
            "order_id": self.maybe(ORDER_IDS),
            "product_id": self.maybe(list(range(7))),
            "quantity": self.pick([1, 1, 2, -1, 2**31 - 1]),
            "unit_price": price,
            "subtotal": self.pick([price, self.money()]),
            "created_at": None,
        }

    def customer(self, customer_id: int) -> dict:
        updated_at = self.maybe([self.time(TOPIC_DAYS)])
        return self.contact() | {
            "customer_id": customer_id,
            "email": self.pick(EMAILS),
            "updated_at": updated_at,
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.pick(["Kettle", "n" * 256]),
            "category": self.pick(["Kitchen", "kitchen ", None]),
            "price": self.money(),
            "updated_at": utc(2025, 10, 31, 22, 59)
            + timedelta(seconds=self.pick([59.999, 60])),
        }

    def payload(self) -> str | None:
        fields = {
            "customer_id": self.pick(CUSTOMER_IDS),
            "order_date": self.millis(ORDER_DAYS),
            "status": self.pick([*STATUSES, "😀" * 50, "s" * 51]),
            "total_amount": self.pick(AMOUNT_TEXTS),
            "shipping_address": self.pick([*ADDRESSES, "status"]),
        }
        included_fields = {
            name: value
            for name, value in self.spoiled(fields).items()
            if self.chance(0.85)
        }
        return self.maybe([self.encoded(included_fields).decode(errors="ignore")])

    def requests(self, make_fields: Callable[[], dict]) -> list[dict]:
        return self.repeated(
            [
                {"request_id": n, "received_at": self.time(TOPIC_DAYS)} | make_fields()
                for n in range(120)
            ]
        )
