"""Stream-stream join of order items with their order creation events.

Spark's built-in stream-stream outer join requires a watermark and would drop messages that arrive
weeks late. Instead, both sides are stored partitioned by arrival day, and each batch is joined with
the nearby partitions, so the result is independent of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.times import (
    HOUR,
    MICROSECOND,
    micros_between,
    period_number,
    add_duration,
    utc_day,
)
from changelake.operators.envelopes import parse_order_changes
from changelake.operators.flat_rows import parse_row_changes
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.schemas import CAPTURED_ITEMS, CREATE, order_image_schema
from changelake.session import materialize, run_concurrently
from changelake.storage.edits import insert_if_absent
from changelake.storage.layouts import BY_ARRIVAL_DAY
from changelake.storage.table import Table
from changelake.storage.warehouse import Warehouse
from changelake.streaming.batches import start

_ITEM_ID_COLUMNS = ("item_partition", "item_offset")
_CREATION_ID_COLUMNS = ("order_partition", "order_offset")
_PAIR_ID_COLUMNS = (*_ITEM_ID_COLUMNS, *_CREATION_ID_COLUMNS)
_ITEM_FIELDS = ("order_item_id", "order_id", "product_id", "quantity")


@dataclass(frozen=True)
class ItemJoin:
    """Interval join of each item with its order's creation events that arrived within ``tolerance`` of it."""

    warehouse: Warehouse
    name: str = "item_pairs"
    tolerance: timedelta = HOUR

    @cached_property
    def _arrivals(self) -> Table:
        """The join state table, holding all items and order creation events without duplicates."""
        return self.warehouse.table(f"{self.name}_arrivals", BY_ARRIVAL_DAY)

    @cached_property
    def _pairs(self) -> Table:
        return self.warehouse.table(self.name, BY_ARRIVAL_DAY)

    def start(
        self,
        item_messages_df: DataFrame,
        order_messages_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start joining the two message streams."""
        arrivals_df = union_all(
            [
                _parse_order_items(item_messages_df),
                _parse_order_creations(order_messages_df),
            ]
        )
        self._arrivals.prepare(arrivals_df.schema)
        self._pairs.prepare(
            arrivals_df.select(*_PAIR_ID_COLUMNS, "customer_id", "msg_time").schema
        )
        return start(arrivals_df, self._write, self._pairs, every, cache=False)

    def result(self) -> DataFrame:
        """Return the left join result so far: one row per matched pair and one per unmatched item."""
        items_df = _filter_item_rows(self._arrivals.read()).select(
            *_ITEM_ID_COLUMNS, *_ITEM_FIELDS
        )
        return items_df.join(self._pairs.read(), list(_ITEM_ID_COLUMNS), "left").select(
            *_PAIR_ID_COLUMNS, *_ITEM_FIELDS, "customer_id"
        )

    def _write(self, batch_df: DataFrame, _: int) -> None:
        new_df = materialize(batch_df.distinct())
        pairs_df = self._match(new_df, new_df)
        if not self._arrivals.is_empty():
            candidates_df = self._stored_near(new_df)
            pairs_df = union_all(
                [
                    pairs_df,
                    self._match(new_df, candidates_df),
                    self._match(candidates_df, new_df),
                ]
            ).distinct()
        run_concurrently(
            self.warehouse.spark,
            lambda: insert_if_absent(self._pairs, pairs_df, _PAIR_ID_COLUMNS),
            lambda: insert_if_absent(self._arrivals, new_df, _PAIR_ID_COLUMNS),
        )

    def _stored_near(self, new_df: DataFrame) -> DataFrame:
        """Read the stored events that share an order ID with ``new_df`` and may be within the join tolerance."""
        earliest, latest = (
            add_duration("msg_time", sign * self.tolerance) for sign in (-1, 1)
        )
        days = F.sequence(F.unix_date(utc_day(earliest)), F.unix_date(utc_day(latest)))
        scan_bounds_df = new_df.withColumn("day", F.explode(days)).select(
            earliest.alias("msg_time"),
            F.date_from_unix_date("day").alias(BY_ARRIVAL_DAY.column),
        )
        order_ids_df = new_df.select("order_id").distinct()
        return materialize(
            skew_aware_join(
                self._arrivals.rows_near(scan_bounds_df),
                order_ids_df,
                ["order_id"],
                "left_semi",
            )
        )

    def _match(self, item_side_df: DataFrame, order_side_df: DataFrame) -> DataFrame:
        """Join on order ID and the same or adjacent time buckets, to avoid comparing rows far apart in time."""
        time_bucket = period_number("msg_time", self.tolerance)
        items_df = _filter_item_rows(item_side_df).select(
            *_ITEM_ID_COLUMNS, "order_id", "msg_time", time_bucket.alias("period")
        )
        creations_df = order_side_df.where(F.col("order_offset").isNotNull()).select(
            *_CREATION_ID_COLUMNS,
            "order_id",
            "customer_id",
            F.col("msg_time").alias("created"),
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("period"),
        )
        return (
            skew_aware_join(items_df, creations_df, ["order_id", "period"])
            .where(
                F.abs(micros_between("created", "msg_time"))
                <= self.tolerance // MICROSECOND
            )
            .select(*_PAIR_ID_COLUMNS, "customer_id", "msg_time")
        )


def _filter_item_rows(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.where(F.col("item_offset").isNotNull())


def _parse_order_items(messages_df: DataFrame) -> DataFrame:
    items_df = parse_row_changes(
        messages_df, CAPTURED_ITEMS.only("order_id", "product_id", "quantity")
    ).where(~F.col("is_delete"))
    return items_df.select(
        *_alias_position_columns(_ITEM_ID_COLUMNS), "msg_time", *_ITEM_FIELDS
    )


def _parse_order_creations(messages_df: DataFrame) -> DataFrame:
    changes_df = parse_order_changes(messages_df, order_image_schema("customer_id"))
    creations_df = changes_df.where(
        (F.col("operation") == CREATE) & F.col("after.order_id").isNotNull()
    )
    return creations_df.select(
        *_alias_position_columns(_CREATION_ID_COLUMNS),
        "msg_time",
        "order_id",
        "customer_id",
    )


def _alias_position_columns(aliases: tuple[str, str]) -> list[Column]:
    return [
        F.col("msg_partition").alias(aliases[0]),
        F.col("msg_offset").alias(aliases[1]),
    ]
