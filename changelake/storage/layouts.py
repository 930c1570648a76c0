"""Partition layouts for lake tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.functions.times import floor_div, utc_day

IDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column, its SQL type, and the transform that derives it from the ``source`` column.

    ``holds_totals`` marks an aggregate table, whose partitions stay small regardless of input volume.
    ``is_hidden`` excludes the partition column from the table's declared schema.
    """

    column: str
    sql_type: str
    source: str
    transform: Callable[[Column], Column]
    holds_totals: bool = False
    is_hidden: bool = False

    @property
    def is_by_day(self) -> bool:
        return self.transform is utc_day

    def hidden(self) -> PartitionLayout:
        """Return a copy of this daily layout with the partition column hidden from readers and writers."""
        if not self.is_by_day:
            raise ValueError(f"only days can be hidden, not {self.column}")
        return replace(self, is_hidden=True)

    def derive(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.transform(F.col(self.source))


def by_day(
    time_col: str, partition_col: str, holds_totals: bool = False
) -> PartitionLayout:
    """Return a layout with one partition per UTC day of ``time_col``, plus one for nulls."""
    return PartitionLayout(partition_col, "date", time_col, utc_day, holds_totals)


def by_id_block(key_col: str, partition_col: str) -> PartitionLayout:
    """Return a layout with one partition per range of ``IDS_PER_BLOCK`` sequential ids.

    A growing table gets more blocks rather than larger ones, so the cost of updating a row stays constant.
    Changes cluster on recent ids, so a merge rewrites a few blocks where hash partitioning would
    touch them all. Updates to other columns never move a row between blocks.
    """
    return PartitionLayout(partition_col, "bigint", key_col, _block_id)


def _block_id(row_id: Column) -> Column:
    return floor_div(row_id, IDS_PER_BLOCK)


BY_ORDER_DAY = by_day("order_date", "order_day")
BY_STATS_DAY = by_day("date", "stats_day", holds_totals=True)
BY_EVENT_DAY = by_day("event_time", "event_day")
BY_ARRIVAL_DAY = by_day("msg_time", "arrival_day")
BY_ORDER_BLOCK = by_id_block("order_id", "order_block")
BY_CUSTOMER_BLOCK = by_id_block("customer_id", "customer_block")
BY_KEY_BLOCK = {
    "order_id": BY_ORDER_BLOCK,
    "customer_id": BY_CUSTOMER_BLOCK,
    "product_id": by_id_block("product_id", "product_block"),
    "order_item_id": by_id_block("order_item_id", "item_block"),
}

LAYOUTS = {
    layout.column: layout
    for layout in (
        BY_ORDER_DAY,
        BY_STATS_DAY,
        BY_EVENT_DAY,
        BY_ARRIVAL_DAY,
        *BY_KEY_BLOCK.values(),
    )
}
