"""Live views of current order state, independent of arrival order, duplicates and batch boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.money import sum_decimal_amounts
from changelake.functions.times import DAY, micros_to_datetime, add_duration, utc_day
from changelake.operators.envelopes import parse_order_changes, with_parsed_change
from changelake.operators.keyed import union_all
from changelake.operators.reports import explode_entries
from changelake.operators.state import is_delete
from changelake.schemas import (
    BIGINT,
    CHANGE_ORDER,
    DATE,
    MONEY_TOTAL,
    ORDER_FIELDS,
    STRING,
    order_image_schema,
    build_struct,
)
from changelake.session import materialize
from changelake.sources.topics import TopicSource
from changelake.storage.edits import upsert
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_ORDER_BLOCK
from changelake.storage.table import Partition, Table
from changelake.storage.warehouse import Warehouse
from changelake.streaming.batches import start

LIVE_ORDERS = "live_orders"
LIVE_REVENUE = "live_revenue"
STUCK_ORDERS = "stuck_orders"
WAITING_STATUSES = ("pending", "processing")
_TRACKED_COLUMNS = (
    "order_id",
    "customer_id",
    "status",
    "operation",
    "event_time",
    *CHANGE_ORDER,
)
_REVENUE_SCHEMA = build_struct(
    order_day=DATE,
    status=STRING,
    order_count=BIGINT,
    revenue=MONEY_TOTAL,
    batch_id=BIGINT,
)


def upsert_orders(
    source: TopicSource,
    warehouse: Warehouse,
    name: str = LIVE_ORDERS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into a table of the latest change per order; read it with ``live_orders``."""
    order_state = _get_latest_changes_table(warehouse, name)
    changes_df = _changes(source, warehouse, *ORDER_FIELDS)
    order_state.table.prepare(changes_df.schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        order_state.merge(materialize(order_state.last_of(batch_df)))

    return start(changes_df, write_batch, order_state.table, every, cache=False)


def live_orders(warehouse: Warehouse, name: str = LIVE_ORDERS) -> DataFrame:
    """Read the non-deleted orders maintained by ``upsert_orders``."""
    return (
        warehouse.table(name)
        .read()
        .where(~is_delete())
        .select("order_id", *ORDER_FIELDS, "event_time")
    )


def track_revenue(
    source: TopicSource,
    warehouse: Warehouse,
    name: str = LIVE_REVENUE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain order counts and revenue per day and status; read them with ``live_revenue``.

    Each batch retracts its orders' previous contributions and adds their current ones. The totals are
    tagged with the batch ID and written before the order state, so a replay never double-counts.
    """
    totals_table = warehouse.table(name)
    order_state = _get_latest_changes_table(warehouse, f"{name}_orders")
    changes_df = _changes(source, warehouse, "order_date", "status", "total_amount")
    totals_table.prepare(_REVENUE_SCHEMA)
    order_state.table.prepare(changes_df.schema)

    def compute_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        # Keep groups emptied by this batch until the next one, so the batch ID marker is never lost.
        return (
            union_all(
                [
                    live_revenue(warehouse, name),
                    _compute_revenue_deltas(before_df, -1),
                    _compute_revenue_deltas(after_df, 1),
                ]
            )
            .groupBy("order_day", "status")
            .agg(
                F.sum("order_count").alias("order_count"),
                sum_decimal_amounts("revenue").alias("revenue"),
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(order_state.last_of(batch_df))
        with totals_table.writing(), order_state.table.writing():
            before_df, after_df = order_state.before_and_after(latest_df)
            if totals_table.read().where(F.col("batch_id") == batch_id).isEmpty():
                totals_table.rewrite(
                    compute_totals(before_df, after_df).withColumn(
                        "batch_id", F.lit(batch_id).cast("bigint")
                    )
                )
            order_state.store(after_df)

    return start(changes_df, write_batch, totals_table, every, cache=False)


def live_revenue(warehouse: Warehouse, name: str = LIVE_REVENUE) -> DataFrame:
    """Read the totals maintained by ``track_revenue``."""
    return warehouse.table(name).read().where(F.col("order_count") > 0).drop("batch_id")


def watch_stuck_orders(
    source: TopicSource,
    warehouse: Warehouse,
    name: str = STUCK_ORDERS,
    patience: timedelta = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for pending or processing orders unchanged for longer than the ``patience`` timeout.

    One auxiliary table holds the latest change per order and another the waiting orders, so the stream itself
    is stateless. Timeouts are checked against the latest message time, so any message can trigger alerts
    for other orders.
    """
    alerts_table = warehouse.table(name, BY_ORDER_BLOCK)
    waiting_table = alerts_table.companion("waiting")
    order_state = _get_latest_changes_table(warehouse, f"{name}_orders")
    messages_df = with_parsed_change(
        source.read_stream(warehouse.spark), order_image_schema("customer_id", "status")
    )
    change = {column: F.col(column) for column in _TRACKED_COLUMNS}
    # Each message also emits a heartbeat with a null key, so that key's state tracks the latest message time.
    heartbeat = {
        "order_id": F.lit(None),
        "event_time": F.col("msg_time"),
        "ts_ms": F.unix_micros("msg_time"),
    }
    is_change = F.col("order_id").isNotNull() & F.col("ts_ms").isNotNull()
    change_and_heartbeat = explode_entries(
        [change | {"counts": is_change}, change | heartbeat | {"counts": F.lit(True)}]
    )
    changes_df = messages_df.select(change_and_heartbeat).where("counts").drop("counts")
    alerts_table.prepare(_select_waiting_orders(changes_df, patience).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        state_df = order_state.merge(materialize(order_state.last_of(batch_df)))
        is_heartbeat = F.col("order_id").isNull()
        stream_time = micros_to_datetime(
            state_df.where(is_heartbeat)
            .agg(F.unix_micros(F.max("event_time")))
            .first()[0]
        )
        if stream_time is not None:
            changed_df = state_df.where(~is_heartbeat)
            upsert(
                waiting_table,
                _select_waiting_orders(changed_df, patience),
                ["order_id"],
                replacing=changed_df,
            )
            overdue_df = waiting_table.read().where(F.col("due_time") < stream_time)
            alerts_table.overwrite(
                overdue_df,
                (
                    None
                    if alerts_table.is_empty()
                    else _find_stale_partitions(alerts_table, overdue_df, changed_df)
                ),
            )

    return start(changes_df, write_batch, alerts_table, every, cache=False)


def stuck_orders(warehouse: Warehouse, name: str = STUCK_ORDERS) -> DataFrame:
    """Read the open alerts maintained by ``watch_stuck_orders``."""
    return warehouse.table(name, BY_ORDER_BLOCK).rows()


def _get_latest_changes_table(warehouse: Warehouse, name: str) -> LatestStateTable:
    return LatestStateTable(
        warehouse.table(name, BY_ORDER_BLOCK), "order_id", CHANGE_ORDER
    )


def _changes(source: TopicSource, warehouse: Warehouse, *fields: str) -> DataFrame:
    changes_df = parse_order_changes(
        source.read_stream(warehouse.spark), order_image_schema(*fields)
    )
    return changes_df.select(
        "order_id", *fields, "operation", "event_time", *CHANGE_ORDER
    )


def _compute_revenue_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.where(~is_delete()).select(
        utc_day("order_date").alias("order_day"),
        "status",
        F.lit(sign).alias("order_count"),
        (sign * F.col("total_amount")).try_cast(MONEY_TOTAL).alias("revenue"),
    )


def _find_stale_partitions(
    alerts_table: Table, overdue_df: DataFrame, changed_df: DataFrame
) -> set[Partition]:
    """Return the partitions that contain a changed order or whose overdue order and alert counts differ."""
    deltas_df = union_all(
        [
            overdue_df.withColumn("sign", F.lit(1)),
            alerts_table.read().withColumn("sign", F.lit(-1)),
        ]
    )
    mismatched_partitions = {
        partition
        for partition, diff in alerts_table.per_partition(
            deltas_df, F.sum("sign")
        ).collect()
        if diff
    }
    return mismatched_partitions | alerts_table.partitions_of(changed_df)


def _select_waiting_orders(state_df: DataFrame, patience: timedelta) -> DataFrame:
    return state_df.where(
        ~is_delete() & F.col("status").isin(*WAITING_STATUSES)
    ).select(
        "order_id",
        "customer_id",
        "status",
        F.col("event_time").alias("last_change"),
        add_duration("event_time", patience).alias("due_time"),
    )
