"""Merge CDC changes into the lake's replicas of the source tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.envelopes import parse_order_changes
from changelake.operators.flat_rows import parse_row_changes
from changelake.operators.history import versions
from changelake.operators.keyed import skew_aware_join, last_per_key, union_all
from changelake.operators.state import is_delete
from changelake.schemas import (
    ARRIVAL_ORDER,
    CAPTURED_CUSTOMERS,
    CHANGE_ORDER,
    CUSTOMER_FIELDS,
    MESSAGE_ID,
    ORDER_FIELDS,
    CapturedTable,
)
from changelake.session import materialize
from changelake.storage.edits import insert_if_absent, upsert
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_CUSTOMER_BLOCK, BY_KEY_BLOCK, BY_ORDER_BLOCK
from changelake.storage.table import Table
from changelake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ORDER_REPLICA = "orders_copy"
CUSTOMER_HISTORY = "customer_history"
_ORDER_COLUMNS = ("order_id", *ORDER_FIELDS, "updated_at")
_CHANGE_ORDERING = ("changed_at", *ARRIVAL_ORDER)


@dataclass(frozen=True)
class MergeReport:
    """Merge outcome counts for the latest change per key. ``absent`` counts deletes with no matching row."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    stale: int = 0
    absent: int = 0


def copy_orders(
    orders: DataFrame, warehouse: Warehouse, name: str = ORDER_REPLICA
) -> Table:
    """Initialize the orders replica from a snapshot, casting amounts to double to match the change events."""
    table = warehouse.table(name, BY_ORDER_BLOCK)
    table.overwrite(
        orders.withColumn("total_amount", F.col("total_amount").cast("double")).select(
            *_ORDER_COLUMNS
        )
    )
    return table


def open_replica_table(captured: CapturedTable, warehouse: Warehouse) -> Table:
    """Return a captured table's replica, which has the source columns, for use with ``merge_row_changes``."""
    return warehouse.table(f"current_{captured.name}", BY_KEY_BLOCK[captured.key])


def merge_order_changes(messages: DataFrame, orders: Table) -> MergeReport:
    """Apply each order's latest CDC envelope unless the stored row is newer. The merge is idempotent."""
    changes = parse_order_changes(messages).withColumnRenamed(
        "event_time", "updated_at"
    )
    changes = changes.select(
        *_ORDER_COLUMNS, is_delete().alias("is_delete"), *CHANGE_ORDER
    )
    latest = last_per_key(changes, ["order_id"], CHANGE_ORDER).drop(*CHANGE_ORDER)
    latest = latest.withColumns(
        {"changed_at": F.col("updated_at"), "is_overtaken": F.lit(False)}
    )
    return _apply_changes(materialize(latest), orders, "order_id", _ORDER_COLUMNS)


def merge_row_changes(
    messages: DataFrame, replica: Table, captured: CapturedTable
) -> MergeReport:
    """Apply the latest flat message per key to a captured table's replica, treating tombstones as deletes.

    Messages are ordered by ``updated_at``, or by arrival time when it is missing, as in tombstones. A companion
    table stores the sort key of each row's latest message, including deletes, so late messages cannot undo newer
    changes, and any batching or replay of a topic produces the same replica.
    """
    key = captured.key
    ranks = LatestStateTable(replica.companion("ranks"), captured.key, _CHANGE_ORDERING)
    changed_at = F.coalesce(_updated_at_or_null(captured.schema.names), "msg_time")
    changes = parse_row_changes(messages, captured).withColumn("changed_at", changed_at)
    latest = materialize(
        ranks.last_of(
            changes.select(*captured.schema.names, "is_delete", *_CHANGE_ORDERING)
        )
    )
    with replica.writing():
        max_ranks = ranks.merge(latest.select(key, *_CHANGE_ORDERING)).select(
            key, F.struct(*_CHANGE_ORDERING).alias("best")
        )
        ranked_df = latest.join(max_ranks, key).withColumn(
            "is_overtaken", F.struct(*_CHANGE_ORDERING) < F.col("best")
        )
        return _apply_changes(
            materialize(ranked_df), replica, key, captured.schema.names
        )


def _apply_changes(
    latest: DataFrame, table: Table, key: str, columns: Sequence[str]
) -> MergeReport:
    """Apply one change per key. ``latest`` needs ``columns``, ``is_delete``, ``changed_at`` and ``is_overtaken``."""
    is_matched = F.col("stored").isNotNull()
    action = (
        F.when(
            F.col("is_overtaken") | (F.col("changed_at") < F.col("stored.updated_at")),
            "stale",
        )
        .when(F.col("is_delete"), F.when(is_matched, "deleted").otherwise("absent"))
        .otherwise(F.when(is_matched, "updated").otherwise("inserted"))
    )
    with table.writing():
        table.prepare(latest.select(*columns).schema)
        target_df = table.rows_near(latest).select(
            key,
            F.struct(_updated_at_or_null(columns).alias("updated_at")).alias("stored"),
        )
        matched_df = skew_aware_join(target_df, latest.select(key), [key], "left_semi")
        actions_df = materialize(
            latest.join(matched_df, key, "left").select(
                *columns, action.alias("action")
            )
        )
        applicable_df = actions_df.where(
            F.col("action").isin("inserted", "updated", "deleted")
        )
        upsert(
            table,
            applicable_df.where(F.col("action") != "deleted").drop("action"),
            [key],
            replacing=applicable_df,
        )
    report = MergeReport(**dict(actions_df.groupBy("action").count().collect()))
    logger.info("%s: %s", table.name, report)
    return report


def _updated_at_or_null(columns: Sequence[str]) -> Column:
    return (
        F.col("updated_at")
        if "updated_at" in columns
        else F.lit(None).cast("timestamp_ltz")
    )


def merge_customer_history(
    messages: DataFrame,
    warehouse: Warehouse,
    snapshot: DataFrame | None = None,
    name: str = CUSTOMER_HISTORY,
) -> Table:
    """Merge customer messages into the SCD Type 2 history table; ``snapshot`` provides the initial versions.

    Deduplicated changes are stored in a companion table, from which the affected customer partitions
    are rebuilt. This makes the merge safe for late and replayed messages.
    """
    history = warehouse.table(name, BY_CUSTOMER_BLOCK)
    changes_table = warehouse.table(f"{name}_changes", BY_CUSTOMER_BLOCK)
    changes = parse_row_changes(messages, CAPTURED_CUSTOMERS.only(*CUSTOMER_FIELDS))
    changes = changes.withColumn("valid_from", F.col("msg_time"))
    if snapshot is not None:
        # Snapshot rows have no arrival time, so they sort before every message.
        version_columns = [
            F.col("updated_at").alias("valid_from"),
            F.lit(False).alias("is_delete"),
        ]
        changes = union_all(
            [
                changes,
                snapshot.select("customer_id", *CUSTOMER_FIELDS, *version_columns),
            ]
        )
    changes = materialize(changes.distinct())
    affected_partitions = changes_table.partitions_of(changes)
    with changes_table.writing():
        insert_if_absent(changes_table, changes, ["customer_id", *MESSAGE_ID])
        versions_df = versions(
            changes_table.rows(affected_partitions),
            "customer_id",
            ARRIVAL_ORDER,
            CUSTOMER_FIELDS,
        )
        rows_written = history.overwrite(versions_df, affected_partitions)
    logger.info(
        "%s: wrote %d versions in %d blocks",
        history.name,
        rows_written,
        len(affected_partitions),
    )
    return history
