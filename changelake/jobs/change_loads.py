"""Batch CDC loads: bootstrap and repair the change log, quarantine invalid messages and replay dead letters."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.operators.envelopes import (
    log_rows,
    parse_order_changes,
    select_quarantine_rows,
    with_parsed_change,
    with_recovered_change,
)
from changelake.operators.keyed import find_new_rows, first_per_key, union_all
from changelake.operators.reconcile import build_corrections
from changelake.operators.state import snapshot_rows
from changelake.schemas import MESSAGE_ID, ORDER_IMAGE
from changelake.session import materialize, run_concurrently
from changelake.storage import folders
from changelake.storage.edits import insert_if_absent
from changelake.storage.layouts import BY_ARRIVAL_DAY
from changelake.storage.table import Table
from changelake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

VALID_CHANGES = "sound_changes"
QUARANTINE = "quarantine"
UNRECOVERABLE_DEAD_LETTERS = "unrecoverable_letters"
_CHANGE_KEY = ("order_id", "operation", "event_time")
_SNAPSHOT_BEGUN = "begun.json"
_SNAPSHOT_DONE = "done.json"


def open_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected raw messages and their failure reasons, partitioned by arrival date."""
    return warehouse.table(QUARANTINE, BY_ARRIVAL_DAY)


def bootstrap_from_snapshot(
    orders: DataFrame, snapshot_time: datetime, messages: DataFrame, log: Table
) -> int:
    """Bootstrap the log from a snapshot of ``orders`` and the change events. Later runs append only new changes.

    Marker files written before and after the initial load distinguish a completed snapshot from one to retry.
    """
    changes = (
        log_rows(parse_order_changes(messages))
        .distinct()
        .withColumn("origin", F.lit("topic"))
    )
    marker_dir = folders.join_path(log.database_folder, "_snapshots", log.short_name)
    markers = folders.list_entry_names(log.spark, marker_dir)
    if _SNAPSHOT_DONE in markers or not (_SNAPSHOT_BEGUN in markers or log.is_empty()):
        return insert_if_absent(log, changes, MESSAGE_ID)
    if _SNAPSHOT_BEGUN not in markers:
        folders.write_marker(
            log.spark,
            folders.join_path(marker_dir, _SNAPSHOT_BEGUN),
            snapshot_time.isoformat(),
        )
    snapshot = snapshot_rows(orders, snapshot_time).withColumn(
        "origin", F.lit("snapshot")
    )
    written_count = log.overwrite(union_all([changes, snapshot]))
    folders.write_marker(
        log.spark,
        folders.join_path(marker_dir, _SNAPSHOT_DONE),
        snapshot_time.isoformat(),
    )
    return written_count


def repair_from_snapshot(
    orders: DataFrame, snapshot_time: datetime, log: Table
) -> DataFrame:
    """Append and return the corrections that reconcile an incomplete change log with a source snapshot."""
    with log.writing():
        corrections = materialize(build_corrections(orders, snapshot_time, log.read()))
        appended_count = log.append(
            corrections.withColumn("processed_time", F.current_timestamp())
        )
    logger.info("%s: appended %d corrections", log.name, appended_count)
    return corrections


def append_changes(
    messages: DataFrame, table: Table, image_schema: StructType
) -> list[tuple[str, str]]:
    """Append deduplicated changes with the fields of ``image_schema``, evolving the table schema if needed.

    Returns the table's column names and types after the write.
    """
    table.append(
        parse_order_changes(messages, image_schema)
        .select(*MESSAGE_ID, *image_schema.names)
        .distinct()
    )
    dtypes = table.read().dtypes
    logger.info("%s now has %s", table.name, dtypes)
    return dtypes


def load_with_quarantine(messages: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Load valid parsed changes, quarantine invalid raw messages and return the message count per outcome.

    The outcome is 'sound' (valid), 'tombstone' or a failure reason. The load is idempotent.
    """
    is_invalid = F.col("fault").isNotNull()
    outcome = F.coalesce(
        "fault", F.nvl2("msg_value", F.lit("sound"), F.lit("tombstone"))
    )
    parsed_cols = [
        *MESSAGE_ID,
        "msg_time",
        *ORDER_IMAGE.names,
        "operation",
        "event_time",
    ]
    raw_cols = [
        F.when(is_invalid, F.col(name)).alias(name) for name in ("msg_key", "msg_value")
    ]
    parsed_df = with_parsed_change(messages, before=ORDER_IMAGE).select(
        *parsed_cols, *raw_cols, "fault", outcome.alias("outcome")
    )
    parsed_df = materialize(parsed_df.distinct())
    valid_df = parsed_df.where(F.col("outcome") == "sound").select(*parsed_cols)
    counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: dict(parsed_df.groupBy("outcome").count().collect()),
        lambda: insert_if_absent(
            warehouse.table(VALID_CHANGES, BY_ARRIVAL_DAY), valid_df, MESSAGE_ID
        ),
        lambda: insert_if_absent(
            open_quarantine_table(warehouse),
            select_quarantine_rows(parsed_df),
            MESSAGE_ID,
        ),
    )
    logger.info("messages by outcome: %s", counts)
    return counts


def replay_dead_letters(
    dead_letters: DataFrame, log: Table, unrecoverable_table: Table
) -> DataFrame:
    """Append and return recovered changes that are missing from the log. Unrecoverable messages are stored raw.

    Changes are deduplicated by order ID, operation and event time, since they may already have been delivered.
    """
    parsed_df = materialize(
        with_recovered_change(dead_letters.dropDuplicates(list(MESSAGE_ID))).drop(
            "before", "after"
        )
    )
    recovered_df = first_per_key(
        log_rows(parsed_df), _CHANGE_KEY, ["msg_partition", "msg_offset"]
    )
    with log.writing():
        log.prepare(recovered_df.schema)
        missing_df = materialize(find_new_rows(recovered_df, log.read(), _CHANGE_KEY))
        appended_count = log.append(
            missing_df.withColumn("processed_time", F.current_timestamp())
        )
    unrecoverable_count = insert_if_absent(
        unrecoverable_table,
        parsed_df.where("order_id IS NULL").select(*dead_letters.columns),
        MESSAGE_ID,
    )
    logger.info(
        "%s: appended %d recovered changes, kept %d letters raw",
        log.name,
        appended_count,
        unrecoverable_count,
    )
    return missing_df
