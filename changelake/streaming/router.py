"""Route CDC topics to one typed target table per captured table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.flat_rows import (
    is_table_topic,
    typed_columns,
    with_raw_fields,
)
from changelake.operators.keyed import union_all, deduplicate_hot_keys
from changelake.schemas import CAPTURED_TABLES, MESSAGE_ID, CapturedTable
from changelake.session import materialize, run_concurrently
from changelake.sources.topics import TopicSource
from changelake.storage.distinct import DistinctWrite, total_bytes
from changelake.storage.edits import insert_if_absent
from changelake.storage.layouts import BY_ARRIVAL_DAY
from changelake.storage.warehouse import Warehouse
from changelake.streaming.batches import start

UNROUTED = "unrouted"
_METADATA_COLUMNS = (*MESSAGE_ID, "msg_time", "is_delete")
_RAW_COLUMNS = ("msg_key", "msg_value")


def route_topics(
    source: TopicSource,
    warehouse: Warehouse,
    tables: Sequence[CapturedTable] = CAPTURED_TABLES,
    every: str | None = None,
) -> StreamingQuery:
    """Write each message exactly once, either to its topic's typed table or in raw form to 'unrouted'."""
    decoded_df = _decode(source.read_stream(warehouse.spark), tables)
    columns_by_target = {
        table.name: typed_columns(table, any_encoding=True) for table in tables
    } | {UNROUTED: _RAW_COLUMNS}
    targets = {
        name: warehouse.table(name, BY_ARRIVAL_DAY) for name in columns_by_target
    }

    def select_target_rows(name: str, messages_df: DataFrame) -> DataFrame:
        return messages_df.where(F.col("target") == name).select(
            *columns_by_target[name], *_METADATA_COLUMNS
        )

    def insert_target_rows(
        name: str, messages_df: DataFrame, partition_sizes: Sequence[Row]
    ) -> None:
        distinct_write = DistinctWrite(
            {day: size for target, day, size in partition_sizes if target == name}
        )
        insert_if_absent(
            targets[name],
            select_target_rows(name, messages_df),
            MESSAGE_ID,
            distinct_write,
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        messages_df = deduplicate_hot_keys(materialize(batch_df), MESSAGE_ID)
        partition_sizes = _sum_daily_bytes(messages_df)
        run_concurrently(
            warehouse.spark,
            *[
                partial(insert_target_rows, name, messages_df, partition_sizes)
                for name in targets
            ],
        )

    for name, table in targets.items():
        table.prepare(select_target_rows(name, decoded_df).schema)
    return start(decoded_df, write_batch, targets[UNROUTED], every, cache=False)


def read_routed_messages(
    warehouse: Warehouse, tables: Sequence[CapturedTable] = CAPTURED_TABLES
) -> DataFrame:
    """Return the target table and row ID of every stored message."""
    id_columns = {table.name: F.col(table.key) for table in tables} | {
        UNROUTED: F.lit(None).cast("bigint")
    }
    return union_all(
        warehouse.table(name, BY_ARRIVAL_DAY)
        .read()
        .select(
            *MESSAGE_ID,
            F.lit(name).alias("target_table"),
            row_id.alias("row_id"),
            "is_delete",
        )
        for name, row_id in id_columns.items()
    )


def _sum_daily_bytes(messages_df: DataFrame) -> list[Row]:
    """Compute the total bytes per target table and arrival day in a single pass."""
    sizes_df = messages_df.groupBy("target", BY_ARRIVAL_DAY.derive().alias("day")).agg(
        total_bytes(messages_df).alias("bytes")
    )
    return sizes_df.select("target", F.col("day").cast("string"), "bytes").collect()


def _decode(messages_df: DataFrame, tables: Sequence[CapturedTable]) -> DataFrame:
    """Parse each message once and assign its ``target``. Only unrouted messages keep their raw key and value."""
    routing_rules = [
        F.when(is_table_topic(table) & F.isnotnull(f"doc.{table.key}"), table.name)
        for table in tables
    ]
    return (
        with_raw_fields(messages_df, tables, any_encoding=True)
        .withColumn("target", F.coalesce(*routing_rules, F.lit(UNROUTED)))
        .withColumns(
            {
                name: F.when(F.col("target") == UNROUTED, F.col(name))
                for name in _RAW_COLUMNS
            }
        )
        .select(*_METADATA_COLUMNS, "target", "doc", *_RAW_COLUMNS)
    )
