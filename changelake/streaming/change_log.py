"""Streaming ingestion of CDC envelopes into append-only tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changelake.functions.values import fingerprint
from changelake.operators.envelopes import (
    MALFORMED,
    MISSING_KEY,
    log_rows,
    parse_order_changes,
    select_quarantine_rows,
    with_parsed_change,
)
from changelake.operators.keyed import deduplicate_hot_keys
from changelake.schemas import (
    BIGINT,
    COMMITS,
    ORDER_IMAGE,
    TOPIC_PARTITION,
    extend_schema,
)
from changelake.session import materialize, run_concurrently
from changelake.sources.topics import TopicSource
from changelake.storage.distinct import DistinctWrite, total_bytes
from changelake.storage.edits import insert_if_absent
from changelake.storage.maintenance import compact
from changelake.storage.parquet import ParquetTable
from changelake.storage.table import Table
from changelake.streaming.batches import BatchAppender, has_stream_started, start

logger = logging.getLogger(__name__)

_INVALID_REASONS = (MALFORMED, MISSING_KEY)


@dataclass(frozen=True)
class WrittenBatch:
    """A micro-batch that has been written but not yet committed to the checkpoint."""

    batch_id: int
    messages: DataFrame
    rows_written: int
    started_at: datetime
    seconds: float


AfterBatchHook = Callable[[WrittenBatch], object]


def ingest_changes(
    source: TopicSource,
    log: Table,
    *,
    image: StructType = ORDER_IMAGE,
    quarantine: Table | None = None,
    labels: Mapping[str, object] | None = None,
    after_batch: Sequence[AfterBatchHook] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append every change from the topic to the change log, exactly once per input row.

    Restarting with more fields in ``image`` adds them to the log's schema. Messages without an order ID go
    to ``quarantine`` if given; otherwise each batch logs a warning with the number dropped. ``labels`` are
    constant columns, such as the run number. The ``after_batch`` hooks run after each batch is written.
    """
    parsed_df = with_parsed_change(source.read_stream(log.spark), image).drop(
        "before", "after"
    )
    audit_columns = {"processed_time": F.current_timestamp()} | {
        name: F.lit(value) for name, value in (labels or {}).items()
    }
    is_restart = has_stream_started(log)
    log_appender = BatchAppender(log, is_restart)
    quarantine_appender = BatchAppender(quarantine, is_restart) if quarantine else None
    log.prepare(
        extend_schema(
            log_rows(parsed_df, image).withColumns(audit_columns).schema,
            batch_id=BIGINT,
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()

        def append_changes(messages_df: DataFrame) -> int:
            return log_appender.append(
                log_rows(messages_df, image), batch_id, audit_columns
            )

        if quarantine_appender:
            append_invalid = partial(
                quarantine_appender.append,
                select_quarantine_rows(batch_df, _INVALID_REASONS),
                batch_id,
            )
            rows_written, _ = run_concurrently(
                log.spark, partial(append_changes, batch_df), append_invalid
            )
        else:
            rows_written, dropped_count = _append_and_count_invalid(
                batch_df, append_changes, reads_once=not log_appender.may_be_replay
            )
            if dropped_count:
                logger.warning(
                    "%s: batch %d dropped %d messages that name no order",
                    log.name,
                    batch_id,
                    dropped_count,
                )
        logger.info("%s: batch %d wrote %d rows", log.name, batch_id, rows_written)
        for hook in after_batch:
            hook(
                WrittenBatch(
                    batch_id,
                    batch_df,
                    rows_written,
                    started_at,
                    time.monotonic() - timer_start,
                )
            )

    # The raw key and value are only needed for rejected messages.
    raw_columns = {
        name: F.when(F.col("order_id").isNull(), F.col(name))
        for name in ("msg_key", "msg_value")
    }
    return start(
        parsed_df.withColumns(raw_columns),
        write_batch,
        log,
        every,
        cache=bool(quarantine or after_batch),
    )


def _append_and_count_invalid(
    batch_df: DataFrame, append_fn: Callable[[DataFrame], int], reads_once: bool
) -> tuple[int, int]:
    """Append the batch and return the written row and invalid message counts, in one pass if ``reads_once``."""
    invalid_count = F.count_if(F.col("fault").isin(*_INVALID_REASONS)).alias("unusable")
    if not reads_once:
        return append_fn(batch_df), batch_df.agg(invalid_count).first()[0]
    observation = Observation()
    return (
        append_fn(batch_df.observe(observation, invalid_count)),
        observation.get["unusable"],
    )


def compact_every(num_batches: int, log: ParquetTable) -> AfterBatchHook:
    """Return an ``ingest_changes`` hook that compacts the log's small files every ``num_batches`` batches."""

    def compact_if_due(batch: WrittenBatch) -> None:
        if (batch.batch_id + 1) % num_batches == 0:
            compact(log)

    return compact_if_due


def make_offset_commit_hook(
    commits_table: Table, consumer_group: str
) -> AfterBatchHook:
    """Return an ``ingest_changes`` hook that records consumed offsets, so consumer lag can be measured.

    Spark tracks offsets in its checkpoint and does not commit them to the brokers.
    """
    commits_table.prepare(COMMITS)

    def commit_offsets(batch: WrittenBatch) -> None:
        offsets_df = batch.messages.groupBy(*TOPIC_PARTITION).agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )
        commits_table.append(
            offsets_df.withColumns(
                {
                    "consumer_group": F.lit(consumer_group),
                    "committed_at": F.current_timestamp(),
                }
            )
        )

    return commit_offsets


def record_progress(progress_table: Table) -> AfterBatchHook:
    """Return an ``ingest_changes`` hook that records each batch's offsets, row counts, duration and throughput."""

    def write_metrics(batch: WrittenBatch) -> None:
        partition_stats_df = batch.messages.groupBy(*TOPIC_PARTITION).agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count("*").alias("messages"),
            F.count("order_id").alias("changes"),
        )
        offsets = F.sort_array(
            F.collect_list(F.struct(*TOPIC_PARTITION, "first_offset", "end_offset"))
        )
        message_count = F.zeroifnull(F.sum("messages"))
        metrics_df = partition_stats_df.agg(
            F.lit(batch.batch_id).cast("bigint").alias("batch_id"),
            F.lit(batch.started_at).alias("started_at"),
            F.to_json(offsets).alias("offsets"),
            message_count.alias("messages_read"),
            F.zeroifnull(F.sum("changes")).alias("rows_written"),
            F.lit(batch.seconds).alias("duration_seconds"),
            (message_count / batch.seconds).alias("messages_per_second"),
        )
        insert_if_absent(progress_table, metrics_df, ["batch_id"])

    return write_metrics


def ingest_distinct_events(
    source: TopicSource, events: Table, every: str | None = None
) -> StreamingQuery:
    """Append events deduplicated by payload, regardless of how often or how late they are redelivered.

    Duplicates are detected by the payload digest stored in the table. When it is partitioned by
    event day, duplicates always share a partition, so each batch scans only its own days.
    This requires neither a watermark nor unbounded streaming state.
    """
    changes_df = parse_order_changes(source.read_stream(events.spark)).withColumn(
        "digest", fingerprint(F.col("msg_value"))
    )
    events_df = changes_df.select(
        "digest", *ORDER_IMAGE.names, "operation", "event_time"
    )
    events.prepare(events_df.schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        new_df = deduplicate_hot_keys(materialize(batch_df), ["digest"])
        partition_sizes = dict(
            events.per_partition(new_df, total_bytes(new_df)).collect()
        )
        insert_if_absent(
            events,
            new_df,
            ["digest"],
            DistinctWrite(partition_sizes),
            materialized=True,
        )

    return start(events_df, write_batch, events, every, cache=False)
