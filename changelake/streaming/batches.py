"""Helpers for micro-batch processing and exactly-once appends."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.session import SMALL_WRITE_SETTINGS
from changelake.storage import folders
from changelake.storage.table import Table

BatchHandler = Callable[[DataFrame, int], object]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    target: Table,
    every: str | None,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, using the checkpoint location of ``target``.

    ``every`` is the trigger interval (such as '1 minute'). If set, the query runs until stopped; otherwise it
    processes the available data and ends. ``cache`` persists each batch to avoid recomputing it when reused.
    """
    # Stateful streams disable AQE to preserve state partitioning, which no longer matters inside foreachBatch.
    settings = {
        _AQE_ENABLED_KEY: target.spark.conf.get(_AQE_ENABLED_KEY),
        **SMALL_WRITE_SETTINGS,
    }

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, value in settings.items():
            batch_df.sparkSession.conf.set(name, value)
        try:
            batch_handler(batch_df.persist() if cache else batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", target.progress_folder
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(handle_batch).start()


def has_stream_started(target: Table) -> bool:
    """Return whether the stream that writes to ``target`` already has a checkpoint directory."""
    return folders.exists(target.spark, target.progress_folder)


class BatchAppender:
    """Appends micro-batches to a table idempotently.

    Spark commits a batch to the checkpoint after it is written, so the first batch after a restart
    may already be fully or partially in the table. Only that batch is compared with existing rows
    of the same ``batch_id``, respecting duplicate counts. The ID is a regular column, so compaction
    can safely merge files across batches.
    """

    def __init__(self, table: Table, is_restart: bool) -> None:
        self._table = table
        self.may_be_replay = is_restart

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        audit_columns: Mapping[str, Column] | None = None,
    ) -> int:
        """Append the batch's rows that are not yet written. ``audit_columns`` may differ between attempts."""
        metadata_columns = {
            **(audit_columns or {}),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        with self._table.writing():
            if self.may_be_replay:
                self._table.prepare(df.withColumns(metadata_columns).schema)
                existing_df = self._table.rows_near(df).where(
                    F.col("batch_id") == batch_id
                )
                if not existing_df.isEmpty():
                    df = df.exceptAll(existing_df.select(*df.columns))
            rows_written = self._table.append(df.withColumns(metadata_columns))
        self.may_be_replay = False
        return rows_written
