"""Row-level inserts, updates and deletes on lake tables. Each writes only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.values import is_true
from changelake.operators.keyed import find_new_rows, skew_aware_join, union_all
from changelake.operators.reports import create_literal_df
from changelake.session import materialize
from changelake.storage.distinct import DistinctWrite
from changelake.storage.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeleteResult:
    """Counts of the rows that a delete removed and retained."""

    removed: int
    kept: int


def insert_if_absent(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    distinct: DistinctWrite | None = None,
    *,
    materialized: bool = False,
) -> int:
    """Idempotently append the rows of ``df``, unique by ``keys``, that are not yet in the table.

    Rows with the same key must share the time or id that the table is partitioned by, so the lookup can be pruned.
    With ``distinct``, ``df`` may contain exact duplicates, which are dropped on write.
    The lookup reads ``df`` several times, so it is materialized first unless it is already ``materialized``.
    """
    with table.writing():
        table.prepare(df.schema)
        if not table.is_empty():
            df = df if materialized else materialize(df)
            df = find_new_rows(df, table.rows_near(df), keys)
        return table.append(df, distinct)


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
) -> None:
    """Insert the rows of ``df``, unique by ``keys``, replacing existing rows with the same keys.

    ``replacing`` may be a superset of ``df``; its additional keys are deleted from the table.
    Rows with the same key must share a partition, because only the partitions of the input rows are rewritten.
    """
    with table.writing():
        table.prepare(df.schema)
        if table.is_empty():
            table.append(df)
            return
        replacing = df if replacing is None else replacing
        affected_partitions = table.partitions_of(replacing)
        unchanged_df = skew_aware_join(
            table.rows(affected_partitions),
            replacing.select(*keys),
            keys,
            "left_anti",
            nulls_match=True,
        )
        table.rewrite(union_all([unchanged_df, df]), affected_partitions)


def delete_where(table: Table, condition: Column | str) -> DeleteResult:
    """Delete the rows where ``condition`` is true. As in SQL, rows where it is null are retained."""
    should_delete = is_true(
        F.expr(condition) if isinstance(condition, str) else condition
    )
    with table.writing():
        stored_df = table.stored()
        return retain_rows(
            table,
            stored_df.where(~should_delete),
            table.per_partition(stored_df, F.count("*"), F.count_if(should_delete)),
        )


def retain_rows(
    table: Table, retained_df: DataFrame, partition_counts_df: DataFrame
) -> DeleteResult:
    """Delete all rows except those in ``retained_df``. Must be called inside ``table.writing``.

    ``partition_counts_df`` holds each partition's total and deleted row counts, from a scan of only the filter columns.
    ``retained_df`` is evaluated once, during the write, and only for partially deleted partitions.
    """
    counts = partition_counts_df.collect()
    remaining_counts = {
        partition: total - deleted for partition, total, deleted in counts if deleted
    }
    if partially_deleted := {
        partition for partition, remaining in remaining_counts.items() if remaining
    }:
        table.rewrite(
            retained_df.where(table.within(partially_deleted)), set(remaining_counts)
        )
    elif remaining_counts:
        table.overwrite(
            create_literal_df(table.spark, [], retained_df.schema),
            set(remaining_counts),
        )
    result = DeleteResult(
        sum(deleted for _, _, deleted in counts),
        sum(total - deleted for _, total, deleted in counts),
    )
    logger.info("%s: removed %d rows, kept %d", table.name, result.removed, result.kept)
    return result
