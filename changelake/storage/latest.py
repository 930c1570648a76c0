"""A table that stores the latest change per key and handles out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from changelake.operators.keyed import skew_aware_join, last_per_key, union_all
from changelake.session import materialize
from changelake.storage.edits import upsert
from changelake.storage.table import Table


@dataclass(frozen=True)
class LatestStateTable:
    """Stores the latest change per ``key``, ranked by ``order``. Partitioning must depend only on the key.

    Deletes are kept as tombstones; otherwise a late-arriving older change would reinsert the key.
    """

    table: Table
    key: str
    order: Sequence[str]

    def last_of(self, *change_dfs: DataFrame) -> DataFrame:
        """Return the latest change per key across the given DataFrames."""
        return last_per_key(union_all(change_dfs), [self.key], self.order)

    def before_and_after(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the current and merged rows for the keys in ``changes_df``. Later writes affect neither.

        ``changes_df`` must have at most one change per key and be cheap to re-read.
        """
        if self.table.is_empty():
            return changes_df.limit(0), changes_df
        candidates_df = self.table.rows_near(changes_df)
        keys_df = changes_df.select(self.key)
        before_df = materialize(
            skew_aware_join(
                candidates_df, keys_df, [self.key], "left_semi", nulls_match=True
            )
        )
        return before_df, materialize(self.last_of(before_df, changes_df))

    def last_where(self, condition: Column, after_df: DataFrame) -> DataFrame:
        """Return the rows that will match ``condition`` once ``after_df`` is stored. Other stored rows are not read."""
        stored_df = self.table.rows().where(condition)
        keys_df = after_df.select(self.key)
        unchanged_df = skew_aware_join(
            stored_df, keys_df, [self.key], "left_anti", nulls_match=True
        )
        return union_all([unchanged_df, after_df.where(condition)])

    def store(self, after_df: DataFrame) -> None:
        """Idempotently upsert the merged rows from ``before_and_after``."""
        upsert(self.table, after_df, [self.key])

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Merge at most one change per key and return the resulting rows for those keys."""
        with self.table.writing():
            _, after_df = self.before_and_after(changes_df)
            self.store(after_df)
        return after_df
