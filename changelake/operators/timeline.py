"""Skew-aware window functions that avoid processing all rows of a hot key in one task.

A standard window sends all rows of a key to one task. This module samples the data to detect hot
keys and choose boundaries that split them into consecutive slices. The window runs within each
slice, and a one-row summary per slice propagates state across the boundaries. The result does not
depend on the boundaries; sampling only affects load balancing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampType

from changelake.operators.keyed import skew_aware_join, union_all
from changelake.session import (
    HOT_KEY_ROWS_SETTING,
    get_limit,
    materialize,
    shuffle_partitions,
)

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_SLICE_COLUMNS = ("_is_cut", "_slice")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the key's previous row (lag), or null for its first row."""
    return _offset_function(value, F.lag, F.max_by)


def following(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the key's next row (lead), or null for its last row."""
    return _offset_function(value, F.lead, F.min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of ``value`` per key, including the current row."""
    return _running_aggregate(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the cumulative maximum of ``value`` per key, including the current row."""
    return _running_aggregate(value, F.max, F.greatest)


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _running_aggregate(
    value: Column, aggregate: Callable, combine: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline from ``df``. If ``keys`` is empty, all rows form a single sequence.

        The order columns must be integers or timestamps and uniquely identify a row within its key.
        ``df`` is evaluated several times, so materialize it first if it is expensive to compute.
        """
        key_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.array(key_hash, *[_as_number(df.schema[name]) for name in order])
        boundaries = _compute_slice_boundaries(df, sort_key)
        if boundaries:
            df = df.withColumn(
                "_is_cut",
                key_hash.isin(sorted({boundary[0] for boundary in boundaries})),
            )
            df = with_slice(df, F.when(F.col("_is_cut"), sort_key), boundaries)
        return cls(df, tuple(keys), tuple(order), bool(boundaries))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice columns."""
        return self.sliced.drop(*_SLICE_COLUMNS)

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def spread_over(self, num_partitions: int) -> Timeline:
        """Set the partition count for scans. Otherwise Spark may coalesce highly compressible slices by size."""
        return replace(self, tasks=num_partitions)

    def scan(self, **window_fns: SlicedWindowFunction) -> Timeline:
        """Add one column per window function, named after its keyword argument."""
        # Partitioning by _is_cut lets a later scan compute its summaries without sorting the rows of unsplit keys.
        partition_cols = (*self.keys, *(_SLICE_COLUMNS if self.has_cuts else ()))
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        partitioned_df = (
            self.sliced.repartition(self.tasks, *partition_cols)
            if self.tasks
            else self.sliced
        )
        windowed_df = partitioned_df.withColumns(
            {name: fn.inside(window) for name, fn in window_fns.items()}
        )
        carry_cols = dict.fromkeys(window_fns, F.lit(None))
        if self.has_cuts:
            # Safe to broadcast: one row per slice, and the capped sample yields at most 2 * _MAX_SLICES boundaries.
            is_same_slice = F.when(
                F.col("_is_cut"), F.struct(*self.keys, "_slice")
            ) == F.col("_group")
            windowed_df = windowed_df.join(
                F.broadcast(self._carries(window_fns)), is_same_slice, "left"
            )
            carry_cols = {name: F.col("_carry")[name] for name in window_fns}
        combined_cols = {
            name: fn.combine(F.col(name), carry_cols[name])
            for name, fn in window_fns.items()
        }
        return replace(
            self, sliced=windowed_df.withColumns(combined_cols).drop("_group", "_carry")
        )

    def _carries(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from that key's other slices."""
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = [
            fn.carry(F.col(name), slice_window).alias(name)
            for name, fn in window_fns.items()
        ]
        return (
            self.sliced.where("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    fn.summary(F.struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                ]
            )
            .select(
                F.struct(*self.keys, "_slice").alias("_group"),
                F.struct(*carry_cols).alias("_carry"),
            )
        )


def as_of_join_max(
    left_df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
) -> DataFrame:
    """As-of join each left row to the maximum ``value`` among its key's events at or before its ``time_col``.

    To get the latest event, make ``value`` a struct whose first field is the time. Both sides are
    unioned and processed in one ordered scan, which avoids a many-to-many join. Null join keys and
    times never match.
    """
    event_max_df = (
        events.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max(value).alias(value))
    )
    # Events have a null _turn tiebreaker, so they sort before left rows with the same time.
    union_df = materialize(
        union_all(
            [left_df.withColumn("_turn", F.xxhash64(*left_df.columns)), event_max_df]
        )
    )
    windowed_df = (
        Timeline.of(union_df, keys, [time_col, "_turn"])
        .scan(_greatest=running_max(F.col(value)))
        .rows
    )
    return windowed_df.where(F.col("_turn").isNotNull()).select(
        *left_df.columns, F.col("_greatest").alias(value)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key, without collecting a key's values in one task."""
    counts_df = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_count"))
    )
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy(F.struct(*keys).alias("_key")).agg(
        F.sum("_count").alias("_total")
    )
    ranked_df = (
        Timeline.of(counts_df, keys, [value])
        .scan(_last_rank=running_sum(F.col("_count")))
        .rows
    )
    last_rank = F.col("_last_rank")
    total = F.col("_total")
    lower = F.min(F.when(2 * last_rank >= total, F.col(value)))
    upper = F.min(F.when(2 * last_rank > total, F.col(value)))
    return (
        skew_aware_join(
            ranked_df.withColumn("_key", F.struct(*keys)), totals_df, ["_key"]
        )
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def _as_number(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(field.name)
    if isinstance(field.dataType, IntegralType):
        return F.col(field.name).cast("bigint")
    raise TypeError(
        f"cannot order by {field.name}: {field.dataType.simpleString()} is no integer or timestamp"
    )


def _compute_slice_boundaries(
    df: DataFrame, sort_key: Column
) -> list[list[int | None]]:
    """Return sorted boundaries for splitting the keys estimated to span at least two slices."""
    spark, row_count = df.sparkSession, df.count()
    min_slice_rows = get_limit(spark, HOT_KEY_ROWS_SETTING)
    num_slices = min(
        _SLICES_PER_TASK * shuffle_partitions(spark),
        _MAX_SLICES,
        row_count // min_slice_rows,
    )
    if num_slices < 2:
        return []
    sample_size = num_slices * _SAMPLES_PER_SLICE
    slice_starts = F.filter(
        "sampled", lambda _, index: (index > 0) & (index % _SAMPLES_PER_SLICE == 0)
    )
    return (
        df.select(sort_key.alias("position"))
        .sample(min(1.0, sample_size / row_count), seed=0)
        .limit(2 * sample_size)
        .groupBy(F.col("position")[0])
        .agg(F.sort_array(F.collect_list("position")).alias("sampled"))
        .where(F.size("sampled") >= 2 * _SAMPLES_PER_SLICE)
        .agg(F.sort_array(F.flatten(F.collect_list(slice_starts))))
        .first()[0]
    )


def with_slice(
    df: DataFrame, sort_key: Column, boundaries: list[list[int | None]]
) -> DataFrame:
    """Add ``_slice``, the number of sorted ``boundaries`` less than or equal to ``sort_key``.

    The binary search is unrolled into one projection per step because array loops don't support code generation.
    """
    df = df.withColumns({"_position": sort_key, "_slice": F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = f"from_json('{json.dumps(boundaries[2**power - 1 :: 2 ** (power + 1)])}', 'array<array<bigint>>')"
        df = df.withColumn(
            "_slice",
            F.expr(f"2 * _slice + IF(_position >= get({midpoints}, _slice), 1, 0)"),
        )
    return df.drop("_position")
