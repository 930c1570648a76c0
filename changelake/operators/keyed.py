"""Skew-tolerant joins, deduplication and per-key aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from changelake.session import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_ROWS_SETTING,
    get_limit,
    materialize,
    shuffle_partitions,
)

_FIELD_BYTES = 16
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 16


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), with optional aggregates over all its rows.

    Uses an aggregation instead of a window so that each task shuffles at most one row per key.
    """
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    return _select_row_per_key(
        df, keys, F.max_by(value_struct, F.struct(*order_by)), aggregates
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``; see ``last_per_key``."""
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    return _select_row_per_key(
        df, keys, F.min_by(value_struct, F.struct(*order_by)), aggregates
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], selector: Column, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(selector.alias("_chosen"), *aggregates)
        .select("*", "_chosen.*")
        .drop("_chosen")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has few rows per key.

    The lookup side is broadcast if its estimated size is small enough. Otherwise both sides are
    shuffled, with hot keys salted and their lookup rows replicated for each salt value.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Detecting hot keys requires an extra scan of the keys in ``df``. If they come from a parse or a shuffle,
    set ``costly_rows`` to materialize ``df`` first and avoid recomputing it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, nulls_match)
    df = materialize(df) if costly_rows else df
    hot_hashes = _hot_key_hashes(df, keys)
    if not hot_hashes:
        return _join(df, lookup_df, keys, how, nulls_match)

    num_salts = shuffle_partitions(df.sparkSession)
    is_hot = F.xxhash64(
        *[F.col(key).cast(df.schema[key].dataType) for key in keys]
    ).isin(hot_hashes)
    # Numeric and timestamp columns vary the salt within an input partition, and the partition id varies it
    # for identical rows across partitions. Both are deterministic on task retry.
    salt_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | TimestampType)
    ]
    salted_df = df.withColumn("_split", F.spark_partition_id())
    salted_df = salted_df.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.hash("_split", *salt_columns), num_salts)).otherwise(0),
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _join(salted_df, replicated_df, [*keys, "_salt"], how, nulls_match).drop(
        "_salt", "_split"
    )


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose key is not in ``existing_df``, using null-safe equality.

    ``incoming_df`` should have few rows per key. The existing side is first filtered to the incoming keys,
    so a small batch never shuffles a large table.
    """
    matched_keys = skew_aware_join(
        existing_df.select(*keys),
        incoming_df.select(*keys),
        keys,
        "left_semi",
        nulls_match=True,
    )
    return _join(
        incoming_df, matched_keys.distinct(), keys, "left_anti", nulls_match=True
    )


def deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows of hot keys so that they don't skew a downstream shuffle.

    Other rows are neither deduplicated nor shuffled. Materialize ``df`` first if it is expensive to compute.
    """
    is_hot = has_hot_key(df, keys)
    return union_all([df.where(~is_hot), df.where(is_hot).distinct()])


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches rows with a hot key. Detecting hot keys triggers a scan of ``df``."""
    return F.xxhash64(*keys).isin(_hot_key_hashes(df, keys))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast limit. Triggers a Spark job."""
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, StructType | ArrayType | MapType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_limit(
        df.sparkSession, BROADCAST_LIMIT_SETTING
    )


def _hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``df`` and return the hashes of keys that would exceed a quarter of an average shuffle partition.

    Sampling error affects only task balance, never the join result.
    """
    spark = df.sparkSession
    max_hot_keys = 4 * shuffle_partitions(spark)
    counts = dict(
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(
            min(1.0, _SAMPLES_PER_HOT_KEY / get_limit(spark, HOT_KEY_ROWS_SETTING)),
            seed=0,
        )
        .rollup("hash")
        .count()
        .where(F.col("count") >= _SAMPLES_PER_HOT_KEY)
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count * max_hot_keys > sample_size
    ]


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    condition = [
        left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
