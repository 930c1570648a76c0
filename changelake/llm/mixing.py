"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.values import is_true
from changelake.llm.columns import pack_columns, unpack_columns
from changelake.operators.keyed import skew_aware_join
from changelake.session import materialize

# The log of an exponential key has a density below 1/e regardless of the weights,
# so a bin of this width is expected to hold at most 0.04% of a source's documents.
_BIN_WIDTH = 1 / 1024
_LEAST_QUALITY, _GREATEST_QUALITY = 1e-30, 1e30


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def prose_quality(text: Column) -> Column:
    """Return a sampling weight: 1 for plain prose, falling to 0.5 when 2% of bytes are markup or exclamation marks."""
    return 1 / (
        1
        + 50
        * F.try_divide(F.regexp_count(text, F.lit("[#*$%&|<>!]")), F.octet_length(text))
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weight_cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn(
            "weight", F.get(F.lit(list(map(float, weight_cycle))), weight_index)
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` of each document in a mix with the given ``weights`` (source, weight).

    ``budget`` (default: the sum of all sizes) is allocated to sources by weight. Each ``target`` is capped at
    ``max_epochs`` times its ``source_size``, and the excess is redistributed to the other sources by weight.
    A source first contributes as many full epochs as fit its target. To fill the remainder, each document draws
    an exponential key divided by its ``quality`` (default: ``prose_quality``). Documents are then selected in
    ascending key order until their total ``size`` (default: word count) is closest to the target, which puts it
    within half a document.

    Keys are hashed from ``seed``, ``doc_id`` and size, so they are deterministic across reruns and task retries.
    Text is never shuffled, and no source is sorted in a single task: a histogram of keys locates the one bin
    that needs sorting. Only the targets table, with one row per source, is sorted globally.

    A null source is treated as its own source. A source with no positive weight or zero size contributes nothing,
    and duplicate weight entries are summed. A null or negative size counts as 0. A null quality counts as 1, and a
    non-positive one is sampled last. Rows with the same source, ID, size and quality tie, so either all or none
    of them are selected.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    size = F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("bigint"), F.lit(0)
    )
    quality = prose_quality(F.col("text")) if quality is None else quality
    keyed_df = (
        pack_columns(
            docs,
            doc_id=F.col("doc_id"),
            source=F.col("source"),
            size=size,
            quality=quality.cast("double"),
        )
        .withColumn(
            "key",
            _log_sampling_key(
                F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("quality")
            ),
        )
        .withColumn("bin", F.floor(F.col("key") / _BIN_WIDTH))
    )
    sampling_keys_df = materialize(keyed_df.select("source", "size", "key", "bin"))
    targets_df = materialize(
        _compute_source_targets(sampling_keys_df, weights, budget, max_epochs)
    )
    plan_df = materialize(
        _join_on_source(
            targets_df,
            materialize(_compute_sampling_cutoffs(sampling_keys_df, targets_df)),
        )
    )
    is_sampled = is_true(
        (F.col("bin") < F.col("last_bin")) | (F.col("key") <= F.col("last_key"))
    )
    mixed_df = _join_on_source(keyed_df, plan_df).withColumn(
        "copies", (F.col("epochs") + is_sampled.cast("int")).cast("int")
    )
    return unpack_columns(mixed_df, "size", "source_size", "target", "copies")


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch`` column."""
    exploded_df = pack_columns(
        mixed_df.where(F.col("copies") > 0),
        epoch=F.explode(F.sequence(F.lit(0), F.col("copies") - 1)),
    )
    return unpack_columns(exploded_df, "epoch")


def _log_sampling_key(random_bits: Column, quality: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    weight = F.nanvl(F.coalesce(quality, F.lit(1.0)), F.lit(0.0))
    return F.log(
        -F.log(uniform)
        / F.least(F.greatest(weight, F.lit(_LEAST_QUALITY)), F.lit(_GREATEST_QUALITY))
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return skew_aware_join(df, lookup_df, ["source"], "left", nulls_match=True)


def _compute_source_targets(
    sampling_keys_df: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full ``epochs`` and a remainder (``rest``).

    Sources reach their cap in order of size per unit weight. Capping any prefix of that order and redistributing
    the remaining budget gives a lower bound on the target per unit weight. The largest such bound is exact.
    """
    weight = F.col("weight")
    source_size = F.col("source_size")
    valid_weights_df = (
        weights.where((weight > 0) & ~F.isnan(weight))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources_df = _join_on_source(
        sampling_keys_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        materialize(valid_weights_df),
    )
    ordered_window = Window.orderBy(source_size / weight, "source")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = Window.orderBy((source_size / weight).desc(), F.desc("source"))
    size_cap = F.when(weight.isNotNull(), max_epochs * source_size).otherwise(0)
    total_budget = (
        F.sum(source_size).over(full_window)
        if budget is None
        else F.lit(max(budget, 0))
    )
    remaining_budget = total_budget - F.zeroifnull(
        F.sum(size_cap).over(preceding_window)
    )
    return (
        sources_df.withColumn(
            "bound", remaining_budget / F.sum(weight).over(remaining_window)
        )
        .withColumn(
            "target",
            F.least(size_cap, F.max("bound").over(full_window) * weight).cast("double"),
        )
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", source_size)))
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * source_size)
        .select("source", "source_size", "target", "epochs", "rest")
    )


def _compute_sampling_cutoffs(
    sampling_keys_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """For each source with a remainder, find the bin where cumulative size reaches it and its last sampled key."""
    size, needed = F.col("size"), F.col("needed")
    bins_df = _join_on_source(
        sampling_keys_df.groupBy("source", "bin").agg(F.sum(size).alias("size")),
        targets_df,
    )
    cutoff_bins_df = (
        bins_df.withColumn("needed", F.col("rest") - _cumulative_size_before("bin"))
        .where((needed > 0) & (needed <= size))
        .select("source", "bin", "needed")
    )
    return (
        skew_aware_join(
            sampling_keys_df,
            materialize(cutoff_bins_df),
            ["source", "bin"],
            nulls_match=True,
        )
        .groupBy("source", "bin", "needed", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "taken_key",
            F.when(_cumulative_size_before("key") + size / 2 < needed, F.col("key")),
        )
        .groupBy("source")
        .agg(F.max("bin").alias("last_bin"), F.max("taken_key").alias("last_key"))
    )


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )
