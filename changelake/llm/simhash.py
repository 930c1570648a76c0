"""SimHash near-duplicate detection using an exact, bit-sliced Hamming distance search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changelake.llm.bit_slices import BITS, LANES, find_hamming_pairs
from changelake.llm.columns import pack_columns, quoted, unpack_columns
from changelake.llm.texts import (
    NON_SPACE,
    TextBuffer,
    sizes_to_offsets,
    with_text_columns,
)
from changelake.operators.components import find_component_roots
from changelake.operators.keyed import skew_aware_join
from changelake.session import materialize
from changelake.shipping import ship_package

SEED = 42
# Bucket sizes are estimated from a 1-in-N sample of fingerprints. This only affects load balancing.
_SAMPLE_STEP = 16
# Shuffling and sorting one fingerprint costs about as much as searching a bucket of this size for its neighbours.
_SHUFFLE_COST = 2000
# When a tile compares two sub-buckets, the low bits of its id identify the row's side. They are 0 in other tiles.
_PROBING, _PROBED, _SIDE_BITS = 1, 2, 3
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    text: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Two documents share an edge if their fingerprints (see ``with_fingerprint``) are within Hamming distance ``radius``.
    Groups are the connected components, and no match is missed (see ``build_fingerprint_edges``). Texts are read once
    and never shuffled. Fingerprints are deduplicated before the search, however many documents share them.

    Null and empty texts have fingerprint 0, so they are grouped together. Rows with the same id are fingerprinted
    independently. Rows with a null id are still grouped; ``component_id`` is null only if all ids in the group are null.
    """
    hashed = with_fingerprint(
        docs.select("doc_id", quoted(text)), shingle_words=shingle_words, text=text
    )
    hashed = materialize(hashed.select("doc_id", "fingerprint"))
    return _with_group_minimum(
        hashed, F.col("doc_id"), radius, tile_rows
    ).withColumnRenamed("lowest", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    text: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the row with the lowest ``doc_id``, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    packed = pack_columns(
        docs,
        doc_id=F.col("doc_id"),
        text=quoted(text),
        content=F.xxhash64(quoted(text)),
    )
    key_cols = ["doc_id", "content"]
    hashed = materialize(
        with_fingerprint(packed, shingle_words=shingle_words).select(
            *key_cols, "fingerprint"
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *key_cols)
    duplicate_keys = materialize(
        _with_group_minimum(hashed, sort_key, radius, tile_rows)
        .groupBy(*key_cols)
        .agg(
            F.bool_or(sort_key.eqNullSafe(F.col("lowest"))).alias("stays"),
            F.count("*").alias("repeats"),
        )
        .where(~F.col("stays") | (F.col("repeats") > 1))
        .drop("repeats")
    )
    packed = packed.drop("text")
    tied_keys = duplicate_keys.where("stays").drop("stays")
    retained = skew_aware_join(
        packed, duplicate_keys.drop("stays"), key_cols, "left_anti", nulls_match=True
    )
    if not tied_keys.isEmpty():
        deduplicated = skew_aware_join(
            packed, tied_keys, key_cols, "left_semi", nulls_match=True
        ).dropDuplicates(key_cols)
        retained = retained.unionByName(deduplicated)
    return unpack_columns(retained)


def with_fingerprint(
    docs: DataFrame, *, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add each text's 64-bit SimHash as a bigint ``fingerprint`` column.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined by spaces, or all
    words of a shorter text. A fingerprint bit is set if it is set in the XXH64 hash of more than half the shingles.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return with_text_columns(
        docs,
        text,
        "fingerprint bigint",
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, *, key_bands: int = 2, tile_rows: int = 8192
) -> DataFrame:
    """Build edges over distinct ``fingerprint`` values that give the same components as all pairs within ``radius``.

    Bits are assigned round-robin to ``radius + key_bands`` bands, so any pair within the radius matches on at least
    ``key_bands`` bands. Each band combination gives a bucket key, and each bucket gets a bit-sliced search. Buckets
    larger than about ``tile_rows`` are salted into sub-buckets, with one tile per sub-bucket and one per pair of them.
    Each task emits a spanning forest instead of all matching pairs, and skips most comparisons within a known component.
    """
    if radius < 0 or key_bands < 1 or radius + key_bands > BITS:
        raise ValueError(
            f"a radius of {radius} leaves no {key_bands} bands of {BITS} bits"
        )
    ship_package(fingerprints.sparkSession)
    fingerprint = F.col("fingerprint")
    num_salts = F.col("parts")
    other_salt = F.col("other_part")
    buckets = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
        for mask in _key_masks(radius, key_bands)
    ]
    bucketed = fingerprints.select(
        fingerprint, F.explode(F.array(*buckets)).alias("bucket")
    )
    skewed_buckets = (
        bucketed.where(F.pmod(F.hash(fingerprint), _SAMPLE_STEP) == 0)
        .groupBy("bucket")
        .agg(F.ceil(2 * _SAMPLE_STEP * F.count("*") / tile_rows).alias("parts"))
        .where(num_salts > 2)
    )
    salt = F.pmod(F.xxhash64(fingerprint), num_salts)
    tile = F.xxhash64(
        "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
    ).bitwiseAND(~_SIDE_BITS)
    side = (
        F.when(salt < other_salt, _PROBING)
        .when(salt > other_salt, _PROBED)
        .otherwise(0)
    )
    return (
        skew_aware_join(bucketed, materialize(skewed_buckets), ["bucket"], "left")
        .withColumn("other_part", F.explode_outer(F.sequence(F.lit(0), num_salts - 1)))
        .select((tile + side).alias("tile"), fingerprint)
        .repartition(F.col("tile").bitwiseAND(~_SIDE_BITS))
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_spanning_edges, radius=radius), "one bigint, other bigint")
    )


def choose_key_bands(num_fingerprints: int, radius: int) -> int:
    """Choose the ``key_bands`` with the lowest estimated cost for ``build_fingerprint_edges``. All give the same groups.

    More bands replicate each fingerprint to more buckets, but produce far fewer false candidates per bucket.
    """

    def estimate_cost(key_bands: int) -> float:
        num_bands = radius + key_bands
        return math.comb(num_bands, key_bands) * (
            _SHUFFLE_COST + num_fingerprints / 2 ** (BITS * key_bands / num_bands)
        )

    return min((2, 3, 4), key=estimate_cost) if radius > 0 else 2


def _with_group_minimum(
    df: DataFrame, value: Column, radius: int, tile_rows: int
) -> DataFrame:
    """Add ``lowest``, the minimum ``value`` in each row's connected component of fingerprints."""
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.min(value).alias("lowest"), F.count("*").alias("rows")
        )
    )
    key_bands = choose_key_bands(distinct.count(), radius)
    roots = find_component_roots(
        build_fingerprint_edges(
            distinct, radius, key_bands=key_bands, tile_rows=tile_rows
        )
    )
    with_roots = skew_aware_join(
        distinct,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("lowest").alias("lowest"), F.sum("rows").alias("rows")
    )
    duplicate_groups = materialize(groups.where(F.col("rows") > 1).drop("rows"))
    members = materialize(
        skew_aware_join(
            with_roots.select("fingerprint", "root"), duplicate_groups, ["root"]
        ).drop("root")
    )
    return skew_aware_join(df, members, ["fingerprint"], "left").withColumn(
        "lowest", F.coalesce("lowest", value)
    )


def _compute_fingerprints(texts: TextBuffer, shingle_words: int) -> np.ndarray:
    lowercased = texts.lower()
    words = lowercased.runs(NON_SPACE)
    joined = b" ".join(lowercased.data.split())
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = (
        np.arange(len(text_indices))
        + (words.bounds - sizes_to_offsets(shingle_counts))[text_indices]
    )
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    shingles = (
        joined[start:end]
        for start, end in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_indices)
    )
    # Deriving bit counts from a 256-bin histogram per byte is eight times cheaper than counting each bit.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _key_masks(radius: int, key_bands: int) -> list[int]:
    num_bands = radius + key_bands
    band_masks = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(band_masks, key_bands)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to its component's minimum within each batch of tiles."""
    for tiles, fingerprints in _rebatch_by_tile(batches):
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = _find_local_roots(tiles, nodes, distinct.view(np.uint64), radius)
        is_non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"one": distinct[is_non_root], "other": distinct[roots[is_non_root]]}
        )


def _find_local_roots(
    tiles: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest node index in each fingerprint's component, given (tile, node) rows sorted by tile.

    Each pass sorts the rows of a tile by their current component and compares each row with candidates before and
    after its own component. Two limited passes complete the small tiles and connect most of a dense component,
    leaving little work for the final, exhaustive pass.
    """
    roots, target_tiles = np.arange(len(fingerprints)), tiles + (tiles & _SIDE_BITS > 0)
    target_starts, ends = np.searchsorted(tiles, target_tiles), np.searchsorted(
        tiles, target_tiles, "right"
    )
    starts = np.maximum(target_starts, np.arange(1, len(tiles) + 1))
    for scan_limit in (LANES, 4 * LANES, len(tiles)):
        if np.array_equal(starts, ends):
            break
        nodes = nodes[np.lexsort([roots[nodes], tiles])]
        keys, probes = (
            offsets * len(fingerprints) + roots[nodes]
            for offsets in (np.searchsorted(tiles, tiles), target_starts)
        )
        skip_starts, skip_ends = (
            np.searchsorted(keys, probes, side).clip(starts, ends)
            for side in ("left", "right")
        )
        for start, end in [(starts, skip_starts), (skip_ends, ends)]:
            for src, dst in find_hamming_pairs(
                fingerprints[nodes], start, np.minimum(end, start + scan_limit), radius
            ):
                roots = _union_components(roots, nodes[src], nodes[dst])
        ends = np.where(ends - target_starts > scan_limit, ends, starts)
    return roots


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile into (tiles, fingerprints) arrays so that no tile is split across batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        combined = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(combined[0], combined[0, -1] & ~_SIDE_BITS)
        yield combined[:, :last_tile_start]
        pending = combined[:, last_tile_start:]
    yield pending


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the given edges and return each node's root (its component's lowest node)."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
