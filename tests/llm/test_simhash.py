"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from changelake.llm.bit_slices import find_hamming_pairs
from changelake.llm.simhash import (
    choose_key_bands,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
    with_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    table,
)


def simhash(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_radius(left, right, radius=4):
    return ((left ^ right) % 2**64).bit_count() <= radius


def generate_clustered_hashes(rng, count):
    """Generate chains and dense clusters of hashes using random walks that usually flip a few bits per step."""
    hashes = [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 6, 32]))
        )
        hashes.append(
            rng.choice([hashes[0], hashes[-1], rng.choice(hashes)]) ^ flip_mask
        )
    return np.array(hashes, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_hamming_pairs_match_brute_force(radius):
    hashes = generate_clustered_hashes(random.Random(radius), 1700)
    bucket_sizes = [1, 2, 61, 64, 1, 1571]
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    hash_list = hashes.tolist()
    starts = np.arange(1, len(hash_list) + 1) + np.resize([0, 0, 70], len(hash_list))
    actual = [
        pair
        for batch in find_hamming_pairs(hashes, starts, ends, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = (
        (i, j) for i in range(len(hash_list)) for j in range(starts[i], ends[i])
    )
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if is_within_hamming_radius(hash_list[i], hash_list[j], radius)
    ]


@pytest.mark.parametrize(
    ("key_bands", "tile_rows"), [(2, 8192), (2, 24), (3, 24), (4, 8192)]
)
def test_connected_components_match_brute_force_including_split_buckets(
    spark, configure, key_bands, tile_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    hashes = (
        np.unique(generate_clustered_hashes(random.Random(6), 900))
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = table(spark, list(zip(hashes)), "fingerprint bigint")
    edges_df = build_fingerprint_edges(
        fingerprints_df, 4, key_bands=key_bands, tile_rows=tile_rows
    )
    expected = reference_connected_components(
        hashes,
        (pair for pair in combinations(hashes, 2) if is_within_hamming_radius(*pair)),
    )
    assert reference_connected_components(hashes, edges_df.collect()) == expected


@pytest.mark.parametrize("tile_rows", [8192, 400])
def test_finds_sparse_edges_between_clusters_in_a_skewed_bucket(spark, tile_rows):
    rng, hashes = random.Random(32), []
    # Two bands stay constant and each step flips a bit in all four others, so each edge appears in only one bucket.
    for _ in range(1200):
        flip_mask = sum(1 << rng.randrange(band, 60, 6) for band in range(2, 6))
        hashes.append(
            rng.choice(hashes) ^ flip_mask
            if hashes and rng.random() < 0.98
            else flip_mask
        )
    hashes = sorted(set(hashes))
    edges_df = build_fingerprint_edges(
        table(spark, list(zip(hashes)), "fingerprint bigint"), 4, tile_rows=tile_rows
    )
    expected = reference_connected_components(
        hashes,
        (pair for pair in combinations(hashes, 2) if is_within_hamming_radius(*pair)),
    )
    assert reference_connected_components(hashes, edges_df.collect()) == expected
    assert 1 < len(set(expected.values())) < 40


def test_key_band_count_scales_with_corpus_size():
    assert [
        choose_key_bands(count, 4) for count in (0, 10**9, 10**10, 10**11, 10**12)
    ] == [2, 2, 3, 3, 4]


def test_near_duplicate_groups_are_transitive(spark):
    rng, texts = random.Random(7), list(EDGE_CASE_TEXTS)
    for _ in range(12):
        words = generate_text(rng, 300).split()
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(300)] = "edited"
            texts += [" ".join(words), "\n ".join(words).upper()][: rng.randint(1, 2)]
    rng.shuffle(texts)
    fingerprints = list(map(simhash, texts))
    pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if is_within_hamming_radius(fingerprints[i], fingerprints[j])
    ]
    expected = reference_connected_components(range(len(texts)), pairs)
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, expected.values())
    )
    assert any(
        not is_within_hamming_radius(fingerprints[doc_id], fingerprints[component_id])
        for doc_id, component_id in expected.items()
    )


def test_long_text_is_hashed_without_truncation(spark):
    text = generate_text(random.Random(8), 150_000, "ru")
    assert with_fingerprint(documents(spark, [text])).select("fingerprint").first()[
        0
    ] % 2**64 == simhash(text)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (3, "A  B"),
        (None, "a b"),
        (3, "c d"),
        *[(7, "e f")] * 3,
        (None, "g h"),
        (None, "g h"),
    ]
    rows += [(9, None), (8, "")]
    deduplicated_rows = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [(3, "A  B"), (3, "c d"), (7, "e f"), (None, "g h"), (8, "")]
    )
