"""Test source mixing against a reference that iteratively reallocates the budget and fully sorts each source."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelake.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    table,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, words bigint, merit double"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, pending = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while pending:
        budget_per_weight = budget / sum(weights[source] for source in pending)
        capped = {
            source
            for source in pending
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(budget_per_weight * weights[source], max_epochs * sizes[source])
            for source in pending
        }
        budget -= sum(targets[source] for source in capped)
        pending = pending - capped if capped else set()
    return targets


def run_mix_sources(spark, rows, weights, **options):
    weights_df = table(spark, list(weights.items()), WEIGHTS_SCHEMA)
    return mix_sources(
        table(spark, rows, SIZED_DOCS_SCHEMA),
        weights_df,
        size=F.col("words"),
        quality=F.col("merit"),
        **options,
    )


@pytest.mark.parametrize("budget", [None, 9_000, 10**9])
def test_selects_prefix_of_each_sorted_source_closest_to_target(spark, budget):
    rng = random.Random(3)
    source_frequencies = {
        "hot": 60,
        "b": 20,
        "c": 10,
        None: 6,
        "tiny": 1,
        "small": 2,
        "unlisted": 3,
    }
    sources = rng.choices(
        list(source_frequencies), list(source_frequencies.values()), k=3000
    )
    rows = [
        (doc_id, source, rng.randint(0, 90), rng.uniform(0.1, 2))
        for doc_id, source in enumerate(sources)
    ]
    weights = {
        "hot": 1.0,
        "b": 2.0,
        "c": 2.0,
        None: 1.0,
        "tiny": 5.0,
        "small": 0.7,
        "absent": 9.0,
    }
    row_hash = F.xxhash64(F.lit(0), "doc_id", "size")
    result = collect_sorted_by_id(
        run_mix_sources(spark, rows, weights, budget=budget).withColumn(
            "bits", row_hash
        )
    )
    sizes = {
        source: sum(row.size for row in result if row.source == source)
        for source in source_frequencies
    }
    targets = compute_expected_targets(
        sizes, weights, sum(sizes.values()) if budget is None else budget, 3
    )
    assert len(result) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        source_rows.sort(
            key=lambda row: -math.log(((row.bits % 2**64 >> 12) + 0.5) / 2**52)
            / row.merit
        )
        (epochs, remainder), cumulative_size = divmod(target, sizes[source]), 0
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.size == 0 or row.copies == epochs + (
                cumulative_size + row.size / 2 < remainder
            )
            cumulative_size += row.size


def test_sampling_favors_higher_quality_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, "web", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(8000)]
    sampled_ids = {
        row.doc_id
        for row in run_mix_sources(spark, rows, {"web": 1.0}, budget=400).collect()
        if row.copies
    }
    assert len(sampled_ids) == 400
    assert 0.72 < sum(doc_id % 2 for doc_id in sampled_ids) / 400 < 0.86
    assert {
        row.doc_id
        for row in run_mix_sources(
            spark, rows[::-1], {"web": 1.0}, budget=400
        ).collect()
        if row.copies
    } == sampled_ids


def test_handles_edge_case_sizes_quality_scores_and_ties(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, 0.0),
        (3, "a", 10, math.nan),
        (4, "a", 10, math.inf),
        (5, "a", 10, -1.0),
    ]
    rows += [(6, "void", None, 1.0), (7, "void", -4, 1.0), *[(8, "tied", 10, 1.0)] * 3]
    result = collect_sorted_by_id(
        run_mix_sources(spark, rows, {"a": 1.0, "void": 1.0, "tied": 1.0}, budget=40)
    )
    assert [row.copies for row in result] == [1, 0, 0, 1, 0, 0, 0, 1, 1, 1]


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(source,) for source in ["b", None, "é", "B", "a10", "a2", "b"]],
        "source string",
    )
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_size_defaults_to_word_count_of_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(4), 200_000)]
    docs = documents(spark, texts)
    result = mix_sources(docs, assign_round_robin_weights(docs, [1])).drop("text")
    assert [(row.size, row.copies) for row in collect_sorted_by_id(result)] == [
        (len(split_on_whitespace(text)), 1) for text in texts
    ]


def test_rows_are_repeated_once_per_copy(spark):
    exploded_df = explode_copies(
        table(spark, [(1, 0), (2, 1), (3, 3)], "doc_id bigint, copies int")
    )
    assert Counter((row.doc_id, row.epoch) for row in exploded_df.collect()) == Counter(
        [(2, 0), (3, 0), (3, 1), (3, 2)]
    )
