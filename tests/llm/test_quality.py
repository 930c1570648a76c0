"""Test quality metrics against a reference implementation and boosted trees on held-out rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.boosting import fit_boosted_trees
from changelake.llm.quality import (
    COUNT_COLUMNS,
    score_quality,
    train_quality_model,
    measure,
)
from changelake.llm.texts import TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def counted(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def spoiled(rng, text):
    """Corrupt the text with symbols to create a synthetic low-quality example."""
    return rng.choice(
        [
            text.replace(" ", " | "),
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
        ]
    )


@given(st.lists(st.none() | st.text("aé #\n\r", max_size=40), min_size=1, max_size=5))
@settings(database=None, deadline=None, max_examples=300)
def test_counts_do_not_leak_between_texts(texts):
    metrics = measure(TextBuffer.of(texts * 2))
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(counted, texts * 2)
    )


@pytest.mark.parametrize("seed", range(3))
def test_boosted_trees_respect_monotonic_constraints(seed):
    rng = np.random.default_rng(seed)
    features = rng.random((1500, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features @ [2, -2, 0] > rng.normal(size=1500)
    ).astype(float)
    model = fit_boosted_trees(features, labels, np.array([1, -1, 0]), depth=4)
    baseline = model.probabilities(features)
    deltas = [
        model.probabilities(features + direction * rng.random((1500, 1)) / 3) - baseline
        for direction in np.eye(3)
    ]
    assert deltas[0].min() >= -1e-12 < deltas[0].max()
    assert deltas[1].max() <= 1e-12 > deltas[1].min()
    assert deltas[2].min() < -0.05 < 0.05 < deltas[2].max()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(3).random((3000, 2))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(features[:2000], labels[:2000], np.zeros(2, int))
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.96


def test_quality_model_generalises_to_unlabelled_documents(spark):
    rng = random.Random(14)
    expected_kept = [rng.random() < 0.75 for _ in range(400)]
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in expected_kept]
    docs = documents(
        spark,
        [
            text if is_clean else spoiled(rng, text)
            for text, is_clean in zip(texts, expected_kept)
        ],
    )
    labels = [
        *enumerate(map(int, expected_kept[:200])),
        (None, 0),
        (300, None),
        (9999, 0),
        (0, 1),
    ]
    model = train_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), most_examples=150
    )
    assert [
        row.kept for row in collect_sorted_by_id(score_quality(docs, model))
    ] == expected_kept


def test_falls_back_to_hard_rules_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        " ".join(unique_words + ["x"] * 50),
        " ".join(unique_words + ["x"] * 51),
    ]
    texts = [
        *boundary_texts,
        generate_text(random.Random(15), 150_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        score_quality(
            docs, train_quality_model(docs, table(spark, [], LABELS_SCHEMA))
        ).drop("text")
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(counted, texts)
    )
    assert [row.kept for row in rows] == [False, True, True, False, True] + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert all(row.kept != row.base_failed and row.score == 0.5 for row in rows)
