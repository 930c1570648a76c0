"""Test cross-entropy differences against target and background reference models refit for each document."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelake.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    table,
)

FLAGGED_DOCS_SCHEMA = "doc_id bigint, text string, wanted boolean"


def events(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (
        [" start"] * (order - 1) + split_on_whitespace(lowercase_ascii(text)) + [" end"]
    )
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(tokens) + 1)
    ]


def reference_cross_entropy(text, training_texts, vocab_size, weights):
    training_ngrams = [
        ngram
        for training_text in training_texts
        for event in events(training_text, len(weights))
        for ngram in event
    ]
    ngram_counts = Counter(training_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
    losses = []
    for event in events(text, len(weights)):
        probability = 1 / vocab_size
        for weight, ngram in zip(weights, event):
            if context_counts[ngram[:-1]]:
                probability = (
                    weight * ngram_counts[ngram] / context_counts[ngram[:-1]]
                    + (1 - weight) * probability
                )
        losses.append(-math.log2(probability))
    return sum(losses) / len(losses)


@pytest.mark.parametrize(
    ("weights", "block_bytes"),
    [((0.9,), 10**6), ((0.95, 0.3), 10**6), ((0.8, 0.5, 0.4), 100)],
)
def test_scores_match_leave_one_out_reference(spark, weights, block_bytes):
    rng = random.Random(16)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aAbcdé", k=rng.randint(1, 40))) for _ in range(40)),
    ]
    rows = [(i, text, rng.choice([True, False, None])) for i, text in enumerate(texts)]
    rows = [(None, "a b", True), *rows, rows[-1]]
    vocab_size = (
        len(
            {
                word
                for _, text, _ in rows
                for word in split_on_whitespace(lowercase_ascii(text))
            }
        )
        + 1
    )
    docs = table(spark, rows, FLAGGED_DOCS_SCHEMA)
    result = collect_sorted_by_id(
        cross_entropy_difference(
            docs, F.col("wanted"), weights=weights, block_bytes=block_bytes
        )
    )
    assert len(result) == len(rows)
    for index, ((doc_id, text, in_target), row) in enumerate(zip(rows, result)):
        training_rows = rows[:index] + rows[index + 1 :]
        target_entropy = reference_cross_entropy(
            text,
            [
                training_text
                for _, training_text, is_target in training_rows
                if is_target
            ],
            vocab_size,
            weights,
        )
        background_entropy = reference_cross_entropy(
            text,
            [training_text for _, training_text, _ in training_rows],
            vocab_size,
            weights,
        )
        assert row[:3] == (doc_id, bool(in_target), len(split_on_whitespace(text)))
        assert row[3:] == pytest.approx(
            (target_entropy, background_entropy, target_entropy - background_entropy)
        )


def test_unlabeled_texts_similar_to_target_score_lowest(spark):
    rng = random.Random(17)
    rows = [
        (doc_id, generate_text(rng, 200, "de" if doc_id % 3 else "en"), doc_id % 6 == 0)
        for doc_id in range(120)
    ]
    result = (
        cross_entropy_difference(
            table(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("wanted")
        )
        .where("NOT in_target")
        .collect()
    )
    assert {(row.doc_id % 3 == 0, row.score < 0) for row in result} == {
        (True, True),
        (False, False),
    }


def test_single_long_document_falls_back_to_uniform_models(spark):
    (row,) = cross_entropy_difference(
        documents(spark, ["one two three " * 200_000]), F.lit(True)
    ).collect()
    assert row[2:] == (600_000, 2.0, 2.0, 0.0)
