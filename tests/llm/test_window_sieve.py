"""Test that the benchmark n-gram Bloom filter has no false negatives and few false positives."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.texts import TextBuffer
from changelake.llm.window_sieve import NgramBloomFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_decontamination import brute_force_contamination

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé ,\n", max_size=24), max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(
    TEXTS_STRATEGY,
    TEXTS_STRATEGY,
    TEXTS_STRATEGY,
    st.integers(1, 5),
    st.sampled_from([1, 64, 2**16]),
)
def test_no_false_negatives_even_when_saturated(
    first_batch, second_batch, texts, ngram_size, size_bytes
):
    bloom_filter = NgramBloomFilter(ngram_size, size_bytes)
    bloom_filter.add(TextBuffer.of(first_batch))
    bloom_filter.add(TextBuffer.of(second_batch))
    texts = [*texts, *first_batch, *second_batch]
    for text, is_candidate in zip(
        texts, bloom_filter.passes(TextBuffer.of(texts)), strict=True
    ):
        has_overlap = (
            brute_force_contamination(
                text, enumerate(first_batch + second_batch), ngram_size
            )[1]
            > 0
        )
        assert (
            is_candidate == has_overlap
            if size_bytes == 2**16
            else is_candidate >= has_overlap
        )


def test_false_positive_rate_is_low_with_four_bytes_per_ngram():
    rng = random.Random(30)
    benchmark_texts = [generate_text(rng, 62) for _ in range(400)]
    bloom_filter = NgramBloomFilter(13, 4 * 50 * len(benchmark_texts))
    bloom_filter.add(TextBuffer.of(benchmark_texts))
    assert (
        bloom_filter.passes(
            TextBuffer.of(
                [*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(500))]
            )
        ).sum()
        <= 2
    )
    assert bloom_filter.passes(
        TextBuffer.of(
            [" ".join(text.upper().split()[-13:]) for text in benchmark_texts]
        )
    ).all()
