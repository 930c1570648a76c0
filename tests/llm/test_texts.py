"""Test the byte-level text helpers against Python's built-in string operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelake.llm import varints
from changelake.llm.texts import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    MAX_TEXTS_PER_CHUNK,
    NON_SPACE,
    TextBuffer,
    iter_text_chunks,
    with_text_columns,
)
from tests.llm.corpora import documents, split_on_whitespace, find_word_matches

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB é😀\n\t.,0\x00", max_size=12), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_tokens_and_offsets_match_reference(texts):
    buffer = TextBuffer.of(texts)
    expected_tokens = [
        word.encode() for text in texts for word in split_on_whitespace(text)
    ]
    assert buffer.runs(NON_SPACE).contents().to_pylist() == expected_tokens
    words = buffer.lower().runs(ALPHANUMERIC)
    actual_spans = zip(
        words.owners, buffer.code_points(words.starts), buffer.code_points(words.ends)
    )
    assert list(actual_spans) == [
        (text_index, *match.span())
        for text_index, text in enumerate(texts)
        for match in find_word_matches(text)
    ]


@given(st.lists(st.integers(0, 2**64 - 1)))
@settings(database=None, deadline=None)
def test_varints_round_trip(numbers):
    data, offsets = varints.encode(np.array(numbers, np.uint64))
    assert varints.decode(data).tolist() == numbers
    assert np.diff(offsets).tolist() == [
        max(1, -(-number.bit_length() // 7)) for number in numbers
    ]


def test_chunks_cover_every_text_once_and_respect_size_limits():
    texts = (
        [b"x"] * (MAX_TEXTS_PER_CHUNK + 5)
        + [None, b"y" * (2 * CHUNK_BYTES)]
        + [b"z" * (CHUNK_BYTES // 3)] * 7
    )
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert b"".join(buffer.data for _, buffer in chunks) == TextBuffer.of(texts).data
    for row_slice, buffer in chunks:
        assert len(buffer) == row_slice.stop - row_slice.start <= MAX_TEXTS_PER_CHUNK
        assert len(buffer) == 1 or len(buffer.data) <= CHUNK_BYTES + MAX_TEXTS_PER_CHUNK


def test_long_text_is_split_only_at_word_boundaries():
    text = b"some words\n" * CHUNK_BYTES + b"x" * (2 * CHUNK_BYTES)
    segments = [segment.data for segment in TextBuffer.of([text]).segments()]
    assert b"".join(segments).split() == text.split()
    assert max(map(len, segments[:-1])) < CHUNK_BYTES + 10


def _with_byte_length(docs):
    return with_text_columns(
        docs,
        "text",
        "bytes bigint",
        lambda buffer: {"bytes": np.diff(buffer.bounds) - 1},
    )


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert _with_byte_length(invalid_df).select("bytes").first()[0] == len(
        "a\ufffdb".encode()
    )


def test_filter_does_not_evaluate_udf_twice(spark):
    filtered_df = _with_byte_length(documents(spark, ["some text"])).where("bytes > 3")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
