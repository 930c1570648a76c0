"""Detect benchmark contamination in training text with an Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.values import fingerprint
from changelake.llm import varints
from changelake.llm.columns import pack_columns, quoted, unpack_columns
from changelake.llm.texts import (
    ALPHANUMERIC,
    ColumnArrays,
    TextSpans,
    TextBuffer,
    utf8_bytes,
    with_text_columns,
)
from changelake.llm.window_sieve import NgramBloomFilter
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.session import materialize

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, spans array<struct<{' bigint, '.join(_SPAN_FIELDS)} bigint>>"

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    text: str = "text",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 2 * 1024 * 1024,
    sieve_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Annotate each document with the spans that overlap items in ``benchmark``.

    ``benchmark`` must have an ``item_id`` column and the ``item_texts`` columns, such as a question and an answer.
    Both sides are tokenized into words and ASCII-lowercased, so matching ignores ASCII case, whitespace and
    punctuation. A word is *matched* if it is part of a ``window``-word n-gram from an item, or part of a full
    occurrence of a shorter item.

    Adds the columns ``n_words``, ``n_hit`` (matched word count), ``item_ids`` (sorted strings), ``contaminated``
    (at least one word and at least ``min_percent`` percent of all words are matched) and ``spans``. Each span is a
    run of matched words, given as word offsets ``[first_word, end_word)`` and as code point offsets
    ``[start, end)`` in the original text.

    A broadcast automaton scans each text once, without a shuffle. It is built from at most ``automaton_bytes`` of
    benchmark text (or a single larger item) and uses about 200 times that much memory per worker.
    A larger benchmark gives the same result at the cost of one extra pass over the corpus: a Bloom filter of
    ``sieve_bytes`` selects candidate texts for the remaining items, and the additional automata scan only those.
    The false positive rate stays low as long as the filter is about as large as the benchmark text.

    Null or empty texts on either side have no words. Items with a null ID still match but are omitted from
    ``item_ids``, and items that share an ID are treated as one item. Duplicate rows get identical results.
    """
    if window < 1 or sieve_bytes < 1:
        raise ValueError("window and sieve_bytes must be at least 1")
    packed_df = pack_columns(docs, text=quoted(text))
    items = _select_benchmark_items(benchmark, item_texts)
    batches = _iter_item_batches(items, automaton_bytes)
    bloom_filter = NgramBloomFilter(window, sieve_bytes)
    matches_df = _scan_for_matches(packed_df, next(batches), window)
    for batch in batches:
        bloom_filter.add(TextBuffer.of([item_text for _, item_text in batch]))
    if not bloom_filter.is_empty:
        candidates_df = materialize(_filter_candidate_texts(packed_df, bloom_filter))
        remaining_batches = islice(_iter_item_batches(items, automaton_bytes), 1, None)
        extra_match_dfs = [
            materialize(
                _matches_by_content(_scan_for_matches(candidates_df, batch, window))
            )
            for batch in remaining_batches
        ]
        matches_df = _merge_matches(matches_df, union_all(extra_match_dfs))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    flagged_df = matches_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )
    return unpack_columns(
        flagged_df, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


class BenchmarkAutomaton:
    """An Aho-Corasick automaton over the word n-grams of a batch of benchmark items.

    Each word is encoded as a one- to three-byte varint of its frequency rank to keep the trie small.
    """

    def __init__(self, items: Sequence[BenchmarkItem], window: int) -> None:
        words = TextBuffer.of([text for _, text in items]).lower().runs(ALPHANUMERIC)
        indices, unique_words = words.encoded()
        words_by_frequency = unique_words[
            np.argsort(-np.bincount(indices), kind="stable")
        ]
        self.vocabulary = {
            word: rank for rank, word in enumerate(words_by_frequency, start=1)
        }
        encoded, offsets = self._spell(words)
        item_ids_by_ngram = defaultdict(set)
        for (item_id, _), item_start, item_end in zip(
            items, words.bounds, words.bounds[1:]
        ):
            if length := min(window, item_end - item_start):
                for start in range(item_start, item_end - length + 1):
                    item_ids_by_ngram[
                        encoded[offsets[start] : offsets[start + length]], length
                    ].add(item_id)
        self.window_items = [
            tuple(item_ids - {None}) for item_ids in item_ids_by_ngram.values()
        ]
        self.window_words = np.array(
            [length for _, length in item_ids_by_ngram], np.int64
        )
        self.window_bytes = np.array(
            [len(ngram) for ngram, _ in item_ids_by_ngram], np.int64
        )
        self.automaton = ahocorasick.Automaton()
        for ngram_id, (ngram, _) in enumerate(item_ids_by_ngram):
            self.automaton.add_word(ngram, ngram_id)
        self.automaton.make_automaton()

    def scan(self, texts: TextBuffer) -> ColumnArrays:
        """Return the word count, matched item IDs and matched spans for each text."""
        words = texts.lower().runs(ALPHANUMERIC)
        starts, ends, ngram_ids = self._occurrences(words)
        item_ids = [set() for _ in range(len(texts))]
        for text_index, ngram_id in set(
            zip(words.owners[starts].tolist(), ngram_ids.tolist())
        ):
            item_ids[text_index].update(self.window_items[ngram_id])
        spans = _build_spans(words, starts, ends)
        return {
            "n_words": words.per_text,
            "item_ids": list(map(sorted, item_ids)),
            "spans": spans,
        }

    def _spell(self, words: TextSpans) -> tuple[str, np.ndarray]:
        data, offsets = varints.encode(words.numbered(self.vocabulary))
        return data.tobytes().decode("latin-1"), offsets

    def _occurrences(
        self, words: TextSpans
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word offsets and n-gram ID of each word-aligned match within a single text."""
        encoded, offsets = self._spell(words)
        matches = self.automaton.iter(encoded) if self.window_items else ()
        last_byte_offsets, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(offsets, last_byte_offsets + 1)
        starts = ends - self.window_words[ngram_ids]
        is_word_aligned = (
            offsets[ends] - offsets[starts] == self.window_bytes[ngram_ids]
        )
        is_valid = is_word_aligned & (words.owners[starts] == words.owners[ends - 1])
        return starts[is_valid], ends[is_valid], ngram_ids[is_valid]


def _build_spans(
    words: TextSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text and map them to code point offsets."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.diff(words.owners[starts], prepend=-1) > 0
    is_span_start[1:] |= starts[1:] > running_max_ends[:-1]
    starts = starts[is_span_start]
    ends = running_max_ends[np.roll(is_span_start, -1)]
    texts = words.texts
    text_indices = words.owners[starts]
    word_offsets = np.stack([starts, ends]) - words.bounds[text_indices]
    code_point_offsets = texts.code_points(
        np.stack([words.starts[starts], words.ends[ends - 1]])
    )
    spans = pa.StructArray.from_arrays(
        [*word_offsets, *code_point_offsets], _SPAN_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )


def _select_benchmark_items(
    benchmark: DataFrame, item_texts: Sequence[str]
) -> DataFrame:
    """Return all non-empty item texts in a deterministic order.

    The shortest items match many documents, so they are sorted first to keep them out of the Bloom filter.
    """
    texts = F.explode(F.array(*[utf8_bytes(quoted(name)) for name in item_texts]))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).where(F.length("text") > 0)
    return items.orderBy(F.length("text"), "text", "item_id")


def _iter_item_batches(
    items: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield batches of at most ``max_bytes`` (or a single larger item), fetching one partition at a time.

    Always yields at least one batch, which may be empty.
    """
    batch, batch_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if batch and batch_bytes + len(text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, bytes(text)))
        batch_bytes += len(text)
    yield batch


def _scan_for_matches(
    df: DataFrame, items: Sequence[BenchmarkItem], window: int
) -> DataFrame:
    broadcast_automaton = df.sparkSession.sparkContext.broadcast(
        BenchmarkAutomaton(items, window)
    )
    return with_text_columns(
        df, "text", _MATCHES_SCHEMA, lambda texts: broadcast_automaton.value.scan(texts)
    )


def _filter_candidate_texts(df: DataFrame, bloom_filter: NgramBloomFilter) -> DataFrame:
    """Return the distinct texts that pass the Bloom filter."""
    broadcast_filter = df.sparkSession.sparkContext.broadcast(bloom_filter)
    flagged_df = with_text_columns(
        df,
        "text",
        "passes boolean",
        lambda texts: {"passes": broadcast_filter.value.passes(texts)},
    )
    return flagged_df.where("passes").select("text").distinct()


def _matches_by_content(matches_df: DataFrame) -> DataFrame:
    """Return deduplicated matches keyed by content fingerprint, dropping texts with no matches."""
    non_empty_df = matches_df.where(F.size("spans") > 0)
    return non_empty_df.select(
        fingerprint(F.col("text")).alias("content"), "item_ids", "spans"
    ).distinct()


def _merge_matches(matches_df: DataFrame, extra_matches_df: DataFrame) -> DataFrame:
    aggregated_df = extra_matches_df.groupBy("content").agg(
        F.flatten(F.collect_list("item_ids")).alias("more_ids"),
        F.flatten(F.collect_list("spans")).alias("more_spans"),
    )
    keyed_df = matches_df.withColumn("content", fingerprint(F.col("text")))
    return skew_aware_join(
        keyed_df, materialize(aggregated_df), ["content"], "left"
    ).withColumns(
        {
            "item_ids": F.coalesce(
                F.array_sort(F.array_union("item_ids", "more_ids")), "item_ids"
            ),
            "spans": F.coalesce(
                _merge_spans(F.array_sort(F.concat("spans", "more_spans"))), "spans"
            ),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = span.withField("first_word", last_span.first_word).withField(
            "start", last_span.start
        )
        return (
            F.when(span.end_word <= last_span.end_word, acc)
            .when(
                span.first_word <= last_span.end_word,
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(spans, F.slice(spans, 1, 1), merge_span)
