"""Score text quality with rule-based filters and boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.boosting import BoostedTrees, fit_boosted_trees
from changelake.llm.columns import quoted
from changelake.llm.texts import (
    CONTINUATION,
    NON_SPACE,
    ColumnArrays,
    TextSpans,
    TextBuffer,
    byte_class,
    with_text_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features and their monotonic constraints: increasing (1), decreasing (-1) or unconstrained (0).
FEATURE_DIRECTIONS = {
    "length": 0,
    "word_length": 0,
    "line_length": 0,
    "distinct_word_share": 0,
    "digit_share": 0,
    "capital_share": -1,
    "punctuation_share": -1,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
}

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_UPPERCASE = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_NON_NEWLINE = byte_class(rb"[^\n]")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    text: str = "text",
    most_examples: int = 20_000,
    trees: int = 60,
    depth: int = 3,
) -> BoostedTrees:
    """Fit monotonic boosted trees to predict whether a document has quality 1 in ``labels`` (doc_id, quality).

    At most ``most_examples`` labelled documents are sampled by ID hash. Features are computed on the executors,
    so the text is never collected. Null IDs and null labels are ignored, and a document with several labels gets
    the lowest. With no training examples, the model scores every text 0.5.
    """
    sampled_labels_df = (
        labels.groupBy("doc_id")
        .agg((F.min("quality").cast("int") == 1).cast("double").alias("is_good"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_examples)
    )
    examples_df = docs.select("doc_id", quoted(text).alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_text_columns(
        examples_df,
        "text",
        ", ".join(f"{name} double" for name in FEATURE_DIRECTIONS),
        measure,
    )
    training_df = features_df.select("is_good", *FEATURE_DIRECTIONS)
    table = (
        training_df.orderBy(F.xxhash64(*training_df.columns))
        .limit(most_examples)
        .toArrow()
    )
    is_good, *features = (column.to_numpy() for column in table.columns)
    directions = np.array(list(FEATURE_DIRECTIONS.values()))
    return fit_boosted_trees(
        np.column_stack(features), is_good, directions, trees=trees, depth=depth
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    *,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` (see ``measure``), ``base_failed``, the model's ``score`` and ``kept``.

    A text fails the rule-based filters if it has fewer than ``min_words`` words or more than
    ``max_repeated_percent`` of its words are repeated. It is kept if it passes and scores at least ``min_score``.

    Null or empty text has no words, and all its counts are 0. Duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: TextBuffer) -> ColumnArrays:
        stats = measure(texts)
        score = broadcast_model.value.probabilities(
            np.column_stack([stats[name] for name in FEATURE_DIRECTIONS])
        )
        n_words = stats["n_words"]
        fails_rules = (n_words < min_words) | (
            100 * stats["n_repeat_words"] > max_repeated_percent * n_words
        )
        return {
            **stats,
            "base_failed": fails_rules,
            "score": score,
            "kept": ~fails_rules & (score >= min_score),
        }

    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_text_columns(
        docs,
        text,
        f"{counts_schema}, base_failed boolean, score double, kept boolean",
        score_batch,
    )


def measure(texts: TextBuffer) -> ColumnArrays:
    """Compute the counts and model features for each text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once in the text.
    """
    words = texts.runs(NON_SPACE)
    lines = texts.runs(_NON_NEWLINE)
    lines = lines.where(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    word_codes, n_distinct_words = _factorize_per_text(words)
    n_words, n_lines = words.per_text, lines.per_text
    word_chars = texts.count(NON_SPACE) - texts.count(CONTINUATION)
    n_symbols = texts.count(_SYMBOLS)
    n_dup_lines = n_lines - _factorize_per_text(lines)[1]
    n_repeat_words = _repeated_words(words, word_codes)
    return {
        **dict(
            zip(
                COUNT_COLUMNS,
                (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
            )
        ),
        "length": np.log1p(n_words),
        "word_length": _safe_ratio(word_chars, n_words),
        "line_length": _safe_ratio(n_words, n_lines),
        "distinct_word_share": _safe_ratio(n_distinct_words, n_words),
        "digit_share": _safe_ratio(texts.count(_DIGITS), word_chars),
        "capital_share": _safe_ratio(texts.count(_UPPERCASE), word_chars),
        "punctuation_share": _safe_ratio(texts.count(_PUNCTUATION), word_chars),
        "symbols_per_word": _safe_ratio(n_symbols, n_words),
        "duplicate_line_share": _safe_ratio(n_dup_lines, n_lines),
        "repeated_word_share": _safe_ratio(n_repeat_words, n_words),
    }


def _factorize_per_text(spans: TextSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes shared only by equal spans in the same text, and each text's distinct span count."""
    codes, unique_pairs = _factorize_pairs(
        spans.owners, spans.contents().dictionary_encode().indices.to_numpy()
    )
    return codes, np.bincount(unique_pairs >> 32, minlength=len(spans.texts))


def _repeated_words(words: TextSpans, word_codes: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated trigrams. A cross-text trigram mixes per-text codes, so it never repeats."""
    bigram_codes = _factorize_pairs(word_codes[:-2], word_codes[1:-1])[0]
    trigram_codes = _factorize_pairs(bigram_codes, word_codes[2:])[0]
    starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_repeated = np.zeros(len(words), np.bool_)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.texts))


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's index among the distinct pairs, and those pairs packed with ``left`` in the high 32 bits."""
    encoded = pa.array(left << 32 | right).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
