"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.columns import quoted
from changelake.llm.texts import (
    MAX_TEXTS_PER_CHUNK,
    CONTINUATION,
    ColumnArrays,
    TextBuffer,
    iter_text_chunks,
    utf8_bytes,
    with_text_columns,
)
from changelake.operators.reports import create_literal_df
from changelake.shipping import ship_package

UNDETERMINED = "und"
# Maximum number of four-byte cells in the broadcast model matrix.
MAX_MODEL_CELLS = 2**25
_SMOOTHING = 0.1
_UNKNOWN_LANGUAGE_PRIOR = 0.01
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The row index and n-gram bucket are packed into a single 32-bit integer.
_MAX_HASH_BITS = 32 - (MAX_TEXTS_PER_CHUNK - 1).bit_length()


@dataclass(frozen=True)
class NgramHasher:
    """Counts hashed character n-grams of length 1 to ``longest`` in each lowercased, space-padded word."""

    longest: int
    bits: int

    def counts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram counts as a sparse COO matrix of (rows, buckets, counts).

        Duplicate entries must be summed. Texts with no letters produce no entries.
        """
        return tuple(
            map(np.concatenate, zip(*map(self._segment_counts, texts.segments())))
        )

    def _segment_counts(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points, text_indices = _normalize_code_points(texts)
        in_word = code_points != _SPACE
        row_offsets = text_indices << self.bits
        hashes = code_points * _HASH_MULTIPLIER
        cells = [(row_offsets | hashes >> 32 - self.bits)[in_word]]
        is_valid_ngram = in_word[:-1] | in_word[1:]
        for length in range(2, min(self.longest, len(code_points)) + 1):
            hashes = (
                (hashes ^ hashes >> 16)[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            cells.append(
                (row_offsets[1 : len(hashes) + 1] | hashes >> 32 - self.bits)[
                    is_valid_ngram
                ]
            )
            is_valid_ngram = is_valid_ngram[:-1] & in_word[length - 1 : -1]
        nonzero_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return *np.divmod(nonzero_cells.astype(np.int64), 2**self.bits), counts


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and n-gram bucket log probabilities for each language.

    Both arrays have an extra row for the unknown-language class, which lowers scores but is never predicted.
    """

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: TextBuffer) -> ColumnArrays:
        """Return the most probable language and its posterior probability for each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        rows, buckets, counts = self.hasher.counts(texts)
        log_likelihoods = [
            np.bincount(rows, log_probs[buckets] * counts, len(texts))
            for log_probs in self.log_probabilities
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        posterior = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        has_letter = np.bincount(rows, minlength=len(texts)) > 0
        predictions = np.array(self.languages, object)[log_joint[:, :-1].argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posterior, 0.0),
        }


def train_language_model(
    training_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    longest_ngram: int = 3,
    hash_bits: int = 17,
    texts_per_language: int = 20_000,
) -> LanguageModel:
    """Train a language identification model from per-language n-gram counts computed in Spark.

    Priors are estimated from all rows. N-grams are counted over a hash-based sample of about
    ``texts_per_language`` distinct texts per language, or all of them if there are fewer. The model has
    ``2 ** hash_bits`` buckets per language, reduced if needed to stay within ``MAX_MODEL_CELLS``.

    Rows with a null label or text contribute no n-grams, and a language is learned only if one of its texts
    contains a letter. Texts are deduplicated before counting. With no usable data, the model has no languages.
    """
    if longest_ngram < 1 or not 8 <= hash_bits <= _MAX_HASH_BITS:
        raise ValueError(
            f"n-grams have at least one character, and their hashes 8 to {_MAX_HASH_BITS} bits"
        )
    spark = training_df.sparkSession
    max_languages = MAX_MODEL_CELLS // 2**8 - 1
    ship_package(spark)
    examples_df = training_df.select(
        quoted(label).cast("string").alias("label"), quoted(text).alias("text")
    )
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    agg_exprs = [F.count("*").alias("rows"), F.count_distinct(text_hash).alias("texts")]
    label_stats = sorted(
        examples_df.dropna(subset="label")
        .groupBy("label")
        .agg(*agg_exprs)
        .take(max_languages + 1)
    )
    if len(label_stats) > max_languages:
        raise ValueError(
            f"{label} has more than {max_languages} values; is it a language?"
        )
    hasher = NgramHasher(
        longest_ngram,
        min(hash_bits, (MAX_MODEL_CELLS // (len(label_stats) + 1)).bit_length() - 1),
    )
    sampling_rates = [
        (stats.label, language_id, texts_per_language / max(stats.texts, 1))
        for language_id, stats in enumerate(label_stats)
    ]
    cell_counts = (
        examples_df.join(
            F.broadcast(
                create_literal_df(
                    spark, sampling_rates, "label string, language bigint, rate double"
                )
            ),
            "label",
        )
        .where(F.pmod(text_hash, 2**40) < F.col("rate") * 2**40)
        .select("language", utf8_bytes("text").alias("text"))
        .distinct()
        .mapInArrow(
            partial(_count_ngram_buckets, hasher=hasher, languages=len(label_stats)),
            "cell bigint, ngrams bigint",
        )
        .groupBy("cell")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((len(label_stats), 2**hasher.bits), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["ngrams"].to_numpy()
    trained_ids = np.flatnonzero(counts.any(axis=1))
    class_counts = np.array(
        [label_stats[language_id].rows for language_id in trained_ids], np.float64
    )
    language_names = tuple(
        label_stats[language_id].label for language_id in trained_ids
    )
    log_priors = np.log(
        [
            *(1 - _UNKNOWN_LANGUAGE_PRIOR) * class_counts / class_counts.sum(),
            _UNKNOWN_LANGUAGE_PRIOR,
        ]
    )
    return LanguageModel(
        hasher, language_names, log_priors, _log_probabilities(counts[trained_ids])
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add each text's most probable language, ``lang_pred``, and its posterior probability, ``score``.

    Predictions depend only on the text. Text in a script not seen during training is assigned a trained language
    with a score near 0. The result is 'und' with a score of 0 if the text is null, the text has no letters, or
    the model has no languages. Ties are broken by language name in ascending order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        text,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )


def _normalize_code_points(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points, prefixed with a space, and the text index of each.

    Letters are lowercased and other characters are replaced with spaces. Combining marks, which represent vowels
    in many scripts, are preserved in texts that contain a letter.
    """
    code_points = np.frombuffer(
        (" " + texts.data.decode()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lengths = np.diff(texts.bounds) - texts.count(CONTINUATION)
    lengths[0] += 1
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    frequencies = np.bincount(code_points)
    normalization_table = np.full(len(frequencies), _SPACE, np.uint32)
    is_letter = np.zeros(len(frequencies), np.bool_)
    for code_point in np.flatnonzero(frequencies):
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LM":
            normalization_table[code_point], is_letter[code_point] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], np.cumsum(lengths) - lengths
    )
    return (
        np.where(
            np.repeat(has_letter, lengths),
            normalization_table[code_points],
            np.uint32(_SPACE),
        ),
        text_indices,
    )


def _count_ngram_buckets(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher, languages: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket, and yield the nonzero cells."""
    totals = np.zeros(languages << hasher.bits, np.int64)
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for chunk_rows, texts in iter_text_chunks(batch["text"]):
            rows, buckets, counts = hasher.counts(texts)
            np.add.at(
                totals, language_ids[chunk_rows][rows] << hasher.bits | buckets, counts
            )
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "ngrams": totals[nonzero_cells]})


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return bucket log probabilities for each language, plus a row for the unknown-language class.

    Each language is smoothed over the buckets observed in any language. The unknown class spreads half of its
    probability mass uniformly over those buckets and assigns the other half to unseen n-grams. For trained
    languages, the unseen mass is roughly the share of n-grams observed exactly once (Good-Turing estimate).
    Unseen buckets store only the ratio between these two unseen masses.
    """
    is_observed = counts.any(axis=0)
    totals = (
        counts.sum(axis=1, keepdims=True, dtype=np.float64)
        + _SMOOTHING * is_observed.sum()
    )
    trained_log_probs = (
        np.log((counts + _SMOOTHING) / totals.astype(np.float32)) * is_observed
    )
    unseen_mass = (np.count_nonzero(counts.sum(axis=0) == 1) + 1) / (totals.sum() + 1)
    unknown_log_probs = np.log(
        np.where(is_observed, 0.5 / max(is_observed.sum(), 1), 0.5 / unseen_mass)
    )
    return np.vstack([trained_log_probs, unknown_log_probs], dtype=np.float32)
