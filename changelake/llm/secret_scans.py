"""Detect credentials using regex patterns and formats learned from labelled examples."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.columns import quoted
from changelake.llm.grammars import (
    END,
    SYMBOLS,
    Automaton,
    infer_automaton,
    build_markov_chain,
)
from changelake.llm.texts import (
    ColumnArrays,
    TextSpans,
    TextBuffer,
    byte_class,
    iter_text_chunks,
    utf8_bytes,
    with_text_columns,
)
from changelake.shipping import ship_package


class SecretPattern(NamedTuple):
    """A ``regex`` for one ``kind`` of secret. The credential is in ``group`` and must be at least ``min_length`` long."""

    kind: str
    regex: str
    group: int
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretPattern("hex", "[0-9a-f]{32,}", 0, 32),
)
LEARNED_KIND = "learned"
MAX_FORMATS = 256

# Characters allowed in a candidate: the alphabets of Base64 and all smaller encodings, plus dots and padding.
_TOKEN_CHARACTERS = "[A-Za-z0-9+/_.=-]"
_TOKEN_BYTE_CLASS = byte_class(_TOKEN_CHARACTERS.encode())
# '.' and '=' can be part of a credential or delimit it, so try each token in this order: without outer punctuation,
# after its first '=', split on '=', split on both (with and without padding), and finally unchanged.
_CANDIDATE_PATTERNS = (
    "[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_.=-]*[A-Za-z0-9+/_=-])?",
    "[A-Za-z0-9+/_-](?<==.)(?:[A-Za-z0-9+/_.=-]*[A-Za-z0-9+/_=-])?",
    "[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])?",
    "[A-Za-z0-9+/_-]+(?:=++(?![A-Za-z0-9+/_-]))?",
    "[A-Za-z0-9+/_-]+",
    f"{_TOKEN_CHARACTERS}+",
)
_CANDIDATE_REGEXES = [re.compile(pattern.encode()) for pattern in _CANDIDATE_PATTERNS]
_MAX_EXAMPLE_LENGTH = 512
# How far, in nats per symbol, a candidate's log-likelihood may fall below the 1st percentile of a format's examples.
_FIT_MARGIN = 0.25
_SECRETS_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint, format string, log_odds double>>"


class _Finding(NamedTuple):
    """A secret at byte range [``start``, ``end``) of a chunk, from the pattern at index ``rank`` or a learned format."""

    start: int
    rank: int
    end: int
    owner: int
    credential: bytes
    format: str | None = None
    log_odds: float | None = None


class CredentialFormat(NamedTuple):
    """The automaton for one label and the minimum per-symbol log-likelihood required to match it."""

    label: str
    automaton: Automaton
    least_fit: float


@dataclass(frozen=True)
class SecretFormats:
    """Learned formats for credentials of at least ``min_length``, and a ``background`` model of other corpus tokens."""

    formats: Sequence[CredentialFormat]
    background: Automaton
    min_length: int

    def best(self, token: bytes) -> tuple[str | None, float]:
        """Return the label of the most likely matching format and its log odds against the background model."""
        best_log_likelihood, label = -np.inf, None
        for fmt in self.formats:
            log_likelihood = fmt.automaton.log_likelihood(token)
            if (
                log_likelihood > best_log_likelihood
                and log_likelihood >= fmt.least_fit * (len(token) + 1)
            ):
                best_log_likelihood = log_likelihood
                label = fmt.label
        return label, (
            best_log_likelihood
            if label is None
            else best_log_likelihood - self.background.log_likelihood(token)
        )

    def likely_parts(
        self, token: bytes, min_log_odds: float
    ) -> list[tuple[int, int, str, float]]:
        """Return (start, end, label, log odds) for each matching span that doesn't overlap an earlier match."""
        matches, covered = [], bytearray(len(token))
        for start, end in _find_candidate_spans(token):
            if end - start >= self.min_length and 1 not in covered[start:end]:
                label, log_odds = self.best(token[start:end])
                if label is not None and log_odds >= min_log_odds:
                    matches.append((start, end, label, log_odds))
                    covered[start:end] = [1] * (end - start)
        return matches


def extract_credentials(
    docs: DataFrame, *, patterns: Sequence[SecretPattern] = PATTERNS, text: str = "text"
) -> DataFrame:
    """Return one row per credential matched by ``patterns``, with its kind as ``label`` and its text as ``value``."""

    def extract_batch(texts: TextBuffer) -> ColumnArrays:
        credentials = [[] for _ in range(len(texts))]
        for match in _matches(texts, patterns):
            credentials[match.owner].append(
                (patterns[match.rank].kind, match.credential.decode(errors="replace"))
            )
        return {"found": credentials}

    schema = "found array<struct<label string, value string>>"
    return with_text_columns(
        docs.select(quoted(text)), text, schema, extract_batch
    ).select(F.inline("found"))


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = PATTERNS,
    text: str = "text",
    min_length: int = 8,
    examples_per_label: int = 1000,
    significance: float = 0.01,
) -> SecretFormats:
    """Infer one automaton per label in ``credentials`` (label, value), and fit a background model on all ``docs``.

    Training examples are the tokens in each value, and their parts split on '.' and '=', of ``min_length`` to 512
    characters. Each label's examples are hashed into ``examples_per_label`` buckets, and one per bucket is collected.
    Rows with a null are ignored. With no examples, no formats are learned and a scan returns only pattern matches.

    The background model is a Markov chain over all document tokens not matched by ``patterns``.
    """
    ship_package(docs.sparkSession)
    candidate_cols = [
        F.regexp_extract_all("value", F.lit(pattern), 0)
        for pattern in _CANDIDATE_PATTERNS
    ]
    tokens = F.explode(F.array_distinct(F.concat(*candidate_cols)))
    sampled_rows = (
        credentials.select(F.col("label").cast("string"), tokens.alias("token"))
        .where(
            F.col("label").isNotNull()
            & F.length("token").between(min_length, _MAX_EXAMPLE_LENGTH)
        )
        .groupBy("label", F.pmod(F.xxhash64("token"), examples_per_label))
        .agg(F.min_by("token", F.xxhash64("token")))
        .take(MAX_FORMATS * examples_per_label + 1)
    )
    examples = defaultdict(list)
    for label, _, token in sampled_rows:
        examples[label].append(token.encode())
    if len(examples) > MAX_FORMATS:
        raise ValueError(f"the credentials have more than {MAX_FORMATS} labels")
    formats = [
        _fit_format(label, examples[label], significance) for label in sorted(examples)
    ]
    return SecretFormats(
        formats,
        _fit_background_model(docs.select(utf8_bytes(quoted(text))), patterns),
        min_length,
    )


def scan_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    *,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_log_odds: float = 10.0,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``, holding each secret's ``kind`` and code point range [``start``, ``end``) but never its value.

    Each pattern yields its leftmost non-overlapping matches. Every token is then scored as a whole, falling back to
    its parts split on '.' and '='. A candidate that fits a format and beats the background model by at least
    ``min_log_odds`` nats is reported as kind 'learned', with its ``format`` and ``log_odds``, unless matches already
    cover it fully. A partly covered token is scored as a whole, falling back to its uncovered remainder.

    Secrets are sorted by start offset, then by pattern order. Ties between formats go to the first in label order.
    Null or empty text has no secrets. Duplicate rows get identical results.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)
    return with_text_columns(
        docs,
        text,
        _SECRETS_SCHEMA,
        lambda texts: _find_secrets(
            texts, patterns, broadcast_formats.value, min_log_odds
        ),
    )


def _fit_format(
    label: str, examples: Sequence[bytes], significance: float
) -> CredentialFormat:
    automaton = infer_automaton(examples, significance)
    mean_log_likelihoods = [
        automaton.log_likelihood(example) / (len(example) + 1) for example in examples
    ]
    return CredentialFormat(
        label, automaton, float(np.quantile(mean_log_likelihoods, 0.01)) - _FIT_MARGIN
    )


def _fit_background_model(
    texts_df: DataFrame, patterns: Sequence[SecretPattern]
) -> Automaton:
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_bigrams, patterns=patterns), "pair bigint, times bigint"
    )
    counts = np.zeros((SYMBOLS, SYMBOLS))
    for bigram, count in partial_counts_df.groupBy("pair").sum("times").collect():
        counts.flat[bigram] = count
    return build_markov_chain(counts)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], patterns: Sequence[SecretPattern]
) -> Iterator[pa.RecordBatch]:
    """Count symbol bigrams in a partition's tokens of any length, excluding pattern matches."""
    totals = np.zeros(SYMBOLS**2, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch[0]):
            symbols = np.where(
                texts.mask(_TOKEN_BYTE_CLASS), np.frombuffer(texts.data, np.uint8), END
            ).astype(np.uint16)
            for match in _matches(texts, patterns):
                symbols[match.start : match.end] = END
            totals += np.bincount(
                SYMBOLS * np.roll(symbols, 1) + symbols, minlength=len(totals)
            )
    totals[SYMBOLS * END + END] = 0
    observed_bigrams = np.flatnonzero(totals)
    yield pa.record_batch({"pair": observed_bigrams, "times": totals[observed_bigrams]})


def _matches(texts: TextBuffer, patterns: Sequence[SecretPattern]) -> list[_Finding]:
    """Find all pattern matches, prefiltering the texts with Arrow's faster regex engine."""
    text_array = TextSpans(texts, texts.bounds[:-1], texts.bounds[1:] - 1).contents()
    findings = []
    for rank, pattern in enumerate(patterns):
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern.regex)
        ).to_pylist():
            for match in re.finditer(
                pattern.regex.encode(), text_array[text_index].as_py()
            ):
                if len(match[pattern.group]) >= pattern.min_length:
                    start, end = texts.bounds[text_index] + match.span()
                    findings.append(
                        _Finding(start, rank, end, text_index, match[pattern.group])
                    )
    return findings


def _find_candidate_spans(token: bytes) -> Iterable[tuple[int, int]]:
    """Return the (start, end) offsets of possible credentials within a token."""
    if token.isalnum():
        return [(0, len(token))]
    return dict.fromkeys(
        match.span() for regex in _CANDIDATE_REGEXES for match in regex.finditer(token)
    )


def _find_candidate_tokens(
    texts: TextBuffer, exclude_mask: np.ndarray, min_length: int
) -> TextSpans:
    """Return the tokens of at least ``min_length`` bytes after masking out the bytes in ``exclude_mask``."""
    tokens = TextBuffer(
        (np.frombuffer(texts.data, np.uint8) * ~exclude_mask).tobytes(), texts.bounds
    ).runs(_TOKEN_BYTE_CLASS)
    return tokens.where(tokens.ends - tokens.starts >= min_length)


def _match_learned_formats(
    texts: TextBuffer,
    matches: Sequence[_Finding],
    rank: int,
    formats: SecretFormats,
    min_log_odds: float,
) -> list[_Finding]:
    """Find additional secrets using learned formats. A credential's keyword prefix is excluded from all tokens."""
    keyword_mask, covered = np.zeros((2, len(texts.data)), np.bool_)
    for match in matches:
        keyword_mask[
            match.start : texts.data.rfind(match.credential, match.start, match.end)
        ] = True
        covered[match.start : match.end] = True
    full_tokens, remainders = (
        _find_candidate_tokens(texts, mask, formats.min_length)
        for mask in (keyword_mask, covered)
    )
    findings = []
    for tokens in (
        full_tokens,
        remainders.where(covered[remainders.starts - 1] | covered[remainders.ends]),
    ):
        indices, distinct_tokens = tokens.encoded()
        spans_by_token = [
            formats.likely_parts(token, min_log_odds) for token in distinct_tokens
        ]
        has_match = np.array(list(map(bool, spans_by_token)), np.bool_)[indices]
        matched_tokens = tokens.where(has_match)
        for offset, text_index, token_index in zip(
            matched_tokens.starts, matched_tokens.owners, indices[has_match]
        ):
            for span_start, span_end, label, log_odds in spans_by_token[token_index]:
                start = offset + span_start
                end = offset + span_end
                if not covered[start:end].all():
                    covered[start:end] = True
                    findings.append(
                        _Finding(
                            start,
                            rank,
                            end,
                            text_index,
                            texts.data[start:end],
                            label,
                            log_odds,
                        )
                    )
    return findings


def _find_secrets(
    texts: TextBuffer,
    patterns: Sequence[SecretPattern],
    formats: SecretFormats,
    min_log_odds: float,
) -> ColumnArrays:
    findings = _matches(texts, patterns)
    findings += _match_learned_formats(
        texts, findings, len(patterns), formats, min_log_odds
    )
    findings.sort()
    kinds = [*(pattern.kind for pattern in patterns), LEARNED_KIND]
    spans = texts.code_points(
        np.array([(finding.start, finding.end) for finding in findings], np.int64)
    ).tolist()
    secrets = [[] for _ in range(len(texts))]
    for finding, span in zip(findings, spans):
        secrets[finding.owner].append(
            (kinds[finding.rank], *span, finding.format, finding.log_odds)
        )
    return {"secrets": secrets}
