"""Detect license names and license texts in documents with a generalized suffix automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from changelake.llm import license_texts
from changelake.llm.suffix_automaton import SuffixAutomaton
from changelake.llm.texts import (
    ALPHANUMERIC,
    ColumnArrays,
    TextSpans,
    TextBuffer,
    with_text_columns,
)

LabeledTexts = Sequence[tuple[str, str]]

_SPAN_SCHEMA = "label string, first_word bigint, end_word bigint, start bigint, end bigint, coverage double"
_FINDINGS_SCHEMA = f"n_words bigint, mentions array<struct<{_SPAN_SCHEMA}>>, spans array<struct<{_SPAN_SCHEMA}>>, score double"


def scan_licenses(
    docs: DataFrame,
    *,
    names: LabeledTexts = license_texts.LICENSE_NAMES,
    templates: LabeledTexts | None = None,
    min_match: int = 3,
    max_gap: int = 20,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the licenses it mentions or quotes.

    ``names`` and ``templates`` are the patterns to match, as (label, text) pairs. The default templates are the
    notices, full texts and individual clauses from ``license_texts.load_all_templates``.

    Texts are tokenized into words and ASCII-lowercased. ``mentions`` lists every exact phrase match of a name.
    ``spans`` lists template matches: runs of at least ``min_match`` words are chained in template order, allowing
    gaps of up to ``max_gap`` changed words, such as a copyright holder's name. A chain is reported if it covers at
    least ``min_coverage`` of its template and less than half of its span overlaps higher-ranked reported chains.

    Entries in both arrays have a ``label``, word offsets ``[first_word, end_word)``, code point offsets
    ``[start, end)`` and a ``coverage``. ``score`` is the maximum coverage of any chain, and ``n_words`` is the
    total word count.

    Null or empty texts have no words and a score of 0. Ties between chains go to the earlier position in the text,
    then the earlier template. Patterns with no words never match. Duplicate rows get identical results.
    """
    if min_match < 2:
        raise ValueError("a match has at least two words")
    templates = license_texts.load_all_templates() if templates is None else templates
    scanner = LicenseScanner(names, templates, min_match, max_gap, min_coverage)
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)
    return with_text_columns(
        docs, text, _FINDINGS_SCHEMA, lambda texts: broadcast_scanner.value.scan(texts)
    )


class MatchChain(NamedTuple):
    """A chain of matches against one pattern, spanning word offsets ``[first, end)``.

    ``wording`` is the pattern ID, ``reached`` is the exclusive end offset within the pattern, and ``covered`` is
    the number of matched words.
    """

    end: int
    first: int
    wording: int
    reached: int
    covered: int


class LicenseScanner:
    """Matches license names and templates using one suffix automaton whose states map to pattern positions."""

    def __init__(
        self,
        names: LabeledTexts,
        templates: LabeledTexts,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.name_count = len(names)
        self.labels = [label for label, _ in (*names, *templates)]
        words = (
            TextBuffer.of([pattern for _, pattern in (*names, *templates)])
            .lower()
            .runs(ALPHANUMERIC)
        )
        self.vocabulary = {
            word: token_id for token_id, word in enumerate(words.encoded()[1], start=1)
        }
        tokens = words.numbered(self.vocabulary)
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.next_words = [[*sequence, None] for sequence in sequences]
        self.sizes = [len(sequence) for sequence in sequences]
        self.lone_words = [sequence[0] for sequence in sequences if len(sequence) == 1]
        self.word_pairs = np.unique(self._pairs(tokens))
        self.automaton = SuffixAutomaton(sequences)
        # For each state, index its end positions as (pattern ID, end offset) and the complete patterns that end there.
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.automaton.moves]
        patterns_by_final_state = defaultdict(list)
        for pattern_id, sequence in enumerate(sequences):
            for pattern_end, state in enumerate(
                self.automaton.matching_statistics(sequence)[0], start=1
            ):
                for suffix in self.automaton.suffix_states(state):
                    self.places[suffix].append((pattern_id, pattern_end))
                if pattern_end == len(sequence):
                    patterns_by_final_state[state].append(pattern_id)
        self.endings = [
            [
                pattern_id
                for suffix in self.automaton.suffix_states(state)
                for pattern_id in patterns_by_final_state[suffix]
            ]
            for state in range(len(self.places))
        ]
        self.has_ending = np.array([bool(pattern_ids) for pattern_ids in self.endings])

    def scan(self, texts: TextBuffer) -> ColumnArrays:
        """Return the word count, license mentions, template spans and score for each text."""
        words = texts.lower().runs(ALPHANUMERIC)
        grouped_matches = defaultdict(list)
        for match in sorted(self._matches(words)):
            grouped_matches[words.owners[match.first], match.wording].append(match)
        mentions = []
        chains = []
        scores = np.zeros(len(texts))
        for (text_index, pattern_id), pattern_matches in grouped_matches.items():
            if pattern_id < self.name_count:
                mentions += [
                    match
                    for match in pattern_matches
                    if match.covered == self.sizes[pattern_id]
                ]
            else:
                chains += (pattern_chains := self._chained(pattern_matches))
                scores[text_index] = max(
                    scores[text_index], *map(self._coverage, pattern_chains)
                )
        return {
            "n_words": words.per_text,
            "mentions": self._described(mentions, words),
            "spans": self._described(self._best(chains, len(words)), words),
            "score": scores,
        }

    def _pairs(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self.vocabulary) + 1) + tokens[1:]

    def _statistics(self, words: TextSpans) -> np.ndarray:
        """Return the end offset, state, length and next token of the longest match at each candidate word.

        Candidates are words in a bigram that occurs in some pattern, or words that match a single-word pattern.
        Runs of candidates are separated by the out-of-vocabulary token 0.
        """
        tokens = words.numbered(self.vocabulary)
        continues_run = np.zeros(len(tokens) + 1, np.bool_)
        continues_run[1:-1] = np.isin(self._pairs(tokens), self.word_pairs)
        continues_run[words.bounds] = False
        candidate_indices = np.flatnonzero(
            continues_run[:-1] | continues_run[1:] | np.isin(tokens, self.lone_words)
        )
        run_starts = np.flatnonzero(~continues_run[candidate_indices])
        delimited_tokens = np.insert(tokens[candidate_indices], run_starts, 0)
        states, lengths = self.automaton.matching_statistics(delimited_tokens.tolist())
        return np.array(
            [
                np.insert(candidate_indices + 1, run_starts, 0),
                states,
                lengths,
                np.append(delimited_tokens, 0)[1:],
            ],
            np.int64,
        ).T

    def _matches(self, words: TextSpans) -> set[MatchChain]:
        """Return all full pattern matches, plus maximal matches of at least ``min_match`` words at any pattern position."""
        statistics = self._statistics(words)
        _, states, lengths, _ = statistics.T
        full_matches = {
            MatchChain(end, end - match_length, pattern_id, match_length, match_length)
            for end, state, length, _ in statistics[self.has_ending[states]].tolist()
            for pattern_id in self.endings[state]
            if (match_length := self.sizes[pattern_id]) <= length
        }
        find_maximal_matches = cache(self._breaking_off)
        return full_matches | {
            MatchChain(end, end - match_length, pattern_id, pattern_end, match_length)
            for end, state, length, next_token in statistics[
                lengths >= self.min_match
            ].tolist()
            for pattern_id, pattern_end, match_length in find_maximal_matches(
                state, length, next_token
            )
        }

    def _breaking_off(
        self, state: int, length: int, next_token: int
    ) -> list[tuple[int, int, int]]:
        """Return (pattern ID, end offset, match length) for each match that ``next_token`` does not extend.

        Suffixes of at least ``min_match`` words are included so that a longer match against one pattern doesn't
        hide a shorter match against another.
        """
        lengths_by_position = {}
        for suffix in self.automaton.suffix_states(state):
            if (
                match_length := min(length, self.automaton.lengths[suffix])
            ) < self.min_match:
                break
            for pattern_id, pattern_end in self.places[suffix]:
                if self.next_words[pattern_id][pattern_end] != next_token:
                    lengths_by_position.setdefault(
                        (pattern_id, pattern_end), match_length
                    )
        return [
            (*position, match_length)
            for position, match_length in lengths_by_position.items()
        ]

    def _chained(self, matches: Sequence[MatchChain]) -> list[MatchChain]:
        """Return the highest-coverage chain ending at each match, given one template's matches sorted by end offset."""
        chains: list[MatchChain] = []
        for match in matches:
            best_chain = match
            for previous in reversed(chains):
                if match.first - previous.end > self.max_gap:
                    break
                coverage_gain = min(
                    match.covered,
                    match.end - previous.end,
                    match.reached - previous.reached,
                )
                template_gap = match.reached - match.covered - previous.reached
                if (
                    coverage_gain > 0
                    and template_gap <= self.max_gap
                    and previous.covered + coverage_gain > best_chain.covered
                ):
                    best_chain = match._replace(
                        first=previous.first, covered=previous.covered + coverage_gain
                    )
            chains.append(best_chain)
        return chains

    def _best(self, chains: Iterable[MatchChain], word_count: int) -> list[MatchChain]:
        """Greedily select chains that meet ``min_coverage``, ranked by matched minus unmatched template words.

        A chain is skipped if at least half of its span overlaps chains that were already selected.
        """
        candidates = [
            chain for chain in chains if self._coverage(chain) >= self.min_coverage
        ]
        candidates.sort(
            key=lambda chain: (
                self.sizes[chain.wording] - 2 * chain.covered,
                chain.first,
                chain.wording,
            )
        )
        is_covered = np.zeros(word_count, np.bool_)
        selected_chains = []
        for chain in candidates:
            if is_covered[chain.first : chain.end].mean() < 0.5:
                is_covered[chain.first : chain.end] = True
                selected_chains.append(chain)
        return selected_chains

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.wording]

    def _described(
        self, chains: Iterable[MatchChain], words: TextSpans
    ) -> list[list[tuple]]:
        """Convert chains to a sorted list of span tuples per text, with offsets relative to that text."""
        chains = sorted(
            chains, key=lambda chain: (chain.first, chain.end, chain.wording)
        )
        byte_offsets = np.array(
            [
                (words.starts[chain.first], words.ends[chain.end - 1])
                for chain in chains
            ],
            np.int64,
        )
        spans_by_text = [[] for _ in range(len(words.texts))]
        for chain, code_point_offsets in zip(
            chains, words.texts.code_points(byte_offsets).tolist()
        ):
            text_index = words.owners[chain.first]
            word_offsets = (
                chain.first - words.bounds[text_index],
                chain.end - words.bounds[text_index],
            )
            spans_by_text[text_index].append(
                (
                    self.labels[chain.wording],
                    *word_offsets,
                    *code_point_offsets,
                    self._coverage(chain),
                )
            )
        return spans_by_text
