"""Probabilistic automata for string formats, inferred by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# Strings must be ASCII without NUL, which is reserved as the start and end marker.
SYMBOLS, END = 128, 0
_CLASS_WEIGHT = 128


@dataclass(frozen=True)
class Automaton:
    """A transition table of (next state, log probability), indexed by state and symbol. The initial state is 0."""

    steps: list[list[tuple[int, float]]]

    @classmethod
    def of(cls, successors: np.ndarray, probabilities: np.ndarray) -> Automaton:
        """Build an automaton from successor and probability matrices of shape (states, symbols)."""
        return cls(
            [
                list(zip(*state_rows))
                for state_rows in zip(
                    successors.tolist(), np.log(probabilities).tolist()
                )
            ]
        )

    def log_likelihood(self, string: bytes) -> float:
        """Return the natural log of the probability of generating exactly this string."""
        transitions, state, total = self.steps, 0, 0.0
        for symbol in string:
            state, log_probability = transitions[state][symbol]
            total += log_probability
        return total + transitions[state][END][1]


def build_markov_chain(bigram_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain from symbol bigram counts.

    Each state is smoothed toward the pooled distribution of its character class (digit, lowercase, uppercase or
    other). Otherwise, rare states would overfit to individual strings.
    """
    char_classes = np.array(
        [
            char.isdigit() + 2 * char.islower() + 3 * char.isupper()
            for char in map(chr, range(SYMBOLS))
        ]
    )
    class_priors = _smoothed_probabilities(
        (char_classes[:, None] == char_classes) @ bigram_counts,
        _unigram_probabilities(bigram_counts),
        _CLASS_WEIGHT,
    )
    return Automaton.of(
        np.tile(np.arange(SYMBOLS), (SYMBOLS, 1)),
        _smoothed_probabilities(bigram_counts, class_priors, _CLASS_WEIGHT),
    )


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from ``examples`` and merge states that are indistinguishable under a Hoeffding test.

    Uses red-blue state merging. The most frequent candidate on the frontier of the red (retained) states is
    tested first against its parent, since formats are mostly runs of one character class, and then against the
    other red states. It is promoted to red if none is compatible.
    """
    root = _build_prefix_tree(examples)
    red_states = {root: 0}
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.moves.items()
        if child not in red_states
    ]:
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].counts[transition[1]]
        )
        candidate = parent.moves[symbol]
        merge_target = next(
            (
                state
                for state in (parent, *red_states)
                if _are_compatible(state, candidate, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            red_states[candidate] = len(red_states)
        else:
            parent.moves[symbol] = merge_target
            _merge_states(merge_target, candidate)
    return _build_automaton(red_states)


@dataclass(eq=False)
class _State:
    counts: Counter[int] = field(default_factory=Counter)
    moves: dict[int, _State] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.moves.get(symbol) or state.moves.setdefault(symbol, _State())
        state.counts[END] += 1
    return root


def _are_compatible(state: _State, subtree: _State, hoeffding_factor: float) -> bool:
    """Check that next-symbol distributions agree within the Hoeffding bound, here and at all common successors."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (left_total**-0.5 + right_total**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            > bound
            for symbol in symbols
        ):
            return False
        # Skip successors with too few observations: their bound exceeds 1, so the test cannot fail.
        testable_symbols = [
            symbol
            for symbol in left.moves.keys() & right.moves.keys()
            if right.counts[symbol] > hoeffding_factor**2
        ]
        stack += [
            (left.moves[symbol], right.moves[symbol]) for symbol in testable_symbols
        ]
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.moves.items():
            if target.moves.setdefault(symbol, child) is not child:
                stack.append((target.moves[symbol], child))


def _build_automaton(state_ids: dict[_State, int]) -> Automaton:
    """Build an automaton from merged states. Unseen symbols fall back to the state's most frequent transition."""
    successors = np.zeros((len(state_ids), SYMBOLS), np.int64)
    counts = np.zeros((len(state_ids), SYMBOLS))
    for state, state_id in state_ids.items():
        most_frequent_symbol = max(state.moves, key=state.counts.get, default=None)
        successors[state_id] = state_ids[state.moves.get(most_frequent_symbol, state)]
        successors[state_id, list(state.moves)] = [
            state_ids[child] for child in state.moves.values()
        ]
        counts[state_id, list(state.counts)] = list(state.counts.values())
    return Automaton.of(
        successors, _smoothed_probabilities(counts, _unigram_probabilities(counts), 1)
    )


def _unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    return _smoothed_probabilities(counts.sum(axis=0, keepdims=True), 1 / SYMBOLS, 1)


def _smoothed_probabilities(
    counts: np.ndarray, prior: np.ndarray | float, weight: float
) -> np.ndarray:
    """Normalize each row after adding ``weight`` pseudocounts distributed by ``prior``, to avoid zero probabilities."""
    return (counts + weight * prior) / (counts.sum(axis=1, keepdims=True) + weight)
