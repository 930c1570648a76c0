"""Generalised suffix automaton over token sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every substring of the input sequences, using fewer than two states per token.

    Each state represents the substrings with the same end positions. The longest has ``lengths[state]`` tokens, and
    ``links[state]`` is the state's suffix link. State 0 represents the empty string.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        states, match_lengths = [], []
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            match_lengths.append(length)
        return states, match_lengths

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, ending with the root."""
        while state >= 0:
            yield state
            state = self.links[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self.lengths[last_state] + 1)
        for state in self.suffix_states(last_state):
            if token in self.moves[state]:
                self.links[new_state] = self._exact_successor(state, token)
                break
            self.moves[state][token] = new_state
        return new_state

    def _exact_successor(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``token``, cloning a state if needed."""
        target = self.moves[source][token]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        for state in self.suffix_states(source):
            if self.moves[state].get(token) != target:
                break
            self.moves[state][token] = clone
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
