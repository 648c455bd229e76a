"""A generalized suffix automaton that recognizes every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online in linear time (Blumer et al., 1987).

    Each state represents the substrings with the same set of end positions (endpos). An end
    position is a pair of a sequence index and an exclusive end offset.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self._places: list[list[tuple[int, int]]] = [[] for _ in self._link]
        for sequence_id, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while state != ROOT:
                    self._places[state].append((sequence_id, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def places_of_suffixes(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Find all occurrences of a match's suffixes that have at least `min_length` tokens.

        Returns a mapping from each end position to the length of the longest suffix ending there.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while state != ROOT and length >= min_length:
            for end_position in self._places[state]:
                match_lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self._longest[last] + 1, {}, ROOT)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `token`.

        Clones the transition's target state if necessary.
        """
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, dict(self._moves[target]), self._link[target])
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._longest.append(max_length)
        self._moves.append(transitions)
        self._link.append(suffix_link)
        return len(self._link) - 1
