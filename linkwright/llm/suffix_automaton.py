"""A generalised suffix automaton that recognises every substring of a set of word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton with initial state 0. Each state represents the substrings that share end positions.

    For each state, ``longest`` is the length of its longest substring, ``link`` is its suffix link,
    and ``ends`` lists its end positions as (sequence index, exclusive word offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._append(state, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix in self.suffix_states(state):
                    self.ends[suffix].append((sequence_index, end))

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each word."""
        transitions, state, length = self.moves, 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the initial state."""
        while state:
            yield state
            state = self.link[state]

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _append(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state(self.longest[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the transition target for ``word``, cloning it first if it also represents longer substrings."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone
