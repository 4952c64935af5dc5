"""A generalised suffix automaton: the minimal automaton that accepts every substring of a set of sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """States group substrings with the same end positions. Suffix links point to the longest suffix in another state."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        # End positions of each state's substrings, as (sequence index, exclusive end offset) pairs.
        self.ends: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for sequence_idx, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                while state:
                    self.ends[state].append((sequence_idx, length))
                    state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def shorter_matches(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the given match, then follow suffix links to yield shorter suffixes with more end positions."""
        while state:
            yield state, length
            state = self._links[state]
            length = self._longest[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the successor if needed."""
        successor = self._moves[state][token]
        if self._longest[successor] == self._longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]),
            self._links[successor],
            self._longest[state] + 1,
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
