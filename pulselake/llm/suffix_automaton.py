"""A generalised suffix automaton that indexes all substrings of multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._sequences = sequences
        self._arcs: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        arcs, state, length = self._arcs, 0, 0
        for token in tokens:
            while state and token not in arcs[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in arcs[state]:
                state, length = arcs[state][token], length + 1
            yield state, length

    def occurrences(self) -> list[dict[tuple[int, int], int]]:
        """For each state, map `(sequence, end)` to the length of its longest suffix ending there."""
        end_positions: list[list[tuple[int, int]]] = [[] for _ in self._arcs]
        for sequence_index, sequence in enumerate(self._sequences):
            for state, end in self.matching_statistics(sequence):
                for suffix in self._suffixes(state):
                    end_positions[suffix].append((sequence_index, end))
        return [
            {
                position: self._lengths[suffix]
                for suffix in reversed(list(self._suffixes(state)))
                for position in end_positions[suffix]
            }
            for state in range(len(self._arcs))
        ]

    def _suffixes(self, state: int) -> Iterator[int]:
        while state:
            yield state
            state = self._links[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._arcs[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and token not in self._arcs[state]:
            self._arcs[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Get or clone the state whose longest substring is that of `state` followed by `token`."""
        target = self._arcs[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._arcs[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._arcs[state].get(token) == target:
            self._arcs[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, arcs: dict[int, int], suffix_link: int, length: int) -> int:
        self._arcs.append(arcs)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._arcs) - 1
