"""A generalised suffix automaton: a compact automaton that accepts every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same set of end positions.

    ``lengths[state]`` is the length of the state's longest substring. ``links[state]`` is its suffix link: the state of
    the longest suffix that also ends at other positions. ``prefix_states[i][n - 1]`` is the state of the first ``n``
    symbols of sequence ``i``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.prefix_states = []
        for sequence in sequences:
            state = ROOT_STATE
            self.prefix_states.append(
                [state := self._extend(state, symbol) for symbol in sequence]
            )

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each input symbol."""
        state, length = ROOT_STATE, 0
        for symbol in symbols:
            while state != ROOT_STATE and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and the states along its suffix links, excluding the root."""
        while state != ROOT_STATE:
            yield state
            state = self.links[state]

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state({}, ROOT_STATE, self.lengths[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol], last = new_state, self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol], state = clone, self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
