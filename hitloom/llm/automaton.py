"""A generalized suffix automaton over word ids (Blumer et al., 1985), with support for marked substrings."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognizes the substrings of multiple sequences. A (state, length) pair uniquely identifies a substring."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= _ROOT and self.moves[state][symbol] == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._new_state(self.longest[state] + 1, _ROOT, {})
        while state >= _ROOT and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= _ROOT:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def stream(
        self, symbols: Iterable[int], limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at ``limit`` symbols."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = _ROOT
        for symbol in symbols:
            while state != _ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            if limit is not None and length > limit:
                length = limit
                if max_lengths[suffix_links[state]] == limit:
                    state = suffix_links[state]
            yield state, length

    def nearest_suffixes(self, marked_states: Iterable[int]) -> list[int]:
        """Return each state's nearest marked ancestor along its suffix links, or the root (0) if there is none."""
        marked_states = set(marked_states)
        nearest = [_ROOT] * len(self.moves)
        for state in sorted(range(1, len(nearest)), key=self.longest.__getitem__):
            parent = self.link[state]
            nearest[state] = parent if parent in marked_states else nearest[parent]
        return nearest
