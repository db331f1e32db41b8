"""A generalized suffix automaton that indexes all substrings of token sequences in linear space."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cache


class SuffixAutomaton:
    """Finds n-grams from ``items``, a sequence of (name, tokens) pairs, in a token stream.

    For each item, n is the smaller of ``max_tokens`` and ``max_coverage`` times its token count,
    rounded up.
    """

    def __init__(
        self,
        items: Sequence[tuple[Hashable, Sequence[int]]],
        max_tokens: int,
        max_coverage: float,
    ):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        # A (state, size) pair uniquely identifies an n-gram.
        ngrams_by_state: dict[int, dict[int, list]] = defaultdict(dict)
        for name, tokens in items:
            size = max(1, min(max_tokens, math.ceil(max_coverage * len(tokens))))
            for state in {
                state
                for state, match_len in self._walk(tokens, size)
                if match_len == size
            }:
                ngrams_by_state[state].setdefault(size, []).append(name)
        self.shortest_window = min(
            map(min, ngrams_by_state.values()), default=max_tokens
        )

        # Each state lists the n-grams that are suffixes of its longest substring, at most one
        # per size.
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self._moves)
        intern_set = cache(frozenset)
        for state in sorted(range(1, len(self._moves)), key=self._length.__getitem__):
            ngrams = (
                (size, intern_set(tuple(names)))
                for size, names in ngrams_by_state.pop(state, {}).items()
            )
            self._windows[state] = self._windows[self._link[state]] + tuple(ngrams)

    def matches(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (start, end, longest match length at end, item names) for each matching n-gram."""
        for end, (state, match_len) in enumerate(self._walk(tokens), start=1):
            for size, names in self._windows[state]:
                if size <= match_len:
                    yield end - size, end, match_len, names

    def _walk(
        self, tokens: Iterable[int], max_len: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, up to ``max_len``."""
        transitions = self._moves
        link = self._link
        length = self._length
        state = match_len = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = link[state]
                match_len = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_len = match_len + 1
            if match_len > max_len:
                match_len -= 1
                if length[link[state]] == match_len:
                    state = link[state]
            yield state, match_len

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, last: int, token: int) -> int:
        """Extend the longest substring of state ``last`` by ``token``, and return its state."""
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state(self._length[last] + 1, 0, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, source: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self._moves[source][token]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._link[source]
        return clone
