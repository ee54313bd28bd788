"""A suffix automaton: all runs of words in some passages, in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Every run of words in the passages added, and how often it occurs.

    A state stands for runs that end at the same places. ``length`` is that of its
    longest run; ``link`` leads to the state of the longest suffix that occurs elsewhere too."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.times = [0]

    def add(self, words: Iterable[Hashable], times: int = 1) -> None:
        """Add a passage that occurs ``times`` times."""
        last = 0
        for word in words:
            last = self._extend(last, word)
            self.times[last] += times

    def _state(self, steps: dict[Hashable, int], length: int, link: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.times.append(0)
        return len(self.next) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, last: int, word: Hashable) -> int:
        """The state whose longest run is that of ``last`` and ``word``, split off if need be."""
        step = self.next[last][word]
        if self.length[step] == self.length[last] + 1:
            return step
        copy = self._state(dict(self.next[step]), self.length[last] + 1, self.link[step])
        self.link[step] = copy
        while last >= 0 and self.next[last].get(word) == step:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def repeated_lengths(self) -> list[int]:
        """Per state, the length of its longest suffix that occurs twice or more."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        times = self.times.copy()
        for state in reversed(order):
            times[self.link[state]] += times[state]
        repeated = [0] * len(order) + [0]
        for state in order:
            repeated[state] = self.length[state] if times[state] > 1 else repeated[self.link[state]]
        return repeated

    def matches(self, words: Iterable[Hashable], repeated: list[int]) -> Iterator[int]:
        """Matching statistics: per word, the length of the longest run ending there
        that the passages hold twice or more. ``repeated`` is from :meth:`repeated_lengths`."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield min(matched, repeated[state])
