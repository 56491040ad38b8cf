"""Suffix automata over sequences of words."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Knows every run of symbols in the sequences added, and how often it occurs in them.

    Each state stands for runs that end at the same places; its link leads to
    the longest of their endings that also ends elsewhere.
    """

    def __init__(self, sequences: Iterable[tuple[list[Hashable], int]]):
        """``sequences`` are pairs of a sequence and its number of copies."""
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]
        for sequence, copies in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)
                self.count[state] += copies
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, state: int, symbol: Hashable) -> int:
        """The state of the runs of ``state`` followed by ``symbol``, no longer ones among them."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = own
            state = self.link[state]
        return own

    def _extend(self, state: int, symbol: Hashable) -> int:
        if symbol in self.moves[state]:
            return self._split(state, symbol)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol)
        return new

    def repeated_ends(self, sequence: list[Hashable], size: int) -> Iterator[bool]:
        """For each position of ``sequence``, whether the ``size`` symbols that end there occur twice or more."""
        state = matched = 0
        for symbol in sequence:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                matched += 1
            while self.length[self.link[state]] >= size and state:
                state = self.link[state]
                matched = self.length[state]
            yield matched >= size and self.count[state] > 1
