"""Deterministic automata that find the matches of several patterns together.

Patterns are compiled to a common nondeterministic automaton, made
deterministic by subset construction and reduced to the fewest states. A scan
then takes one table lookup per byte, however many patterns there are.

The pattern language is the part of regular expressions that such rules use:
characters, ``\\xNN`` and other escapes, classes, groups, ``(?i:...)`` for
ASCII letters in either case, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import getitem, itemgetter
from typing import NamedTuple

import numpy as np


class _Patterns:
    """Builds automaton fragments; ``moves`` and ``jumps`` are the steps with and without a byte.

    ``loose`` fragments count repeats only at the start of a pattern: further
    on, one repeat stands for any number.
    """

    def __init__(self, loose: bool):
        self.loose = loose
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.jumps: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.jumps.append([])
        return len(self.moves) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, False
        return self._choice()

    def turn_round(self) -> None:
        """Make every path lead from its end to its start; each state is reached by one byte step at most."""
        moves, jumps = self.moves, self.jumps
        self.moves, self.jumps = [None] * len(moves), [[] for _ in jumps]
        for state, move in enumerate(moves):
            if move:
                self.moves[move[1]] = (move[0], state)
            for following in jumps[state]:
                self.jumps[following].append(state)

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self._sequence()
            self.jumps[start].append(first)
            self.jumps[last].append(end)
            if self._peek() != "|":
                return start, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self._peek() not in ("", "|", ")"):
            begin = self.at
            first, last = self._item()
            least, more = self._times()
            if self.loose and begin > 0 and least > 1:
                least, more = 1, True
            after = self.at
            for _ in range(least - 1):
                self.jumps[end].append(first)
                end, self.at = last, begin
                first, last = self._item()
            self.at = after
            self.jumps[end].append(first)
            if least == 0:
                self.jumps[first].append(last)
            if more:
                self.jumps[last].append(first)
            end = self.state()
            self.jumps[last].append(end)
        return start, end

    def _times(self) -> tuple[int, bool]:
        sign = self._peek()
        if sign in ("?", "*", "+") and sign:
            self.at += 1
            return int(sign == "+"), sign != "?"
        if sign == "{":
            close = self.text.index("}", self.at)
            count, self.at = self.text[self.at + 1:close], close + 1
            return int(count.rstrip(",")), count.endswith(",")
        return 1, False

    def _item(self) -> tuple[int, int]:
        if self._peek() == "(":
            outer = self.fold
            self.at += 1
            if self.text.startswith("?i:", self.at):
                self.at, self.fold = self.at + 3, True
            ends = self._choice()
            self.at, self.fold = self.at + 1, outer
            start, last = self.state(), self.state()
            self.jumps[start].append(ends[0])
            self.jumps[ends[1]].append(last)
            return start, last
        chars = self._class() if self._peek() == "[" else {self._char()}
        if self.fold:
            chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha() and c < 128}
        start, last = self.state(), self.state()
        self.moves[start] = (frozenset(chars), last)
        middle = self.state()
        self.jumps[middle].append(start)
        return middle, last

    def _char(self) -> int:
        char, self.at = self.text[self.at], self.at + 1
        if char != "\\":
            return ord(char)
        char, self.at = self.text[self.at], self.at + 1
        if char != "x":
            return ord(char)
        self.at += 2
        return int(self.text[self.at - 2:self.at], 16)

    def _class(self) -> set[int]:
        chars: set[int] = set()
        self.at += 1
        while self._peek() != "]":
            low = high = self._char()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._char()
            chars |= set(range(low, high + 1))
        self.at += 1
        return chars


class Automaton(NamedTuple):
    """``table`` gives the next state by state and byte; ``found`` the patterns that each state completes. State 0 starts."""

    table: np.ndarray
    found: list[tuple[int, ...]]


def compile_patterns(patterns: Sequence[str], backward: bool = False) -> Automaton:
    """The minimal automaton of all ``patterns``.

    Forward, it reads from where a match begins and names the patterns that
    match up to each byte. Backward, it reads a whole text from its end and
    names the patterns that may begin at each byte: all that do, and some
    whose later repeats are too few, which keeps the automaton small.
    """
    parts = _Patterns(loose=backward)
    ends = [parts.add(p) for p in patterns]
    if backward:
        parts.turn_round()
        ends = [(last, first) for first, last in ends]
    final = {last: place for place, (_, last) in enumerate(ends)}
    sets = sorted({move[0] for move in parts.moves if move}, key=sorted)
    signature = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    sample = {kinds[s]: b for b, s in reversed(list(enumerate(signature)))}

    def closed(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [s for s in parts.jumps[todo.pop()] if s not in seen]
            seen.update(new)
            todo += new
        return frozenset(s for s in seen if parts.moves[s] or s in final)

    start = closed({first for first, _ in ends})
    again = start if backward else frozenset()
    number, todo, rows = {start: 0}, [start], []
    while len(rows) < len(todo):
        current, row = todo[len(rows)], []
        for kind in range(len(kinds)):
            reached = {parts.moves[s][1] for s in current if parts.moves[s] and sample[kind] in parts.moves[s][0]}
            following = closed(reached) | again
            if following not in number:
                number[following] = len(todo)
                todo.append(following)
            row.append(number[following])
        rows.append(row)
    table, found = _minimal(np.array(rows), [tuple(sorted(final[s] for s in states if s in final)) for states in todo])
    return Automaton(table[:, [kinds[s] for s in signature]], found)


def _minimal(table: np.ndarray, found: list[tuple[int, ...]]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Merge states that no continuation tells apart."""
    names = {f: i for i, f in enumerate(dict.fromkeys(found))}
    group, count = np.array([names[f] for f in found]), len(names)
    while True:
        different, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        group = group.ravel()
        if len(different) == count:
            break
        count = len(different)
    _, first = np.unique(group, return_index=True)
    first.sort()
    place = np.empty(count, np.int64)
    place[group[first]] = np.arange(count)
    return place[group[table[first]]], [found[i] for i in first]


def _linked(table: np.ndarray, last: Sequence) -> list[list]:
    """States as lists that hold the next state for each byte and, behind them, an entry of ``last``."""
    rows: list[list] = [[] for _ in table]
    for row, following, entry in zip(rows, table.tolist(), last):
        row.extend([rows[i] for i in following] + [entry])
    return rows


class Finder:
    """Finds the leftmost longest matches of each pattern, without overlaps within a pattern.

    One pass over a text, from its end, marks where matches may begin; from
    there the matches themselves are read once more to find their ends.
    """

    def __init__(self, begins: Automaton, matches: Automaton):
        self.sets = list(dict.fromkeys([(), *begins.found]))
        self.begins = _linked(begins.table, [self.sets.index(f) for f in begins.found])[0]
        states = _linked(matches.table, matches.found)
        self.matches = states[0]
        # Nothing matches any more in the state that leads only to itself.
        self.dead = next((s for i, s in enumerate(states) if not s[256] and (matches.table[i] == i).all()), None)

    def __call__(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Pattern, start and end of each match, by start."""
        marks = bytes(map(itemgetter(256), accumulate(reversed(data), getitem, initial=self.begins)))[::-1]
        free: dict[int, int] = {}
        for start in np.flatnonzero(np.frombuffer(marks, np.uint8)).tolist():
            wanted = [p for p in self.sets[marks[start]] if free.get(p, 0) <= start]
            ends = self._ends(data, start) if wanted else {}
            for pattern in wanted:
                if pattern in ends:
                    free[pattern] = ends[pattern]
                    yield pattern, start, ends[pattern]

    def _ends(self, data: bytes, start: int) -> dict[int, int]:
        state, ends = self.matches, {}
        for place in range(start, len(data)):
            state = state[data[place]]
            if state is self.dead:
                break
            for pattern in state[256]:
                ends[pattern] = place + 1
        return ends
