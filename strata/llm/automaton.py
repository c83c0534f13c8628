"""One deterministic automaton for many byte patterns, for finding all their matches in one pass.

Patterns are read into a nondeterministic automaton, made deterministic by subset construction,
minimised by partition refinement, and stored as one flat transition array over byte classes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

import numpy as np

ANY = (1 << 256) - 1


class _Nondeterministic:
    """States with moves on sets of bytes (bit masks) and free moves."""

    def __init__(self) -> None:
        self.moves: dict[int, list[tuple[int, int]]] = {}
        self.free: dict[int, list[int]] = {}
        self.new = count().__next__

    def read(self, items, start: int, backwards: bool, any_case: bool = False) -> int:
        """Add a parsed pattern after ``start``; returns the state that it ends in."""
        for op, arg in reversed(list(items)) if backwards else items:
            kind = str(op)
            if kind in ("LITERAL", "NOT_LITERAL", "IN"):
                end = self.new()
                self.moves.setdefault(start, []).append((_byte_set(kind, arg, any_case), end))
            elif kind == "SUBPATTERN":
                end = self.read(arg[3], start, backwards, any_case or bool(arg[1] & re.IGNORECASE))
            elif kind == "BRANCH":
                end = self.new()
                for branch in arg[1]:
                    self.free.setdefault(self.read(branch, start, backwards, any_case), []).append(end)
            elif kind == "MAX_REPEAT":
                end = self._repeat(*arg, start, backwards, any_case)
            else:
                raise ValueError(f"{kind} isn't supported in a pattern")
            start = end
        return start

    def _repeat(self, least: int, most, part, start: int, backwards: bool, any_case: bool) -> int:
        for _ in range(least):
            start = self.read(part, start, backwards, any_case)
        end = self.new()
        self.free.setdefault(start, []).append(end)
        if str(most) == "MAXREPEAT":
            again = self.new()
            self.free[start].append(again)
            self.free.setdefault(self.read(part, again, backwards, any_case), []).extend([again, end])
        else:
            for _ in range(most - least):
                start = self.read(part, start, backwards, any_case)
                self.free.setdefault(start, []).append(end)
        return end

    def closure(self, states: Sequence[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [x for x in self.free.get(todo.pop(), ()) if x not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)


def _byte_set(kind: str, arg, any_case: bool) -> int:
    if kind == "IN":
        mask, negated = 0, False
        for op, value in arg:
            if str(op) == "NEGATE":
                negated = True
            else:
                low, high = value if str(op) == "RANGE" else (value, value)
                mask |= (1 << (high + 1)) - (1 << low)
    else:
        mask, negated = 1 << arg, kind == "NOT_LITERAL"
    if any_case:
        upper, lower = (((1 << 26) - 1) << ord(c) for c in "Aa")
        mask |= (mask & upper) << 32 | (mask & lower) >> 32
    return ANY & ~mask if negated else mask


class Automaton:
    """A minimal deterministic automaton over several patterns.

    ``steps[state + byte_class]`` is the next state, where states are multiples of the number of byte
    classes, 0 is the start, and states from ``accepting`` on end a match of the patterns whose bits
    ``found[state]`` has. With ``anywhere`` a match may begin at any byte; else only at the first.
    ``backwards`` reads matches from their last byte to their first.
    """

    def __init__(self, patterns: Sequence[bytes], anywhere: bool = True, backwards: bool = False) -> None:
        nfa = _Nondeterministic()
        start = nfa.new()
        ends = {}
        for i, pattern in enumerate(patterns):
            ends[nfa.read(re._parser.parse(pattern), start, backwards)] = 1 << i
        if anywhere:
            nfa.moves.setdefault(start, []).append((ANY, start))
        sets = {m for moves in nfa.moves.values() for m, _ in moves}
        kinds: dict[tuple, int] = {}
        self.classes = bytes(kinds.setdefault(tuple(m >> b & 1 for m in sets), len(kinds)) for b in range(256))
        samples = [self.classes.index(k) for k in range(len(kinds))]

        subsets = {nfa.closure([start]): 0}
        table, found = [], []
        for subset in (order := list(subsets)):  # grows while it is read
            moves = [m for s in subset for m in nfa.moves.get(s, ())]
            row = []
            for byte in samples:
                to = nfa.closure([t for m, t in moves if m >> byte & 1])
                if to not in subsets:
                    subsets[to] = len(subsets)
                    order.append(to)
                row.append(subsets[to])
            table.append(row)
            found.append(sum({ends[s] for s in subset if s in ends}))
        self._minimise(np.array(table), np.array(found))

    def _minimise(self, table: np.ndarray, found: np.ndarray) -> None:
        """Merge the states that no input tells apart, and put those that end a match last."""
        block = np.unique(found, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        first = np.unique(block, return_index=True)[1]
        rank = np.lexsort([first, found[first] > 0])  # the start comes first, as it ends no match
        place = np.argsort(rank)
        width = table.shape[1]
        self.steps = (place[block[table[first[rank]]]] * width).astype(np.int64).ravel()
        self.found = dict(zip((np.arange(len(rank)) * width).tolist(), found[first[rank]].tolist(), strict=True))
        self.accepting = int((found[first] == 0).sum()) * width

    def __len__(self) -> int:
        return len(self.found)
