"""Suffix sorting by induction, with queues that move to disk when they grow.

A suffix is placed by its first symbol and the place of the suffix after it. So it is enough to sort
the suffixes at local minima of the text; one sweep upwards and one downwards induce all others. The
minima are sorted in the same way: their stretches get names by a first pair of sweeps, and the text of
names, at most half as long, is sorted by recursion. The queues carry each suffix with the number of
symbols it shares with the one before it, and that number is induced too.

Memory holds the text and the suffixes of one first symbol; the queues of all others lie in Spark's
scratch space once they exceed ``QUEUE_BYTES``. They belong to one task attempt and vanish with it.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import pairwise

import numpy as np

QUEUE_BYTES = 64 << 20
# Texts of names up to this length are sorted in memory instead of by another recursion.
NAMES_IN_MEMORY = 4_000_000
# Stands for "equal as far as known" among shared lengths; more than any text's length.
EQUAL = 2**30

Suffixes = tuple[np.ndarray, np.ndarray]


class SuffixQueue:
    """A priority queue of suffixes: by first symbol, then in order of arrival."""

    def __init__(self) -> None:
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self._file = tempfile.SpooledTemporaryFile(QUEUE_BYTES, dir=scratch or None)
        self._blocks: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._end = 0

    def close(self) -> None:
        self._file.close()

    def push(self, symbols: np.ndarray, at: np.ndarray, shared: np.ndarray) -> None:
        """Add suffixes that are grouped by their first symbols."""
        self._file.seek(self._end)
        self._file.write(np.stack([at, shared], axis=1).astype(np.int32).tobytes())
        cuts = np.flatnonzero(np.diff(symbols.astype(np.int64), prepend=-1, append=-1)).tolist() if len(at) else []
        for first, last in pairwise(cuts):
            self._blocks[int(symbols[first])].append((self._end + 8 * first, 8 * (last - first)))
        self._end += 8 * len(at)

    def pop(self, symbol: int) -> Suffixes:
        """All suffixes that start with ``symbol``; the first shares nothing with one before it."""
        parts = []
        for start, size in self._blocks.pop(symbol, []):
            self._file.seek(start)
            parts.append(self._file.read(size))
        at, shared = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2).T.copy()
        shared[:1] = 0
        return at, shared


def _lowest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low]`` to ``values[high]`` for each pair of bounds."""
    out = np.empty(len(low), values.dtype)
    level = np.frexp(high - low + 1)[1] - 1
    for i in range(int(level.max(initial=-1)) + 1):
        asked = np.flatnonzero(level == i)
        out[asked] = np.minimum(values[low[asked]], values[high[asked] + 1 - 2**i])
        values = np.minimum(values[:-2**i], values[2**i:])
    return out


def _run_length(text: np.ndarray, at: int) -> int:
    end = at + 1
    while end < len(text) and text[end] == text[at]:
        end += 1
    return end - at


def _sweep(text: np.ndarray, symbols: list[int], known: Callable[[int], Suffixes], up: bool) -> Iterator[tuple[int, int, Suffixes]]:
    """Induce suffixes from ``known`` ones, symbol by symbol.

    Yields each symbol, how many of its suffixes were induced, and these followed by the known ones.
    """
    with closing(SuffixQueue()) as queue:
        if up:
            queue.push(text[-1:], np.array([len(text) - 1]), np.zeros(1, np.int32))
        for symbol in symbols:
            at, shared = queue.pop(symbol)
            rounds = [(at, shared)]
            while len(at):
                # Preceded by the same symbol: one repetition more, so they follow all of this round.
                chosen = np.flatnonzero((text[at - 1] == symbol) & (at > 0))
                if not len(chosen):
                    break
                lower = np.append(chosen[0], chosen[:-1] + 1)
                at, shared = at[chosen] - 1, 1 + _lowest(shared, lower, chosen)
                shared[0] = len(rounds)
                rounds.append((at, shared))
            others, among = known(symbol)
            induced = sum(len(r[0]) for r in rounds)
            if induced and len(others):
                among[0] = min(len(rounds), _run_length(text, int(others[0])))
            at = np.concatenate([*(r[0] for r in rounds), others])
            shared = np.concatenate([*(r[1] for r in rounds), among])
            before = text[at - 1]
            chosen = np.flatnonzero(((before > symbol) if up else (before < symbol)) & (at > 0))
            chosen = chosen[np.argsort(before[chosen], kind="stable")]
            before = before[chosen]
            same = np.flatnonzero(before[1:] == before[:-1]) + 1
            common = np.ones(len(chosen), np.int32)
            common[same] = np.minimum(1 + _lowest(shared, chosen[same - 1] + 1, chosen[same]), EQUAL)
            queue.push(before, at[chosen] - 1, common)
            yield symbol, induced, (at, shared)


def _induced(text: np.ndarray, minima: np.ndarray, shared: np.ndarray) -> Iterator[Suffixes]:
    """All suffixes from last to first, given those at local minima from first to last."""
    symbols = np.flatnonzero(np.bincount(text)).tolist()
    with closing(SuffixQueue()) as seeds, closing(SuffixQueue()) as falling:
        seeds.push(text[minima], minima, shared)
        for symbol, n, (at, common) in _sweep(text, symbols, seeds.pop, True):
            falling.push(np.full(n, symbol), at[:n], common[:n])

        def backwards(symbol: int) -> Suffixes:
            at, common = falling.pop(symbol)
            return at[::-1], np.append(common[:1], common[:0:-1])

        for _, _, found in _sweep(text, symbols[::-1], backwards, False):
            yield found


def _sorted_in_memory(names: np.ndarray) -> Suffixes:
    """Suffixes from first to last, by prefixes of doubling length.

    A suffix's rank is the first place of those that begin alike; places that are settled stay.
    """
    n = len(names)
    order, key, rank = np.argsort(names, kind="stable"), np.sort(names), np.empty(n, np.int32)
    places, ranks = np.arange(n), []
    while len(places):
        new = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[order[places]] = first
        ranks.append(rank.copy())
        places = places[~(new & np.append(new[1:], True))]
        at, size = order[places], 2 ** (len(ranks) - 1)
        after = np.where(at + size < n, rank[np.minimum(at + size, n - 1)] + 1, 0)
        key = rank[at].astype(np.int64) * (n + 1) + after
        sorting = np.argsort(key)
        order[places], key = at[sorting], key[sorting]
    shared = np.zeros(n, np.int64)
    for i in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.maximum(a, b) < n
        same = inside & (ranks[i][np.where(inside, a, 0)] == ranks[i][np.where(inside, b, 0)])
        shared[1:] += same * 2**i
    return order, shared


def _sorted_minima(text: np.ndarray, names_in_memory: int) -> Suffixes:
    """The suffixes at local minima from first to last."""
    starts = np.flatnonzero(text[1:] != text[:-1]) + 1
    ends = np.append(starts[1:], len(text))[:len(starts)]
    is_minimum = (text[starts - 1] > text[starts]) & (ends < len(text)) & (text[np.minimum(ends, len(text) - 1)] > text[starts])
    minima, runs = starts[is_minimum], (ends - starts)[is_minimum]
    if not len(minima):
        return minima, minima
    order = np.lexsort((-runs, text[minima]))
    at, runs = minima[order], runs[order]
    shared = np.append(0, np.where(text[at[1:]] != text[at[:-1]], 0, np.where(runs[1:] == runs[:-1], EQUAL, runs[1:])))
    wanted = np.zeros(len(text), bool)
    wanted[minima] = True
    parts = []
    for at, common in _induced(text, at, shared):
        chosen = np.flatnonzero(wanted[at])
        if len(chosen):
            among = _lowest(common, np.append(0, chosen[:-1] + 1), chosen)
            parts.append((at[chosen], among))
    at = np.concatenate([p[0] for p in parts])[::-1]
    shared = np.append(0, np.concatenate([p[1] for p in parts])[:0:-1])
    name = np.cumsum(shared < EQUAL) - 1
    if name[-1] + 1 == len(at):
        return at, shared
    named = np.empty(len(text), np.int32)
    named[at] = name
    names = named[minima]
    if len(names) <= names_in_memory:
        order, equal = _sorted_in_memory(names)
    else:
        order, equal = sorted_suffixes(names, names_in_memory)
    a, b = order[:-1] + equal[1:], order[1:] + equal[1:]
    between = _lowest(shared[shared < EQUAL], names[a] + 1, names[b])
    return minima[order], np.append(0, minima[b] - minima[order[1:]] + between)


def suffixes_from_last(text: np.ndarray, names_in_memory: int = NAMES_IN_MEMORY) -> Iterator[Suffixes]:
    """Positions of all suffixes of ``text`` (integers from 0) from last to first, in parts.

    With each comes the number of symbols it shares with the one before it. An empty text has none.
    """
    if len(text):
        yield from _induced(text, *_sorted_minima(text, names_in_memory))


def sorted_suffixes(text: np.ndarray, names_in_memory: int = NAMES_IN_MEMORY) -> Suffixes:
    """The suffix array of ``text``, and what each suffix shares with the one before it."""
    parts = list(suffixes_from_last(text, names_in_memory))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, shared = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(2))
    return at[::-1], np.append(0, shared[:0:-1])
