"""Periodic runs of words, by internal pattern matching.

A stretch that repeats one phrase over and over holds an aligned block of a
power of two words, at least as long as the phrase, that occurs again one
phrase later or earlier. So each block asks for its nearest occurrences in the
neighbouring windows of its own length; their distance is a candidate period.
A suffix array puts all occurrences of a block side by side, and a wavelet tree
over it finds the nearest position among them. Each candidate is then followed
in both directions, word by word, as far as its period holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.memory import returns_memory

WORD = re.compile(r"[^ \t-\r]+")
#: Words searched together; a longer text is searched on its own.
TOGETHER = 200_000


class WaveletTree:
    """Order queries on any section of a sequence of positions, for many sections at once."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels, values = [], values.astype(np.int64)
        for bit in reversed(range(max(1, int(limit).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of set bits in front of each place."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & below)

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries from ``low`` up to ``high`` are below each value."""
        count = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, low), self._ones(words, before, high)
            right = (value >> bit & 1).astype(bool)
            count += np.where(right, high - low - (b - a), 0)
            low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
        return count

    def ordered(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The entry of the given rank, from 0, among those from ``low`` up to ``high``."""
        found = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, low), self._ones(words, before, high)
            left = high - low - (b - a)
            right = rank >= left
            found |= right.astype(np.int64) << bit
            rank = np.where(right, rank - left, rank)
            low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
        return found


def sorted_suffixes(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffix array, sorted as far as blocks need, and the repeated aligned blocks of 2, 4, 8... words.

    Only suffixes whose first two words occur again are in the array. Each level
    is (first word of each block, where its occurrences begin in the array, and where they end).
    """
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    rank = np.unique(rank[:-1] * (n + 1) + rank[1:], return_inverse=True)[1].astype(np.int64)
    places = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    # Suffixes that begin alike share a rank: the number of suffixes in the array before them.
    order = places[np.argsort(rank[places], kind="stable")]
    key, width, blocks = rank[order], 2, []
    rank = np.full(n + 1, -1, np.int64)  # -1 for suffixes whose beginning is unique, or that are too short
    while len(order):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(order)))
        group = np.cumsum(new) - 1
        rank[order] = first[group]
        again = size[group] > 1
        aligned = again & (order % width == 0)
        blocks.append((order[aligned], first[group][aligned], (first + size)[group][aligned]))
        if width > longest or not again.any():
            break
        # Sort each group that is still undecided by what follows its first words.
        at = np.flatnonzero(again)
        behind = order[at] + width
        follow = np.where(behind < n, rank[np.minimum(behind, n)], -1)
        # Unique continuations differ from each other.
        follow = np.where(follow < 0, -1 - order[at], follow)
        placed = np.lexsort((follow, first[group][at]))
        order[at] = order[at][placed]
        key = first[group].copy()
        step = np.concatenate([[False], (follow[placed][1:] != follow[placed][:-1]) & (key[at][1:] == key[at][:-1])])
        # Later parts of a group get a key of their own; keys only need to differ between neighbours.
        key[at] = key[at] + (np.cumsum(step) * (len(order) + 1))
        width *= 2
    return order, blocks


def candidates(codes: np.ndarray, longest: int) -> np.ndarray:
    """Pairs (position, period) at which a block of words repeats one period later."""
    if len(codes) < 6:
        return np.zeros((0, 2), np.int64)
    suffixes, levels = sorted_suffixes(codes, longest)
    tree, found = WaveletTree(suffixes, len(codes)) if len(suffixes) else None, []
    for level, (start, low, high) in enumerate(levels):
        width = 2 << level
        if not len(start):
            continue
        own = tree.smaller(low, high, start)
        later, earlier = own + 1 < high - low, own > 0
        after = tree.ordered(low[later], high[later], own[later] + 1) - start[later]
        back = start[earlier] - tree.ordered(low[earlier], high[earlier], own[earlier] - 1)
        for at, period in ((start[later], after), (start[earlier] - back, back)):
            near = period <= width
            found.append(np.stack([at[near], period[near]], axis=1))
    return np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)


def agreeing(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal the word one period later."""
    total, length = 0, 16
    while True:
        if step > 0:
            part = codes[at + total:at + total + length]
            same = part[:max(0, len(codes) - period - at - total)] == codes[at + total + period:at + total + period + length]
        else:
            begin = max(0, at - total - length + 1)
            same = (codes[begin:at - total + 1] == codes[begin + period:at - total + 1 + period])[::-1]
        if not same.all():
            return total + int(same.argmin())
        total += len(same)
        if len(same) < length:
            return total
        length *= 4


def find_runs(codes: np.ndarray, longest: int | None = None, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All periodic runs of a sequence, as (start, length, period), by start and period.

    A run repeats at least ``repeats`` times, 4 or more, and is ``shortest``
    words long or more, 6 at least. ``longest`` bounds the periods that can occur.
    """
    longest = len(codes) // repeats if longest is None else longest
    runs, reached = set(), {}
    for at, period in candidates(codes, longest).tolist():
        if reached.get(period, -1) > at:
            continue
        forward = agreeing(codes, at, period, 1)
        start = at - agreeing(codes, at - 1, period, -1) if at else 0
        reached[period] = at + forward
        length = at + forward + period - start
        if length >= max(shortest, repeats * period):
            runs.add((start, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[str]], repeats: int = 4, shortest: int = 6) -> list[list[tuple[int, int, int]]]:
    """The periodic runs of each list of words; all lists are searched at once."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    codes = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    # Words of different texts never count as equal.
    codes = np.repeat(np.arange(len(texts)), sizes) * (codes.max(initial=0) + 1) + codes
    out = [[] for _ in texts]
    for start, length, period in find_runs(codes, int(sizes.max(initial=0)) // repeats, repeats, shortest):
        k = int(np.searchsorted(ends, start, "right"))
        out[k].append((start - int(ends[k] - sizes[k]), length, period))
    return out


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with only the first period of each run."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Find phrases that are repeated over and over, and cut each down to its first occurrence.

    Words are what white space separates. A run is a stretch whose words equal
    those one period earlier, with the smallest such period, that can't be made
    longer; it has at least ``repeats`` periods and ``shortest`` words (4 and 6 at least).

    ``docs`` needs doc_id and text; other columns are left out. Returns for
    every row doc_id, runs (start, length and period in words, by start, then
    period) and collapsed (the words left, joined by one space). A null or
    blank text has no runs and gives an empty string; repeated rows give repeated
    results. An empty table gives an empty result.
    """
    if repeats < 4 or shortest < 6:
        raise ValueError("runs need at least 4 repeats and 6 words to be found in all cases")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

        def searched() -> pa.RecordBatch:
            runs = runs_of_texts(held, repeats, shortest)
            named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of_text] for of_text in runs]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(named, span), pa.array(map(collapse, held, runs), pa.string())],
                ["doc_id", "runs", "collapsed"])

        keys, held, size = [], [], 0
        for b in batches:
            for key, text in zip(b.column("doc_id"), b.column("text"), strict=True):
                words = WORD.findall(text.as_py() or "")
                if held and size + len(words) > TOGETHER:
                    yield searched()
                    keys, held, size = [], [], 0
                keys.append(key.as_py())
                held.append(words)
                size += len(words)
        if held:
            yield searched()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


ship_by_value(__name__)
