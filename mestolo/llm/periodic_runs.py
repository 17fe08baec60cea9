"""Stretches of a text that repeat one unit over and over, found and collapsed.

A run is a stretch of words that repeats with some period and can't be
extended. Its last square (the unit twice) can't be moved one word to the
right, so the two suffixes that start at its halves agree on exactly one
period and then part. They lie in the same interval of the LCP table, whose
depth is the period, but on different sides of one of its boundaries.

For every boundary only the suffixes on its smaller side are looked at: the
inverse suffix array tells whether the suffix one depth before or after lies
on the other side. That finds every such square in O(n log n) look-ups, and
rotating it to the left as far as it goes gives the run. The suffix array is
enhanced by its LCP table; no tree is built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Texts are sorted together up to so many bytes; a longer text is sorted alone.
BLOCK_BYTES = 2 << 20
#: Look-ups made at a time.
LOOKUPS = 1 << 21
RUN = "struct<start:bigint,length:bigint,period:bigint>"


class SuffixOrder:
    """Sorted suffixes of several word sequences, none of which matches into another.

    ``levels[k]`` ranks all positions by their first 2**k words; the last
    ranks are all different. Needs about 4 bytes a word for each level.
    """

    def __init__(self, sequences: list[list[bytes]]):
        number = defaultdict(count(1).__next__)
        self.starts = np.concatenate([[0], np.cumsum([len(s) + 1 for s in sequences])]).astype(np.int64)
        words = np.zeros(self.starts[-1], np.int64)  # a zero ends each sequence
        for start, sequence in zip(self.starts, sequences):
            words[start:start + len(sequence)] = np.fromiter(map(number.__getitem__, sequence), np.int64, len(sequence))
        words += np.repeat(np.arange(len(sequences)), np.diff(self.starts)) * (len(number) + 1)
        self.levels: list[np.ndarray] = []
        rank, at, key, length = np.zeros(len(words), np.int32), np.arange(len(words)), words, 0
        while len(at):
            order = np.argsort(key)
            at, key = at[order], key[order]
            group = rank[at]
            places = np.arange(len(at))
            opens = np.concatenate([[True], key[1:] != key[:-1]])
            first_of_group = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), places, 0))
            rank = rank.copy()
            rank[at] = group + np.maximum.accumulate(np.where(opens, places, 0)) - first_of_group
            self.levels.append(rank)
            at = at[~(opens & np.append(opens[1:], True))]
            length = max(1, 2 * length)
            key = rank[at].astype(np.int64) * len(words) + rank[at + length]
        self.inverse = rank
        self.suffixes = np.empty(len(words), np.int64)
        self.suffixes[rank] = np.arange(len(words))
        self.shared = np.zeros(len(words), np.int64)  # words that a suffix shares with the one sorted before it
        a, b, shared = self.suffixes[:-1], self.suffixes[1:], self.shared[1:]
        for k in reversed(range(len(self.levels) - 1)):
            shared += (self.levels[k][a + shared] == self.levels[k][b + shared]).astype(np.int64) << k

    def rotated(self, start: np.ndarray, period: np.ndarray, least: int) -> np.ndarray:
        """How far squares move to the left, not beyond position ``least``."""
        moved = np.zeros(len(start), np.int64)
        for k in reversed(range(len(self.levels) - 1)):
            to = start - moved - (1 << k)
            inside = np.maximum(to, least)
            moved += ((to >= least) & (self.levels[k][inside] == self.levels[k][inside + period])).astype(np.int64) << k
        return moved


def sides(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary of the LCP table, where the suffixes on its left begin and those on its right end."""
    left, right, open_at = [0] * len(shared), [len(shared)] * len(shared), [0]
    shared[0] = -1
    for k in range(1, len(shared)):
        while shared[open_at[-1]] >= shared[k]:
            right[open_at.pop()] = k
        left[k] = open_at[-1]
        open_at.append(k)
    return np.array(left), np.array(right)


def squares(order: SuffixOrder, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of the squares in one sequence that can't move to the right."""
    suffixes, inverse, shared = order.suffixes[start:end], order.inverse, order.shared[start:end]
    left, right = sides(shared.tolist())
    k = np.flatnonzero(shared > 0)
    left, right, depth = left[k], right[k], shared[k]
    on_left = k - left <= right - k
    begin, size = np.where(on_left, left, k), np.where(on_left, k - left, right - k)
    other, other_end = np.where(on_left, k, left) + start, np.where(on_left, right, k) + start
    ends = np.cumsum(size)
    at = 0
    while at < len(k):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - size[at] + LOOKUPS, "right")))
        of = np.repeat(np.arange(at, to), size[at:to])
        member = begin[of] + np.arange(len(of)) - (ends[of] - size[of] - (ends[at] - size[at]))
        for step in (depth[of], -depth[of]):
            here = suffixes[member]
            there = here + step
            found = (there >= start) & (there < end)
            rank = inverse[np.where(found, there, start)]
            found &= (rank >= other[of]) & (rank < other_end[of])
            yield np.minimum(here, there)[found], np.abs(step)[found]
        at = to


def find_runs(sequences: list[list[bytes]], min_length: int, min_exponent: int) -> list[np.ndarray]:
    """For each sequence its runs as rows (start, length, period), by start and then period."""
    order = SuffixOrder(sequences)
    # The suffixes at a run's first and second unit share all of it but one unit.
    needed = min_length - min_length // min_exponent
    longest = np.maximum.reduceat(order.shared, order.starts[:-1]) if sequences else []
    found = [np.empty((0, 3), np.int64)] * len(sequences)
    for i in np.flatnonzero(np.asarray(longest) >= needed):
        begin, end = int(order.starts[i]), int(order.starts[i + 1])
        start, period = (np.concatenate(x) for x in zip(*squares(order, begin, end)))
        stop = start + 2 * period
        start = start - order.rotated(start, period, begin)
        long = stop - start >= np.maximum(min_length, min_exponent * period)
        runs = np.stack([start - begin, stop - start, period], 1)[long]
        # A run is also found under multiples of its period.
        runs = runs[np.lexsort(runs.T[::-1])]
        found[i] = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])] if len(runs) else runs
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that lie in a run after its first unit."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        text = text.as_py() or b""
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text.split())
        size += len(text)
    if block:
        yield block


def periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Add the runs of each text and the text without their repetitions.

    ``runs`` is an array of (start, length, period), counted in words from 0
    and sorted by start and period; a run has at least ``min_length`` words
    and ``min_exponent`` periods. ``collapsed`` has the words that no run
    contains after its first period, joined by single spaces. Words end at
    ASCII white space. A null text counts as empty: no runs, and an empty
    ``collapsed``. Columns of ``docs`` with the names of these two are replaced.
    """

    @arrow_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            found, kept = [], []
            for block in _blocks(batch.cast(pa.binary())):
                for words, rows in zip(block, find_runs(block, min_length, min_exponent)):
                    found.append(rows)
                    kept.append(collapse(words, rows))
            rows = np.concatenate([np.empty((0, 3), np.int64), *found])
            offsets = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(column) for column in rows.T.copy()], fields=list(kind)))
            yield pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    found = docs.withColumn(runs, compute(F.col(text)))
    return found.withColumns({collapsed: F.col(f"{runs}.collapsed"), runs: F.col(f"{runs}.runs")})
