"""Finds stretches of a text that repeat the same few words over and over, and collapses them.

A run is a longest stretch of words in which words ``period`` apart are equal, with at
least four periods. The words of many texts are compressed together into a grammar:
repeats of one symbol become a block, then neighbours become pairs, and so on until no
symbol is left twice. Equal stretches get equal symbols, so the grammar tells how far two
places agree in a number of steps that grows with the logarithm of the text.

A run with four periods covers a point of every grid with a mesh of three periods. For
each possible period only these points are extended, about n log n / 3 for n words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Periods and words that a run has at least. The grid relies on four periods.
LEAST_PERIODS, LEAST_WORDS = 4, 6
# Words, and points of grids, that a task handles at once; a longer text is handled alone.
WORDS_AT_ONCE, POINTS_AT_ONCE = 400_000, 2_000_000

RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass
class Level:
    """Symbols of one level; ``parent`` and ``first`` tie them to the level above.

    ``parent`` holds for each place the place above that covers it, ``first`` for each
    place above where it begins here, with the end as last entry.
    """
    symbols: np.ndarray
    parent: np.ndarray | None = None
    first: np.ndarray | None = None
    blocks: bool = False

    def mirrored(self) -> Level:
        if self.parent is None:
            return Level(self.symbols[::-1])
        return Level(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1],
                     len(self.symbols) - self.first[::-1], self.blocks)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Levels of a sequence of numbers from 0; the symbols of the last one all differ."""
    levels, sides = [Level(symbols)], np.random.default_rng(0)
    distinct = int(symbols.max(initial=-1)) + 1
    while distinct < len(symbols):
        fresh = np.r_[True, symbols[1:] != symbols[:-1]]
        blocks = not fresh.all()
        if not blocks:
            # A symbol of the left side takes in a right one that follows it.
            right = sides.integers(0, 2, distinct, dtype=np.int8).astype(bool)[symbols]
            fresh[1:] = right[:-1] | ~right[1:]
            if fresh.all():
                continue
        starts = np.flatnonzero(fresh)
        first = np.r_[starts, len(symbols)]
        lengths = np.diff(first)
        second = lengths if blocks else np.where(lengths == 2, symbols[first[1:] - 1] + 1, 0)
        levels[-1].parent, levels[-1].first, levels[-1].blocks = np.cumsum(fresh) - 1, first, blocks
        names, symbols = np.unique(symbols[starts] * (max(distinct, len(symbols)) + 1) + second, return_inverse=True)
        distinct = len(names)
        levels.append(Level(symbols))
    return levels


def common_lengths(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols agree from each place of ``one`` and the different place of ``other`` on.

    The sequence must end in a symbol that occurs nowhere else.
    """
    a, b = one.copy(), other.copy()
    differ_at, going = np.zeros(len(a), np.int64), np.arange(len(a))
    for height, level in enumerate(levels):
        x, y = a[going], b[going]
        same = level.symbols[x] == level.symbols[y]
        differ_at[going[~same]] = height
        going, x, y = going[same], x[same], y[same]
        if not len(going):
            break
        # Places inside a symbol of the next level first move to its end. Only blocks can
        # end at different distances, and what follows the shorter one differs.
        up_x, up_y = level.parent[x], level.parent[y]
        inside = (level.first[up_x] != x) | (level.first[up_y] != y)
        left_x, left_y = level.first[up_x + 1] - x, level.first[up_y + 1] - y
        step = np.where(inside, np.minimum(left_x, left_y), 0)
        x, y = x + step, y + step
        ended = inside & (left_x != left_y)
        a[going], b[going] = np.where(ended, x, level.parent[x]), np.where(ended, y, level.parent[y])
        differ_at[going[ended]] = height
        going = going[~ended]
    for height in range(int(differ_at.max(initial=0)), 0, -1):
        level, down = levels[height - 1], np.flatnonzero(differ_at >= height)
        up_x, up_y = a[down], b[down]
        x, y = level.first[up_x], level.first[up_y]
        shared = np.minimum(level.first[up_x + 1] - x, level.first[up_y + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], shared, 0)
        a[down], b[down] = x + step, y + step
    return a - one


def grid_points(offsets: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try: for each text and period, every third period's place."""
    most = np.where(lengths >= LEAST_WORDS, lengths // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    mesh = (LEAST_PERIODS - 1) * period
    points = -(-(lengths[text] - period) // mesh)
    slices = np.cumsum(points) // POINTS_AT_ONCE
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(slices)) + 1):
        n = points[part]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(offsets[text[part]], n) + number * np.repeat(mesh[part], n), np.repeat(period[part], n)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, a given list of words, its runs as rows of start, length and period.

    Rows are ordered by start, then period.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # the next number for each new word
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(lengths + 1) - lengths
    # Texts stand between symbols that occur once, so nothing agrees across their ends.
    symbols = np.empty(int(lengths.sum()) + len(texts) + 1, np.int64)
    for words, offset in zip(texts, offsets, strict=True):
        symbols[offset:offset + len(words)] = list(map(numbers.__getitem__, words))
    symbols[np.r_[0, offsets + lengths]] = len(numbers) + np.arange(len(texts) + 1)
    levels, found = None, [np.empty((0, 3), np.int64)]
    for place, period in grid_points(offsets, lengths):
        hit = symbols[place] == symbols[place + period]
        place, period = place[hit], period[hit]
        if not len(place):
            continue
        if levels is None:
            levels = grammar(symbols)
            mirrored = [level.mirrored() for level in levels]
        end = place + period + common_lengths(levels, place, place + period)
        back = len(symbols) - place
        start = place - common_lengths(mirrored, back, back - period)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, end - start, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch is also found by multiples of its smallest period.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], offsets)
    return [part - [offset, 0, 0] for part, offset in zip(np.split(runs, cuts)[1:], offsets, strict=True)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run holds after its first period, joined by spaces."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``runs`` of every text and the text ``collapsed`` to one period of each.

    ``runs`` is a list of ``start`` (a word's number from 0), ``length`` and smallest
    ``period``, ordered by start, then period. Words are separated by ASCII white space.
    One row per row, whatever its key; a null or empty text has no runs and collapses to ''.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, held, begin = [], 0, 0
            for i, content in enumerate(batch.column(1)):
                waiting.append((content.as_py() or b"").split())
                held += len(waiting[-1])
                if held >= WORDS_AT_ONCE or i + 1 == len(batch):
                    runs = runs_of(waiting)
                    rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in x.tolist()] for x in runs]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[begin:i + 1], pa.array(rows, RUNS_TYPE),
                         pa.array([collapsed(w, r) for w, r in zip(waiting, runs, strict=True)], pa.binary())],
                        names=["key", "runs", "collapsed"])
                    waiting, held, begin = [], 0, i + 1

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        find, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed"))
