"""Stretches of a text in which a few words repeat over and over.

A run is a longest stretch of words that repeats with some smallest period at
least four times.  Long periods are found on string synchronising sets: at
each scale, a power of two, a position is chosen if the least hash among the
windows that start near it lies at the edge.  The choice depends only on the
words that follow, so a repeated stretch is marked at the same places each
time, but few places are marked.  Two marks in a row with equal context
propose their distance as a period, and the words around decide.

In stretches with a period far below the scale, marks propose only that short
period, which is left to its own scale.  Periods below the smallest scale are
found by comparing every word with the one before it by that distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.llm.batches import add_columns, ragged, split_words

#: Repetitions and words that make a run.
REPEATS, SHORTEST = 4, 6
#: Periods below the smallest scale are compared directly.
FIRST_SCALE = 4
#: Words compared at once.
AT_ONCE = 1 << 20
RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in order."""
    mixed = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def least_of_window(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``values[i] .. values[i + size - 1]`` for each full window."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1:size - 1 + count])


def synchronising_set(windows: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose choice depends only on the 2 * ``scale`` words from there on.

    ``windows`` are hashes of ``scale`` words.  Any ``scale`` positions in a
    row hold a chosen one, unless the words there have a much shorter period.
    """
    least = least_of_window(windows, scale + 1)
    return np.flatnonzero((windows[:len(least)] == least) | (windows[scale:scale + len(least)] == least))


def agreement(words: np.ndarray, at: np.ndarray, period: np.ndarray, way: int, scale: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``way``, equal the one ``period`` later.

    Marks lie so close that a stretch covered by them ends soon after the
    last, so words are compared ``scale`` at a time, and a bounded number at once.
    """
    count, share = np.zeros(len(at), np.int64), max(1, AT_ONCE // scale)
    for first in range(0, len(at), share):
        left = np.arange(first, min(first + share, len(at)))
        while len(left):
            near = (at[left] + way * count[left])[:, None] + way * np.arange(scale)
            later = near + period[left, None]
            inside = (near >= 0) & (later < len(words))
            other = inside & (words[np.where(inside, near, 0)] == words[np.where(inside, later, 0)])
            steps = np.where(other.all(axis=1), scale, np.argmin(other, axis=1))
            count[left] += steps
            left = left[steps == scale]
    return count


def joined(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of one period that touch or overlap, as one."""
    order = np.lexsort((start, period))
    start, stop, period = start[order], stop[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
    last = np.append(first[1:], True)[:len(first)]
    return start[first], stop[last], period[first]


def short_periods(words: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Stretches with a smallest period below the first scale."""
    found = []
    for period in range(1, min(FIRST_SCALE, len(words))):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words[:-period] == words[period:], [0]]).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        long = stop - start + period >= max(SHORTEST, REPEATS * period)
        start, stop = start[long], stop[long]
        # These periods have no divisor but 1, which shows as equal words all through.
        if period > 1:
            uneven = (words[start[:, None] + np.arange(1, period)] != words[start, None]).any(axis=1)
            start, stop = start[uneven], stop[uneven]
        found.append((start, stop, np.full(len(start), period)))
    return found


def long_periods(words: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Stretches with a smallest period from the first scale on, of texts that start at ``offsets``."""
    found, size, scale = [], np.diff(offsets), 1
    hashes = combined(words.astype(np.uint64), np.zeros(1, np.uint64))
    place = np.arange(len(words))
    while True:
        # A run with a period of this scale needs a text of four times the scale.
        if scale >= FIRST_SCALE:
            enough = size >= REPEATS * scale
            if not enough.any():
                return found
            if not enough.all():
                held = ragged(np.concatenate([[0], np.cumsum(size)])[:-1][enough], size[enough])
                hashes, place, size = hashes[held], place[held], size[enough]
        # Windows past the last text's end hold that end, so each is unlike all others.
        twice = combined(hashes, np.concatenate([hashes[scale:], np.arange(min(scale, len(hashes)), dtype=np.uint64)]))
        if scale >= FIRST_SCALE:
            marks = synchronising_set(hashes, scale)
            marks = marks[np.argsort(twice[marks], kind="stable")]
            gap = np.diff(marks)
            near = np.flatnonzero((twice[marks[1:]] == twice[marks[:-1]]) & (gap >= scale) & (gap < 2 * scale))
            start = place[marks[near]]
            start, stop, period = joined(start, start + 2 * scale, gap[near])
            start = start - agreement(words, start - 1, period, -1, scale)
            stop = stop + agreement(words, stop, period, 1, scale)
            long = stop - start >= (REPEATS - 1) * period
            found.append(tuple(np.unique(np.stack([start[long], stop[long], period[long]]), axis=1)))
        hashes, scale = twice, 2 * scale


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs, by start and then period.

    ``words`` are codes of 0 or more; a text ends with a code that occurs nowhere else.
    """
    none = (np.zeros(0, np.int64),) * 3
    start, stop, period = (np.concatenate(x) for x in zip(none, *short_periods(words), *long_periods(words, offsets), strict=True))
    order = np.lexsort((period, start))
    return start[order], (stop - start + period)[order], period[order]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period of every run.
    ``collapsed`` is the text with each run cut to its first repetition, and
    single blanks between words.  Words lie between ASCII white space.  A null
    text, or one without words, has no runs and an empty ``collapsed``.
    Columns of these names are replaced.
    """
    def work(texts: pa.Array) -> list:
        offsets, codes, distinct = split_words(texts)
        rows = len(texts)
        # A code of its own ends each text, so nothing repeats across two.
        words = np.insert(codes.astype(np.int64), offsets[1:], len(distinct) + np.arange(rows))
        borders = offsets + np.arange(rows + 1)
        start, length, period = find_runs(words, borders)
        owner = np.searchsorted(borders, start, side="right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        kept[borders[1:] - 1] = False
        ends = np.concatenate([[0], np.cumsum(kept)])[borders]
        lists = pa.LargeListArray.from_arrays(pa.array(ends), distinct.take(pa.array(words[kept])))
        runs = pa.StructArray.from_arrays([pa.array(start - borders[owner]), pa.array(length), pa.array(period)], fields=list(RUN_TYPE))
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), runs),
                pc.binary_join(lists, " ").cast(pa.string())]

    return add_columns(docs, [text], [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], lambda: work)


RUN_TYPE = pa.struct([(f.name, pa.int64()) for f in RUN])
