"""Periodic runs of words: text that repeats itself back to back.

A run is a stretch of consecutive words in which every word equals the one a
period before it, too long to be chance, and which no neighbouring word
continues. A run that starts at ``s`` with smallest period ``q`` shows up as a
maximal pair: the words from ``s`` and those from ``s + q`` agree until the run
ends, the words before them differ, and so do the words after them. So runs are
read off the pairs themselves and never extended word by word:

1. A text's suffixes are sorted, and the common length of neighbours is found.
2. The tree of their LCP intervals is walked bottom-up. An interval holds the
   places where one stretch of words occurs, each with the class of the word to
   its left.
3. When two children of an interval meet, places next to each other are a
   maximal pair if their classes differ. The pair is a run if its distance is
   small enough against the common length.

Only neighbouring places are compared: were the same words to start between the
two places of a run, the run would have a smaller period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.words import Words, run_hashes, split_words

_BASE = np.uint64(0xD1342543DE82EF95)


def shortest_repeat(min_length: int, min_periods: int) -> int:
    """The fewest words that the two places of any run have in common."""
    return min(max(min_length, min_periods * q) - q for q in range(1, min_length + 1))


def _repetitive_rows(words: Words, length: int) -> np.ndarray:
    """Rows in which some ``length`` consecutive words occur twice."""
    grams = run_hashes(words.hash, length)
    row = words.row[:len(grams)]
    whole = row == words.row[length - 1:]
    grams, row = grams[whole], row[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    return np.unique(row[1:][(grams[1:] == grams[:-1]) & (row[1:] == row[:-1])])


def _suffix_order(row: np.ndarray, word: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Positions ordered by row and then by the words that follow, by prefix doubling."""
    n = len(word)
    rank = np.empty(n, np.int64)
    opened, keys, size = np.arange(n), (word, row), 1
    while len(opened):
        order = np.lexsort(keys)
        opened, keys = opened[order], [k[order] for k in keys]
        fresh = np.ones(len(opened), bool)
        fresh[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        heads = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        if size == 1:
            base = heads[group]
        else:
            # Within its old group, a new group starts as many places later as it has members before it.
            old = keys[1]
            first = np.ones(len(old), bool)
            first[1:] = old[1:] != old[:-1]
            start = np.flatnonzero(first)[np.cumsum(first) - 1]
            base = old + heads[group] - start
        rank[opened] = base
        shared = np.diff(np.append(heads, len(opened)))[group] > 1
        opened = opened[shared]
        later = opened + size
        follow = np.where(later < end[opened], rank[np.minimum(later, n - 1)], -1)
        keys = (follow, rank[opened])
        size *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def _common_lengths(order: np.ndarray, row: np.ndarray, word: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order`` (0 across rows)."""
    powers = np.cumprod(np.full(len(word), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word * powers)])
    a, b = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])
    room = np.where(row[a] == row[b], end[b] - b, 0)
    shift = powers[b - a - 1] if len(a) else powers[:0]
    common = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        longer = common + (1 << bit)
        tried = np.flatnonzero(longer <= room)
        i, j, size = a[tried], b[tried], longer[tried]
        same = (sums[i + size] - sums[i]) * shift[tried] == sums[j + size] - sums[j]
        common[tried[same]] = size[same]
    return common


class _Pairs:
    """Collects the runs while the interval tree is walked."""

    def __init__(self, left: list[int], min_length: int, min_periods: int):
        self.left, self.min_length, self.min_periods = left, min_length, min_periods
        self.periods: dict[tuple[int, int], int] = {}

    def _meet(self, i: int, j: int, common: int) -> None:
        period = j - i
        length = period + common
        if length >= self.min_periods * period and length >= self.min_length and self.left[i] != self.left[j]:
            self.periods[i, length] = min(period, self.periods.get((i, length), period))

    def merge(self, a: list[int], b: list[int], common: int) -> list[int]:
        """Both children's places in order; looks up the smaller child's neighbours in the larger one."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for place in small:
            k = bisect_left(large, place)
            if k:
                self._meet(large[k - 1], place, common)
            if k < len(large):
                self._meet(place, large[k], common)
        if len(small) * 16 < len(large):
            for place in small:
                large.insert(bisect_left(large, place), place)
            return large
        large.extend(small)
        large.sort()
        return large


def _walk(order: np.ndarray, common: np.ndarray, shortest: int, pairs: _Pairs) -> None:
    """Bottom-up over the LCP intervals that share at least ``shortest`` words."""
    deep = common >= shortest
    wanted = np.zeros(len(order), bool)
    wanted[1:] |= deep
    wanted[:-1] |= deep
    depths = np.concatenate([[0], np.where(deep, common, 0)])[wanted].tolist()
    stack: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, depth in zip(order[wanted].tolist(), depths):
        while stack and stack[-1][0] >= depth:
            above, earlier = stack.pop()
            current = pairs.merge(earlier, current, above)
        if depth:
            stack.append((depth, current))
        current = [place]
    while stack:
        above, earlier = stack.pop()
        current = pairs.merge(earlier, current, above)


def find_runs(words: Words, min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """``(row, start, length, period)`` of every run, by row, start and period; starts count from the row's first word."""
    none = np.zeros((0, 4), np.int64)
    shortest = shortest_repeat(min_length, min_periods)
    rows = _repetitive_rows(words, shortest) if len(words.row) > shortest else none[:, 0]
    if not len(rows):
        return none
    bounds = words.first
    used = np.isin(words.row, rows)
    row, word = words.row[used], words.hash[used]
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    end = np.repeat(ends, sizes)
    order = _suffix_order(row, word, end)
    common = _common_lengths(order, row, word, end)
    # The first word of a row has a class of its own.
    left = np.empty(len(word), np.int64)
    left[1:] = word.view(np.int64)[:-1]
    left = left.tolist()
    firsts = ends - sizes
    for first in firsts.tolist():
        left[first] = None
    pairs = _Pairs(left, min_length, min_periods)
    _walk(order, common, shortest, pairs)
    if not pairs.periods:
        return none
    runs = np.array([(i, length, period) for (i, length), period in pairs.periods.items()], np.int64)
    which = np.searchsorted(ends, runs[:, 0], "right")
    runs = np.column_stack([rows[which], runs[:, 0] - firsts[which], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> Iterator[str]:
    """Each row's words, joined by one space, without what a run repeats after its first period."""
    bounds = words.first
    start = bounds[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0
    cut_rows = set(runs[:, 0].tolist())
    for row in range(words.n_rows):
        lo, hi = int(bounds[row]), int(bounds[row + 1])
        if lo == hi:
            yield ""
        elif row in cut_rows:
            yield b" ".join(words.text(i) for i in (lo + np.flatnonzero(kept[lo:hi])).tolist()).decode()
        else:
            yield b" ".join(words.data[words.start[lo]:words.end[hi - 1]].tobytes().split()).decode()


RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to one period.

    Words lie between ASCII white space. A run has at least ``min_length``
    words and ``min_periods`` periods. Returns ``doc_id``, ``n_words``, ``runs``
    (word number of the start, length and smallest period, by start, then
    period) and ``collapsed``: the words left when each run keeps its first
    period only, joined by one space. NULL and empty texts have no words, no
    runs and an empty ``collapsed``. Rows are handled one by one, so repeated
    ids give repeated rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column(1)):
                runs = find_runs(words, min_length, min_periods)
                offsets = np.searchsorted(runs[:, 0], np.arange(words.n_rows + 1)).astype(np.int32)
                fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.record_batch([
                    batch.column(0).slice(first, words.n_rows), pa.array(np.diff(words.first)),
                    lists.cast(_ARROW_RUNS), pa.array(_collapsed(words, runs), pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, runs {RUNS_TYPE}, collapsed string")
