"""Find benchmark items inside training documents with suffix arrays over the documents.

Each task cuts its documents into shards of a few megabytes and builds a suffix
array of every shard's words. Each suffix of each benchmark item is looked up by
binary search; neighbouring hits on one item merge into the longest verbatim
match. Words that no item has can't be part of a match, so only runs of item
words long enough for the shortest window enter the array.

Items are broadcast in blocks of limited size. Documents pass through one step
per block, without a shuffle, and are written between two blocks. Only one
block is in memory at a time, so benchmarks of any size are covered whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import ALPHANUMERIC, split_words
from roadlens.sources.sinks import written

BLOCK_BYTES = 16 << 20
MATCHES = "array<struct<item_id:string,start:int,words:int>>"


@dataclass
class ItemIndex:
    """The words of a block of items as numbers, and the suffixes to look up."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its index plus one
    item_ids: list[str | None]
    item: np.ndarray  # per suffix: which item,
    start: np.ndarray  # where it starts in the item,
    size: np.ndarray  # how many words must match,
    words: np.ndarray  # and those words, padded with -1

    @property
    def shortest(self) -> int:
        return int(self.size.min(initial=1 << 30))


def index_items(item_ids: Sequence, texts: Sequence[str | None], window: int) -> ItemIndex:
    """Index every suffix of at least ``window`` words; shorter items are one suffix each."""
    hashes, item, start, size = [np.zeros(0, np.uint64)], [], [], []
    at = 0
    for first, words in split_words(pa.array(texts, pa.string()), ALPHANUMERIC):
        hashes.append(words.hash)
        bounds = words.first
        for row in range(words.n_rows):
            n = int(bounds[row + 1] - bounds[row])
            for i in range(max(n - window, 0) + 1 if n else 0):
                item.append(first + row)
                start.append((i, at + int(bounds[row]) + i))
                size.append(min(n, window))
        at += len(words.hash)
    hashes = np.concatenate(hashes)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    size = np.array(size, np.int64)
    where = np.array(start, np.int64).reshape(-1, 2)
    take = where[:, 1:] + np.arange(window)
    padded = np.append(numbers + 1, np.full(window, -1))
    words = np.where(np.arange(window) < size[:, None], padded[take], -1)
    return ItemIndex(vocabulary, [None if i is None else str(i) for i in item_ids], np.array(item, np.int64), where[:, 0], size, words)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by the ``depth`` or more words that follow, by prefix doubling."""
    rank, done = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1, 1
    order = np.argsort(rank, kind="stable")
    while done < depth and len(words):
        after = np.zeros_like(rank)
        after[:-done or None] = rank[done:]
        key = rank * (len(words) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.ones(len(words), np.int64)
        steps[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(steps)
        done *= 2
    return order


def _search(words: np.ndarray, order: np.ndarray, index: ItemIndex, past_equal: bool) -> np.ndarray:
    """For each item suffix, the first place in ``order`` not before it (or past those that match)."""
    low, high = np.zeros(len(index.size), np.int64), np.full(len(index.size), len(order), np.int64)
    reach = np.arange(index.words.shape[1])
    padded = np.append(words, np.zeros(len(reach), np.int64))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = padded[order[np.minimum(middle, len(order) - 1)][:, None] + reach]
        differs = (here != index.words) & (index.words >= 0)
        at = differs.argmax(axis=1)[:, None]
        sign = np.sign(np.take_along_axis(here, at, 1) - np.take_along_axis(index.words, at, 1))[:, 0]
        sign[~differs.any(axis=1)] = 0
        before = (sign < 0) | (past_equal & (sign == 0))
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def find_matches(hashes: np.ndarray, row: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Longest verbatim matches in one shard, as rows of (first word, words, item)."""
    none = np.zeros((0, 3), np.int64)
    if not len(index.size) or not len(hashes):
        return none
    number = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
    known = index.vocabulary[number] == hashes
    # Runs of item words within one document, as [start, end).
    cut = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (known[1:] != known[:-1])))
    ends = np.append(cut[1:], len(row))
    long = known[cut] & (ends - cut >= index.shortest)
    cut, ends = cut[long], ends[long]
    if not len(cut):
        return none
    # Lay the runs side by side with a zero after each.
    sizes = ends - cut + 1
    offset = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(offset - cut, sizes)
    words = number[np.minimum(place, len(row) - 1)] + 1
    words[offset + sizes - 1] = 0
    order = suffix_array(words, index.words.shape[1])
    low, high = (_search(words, order, index, past) for past in (False, True))
    counts = high - low
    suffix = np.repeat(np.arange(len(counts)), counts)
    hits = place[order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)]]
    if not len(hits):
        return none
    # Hits one word apart in both texts continue one match.
    item, shift, size = index.item[suffix], hits - index.start[suffix], index.size[suffix]
    by = np.lexsort((hits, shift, item))
    item, shift, size, hits = item[by], shift[by], size[by], hits[by]
    new = np.ones(len(hits), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (hits[1:] != hits[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hits)) - 1
    return np.column_stack([hits[first], hits[last] + size[last] - hits[first], item[first]])


def _covered(matches: list[dict]) -> int:
    """Words covered by any match."""
    total = reach = 0
    for start, end in sorted((m["start"], m["start"] + m["words"]) for m in matches):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def mark_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, keep: Sequence[str] | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find where ``docs`` repeat ``window`` or more consecutive words of an item.

    Words are runs of ASCII letters, digits and non-ASCII characters, ``A-Z``
    in lower case. An item of fewer words must occur whole; an item without
    words (or NULL) occurs nowhere. Returns the columns ``keep`` of ``docs``
    (default: all) with ``n_words``, ``n_hit`` (words inside any match) and
    ``matches``: item id as text, first word and length of each longest match.
    Items without an id match like others, with a NULL id.
    Columns of these names are replaced. A NULL document has no words. Rows
    are judged one by one, so repeated rows and ids don't matter.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    added = ["n_words", "n_hit", "matches"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    carried = [*keep, *([] if "text" in keep else ["text"])]
    kinds = {f.name: f for f in docs.schema.fields}
    marked = docs.select(*carried, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast(MATCHES).alias("matches"))
    for i in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i).select("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(index_items([r[0] for r in block], [r[1] for r in block], window))
        columns = keep if i == n_blocks - 1 else carried
        schema = ", ".join([*(f"`{c}` {kinds[c].dataType.simpleString()}" for c in columns), "n_words bigint", "n_hit bigint", f"matches {MATCHES}"])
        marked = marked.mapInArrow(_marker(index, columns), schema)
        if i < n_blocks - 1:
            marked = written(marked, "benchmark_matches")
            index.unpersist()
    return marked


def _marker(index, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch.column("matches").to_pylist()
            n_words = np.zeros(len(matches), np.int64)
            for first, words in split_words(batch.column("text"), ALPHANUMERIC):
                bounds = words.first
                n_words[first:first + words.n_rows] = np.diff(bounds)
                for start, size, item in find_matches(words.hash, words.row, index.value).tolist():
                    row = int(words.row[start])
                    matches[first + row].append(
                        {"item_id": index.value.item_ids[item], "start": start - int(bounds[row]), "words": size}
                    )
            kind = batch.schema.field("matches").type
            new = [pa.array(n_words), pa.array([_covered(m) for m in matches], pa.int64()), pa.array(matches, kind)]
            yield pa.record_batch([*(batch.column(c) for c in columns), *new], [*columns, "n_words", "n_hit", "matches"])

    return run


def matched_items(matches: Column) -> Column:
    """The distinct ids of the matched items, as text in order."""
    return F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no item, with their own columns."""
    return mark_contamination(docs, items, window).filter("n_hit = 0").select(*docs.columns)
