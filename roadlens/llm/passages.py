"""Remove passages that repeat across documents, found by level-wise doubling.

A window of words can only repeat if the shorter windows inside it do. So the
search starts at a short length: each window is represented by the smallest
hash among its short windows, and only windows whose representative occurs in
another document are looked at again at twice the length. Most text drops out
at the first level, with a fraction of one small row per word shuffled.

At full length, documents of one batch are compared first. Only the earliest
occurrence per batch goes on to the comparison between batches, so a passage
shared by very many documents stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.words import Words, join_hashes, run_hashes, split_words

_NO_ID = -(1 << 63)


def _smallest_inside(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` consecutive hashes from each position on."""
    n, size, best = len(hashes) - count + 1, 1, hashes
    while 2 * size <= count:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    return np.minimum(best[:n], best[count - size:count - size + n])


def _windows(words: Words, window: int) -> np.ndarray:
    """First words of the windows that lie within one row."""
    n = len(words.row) - window + 1
    return np.flatnonzero(words.row[:n] == words.row[window - 1:]) if n > 0 else np.zeros(0, np.int64)


def _representatives(words: Words, window: int, length: int) -> np.ndarray:
    """For each position, the smallest hash of ``length`` words inside the window that starts there."""
    return _smallest_inside(run_hashes(words.hash, length), window - length + 1)


def _candidates(words: Words, window: int, length: int, repeated: pa.Array, first: int) -> np.ndarray:
    """Windows whose representative at ``length`` is among their row's ``repeated`` ones."""
    starts = _windows(words, window)
    lists = repeated.slice(first, words.n_rows)
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(words.n_rows), sizes).astype(np.uint64)
    known = np.unique(join_hashes(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), rows))
    if not len(starts) or not len(known):
        return starts[:0]
    own = join_hashes(_representatives(words, window, length)[starts], words.row[starts].astype(np.uint64))
    return starts[known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own]


def _repeated_at(texts: DataFrame, window: int, length: int, narrowed: DataFrame | None) -> DataFrame:
    """Per document, the representatives of ``length`` words that another row has too."""
    all_windows = narrowed is None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, words in split_words(batch.column(2)):
                if all_windows:
                    starts = _windows(words, window)
                else:
                    starts = _candidates(words, window, length // 2, batch.column(3), first)
                if not len(starts):
                    continue
                found, row = _representatives(words, window, length)[starts], words.row[starts]
                new = np.unique(join_hashes(found, row.astype(np.uint64)), return_index=True)[1]
                row = first + row[new]
                yield pa.record_batch([pa.array(found[new].view(np.int64)), docs[row], tags[row]], ["part", "doc", "tag"])

    source = texts if all_windows else _with_parts(texts, narrowed)
    parts = source.mapInArrow(run, "part bigint, doc bigint, tag bigint")
    # Rows are counted and joined from one shuffle: both sides read the same columns of it.
    # Later joins ask for keys that aren't NULL; asked for here, that leaves both sides equal.
    parts = parts.filter("part IS NOT NULL AND doc IS NOT NULL AND tag IS NOT NULL").repartition("part")
    shared = parts.groupBy("part").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last_doc"), F.min("tag").alias("tag"), F.max("tag").alias("last_tag")
    ).filter("doc < last_doc OR tag < last_tag").select("part")
    return parts.join(shared.hint("merge"), "part").groupBy("doc", "tag").agg(F.collect_set("part").alias("parts"))


def _with_parts(texts: DataFrame, parts: DataFrame) -> DataFrame:
    joined = texts.join(parts, ["doc", "tag"], "left")
    return joined.select("doc", "tag", "text", F.coalesce("parts", F.array().cast("array<bigint>")).alias("parts"))


def _batch_occurrences(window: int, length: int):
    """Compare the windows of a batch; see ``_repeats``."""

    def ranges(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by = np.lexsort((starts, rows))
        rows, starts = rows[by], starts[by]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        return rows[first], starts[first], np.diff(np.append(first, len(rows)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            later_rows, later_starts, hashes, rows, starts = [], [], [], [], []
            for first, words in split_words(batch.column(2)):
                every = _windows(words, window)
                if not len(every):
                    continue
                full, bounds = run_hashes(words.hash, window), words.first
                # Windows that start earlier in the same document.
                own = join_hashes(full[every], words.row[every].astype(np.uint64))
                by = np.argsort(own, kind="stable")
                again = np.zeros(len(own), bool)
                again[by[1:]] = own[by[1:]] == own[by[:-1]]
                again = every[again]
                later_rows.append(first + words.row[again])
                later_starts.append(again - bounds[words.row[again]])
                at = np.setdiff1d(_candidates(words, window, length, batch.column(3), first), again, assume_unique=True)
                hashes.append(full[at])
                rows.append(first + words.row[at])
                starts.append(at - bounds[words.row[at]])
            if not hashes:
                continue
            hashes, rows, starts = map(np.concatenate, (hashes, rows, starts))
            by = np.lexsort((docs[rows], hashes))
            hashes, rows, starts = hashes[by], rows[by], starts[by]
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            earliest = docs[rows[np.flatnonzero(new)]][np.cumsum(new) - 1] if len(new) else docs[rows]
            later = docs[rows] > earliest
            later_rows.append(rows[later])
            later_starts.append(starts[later])
            # Settled ranges get keys of their own, open windows meet by hash.
            row, start, size = ranges(np.concatenate(later_rows), np.concatenate(later_starts))
            key = join_hashes(join_hashes(docs[row].view(np.uint64), tags[row].astype(np.uint64)), start.astype(np.uint64))
            hashes, rows, starts = hashes[~later], rows[~later], starts[~later]
            settled = np.arange(len(row) + len(rows)) < len(row)
            rows = np.append(row, rows)
            yield pa.record_batch(
                [
                    pa.array(np.append(key, hashes).view(np.int64)), docs[rows], tags[rows],
                    pa.array(np.append(start, starts).astype(np.int32)),
                    pa.array(np.append(size, np.ones(len(starts), np.int64)).astype(np.int32)), pa.array(settled),
                ],
                ["key", "doc", "tag", "start", "size", "settled"],
            )

    return run


def _repeats(texts: DataFrame, parts: DataFrame, window: int, length: int) -> DataFrame:
    """Per document, the ranges of windows that start earlier somewhere."""
    seen = _with_parts(texts, parts).mapInArrow(
        _batch_occurrences(window, length), "key bigint, doc bigint, tag bigint, start int, size int, settled boolean"
    )
    earliest = F.min("doc").over(Window.partitionBy("key", "settled"))
    later = seen.withColumn("earliest", earliest).filter("settled OR earliest < doc")
    return later.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "size")).alias("repeats"))


def _cut(window: int, columns: list[str]):
    """Drop the words covered by repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("repeats")
            bounds, values = lists.offsets.to_numpy(), lists.flatten()
            starts, sizes = values.field(0).to_numpy(), values.field(1).to_numpy()
            counts, removed, kept = [], [], []
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if bounds[i] < bounds[i + 1]:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts[bounds[i]:bounds[i + 1]], 1)
                    np.add.at(edges, starts[bounds[i]:bounds[i + 1]] + sizes[bounds[i]:bounds[i + 1]] + window - 1, -1)
                    words = [words[j] for j in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch([*(batch.column(c) for c in columns), *new], [*columns, "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, first_length: int = 10) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier is in a document with a smaller ``doc_id`` (an integer) or further
    up in the same one; windows are judged on the input. Words lie between
    ASCII white space. ``window`` must be ``first_length``, the length at which
    the search starts, doubled once or more.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space. NULL texts have no words. A NULL ``doc_id``
    comes before all others. Rows that share a ``doc_id`` are never earlier
    than one another, so repeated rows get equal results. Different texts under
    one id are told apart by a 64-bit hash.
    """
    if window < 2 * first_length or window % first_length or (window // first_length) & (window // first_length - 1):
        raise ValueError("window must be first_length doubled once or more")
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("tag"), "text")
    parts, length = None, first_length
    while length < window:
        parts = _repeated_at(texts, window, length, parts)
        length *= 2
    repeats = _repeats(texts, parts, window, length // 2)
    none = F.array().cast("array<struct<start:int,size:int>>")
    joined = texts.join(repeats, ["doc", "tag"], "left").select("doc", "text", F.coalesce("repeats", none).alias("repeats"))
    cut = joined.mapInArrow(_cut(window, ["doc"]), "doc bigint, n_words bigint, n_removed bigint, kept string")
    return cut.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept")
