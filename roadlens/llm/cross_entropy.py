"""Score documents by the cross-entropy difference of two language models.

A target model is counted on texts of the wanted kind, a background model on
the corpus at large. Both are bigram models over all words, smoothed alike, so
the difference of their losses on a word says how much more it belongs to the
target. A document's score is the mean difference over its words; low scores
are close to the target.

The counts of all words and word pairs grow with the corpus and are never held
in one place. Documents are dealt into blocks. Each block sends its distinct
n-grams, once each, to the buckets of their hashes; every bucket adds up its
n-grams over all blocks and returns the sums to the blocks that sent them. A
very common n-gram is thus one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import free_name
from roadlens.llm.words import ALPHANUMERIC, Words, join_hashes, split_words
from roadlens.sources.sinks import written

BIGRAM_WEIGHT = 0.7
BLOCK_BYTES = 5 << 20
#: With few blocks there are still this many buckets, so that all cores have some.
MIN_BUCKETS = 256
#: The last two bits of an n-gram's hash: a word, a word that another follows (or a text's start), a pair.
WORD, BEFORE, PAIR = range(3)

SENT = "bucket int, block int, grams binary, background binary, target binary"
SUMS = "block int, bucket int, background binary, target binary, n_distinct bigint, n_background bigint, n_target bigint"
#: Senders that want no answer.
NO_BLOCK = -1


def ngrams(words: Words) -> np.ndarray:
    """Three rows of hashes with one column per word: the word, what stands before it, and both."""
    previous = np.zeros_like(words.hash)
    previous[1:] = np.where(words.row[1:] == words.row[:-1], words.hash[:-1], 0)
    found = np.stack([words.hash, previous, join_hashes(previous, words.hash)])
    return found & ~np.uint64(3) | np.array([[WORD], [BEFORE], [PAIR]], np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second ones: small and sorted values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(parts: list[bytes], kind: type) -> np.ndarray:
    arrays = [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(8, -1).T).view(kind)[:, 0] for p in parts]
    return np.concatenate([np.zeros(0, kind), *arrays])


def _sent(grams: np.ndarray, background: bool, target: bool | np.ndarray, n_buckets: int, block: int) -> pa.Table:
    """One row per bucket with the distinct n-grams in order and how often each model counts them.

    ``target`` may pick columns of ``grams``. Buckets are ranges of hashes.
    """
    found, counts = np.unique(grams, return_counts=True)
    none = np.zeros_like(counts)
    in_target = counts if target is True else none
    if isinstance(target, np.ndarray):
        picked, picked_counts = np.unique(grams[:, target], return_counts=True)
        in_target = none.copy()
        in_target[np.searchsorted(found, picked)] = picked_counts
    bucket = (found >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(bucket, prepend=np.uint64(n_buckets), append=np.uint64(n_buckets))) if len(found) else np.zeros(1, int)
    spans = list(zip(edges[:-1], edges[1:]))
    packed = [pa.array([_pack(values[a:b]) for a, b in spans], pa.binary()) for values in (found, counts if background else none, in_target)]
    columns = [pa.array(bucket[edges[:-1]].astype(np.int32)), pa.array([block] * len(spans), pa.int32()), *packed]
    return pa.table(columns, ["bucket", "block", "grams", "background", "target"])


def _block_ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts and the text each column belongs to."""
    grams, rows, first_row = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.int64)], 0
    for chunk in texts.chunks:
        for first, words in split_words(chunk, ALPHANUMERIC):
            grams.append(ngrams(words))
            rows.append(first_row + first + words.row)
        first_row += len(chunk)
    return np.concatenate(grams, axis=1), np.concatenate(rows)


def _counted(texts: DataFrame, background: bool, n_buckets: int) -> DataFrame:
    """The n-grams of texts that need no answer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in split_words(batch.column(0), ALPHANUMERIC):
                yield from _sent(ngrams(words), background, not background, n_buckets, NO_BLOCK).to_batches()

    return texts.select("text").mapInArrow(run, SENT)


def _add_up(sent: pa.Table) -> pa.Table:
    """Sums of one bucket: a row for each block that sent n-grams, and one of totals over the bucket's words."""
    grams = [_unpack([g], np.uint64) for g in sent.column("grams").to_pylist()]
    sizes = np.array([len(g) for g in grams])
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    sums = []
    for model in ("background", "target"):
        counts = _unpack(sent.column(model).to_pylist(), np.int64)
        sums.append(np.bincount(at, counts, len(found)).astype(np.int64))
    is_word = found & np.uint64(3) == WORD
    bucket, ends = sent.column("bucket")[0].as_py(), np.cumsum(sizes)
    rows = [(NO_BLOCK, bucket, b"", b"", int(is_word.sum()), *(int(s[is_word].sum()) for s in sums))]
    for block, start, end in zip(sent.column("block").to_pylist(), ends - sizes, ends):
        if block != NO_BLOCK:
            rows.append((block, bucket, *(_pack(s[at[start:end]]) for s in sums), 0, 0, 0))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["block", "bucket", "background", "target", "n_distinct", "n_background", "n_target"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, n_words: int, n_distinct: int) -> np.ndarray:
    """Loss in bits of words from their counts: bigram and add-one unigram shares, interpolated."""
    alone = (word + 1) / (n_words + n_distinct)
    after = np.divide(pair, before, out=alone.copy(), where=before > 0)
    return -np.log2(BIGRAM_WEIGHT * after + (1 - BIGRAM_WEIGHT) * alone)


def _score(keep: list[str], n_distinct: int, n_background: int, n_target: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the texts of one block with the sums it got back."""

    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        grams, rows = _block_ngrams(docs.column("text"))
        found, at = np.unique(grams, return_inverse=True)
        at, sums = at.astype(np.int32).reshape(grams.shape), sums.sort_by("bucket")
        del grams
        gap = np.zeros(len(rows))
        for name, total, sign in (("target", n_target, 1), ("background", n_background, -1)):
            counts = _unpack(sums.column(name).to_pylist(), np.int64)
            if len(counts) != len(found):
                raise ValueError("the documents changed while they were scored")
            gap += sign * losses(*counts[at], total, n_distinct)
        n_words = np.bincount(rows, minlength=docs.num_rows)
        mean = np.bincount(rows, gap, docs.num_rows) / np.maximum(n_words, 1)
        return pa.table([*(docs.column(c) for c in keep), pa.array(n_words), pa.array(mean)], [*keep, "n_words", "target_gap"])

    return run


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def score_cross_entropy(
    docs: DataFrame, target: DataFrame | None = None, background: DataFrame | None = None, target_ids: DataFrame | None = None
) -> DataFrame:
    """Score how much closer each text of ``docs`` is to the target than to ``background`` (default: ``docs``).

    The target is the texts of ``target``, or the documents of ``docs`` whose
    ``doc_id`` is in ``target_ids``; these are found where the documents are
    counted, which saves a shuffle of their texts. Returns the columns of
    ``docs`` without ``text``, with ``n_words``, ``target_gap`` (mean over the
    words of target loss minus background loss in bits; negative: closer to
    the target). Texts without words, NULL included, have gap 0. Columns of
    these names are replaced. With an empty target its words are all equally
    likely. ``docs`` is read twice and must give the same rows each time.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_words", "target_gap")]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    n_blocks = _text_bytes(docs) // BLOCK_BYTES + 1
    n_buckets = max(MIN_BUCKETS, n_blocks + (0 if background is None else _text_bytes(background) // BLOCK_BYTES))
    # All columns count, so that copies of one text are spread over the blocks. Maps can't be hashed.
    told_apart = F.xxhash64(*[F.col(f"`{c}`") for c in [*keep, "text"] if "map<" not in kinds[c]])
    if target_ids is not None:
        # Documents go where their ids do; those without one can't be in the target.
        told_apart = F.when(docs["doc_id"].isNull(), told_apart).otherwise(F.xxhash64(docs["doc_id"]))
    block = free_name(docs, "block")
    dealt = docs.select(*(F.col(f"`{c}`") for c in keep), "text", F.pmod(told_apart, F.lit(n_blocks)).cast("int").alias(block))
    own_background = background is None

    def send(texts: pa.Table) -> pa.Table:
        return _sent(_block_ngrams(texts.column("text"))[0], own_background, False, n_buckets, texts.column(block)[0].as_py())

    def send_with_target(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        grams, rows = _block_ngrams(texts.column("text"))
        at = texts.column(block)[0].as_py() if len(texts) else NO_BLOCK
        in_target = pc.fill_null(pc.is_in(texts.column("doc_id"), wanted.column("doc_id").combine_chunks()), False).to_numpy()
        return _sent(grams, own_background, in_target[rows], n_buckets, at)

    if target_ids is None:
        sent = dealt.select("text", block).groupBy(block).applyInArrow(send, SENT)
    else:
        ids = target_ids.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast(kinds["doc_id"]).alias("doc_id"))
        ids = ids.withColumn(block, F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))
        sent = dealt.select("doc_id", "text", block).groupBy(block).cogroup(ids.groupBy(block)).applyInArrow(send_with_target, SENT)
    for texts, is_background in ((target, False), (background, True)):
        if texts is not None:
            sent = sent.union(_counted(texts, is_background, n_buckets))
    sums = written(sent.groupBy("bucket").applyInArrow(_add_up, SUMS), "ngram-sums")
    totals = [n or 0 for n in sums.agg(F.sum("n_distinct"), F.sum("n_background"), F.sum("n_target")).first()]
    answers = sums.filter(F.col("block") != NO_BLOCK).select("block", "bucket", "background", "target")
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "n_words bigint, target_gap double"])
    return dealt.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(_score(keep, *totals), schema)
