"""Text quality by the vote of the nearest labelled documents.

Texts become vectors of hashed terms: words, runs of punctuation marks, words
in capitals and immediate repeats. The strongest directions of a labelled
sample's vectors (latent semantic analysis) give every text a short vector in
which texts built alike are close. The sample's vectors are broadcast, their
number is bounded, and every document is compared with all of them, block by
block, as matrix products. The nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.samples import labelled_sample
from roadlens.llm.tables import free_name
from roadlens.llm.words import SPACED, WHITESPACE, byte_table, split_words

TERM_BITS = 10
MAX_ROWS = 4_096
DIMENSIONS = 32
NEIGHBOURS = 15
REPEAT, CAPITALS = 1, 2

_CAPITAL = bytes(range(65, 91))
_IN_WORDS = bytes([*range(0x30, 0x3A), *_CAPITAL, *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Runs of punctuation marks, and runs of capital letters.
MARKS = byte_table(_IN_WORDS + WHITESPACE)
CAPITAL_RUNS = byte_table(bytes(sorted(set(range(256)) - set(_CAPITAL))))


def term_shares(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, shares)`` for slices of a text column: each term's share of its text, as a square root."""
    slices = zip(split_words(column, SPACED), split_words(column, MARKS), split_words(column, CAPITAL_RUNS))
    for (first, words), (_, marks), (_, capitals) in slices:
        again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])) + 1
        loud = capitals.row[capitals.end - capitals.start > 2]
        rows = np.concatenate([words.row, marks.row, words.row[again], loud])
        hashed = np.concatenate([words.hash, marks.hash]) >> np.uint64(64 - TERM_BITS)
        terms = np.concatenate([hashed.astype(np.int64), np.full(len(again), REPEAT), np.full(len(loud), CAPITALS)])
        counts = np.bincount(rows << TERM_BITS | terms, minlength=words.n_rows << TERM_BITS).reshape(words.n_rows, -1)
        yield first, np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledVectors:
    """Labelled documents in the latent space, and the way into it."""

    projection: np.ndarray  # term weights times the strongest directions
    vectors: np.ndarray
    labels: np.ndarray

    def votes(self, shares: np.ndarray, neighbours: int) -> np.ndarray:
        """Similarity-weighted mean label of the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        similar = _unit(shares @ self.projection) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(similar, nearest, 1), 1e-6, 1) ** 4
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def _share_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shares in term_shares(batch.column(0)):
            rows = pa.array([row.tobytes() for row in shares], pa.binary())
            yield pa.record_batch([rows, batch.column(1).slice(first, len(shares))], ["shares", "label"])


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, dimensions: int = DIMENSIONS) -> LabelledVectors:
    """Vectors of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; rows with a NULL are
    ignored). Without any usable label every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, max_rows).select("text", "label").mapInArrow(_share_rows, "shares binary, label int").toArrow()
    shares = np.frombuffer(b"".join(sample.column("shares").to_pylist()), np.float32).reshape(-1, 1 << TERM_BITS)
    rarity = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 1
    weighted = _unit(shares * rarity)
    directions = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions]
    projection = (rarity[:, None] * directions).astype(np.float32)
    return LabelledVectors(projection, _unit(shares @ projection), sample.column("label").to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: LabelledVectors, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add ``score``, the likelihood of label 1 from 0 to 1, to every row.

    The whole text is read. NULL and empty texts are like no labelled text, so
    arbitrary neighbours vote with equal weight. A column named ``score`` is
    replaced.
    """
    keep = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, shares in term_shares(batch.column(len(keep))):
                for at in range(0, len(shares), 512):
                    votes = shared.value.votes(shares[at:at + 512], neighbours)
                    scores[first + at:first + at + len(votes)] = votes
            yield pa.record_batch([*(batch.column(i) for i in range(len(keep))), pa.array(scores)], [*keep, "score"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"])
    return docs.select(*keep, docs["text"].alias(free_name(docs, "text"))).mapInArrow(run, schema)
