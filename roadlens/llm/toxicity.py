"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what each term contributes. A factorization machine also
gives every term a short vector, and each pair of terms in a text adds the
product of theirs. So it learns that an insult together with the mention of a
group weighs more than both apart.

Terms are words and word beginnings, which catch inflected and compound forms,
hashed into a fixed number of buckets. Every term of the sample has a weight and
a vector. Terms that say little about the labels are shrunk rather than left out: a
term enters with a size that grows with the evidence for it, so it takes more to
move its weight, and pairs of such terms can still be learned.

The model is fitted on a bounded sample of labelled documents and is bounded by
the number of buckets, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.samples import labelled_sample
from roadlens.llm.tables import free_name
from roadlens.llm.words import ALPHANUMERIC, Words, split_words
from roadlens.sources.sinks import written

TERM_BITS = 20
BEGINNINGS = (4, 5, 6)
MAX_ROWS = 20_000
#: Chi-square of a term against the labels at which it enters at full size.
FULL_STRENGTH = 100
FACTORS = 8


@dataclass
class FactorizationMachine:
    """Weights by term: a bias, one weight and one vector for each of the sorted ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, row: np.ndarray, term: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for rows given as distinct (row, index of term) pairs."""
        linear = np.bincount(row, self.weights[term], n_rows)
        pairs = np.zeros(n_rows)
        for factor in self.vectors[term].T:
            pairs += np.bincount(row, factor, n_rows) ** 2 - np.bincount(row, factor**2, n_rows)
        return _logistic(self.bias + linear + pairs / 2)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; ``values`` is sorted in place.

    For the many pairs of a slice this takes a fraction of the time of ``np.unique``, which hashes them first.
    """
    values.sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def row_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of a slice, by row."""
    hashes = [words.hash, *words.prefixes.values()]
    rows = np.concatenate([words.row[h > 0] for h in hashes]).astype(np.int64)
    terms = np.concatenate([h[h > 0] for h in hashes]) >> np.uint64(64 - TERM_BITS)
    pairs = distinct(rows << TERM_BITS | terms.astype(np.int64))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in split_words(batch.column(0), ALPHANUMERIC, BEGINNINGS):
            row, term = row_terms(words)
            bounds = np.searchsorted(row, np.arange(words.n_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(term.astype(np.int32)))
            yield pa.record_batch([lists, batch.column(1).slice(first, words.n_rows)], ["terms", "label"])


def term_sizes(row: np.ndarray, term: np.ndarray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """The size with which each term enters, from its chi-square against the labels."""
    n, ones = float(len(labels)), float(labels.sum())
    with_one, seen = np.bincount(term, labels[row], n_terms), np.bincount(term, minlength=n_terms).astype(float)
    spread = seen * (n - seen) * ones * (n - ones)
    strength = np.divide((with_one * n - seen * ones) ** 2 * n, spread, out=np.zeros(n_terms), where=spread > 0)
    return (strength / FULL_STRENGTH).astype(np.float32)


def fit_machine(
    row: np.ndarray, term: np.ndarray, labels: np.ndarray, n_terms: int, rounds: int = 10, step: float = 0.1, seed: int = 7
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors from (row, term) pairs in order of rows.

    Small batches of rows lower the log loss (AdaGrad); each only touches its own terms.
    """
    rng = np.random.default_rng(seed)
    n, ones = len(labels), labels.sum()
    sizes = term_sizes(row, term, labels, n_terms)
    own = rng.normal(0, 0.01, (n_terms, 1 + FACTORS)).astype(np.float32)
    own[:, 0] = 0
    if not 0 < ones < n:
        rate = np.clip(ones / n, 0.01, 0.99) if n else 0.5
        return float(np.log(rate / (1 - rate))), own[:, 0], own[:, 1:] * 0
    # Both labels weigh the same in all, so that rare ones are not drowned.
    weight = np.where(labels > 0, 0.5 * n / ones, 0.5 * n / (n - ones))
    bounds = np.searchsorted(row, np.arange(n + 1))
    seen, bias, bias_seen = np.full(own.shape, 1e-6, np.float32), 0.0, 1e-6
    for batch in (b for _ in range(rounds) for b in np.array_split(rng.permutation(n), n // 128 + 1)):
        terms = np.concatenate([term[bounds[i]:bounds[i + 1]] for i in batch])
        at = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
        size = sizes[terms][:, None]
        parts = own[terms] * size
        sums = np.column_stack([np.bincount(at, p, len(batch)) for p in parts.T])
        pairs = (sums[:, 1:] ** 2).sum(axis=1) - np.bincount(at, (parts[:, 1:] ** 2).sum(axis=1), len(batch))
        off = (_logistic(bias + sums[:, 0] + pairs / 2) - labels[batch]) * weight[batch] / len(batch)
        slope = off[at][:, None] * size * np.column_stack([np.ones(len(at)), sums[at, 1:] - parts[:, 1:]])
        touched, back = np.unique(terms, return_inverse=True)
        slope = np.column_stack([np.bincount(back, s, len(touched)) for s in slope.T]).astype(np.float32)
        slope += np.float32(1e-5) * own[touched]
        seen[touched] += slope**2
        own[touched] -= np.float32(step) * slope / np.sqrt(seen[touched])
        bias_seen += off.sum() ** 2
        bias -= step * off.sum() / np.sqrt(bias_seen)
    own *= sizes[:, None]
    return bias, own[:, 0], own[:, 1:]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """Fit the model on at most ``max_rows`` labelled documents, with all their terms.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; rows with a NULL are
    ignored). With no usable label every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, max_rows).select("text", "label")
    rows = written(sample.mapInArrow(_term_lists, "terms array<int>, label int"), "toxic-terms")
    # In a fixed order, so that reruns agree.
    rows = rows.orderBy("label", F.xxhash64("terms"), "terms").toArrow()
    lists = rows.column("terms").combine_chunks()
    row = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    found = lists.flatten().to_numpy()
    terms = np.flatnonzero(np.bincount(found, minlength=1))
    places = np.zeros(1 << TERM_BITS, np.int32)
    places[terms] = np.arange(len(terms))
    known = rows.column("label").to_numpy().astype(np.float32)
    return FactorizationMachine(terms, *fit_machine(row, places[found], known, len(terms)))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    The whole text is read. NULL and empty texts have no terms and get the
    model's base rate. A column named ``score`` is replaced.
    """
    keep = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, words in split_words(batch.column(len(keep)), ALPHANUMERIC, BEGINNINGS):
                row, term = known_terms(words, terms)
                scores[first:first + words.n_rows] = shared.value.scores(row, term, words.n_rows)
            yield pa.record_batch([*(batch.column(i) for i in range(len(keep))), pa.array(scores)], [*keep, "score"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"])
    return docs.select(*keep, docs["text"].alias(free_name(docs, "text"))).mapInArrow(run, schema)


def known_terms(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index in ``terms``) pairs of a slice."""
    wanted = np.full(1 << TERM_BITS, -1, np.int32)
    wanted[terms] = np.arange(len(terms))
    found = []
    for hashes in (words.hash, *words.prefixes.values()):
        index = wanted[hashes >> np.uint64(64 - TERM_BITS)]
        hit = np.flatnonzero((index >= 0) & (hashes > 0))
        found.append(words.row[hit] * max(len(terms), 1) + index[hit])
    pairs = distinct(np.concatenate(found))
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1)
