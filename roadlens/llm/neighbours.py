"""Nearest vectors by largest inner product, from several shifted Hilbert orderings.

Each ordering projects all vectors onto a few random directions, shifts them
and sorts them by their place on a Hilbert curve, which keeps close points
close. The keys are cut into equal ranges; a range is one group of a shuffle.
A query is compared with its own range and both neighbouring ones in every
ordering, and what it finds there is merged and ranked by exact scores.

How wide the ranges must be depends on the data. So the index looks up the true
neighbours of a bounded sample of queries among all vectors, and takes the
narrowest ranges that hold the wished share of them. Vectors that cluster need
narrow ranges; for vectors without any structure they grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.sinks import written

ORDERINGS = 4
DIRECTIONS = 4  # of one ordering
BITS = 12  # of one direction on the curve
FIT_VECTORS = 4_096  # sample that the directions are scaled by
TEST_QUERIES = 256  # sample that the width of ranges is chosen by
RANGE_ROWS = 512  # the narrowest range, on average
GROUP_ROWS = 50_000  # a range with more vectors, or more queries, is dealt over several groups
CHUNK = 1 << 22  # scores held at once
SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points given by their cell in each dimension.

    The axes are turned into the curve's transposed index by undoing, from the
    top bit down, the reflections and exchanges that each cell of the curve adds.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(1, bits):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column without NULLs as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


@dataclass
class Orderings:
    """Directions, scales and shifts of all orderings, fitted on a sample of vectors."""

    directions: np.ndarray  # dims x (orderings * directions)
    scales: np.ndarray  # sorted projections of the sample, one column for each direction
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Orderings:
        rng = np.random.default_rng(SEED)
        n = ORDERINGS * DIRECTIONS
        dims = sample.shape[1]
        turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-n // dims))]
        directions = np.concatenate(turns, axis=1)[:, :n]
        return cls(directions, np.sort(sample @ directions, axis=0), rng.random(n))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key for each vector and ordering."""
        projected = vectors.astype(np.float64) @ self.directions
        share = np.column_stack([np.searchsorted(s, p) for s, p in zip(self.scales.T, projected.T)]) / len(self.scales)
        cells = ((share + self.shifts) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        return np.column_stack([hilbert_keys(c) for c in np.split(cells, ORDERINGS, axis=1)])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id whose vector isn't NULL, zero or partly NULL or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` of every score among a row's ``k`` largest, near ties included."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k:].min(axis=1)
    else:
        least = np.full(len(scores), -np.inf, scores.dtype)
    # Scores of single precision only choose the candidates, so they get some slack.
    return np.nonzero(scores >= (least - 1e-5 * np.abs(least) - 1e-6)[:, None])


def _best(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(query ids, vector ids, exact scores, vector rows)`` of each query's ``k`` nearest other vectors."""
    single = vectors.astype(np.float32).T
    step = max(1, CHUNK // max(1, len(ids)))
    for at in range(0, len(query_ids), step):
        own = query_ids[at:at + step]
        # One more than wished, as the query itself may be among them.
        q, v = _top(queries[at:at + step].astype(np.float32) @ single, k + 1)
        other = own[q] != ids[v]
        q, v = q[other], v[other]
        score = np.einsum("ij,ij->i", queries[at + q].astype(np.float64), vectors[v].astype(np.float64))
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, np.arange(len(own)))
        near = np.arange(len(q)) - first[q] < k
        yield own[q[near]], ids[v[near]], score[near], v[near]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best distinct vectors, by one shuffle on the query."""
    once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.first("places").alias("places"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


@dataclass
class Index:
    """Orderings, the edges of their ranges, and how many groups each range is dealt over."""

    dims: int
    orderings: Orderings
    edges: np.ndarray  # orderings x (ranges - 1)
    parts: np.ndarray | None = None  # orderings x ranges: groups of vectors
    slices: int = 1  # groups of queries

    def ranges(self, keys: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, k, "right") for e, k in zip(self.edges, keys.T)])


def _places(table: DataFrame, index: Index) -> DataFrame:
    """How many rows lie in each range of each ordering."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = index.edges.shape[1] + 1
        counts = np.zeros((ORDERINGS, n), np.int64)
        for batch in batches:
            at = index.ranges(index.orderings.keys(_matrix(batch.column(0), index.dims)))
            for c in range(ORDERINGS):
                counts[c] += np.bincount(at[:, c], minlength=n)
        c, r = np.nonzero(counts)
        yield pa.record_batch([pa.array(c), pa.array(r), pa.array(counts[c, r])], ["ordering", "place", "n"])

    counted = table.select("embedding").mapInArrow(run, "ordering bigint, place bigint, n bigint")
    return counted.groupBy("ordering", "place").agg(F.sum("n").alias("n"))


def _key_edges(table: DataFrame, dims: int, orderings: Orderings, n: int) -> np.ndarray:
    """The keys that cut each ordering of all vectors into ``n`` equal ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = orderings.keys(_matrix(batch.column(0), dims))
            yield pa.record_batch([pa.array(k) for k in keys.T], [f"k{c}" for c in range(ORDERINGS)])

    keyed = table.select("embedding").mapInArrow(run, ", ".join(f"k{c} bigint" for c in range(ORDERINGS)))
    shares = F.lit([i / n for i in range(1, n)])
    row = keyed.agg(*[F.percentile_approx(f"k{c}", shares, 100 * n) for c in range(ORDERINGS)]).first()
    return np.array([list(edges) for edges in row], np.int64)


def _narrowest(table: DataFrame, queries: DataFrame, index: Index, n: int, k: int, recall: float) -> int:
    """The number of ranges at which neighbouring ranges hold ``recall`` of the sampled queries' true neighbours.

    ``index`` has ``n`` fine ranges. The sample is compared with all vectors where they lie.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TEST_QUERIES).toPandas()
    if not len(sample):
        return 1
    ids, vectors = sample["vec_id"].to_numpy(np.int64), np.array(sample["embedding"].tolist(), np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_ids, own = batch.column(0).to_numpy(), _matrix(batch.column(1), index.dims)
            places = index.ranges(index.orderings.keys(own))
            for q, v, score, row in _best(ids, vectors, own_ids, own, k):
                yield pa.record_batch([pa.array(q), pa.array(v), pa.array(score), pa.array(list(places[row]), pa.list_(pa.int64()))],
                                      ["query_id", "vec_id", "score", "places"])

    near = _ranked(table.mapInArrow(run, "query_id bigint, vec_id bigint, score double, places array<bigint>"), k).toPandas()
    if not len(near):
        return 1
    at = dict(zip(ids.tolist(), index.ranges(index.orderings.keys(vectors))))
    own, other = np.array([at[q] for q in near["query_id"]]), np.array(near["places"].tolist())
    count = n
    while count > 3 and (np.abs(own * count // n - other * count // n) <= 1).any(axis=1).mean() < recall:
        count = count * 9 // 10
    return count


def _dealt(table: DataFrame, index: Index, as_queries: bool) -> DataFrame:
    """Rows sent to their groups: a vector to its range, a query to three neighbouring ranges, in every ordering."""
    n = index.edges.shape[1] + 1
    most = int(index.parts.max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), 1_000):
                batch = whole.slice(begin, 1_000)
                ids = batch.column(0).to_numpy()
                deal = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                ranges = index.ranges(index.orderings.keys(_matrix(batch.column(1), index.dims)))
                rows, groups = [], []
                for c in range(ORDERINGS):
                    for step in (-1, 0, 1) if as_queries else (0,):
                        at = ranges[:, c] + step
                        row = np.flatnonzero((at >= 0) & (at < n))
                        at, parts = at[row], index.parts[c][at[row]]
                        # Vectors are dealt over the parts of a range and copied to all slices; queries the other way round.
                        for other in range(most if as_queries else index.slices):
                            if as_queries:
                                part, piece, used = other, deal[row] % index.slices, other < parts
                            else:
                                part, piece, used = deal[row] % parts, other, parts > 0
                            group = ((c * n + at) * most + part) * index.slices + piece
                            rows.append(row[used])
                            groups.append(group.astype(np.int64)[used])
                taken = batch.take(pa.array(np.concatenate(rows)))
                yield pa.record_batch([pa.array(np.concatenate(groups)), *taken.columns], ["group", "vec_id", "embedding"])

    kind = table.schema["embedding"].dataType.simpleString()
    return table.mapInArrow(run, f"group bigint, vec_id bigint, embedding {kind}")


def nearest_vectors(vectors: DataFrame, is_query: Column | str, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query vector.

    ``vectors`` has an integer ``vec_id`` and an ``embedding`` of numbers;
    ``is_query``, a condition on ``vec_id``, marks the queries. Every vector is
    indexed and is a candidate for every query but its own. Ranges are chosen
    so that about ``recall`` of the true neighbours are found; tables of up to
    three ranges are searched whole. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision, ties going
    to the smaller id. Queries with fewer than ``k`` candidates return them all.

    Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part, nor do rows without an id or with another length than most vectors.
    Rows that repeat an id count as one vector, by its best score.
    """
    table = usable(vectors)
    common = table.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 1
    table = table.filter(F.size("embedding") == dims)
    queries = table.filter(is_query)
    # Of equal vectors only those with the smallest ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    table = written(
        table.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("vec_id", "embedding"), "vectors"
    )
    sample = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toPandas()
    orderings = Orderings.fit(np.array(sample["embedding"].tolist() or [[1.0] * dims], np.float64))
    n = max(3, min(10_000, table.count() // RANGE_ROWS))
    fine = Index(dims, orderings, _key_edges(table, dims, orderings, n)) if len(sample) else None
    if fine is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    count = _narrowest(table, queries, fine, n, k, recall)
    # Ranges of the finer cut that fall together form one wider range.
    starts = np.flatnonzero(np.diff(np.arange(n) * count // n))
    index = Index(dims, orderings, fine.edges[:, starts])
    sizes = np.zeros((ORDERINGS, count), np.int64)
    for c, r, rows in _places(table, index).collect():
        sizes[c, r] = rows
    index.parts = np.ceil(sizes / GROUP_ROWS).astype(np.int64)
    asked = max((r.n for r in _places(queries, index).collect()), default=0)
    index.slices = max(1, -(-3 * asked // GROUP_ROWS))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        sides = [(t["vec_id"].to_numpy(), _matrix(t["embedding"].combine_chunks(), dims)) for t in (asking, own)]
        parts = list(_best(*sides[0], *sides[1], k)) if len(own) and len(asking) else []
        columns = [np.concatenate(c) for c in zip(*parts)][:3] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    grouped = [_dealt(rows, index, as_queries).groupBy("group") for rows, as_queries in ((table, False), (queries, True))]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    return _ranked(found.withColumn("places", F.lit(None)), k).select("query_id", "rank", "vec_id", "score")
