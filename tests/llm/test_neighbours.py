"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from roadlens.llm import neighbours
from roadlens.llm.neighbours import hilbert_keys, nearest_vectors

TENTH = "vec_id % 10 = 0"


def exact(ids, vectors, k):
    """``query -> [(vec_id, score)]`` over all pairs."""
    scores = vectors @ vectors.T
    want = {}
    for i in np.flatnonzero(ids % 10 == 0):
        order = [j for j in np.lexsort((ids, -scores[i])) if ids[j] != ids[i]][:k]
        want[int(ids[i])] = [(int(ids[j]), scores[i, j]) for j in order]
    return want


def found(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbouring_cells(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_over_narrow_ranges(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 50)
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 150)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 16))
    if clusters:
        vectors = rng.normal(size=(clusters, 16))[rng.integers(0, clusters, 4_000)] * 3 + vectors * 0.3
    ids = rng.permutation(4_000)
    table = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id bigint, embedding array<double>")
    got, want = found(nearest_vectors(table, TENTH, k=10)), exact(ids, vectors, 10)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    at = dict(zip(ids.tolist(), vectors))
    assert all(s == pytest.approx(at[q] @ at[i]) for q, near in got.items() for i, s in near)


def test_small_tables_are_exact_with_ties_copies_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0, 2.0]) for i in range(0, 60)] + [(i, [float(i % 7), 1.0, -1.0]) for i in range(60, 100)]
    odd = [(200, None), (210, [0.0, 0.0, 0.0]), (220, [1.0, None, 1.0]), (230, [nan, 1.0, 1.0]), (240, [inf, 1.0, 1.0]),
           (250, [1.0, 2.0]), (None, [9.0, 9.0, 9.0]), (20, [1.0, 0.0, 2.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, score string")
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert found(nearest_vectors(table, TENTH, k=5)) == {q: v for q, v in exact(ids, vectors, 5).items()}
    few = found(nearest_vectors(table.filter("vec_id < 3"), TENTH, k=5))
    assert few == {0: [(1, 5.0), (2, 5.0)]}
    assert nearest_vectors(table.limit(0), TENTH).count() == 0
    assert nearest_vectors(table, "false").count() == 0
