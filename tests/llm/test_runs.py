"""Periodic runs against a plain search over all stretches of words."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from roadlens.llm.runs import find_runs, periodic_runs, shortest_repeat
from roadlens.llm.words import split_words


def plain_runs(words, min_length=6, min_periods=4):
    """All runs by trying every period and extending every stretch."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(min_length, min_periods * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def runs_of(texts, **limits):
    got = [[] for _ in texts]
    for first, words in split_words(pa.array(texts, pa.string())):
        for row, *run in find_runs(words, **limits).tolist():
            got[first + row].append(tuple(run))
    return got


@pytest.mark.parametrize("letters, limits", [
    ("ab", {}), ("abc", {}), ("abcde", {}), ("ab", {"min_length": 12, "min_periods": 2}), ("abc", {"min_length": 2, "min_periods": 3}),
])
def test_runs_equal_plain_search(letters, limits):
    rng = random.Random(len(letters))
    texts = []
    for _ in range(150):
        words = rng.choices(letters, k=rng.randint(0, 60))
        at, part = rng.randint(0, len(words)), rng.choices(letters, k=rng.randint(1, 6))
        words[at:at] = part * rng.randint(1, 8) + part[:rng.randint(0, len(part))]
        texts.append(" ".join(words))
    assert runs_of(texts, **limits) == [plain_runs(t.split(), **limits) for t in texts]


def test_shortest_repeat():
    assert shortest_repeat(6, 4) == 5
    assert shortest_repeat(20, 4) == 15


def test_periodic_runs_of_odd_rows(spark):
    long_text = "one two three " * 60_000 + "end"
    rows = [
        (1, "x go go go go go go y", "a"), (2, None, "a"), (3, "  ", "b"), (4, "a b c", "b"), (4, "a b c", "b"),
        (5, "no no no no no no", None), (None, "la di la di la di la di la di la", "c"), (6, long_text, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {}
    for r in periodic_runs(docs).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert found[1] == [(8, [(1, 6, 1)], "x go y")]
    assert found[2] == found[3] == [(0, [], "")]
    assert found[4] == [(3, [], "a b c")] * 2
    assert found[5] == [(6, [(0, 6, 1)], "no")]
    assert found[None] == [(11, [(0, 11, 2)], "la di")]
    assert found[6] == [(180_001, [(0, 180_000, 3)], "one two three end")]
    assert periodic_runs(docs.limit(0)).count() == 0
