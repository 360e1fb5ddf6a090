"""Word splitting, connected components, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import drop_near_duplicates
from roadlens.llm.passages import remove_repeated_passages
from roadlens.llm.simhash import fingerprint, near_duplicates
from roadlens.llm.toxicity import BEGINNINGS, TERM_BITS, distinct, known_terms, row_terms
from roadlens.llm.words import ALPHANUMERIC, run_hashes, split_words
from roadlens.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \t\n", "one", "two words", "Été ÉTÉ naïve x  y 日本 🎉", "x" * 200, "a\x0bb\x0cc\x1cd\x85e", "it's-a TEST_1"]


def test_split_words_matches_patterns():
    for slice_bytes in (1, 40, 1 << 20):
        got = [[] for _ in ODD]
        for first, words in split_words(pa.array(ODD), slice_bytes=slice_bytes):
            for i in range(len(words.hash)):
                got[first + words.row[i]].append(words.text(i).decode())
        assert got == [WORD.findall(t or "") for t in ODD]
    hashes = {}
    for first, words in split_words(pa.array(["Same same SAME other", "x" * 65 + "a", "x" * 65 + "b"]), ALPHANUMERIC):
        hashes = words.hash.tolist()
        assert PLAIN.findall("same-same") == ["same", "same"]
    assert len(set(hashes[:3])) == 1 and len(set(hashes)) == 4


@pytest.mark.parametrize("length", [1, 2, 3, 10, 13])
def test_run_hashes_depend_on_the_run_alone(length):
    values = np.array([5, 6, 7] * 9, np.uint64)
    hashes = run_hashes(values, length)
    assert len(hashes) == len(values) - length + 1
    assert len(set(hashes.tolist())) == 3 and (hashes[3:] == hashes[:-3]).all()
    assert len(run_hashes(values[:length - 1], length)) == 0 if length > 1 else True


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {300: 200}
    assert dict(map(tuple, found)) == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _simhash(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, documents):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(4)]
    rows = list(enumerate(ODD))
    for text in base:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(300)] = "changed"
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [rows[-1], (None, rows[-1][1]), (5000, base[0].upper())]
    prints = [_simhash(t) for _, t in rows]
    assert prints == [fingerprint((t or "").encode(), 3) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in range(len(rows))]
    names = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    want = sorted((str(r[0]), f"{p:016x}", names[g]) for r, p, g in zip(rows, prints, group))
    got = sorted((str(a), b, c) for a, b, c in near_duplicates(documents(rows)).collect())
    assert got == want
    assert near_duplicates(documents([])).count() == 0


def _cut(rows, window):
    """The defined result, window by window."""
    texts = [(i if i is not None else -1, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, (i, k)), (i, k))
    out = []
    for i, words in texts:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (i, k):
                gone[k:k + window] = [True] * window
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("window,first_length", [(20, 10), (8, 2), (4, 2)])
def test_repeated_passages_match_brute_force(documents, window, first_length):
    rng = random.Random(window)
    shared = [" ".join(rng.choices("abcdefghijklmnop", k=25)) for _ in range(3)]
    rows = [(i, t) for i, t in enumerate(ODD)]
    for i in range(40):
        parts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(0, 30))) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(shared))
        rows.append((100 + i, "\n".join(parts)))
    rows += [(200, "la " * 70), (201, rows[30][1]), (201, rows[30][1]), (None, rows[31][1])]
    docs = documents(rows)
    got = remove_repeated_passages(docs.repartition(3), window, first_length)
    got = got.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    assert sorted(map(tuple, got.collect())) == _cut(rows, window)


def test_repeated_passages_of_nothing(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(documents([]), 20, 7)


def test_first_search_for_passages_reads_the_texts_once(documents):
    cut = remove_repeated_passages(documents([(i, " ".join(f"{i // 2}x{j}" for j in range(30))) for i in range(20)]))
    assert sorted((r.doc_id, r.n_removed) for r in cut.collect()) == [(i, 30 * (i % 2)) for i in range(20)]
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One pass each for the search, the comparison and the cut.
    assert plan.count("MapInArrow") == 3


def test_texts_without_an_id_keep_their_own_repeats(documents):
    repeated = [" ".join(f"a{i}x{j}" for j in range(22)) for i in range(1000)]
    single = [" ".join(f"b{i}x{j}" for j in range(25)) for i in range(1000)]
    rows = [(None, f"{t} {t}") for t in repeated] + [(None, t) for t in single]
    got = remove_repeated_passages(documents(rows)).collect()
    assert sorted((r.n_removed, r.kept) for r in got) == sorted([(22, t) for t in repeated] + [(0, t) for t in single])


def test_near_duplicates_under_one_id_are_told_apart(spark, documents):
    rng = random.Random(12)
    one, two, three = (" ".join(f"{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, one), (5, one), (5, two), (7, two), (7, three), (7, three), (None, three), (None, "alone here")]
    kept = drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", one), ("5", two), ("7", three), ("None", "alone here")])


def test_terms_of_texts_are_distinct_and_in_order():
    texts = ["the river the River riverbank", None, "", "stone, stone; the"]
    (_, words), = split_words(pa.array(texts), ALPHANUMERIC, BEGINNINGS)
    hashes = [words.hash, *words.prefixes.values()]
    pairs = sorted({(int(r), int(h) >> 64 - TERM_BITS) for column in hashes for r, h in zip(words.row, column) if h})
    assert [*zip(*(c.tolist() for c in row_terms(words)))] == pairs
    known = np.unique([term for _, term in pairs])[::2]
    expected = [(r, known.tolist().index(term)) for r, term in pairs if term in known]
    assert [*zip(*(c.tolist() for c in known_terms(words, known)))] == expected
    assert distinct(np.array([3, 1, 3, 2, 1])).tolist() == [1, 2, 3] and distinct(np.zeros(0, np.int64)).tolist() == []
