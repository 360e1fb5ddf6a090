"""What the corpus jobs return over a folder of tables: digests, folds and flags, recomputed plainly."""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import pytest

from roadlens.llm import queries

PROSE = "the green river walks slowly under the bright old house "
ITEM = "one two three four five six seven eight nine ten eleven"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents; the insults and credentials in them only serve the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows, labels = [], []
    for i in range(240):
        text = f"{PROSE * (2 + i % 3)}number{i} "
        text += "you idiot moron " if i % 4 == 0 else ""
        text += f"token: {'a1' * (3 + i % 4)}; AKIA{'Z9' * 8} " if i % 5 == 0 else ""
        text += ITEM.upper() if i % 7 == 0 else ""
        rows.append((i, text, "en", "ab"[i % 2], len(text)))
        labels.append((i, int(i % 4 != 0), int(i % 4 == 0)))
    rows += [(900, None, None, None, None), (901, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("b2", ITEM), ("a1", ITEM + " twelve"), ("c3", "never seen anywhere"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_counts_and_digest(spark, tables):
    folder, texts = tables
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in queries.secret_spans(spark, folder).collect():
        found = [(m.start(), "assign", m.end()) for m in assign.finditer(texts[r.doc_id]) if len(m[2]) >= 8]
        found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", texts[r.doc_id]) if len(m[0]) >= 16]
        base = ",".join(f"{kind}:{a}:{b}" for a, kind, b in sorted(found))
        assert (r.n_assign, r.n_access, r.n_hex) == (sum(k == "assign" for _, k, _ in found), sum(k == "access" for _, k, _ in found), 0)
        assert r.base_sha256 == _sha(base) and set(filter(None, base.split(","))) <= set(r.spans.split(","))


@pytest.mark.parametrize("job, modulus, fold, cut", [
    (queries.toxicity_scores, 3, 1, queries.TOXIC_FROM), (queries.quality_votes, 5, 0, queries.GOOD_FROM),
])
def test_folds_and_predictions(spark, tables, job, modulus, fold, cut):
    folder, texts = tables
    rows = job(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % modulus == fold)
        assert r.predicted == int(r.score >= cut) and 0 <= r.score <= 1


def test_benchmark_leak_digest(spark, tables):
    folder, texts = tables
    for r in queries.benchmark_leaks(spark, folder).collect():
        leaked = ITEM.upper() in texts[r.doc_id]
        assert (r.contaminated, r.n_hit, r.n_items) == (leaked, 11 * leaked, 2 * leaked)
        assert r.items_sha256 == _sha("a1,b2" if leaked else "")


def test_repeated_passage_digest(spark, tables):
    folder, texts = tables
    for r in queries.repeated_passages(spark, folder).collect():
        words = texts[r.doc_id].split()
        assert r.n_words == len(words) and 0 <= r.n_removed <= r.n_words
        if r.n_removed == 0:
            assert r.kept_sha256 == _sha(" ".join(words))
