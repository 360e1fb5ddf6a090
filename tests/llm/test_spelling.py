"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from roadlens.llm.spelling import _spread, count_words, near_words, spelling_variants


def one_edit(a, b):
    """One inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:]


def expected(texts, min_letters=7, min_count=2, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    rows, form = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = (n, len(near), form[word] and counts[form[word]])
    root = lambda w: w if form[w] is None else root(form[w])
    return {w: (form[w], root(w), *r) for w, r in rows.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abÉéñxyz", k=rng.randint(7, 9)))
        for _ in range(6):
            k = rng.randint(0, len(word) - 1)
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("abcéñ") + word[k:], word[:k] + rng.choice("abcéñ") + word[k + 1:]])
            words += [word] * rng.choice([1, 2, 3, 25, 260, 2_700])
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "The THE the", "Straße-straße_Straße; 'Recieve' recieve " + "receive " * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    want = expected(texts)
    assert found(spelling_variants(docs)) == want
    assert want["recieve"][0] is None and len({w for w, r in want.items() if r[0] and r[0] != r[1]}) > 0
    assert found(spelling_variants(docs, min_letters=8, min_count=20, ratio=3)) == expected(texts, 8, 20, 3)


def test_every_single_edit_is_found_once(spark):
    word = "aabbaacaab"
    edits = {word[:k] + c + word[k + d:] for k in range(11) for c in ("", "a", "b", "é") for d in (0, 1)} - {word}
    rows = [(0, word)] + [(i + 1, w) for i, w in enumerate(sorted(edits))]
    near = {r.id: r.n_near for r in near_words(spark.createDataFrame(rows, "id bigint, word string")).collect()}
    assert near[0] == sum(one_edit(word, w) for w in edits) == len(edits)


def test_a_word_has_sixteen_signatures(spark):
    words = spark.createDataFrame([(0, "received"), (1, "straßen"), (2, "aaaaaaa")], "id bigint, word string")
    assert {r.id: r["count"] for r in _spread(words).groupBy("id").count().collect()} == {0: 16, 1: 16, 2: 16}


def test_only_plain_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCOLIER école ÉCOLIER",), ("Received RECEIVED received",), (None,), ("",)], "text string")
    assert {r.word: r.n for r in count_words(docs, 7, 1).collect()} == {"Écolier": 2, "received": 3}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id bigint, text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
