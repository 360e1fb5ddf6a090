"""Each stage of the corpus pipeline, and all of them in a row, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

ITEM = "one two three four five six seven eight nine ten eleven"
KEY = "q7Rk2ZpX9vLm4TbW8sHd3NcY6fJg1QaE"  # made up for the test


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(1)
    words = [f"{a}{b}" for a in ("stone", "river", "green", "walk", "house", "light") for b in ("s", "er", "ing", "ful", "less", "ly")]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(200)}
    toxic = {i for i in texts if i % 5 == 0}
    texts |= {i: f"{texts[i]} you idiot moron" for i in toxic}
    texts |= {301: texts[1], 302: f"{texts[2]} {ITEM}", 303: f"{texts[3]} {' '.join(rng.choices(words, k=60))} key {KEY} end"}
    rows = [(i, t, "en", "ab"[i % 2], len(t), "mine") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, `key` string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic


def test_stages_one_by_one(spark, tables):
    folder, texts, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    for stage, gone in ((P.drop_toxic, toxic), (P.drop_near_duplicates, {301}), (P.drop_benchmark_leaks, {302})):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and ids(kept) == set(texts) - gone
        assert {r.key for r in kept.select("key").distinct().collect()} == {"mine"}
    masked = {r.doc_id: r for r in P.mask_secrets(spark, docs, folder).collect()}
    assert masked[303].text == texts[303].replace(KEY, "[secret]") and masked[303].n_chars == len(masked[303].text)
    assert all(masked[i].text == t for i, t in texts.items() if i != 303)
    mixed = P.mix(spark, docs, folder)
    assert set(docs.columns) < set(mixed.columns) and mixed.filter("copies NOT IN (1, 2)").count() == 0


def test_whole_pipeline(spark, tables):
    folder, texts, toxic = tables
    out = {r.doc_id: r for r in P.run(spark, folder).collect()}
    assert not set(out) & (toxic | {301, 302}) and len(out) > 0.6 * len(texts)
    assert all(KEY not in r.text for r in out.values())
