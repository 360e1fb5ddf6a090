"""Corpus preparation jobs over a folder of tables, one function per result.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.cross_entropy import score_cross_entropy
from roadlens.llm.decontaminate import mark_contamination, matched_items
from roadlens.llm.main_text import extract_main_text
from roadlens.llm.neighbours import nearest_vectors
from roadlens.llm.passages import remove_repeated_passages
from roadlens.llm.quality import score_quality, train_quality
from roadlens.llm.runs import periodic_runs
from roadlens.llm.secrets import scan_secrets
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.source_mix import mix_sources
from roadlens.llm.tables import corpus_table
from roadlens.llm.toxicity import score_toxicity, train_toxicity

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(corpus_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def _span_text(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = scan_secrets(corpus_table(spark, folder, "documents"), keep=["doc_id"])
    known = ["assign", "access", "hex"]
    base = F.filter("secrets", lambda s: s["kind"].isin(known))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in known]
    return found.select("doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(F.col("secrets")).alias("spans"))


def _fold(modulus: int) -> Column:
    """The fold of a document for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxicity_model(spark: SparkSession, folder: str):
    """The toxicity model fitted on the labels outside the held-out fold."""
    labels = corpus_table(spark, folder, "labels").filter(_fold(3) != 1)
    return train_toxicity(corpus_table(spark, folder, "documents"), labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    cut = remove_repeated_passages(corpus_table(spark, folder, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with a fifth of the labels held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").filter(_fold(5) != 0)
    scored = score_quality(docs, train_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(corpus_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def closeness_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to texts labelled as good than to the whole corpus."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    good = corpus_table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    return score_cross_entropy(docs, target_ids=good)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    docs, items = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")
    marked = mark_contamination(docs, items, window=10, keep=["doc_id"]).withColumn("items", matched_items(F.col("matches")))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(corpus_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.withColumn("longest", F.named_struct(
        F.lit("start"), -longest["col2"], F.lit("length"), longest["length"], F.lit("period"), -longest["col3"]
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
