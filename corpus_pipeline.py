"""Prepare a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, folder)``, works on all documents its
predecessor kept and returns the columns of ``documents``; the last one adds
how the mix uses each document. ``folder`` holds the tables the stages refer
to. ``run`` writes each stage's result under ``spark.checkpoint.dir`` and reads
it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.decontaminate import remove_contaminated
from roadlens.llm.queries import TOXIC_FROM, toxicity_model
from roadlens.llm.secrets import scan_secrets
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.source_mix import mix_sources
from roadlens.llm.tables import corpus_table, free_name
from roadlens.llm.toxicity import score_toxicity
from roadlens.sources.sinks import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return scored.filter(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Different texts under one id are documents of their own.
    """
    # Rows without an id come behind all others.
    key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")
    )
    name = free_name(docs, "key")
    keyed = docs.withColumn(name, key)
    groups = near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    first = groups.select(F.col("component_id").alias(name)).distinct()
    # The ids kept grow with the documents, so they are never broadcast.
    kept = keyed.join(written(first, "kept-documents").hint("merge"), name, "left_semi")
    return kept.dropDuplicates([name]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return remove_contaminated(docs, corpus_table(spark, folder, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a label in place of every secret."""
    masked = scan_secrets(docs, masked=True).select(*docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mix, with ``copies``: how often each is used."""
    mixed = mix_sources(docs).filter("taken > 0")
    return mixed.withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
