"""Corpus tables and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, made longer until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
