"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``docs`` with an integer ``label``, for at most ``max_rows`` labelled ids.

    The sample is drawn by a hash of the id, so reruns agree. Its ids are few
    enough to broadcast: the texts are filtered where they are read. Ids with
    several labels count as 1 if any is; NULL ids and labels are ignored.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")
