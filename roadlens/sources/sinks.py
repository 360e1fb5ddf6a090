"""Writers: tables, topics, documents and console previews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from roadlens.session import exists, move_folder, remove_folder, run_folder

# Options by which a document store connector replaces documents on the event id instead of adding them.
UPSERT_OPTIONS = {"mongodb": {"operationType": "replace", "idFieldList": "event_id"}}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write a table (Parquet by default), optionally partitioned by columns.

    By default an existing path is an error: the library never replaces data
    at a caller's path unless the caller asks for ``mode="overwrite"``.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage in a way that survives lost executors, and gives Spark the
    table's true size for the joins that follow.
    """
    path = run_folder(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(df: DataFrame, by: str, paths: dict[str, str], partition_by: list[str] | None = None) -> None:
    """Write every row to the path of its value of ``by``, in one pass over ``df``.

    The rows are written side by side next to the first path, and each folder
    is then moved to its own path. A value without rows gives an empty table.
    An existing path is an error.
    """
    spark = df.sparkSession
    for path in paths.values():
        if exists(spark, path):
            raise FileExistsError(path)
    stage = f"{next(iter(paths.values())).rstrip('/')}-{uuid.uuid4().hex}"
    write_table(df.filter(df[by].isin(*paths)), stage, partition_by=[by, *(partition_by or [])])
    for value, path in paths.items():
        if exists(spark, f"{stage}/{by}={value}"):
            move_folder(spark, f"{stage}/{by}={value}", path)
        else:
            write_table(spark.createDataFrame([], df.drop(by).schema), path)
    remove_folder(spark, stage)


def write_topics(routed: DataFrame, fmt: str = "parquet", path: str | None = None,
                 options: dict | None = None) -> None:
    """Publish ``(topic, value)`` rows, unchanged and without key.

    ``fmt="kafka"`` sends each row to the topic named in its ``topic`` column
    through Spark's Kafka sink (``kafka.bootstrap.servers`` in ``options``).
    Any file format writes one folder per topic under ``path``.
    """
    if fmt == "kafka":
        routed.select("topic", "value").write.format("kafka").options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    routed.write.mode("errorifexists").format(fmt).options(**(options or {})).partitionBy("topic").save(path)


def write_documents(docs: DataFrame, fmt: str = "parquet", path: str | None = None,
                    options: dict | None = None, mode: str = "append") -> None:
    """Write congestion documents in bulk.

    A document store replaces stored documents of the same event, by the
    connector options in ``UPSERT_OPTIONS``; ``options`` come on top. With
    files, documents are appended under ``path``.
    """
    writer = docs.write.mode(mode).format(fmt).options(**(UPSERT_OPTIONS.get(fmt, {}) | (options or {})))
    if path is not None:
        writer = writer.option("path", path)
    writer.save()


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows (no order implied)."""
    df.show(n, truncate=False)
