"""Starting checkpointed stream queries and reading their results back.

* ``start`` runs a query with a checkpoint, either continuously with a
  processing-time trigger (30 s as deployed) or once over everything
  available (``available_now=True``, for scheduled runs and tests). A
  restart with the same checkpoint resumes offsets and state.
* Stateful aggregations run in ``update`` mode. Each micro-batch's changed
  groups are written to ``<path>/batch_id=<n>``, overwriting that folder, so
  a retried batch replaces its own output and never duplicates it.
  ``read_update_log`` returns the latest version of every group.
* Every ``SNAPSHOT_EVERY`` batches the latest version of every group is also
  written as a snapshot. Readers open the last complete snapshot and the
  batches after it, so their work doesn't grow with the age of the stream. A
  snapshot only adds files: when writing one fails, readers keep using the one before.
* Stateless queries use the file sink, which is exactly-once through its
  own commit log.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlens.session import exists, subfolders

DEPLOYED_TRIGGER = "30 seconds"
BATCH_COLUMN = "batch_id"
SNAPSHOT_EVERY = 100


def _trigger(writer, available_now: bool, interval: str):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start(
    stream: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    interval: str = DEPLOYED_TRIGGER,
    options: dict | None = None,
    name: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Start (and by default wait for) one checkpointed stream query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).options(**(options or {}))
        if path is not None:
            writer = writer.option("path", path)
    query = _trigger(writer, available_now, interval).start()
    if wait and available_now:
        query.awaitTermination()
    return query


def batch_writer(path: str, fmt: str = "parquet", partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to its own batch folder (idempotent).

    Only the folder of that batch id, which this writer itself creates, is
    ever replaced: a retried batch rewrites its own output. ``partition_by``
    sorts the rows of a batch into folders, so that one pass writes several
    kinds of rows (see ``read_batches``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_update_log(
    agg_stream: DataFrame, path: str, checkpoint: str, *, keys: list[str], available_now: bool = True,
    interval: str = DEPLOYED_TRIGGER, name: str | None = None, preview: int | None = None,
    also: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation by ``keys`` in update mode, logging changed groups per batch.

    ``also`` gets every batch's changed groups, read back from the log. With
    ``preview`` the first ``preview`` of them are printed, as a console sink would.
    """
    write = batch_writer(path)

    def write_and_show(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        # Read back what was written; using the batch again would compute it again.
        changed = read_batch(batch.sparkSession, path, batch_id, batch.schema)
        if also:
            also(changed)
        if preview:
            changed.show(preview, truncate=False)
        snapshot_if_due(batch.sparkSession, path, keys, batch.schema, batch_id)

    return start(
        agg_stream, checkpoint, output_mode="update", foreach_batch=write_and_show,
        available_now=available_now, interval=interval, name=name,
    )


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """The rows that ``batch_writer`` wrote for one batch."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType, **kinds: str) -> DataFrame:
    """All rows written by ``batch_writer`` with their ``batch_id``; empty when none were.

    ``kinds`` (``outcome="scored"``) picks rows by the column that batches are partitioned by.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    with_batch = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
    for column in kinds:
        with_batch = with_batch.add(column, "string")
    rows = spark.read.schema(with_batch).parquet(path)
    for column, value in kinds.items():
        rows = rows.filter(F.col(column) == value).drop(column)
    return rows


def _snapshots(path: str) -> str:
    # Spark's readers skip names that start with an underscore when they read the log itself.
    return f"{path}/_snapshots"


def _numbers(folders: list[str]) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in folders if name.startswith(f"{BATCH_COLUMN}="))


def log_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The last complete snapshot and the batches after it, of batches before ``before`` if given."""
    upto = lambda numbers: [n for n in numbers if before is None or n < before]
    done = [n for n in upto(_numbers(subfolders(spark, _snapshots(path))))
            if exists(spark, f"{_snapshots(path)}/{BATCH_COLUMN}={n}/_SUCCESS")]
    last = done[-1:]
    later = [n for n in upto(_numbers(subfolders(spark, path))) if not last or n > last[0]]
    return [f"{_snapshots(path)}/{BATCH_COLUMN}={n}" for n in last] + [f"{path}/{BATCH_COLUMN}={n}" for n in later]


def _latest(spark: SparkSession, folders: list[str], keys: list[str], schema: StructType) -> DataFrame:
    """Latest version of every group over some folders of a log."""
    if not folders:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(*folders)
    number = F.regexp_extract("_metadata.file_path", rf".*/{BATCH_COLUMN}=(\d+)/", 1).cast("long")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*values), number).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, "_v.*")


def write_snapshot(spark: SparkSession, path: str, keys: list[str], schema: StructType, batch_id: int) -> None:
    """Store the latest version of every group up to and including ``batch_id``."""
    # A snapshot of the same batch may be left over from a failed attempt; it is replaced, not read.
    folders = log_folders(spark, path, before=batch_id) + [f"{path}/{BATCH_COLUMN}={batch_id}"]
    batch_writer(_snapshots(path))(_latest(spark, folders, keys, schema), batch_id)


def snapshot_if_due(spark: SparkSession, path: str, keys: list[str], schema: StructType, batch_id: int) -> None:
    """Write a snapshot after every ``SNAPSHOT_EVERY`` batches."""
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        write_snapshot(spark, path, keys, schema, batch_id)


def read_update_log(spark: SparkSession, path: str, keys: list[str], schema: StructType, before: int | None = None) -> DataFrame:
    """Latest logged version of every group (the current state of the aggregation), or the one ``before`` a batch."""
    return _latest(spark, log_folders(spark, path, before), keys, schema).select(*schema.fieldNames())


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows committed by a file sink; empty when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
