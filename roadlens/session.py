"""Session settings the jobs rely on, and where they keep their working files.

* All times are UTC. Jobs pin ``spark.sql.session.timeZone`` to UTC so that
  parsing, formatting and calendar truncation never depend on where the
  driver runs.
* Working files (stream checkpoints, materialised intermediate tables) go
  under the shared folder named by ``spark.checkpoint.dir``. On a cluster this
  must be set to a shared file system; only a local session gets a private
  temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    Falls back to the SparkContext's checkpoint folder. When neither is set
    on a local session a temporary folder is created and registered as the
    context's checkpoint folder; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running roadlens jobs"
            )
        root = tempfile.mkdtemp(prefix="roadlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/roadlens/{name}/{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """A path and its (Hadoop) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it doesn't exist."""
    hpath, fs = _located(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final place, which must be free; copies only between file systems."""
    (src, src_fs), (dst, dst_fs) = _located(spark, source), _located(spark, target)
    if dst_fs.exists(dst):
        raise FileExistsError(target)
    dst_fs.mkdirs(dst.getParent())
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    same = src_fs.getUri().equals(dst_fs.getUri())
    moved = src_fs.rename(src, dst) if same else spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, True, conf)
    if not moved:
        raise OSError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    hpath, fs = _located(spark, path)
    fs.delete(hpath, True)
