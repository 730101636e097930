"""Small helpers over the Hadoop FileSystem of the session. Commits
rename a finished folder into place, so outputs need a store with atomic renames (local
disk, HDFS); tables can be read from any store."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a folder; returns False when `dst` already exists."""
    p_src, fs = _path(spark, src)
    p_dst, _ = _path(spark, dst)
    if fs.exists(p_dst):
        return False
    parent = p_dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p_src, p_dst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself during the current run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's tables under the cluster's shared checkpoint
    folder (`spark.checkpoint.dir`), which every executor can reach."""
    base = spark.sparkContext.getCheckpointDir() or _shared_folder(spark)
    return f"{base.rstrip('/')}/ordermill-{name}-{uuid.uuid4().hex[:12]}"


def stored_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder that keeps `name` for the tables under `root`, the same in every session
    with the same `spark.checkpoint.dir`."""
    key = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{_shared_folder(spark).rstrip('/')}/ordermill-{name}-{key}"


def _shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return folder


def write_once(df, path: str, *, fmt: str = "parquet", partition_by=None, options=None) -> bool:
    """Write `df` to `path` exactly once.

    The data goes to a hidden attempt folder beside `path` and is renamed into place
    only when complete, so readers never see half a table and a retried job (for example
    a replayed micro-batch) never writes a second copy. Returns False when `path` was
    already committed by an earlier attempt, in which case nothing is written.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent, _, leaf = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{leaf}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(attempt)
    if not rename(spark, attempt, path):
        delete_own(spark, attempt)
        return False
    return True
