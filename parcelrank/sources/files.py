"""Small Hadoop file-system helpers (work on local, HDFS and object-store paths)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def matching_files(spark: SparkSession, pattern: str) -> list:
    """Status of each file or folder that matches a path or glob pattern."""
    fs, p = _fs_path(spark, pattern)
    return list(fs.globStatus(p) or [])


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``.

    Intermediate tables that cut lineage go here, so they survive the loss of
    an executor. Raises when the session names no such folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return d


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared scratch root for this run."""
    return join_path(scratch_root(spark), "parcelrank", f"{purpose}-{uuid.uuid4().hex}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created itself (never an input or output path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
