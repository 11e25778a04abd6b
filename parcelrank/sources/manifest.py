"""Input fingerprints: SHA-256 of each input file's complete bytes, computed by Spark tasks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.config import INPUT_FILE_CANDIDATES, INPUT_TABLES

MISSING_OPTIONAL = "MISSING (optional)"

CHUNK_BYTES = 8 * 1024 * 1024


def _hash_files(chunk_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = []
            for path in batch["path"]:
                if path.startswith("file:"):
                    files, inner = fs.LocalFileSystem(), path.removeprefix("file:")
                else:
                    files, inner = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
                digest = hashlib.sha256()
                with files.open_input_stream(inner) as stream:
                    while chunk := stream.read(chunk_bytes):
                        digest.update(chunk)
                digests.append(digest.hexdigest())
            yield pd.DataFrame({"path": batch["path"], "sha": digests})

    return run


def file_digests(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(path, sha) for every file under ``path``: SHA-256 of its complete bytes.

    Tasks read each file in chunks, whatever its size, through Arrow's file
    systems (local, HDFS, S3, GCS). Listing reads only file metadata.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    dealt = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return dealt.mapInPandas(_hash_files(chunk_bytes), "path string, sha string")


def file_digest(spark: SparkSession, path: str) -> DataFrame:
    """One row (sha256) for a file, or for a folder of part files.

    For a folder, the digest is the SHA-256 of the sorted ``relative-path:digest``
    lines of its files, so it still depends only on the bytes and names inside.
    """
    files = file_digests(spark, path)
    base_name = path.rstrip("/").split("/")[-1]
    entries = files.select(F.substring_index(F.col("path"), base_name + "/", -1).alias("rel"), "sha")
    return entries.agg(
        F.count(F.lit(1)).alias("n"),
        F.first("sha").alias("only"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "rel", "sha"))), "\n"), 256).alias("combined"),
    ).select(F.when(F.col("n") == 1, F.col("only")).otherwise(F.col("combined")).alias("sha256"))


def input_manifest(spark: SparkSession, paths: dict[str, str | None]) -> DataFrame:
    """One row per expected input: position, input, file, sha256.

    An absent optional input records ``MISSING (optional)``; a missing required
    input is an error.
    """
    rows = []
    for pos, (name, required) in enumerate(INPUT_TABLES, start=1):
        p = paths.get(name)
        if p is None:
            if required:
                raise FileNotFoundError(f"Missing required input table: {name}")
            part = spark.range(1).select(
                F.lit(INPUT_FILE_CANDIDATES[name][0]).alias("file"), F.lit(MISSING_OPTIONAL).alias("sha256")
            )
        else:
            part = file_digest(spark, p).select(F.lit(p.rstrip("/").split("/")[-1]).alias("file"), "sha256")
        rows.append(part.select(F.lit(pos).alias("position"), F.lit(name).alias("input"), "file", "sha256"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
