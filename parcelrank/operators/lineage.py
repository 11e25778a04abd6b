"""Cutting lineage of iterative or reused intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.sources.files import new_scratch_dir


_watching: list[list[str]] = []


@contextmanager
def made_tables() -> Iterator[list[str]]:
    """The folders that :func:`materialize` writes meanwhile, for a caller that removes them when nothing reads them any more."""
    made: list[str] = []
    _watching.append(made)
    try:
        yield made
    finally:
        _watching.pop()


def materialize(df: DataFrame, purpose: str = "stage", **options: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh folder under the shared checkpoint directory and read it back.

    The plan runs once; the returned DataFrame reads the saved files, so a
    lost executor re-reads them instead of re-running the whole lineage.
    Returns the DataFrame and the folder (which the caller may remove once
    nothing reads it any more). ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    for made in _watching:
        made.append(path)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path), path


def numbered_rows(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """The rows of ``df`` as column ``doc``, written once with a number of their own in ``row``.

    The numbers tell rows apart whose ids repeat or are null.
    """
    return materialize(df.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), purpose)[0]
