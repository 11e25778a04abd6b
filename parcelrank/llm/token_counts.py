"""Exact token totals for every context length from one length histogram.

Documents are counted by encoded length once. With the number of documents and
tokens at or above each length, every question about a context limit L has an
exact answer: a document keeps ``min(length, L)`` tokens, so the corpus keeps all
tokens of shorter documents plus L for each of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks
from parcelrank.llm.tokens import piece_ids
from parcelrank.operators.lineage import materialize

LENGTH_BLOCK = 1024
CONTEXT_LIMITS = tuple(2**k for k in range(7, 21))  # 128 to about a million tokens


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of each text, its closing token included; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = piece_ids(tokenizer_path)
        for b in blocks(batches):
            n = [len(t) // 4 + 1 for t in ids.of(b.column("text").to_pylist())]
            yield pa.record_batch([pa.array(n, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "n_tokens bigint")


def length_histogram(lengths: DataFrame, limits: tuple[int, ...] = ()) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit, and one for each of the other ``limits``.

    ``documents`` have exactly this length, ``documents_up_to`` at most, and
    ``quantile`` is their share of all documents. ``documents_cut`` are longer.
    ``tokens_kept`` and ``tokens_lost`` split ``total_tokens`` when every
    document is cut to this length. Empty input gives no rows.

    Running totals are summed within blocks of lengths and then over the blocks,
    so no task has to sort all lengths.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    asked = lengths.sparkSession.createDataFrame([(n, 0) for n in limits], "n_tokens bigint, documents bigint")
    counts = counts.unionByName(asked).groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    counts, _ = materialize(counts, "length-counts")  # small, and used twice below
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / LENGTH_BLOCK))
    tokens = F.col("documents") * F.col("n_tokens")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    every = Window.partitionBy()
    sums = sums.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
        F.sum("d").over(every).alias("total_documents"),
        F.sum("t").over(every).alias("total_tokens"),
    )
    above = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("d_later") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    cut_tokens = F.col("t_later") + F.coalesce(F.sum(tokens).over(above), F.lit(0))
    lost = F.col("cut_tokens") - F.col("documents_cut") * F.col("n_tokens")
    return (
        counts.join(sums, "block")
        .filter("total_documents > 0")
        .withColumns({"documents_cut": cut, "cut_tokens": cut_tokens})
        .select(
            "n_tokens",
            "documents",
            (F.col("total_documents") - F.col("documents_cut")).alias("documents_up_to"),
            ((F.col("total_documents") - F.col("documents_cut")) / F.col("total_documents")).alias("quantile"),
            "documents_cut",
            (F.col("total_tokens") - lost).alias("tokens_kept"),
            lost.alias("tokens_lost"),
            "total_tokens",
        )
    )
