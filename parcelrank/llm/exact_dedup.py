"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their characters without white space.
A Misra-Gries summary finds the digests that can cover more than a fixed share
of all rows. At most ``1 / support`` digests can, so the exact winners of these
groups fit in a broadcast of known size, and their rows are decided where they
lie. All other digests are grouped by an ordinary shuffle, in which no group
can hold more than ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import ASCII_SPACE
from parcelrank.operators.lineage import materialize, numbered_rows

SUPPORT = 0.0005  # share of all rows above which a digest counts as frequent


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, ""), "UTF-8"), 256)


def _winner() -> list[Column]:
    """The kept row of a group: most code points first, then the smallest id (null ids last), then the first row."""
    best = F.min(F.struct((-F.col("n_points")).alias("shortfall"), F.col("id").isNull().alias("no_id"), "id", "row"))
    return [best.alias("keep"), F.count(F.lit(1)).alias("group_size")]


def _decide(texts: DataFrame, support: float) -> DataFrame:
    """``row``, ``id``, ``keep`` (the kept row), ``group_size`` and ``text_sha256`` for each ``row``, ``id`` and ``text``."""
    rows, _ = materialize(
        texts.select(
            "row", "id", text_digest(F.col("text")).alias("text_sha256"), F.length(F.coalesce("text", F.lit(""))).alias("n_points")
        ),
        "digests",
    )
    candidates = rows.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256").agg(*_winner())
    ).filter("group_size > 1")
    frequent, _ = materialize(frequent.coalesce(1), "frequent-digests")
    marked = rows.join(F.broadcast(frequent), "text_sha256", "left")
    rest = marked.filter("keep is null").drop("keep", "group_size")
    grouped = rest.join(rest.groupBy("text_sha256").agg(*_winner()), "text_sha256")
    return marked.filter("keep is not null").unionByName(grouped)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the document of the group with the most code points, at
    equal length the one with the smallest id. Exactly one row of a group is
    kept, also if ids repeat; null ids come last. A null text counts as empty, and
    empty texts form one group. An empty input gives an empty result. Columns
    other than the id and the text are ignored, so their names cannot clash.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _decide(texts, support).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies; all columns stay as they are."""
    rows = numbered_rows(docs)
    texts = rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    dropped = _decide(texts, SUPPORT).filter("row != keep.row").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
