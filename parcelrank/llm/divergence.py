"""How the wording of a language's sources differs.

Every source of a language is a row of a matrix of term counts, every common
term a column. Most cells are empty, and two sources that both lack a term
differ there by a fixed amount. A quadtree over the matrix finds the empty
squares, which are priced as a whole; only squares with counts are followed
down to single cells, for many pairs of sources at once. Spark deals the
matrix out in blocks of sources and terms. All numbers are whole, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks, flat_bytes
from parcelrank.operators.lineage import materialize
from parcelrank.operators.ranking import top_k_per_group

MIN_DOCS = 10
TOP_TERMS = 10
K = 2  # the quadtree cuts a square into K x K smaller ones
BLOCK_TERMS = 4096
BLOCK_SOURCES = 256
TASK_BYTES = 16 * 1024 * 1024  # text that a task counts at a time
FRONT = 1 << 17  # squares followed at a time

# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, ``count``, ``docs`` that hold it) of ``docs`` with text, lang and source; nulls count as ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, block_bytes=TASK_BYTES):
            data, offsets = flat_bytes(b.column("text"))
            letters = pa.py_buffer(data.tobytes().translate(TERM_BYTES))
            words = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(b), pa.py_buffer(offsets), letters))
            word, doc = words.flatten(), pc.list_parent_indices(words)
            there = pc.not_equal(word, "")
            word, doc = word.filter(there).dictionary_encode(), doc.filter(there).to_numpy()
            if not len(doc):
                continue
            # Once per document and term, then once per (lang, source) and term.
            in_doc, times = np.unique(doc << 32 | word.indices.to_numpy(), return_counts=True)
            lang, source = (pc.fill_null(b.column(c), "").dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys, which = np.unique(group[in_doc >> 32] << 32 | in_doc & 0xFFFFFFFF, return_inverse=True)
            count = np.bincount(which, times).astype(np.int64)  # exact: a block holds far fewer than 2**53 words
            of_lang, of_source = np.divmod(keys >> 32, len(source.dictionary))
            columns = [lang.dictionary.take(pa.array(of_lang)), source.dictionary.take(pa.array(of_source))]
            columns += [word.dictionary.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string()), count, np.bincount(which)]
            yield pa.record_batch(columns, ["lang", "source", "term", "count", "docs"])

    counted = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, count bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in all terms, in billionths: 1 + floor(10^9 * (count + 2) / (total + 2 * terms))."""
    scaled = (count + 2).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    # The columns are decimals, so that the product cannot overflow; `div` cuts off the fraction.
    return 1 + F.call_function("div", scaled, (total + 2 * terms).cast("decimal(19,0)"))


def difference(p, q):
    """floor((p - q)^2 / (p + q)) of whole numbers, arrays alike."""
    return (p - q) ** 2 // (p + q)


class CountTree:
    """Quadtree over the filled cells of one block of the matrix; ``empty`` is each row's share of a term it lacks."""

    def __init__(self, empty: np.ndarray, row: np.ndarray, column: np.ndarray, share: np.ndarray, levels: int):
        self.empty = empty
        order = np.argsort(self.code(row, column))
        self.shares = share[order]
        self.filled = [np.unique(self.code(row // K**level, column // K**level)) for level in range(levels + 1)]

    @staticmethod
    def code(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return row << 32 | column

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the squares of side K ** level hold a count, and their places among those that do."""
        codes, wanted = self.filled[level], self.code(row, column)
        if not len(codes):
            return np.zeros(len(row), bool), np.zeros(len(row), np.int64)
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return codes[at] == wanted, at

    def share_of(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        there, at = self.find(0, row, column)
        return np.where(there, self.shares[at] if len(self.shares) else 0, self.empty[row])


def joint_differences(a: CountTree, b: CountTree, columns: int) -> np.ndarray:
    """Summed :func:`difference` over all columns, for each row of ``a`` with each row of ``b``."""
    shape = len(a.empty), len(b.empty)
    total, levels = np.zeros(shape, np.int64), len(a.filled) - 1
    empty = [np.zeros([-(-n // K**level) for n in shape], np.int64) for level in range(levels + 1)]
    start = np.zeros(1, np.int64)
    todo = [(levels, start, start, start)]
    child = np.stack(np.meshgrid(*[np.arange(K)] * 3), axis=-1).reshape(-1, 3)
    while todo:
        level, i, j, column = todo.pop()
        filled = a.find(level, i, column)[0] | b.find(level, j, column)[0]
        side = K**level
        width = np.minimum((column + 1) * side, columns) - column * side
        np.add.at(empty[level], (i[~filled], j[~filled]), width[~filled])
        i, j, column = i[filled], j[filled], column[filled]
        if level == 0:
            np.add.at(total, (i, j), difference(a.share_of(i, column), b.share_of(j, column)))
            continue
        i, j, column = ((x[:, None] * K + child[:, n]).reshape(-1) for n, x in enumerate((i, j, column)))
        side //= K
        inside = (i * side < shape[0]) & (j * side < shape[1]) & (column * side < columns)
        i, j, column = i[inside], j[inside], column[inside]
        todo += [(level - 1, i[n : n + FRONT], j[n : n + FRONT], column[n : n + FRONT]) for n in range(0, len(i), FRONT)]
    for level, count in enumerate(empty):
        count = count.repeat(K**level, axis=0)[: shape[0]].repeat(K**level, axis=1)[:, : shape[1]]
        total += count * difference(a.empty[:, None], b.empty[None, :])
    return total


def _compare_block(cells: pa.Table) -> pa.Table:
    """All pairs of a block of sources with another (or itself), over one block of terms."""
    low, high = cells.column("low")[0].as_py(), cells.column("high")[0].as_py()
    block, share = cells.column("block").to_numpy(), cells.column("share").to_numpy()
    is_row = cells.column("term").is_null().to_numpy()  # one such line gives each source's share of a missing term
    terms = cells.column("term").combine_chunks().dictionary_encode()
    columns = len(terms.dictionary)
    column = terms.indices.fill_null(0).to_numpy().astype(np.int64)
    # Terms of few sources lie together, which leaves large empty squares.
    rank = np.empty(columns, np.int64)
    rank[np.argsort(np.bincount(column[~is_row], minlength=columns), kind="stable")] = np.arange(columns)
    source = cells.column("source").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    names = cells.column("source").combine_chunks().dictionary_encode().dictionary

    levels = 0
    while K**levels < max(columns, int((block == low).sum() and is_row[block == low].sum()), int(is_row[block == high].sum())):
        levels += 1

    def tree(number: int) -> tuple[CountTree, np.ndarray]:
        rows, filled = np.flatnonzero(is_row & (block == number)), ~is_row & (block == number)
        place = np.zeros(len(names), np.int64)
        place[source[rows]] = np.arange(len(rows))
        return CountTree(share[rows], place[source[filled]], rank[column[filled]], share[filled], levels), source[rows]

    (a, a_sources), (b, b_sources) = tree(low), tree(high)
    value = joint_differences(a, b, columns).reshape(-1)
    left, right = np.repeat(a_sources, len(b_sources)), np.tile(b_sources, len(a_sources))
    if low != high:
        left, right, value = np.append(left, right), np.append(right, left), np.append(value, value)
    other = left != right
    lang = pa.array([cells.column("lang")[0].as_py()] * int(other.sum()), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(left[other])), "item": names.take(pa.array(right[other])), "value": value[other]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most in wording, and which terms mark a source.

    ``docs`` has text, lang and source; nulls count as ''. Terms are runs of
    letters (ASCII letters in lower case, and all other characters beyond ASCII)
    that at least ``min_docs`` documents of the language hold.

    Two kinds of rows per (lang, source), ranked by ``value`` from 1: ``part`` =
    'pair' compares it with every other source of the language (``item``), over all
    terms; 'term' lists the ``top_terms`` terms that it uses more than its language
    does. A source without terms still has its pairs, which are 0 where the language
    has no common terms. No documents give no rows.
    """
    group = ["lang", "source"]
    counts, _ = materialize(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
    cells = counts.drop("docs").join(terms.filter(F.col("docs") >= min_docs).drop("docs"), ["lang", "term"])
    cells, _ = materialize(cells, "common-terms")

    totals = cells.groupBy(group).agg(F.sum("count").alias("total"))
    langs = terms.filter(F.col("docs") >= min_docs).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    sources = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in group)).distinct()
    sources = sources.join(totals, group, "left").join(langs, "lang", "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.withColumn("block", F.floor(place / BLOCK_SOURCES)).withColumn(
        "blocks", F.max("block").over(Window.partitionBy("lang")) + 1
    )
    sources, _ = materialize(sources, "sources")

    known = cells.join(sources, group).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))
    lang_share = share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    marked = known.withColumn("lang_share", lang_share).filter("share > lang_share")
    gap = F.col("share") - F.col("lang_share")
    value = F.call_function("div", gap * gap, F.col("share") + F.col("lang_share"))
    marked = marked.select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    top = top_k_per_group(marked, group, order, top_terms, salt_on="item")

    pieces = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    missing = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    lines = sources.select(*group, "block", "blocks", F.lit(None).cast("string").alias("term"), missing.alias("share"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    filled = known.select(*group, "block", "blocks", "term", "share", F.pmod(F.xxhash64("term"), pieces).alias("piece"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = filled.unionByName(lines).withColumn("partner", partner).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    pairs = dealt.groupBy("lang", "low", "high", "piece").applyInArrow(_compare_block, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy(*group, F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.unionByName(top)
