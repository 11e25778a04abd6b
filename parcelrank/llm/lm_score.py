"""Language-model scores of texts by context-tree weighting over bytes.

A byte is predicted as eight binary decisions, each from the bits before it and
up to ``DEPTH`` preceding bytes. For every context depth there is a
Krichevsky-Trofimov estimate from the corpus counts, and context-tree weighting
mixes the estimates of all depths by how well each has predicted the corpus. A
context that the corpus does not hold has no node, so the mixture ends above it.

The counts are a table that grows with the corpus and is never held in one
place. Documents are dealt into parts of bounded size. Each part asks for the
distinct strings of ``DEPTH + 1`` bytes and the distinct words that it contains,
and gets back one value for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks, mix
from parcelrank.operators.lineage import materialize

DEPTH = 5
TOP = 3  # contexts of this depth and deeper are mixed where they lie, shorter ones from one small table
PART_BYTES = 16 * 1024 * 1024
EDGE = b"\xff"  # never part of UTF-8: stands before and after each text
WORD_BIT = np.int64(-(2**63))  # set in the keys of words, so that they are negative; those of grams are not
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}  # sorted keys are stored as differences
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0  # white space adds nothing to the word before it
LN2, LN10 = np.log(2.0), np.log(10.0)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of ``DEPTH`` bytes and the byte after them, and the index of each text's first code."""
    sizes = np.array([len(t) + 1 for t in texts])
    flat = np.frombuffer(b"".join(EDGE * DEPTH + t + EDGE for t in texts), np.uint8).astype(np.int64)
    codes = np.zeros(len(flat) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        codes = (codes << 8) | flat[k : len(flat) - DEPTH + k]
    keep = np.ones(len(codes), bool)
    ends = np.cumsum(sizes + DEPTH)[:-1]
    for k in range(DEPTH):
        keep[ends - 1 - k] = False
    return codes[keep], np.cumsum(sizes) - sizes


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's words and its end (the word ``EDGE``), and the index of each text's first.

    A word's key is the polynomial of its bytes' random values, modulo 2^64.
    """
    flat = np.frombuffer(b"".join(t + b" " + EDGE + b" " for t in texts), np.uint8)
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    first = np.flatnonzero(~space & np.append(True, space[:-1]))
    power, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(flat) - 1, x))) for x in (BASE, BASE_INVERSE))
    keys = mix(np.add.reduceat(BYTE_VALUES[flat] * power, first) * inverse[first])
    ends = np.flatnonzero(flat[first] == EDGE[0])
    return keys.view(np.int64) | WORD_BIT, np.append(0, ends[:-1] + 1)


def _lower(column) -> list[bytes]:
    return [(t or "").encode().lower() for t in column.to_pylist()]


def _ask(table: pa.Table) -> pa.Table:
    """The distinct words and grams of one part with their counts in its training texts."""
    found = []
    for b in blocks(table.to_batches()):
        texts, learn = _lower(b.column("text")), b.column("learn").to_numpy(zero_copy_only=False)
        for counted in (True, False):
            if part := [t for t, known in zip(texts, learn) if known == counted]:
                for keys in (_words(part)[0], _grams(part)[0]):
                    distinct, n = np.unique(keys, return_counts=True)
                    found.append((distinct, n * counted))
    keys, inverse = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    n = np.bincount(inverse, weights=np.concatenate([n for _, n in found])).astype(np.int64)
    return pa.table([np.full(len(keys), table["part"][0].as_py(), np.int32), keys, n], ["part", "key", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(product)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _contexts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context of each gram with the most recent byte first, and the byte that follows it."""
    context = np.zeros_like(codes)
    for k in range(1, DEPTH + 1):
        context = (context << 8) | ((codes >> (8 * k)) & 255)
    return context, codes & 255


def _mixture(codes: np.ndarray, n: np.ndarray):
    """Context trees of each bit from depth ``DEPTH`` up to ``TOP``.

    Yields per bit: the node above (``TOP - 1`` context bytes and the bits
    before), the bit, its mixed probability at depth ``TOP`` (0 where the context
    is unseen), and of each tree the node above, counts and log weighted probability.
    """
    context, byte = _contexts(codes)
    for j in range(8):
        node, bit = (1 << j) | (byte >> (8 - j)), (byte >> (7 - j)) & 1
        mixed, below = np.zeros(len(codes)), None
        for d in range(DEPTH, TOP - 1, -1):
            _, first, at = np.unique(((context >> (8 * (DEPTH - d))) << 8) | node, return_index=True, return_inverse=True)
            ones = np.bincount(at, weights=n * bit)
            zeros = np.bincount(at, weights=n) - ones
            own = weighted = _log_kt(zeros, ones)
            if below is not None:
                children = np.bincount(at[below[0]], weights=below[1], minlength=len(first))
                weighted = np.logaddexp(own, children) - LN2
            mixed = _mix(mixed, own, weighted, zeros, ones, at, bit)
            below = first, weighted
        above = ((context >> (8 * (DEPTH - TOP + 1))) << 8) | node
        yield above, bit, mixed, (above[first], zeros, ones, weighted)


def _mix(deeper, own, weighted, zeros, ones, at, bit) -> np.ndarray:
    """Probability of each bit at one depth, mixed with that of the deeper contexts where these exist."""
    total = (zeros + ones)[at]
    estimate = (np.where(bit == 1, ones[at], zeros[at]) + 0.5) / (total + 1)
    share = np.exp(own - weighted - LN2)[at]
    return np.where(total == 0, 0.0, np.where(deeper > 0, share * estimate + (1 - share) * deeper, estimate))


def _shorter(node: np.ndarray) -> np.ndarray:
    """The nodes without their most distant context byte."""
    return ((node >> 16) << 8) | (node & 255)


def _upper_levels(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Node, own and weighted log probability, and counts, for each depth from ``TOP - 1`` to 0."""
    levels = []
    for depth in range(TOP - 1, -1, -1):
        own = _log_kt(zeros, ones)
        weighted = np.logaddexp(own, below) - LN2
        levels.append((node, own, weighted, zeros, ones))
        if depth:
            node, at = np.unique(_shorter(node), return_inverse=True)
            zeros, ones, below = (np.bincount(at, weights=x) for x in (zeros, ones, weighted))
    return levels


def _gram_scores(grams: DataFrame) -> DataFrame:
    """``value``: log10 probability of each gram's last byte after the others."""
    recent = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << (8 * TOP)) - 1))
    # All contexts that share their three most recent bytes are in one partition: at most 2^24 grams each.
    dealt = grams.repartition(recent)

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray] | None:
        if not (found := [b for b in batches if b.num_rows]):
            return None
        table = pa.Table.from_batches(found)
        codes, n = table["key"].to_numpy(), table["n"].to_numpy()
        context, byte = _contexts(codes)
        order = np.argsort((context << 8) | byte)  # the trees' own sorts are fast on this order
        return codes[order], n[order]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (part := whole(batches)) is not None:
            for *_, tree in _mixture(*part):
                yield pa.record_batch(list(tree), ["node", "zeros", "ones", "weighted"])

    trees = dealt.mapInArrow(summarise, "node bigint, zeros double, ones double, weighted double")
    # One row per two bytes and the bits after them: at most 2^24, and some hundred thousand in real text.
    top = trees.groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).orderBy("node").toArrow()
    upper = [top[i].to_numpy() for i in range(4)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (part := whole(batches)) is not None:
            levels = _upper_levels(*upper)
            total = np.zeros(len(part[0]))
            for node, bit, mixed, _ in _mixture(*part):
                for nodes, *level in levels:
                    mixed = _mix(mixed, *level, np.searchsorted(nodes, node), bit)
                    node = _shorter(node)
                total += np.log(np.where(mixed > 0, mixed, 0.5))
            yield pa.record_batch([part[0], (total / LN10).astype(np.float32)], ["key", "value"])

    return dealt.mapInArrow(score, "key bigint, value float")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: scores of its whole text with ASCII letters in lower case.

    ``learn`` marks the documents that the model learns from. ``score`` is the
    log10 probability of the text and its end under the mixture,
    ``bits_per_byte`` the same as a code length. ``base_score`` is that of single
    words with half a count added to each; ``n_tokens`` counts the words and the
    end, ``n_known`` those that occur in training, which has ``train_tokens``.
    Null texts count as empty. Without training texts every bit costs one bit.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // PART_BYTES + 1
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("part"),
    )
    asked, _ = materialize(texts.groupBy("part").applyInArrow(_ask, "part int, key bigint, n bigint"), "asked", **COMPACT)
    totals, _ = materialize(asked.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts", **COMPACT)
    words = totals.filter("key < 0")
    n_all, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("key", F.col("n").cast("float").alias("value")).unionByName(_gram_scores(totals.filter("key >= 0")))
    answers = asked.select("part", "key").join(values, "key")

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        known, value = pd.Index(right["key"].to_numpy()), right["value"].to_numpy().astype(np.float64)
        out = []
        for b in blocks(left.to_batches()):
            texts = _lower(b.column("text"))
            word, word_starts = _words(texts)
            count = value[known.get_indexer(word)]
            gram, gram_starts = _grams(texts)
            model = np.add.reduceat(value[known.get_indexer(gram)], gram_starts)
            base = np.log10((count + 0.5) / (n_all + 0.5 * (distinct + 1)))
            size = np.array([max(len(t), 1) for t in texts])
            out.append(
                pa.record_batch(
                    [
                        b.column("id"),
                        np.diff(np.append(word_starts, len(word))),
                        np.add.reduceat((count > 0).astype(np.int64), word_starts),
                        np.full(len(texts), n_all, np.int64),
                        np.add.reduceat(base, word_starts),
                        model,
                        -model * LN10 / LN2 / size,
                    ],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"],
                )
            )
        return pa.Table.from_batches(out)

    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, bits_per_byte double"
    )
    scored = texts.select("id", "text", "part").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(answer, schema)
    return scored.withColumnRenamed("id", id_col)
