"""Removing long passages that occur more than once, found with suffix arrays.

Sorting all suffixes of a corpus at once would put it through every machine.
Instead, suffixes are dealt into buckets such that equal passages always meet.
In every window of ``length`` bytes one substring, the anchor, is chosen by
content (the smallest hash). Equal windows have the same anchor, so a window
whose anchor occurs once in the corpus is unique, and most text is settled by
counting anchors. A stretch of windows with the same anchor that recurs whole
is settled by its hash.

For the stretches that remain, each bucket gets an enhanced suffix array. Its
intervals of suffixes with a common prefix of at least ``length`` bytes are the
repeats, with all their occurrences; adjacent occurrences that extend each
other to the left or right form one maximal span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks, flat_bytes, mix
from parcelrank.operators.lineage import materialize, numbered_rows

LENGTH = 400
ANCHOR = 64
BUCKET_BYTES = 1_500_000  # up to two million bytes, three ranks fit into one sort key
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, content hash, row, first and last window start in the row."""
    n, reach = len(data), length - ANCHOR + 1
    if n < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n))])
    back = _powers(INVERSE, n)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: n - ANCHOR + 1])
    bits = np.uint64(n.bit_length())
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // reach) * reach, 2**64 - 1, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[: n - length + 1], ahead[reach - 1 : n - length + reach])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][owner])
    if not len(starts):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchor[starts]) != 0) | (np.diff(owner[starts]) != 0)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    content = mix((sums[last + length] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    row = owner[first]
    return hashes[anchor[first]], content, row, first - offsets[row], last - offsets[row]


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """(text, start, end) of the maximal runs covered by windows that occur at least twice in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n = len(data)

    def order(rank: np.ndarray, *shifts: int) -> np.ndarray:
        """Ranks of the strings that begin here and go on, after each shift, as the string that begins there."""
        joined, base = rank.copy(), int(rank.max()) + 2
        for shift in shifts:
            joined *= base
            joined[: max(n - shift, 0)] += rank[shift:] + 1
        return np.unique(joined, return_inverse=True)[1].astype(np.int64)

    if not n:
        return []
    # The first ranks come from seven bytes at once; each sort then makes the strings two or three times as long.
    reach = min(7, length)
    rank = np.zeros(n, np.int64)
    for i in range(reach):
        rank <<= 8
        rank[: max(n - i, 0)] |= data[i:]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    while reach < length:
        steps = [reach, 2 * reach] if (int(rank.max()) + 2) ** 3 < 2**63 else [reach]
        steps = [min(s, length - reach) for s in steps]  # the last strings may overlap
        rank, reach = order(rank, *steps), min(reach + steps[-1], length)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    whole = np.flatnonzero(np.arange(n) + length <= ends[owner])
    suffixes = whole[np.argsort(rank[whole], kind="stable")]
    joined = np.diff(rank[suffixes]) == 0  # neighbours with a common prefix of at least `length`
    again = np.zeros(n + 1, np.int64)
    again[suffixes[1:][joined]] = again[suffixes[:-1][joined]] = 1
    places = np.flatnonzero(again)
    if not len(places):
        return []
    cut = np.flatnonzero((np.diff(places) > length) | (np.diff(owner[places]) != 0))
    first, last = places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]
    base = ends - [len(t) for t in texts]
    return [(int(o), int(a - base[o]), int(b - base[o]) + length) for a, b, o in zip(first, last, owner[first])]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, ``start``, ``end``) byte ranges covered by strings of ``length`` bytes that also start elsewhere.

    Ranges of one document may overlap. Other documents and other places of the
    same document count alike. Null texts are empty; texts shorter than
    ``length`` have no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            anchor, content, row, first, last = stretches(*flat_bytes(b.column("text")), length)
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), b.column("id").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["anchor", "content", "id", "first", "last"],
            )

    rows, _ = materialize(texts.mapInArrow(cut, "anchor bigint, content bigint, id bigint, first int, last int"), "stretches")
    distinct = rows.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "last")).alias("at")
    )
    shared = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum("n").alias("places")).filter("places > 1")
    shared, _ = materialize(shared, "shared-anchors")
    distinct, _ = materialize(distinct.join(shared, "anchor").select("anchor", "content", "n", "contents", "at.*"), "shared-stretches")
    whole = rows.join(distinct.filter("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "id", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )

    wanted = distinct.filter("contents > 1").groupBy("id").agg(F.collect_list(F.struct("anchor", "n", "first", "last")).alias("cuts"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            out = []
            for doc, text, cuts in zip(*(b.column(c).to_pylist() for c in ("id", "text", "cuts"))):
                data = text.encode()
                out += [(c["anchor"], c["n"], doc, c["first"], data[c["first"] : c["last"] + length]) for c in cuts]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], ["anchor", "n", "id", "first", "data"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(part: list[dict]) -> pa.RecordBatch:
            found = [(part[i], a, b) for i, a, b in repeated_windows([r["data"] for r in part], length) if part[i]["n"] == 1]
            columns = zip(*((r["id"], r["first"] + a, r["first"] + b) for r, a, b in found)) if found else ([], [], [])
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["id", "start", "end"])

        part, size = [], 0
        for r in (r for b in batches for r in b.to_pylist()):
            if size >= BUCKET_BYTES and r["anchor"] != part[-1]["anchor"]:
                yield spans(part)
                part, size = [], 0
            part.append(r)
            size += len(r["data"])
        if part:
            yield spans(part)

    pieces = texts.join(wanted, "id").mapInArrow(fetch, "anchor bigint, n bigint, id bigint, first int, data binary")
    partial = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "id bigint, start int, end int")
    return whole.unionByName(partial).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` (maximal removed byte ranges) and ``kept`` (the remaining bytes).

    Rows with the same or a null id are documents of their own.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(id_col)).first()
    if ids < rows:
        numbered = numbered_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "texts")
        found = without_repeats(numbered.select("row", "doc.text"), "row", "text", length)
        return found.join(numbered.select("row", F.col("doc.id").alias(id_col)), "row").select(id_col, "n_bytes", "spans", "kept")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = repeated_spans(docs, id_col, text_col, length).withColumnRenamed(id_col, "id")
    found = found.groupBy("id").agg(F.array_sort(F.collect_list(F.array("start", "end"))).alias("found"))
    found, _ = materialize(found, "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            sizes, merged, kept = [], [], []
            for text, ranges in zip(b.column("text").to_pylist(), b.column("found").to_pylist()):
                data, spans = (text or "").encode(), []
                for start, end in ranges or ():
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for s in spans for x in s), len(data)]
                sizes.append(len(data))
                merged.append(spans)
                kept.append(b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])))
            yield pa.record_batch(
                [b.column("id"), pa.array(sizes, pa.int64()), pa.array(merged, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"],
            )

    out = texts.join(found, "id", "left").mapInArrow(remove, "id bigint, n_bytes bigint, spans array<array<int>>, kept binary")
    return out.withColumnRenamed("id", id_col)
