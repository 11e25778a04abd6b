"""Removing benchmark passages from training documents with an FM-index per shard.

A shard is a block of training documents. Its words are numbered, where all
words that no benchmark item uses share one number and runs of them count once,
so that the index holds little besides text that could match. The index is the
Burrows-Wheeler transform of the shard in a wavelet tree. All benchmark windows
are searched backwards at once, by ranks in the tree; their occurrences are
located by walking to the next sampled suffix position, and overlapping ones are
merged into the spans to remove.

The windows are broadcast in parts of bounded size, so a benchmark of any size
works; each part is one more pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks
from parcelrank.operators.lineage import numbered_rows

WINDOW = 10
SAMPLE_EVERY = 8
ITEMS_PER_PASS = 100_000

# Words are runs of ASCII letters, digits and characters beyond ASCII; everything else separates them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(WORD_BYTES).split()


class WaveletTree:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.zeros = [], []
        self.bits = bits
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(position)
        for i, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            one = (symbol >> (self.bits - 1 - i)) & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - begin


class FmIndex:
    """Search in a sequence of numbers from 1; 0 is added as its end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while True:  # order by twice as many symbols in each step, until no two suffixes are equal
            after = np.zeros(n, np.int64)
            after[: max(n - reach, 0)] = rank[reach:] + 1
            different, rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)
            reach *= 2
            if len(different) == n:
                break
        self.suffixes = np.argsort(rank, kind="stable")
        self.last = text[self.suffixes - 1]
        self.tree = WaveletTree(self.last, max(1, int(text.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))])
        self.sampled = np.where(self.suffixes % SAMPLE_EVERY == 0, self.suffixes, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``phrases``; leading zeros are not part of a phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.suffixes))
        for symbol in phrases.T[::-1]:
            on = (symbol > 0) & (low < high)
            s = symbol[on]
            low[on] = self.before[s] + self.tree.rank(s, low[on])
            high[on] = self.before[s] + self.tree.rank(s, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back through the text to a sampled one."""
        out, steps = self.sampled[rows], np.zeros(len(rows), np.int64)
        while (lost := out < 0).any():
            symbol = self.last[rows[lost]]
            rows = rows.copy()
            rows[lost] = self.before[symbol] + self.tree.rank(symbol, rows[lost])
            steps[lost] += 1
            out[lost] = self.sampled[rows[lost]]
        return out + steps


class Phrases:
    """Distinct windows of the items as rows of word numbers, and the items that each belongs to."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.rows = np.array([(0,) * (window - len(p)) + p for p in found], np.int64).reshape(-1, window)
        self.sizes = (self.rows > 0).sum(axis=1)
        self.items = [sorted(x) for x in found.values()]

    def occurrences(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, word position) of every occurrence; positions count through all texts, with one gap after each."""
        other = len(self.numbers) + 1
        words = [self.numbers.get(w, other) for t in texts for w in (*t, b"")]
        symbols = np.array(words, np.int64)
        # Only runs of benchmark words as long as the shortest phrase can hold an occurrence.
        ends = np.flatnonzero(symbols == other)
        runs = np.diff(ends, prepend=-1)
        keep = np.repeat(runs > (self.sizes.min() if len(self.sizes) else other), runs)
        places = np.flatnonzero(keep)
        if not len(places):
            return np.empty(0, np.int64), places
        index = FmIndex(symbols[places])
        low, high = index.search(self.rows)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return phrase, places[index.locate(rows)]


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """One row per document: id, ``n_words``, ``spans`` (first word and word after the last) and ``item_ids``.

    A span is a maximal run of words inside occurrences of benchmark windows
    (``window`` consecutive words of an item, or the whole of a shorter item).
    ``item_ids`` are the items with occurring windows, as sorted strings. Null
    texts have no words; items without words never occur.
    """
    rows = numbered_rows(docs.select(id_col, text_col))
    return _hits(rows, items, id_col, text_col, item_col, window).select(F.col("id.id").alias(id_col), "n_words", "spans", "item_ids")


def _hits(rows: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The hits of numbered rows; ``id`` holds the ``row`` and its document's ``id``."""
    spark = rows.sparkSession
    texts = rows.select(F.struct("row", F.col("doc")[id_col].alias("id")).alias("id"), F.col("doc")[text_col].alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def search(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p = phrases.value
            for b in blocks(batches):
                words = [words_of(t) for t in b.column("text").to_pylist()]
                starts = np.cumsum([0] + [len(w) + 1 for w in words])
                phrase, place = p.occurrences(words)
                cover = np.zeros(starts[-1] + 1, np.int64)
                np.add.at(cover, place, 1)
                np.add.at(cover, place + p.sizes[phrase], -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0])))
                spans, found = [[] for _ in words], [set() for _ in words]
                for lo, hi in edges.reshape(-1, 2):
                    d = np.searchsorted(starts, lo, side="right") - 1
                    spans[d].append([int(lo - starts[d]), int(hi - starts[d])])
                owner = np.searchsorted(starts, place, side="right") - 1
                for d, q in np.unique(np.stack([owner, phrase], axis=1), axis=0):
                    found[d].update(p.items[q])
                yield pa.record_batch(
                    [
                        b.column("id"),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    ],
                    ["id", "n_words", "spans", "item_ids"],
                )

        return texts.mapInArrow(run, f"id {id_type}, n_words bigint, spans array<array<bigint>>, item_ids array<string>")

    source = items.select(F.col(item_col).cast("string"), "text").toLocalIterator()
    passes = []
    while part := list(islice(source, ITEMS_PER_PASS)) or (not passes and [("", None)]):
        passes.append(search(spark.sparkContext.broadcast(Phrases([tuple(r) for r in part], window))))
    hits = passes[0]
    if len(passes) > 1:
        for p in passes[1:]:
            hits = hits.unionByName(p)
        merged = F.aggregate(
            F.array_sort(F.flatten(F.collect_list("spans"))),
            F.expr("cast(array() as array<array<bigint>>)"),
            lambda done, s: F.when(
                (F.size(done) > 0) & (F.element_at(done, -1)[1] >= s[0]),
                F.concat(
                    F.slice(done, 1, F.size(done) - 1),
                    F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], s[1]))),
                ),
            ).otherwise(F.concat(done, F.array(s))),
        )
        ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
        hits = hits.groupBy("id").agg(F.first("n_words").alias("n_words"), merged.alias("spans"), ids.alias("item_ids"))
    return hits


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window; all columns stay as they are."""
    rows = numbered_rows(docs)
    hit = _hits(rows, items, id_col, text_col).filter(F.size("spans") > 0).select("id.row")
    return rows.join(hit, "row", "left_anti").select("doc.*")
