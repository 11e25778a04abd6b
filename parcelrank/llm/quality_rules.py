"""Telling unusual documents apart by simple text statistics.

Fixed rules reject texts that are too short or repeat themselves. What passes
is judged by an isolation forest: trees that cut the statistics at random need
few cuts to single out an unusual text and many for a common one. How unusual
a text may be is set from labelled documents.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import WordHashes, blocks, mix
from parcelrank.operators.lineage import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
TREES = 100
TREE_ROWS = 256
# Share of the documents labelled as good that may be rejected.
GOOD_LOSS = 0.01

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
INNER_BYTES = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]


def repeated_words(hashes: np.ndarray, sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, its words inside runs of ``window`` words that occur twice or more in it.

    ``hashes`` holds the word hashes of all texts, one after another, ``sizes`` the number of words of each.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = len(hashes) - window + 1
    if n < 2:
        return np.zeros(len(sizes), np.int64)
    runs = owner[:n].astype(np.uint64)
    for i in range(window):
        runs = mix(runs) + hashes[i : i + n]
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
    _, which, times = np.unique(runs[inside], return_inverse=True, return_counts=True)
    found = inside[times[which] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[found] = 1
    np.subtract.at(edges, found + window, 1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=len(sizes))


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the counts named in ``COUNTS``. A null text has none of anything.

    Words lie between ASCII white space. ``word_chars`` counts their characters,
    ``n_dup_lines`` lines with a word that repeat an earlier line, ``n_repeat_words``
    words in runs of eight that occur twice or more in the text. Capitals, digits
    and marks (punctuation) are the ASCII ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = WordHashes()

        def row(text: bytes) -> tuple[int, ...]:
            def number(chars: bytes) -> int:
                return len(text) - len(text.translate(None, chars))

            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            return (
                len(text) - number(SPACES + INNER_BYTES),
                number(SYMBOLS),
                len(lines) - len(set(lines)),
                len(lines),
                number(string.ascii_uppercase.encode()),
                number(string.digits.encode()),
                number(string.punctuation.encode()),
            )

        for b in blocks(batches):
            texts = [(t or "").encode() for t in b.column("text").to_pylist()]
            words = [t.split() for t in texts]
            sizes = np.array([len(w) for w in words])
            repeated = repeated_words(word_hash.of([w for ws in words for w in ws]), sizes)
            chars, symbols, copies, *others = (np.array(c, np.int64) for c in zip(*map(row, texts)))
            yield pa.record_batch([b.column("id"), sizes, chars, symbols, copies, repeated, *others], ["id", *COUNTS])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    counts = texts.mapInArrow(count, "id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return counts.withColumnRenamed("id", id_col)


def features(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The statistics that do not depend on the length of a text, one row per document, and the length on a log scale."""
    n = {c: rows.column(c).to_numpy().astype(float) for c in COUNTS}
    words, chars, lines = (np.maximum(n[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log(words),
            chars / words,
            n["n_symbols"] / words,
            n["n_dup_lines"] / lines,
            n["n_repeat_words"] / words,
            n["n_capitals"] / chars,
            n["n_digits"] / chars,
            n["n_marks"] / chars,
        ]
    )


def expected_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which random cuts single out one of ``rows`` rows."""
    n = np.maximum(np.asarray(rows, float), 2)
    return np.where(np.asarray(rows) < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


class IsolationTree:
    """Random cuts of a sample, down to single rows or the depth of a balanced tree."""

    def __init__(self, sample: np.ndarray, rng: np.random.Generator):
        # One node per place: the feature and value of its cut, its lower child (the upper one follows), its depth.
        self.feature, self.value, self.child, self.depth = [0], [0], [0], [0]
        self.levels = math.ceil(math.log2(max(len(sample), 2)))
        todo = [(0, sample, 0)]
        while todo:
            node, rows, level = todo.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varying = np.flatnonzero(high > low)
            if level == self.levels or not len(varying):
                self.depth[node] = level + float(expected_depth(len(rows)))
                self.child[node] = node  # a leaf leads to itself
                self.value[node] = np.inf
                continue
            feature = rng.choice(varying)
            value = rng.uniform(low[feature], high[feature])
            upper = rows[:, feature] > value
            self.feature[node], self.value[node], self.child[node] = int(feature), value, len(self.child)
            for part in (rows[~upper], rows[upper]):
                todo.append((len(self.child), part, level + 1))
                for column in (self.feature, self.value, self.child, self.depth):
                    column.append(0)
        self.feature, self.value = np.array(self.feature), np.array(self.value, float)
        self.child, self.depth = np.array(self.child), np.array(self.depth, float)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        node, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.levels):
            node = self.child[node] + (rows[each, self.feature[node]] > self.value[node])
        return self.depth[node]


def train_forest(statistics: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS) -> list[IsolationTree]:
    """Trees over random samples of the documents; about ``trees * tree_rows`` rows reach the driver, however many there are."""
    wanted, there = trees * tree_rows, statistics.count()
    sample = features(statistics.sample(min(1.0, wanted / max(there, 1)), seed=1).toArrow())
    rng = np.random.default_rng(1)
    size = min(tree_rows, len(sample))
    return [IsolationTree(sample[rng.choice(len(sample), size, replace=False)], rng) for _ in range(trees if size else 0)]


def anomaly_scores(statistics: DataFrame, forest: list[IsolationTree], tree_rows: int = TREE_ROWS) -> DataFrame:
    """The statistics with ``anomaly``: near 1 for texts singled out at once, below 0.5 for common ones."""
    if not forest:
        return statistics.withColumn("anomaly", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = features(b)
            length = sum(tree.path_lengths(rows) for tree in forest) / len(forest)
            yield b.append_column("anomaly", pa.array(np.exp2(-length / expected_depth(tree_rows))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.schema)
    return statistics.mapInArrow(score, schema + ", anomaly double")


def highest_anomaly(scored: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_loss: float = GOOD_LOSS) -> float:
    """The anomaly that all but a share of ``good_loss`` of the documents labelled as good stay below; 1 without labels."""
    good = labels.filter("quality = 1").select(id_col).distinct()
    reached = scored.join(good, id_col).agg(F.percentile_approx("anomaly", 1 - good_loss, 100_000)).first()[0]
    return 1.0 if reached is None else float(reached)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: :func:`rule_statistics`, ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, null and empty ones too, and
    those with more than 30 % repeated words. Others are kept unless the isolation forest,
    which learns from documents that pass these rules, finds them more unusual than
    the limit from ``labels`` (id, ``quality`` 1 for good). Without such labels, or with
    null ids only, all of them are kept. Rows with the same id are judged each by its own text.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    statistics, _ = materialize(rule_statistics(docs, id_col, text_col).withColumn("base_failed", failed), "text-statistics")
    passed = statistics.filter("not base_failed")
    scored, _ = materialize(anomaly_scores(statistics, train_forest(passed)), "text-anomalies")
    limit = highest_anomaly(scored.filter("not base_failed"), labels, id_col)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
