"""Language identification in two steps: first the family, then the language.

Languages of one family share words and spellings, so a single classifier over
all languages confuses them. Here one set of linear support vector machines
separates the families and another, one per pair of languages, separates the
languages within each family. The pairs vote.

The features are the relative frequencies of hashed byte trigrams over the
letters of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks, flat_bytes

BUCKETS = 4096
PREDICT_BYTES = 1024 * 1024  # text whose trigrams are held at a time
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"

# ISO 639-1 codes by language family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

LETTER = regex.compile(r"\p{L}")
# Bytes as features see them: ASCII letters in lower case, bytes of other characters as they are, the rest a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature bucket of every byte trigram in the column, and the first trigram of each row."""
    data, offsets = flat_bytes(column)
    b = FOLD[data].astype(np.uint32)
    b = np.concatenate([b, np.full(2, 32, np.uint32)])
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int32), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Weights of linear machines; each decides for one of two names, of families or of languages."""

    families: dict[str, list[str]]
    machines: list[tuple[str, str, np.ndarray, float]]

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        """Language and certainty (0 to 1) of each text; ``und`` and 0 for a null text or one without letters."""
        buckets, offsets = _trigrams(column)
        sizes = np.diff(offsets)
        n, full = np.maximum(sizes, 1), sizes > 0
        starts = offsets[:-1][full]
        margins = {}
        for yes, no, weights, bias in self.machines:
            total = np.zeros(len(sizes))
            if len(starts):
                total[full] = np.add.reduceat(weights[buckets], starts)
            margins[yes, no] = total / n + bias
        family, sure = _vote(list(self.families), margins, len(sizes))
        language, score = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes))
        for i, name in enumerate(self.families):
            pick, certainty = _vote(self.families[name], margins, len(sizes))
            mine = family == i
            language[mine] = np.array(self.families[name], object)[pick[mine]]
            score[mine] = (sure * certainty)[mine]
        blank = np.array([t is None or not LETTER.search(t) for t in column.to_pylist()], bool)
        language[blank], score[blank] = UNKNOWN, 0.0
        return language.tolist(), score.tolist()


def _vote(names: list[str], margins: dict, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairs (the sum of certainties decides ties), with its mean certainty."""
    points = np.zeros((rows, len(names)))
    for i, j in combinations(range(len(names)), 2):
        p = 1 / (1 + np.exp(-np.clip(2 * margins[names[i], names[j]], -30, 30)))
        points[:, i] += (p >= 0.5) + p / len(names)
        points[:, j] += (p < 0.5) + (1 - p) / len(names)
    best = points.argmax(axis=1)
    wins = points[np.arange(rows), best]
    most = max(len(names) - 1, 1) * (1 + 1 / len(names))
    return best, np.clip(wins / most, 0, 1) if len(names) > 1 else np.ones(rows)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in blocks(batches):
        buckets, offsets = _trigrams(b.column("text"))
        x = np.stack([np.bincount(buckets[i:j], minlength=BUCKETS) / max(j - i, 1) for i, j in zip(offsets, offsets[1:])])
        lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, BUCKETS, dtype=np.int32), x.reshape(-1).astype(np.float32))
        yield pa.record_batch([b.column("lang"), lists], ["lang", "x"])


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from at most ``sample_per_language`` texts of each language, chosen by a hash of their ids.

    Rows without a text or a label teach nothing. Without any labelled text,
    the model predicts ``und`` for everything. The sample is small enough to fit on the driver.
    """
    rows = labelled.select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw")
    ).filter("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    if not counts:
        return LanguageModel({UNKNOWN: [UNKNOWN]}, [])
    # Draws are uniform, so a cut at twice the wanted share leaves few rows to rank.
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 2 * sample_per_language / n))])
    drawn = rows.filter(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = drawn.withColumn("rank", rank).filter(F.col("rank") <= sample_per_language).select("text", "lang")
    table = sample.mapInArrow(_features, "lang string, x array<float>").toArrow()
    lang = np.array(table["lang"].to_pylist(), object)
    x = np.concatenate([c.flatten().to_numpy() for c in table["x"].chunks]).reshape(len(lang), BUCKETS)

    def machine(yes: list[str], no: list[str]) -> tuple[np.ndarray, float]:
        rows = np.isin(lang, yes + no)
        return fit_linear_svm(x[rows], np.where(np.isin(lang[rows], yes), 1.0, -1.0))

    pairs = [(a, b, families[a], families[b]) for a, b in combinations(families, 2)]
    pairs += [(a, b, [a], [b]) for langs in families.values() for a, b in combinations(langs, 2)]
    return LanguageModel(families, [(a, b, *machine(yes, no)) for a, b, yes, no in pairs])


def fit_linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of least squared hinge loss, by accelerated gradient descent on scaled features."""
    scale = 1 / np.sqrt((x * x).mean(axis=0) + 1e-6)
    z = np.hstack([x * scale, np.ones((len(x), 1))]).astype(np.float32)
    v = np.full(z.shape[1], 1 / np.sqrt(z.shape[1]), np.float32)
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = z.T @ (z @ v) / len(z)
        bound = np.linalg.norm(v)
        v /= bound
    rate = 1 / (2 * 1.1 * bound + penalty)
    w = ahead = np.zeros(z.shape[1], np.float32)
    for i in range(steps):
        short = np.maximum(0, 1 - y * (z @ ahead)).astype(np.float32)
        new = ahead - rate * (penalty * ahead - 2 * z.T @ (short * y.astype(np.float32)) / len(z))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1] * scale, float(w[-1])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, block_bytes=PREDICT_BYTES):
            language, score = model.predict(b.column("text"))
            yield pa.record_batch(
                [b.column("id"), pa.array(language, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def least_certainty(held_out: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> float:
    """A certainty that texts in the model's languages practically never fall below.

    It lies under the lowest certainty of labelled texts that the model has not
    seen, the further the fewer they are: a few texts prove next to nothing.
    """
    known = predict_languages(held_out.filter(F.col(lang_col).isNotNull()), model, text_col, id_col).filter("score > 0")
    lowest, n = known.agg(F.min("score"), F.count(F.lit(1))).first()
    return max(0.0, 1 - (1.1 + 100 / n) * (1 - lowest)) if n else 0.0


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", certainty: float = 0.0) -> DataFrame:
    """The documents whose language can be told with this certainty; null texts and texts without letters go. Columns stay.

    A model that has seen no labels rejects no text with letters.
    """

    @F.arrow_udf("double")
    def sureness(texts: pa.Array) -> pa.Array:
        parts = blocks([pa.record_batch([texts], ["text"])], block_bytes=PREDICT_BYTES)
        return pa.array([score for b in parts for score in model.predict(b.column("text"))[1]], pa.float64())

    # Only texts go to Python and only numbers come back; the other columns stay where they are.
    score = sureness(F.col(text_col))
    return docs.filter((score > 0) & (score >= certainty))
