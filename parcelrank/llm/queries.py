"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads its tables as Parquet from the
folder. Most return one row per document, page or piece. Long results (texts, spans, ids) are given by their sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.llm import (
    decontaminate,
    divergence,
    exact_dedup,
    language_id,
    lm_score,
    near_dedup,
    packing,
    page_text,
    quality_rules,
    repeats,
    token_counts,
    warc,
    whitening,
)
from parcelrank.llm.tokens import default_tokenizer_path
from parcelrank.sources.files import new_scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(id_col: str, folds: int) -> Column:
    """One fold of the documents, which models are tested on and never learn from."""
    return F.pmod(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")), F.lit(folds)) == 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is to a byte model of the corpus, and to single-word counts."""
    docs = _table(spark, data_dir, "documents")
    scores = lm_score.score_texts(docs, ~_held_out("doc_id", 5))
    return scores.withColumn("held_out", _held_out("doc_id", 5))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.near_groups(_table(spark, data_dir, "documents"), words=4)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to dictionary-compressed web archives and read back from them."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), new_scratch_dir(spark, "warc"))
    return warc.read_archives(archives).drop("html")


def token_totals_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens kept and lost for every context limit."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.length_histogram(token_counts.encoded_lengths(docs, default_tokenizer_path()), token_counts.CONTEXT_LIMITS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    hits = decontaminate.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.encode(F.array_join("item_ids", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), default_tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 400 bytes or more that also occur elsewhere."""
    kept = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text apart from white space."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page without the site's template."""
    text = page_text.extract_main_text(_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~_held_out("doc_id", 3)))
    return language_id.predict_languages(docs, model).select(
        "doc_id", _held_out("doc_id", 3).alias("held_out"), "lang_pred", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest axes of all embeddings, scaled to variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the fixed rules and the isolation forest."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*base, "base_failed", "kept", "anomaly")


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the terms that mark each source."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
