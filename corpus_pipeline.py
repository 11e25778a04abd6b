"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns as they were; the last returns the pieces of the packed
sequences. ``run`` writes the result of every stage before the next one starts,
so a lost executor costs one stage at most. Whoever calls the stages one by one
must write each result, too: the next stage removes the tables it was made from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from parcelrank.llm.tokens import default_tokenizer_path
from parcelrank.operators.lineage import made_tables, materialize
from parcelrank.sources.files import remove_own_dir


# Arrow batches of this size bound what the JVM and the Python workers hold for texts on their way between them.
BATCH_BYTES = 2 * 1024 * 1024


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_scratch: list[str] = []  # tables that the stages before have written for themselves


def _stage(function: Stage) -> Stage:
    """Bounds the session's batches, and removes what earlier stages have left, unless ``docs`` still reads it."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        read = docs.inputFiles()
        for folder in [f for f in _scratch if not any(f in file for file in read)]:
            remove_own_dir(spark, folder)
            _scratch.remove(folder)
        with made_tables() as made:
            result = function(spark, docs, data_dir)
        _scratch.extend(made)
        return result

    return run_stage


@_stage
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told.

    Every fifth text is held out from training and shows how sure the model is of texts in languages that it knows.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.keep_identified(docs, model, certainty=language_id.least_certainty(docs.filter(held_out), model))


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts (five-word shingles, similarity 0.8)."""
    return near_dedup.drop_near_copies(docs)


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer_path()))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
