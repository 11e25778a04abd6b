"""Searching the violation notices in plain words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.operators.ranking import top_k_per_group

BEST = 20
# Usual settings of the BM25 formula: how soon further occurrences stop counting, and how much length matters.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def search_notices(violations_prepared: DataFrame, searches: list[str], best: int = BEST) -> DataFrame:
    """The ``best`` notices for each search, by BM25 score, then by id.

    ``violations_prepared`` has violationid, novdescription and bbl, where bbl may
    be null. Repeated records and notices without text do not count. One scan
    finds the occurrences of all search words; only notices that hold one go on.
    """
    notices = violations_prepared.filter("novdescription is not null").groupBy("violationid").agg(
        F.min_by(F.struct("bbl", words(F.col("novdescription")).alias("words")), "novdescription").alias("notice")
    )
    spark = violations_prepared.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = F.array(*(F.lit(r.word) for r in asked.select("word").distinct().collect()))
    notices = notices.select("violationid", "notice.bbl", F.size("notice.words").alias("length"), F.filter("notice.words", lambda w: F.array_contains(wanted, w)).alias("hits"))
    size = notices.agg(F.count(F.lit(1)).alias("notices"), F.avg("length").alias("mean_length"))
    hits = notices.select("violationid", "bbl", "length", F.explode("hits").alias("word")).groupBy("violationid", "bbl", "length", "word").agg(
        F.count(F.lit(1)).alias("times")
    )
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    # One row each, or one per search word: small whatever the number of notices.
    rated = hits.join(F.broadcast(holders), "word").join(F.broadcast(size))
    rarity = F.log(1 + (F.col("notices") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = F.col("times") + K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    rated = rated.withColumn("score", rarity * (K1 + 1) * F.col("times") / weight).join(F.broadcast(asked), "word")
    scores = rated.groupBy("search", "violationid", "bbl").agg(F.round(F.sum("score"), 6).alias("score"))
    top = top_k_per_group(scores, ["search"], [F.col("score").desc(), F.col("violationid")], best, "position", salt_on="violationid")
    return top.select("search", "position", "violationid", "bbl", "score")
