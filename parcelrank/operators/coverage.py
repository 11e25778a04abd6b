"""Periods in which a building had no valid registration.

A filing covers its building from its filing date up to its end date. Filings
are first reduced to one row per building and start, so repeats cost nothing;
a window over one building's few starts then finds where coverage breaks off.
Violations are counted per building and moment before they meet the gaps, so a
building with very many violations brings one row per moment to that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coverage_gaps(filings: DataFrame, moment: Column) -> DataFrame:
    """(bbl, gap_start, gap_end) of every gap that begins before ``moment``.

    ``filings`` holds bbl, lastregistrationdate and registrationenddate. A filing
    that lacks a date, or ends before it starts, covers nothing. ``gap_end`` is
    null while coverage has not resumed by ``moment``. Overlapping and touching
    filings leave no gap.
    """
    covered = (
        filings.select(
            "bbl",
            F.col("lastregistrationdate").cast("timestamp_ntz").alias("start"),
            F.col("registrationenddate").cast("timestamp_ntz").alias("end"),
        )
        .filter("end > start")
        .groupBy("bbl", "start")
        .agg(F.max("end").alias("end"))
    )
    in_order = Window.partitionBy("bbl").orderBy("start")
    steps = covered.select("bbl", F.max("end").over(in_order).alias("gap_start"), F.lead("start").over(in_order).alias("next"))
    return steps.filter((F.col("gap_start") < moment) & (F.col("next").isNull() | (F.col("next") > F.col("gap_start")))).select(
        "bbl", "gap_start", F.when(F.col("next") < moment, F.col("next")).alias("gap_end")
    )


def violations_in_gaps(gaps: DataFrame, violations_prepared: DataFrame, moment: Column) -> DataFrame:
    """The gaps with ``violations``: rows inspected within each gap, up to ``moment`` while it is open."""
    found = (
        violations_prepared.select(F.col("bbl").alias("key"), F.col("inspectiondate").cast("timestamp_ntz").alias("at"))
        .filter(F.col("at") < moment)
        .groupBy("key", "at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    inside = (F.col("bbl") == F.col("key")) & (F.col("at") >= F.col("gap_start")) & (F.col("at") < F.coalesce("gap_end", moment))
    return (
        gaps.join(found, inside, "left")
        .groupBy("bbl", "gap_start", "gap_end")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    )
