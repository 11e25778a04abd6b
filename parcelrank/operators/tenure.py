"""Violations found while a manager was in charge of a building."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.functions.text import collapse_ws
from parcelrank.operators.lineage import materialize


def latest_before(rows: DataFrame, known: DataFrame, key: str, time: str) -> DataFrame:
    """``rows`` with ``known``: the other columns of the latest row of ``known`` with the same key, at or before ``time``.

    Both tables are sorted together by key and time and cut into partitions, so a
    key with very many rows spreads over several. Each partition looks back
    within itself; where it begins in the middle of a key, the value is handed
    over from the partitions before it. Rows of a key from before its first
    known time have null. ``known`` has one row per key and time.
    """
    value = F.struct(F.col(time).alias("_since"), *(c for c in known.columns if c not in (key, time)))
    both = rows.select(key, time, F.struct("*").alias("_row")).unionByName(
        known.select(key, time, value.alias("_value")), allowMissingColumns=True
    )
    ordered = both.orderBy(key, time, F.col("_row").isNotNull()).withColumn("_pid", F.spark_partition_id())
    saved, _ = materialize(ordered, "timeline")
    here = Window.partitionBy("_pid", key).orderBy(time, F.col("_row").isNotNull())
    ends = saved.groupBy(key, "_pid").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(time))).alias("_end"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(key, "_pid", F.last("_end", ignorenulls=True).over(before).alias("_handed")).filter("_handed is not null")
    found = saved.withColumn("_last", F.last("_value", ignorenulls=True).over(here)).filter("_row is not null")
    return found.join(handed, [key, "_pid"], "left").select("_row.*", F.coalesce("_last", "_handed").alias("known"))


def violations_in_charge(contacts_prepared: DataFrame, filings: DataFrame, violations_prepared: DataFrame) -> DataFrame:
    """Per manager and building: all ``violations``, its own, and those of its own found after its registration had ended.

    ``filings`` has registrationid, bbl, lastregistrationdate and registrationenddate. A
    filing puts its contacts in charge of the building until the next later
    filing for it; filings of one moment share the charge. Filings without an id
    or a date and violations without a date put nobody in charge.
    """
    dated = filings.filter("registrationid is not null and lastregistrationdate is not null").select(
        "registrationid",
        "bbl",
        F.col("lastregistrationdate").cast("timestamp_ntz").alias("at"),
        F.col("registrationenddate").cast("timestamp_ntz").alias("until"),
    )
    names = contacts_prepared.select("registrationid", collapse_ws(F.col("managing_agent")).alias("manager")).distinct()
    # A charge has ended when all of the manager's filings of that moment have; one without an end never does.
    until = F.when(F.count("until") == F.count(F.lit(1)), F.max("until"))
    charges = dated.distinct().join(names, "registrationid").groupBy("bbl", "at", "manager").agg(until.alias("until"))
    charges, _ = materialize(charges, "charges")

    ends = dated.select("bbl", "at").distinct().join(
        charges.groupBy("bbl", "at").agg(F.collect_set("until").alias("ends")), ["bbl", "at"], "left"
    )
    found = violations_prepared.select("bbl", F.col("inspectiondate").cast("timestamp_ntz").alias("at"))
    placed = latest_before(found.filter("at is not null"), ends, "bbl", "at")
    # Violations of a charge that lie between the same ends are alike, so they are counted before they meet its managers.
    ended = F.array_max(F.filter("known.ends", lambda end: end <= F.col("at")))
    counts = placed.select("bbl", F.col("known._since").alias("since"), ended.alias("ended")).groupBy("bbl", "since", "ended").agg(
        F.count(F.lit(1)).alias("n")
    )
    own = charges.withColumnRenamed("at", "since").join(counts, ["bbl", "since"], "left").groupBy("manager", "bbl").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("own_violations"),
        F.coalesce(F.sum(F.when(F.col("ended") >= F.col("until"), F.col("n"))), F.lit(0)).alias("lapsed_violations"),
    )
    total = violations_prepared.groupBy("bbl").agg(F.count(F.lit(1)).alias("violations"))
    return own.join(total, "bbl", "left").select(
        "manager", "bbl", F.coalesce("violations", F.lit(0)).alias("violations"), "own_violations", "lapsed_violations"
    )
