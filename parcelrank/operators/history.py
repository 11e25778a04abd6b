"""How each manager's target portfolio grew, year by year, from registration filings.

A building joins a manager's portfolio in the year of the earliest filing
(``lastregistrationdate``) of a registration that links the manager's contact
to that target parcel. The history lists, for every year from then through
the latest filing year among registrations with a valid key, the distinct target
buildings the manager had reached by the end of that year. Filings without a
date cannot be placed in time and are left out.

Plan shape: registrations are first reduced to their earliest filing year per
(registration id, parcel), contacts to distinct (registration id, manager)
pairs, so repeated rows never multiply before the join; the per-pair first
year is a partial aggregate; each pair then expands to at most the number of
years in the data (no cross join) and is counted per (manager, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import normalize_name
from parcelrank.operators.buildings import add_density, contact_rows, registered_lots, target_lots
from parcelrank.operators.lineage import materialize
from parcelrank.operators.regions import Regions
from parcelrank.operators.scoring import scores_within

FILING_DATE_COLUMN = "lastregistrationdate"

HISTORY_COLUMNS = ("manager", "year", "buildings", "added")


def dated_filings(filings: DataFrame) -> DataFrame:
    """(registrationid, bbl, year) of every filing that has a date."""
    year = F.year(F.col(FILING_DATE_COLUMN).cast("timestamp"))
    return filings.select("registrationid", "bbl", year.alias("year")).filter(F.col("year").isNotNull())


def filing_years(filings: DataFrame) -> DataFrame:
    """(registrationid, bbl, year): earliest filing year per registration id and parcel."""
    return dated_filings(filings).groupBy("registrationid", "bbl").agg(F.min("year").alias("year"))


def portfolio_history(
    contacts_prepared: DataFrame,
    filings: DataFrame,
    lots_prepared: DataFrame,
    regions: Regions,
    cfg: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """(manager, year, buildings, added) for every year a manager has target buildings.

    ``filings`` holds registrationid, canonical bbl and the filing date column.
    """
    targets = target_lots(lots_prepared, regions, cfg).select("bbl").distinct()
    regs = filing_years(filings).join(targets, "bbl", "left_semi")
    names = contacts_prepared.select(
        "registrationid", normalize_name(F.col("managing_agent"), cfg.missing_text).alias("manager")
    ).distinct()
    r = regs.withColumnRenamed("registrationid", "_rid")
    pairs = (
        names.join(r, names["registrationid"].eqNullSafe(r["_rid"]), "inner")
        .groupBy("manager", "bbl")
        .agg(F.min("year").alias("first_year"))
    )
    last = dated_filings(filings).agg(F.max("year")).first()[0]
    if last is None:
        return pairs.select(
            "manager",
            F.col("first_year").cast("int").alias("year"),
            F.lit(0).cast("bigint").alias("buildings"),
            F.lit(0).cast("bigint").alias("added"),
        ).filter(F.lit(False))
    years = pairs.select(
        "manager", "first_year", F.explode(F.sequence(F.col("first_year"), F.lit(int(last)))).alias("year")
    )
    return years.groupBy("manager", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("buildings"),
        F.count_if(F.col("first_year") == F.col("year")).cast("bigint").alias("added"),
    ).select("manager", F.col("year").cast("int").alias("year"), "buildings", "added")


def score_history(
    contacts_prepared: DataFrame,
    filings: DataFrame,
    lots_prepared: DataFrame,
    violations_prepared: DataFrame,
    regions: Regions,
    years: list[int],
    cfg: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Managers scored at the end of each of ``years`` from the filings and inspections up to then, all years in one run.

    A filing or violation without a date counts in no year. Violations are
    counted per parcel and year before they are added up over the years, and
    only registrations of target parcels are repeated for the years after them.
    """

    def from_year(date: str):
        calendar = F.array(*(F.lit(y) for y in years))
        return F.explode(F.filter(calendar, lambda y: y >= F.year(F.col(date).cast("timestamp_ntz"))))

    targets = target_lots(lots_prepared, regions, cfg)
    found = violations_prepared.groupBy("bbl", F.trunc("inspectiondate", "year").alias("inspected")).agg(F.count(F.lit(1)).alias("n"))
    counts = found.select("bbl", "n", from_year("inspected").alias("year")).groupBy("bbl", "year").agg(F.sum("n").alias("violation_count"))
    filed = filings.join(targets.select("bbl"), "bbl", "left_semi").select("registrationid", "bbl", from_year(FILING_DATE_COLUMN).alias("year"))
    rows, _ = materialize(contact_rows(contacts_prepared, registered_lots(filed, targets, counts, ("bbl", "year")), cfg), "yearly-rows")
    return scores_within(add_density(rows, cfg, ("year",)), ("year",), cfg)
