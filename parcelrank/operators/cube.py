"""Buildings, managers and violations of the whole city by ZIP, building size and contact role, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions.text import collapse_ws
from parcelrank.operators.lineage import materialize

DIMENSIONS = ("zipcode", "mid_sized", "type")


def subtotals_of(places: Column) -> Column:
    """Every subtotal that a few (zipcode, mid_sized, type) count towards, each once.

    Spark compares all structs of an array with each other to find the distinct ones, so this is for short arrays.
    """

    def in_subset(subset: tuple[str, ...]) -> Column:
        totals = F.transform(
            places,
            lambda p: F.struct(
                F.lit(",".join(subset)).alias("grouping"), *(F.when(F.lit(d in subset), p[d]).alias(d) for d in DIMENSIONS)
            ),
        )
        return F.array_distinct(totals)

    subsets = [c for n in range(len(DIMENSIONS), -1, -1) for c in combinations(DIMENSIONS, n)]
    return F.explode(F.flatten(F.array(*map(in_subset, subsets))))


def portfolio_cube(
    contacts_prepared: DataFrame, registrations_prepared: DataFrame, lots_prepared: DataFrame, counts: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Distinct buildings and managers, and the buildings' violations, for every combination of the dimensions.

    ``grouping`` names the dimensions a row is about; the others are null in it. A
    building can lie in several groups but counts once in each subtotal. To that
    end all groups of one building (there are few) are brought together and each
    of their subtotals is listed once. A manager can be active in the whole city,
    so the subtotals of managers are listed per group and made distinct by a shuffle.
    """
    mid_sized = F.coalesce(F.col("unitsres").between(cfg.unit_min, cfg.unit_max), F.lit(False)).alias("mid_sized")
    lots = lots_prepared.select("bbl", "zipcode", mid_sized).distinct()
    registered = registrations_prepared.select(F.col("registrationid").alias("_id"), "bbl").distinct().join(lots, "bbl")
    names = contacts_prepared.select("registrationid", "type", collapse_ws(F.col("managing_agent")).alias("manager")).distinct()
    rows = names.join(registered, F.col("registrationid").eqNullSafe(F.col("_id")))
    rows, _ = materialize(rows.select("bbl", "manager", F.struct(*DIMENSIONS).alias("place")).distinct(), "city-rows")

    keys = ["grouping", *DIMENSIONS]
    buildings = rows.groupBy("bbl").agg(F.collect_set("place").alias("places")).join(counts, "bbl", "left")
    buildings = buildings.select("violation_count", subtotals_of(F.col("places")).alias("t")).groupBy(*(F.col(f"t.{k}").alias(k) for k in keys)).agg(
        F.count(F.lit(1)).alias("buildings"), F.coalesce(F.sum("violation_count"), F.lit(0)).alias("violations")
    )
    managers = rows.select("manager", "place").distinct().select("manager", subtotals_of(F.array("place")).alias("t")).distinct()
    managers = managers.groupBy(*(F.col(f"t.{k}").alias(k) for k in keys)).agg(F.count(F.lit(1)).alias("managers"))
    same = [buildings[k].eqNullSafe(managers[k]) for k in keys]
    return buildings.join(managers, same).select(*(buildings[k] for k in keys), "buildings", "managers", "violations")
