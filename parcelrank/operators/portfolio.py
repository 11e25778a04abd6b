"""Portfolio reports over the building detail and the scored managers.

Counts that must not be inflated by repeated detail rows are computed as
two-level aggregates (first per building, then per group), which Spark runs
as partial + final aggregates without any window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.operators.ranking import top_k_per_group
from parcelrank.operators.regions import Regions


def _per_building(detail: DataFrame, group: str) -> DataFrame:
    per = detail.groupBy(group, "bbl").agg(
        F.max("unitsres").alias("_u"), F.max("violation_count").alias("_v")
    )
    return per.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("buildings"),
        F.sum("_u").alias("units"),
        F.sum("_v").cast("bigint").alias("violations"),
    )


def region_summary(detail: DataFrame) -> DataFrame:
    """Per neighborhood: distinct buildings, managers, units and violations (each building once)."""
    managers = detail.groupBy("neighborhood").agg(
        F.count_distinct("managing_agent_norm").cast("bigint").alias("managers")
    )
    return _per_building(detail, "neighborhood").join(managers, "neighborhood").select(
        "neighborhood", "buildings", "managers", "units", "violations"
    )


def zip_summary(detail: DataFrame, regions: Regions) -> DataFrame:
    """Per target ZIP: as region_summary, plus distinct dense (stripped) manager names."""
    managers = detail.groupBy("zipcode").agg(
        F.count_distinct("managing_agent_norm").cast("bigint").alias("managers"),
        F.count_distinct(F.when(F.col("density_flag"), F.col("managing_agent"))).cast("bigint").alias("dense_managers"),
    )
    return regions.attach(_per_building(detail, "zipcode").join(managers, "zipcode")).select(
        "zipcode", "neighborhood", "buildings", "managers", "units", "violations", "dense_managers"
    )


def manager_region_portfolio(detail: DataFrame) -> DataFrame:
    """Per (manager, neighborhood): distinct buildings, units and violations over rows."""
    return detail.groupBy(F.col("managing_agent_norm").alias("manager"), "neighborhood").agg(
        F.count_distinct("bbl").cast("bigint").alias("buildings"),
        F.sum("unitsres").alias("units"),
        F.sum("violation_count").cast("bigint").alias("violations"),
    )


def tier_counts(scores: DataFrame) -> DataFrame:
    """Exactly three rows (A, B, C): managers and summed total score per tier."""
    spark = scores.sparkSession
    tiers = spark.createDataFrame([("A",), ("B",), ("C",)], "tier string")
    per = scores.groupBy("tier").agg(
        F.count(F.lit(1)).alias("managers"), F.sum("total_score").alias("score_sum")
    )
    return tiers.join(per, "tier", "left").select(
        "tier",
        F.coalesce("managers", F.lit(0)).cast("bigint").alias("managers"),
        F.coalesce("score_sum", F.lit(0)).cast("bigint").alias("score_sum"),
    )


def top_managers_by_region(detail: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring managers with buildings in each neighborhood."""
    per = detail.groupBy("neighborhood", F.col("managing_agent_norm").alias("manager")).agg(
        F.count_distinct("bbl").cast("bigint").alias("region_buildings")
    )
    per = per.join(scores.select("manager", "total_score"), "manager")
    order = [F.col("total_score").desc(), F.col("region_buildings").desc(), F.col("manager").asc()]
    top = top_k_per_group(per, ["neighborhood"], order, k, salt_on="manager")
    return top.select("neighborhood", F.col("rank").cast("int"), "manager", "total_score", "region_buildings")


def top_violation_buildings(detail: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` target buildings with the most violation records (ties by key)."""
    per = detail.groupBy("bbl").agg(
        F.min("neighborhood").alias("neighborhood"),
        F.max("violation_count").alias("violation_count"),
        F.count_distinct("managing_agent_norm").cast("bigint").alias("managers"),
    )
    order = [F.col("violation_count").desc(), F.col("bbl").asc()]
    top = per.orderBy(*order).limit(n)
    # Window over at most n rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bbl", "neighborhood", "violation_count", "managers")


def building_prospects(detail: DataFrame, scores: DataFrame) -> DataFrame:
    """Per target building: its region, manager count and highest-priority manager."""
    pairs = detail.groupBy("bbl", F.col("managing_agent_norm").alias("manager")).agg(
        F.min("neighborhood").alias("_nb")
    )
    pairs = pairs.join(scores.select("manager", "total_score", "tier"), "manager")
    best = F.min(F.struct((-F.col("total_score")).alias("neg"), F.col("manager"), F.col("total_score"), F.col("tier")))
    out = pairs.groupBy("bbl").agg(
        F.min("_nb").alias("neighborhood"), F.count(F.lit(1)).cast("bigint").alias("managers"), best.alias("_best")
    )
    return out.select(
        "bbl",
        "neighborhood",
        "managers",
        F.col("_best.manager").alias("best_manager"),
        F.col("_best.total_score").alias("best_score"),
        F.col("_best.tier").alias("best_tier"),
    )


def manager_building_links(detail: DataFrame) -> DataFrame:
    """Per (manager, building): detail rows and distinct contacts linking them."""
    return detail.groupBy(F.col("managing_agent_norm").alias("manager"), "bbl").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("registrationcontactid").cast("bigint").alias("contacts"),
    )
