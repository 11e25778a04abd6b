"""Where outreach could expand: managers scored in every ZIP of the city, each as if it were the only target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.operators.buildings import add_density, contact_rows, registered_lots
from parcelrank.operators.lineage import materialize
from parcelrank.operators.regions import Regions
from parcelrank.operators.scoring import scores_within


def zip_expansion(
    contacts_prepared: DataFrame,
    registrations_prepared: DataFrame,
    lots_prepared: DataFrame,
    counts: DataFrame | None,
    regions: Regions,
    cfg: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per five-digit ZIP with a manager: buildings, managers per tier, the best manager, and whether it is a target.

    Buildings, densities, the violation percentile and positions refer to the
    ZIP alone. All ZIPs are scored in one run. ``regions`` only marks the current targets.
    """
    lots = lots_prepared.filter(F.col("zipcode").rlike("\\A[0-9]{5}\\z") & (F.col("zipcode") != "00000"))
    lots = lots.filter(F.col("unitsres").between(cfg.unit_min, cfg.unit_max)).withColumn("neighborhood", F.col("zipcode"))
    rows, _ = materialize(contact_rows(contacts_prepared, registered_lots(registrations_prepared, lots, counts), cfg), "zip-rows")
    scores = scores_within(add_density(rows, cfg), ("zipcode",), cfg)

    best = F.col("position") == 1
    zips = scores.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("managers"),
        *(F.count_if(F.col("tier") == tier).alias(f"tier_{tier.lower()}") for tier in "ABC"),
        F.max(F.when(best, F.col("manager"))).alias("best_manager"),
        F.max(F.when(best, F.col("total_score"))).alias("best_score"),
    )
    buildings = rows.groupBy("zipcode").agg(F.count_distinct("bbl").alias("buildings"))
    targets = regions.table.select("zipcode", F.lit(True).alias("listed"))
    return zips.join(buildings, "zipcode").join(targets, "zipcode", "left").select(
        "zipcode",
        F.coalesce("listed", F.lit(False)).alias("is_target"),
        "buildings",
        "managers",
        "tier_a",
        "tier_b",
        "tier_c",
        "best_manager",
        "best_score",
    )
