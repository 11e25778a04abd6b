"""Finding the parcels of registrations whose parcel key is missing or wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import canonical_key, clean_zip, key_from_parts, to_number
from parcelrank.operators.headers import normalize_headers
from parcelrank.operators.regions import Regions


def recover_registrations(registrations: DataFrame, lots: DataFrame, regions: Regions, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every registration that the parcel join loses, with the parcel it most likely means and whether that is a target.

    A parcel answers to the key of its borough, block and lot and to its own key
    column. A lost registration is looked up by its own key first, then by its
    borough, block and lot if it has all three.
    """
    parcels = normalize_headers(lots).select(
        key_from_parts("borough", "block", "lot").alias("by_parts"),
        canonical_key("bbl").alias("by_key"),
        clean_zip("zipcode").alias("zipcode"),
        F.coalesce(to_number("unitsres").between(cfg.unit_min, cfg.unit_max), F.lit(False)).alias("fits"),
    )
    parcels = regions.attach(parcels).select("by_parts", "by_key", (F.col("fits") & F.col("neighborhood").isNotNull()).alias("target"))
    answers = parcels.select(F.explode(F.array("by_parts", "by_key")).alias("key"), "target").filter("key is not null")
    answers = answers.groupBy("key").agg(F.bool_or("target").alias("target"))

    filed = normalize_headers(registrations)
    complete = F.col("boroid").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull()
    filed = filed.select(
        "registrationid", "buildingid", canonical_key("bbl").alias("bbl"), F.when(complete, key_from_parts("boroid", "block", "lot")).alias("by_parts")
    )
    lost = filed.join(parcels.select(F.col("by_parts").alias("bbl")).distinct(), "bbl", "left_anti")
    own, other = (answers.select(F.col("key").alias(k), F.struct(F.col("key").alias("bbl"), "target").alias(f"{k}_found")) for k in ("bbl", "by_parts"))
    found = F.coalesce("bbl_found", "by_parts_found")
    return lost.join(own, "bbl", "left").join(other, "by_parts", "left").select(
        "registrationid", "buildingid", "bbl", found["bbl"].alias("recovered_bbl"), F.coalesce(found["target"], F.lit(False)).alias("is_target")
    )
