"""Target neighborhoods: which cleaned ZIPs the job keeps and the region each belongs to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_REGIONS


@dataclass(frozen=True)
class Regions:
    """The neighborhood list as a table: one row (zipcode, name, place) per ZIP, ``place`` being its place in the list."""

    table: DataFrame

    def attach(self, df: DataFrame, zip_col: str = "zipcode", how: str = "left") -> DataFrame:
        """``df`` with the ``neighborhood`` of a cleaned ZIP: null outside the list, or no row with ``how="inner"``."""
        names = self.table.select(F.col("zipcode").alias("_region_zip"), F.col("name").alias("neighborhood"))
        return df.join(names, F.col(zip_col) == F.col("_region_zip"), how).drop("_region_zip")

    def note(self) -> str:
        """The whole list as one text, regions in list order."""
        lines = self.table.groupBy("name").agg(
            F.min("place").alias("place"), F.array_join(F.array_sort(F.collect_list("zipcode")), ", ").alias("zips")
        )
        return "; ".join(f"{r['name']}: {r['zips']}" for r in lines.orderBy("place").collect())


def load_regions(table: DataFrame) -> Regions:
    """The (zipcode, name) list; a ZIP listed twice keeps its first region."""
    rows = table.select(
        F.col("zipcode").cast("string"), F.col("name").cast("string"), F.monotonically_increasing_id().alias("place")
    )
    return Regions(
        rows.filter("zipcode is not null and name is not null")
        .groupBy("zipcode")
        .agg(F.min_by("name", "place").alias("name"), F.min("place").alias("place"))
    )


def default_regions(spark: SparkSession) -> Regions:
    """The built-in target neighborhoods."""
    rows = [(z, name) for _, name, zips in DEFAULT_REGIONS for z in zips]
    return load_regions(spark.createDataFrame(rows, "zipcode string, name string").coalesce(1))
