"""Buildings where violations pile up within a short time, from the violation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelrank.operators.conform import prepare_violations
from parcelrank.sources.files import join_path
from parcelrank.streaming.violations import LATE_AFTER_DAYS, BatchTable, on_time, run_stream, violation_stream

GAP_DAYS = 14
MIN_VIOLATIONS = 5
ROWS_SCHEMA = StructType().add("violationid", "long").add("bbl", "string").add("inspectiondate", "timestamp_ntz")


def find_bursts(found: DataFrame, gap_days: int = GAP_DAYS, at_least: int = MIN_VIOLATIONS) -> DataFrame:
    """Longest runs of a building's violations that each follow the one before by at most ``gap_days``.

    ``found`` has violationid, bbl and inspectiondate; copies of an id count once.
    Violations of one building that fall into the same block of ``gap_days`` belong
    together anyway. They are added up first, so a building with very many
    violations has no more rows than there are blocks.
    """
    day = 86_400
    seconds = F.unix_seconds(F.col("inspectiondate").cast("timestamp"))
    once = found.groupBy("violationid").agg(F.min(F.struct("bbl", "inspectiondate")).alias("v")).select("v.*")
    blocks = once.groupBy("bbl", F.floor(seconds / (gap_days * day)).alias("block")).agg(
        F.min("inspectiondate").alias("start"), F.max("inspectiondate").alias("end"), F.count(F.lit(1)).alias("n")
    )
    building = Window.partitionBy("bbl").orderBy("start")
    apart = F.col("start") > F.lag("end").over(building) + F.expr(f"interval {int(gap_days)} days")
    runs = blocks.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("apart").over(building))
    bursts = runs.groupBy("bbl", "run").agg(
        F.min("start").alias("burst_start"), F.max("end").alias("burst_end"), F.sum("n").alias("violations")
    )
    return bursts.filter(F.col("violations") >= at_least).drop("run")


def violation_bursts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    pattern: str = "violations.parquet",
    max_files_per_trigger: int | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Process every violation file that has arrived, then return all bursts of at least five violations.

    Each batch stores its own rows that arrived in time, and only those, so its cost
    does not grow with the past, and a batch that is repeated after a stop replaces
    itself. A late row joins no burst; one in time can join two bursts into one.
    """
    table = BatchTable(spark, join_path(state_dir, "table"), ROWS_SCHEMA)
    rows = prepare_violations(violation_stream(spark, source_dir, pattern, max_files_per_trigger)).filter(on_time(late_after_days))
    rows = rows.select("violationid", "bbl", F.col("inspectiondate").cast("timestamp_ntz").alias("inspectiondate"))
    run_stream(rows, join_path(state_dir, "checkpoint"), table.write_batch, "append")
    return find_bursts(table.rows())
