"""The whole scoring run: four raw tables -> two written reports.

Order of work, chosen so that a stop at any point followed by a rerun leaves
the output of exactly one complete run:

1. Load and conform the inputs (fails once naming every missing required
   table, or naming an unresolvable required field).
2. Count the join stages from per-key aggregates; an empty parcel join stops
   the run with key samples from both sides.
3. Save the joined building rows once, then the building detail once, as
   tables in fresh folders under the shared checkpoint directory; managers,
   scores, counts and both report copies read the detail back, so neither the
   joins nor the density aggregate run twice and lineage is cut (an executor
   loss re-reads a table instead of re-running the joins).
4. Only when every table is computed, overwrite the eight report tables.
   A rerun recomputes and overwrites all eight, so the final state is always
   one run's output. The folders this run created are removed at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from parcelrank.config import DEFAULT_CONFIG, INPUT_TABLES, ScoringConfig
from parcelrank.operators import buildings as B
from parcelrank.operators.managers import manager_summary, rank_by_size
from parcelrank.operators.regions import Regions
from parcelrank.operators.scoring import SCORE_COLUMNS, quantile_value, rank_by_score, score_managers
from parcelrank.operators.managers import MANAGER_COLUMNS
from parcelrank.plans.job import ScoringJob
from parcelrank.sources.files import join_path, new_scratch_dir, remove_own_dir
from parcelrank.sources.manifest import input_manifest
from parcelrank.sources.sink import report_tables, write_reports

RUN_LOG_METRICS = (
    "contacts_rows",
    "registrations_rows",
    "pluto_rows",
    "violations_rows",
    "merged_contacts_regs_rows",
    "merged_all_rows",
    "filtered_rows",
    "managers_rows",
)
RUN_LOG_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("metric", StringType(), False),
        StructField("value", LongType(), False),
    ]
)
NOTES_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("key", StringType(), False),
        StructField("value", StringType(), True),
    ]
)


def method_notes(regions: Regions, cfg: ScoringConfig = DEFAULT_CONFIG) -> list[tuple[str, str]]:
    """The eight method rows describing how the report was built."""
    return [
        ("Inputs", ", ".join(name for name, _ in INPUT_TABLES)),
        ("Neighborhood ZIPs", regions.note()),
        ("Units Filter", cfg.units_filter_note()),
        (
            "Join Method",
            "contacts left-joined to registrations on the registration id text (missing ids match each other), "
            "then inner-joined to parcels on the canonical 10-digit key",
        ),
        (
            "BBL Canonicalization",
            "strip, drop one trailing .0, keep digits, left-pad to 10; longer or all-zero keys are invalid; "
            "parcels and violations build the key from borough, block and lot",
        ),
        (
            "Density Flag",
            f"a contact name with {cfg.density_min_buildings} or more distinct target buildings in one ZIP",
        ),
        ("Mixed-use Flag", f"parcel land use equal to '{cfg.mixed_use_code}' after stripping"),
        (
            "Compliance Risk",
            f"{cfg.violation_points} points when violations per building reach the "
            f"{int(cfg.violation_quantile * 100)}th percentile across managers (and that percentile is above 0)",
        ),
    ]


def report_notes(
    spark: SparkSession, paths: dict[str, str | None], regions: Regions, cfg: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Twelve (position, key, value) rows: eight method notes, then one digest per input."""
    methods = spark.createDataFrame(
        [(i, k, v) for i, (k, v) in enumerate(method_notes(regions, cfg), start=1)], NOTES_SCHEMA
    )
    digests = input_manifest(spark, paths).select(
        (F.col("position") + 8).cast("int").alias("position"),
        F.concat(F.lit("sha256:"), F.col("input")).alias("key"),
        F.col("sha256").alias("value"),
    )
    return methods.unionByName(digests)


def _raw_counts(job: ScoringJob) -> dict[str, int]:
    parts = []
    for name, metric in zip(("contacts", "registrations", "lots", "violations"), RUN_LOG_METRICS[:4]):
        df = job.inputs.table(name)
        if df is None:
            parts.append(job.spark.range(1).select(F.lit(metric).alias("m"), F.lit(0).cast("bigint").alias("n")))
        else:
            parts.append(df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(metric).alias("m"), F.col("n").cast("bigint").alias("n")
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["m"]: int(r["n"]) for r in out.collect()}


def full_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cfg: ScoringConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the scoring job end to end and write both reports; returns the scored managers."""
    return run_report(spark, data_dir, output_dir, cfg, fmt)[0]


def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cfg: ScoringConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """As :func:`full_report`; also returns the (report, table_name, rows) of the written tables."""
    job = ScoringJob(spark, data_dir, cfg)
    stages = job.stage_counts().first()
    if stages["merged_all_rows"] == 0:
        B.raise_empty_join(B.key_samples(job.registrations, job.lots))
    counts = _raw_counts(job)
    counts["merged_contacts_regs_rows"] = int(stages["merged_contacts_regs_rows"])
    counts["merged_all_rows"] = int(stages["merged_all_rows"])

    scratch = new_scratch_dir(spark, "report")
    try:
        # Written once: the managers, the count and both report copies read this table
        # instead of each re-deriving the density columns.
        detail_path = join_path(scratch, "building_detail")
        job.detail_unchecked.write.mode("overwrite").parquet(detail_path)
        detail = spark.read.parquet(detail_path)
        managers = rank_by_size(manager_summary(detail, cfg))
        p = quantile_value(managers, cfg.violation_quantile)
        scores = rank_by_score(score_managers(managers, p, cfg)).select("position", *MANAGER_COLUMNS, *SCORE_COLUMNS)
        counts["filtered_rows"] = detail.count()
        counts["managers_rows"] = managers.count()
        run_log = spark.createDataFrame(
            [(i, m, counts[m]) for i, m in enumerate(RUN_LOG_METRICS, start=1)], RUN_LOG_SCHEMA
        )
        # Twelve small rows, computed once (the digests read every input file) and reused by both reports.
        notes_rows = report_notes(spark, job.inputs.paths, job.regions, cfg).collect()
        notes = spark.createDataFrame([tuple(r) for r in notes_rows], NOTES_SCHEMA)
        written = write_reports(spark, output_dir, report_tables(notes, run_log, managers, scores, detail), fmt)
    finally:
        for folder in [scratch, *job.saved_folders]:
            remove_own_dir(spark, folder)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(join_path(output_dir, "phase2", "Ranked_Managers_Scored")), written
