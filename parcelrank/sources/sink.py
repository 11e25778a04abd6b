"""Writing the two report folders, one table per report sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelrank.sources.files import join_path

# Report folders and their tables, in sheet order.
REPORT_LAYOUT: dict[str, tuple[str, ...]] = {
    "phase1": ("Data_Notes", "Run_Log", "Ranked_Managers", "Raw_Buildings"),
    "phase2": ("Data_Notes", "Run_Log", "Ranked_Managers_Scored", "Raw_Buildings_Scored"),
}

WRITTEN_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def report_tables(
    notes: DataFrame, run_log: DataFrame, managers: DataFrame, scores: DataFrame, detail: DataFrame
) -> dict[tuple[str, str], DataFrame]:
    """The eight report tables; both detail tables hold the same unscored detail."""
    return {
        ("phase1", "Data_Notes"): notes,
        ("phase1", "Run_Log"): run_log,
        ("phase1", "Ranked_Managers"): managers,
        ("phase1", "Raw_Buildings"): detail,
        ("phase2", "Data_Notes"): notes,
        ("phase2", "Run_Log"): run_log,
        ("phase2", "Ranked_Managers_Scored"): scores,
        ("phase2", "Raw_Buildings_Scored"): detail,
    }


def write_reports(
    spark: SparkSession, output_dir: str, tables: dict[tuple[str, str], DataFrame], fmt: str = "parquet"
) -> DataFrame:
    """Write every table to ``output_dir/<report>/<table>``, replacing earlier output there.

    Returns (report, table_name, rows) with the row count read back from each written table.
    """
    written = []
    for report, names in REPORT_LAYOUT.items():
        for name in names:
            df = tables[(report, name)]
            path = join_path(output_dir, report, name)
            writer = df.write.mode("overwrite").format(fmt)
            if fmt == "csv":
                writer = writer.option("header", True)
            writer.save(path)
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.option("header", True)
            written.append((report, name, reader.load(path).count()))
    return spark.createDataFrame(written, WRITTEN_SCHEMA)
