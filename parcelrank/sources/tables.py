"""Reading the registry extracts.

Every string cell that equals one of the export's missing-value tokens is read
as null; nothing else is changed. Parquet and CSV (header, all text) are read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelrank.config import INPUT_FILE_CANDIDATES, INPUT_TABLES, NULL_TOKENS, REGIONS_FILE_CANDIDATES
from parcelrank.functions.text import null_tokens_to_null
from parcelrank.sources.csv_files import read_csv_table
from parcelrank.sources.files import join_path, path_exists


class MissingInputError(FileNotFoundError):
    """One or more required input tables are absent."""


def apply_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn exact missing-value tokens into nulls in every string column."""
    tokens = list(tokens)
    # By position, as two names may differ only in case.
    numbered = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    cols = [
        (null_tokens_to_null(f"_{i}", tokens) if isinstance(f.dataType, StringType) else F.col(f"_{i}")).alias(f.name)
        for i, f in enumerate(df.schema.fields)
    ]
    return numbered.select(*cols)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read one table without the token rule: Parquet by default, CSV (a file or a folder of files) for ``.csv`` paths."""
    return read_csv_table(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Read a table as text with the missing-value token rule applied."""
    return apply_null_tokens(read_raw(spark, path), tokens)


def find_input(spark: SparkSession, data_dir: str, candidates: Iterable[str]) -> str | None:
    for name in candidates:
        p = join_path(data_dir, name)
        if path_exists(spark, p):
            return p
    return None


# Columns of a violations table, for runs on a folder that has none.
VIOLATIONS_SCHEMA = (
    "violationid bigint, buildingid bigint, registrationid string, boro string, block string, lot string, bbl string, "
    "class string, inspectiondate timestamp_ntz, novdescription string, currentstatus string, violationstatus string, "
    "loaded_at timestamp_ntz"
)


def no_violations(spark: SparkSession) -> DataFrame:
    """An empty violations table."""
    return spark.createDataFrame([], VIOLATIONS_SCHEMA)


@dataclass
class InputTables:
    """The four raw inputs of a run; ``violations`` is an empty table when absent."""

    contacts: DataFrame
    registrations: DataFrame
    lots: DataFrame
    violations: DataFrame
    paths: dict[str, str | None]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def locate_inputs(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Path of each input inside ``data_dir``; fails once naming every missing required input."""
    paths = {name: find_input(spark, data_dir, INPUT_FILE_CANDIDATES[name]) for name, _ in INPUT_TABLES}
    missing = [name for name, required in INPUT_TABLES if required and paths[name] is None]
    if missing:
        raise MissingInputError(f"Missing required input tables in {data_dir}: {', '.join(missing)}")
    return paths


def load_inputs(spark: SparkSession, data_dir: str, tokens: Iterable[str] = NULL_TOKENS) -> InputTables:
    """Load contacts, registrations and lots (required) and violations (optional)."""
    paths = locate_inputs(spark, data_dir)
    tokens = list(tokens)
    frames = {name: (read_table(spark, p, tokens) if p else no_violations(spark)) for name, p in paths.items()}
    return InputTables(
        contacts=frames["contacts"],
        registrations=frames["registrations"],
        lots=frames["lots"],
        violations=frames["violations"],
        paths=paths,
    )


def input_status(spark: SparkSession, inputs: InputTables) -> DataFrame:
    """One row per expected input: input, required, present, rows (0 when absent).

    All counts run as one Spark job over the present tables.
    """
    parts = []
    for name, required in INPUT_TABLES:
        part = inputs.table(name).select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            part.select(
                F.lit(name).alias("input"),
                F.lit(required).alias("required"),
                F.lit(inputs.paths[name] is not None).alias("present"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_regions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target-neighborhood list (zipcode, label, name) of a data folder."""
    p = find_input(spark, data_dir, REGIONS_FILE_CANDIDATES)
    if p is None:
        raise MissingInputError(f"Missing neighborhood list in {data_dir}")
    return read_table(spark, p)
