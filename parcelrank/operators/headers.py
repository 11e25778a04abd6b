"""Header normalization and alias binding.

Binding works on column names only (table metadata), so it is decided once
when the plan is built, for the whole table, never per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from parcelrank import config as C


class MissingColumnError(ValueError):
    """A required field resolves to no column of its table."""


def normalized_name(name: str) -> str:
    return str(name).lower().strip()


def header_plan(columns: list[str]) -> list[tuple[int, str, str, bool]]:
    """(position, source, normalized, kept) per column; a repeated normalized name keeps the first."""
    seen: set[str] = set()
    out = []
    for i, src in enumerate(columns, start=1):
        norm = normalized_name(src)
        kept = norm not in seen
        seen.add(norm)
        out.append((i, src, norm, kept))
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; of columns that then collide, the first is kept."""
    plan = header_plan(df.columns)
    tmp = df.toDF(*[f"_c{i}" for i, _, _, _ in plan])
    return tmp.select(*[F.col(f"_c{i}").alias(norm) for i, _, norm, kept in plan if kept])


HEADER_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("source", StringType(), False),
        StructField("normalized", StringType(), False),
        StructField("kept", BooleanType(), False),
    ]
)


def header_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table_name, position, source, normalized, kept."""
    rows = [(t, *r) for t, df in tables.items() for r in header_plan(df.columns)]
    return spark.createDataFrame(rows, HEADER_SCHEMA)


@dataclass(frozen=True)
class Binding:
    """How one field of a table is bound: source columns and status."""

    field: str
    sources: tuple[str, ...]
    status: str  # 'bound', 'default' or 'error'
    how: str = "column"  # 'parts' (borough/block/lot), 'key' or 'column'


def _bind(columns, field, aliases, required, fallback=None, how="column"):
    """Bind a field to its best-ranked alias, else to the first column that ``fallback`` accepts."""
    rank = {alias: i for i, alias in enumerate(aliases)}
    found = sorted(rank.keys() & set(columns), key=rank.get) or [c for c in columns if fallback and fallback(c)]
    if found:
        return Binding(field, (found[0],), "bound", how)
    return Binding(field, (), "error" if required else "default")


def bind_parcel_key(columns: list[str]) -> Binding:
    """Parts rule first (boro+block+lot, then borough+block+lot), else a key column."""
    present = set(columns)
    for rule in C.PARCEL_PART_RULES:
        if set(rule) <= present:
            return Binding("bbl", rule, "bound", "parts")
    return _bind(columns, "bbl", C.PARCEL_KEY_ALIASES, True, how="key")


def _units_fallback(c: str) -> bool:
    return all(k in c for k in C.UNITS_FALLBACK_ALL)


def _name_fallback(c: str) -> bool:
    return c != "registrationid" and any(k in c for k in C.NAME_FALLBACK_ANY)


def bind_table(table: str, columns: list[str]) -> list[Binding]:
    """Bindings of the fields the job needs from one (header-normalized) table."""
    if table == "lots":
        return [
            bind_parcel_key(columns),
            _bind(columns, "zipcode", C.ZIP_ALIASES, True),
            _bind(columns, "unitsres", C.UNITS_ALIASES, True, _units_fallback),
            _bind(columns, "yearbuilt", C.YEAR_ALIASES, False),
            _bind(columns, "landuse", C.LANDUSE_ALIASES, False),
        ]
    if table == "registrations":
        return [
            _bind(columns, "registrationid", C.REGISTRATION_ID_ALIASES, True),
            bind_parcel_key(columns),
        ]
    if table == "contacts":
        return [
            _bind(columns, "registrationid", C.REGISTRATION_ID_ALIASES, True),
            _bind(columns, "managing_agent", C.NAME_ALIASES, True, _name_fallback),
            _bind(columns, "mailing_address", C.ADDRESS_ALIASES, False),
            _bind(columns, "phone", C.PHONE_ALIASES, False),
        ]
    if table == "violations":
        b = bind_parcel_key(columns)
        return [b if b.status == "bound" else Binding("bbl", (), "default")]
    raise ValueError(f"unknown table {table}")


def binding(table: str, columns: list[str], field: str) -> Binding:
    b = next(x for x in bind_table(table, columns) if x.field == field)
    if b.status == "error":
        raise MissingColumnError(
            f"{table}: cannot resolve required field '{field}' from columns {sorted(columns)}"
        )
    return b


BINDING_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("field", StringType(), False),
        StructField("source", StringType(), True),
        StructField("status", StringType(), False),
    ]
)


def binding_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, field): bound source columns (comma-joined) and status."""
    rows = []
    for t, df in tables.items():
        cols = [norm for _, _, norm, kept in header_plan(df.columns) if kept]
        for b in bind_table(t, cols):
            rows.append((t, b.field, ",".join(b.sources) if b.sources else None, b.status))
    return spark.createDataFrame(rows, BINDING_SCHEMA)
