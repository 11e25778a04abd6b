"""Data-quality audits of the raw registry tables.

Each audit is a single aggregate plan over the table(s) it checks; joins are
anti/semi joins on pre-deduplicated keys, and counts of distinct things are
two-level aggregates, so no key is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import clean_text, clean_zip, key_from_parts, normalize_name, null_tokens_to_null, strip_ws, to_number
from parcelrank.functions.text import collapse_ws
from parcelrank.operators.buildings import _null_safe_join, target_lots
from parcelrank.operators.conform import parcel_key_column
from parcelrank.operators.headers import bind_parcel_key, binding, normalize_headers
from parcelrank.operators.managers import first_informative
from parcelrank.operators.regions import Regions


def unmatched_registration_keys(registrations_prepared: DataFrame, lots_prepared: DataFrame) -> DataFrame:
    """Valid registration keys that match no parcel, with how many registration rows carry each."""
    return (
        registrations_prepared.join(lots_prepared.select("bbl"), "bbl", "left_anti")
        .groupBy("bbl")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )


def orphan_contacts(contacts_prepared: DataFrame, registrations_raw: DataFrame) -> DataFrame:
    """Contacts whose registration id (exact text; null matches null) is on no registration row."""
    regs = normalize_headers(registrations_raw)
    rid = binding("registrations", regs.columns, "registrationid").sources[0]
    ids = regs.select(F.col(f"`{rid}`").alias("registrationid")).distinct()
    return _null_safe_join(
        contacts_prepared.select("registrationcontactid", "registrationid"), ids, "registrationid", "left_anti"
    )


def unregistered_target_lots(
    lots_prepared: DataFrame, registrations_prepared: DataFrame, regions: Regions, cfg: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Target parcels (ZIP and unit range) that no registration reaches."""
    return (
        target_lots(lots_prepared, regions, cfg)
        .join(registrations_prepared.select("bbl"), "bbl", "left_anti")
        .groupBy("bbl")
        .agg(F.min("zipcode").alias("zipcode"), F.max("unitsres").alias("unitsres"))
    )


def _keyed(df: DataFrame, table: str) -> DataFrame:
    d = normalize_headers(df)
    key = parcel_key_column(d, table)
    if key is None:
        key = F.lit(None).cast("string")
    return d.select(key.alias("bbl"))


def key_quality_report(lots_raw: DataFrame, registrations_raw: DataFrame, violations_raw: DataFrame | None) -> DataFrame:
    """Per keyed table: rows, valid keys, invalid, distinct valid keys, and those found in the parcels."""
    lot_keys = _keyed(lots_raw, "lots").filter(F.col("bbl").isNotNull()).distinct()
    lot_keys = lot_keys.select("bbl", F.lit(True).alias("_in_lots"))
    parts = []
    for name, raw in (("lots", lots_raw), ("registrations", registrations_raw), ("violations", violations_raw)):
        if raw is None:
            continue
        k = _keyed(raw, name)
        per_key = k.groupBy("bbl").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_key.join(lot_keys, "bbl", "left")
        parts.append(
            per_key.agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("bbl").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("valid"),
                F.count("bbl").cast("bigint").alias("distinct_keys"),
                F.count_if(F.col("_in_lots")).cast("bigint").alias("matched_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "valid",
                (F.coalesce("rows", F.lit(0)) - F.col("valid")).cast("bigint").alias("invalid"),
                "distinct_keys",
                "matched_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lot_field_quality(lots_raw: DataFrame) -> DataFrame:
    """One row: parcel rows with a non-standard ZIP, missing/unparsed units, missing year, odd land use."""
    d = normalize_headers(lots_raw)
    cols = d.columns
    z = F.col(binding("lots", cols, "zipcode").sources[0])
    u = F.col(binding("lots", cols, "unitsres").sources[0])
    yb = binding("lots", cols, "yearbuilt")
    lb = binding("lots", cols, "landuse")
    y = F.col(yb.sources[0]) if yb.sources else F.lit(None).cast("string")
    lu = F.col(lb.sources[0]) if lb.sources else F.lit(None).cast("string")
    zc = clean_zip(z)
    year = to_number(y)
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~zc.rlike("\\A[0-9]{5}\\z") | (zc == "00000")).cast("bigint").alias("zip_nonstandard"),
        F.count_if(u.isNull()).cast("bigint").alias("units_missing"),
        F.count_if(u.isNotNull() & to_number(u).isNull()).cast("bigint").alias("units_unparsed"),
        F.count_if(year.isNull() | (year == 0)).cast("bigint").alias("year_missing"),
        F.count_if(lu.isNotNull() & ~strip_ws(lu).rlike("\\A[0-9]{2}\\z")).cast("bigint").alias("landuse_nonstandard"),
    )


def repeated_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns; null equals null) and the repeated remainder.

    One aggregate per table: group by every column, then count groups and sum sizes.
    """
    parts = []
    for name in ("contacts", "registrations", "lots", "violations"):
        df = tables.get(name)
        if df is None:
            continue
        cols = [F.col(f"`{c}`") for c in df.columns]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _name_column(contacts_raw: DataFrame) -> tuple[DataFrame, str]:
    d = normalize_headers(contacts_raw)
    return d, binding("contacts", d.columns, "managing_agent").sources[0]


def manager_name_variants(contacts_raw: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalized names that come from more than one cleaned spelling."""
    d, name = _name_column(contacts_raw)
    spelled = d.select(
        clean_text(F.col(name), cfg.missing_text).alias("spelling"),
        normalize_name(F.col(name), cfg.missing_text).alias("manager"),
    )
    per = spelled.groupBy("manager", "spelling").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.groupBy("manager")
        .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_n").cast("bigint").alias("contacts"))
        .filter(F.col("spellings") > 1)
    )


def manager_directory(contacts_prepared: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every normalized manager name in the registry with contact counts, first address and phone."""
    order = cfg.contact_order_column
    return contacts_prepared.groupBy(collapse_ws(F.col("managing_agent")).alias("manager")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.count_distinct("registrationid").cast("bigint").alias("registrations"),
        first_informative("mailing_address", order, cfg.placeholder_words).alias("mailing_address"),
        first_informative("phone", order, cfg.placeholder_words).alias("phone"),
    )


def lot_key_collisions(lots_stored: DataFrame) -> DataFrame:
    """Parcel keys produced by more than one distinct stored part spelling (nulls equal).

    ``lots_stored`` is the table as stored; the key applies the missing-value
    token rule itself, while spellings compare the stored text.
    """
    d = normalize_headers(lots_stored)
    rule = bind_parcel_key(d.columns)
    if rule.how != "parts":
        return d.select(
            F.lit(None).cast("string").alias("bbl"),
            F.lit(0).cast("bigint").alias("spellings"),
            F.lit(0).cast("bigint").alias("rows"),
        ).filter(F.lit(False))
    key = key_from_parts(*[null_tokens_to_null(F.col(s)) for s in rule.sources])
    parts = [F.col(s) for s in rule.sources]
    per = d.select(key.alias("bbl"), *parts).filter(F.col("bbl").isNotNull()).groupBy("bbl", *parts).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per.groupBy("bbl")
        .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
        .filter(F.col("spellings") > 1)
    )


def late_violation_rows(violations_raw: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Per arrival month: rows, rows arriving over ``late_after_days`` after inspection, undated rows."""
    v = normalize_headers(violations_raw)
    insp, loaded = F.col("inspectiondate"), F.col("loaded_at")
    late = insp.isNotNull() & (loaded > insp + F.expr(f"INTERVAL {int(late_after_days)} DAYS"))
    return v.groupBy(F.trunc(loaded, "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.count_if(insp.isNull()).cast("bigint").alias("undated_rows"),
    )
