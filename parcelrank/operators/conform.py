"""Conforming the raw tables to the fields the scoring job joins on.

Each function takes a raw table as read (null tokens already applied) and
returns a narrow projection; Catalyst prunes the columns that are not used,
so the scans read only the bound columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import canonical_key, clean_text, clean_zip, key_from_parts, to_number
from parcelrank.operators.headers import MissingColumnError, bind_parcel_key, binding, normalize_headers

# Columns the lot side contributes to the building detail; a contact column of
# the same name is renamed with a contact_ prefix.
LOT_FIELDS = ("bbl", "zipcode", "unitsres", "yearbuilt", "landuse")
DETAIL_FIELDS = LOT_FIELDS + (
    "neighborhood",
    "violation_count",
    "mixed_use_flag",
    "zip_buildings",
    "density_flag",
    "managing_agent_norm",
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def valid_keys(key: Column) -> Column:
    """Generator column: one row carrying ``key`` when it is non-null, no row otherwise.

    Dropping invalid keys with ``filter(bbl IS NOT NULL)`` would let Catalyst
    push the filter to the scan with the whole key expression inlined, so the
    key is computed twice per row, and the combined predicate becomes a method
    too large for the JIT. Emitting the key through a generator computes it
    once; filters on it (including those inferred from joins) stay above.
    """
    return F.explode(F.array_compact(F.array(key)))


def parcel_key_column(df: DataFrame, table: str) -> Column | None:
    """The key expression a (header-normalized) table's header selects, or None."""
    b = bind_parcel_key(df.columns)
    if b.status != "bound":
        return None
    if b.how == "parts":
        return key_from_parts(*[_c(s) for s in b.sources])
    return canonical_key(_c(b.sources[0]))


def attach_parcel_key(df: DataFrame, table: str = "violations") -> DataFrame:
    """Add (or replace) ``bbl`` with the canonical key; invalid keys stay null, no row drops.

    Parts, when the header has them, override any key column for the whole table.
    """
    df = normalize_headers(df)
    key = parcel_key_column(df, table)
    if key is None:
        key = F.lit(None).cast("string")
    return df.withColumn("bbl", key)


def prepare_lots(lots: DataFrame) -> DataFrame:
    """bbl, zipcode (cleaned), unitsres, yearbuilt, landuse (raw); rows with an invalid key drop."""
    df = normalize_headers(lots)
    cols = df.columns
    key = binding("lots", cols, "bbl")
    if key.how == "parts":
        bbl = key_from_parts(*[_c(s) for s in key.sources])
    else:
        bbl = canonical_key(_c(key.sources[0]))
    z = binding("lots", cols, "zipcode").sources[0]
    u = binding("lots", cols, "unitsres").sources[0]
    y = binding("lots", cols, "yearbuilt")
    lu = binding("lots", cols, "landuse")
    return df.select(
        valid_keys(bbl).alias("bbl"),
        clean_zip(_c(z)).alias("zipcode"),
        to_number(_c(u)).alias("unitsres"),
        (to_number(_c(y.sources[0])) if y.sources else F.lit(None).cast("double")).alias("yearbuilt"),
        (_c(lu.sources[0]) if lu.sources else F.lit(None).cast("string")).alias("landuse"),
    )


def prepare_registrations(registrations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """registrationid (stored text) and canonical bbl; rows with an invalid key drop.

    ``keep`` names further (normalized) columns to carry along, such as the filing date.
    """
    df = normalize_headers(registrations)
    rid = binding("registrations", df.columns, "registrationid").sources[0]
    key = parcel_key_column(df, "registrations")
    if key is None:
        binding("registrations", df.columns, "bbl")
    missing = [k for k in keep if k not in df.columns]
    if missing:
        raise MissingColumnError(f"registrations has no column {', '.join(missing)}")
    return df.select(_c(rid).alias("registrationid"), *[_c(k) for k in keep], valid_keys(key).alias("bbl"))


def prepare_contacts(contacts: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every contact row, with registrationid, managing_agent, mailing_address and phone bound.

    Name, address and phone are cleaned (missing -> ``nan``, stripped); an absent
    address or phone column gives ``''``. All other columns pass through; one
    named like a lot or detail field is renamed with a ``contact_`` prefix.
    Without a ``registrationcontactid`` column, rows get one in file order; it
    orders a manager's contacts when picking the first address and phone.
    """
    df = normalize_headers(contacts)
    cols = df.columns
    rid = binding("contacts", cols, "registrationid").sources[0]
    name = binding("contacts", cols, "managing_agent").sources[0]
    addr = binding("contacts", cols, "mailing_address")
    phone = binding("contacts", cols, "phone")
    bound = {rid, name, *addr.sources, *phone.sources}
    out = [
        _c(rid).alias("registrationid"),
        clean_text(_c(name), cfg.missing_text).alias("managing_agent"),
        (clean_text(_c(addr.sources[0]), cfg.missing_text) if addr.sources else F.lit("")).alias("mailing_address"),
        (clean_text(_c(phone.sources[0]), cfg.missing_text) if phone.sources else F.lit("")).alias("phone"),
    ]
    reserved = set(DETAIL_FIELDS) | {"registrationid", "managing_agent", "mailing_address", "phone"}
    for c in cols:
        if c in bound:
            continue
        value = _c(c).try_cast("bigint") if c == cfg.contact_order_column else _c(c)  # text would order 10 before 9
        out.append(value.alias(f"contact_{c}" if c in reserved else c))
    if cfg.contact_order_column not in cols:
        # No contact id: number rows in file order at the scan, before any shuffle
        # (a multi-line CSV file is read by one task, so the ids follow the file).
        out.append(F.monotonically_increasing_id().alias(cfg.contact_order_column))
    return df.select(*out)


def prepare_violations(violations: DataFrame | None) -> DataFrame | None:
    """All violation columns with ``bbl`` replaced by the canonical key; keyless rows drop.

    A table whose header yields no key gives an empty result (no error).
    """
    if violations is None:
        return None
    df = normalize_headers(violations)
    key = parcel_key_column(df, "violations")
    if key is None:
        return df.withColumn("bbl", F.lit(None).cast("string")).filter(F.lit(False))
    return df.select(*[_c(c) for c in df.columns if c != "bbl"], valid_keys(key).alias("bbl"))
