"""The building-level table: contacts -> registrations -> target parcels -> violations.

Plan shape (all equi-joins, declared so Catalyst and AQE choose the strategy):

* Parcels are filtered to the target ZIPs and unit range *before* any join, so
  only target parcels are shuffled.
* Registrations join those parcels on ``bbl``; the per-parcel violation counts
  are pre-aggregated (partial + final aggregate) and join on the same key, so
  the violation table is never joined row by row and a parcel holding a large
  share of all violations costs one row.
* Contacts join that result on the registration id with null-safe equality
  (a missing id matches a missing id). This is the same result as the
  contact-left-join-registration-then-inner-join-parcel order, but only
  registrations that reach a target parcel are shuffled against contacts.
* The per-(name, ZIP) distinct-building count is an aggregate joined back, not
  a window: a window would put a hot name (e.g. every nameless contact) in one
  task, while the aggregate splits it by ``bbl`` first. The joined rows can be
  saved once so the aggregate and the join-back do not each re-run the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import is_code, normalize_name
from parcelrank.operators.lineage import materialize
from parcelrank.operators.regions import Regions

DETAIL_COLUMNS = (
    "registrationcontactid",
    "registrationid",
    "managing_agent",
    "mailing_address",
    "phone",
    "bbl",
    "zipcode",
    "unitsres",
    "yearbuilt",
    "landuse",
    "neighborhood",
    "violation_count",
    "mixed_use_flag",
    "zip_buildings",
    "density_flag",
    "managing_agent_norm",
)


class EmptyParcelJoinError(ValueError):
    """The registration-to-parcel join matched nothing, which signals a key format mismatch."""


def violation_counts(violations_prepared: DataFrame | None) -> DataFrame | None:
    """Rows per parcel key (every row counts: repeats, any class, status or date)."""
    if violations_prepared is None:
        return None
    return violations_prepared.groupBy("bbl").agg(F.count(F.lit(1)).alias("violation_count"))


def target_lots(lots_prepared: DataFrame, regions: Regions, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parcel rows in a target ZIP with unit_min <= unitsres <= unit_max, with their region."""
    return regions.attach(lots_prepared.filter(F.col("unitsres").between(cfg.unit_min, cfg.unit_max)), how="inner")


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rkey")
    return left.join(r, left[key].eqNullSafe(r["_rkey"]), how).drop("_rkey")


def matched_rows(
    contacts_prepared: DataFrame,
    registrations_prepared: DataFrame,
    lots_prepared: DataFrame,
    counts: DataFrame | None,
    regions: Regions,
    cfg: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Contact x registration x target parcel rows with region, violation count and mixed-use flag."""
    reg_lots = registered_lots(registrations_prepared, target_lots(lots_prepared, regions, cfg), counts)
    return contact_rows(contacts_prepared, reg_lots, cfg)


def registered_lots(
    registrations_prepared: DataFrame, lots: DataFrame, counts: DataFrame | None, keys: tuple[str, ...] = ("bbl",)
) -> DataFrame:
    """Registration x parcel rows with the violations counted per ``keys`` (the parcel and, for a history, the year)."""
    reg_lots = registrations_prepared.select("registrationid", *keys).join(lots, "bbl", "inner")
    if counts is None:
        return reg_lots.withColumn("violation_count", F.lit(0).cast("bigint"))
    return reg_lots.join(counts, list(keys), "left").withColumn(
        "violation_count", F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint")
    )


def contact_rows(contacts_prepared: DataFrame, reg_lots: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every contact with the parcels of its registrations, and the mixed-use flag."""
    rows = _null_safe_join(contacts_prepared, reg_lots, "registrationid", "inner")
    return rows.withColumn("mixed_use_flag", is_code(F.col("landuse"), cfg.mixed_use_code))


def add_density(rows: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()) -> DataFrame:
    """Add zip_buildings (distinct parcels of the row's name in its ZIP), density_flag and the grouping name.

    With ``by``, such as a year, parcels are counted apart for each of its values.
    """
    keys = ["managing_agent", "zipcode", *(c for c in by if c != "zipcode")]
    density = rows.groupBy(keys).agg(F.count_distinct("bbl").alias("zip_buildings"))
    # Saved first: Spark can split a hot name in this join only if no aggregate lies directly below it.
    density, _ = materialize(density, "density")
    rows = rows.join(density, keys, "inner")
    rows = rows.withColumn("density_flag", F.col("zip_buildings") >= cfg.density_min_buildings)
    return rows.withColumn("managing_agent_norm", normalize_name(F.col("managing_agent"), cfg.missing_text))


def building_detail(
    contacts_prepared: DataFrame,
    registrations_prepared: DataFrame,
    lots_prepared: DataFrame,
    counts: DataFrame | None,
    regions: Regions,
    cfg: ScoringConfig = DEFAULT_CONFIG,
    extra_contact_columns: bool = False,
    save_matched_rows: bool = False,
    saved_folders: list[str] | None = None,
) -> DataFrame:
    """One row per contact x matching registration x matching target parcel row.

    Repeats are never removed: a contact listed twice, a registration filed
    twice or a parcel row exported twice each multiply rows, and the manager
    totals count them that way.

    The density count and the rows it annotates come from the same joined
    rows. With ``save_matched_rows`` those rows are written once to the shared
    checkpoint folder and both read the table, so the three-way join runs
    once instead of once per branch (and an executor loss re-reads the table).
    The folder written is appended to ``saved_folders`` when one is given, so
    the caller can remove it once nothing reads the detail any more.
    """
    rows = matched_rows(contacts_prepared, registrations_prepared, lots_prepared, counts, regions, cfg)
    if save_matched_rows:
        rows, path = materialize(rows, "matched-rows")
        if saved_folders is not None:
            saved_folders.append(path)
    rows = add_density(rows, cfg)

    cols = [c for c in DETAIL_COLUMNS if c in rows.columns]
    if extra_contact_columns:
        cols += [c for c in contacts_prepared.columns if c not in cols]
    return rows.select(*cols)


def density_by_zip(detail: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct target buildings per (stripped name, ZIP) and the 3+ concentration flag."""
    return (
        detail.groupBy("managing_agent", "zipcode")
        .agg(F.count_distinct("bbl").alias("buildings"))
        .withColumn("density_flag", F.col("buildings") >= cfg.density_min_buildings)
    )


def join_stage_counts(
    contacts_prepared: DataFrame, registrations_prepared: DataFrame, lots_prepared: DataFrame
) -> DataFrame:
    """One row: rows after the contact-registration left join and after the parcel join.

    Computed from per-key counts instead of the joins themselves, so a key
    shared by many rows (such as a missing registration id) never expands
    into a product inside one task:
    left-join rows = sum over ids of contacts(id) * max(1, registrations(id));
    parcel-join rows = sum over ids of contacts(id) * sum of parcel rows of its registrations.
    """
    lots_per_key = lots_prepared.groupBy("bbl").agg(F.count(F.lit(1)).alias("n_lots"))
    regs_per_id = (
        registrations_prepared.select("registrationid", "bbl")
        .join(lots_per_key, "bbl", "left")
        .groupBy("registrationid")
        .agg(
            F.count(F.lit(1)).alias("n_regs"),
            F.sum(F.coalesce(F.col("n_lots"), F.lit(0))).alias("n_reg_lots"),
        )
    )
    contacts_per_id = contacts_prepared.groupBy("registrationid").agg(F.count(F.lit(1)).alias("n_contacts"))
    j = _null_safe_join(contacts_per_id, regs_per_id, "registrationid", "left")
    return j.agg(
        F.coalesce(F.sum(F.col("n_contacts") * F.coalesce(F.col("n_regs"), F.lit(1))), F.lit(0))
        .cast("bigint")
        .alias("merged_contacts_regs_rows"),
        F.coalesce(F.sum(F.col("n_contacts") * F.coalesce(F.col("n_reg_lots"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("merged_all_rows"),
    )


def key_samples(registrations_prepared: DataFrame, lots_prepared: DataFrame, n: int = 5) -> DataFrame:
    """(side, bbl): the ``n`` smallest distinct keys of each side of the parcel join."""

    def side(df: DataFrame, name: str) -> DataFrame:
        keys = df.select("bbl").filter(F.col("bbl").isNotNull()).distinct().orderBy("bbl").limit(n)
        return keys.select(F.lit(name).alias("side"), "bbl")

    return side(registrations_prepared, "registrations").unionByName(side(lots_prepared, "lots"))


def parcel_join_is_empty(
    contacts_prepared: DataFrame, registrations_prepared: DataFrame, lots_prepared: DataFrame
) -> bool:
    """True when no contact reaches a parcel through its registration (stops at the first match)."""
    reg_ids = registrations_prepared.select("registrationid", "bbl").join(
        lots_prepared.select("bbl"), "bbl", "left_semi"
    ).select("registrationid")
    hit = _null_safe_join(contacts_prepared.select("registrationid"), reg_ids, "registrationid", "left_semi")
    return hit.isEmpty()


def raise_empty_join(samples: DataFrame) -> None:
    rows = samples.collect()
    regs = [r["bbl"] for r in rows if r["side"] == "registrations"]
    lots = [r["bbl"] for r in rows if r["side"] == "lots"]
    raise EmptyParcelJoinError(
        "The registration-to-parcel join on bbl produced 0 rows, which indicates a key format mismatch. "
        f"Sample registration keys: {regs}. Sample parcel keys: {lots}. "
        "Both sides must be canonical 10-digit keys."
    )


def check_parcel_join(
    contacts_prepared: DataFrame, registrations_prepared: DataFrame, lots_prepared: DataFrame
) -> DataFrame:
    """Key samples of both sides; raises :class:`EmptyParcelJoinError` when the join is empty."""
    samples = key_samples(registrations_prepared, lots_prepared)
    if parcel_join_is_empty(contacts_prepared, registrations_prepared, lots_prepared):
        raise_empty_join(samples)
    return samples
