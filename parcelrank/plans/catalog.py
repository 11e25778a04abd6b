"""Named queries over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(``contacts``, ``registrations``, ``lots``, ``violations``, ``neighborhood_zips``)
and returns a DataFrame. They are the entry points a scheduler or notebook
calls; the transformation logic lives in ``parcelrank.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, INPUT_FILE_CANDIDATES
from parcelrank.functions import (
    null_tokens_to_null,
    canonical_key,
    clean_text,
    clean_zip,
    is_code,
    key_from_parts,
    normalize_name,
    to_number,
)
from parcelrank.operators import audits as A
from parcelrank.operators import buildings as B
from parcelrank.operators import conform as P
from parcelrank.operators import portfolio as PF
from parcelrank.operators.cube import portfolio_cube as city_cube
from parcelrank.operators.coverage import coverage_gaps, violations_in_gaps
from parcelrank.operators.expansion import zip_expansion as find_expansion
from parcelrank.operators.forecast import violation_forecast as forecast_violations
from parcelrank.operators.headers import binding_report, header_report
from parcelrank.operators.history import FILING_DATE_COLUMN, portfolio_history, score_history
from parcelrank.operators.managers import MANAGER_COLUMNS
from parcelrank.operators.notice_search import search_notices
from parcelrank.operators.outreach import outreach_order as order_outreach
from parcelrank.operators.recovery import recover_registrations
from parcelrank.operators.regions import load_regions
from parcelrank.operators.scoring import SCORE_COLUMNS, portfolio_points, rate_quantile
from parcelrank.operators.similar_names import similar_names
from parcelrank.operators.tenure import violations_in_charge
from parcelrank.operators.trends import trend_breaks
from parcelrank.plans import report as R
from parcelrank.plans.job import ScoringJob
from parcelrank.sources.files import join_path, scratch_root
from parcelrank.sources.manifest import input_manifest as _manifest
from parcelrank.streaming import violations as S
from parcelrank.streaming.bursts import violation_bursts as find_violation_bursts
from parcelrank.sources.tables import (
    MissingInputError,
    apply_null_tokens,
    find_input,
    input_status,
    load_inputs,
    load_regions_table,
    locate_inputs,
    no_violations,
    read_raw,
)

# Moment for the "scores as they stood" report: violation rows loaded after it are ignored.
AS_OF_MOMENT = dt.datetime(2022, 1, 1, 0, 0, 0)
# End of the period in which gaps between registrations are looked for.
COVERAGE_UNTIL = dt.datetime(2025, 1, 1, 0, 0, 0)
# What inspectors' notices are searched for.
NOTICE_SEARCHES = ("lead-based paint", "self-closing door public hallway", "leak bathroom ceiling")
# Year whose violations are forecast from the years before it.
FORECAST_YEAR = 2024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_null_tokens(_stored(spark, data_dir, name))


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table exactly as stored (before the missing-value token rule)."""
    path = find_input(spark, data_dir, INPUT_FILE_CANDIDATES[name])
    if path is None and name == "violations":
        return no_violations(spark)
    if path is None:
        raise MissingInputError(f"Missing input table {name} in {data_dir}")
    return read_raw(spark, path)


def _raw_tables(spark: SparkSession, data_dir: str, absent: bool = False) -> dict[str, DataFrame]:
    """The inputs by name; an absent optional one only on request, as an empty table."""
    inp = load_inputs(spark, data_dir)
    return {n: inp.table(n) for n in ("contacts", "registrations", "lots", "violations") if absent or inp.paths[n]}


# ---- schema conformance -------------------------------------------------------------------------


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each input as stored and as normalized, with which ones are kept."""
    return header_report(spark, _raw_tables(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column each needed field binds to in each input, or default/error."""
    return binding_report(spark, _raw_tables(spark, data_dir))


def attach_parcel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation row with its canonical parcel key (null when invalid)."""
    return P.attach_parcel_key(_table(spark, data_dir, "violations")).select("violationid", "bbl")


def prepare_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_lots(_table(spark, data_dir, "lots"))


def prepare_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_registrations(_table(spark, data_dir, "registrations"))


def prepare_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_contacts(_table(spark, data_dir, "contacts")).select(
        "registrationcontactid", "registrationid", "type", "managing_agent", "mailing_address", "phone"
    )


def prepare_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_violations(_table(spark, data_dir, "violations")).select("violationid", "bbl")


# ---- scalar rules over the distinct raw values they apply to -------------------------------------


def clean_zip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _stored(spark, data_dir, "lots").select("zipcode").distinct()
    return z.select("zipcode", clean_zip(null_tokens_to_null("zipcode")).alias("zip_clean"))


def canonical_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    k = _stored(spark, data_dir, "registrations").select("bbl").distinct()
    return k.select("bbl", canonical_key(null_tokens_to_null("bbl")).alias("bbl_clean"))


def key_from_parts_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _stored(spark, data_dir, "lots").select("borough", "block", "lot").distinct()
    key = key_from_parts(*[null_tokens_to_null(c) for c in ("borough", "block", "lot")])
    return t.select("borough", "block", "lot", key.alias("bbl"))


def to_number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _stored(spark, data_dir, "lots").select("unitsres").distinct()
    return u.select("unitsres", to_number(null_tokens_to_null("unitsres")).alias("units"))


def clean_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _table(spark, data_dir, "contacts")
    return c.select(
        "registrationcontactid",
        clean_text("corporationname").alias("name"),
        clean_text("businessaddress").alias("address"),
        clean_text("phone").alias("phone"),
    )


def normalize_name_values(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _stored(spark, data_dir, "contacts").select("corporationname").distinct()
    return n.select("corporationname", normalize_name(null_tokens_to_null("corporationname")).alias("manager"))


def assign_region_values(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = load_regions(load_regions_table(spark, data_dir))
    z = _stored(spark, data_dir, "lots").select("zipcode").distinct()
    z = z.withColumn("zip_clean", clean_zip(null_tokens_to_null("zipcode")))
    return regions.attach(z, "zip_clean")


def mixed_use_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    lu = _stored(spark, data_dir, "lots").select("landuse").distinct()
    return lu.select("landuse", is_code(null_tokens_to_null("landuse"), DEFAULT_CONFIG.mixed_use_code).alias("mixed_use"))


def null_token_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts table as read: exact missing-value tokens are null."""
    return _table(spark, data_dir, "contacts")


def load_inputs_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs are present and their raw row counts; fails naming all missing required inputs."""
    return input_status(spark, load_inputs(spark, data_dir))


# ---- pipeline stages --------------------------------------------------------------------------------


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScoringJob(spark, data_dir).violation_counts


def join_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five smallest keys of each side of the parcel join; fails when that join is empty."""
    return ScoringJob(spark, data_dir).check_join()


def building_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScoringJob(spark, data_dir).detail


def density_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.density_by_zip(ScoringJob(spark, data_dir).detail)


def manager_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScoringJob(spark, data_dir).managers


def violation_rate_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return rate_quantile(job.managers_unranked, job.cfg.violation_quantile)


def portfolio_score(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ScoringJob(spark, data_dir).managers_unranked
    return m.select("manager", "buildings", "total_units", portfolio_points().cast("int").alias("portfolio_score"))


def manager_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result: every manager scored 0-100, tiered and ranked."""
    return ScoringJob(spark, data_dir).scores.select("position", *MANAGER_COLUMNS, *SCORE_COLUMNS)


def manager_scores_no_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ScoringJob(spark, data_dir, with_violations=False).scores
    return s.select(
        "position", "manager", "buildings", "total_units", "avg_units", "violations", *SCORE_COLUMNS
    )


def scores_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    s = ScoringJob(spark, data_dir, violations_filter=F.col("loaded_at").cast("timestamp_ntz") <= F.lit(str(moment)).cast("timestamp_ntz")).scores
    return s.select("position", "manager", "violations", "violation_score", "total_score", "tier")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScoringJob(spark, data_dir).run_log()


# ---- audits -----------------------------------------------------------------------------------------


def unmatched_registration_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return A.unmatched_registration_keys(job.registrations, job.lots)


def orphan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return A.orphan_contacts(P.prepare_contacts(inp.contacts), inp.registrations)


def unregistered_target_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return A.unregistered_target_lots(job.lots, job.registrations, job.regions, job.cfg)


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return A.key_quality_report(inp.lots, inp.registrations, inp.violations)


def lot_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lot_field_quality(_table(spark, data_dir, "lots"))


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_row_audit(_raw_tables(spark, data_dir, absent=True))


def manager_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.manager_name_variants(_table(spark, data_dir, "contacts"))


def manager_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.manager_directory(P.prepare_contacts(_table(spark, data_dir, "contacts")))


def lot_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lot_key_collisions(_stored(spark, data_dir, "lots"))


# ---- portfolio reports ------------------------------------------------------------------------------


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.region_summary(ScoringJob(spark, data_dir).detail)


def zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return PF.zip_summary(job.detail, job.regions)


def manager_region_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.manager_region_portfolio(ScoringJob(spark, data_dir).detail)


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.tier_counts(ScoringJob(spark, data_dir).scores)


def top_managers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return PF.top_managers_by_region(job.detail, job.scores)


def top_violation_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.top_violation_buildings(ScoringJob(spark, data_dir).detail)


def building_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return PF.building_prospects(job.detail, job.scores)


def manager_building_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.manager_building_links(ScoringJob(spark, data_dir).detail)


def violation_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each manager's target buildings by hazard class (A, B, C, I, other) and open status."""
    from parcelrank.operators.compliance import violation_class_mix as run

    job = ScoringJob(spark, data_dir)
    return run(job.detail, job.violations)


def manager_portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manager's distinct target buildings at the end of every year, from registration filing dates."""
    job = ScoringJob(spark, data_dir)
    filings = P.prepare_registrations(job.inputs.registrations, keep=(FILING_DATE_COLUMN,))
    return portfolio_history(job.contacts, filings, job.lots, job.regions, job.cfg)


def manager_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manager's score, tier and position at each year end.

    Each year is scored from the registrations filed and the violations
    inspected by then; undated rows count in none. A year by whose end no
    manager had a target building has no rows.
    """
    job = ScoringJob(spark, data_dir)
    dated = (job.inputs.registrations, FILING_DATE_COLUMN), (job.inputs.table("violations"), "inspectiondate")
    filed, inspected = (df.select(F.year(F.col(c).cast("timestamp_ntz")).alias("year")) for df, c in dated)
    years = [r.year for r in filed.unionByName(inspected).distinct().filter("year is not null").orderBy("year").collect()]
    filings = P.prepare_registrations(job.inputs.registrations, keep=(FILING_DATE_COLUMN,))
    scores = score_history(job.contacts, filings, job.lots, job.violations, job.regions, years, job.cfg)
    columns = ["position", "manager", "buildings", "total_units", "avg_units", "violations"]
    return scores.select("year", *columns, *SCORE_COLUMNS)


def zip_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers scored in every ZIP of the city as if it were the only target: tiers and best manager per ZIP."""
    job = ScoringJob(spark, data_dir)
    return find_expansion(job.contacts, job.registrations, job.lots, job.violation_counts, job.regions, job.cfg)


def likely_same_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of manager names that differ only in case or by up to two typing errors."""
    return similar_names(P.prepare_contacts(_table(spark, data_dir, "contacts")))


def violation_forecast(spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Violations that a model expects for every registered building in a year, with those then found."""
    job = ScoringJob(spark, data_dir)
    return forecast_violations(job.lots, job.registrations, job.violations, dt.datetime(year, 1, 1))


def violation_owner_at_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each building that were found while a manager was in charge of it."""
    job = ScoringJob(spark, data_dir)
    filings = P.prepare_registrations(job.inputs.registrations, keep=("lastregistrationdate", "registrationenddate"))
    return violations_in_charge(job.contacts, filings, job.violations)


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings, managers and violations of the whole city by ZIP, size and contact role, with every subtotal."""
    job = ScoringJob(spark, data_dir)
    return city_cube(job.contacts, job.registrations, job.lots, job.violation_counts, job.cfg)


def violation_text_search(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = NOTICE_SEARCHES) -> DataFrame:
    """The best matches among the violation notices for each search."""
    return search_notices(P.attach_parcel_key(_table(spark, data_dir, "violations")), list(searches))


def violation_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which the violations of each manager's target buildings changed most lastingly."""
    job = ScoringJob(spark, data_dir)
    return trend_breaks(PF.manager_building_links(job.detail), job.violations)


def outreach_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers in the order in which each next contact opens the most target buildings not yet reached."""
    return order_outreach(PF.manager_building_links(ScoringJob(spark, data_dir).detail))


def recover_lost_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parcels of registrations whose key is missing or wrong."""
    job = ScoringJob(spark, data_dir)
    return recover_registrations(job.inputs.registrations, job.inputs.lots, job.regions, job.cfg)


def registration_gaps(spark: SparkSession, data_dir: str, until: dt.datetime = COVERAGE_UNTIL) -> DataFrame:
    """Periods before ``until`` in which a building had no valid registration, with the violations found in them."""
    moment = F.lit(str(until)).cast("timestamp_ntz")
    filings = P.prepare_registrations(
        _table(spark, data_dir, "registrations"), keep=("lastregistrationdate", "registrationenddate")
    )
    return violations_in_gaps(coverage_gaps(filings, moment), P.prepare_violations(_table(spark, data_dir, "violations")), moment)


def late_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_violation_rows(_table(spark, data_dir, "violations"))


# ---- reports and provenance -------------------------------------------------------------------------


def report_dir(spark: SparkSession, data_dir: str) -> str:
    """Default report folder for a data folder: under the shared checkpoint root, one per source."""
    import hashlib

    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:16]
    return join_path(scratch_root(spark), "parcelrank", "reports", tag)


def full_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole job and write both reports; returns the scored managers as written."""
    return R.full_report(spark, data_dir, output_dir or report_dir(spark, data_dir))


def report_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write both reports; returns (report, table_name, rows) of the eight written tables."""
    return R.run_report(spark, data_dir, output_dir or report_dir(spark, data_dir))[1]


def report_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ScoringJob(spark, data_dir)
    return R.report_notes(spark, job.inputs.paths, job.regions, job.cfg)


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _manifest(spark, locate_inputs(spark, data_dir))


# ---- streaming --------------------------------------------------------------------------------------


def violation_stream_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-parcel violation counts kept current by a stream over the violation files."""
    state = state_dir or S.stream_state_dir(spark, "violation_stream_counts", data_dir)
    return S.violation_stream_counts(spark, data_dir, state)


def violation_window_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly on-time violation counts per neighborhood, from the violation stream."""
    state = state_dir or S.stream_state_dir(spark, "violation_window_counts", data_dir)
    regions = load_regions(load_regions_table(spark, data_dir))
    return S.violation_window_counts(spark, data_dir, _table(spark, data_dir, "lots"), regions, state)


def violation_bursts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Buildings where violations pile up within a short time, from the violation stream."""
    return find_violation_bursts(spark, data_dir, state_dir or S.stream_state_dir(spark, "violation_bursts", data_dir))


def streaming_manager_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Manager scores republished after every violation micro-batch; returns the latest table."""
    state = state_dir or S.stream_state_dir(spark, "streaming_manager_scores", data_dir)
    return S.streaming_manager_scores(spark, data_dir, data_dir, state)


# ---- estimates and networks -------------------------------------------------------------------------


def approx_distinct_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    from parcelrank.operators.approx import approx_distinct_buildings as run

    return run(ScoringJob(spark, data_dir).detail)


def approx_managers_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    from parcelrank.operators.approx import approx_managers_per_zip as run

    return run(ScoringJob(spark, data_dir).detail)


def approx_violation_rate_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    from parcelrank.operators.approx import approx_rate_quantile

    job = ScoringJob(spark, data_dir)
    return approx_rate_quantile(job.managers_unranked, job.cfg.violation_quantile)


def linked_manager_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    from parcelrank.operators.components import linked_manager_groups as run

    return run(ScoringJob(spark, data_dir).detail)
