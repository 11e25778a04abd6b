"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are an independent, row-at-a-time formulation of the same
rules, written against views named like the input tables (contacts,
registrations, lots, violations, neighborhood_zips). Tests run them in DuckDB
and compare with the Spark results. Each ``*_SQL`` constant is one complete
statement.
"""

from __future__ import annotations

from parcelrank.config import NULL_TOKENS, DEFAULT_CONFIG as CFG

_WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nt(x: str) -> str:
    """Missing-value token rule."""
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def unfloat(x: str) -> str:
    return f"regexp_replace({x}, '\\.0(\\n?)$', '\\1')"


def zfill(x: str, w: int) -> str:
    return (
        f"(CASE WHEN length({x}) >= {w} THEN {x} "
        f"WHEN substring({x}, 1, 1) IN ('+', '-') THEN substring({x}, 1, 1) || lpad(substring({x}, 2), {w - 1}, '0') "
        f"ELSE lpad({x}, {w}, '0') END)"
    )


def canon(x: str) -> str:
    d = f"regexp_replace(regexp_replace({strip(x)}, '\\.0$', ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) <= 10 AND lpad({d}, 10, '0') <> '0000000000' THEN lpad({d}, 10, '0') END)"


def part(x: str, w: int) -> str:
    return zfill(strip(unfloat(f"coalesce({x}, 'nan')")), w)


def parts_key(b: str, bl: str, lo: str) -> str:
    return canon(f"({part(b, 1)} || {part(bl, 5)} || {part(lo, 4)})")


def clean_zip(x: str) -> str:
    s = strip(unfloat(f"coalesce({x}, 'nan')"))
    return zfill(f"(CASE WHEN lower({s}) IN ('nan', 'none') THEN '' ELSE {s} END)", 5)


def to_number(x: str) -> str:
    s = strip(x)
    pat = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pat}') THEN TRY_CAST({s} AS DOUBLE) END)"


def clean_text(x: str) -> str:
    return strip(f"coalesce({x}, 'nan')")


def collapse(x: str) -> str:
    return f"regexp_replace({strip(x)}, '{_WS}+', ' ', 'g')"


def informative(x: str) -> str:
    return f"({strip(x)} <> '' AND lower({strip(x)}) NOT IN ('nan', 'none'))"


def _prepared(violations: str = "violations", registrations: str = "registrations") -> str:
    """CTEs shared by the queries: prepared tables, detail and managers."""
    lo, hi = CFG.unit_min, CFG.unit_max
    return f"""
contacts_p AS (
  SELECT registrationcontactid, {nt('registrationid')} AS registrationid, {nt('type')} AS type,
         {clean_text(nt('corporationname'))} AS managing_agent,
         {clean_text(nt('businessaddress'))} AS mailing_address,
         {clean_text(nt('phone'))} AS phone
  FROM contacts),
regs_p AS (
  SELECT * FROM (SELECT {nt('registrationid')} AS registrationid, {canon(nt('bbl'))} AS bbl FROM {registrations})
  WHERE bbl IS NOT NULL),
lots_p AS (
  SELECT * FROM (
    SELECT {parts_key(nt('borough'), nt('block'), nt('lot'))} AS bbl, {clean_zip(nt('zipcode'))} AS zipcode,
           {to_number(nt('unitsres'))} AS unitsres, {to_number(nt('yearbuilt'))} AS yearbuilt,
           {nt('landuse')} AS landuse
    FROM lots)
  WHERE bbl IS NOT NULL),
viol_p AS (
  SELECT * FROM (SELECT violationid, {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl FROM {violations})
  WHERE bbl IS NOT NULL),
vcounts AS (SELECT bbl, count(*) AS violation_count FROM viol_p GROUP BY bbl),
regions AS (SELECT zipcode, name FROM neighborhood_zips),
target AS (
  SELECT l.*, r.name AS neighborhood FROM lots_p l JOIN regions r ON l.zipcode = r.zipcode
  WHERE l.unitsres BETWEEN {lo} AND {hi}),
drows AS (
  SELECT c.registrationcontactid, c.registrationid, c.managing_agent, c.mailing_address, c.phone,
         t.bbl, t.zipcode, t.unitsres, t.yearbuilt, t.landuse, t.neighborhood,
         CAST(coalesce(v.violation_count, 0) AS BIGINT) AS violation_count,
         coalesce({strip('t.landuse')} = '{CFG.mixed_use_code}', false) AS mixed_use_flag
  FROM contacts_p c
  JOIN regs_p r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
  JOIN target t ON r.bbl = t.bbl
  LEFT JOIN vcounts v ON v.bbl = t.bbl),
dens AS (SELECT managing_agent, zipcode, count(DISTINCT bbl) AS zip_buildings FROM drows GROUP BY 1, 2),
detail AS (
  SELECT drows.*, dens.zip_buildings, dens.zip_buildings >= {CFG.density_min_buildings} AS density_flag,
         {collapse('drows.managing_agent')} AS managing_agent_norm
  FROM drows JOIN dens USING (managing_agent, zipcode)),
mgr AS (
  SELECT managing_agent_norm AS manager,
    coalesce(arg_min(mailing_address, registrationcontactid) FILTER (WHERE {informative('mailing_address')}), '') AS mailing_address,
    coalesce(arg_min(phone, registrationcontactid) FILTER (WHERE {informative('phone')}), '') AS phone,
    array_to_string(list_sort(list_distinct(list(neighborhood))), ', ') AS neighborhoods,
    array_to_string(list_sort(list_distinct(list(zipcode))), ', ') AS zip_codes,
    count(DISTINCT bbl) AS buildings,
    sum(unitsres) AS total_units,
    round_even(avg(unitsres) * 10, 0) / 10 AS avg_units,
    CAST(sum(violation_count) AS BIGINT) AS violations,
    CAST(count_if(mixed_use_flag) AS BIGINT) AS mixed_use_count,
    bool_or(density_flag) AS density_flag,
    count(DISTINCT bbl) >= {CFG.portfolio_min_buildings} AS portfolio_flag,
    count(DISTINCT zipcode) >= {CFG.multi_zip_min} AS multi_zip_flag,
    '{CFG.manager_note().replace("'", "''")}' AS notes
  FROM detail GROUP BY managing_agent_norm),
rates AS (SELECT manager, coalesce(violations / buildings, 0.0) AS rate FROM mgr),
q AS (SELECT coalesce(quantile_cont(rate, {CFG.violation_quantile}), 0.0) AS p75, count(*) AS n FROM rates),
scored0 AS (
  SELECT mgr.*,
    CAST(CASE WHEN q.p75 > 0 AND r.rate >= q.p75 THEN {CFG.violation_points} ELSE 0 END AS INTEGER) AS violation_score,
    CAST((CASE WHEN avg_units BETWEEN {CFG.revenue_avg_min} AND {CFG.revenue_avg_max} THEN {CFG.revenue_avg_points} ELSE 0 END)
       + (CASE WHEN mixed_use_count > 0 THEN {CFG.mixed_use_points} ELSE 0 END) AS INTEGER) AS revenue_score,
    CAST(CASE WHEN density_flag THEN {CFG.density_points} ELSE 0 END AS INTEGER) AS density_score,
    (CASE WHEN buildings >= {CFG.portfolio_min_buildings} THEN {CFG.portfolio_buildings_points} ELSE 0 END)
      + (CASE WHEN total_units >= {CFG.portfolio_units_min} THEN {CFG.portfolio_units_points} ELSE 0 END) AS portfolio_points
  FROM mgr JOIN rates r USING (manager) CROSS JOIN q),
tot AS (
  SELECT manager, total_score,
         CASE WHEN total_score >= {CFG.tier_a_min} THEN 'A' WHEN total_score >= {CFG.tier_b_min} THEN 'B' ELSE 'C' END AS tier
  FROM (SELECT manager,
               CAST(least(portfolio_points + violation_score + revenue_score + density_score, {CFG.score_cap}) AS INTEGER) AS total_score
        FROM scored0) x),
ranked_scores AS (
  SELECT CAST(row_number() OVER (ORDER BY tot.total_score DESC, buildings DESC, total_units DESC, manager) AS INTEGER) AS position,
         scored0.* EXCLUDE (portfolio_points), tot.total_score, tot.tier
  FROM scored0 JOIN tot USING (manager))
"""


def _with(body: str, violations: str = "violations", registrations: str = "registrations") -> str:
    return "WITH " + _prepared(violations, registrations).strip() + "\n" + body.strip() + "\n"


_MANAGER_COLS = (
    "manager, mailing_address, phone, neighborhoods, zip_codes, buildings, total_units, avg_units, "
    "violations, mixed_use_count, density_flag, portfolio_flag, multi_zip_flag, notes"
)
_SCORE_COLS = "violation_score, revenue_score, density_score, total_score, tier"

BUILDING_DETAIL_SQL = _with(
    """
SELECT registrationcontactid, registrationid, managing_agent, mailing_address, phone, bbl, zipcode, unitsres,
       yearbuilt, landuse, neighborhood, violation_count, mixed_use_flag, zip_buildings, density_flag,
       managing_agent_norm
FROM detail"""
)

MANAGER_SUMMARY_SQL = _with(
    f"""
SELECT CAST(row_number() OVER (ORDER BY buildings DESC, total_units DESC, manager) AS INTEGER) AS position,
       {_MANAGER_COLS}
FROM mgr"""
)

MANAGER_SCORES_SQL = _with(
    f"SELECT position, {_MANAGER_COLS}, {_SCORE_COLS} FROM ranked_scores"
)

VIOLATION_RATE_QUANTILE_SQL = _with("SELECT CAST(n AS BIGINT) AS managers, CAST(p75 AS DOUBLE) AS p75 FROM q")

DENSITY_BY_ZIP_SQL = _with(
    f"""
SELECT managing_agent, zipcode, count(DISTINCT bbl) AS buildings,
       count(DISTINCT bbl) >= {CFG.density_min_buildings} AS density_flag
FROM detail GROUP BY managing_agent, zipcode"""
)

VIOLATION_COUNTS_SQL = _with("SELECT bbl, CAST(violation_count AS BIGINT) AS violation_count FROM vcounts")

PREPARE_LOTS_SQL = _with("SELECT bbl, zipcode, unitsres, yearbuilt, landuse FROM lots_p")
PREPARE_REGISTRATIONS_SQL = _with("SELECT registrationid, bbl FROM regs_p")
PREPARE_CONTACTS_SQL = _with(
    "SELECT registrationcontactid, registrationid, type, managing_agent, mailing_address, phone FROM contacts_p"
)
PREPARE_VIOLATIONS_SQL = _with("SELECT violationid, bbl FROM viol_p")
ATTACH_PARCEL_KEY_SQL = (
    f"SELECT violationid, {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl FROM violations"
)

CLEAN_ZIP_SQL = f"SELECT zipcode, {clean_zip(nt('zipcode'))} AS zip_clean FROM (SELECT DISTINCT zipcode FROM lots)"
CANONICAL_KEY_SQL = f"SELECT bbl, {canon(nt('bbl'))} AS bbl_clean FROM (SELECT DISTINCT bbl FROM registrations)"
KEY_FROM_PARTS_SQL = (
    f"SELECT borough, block, lot, {parts_key(nt('borough'), nt('block'), nt('lot'))} AS bbl FROM ("
    f"SELECT DISTINCT borough, block, lot FROM lots)"
)
TO_NUMBER_SQL = f"SELECT unitsres, {to_number(nt('unitsres'))} AS units FROM (SELECT DISTINCT unitsres FROM lots)"
CLEAN_TEXT_SQL = (
    f"SELECT registrationcontactid, {clean_text(nt('corporationname'))} AS name, "
    f"{clean_text(nt('businessaddress'))} AS address, {clean_text(nt('phone'))} AS phone FROM contacts"
)
NORMALIZE_NAME_SQL = (
    f"SELECT corporationname, {collapse(clean_text(nt('corporationname')))} AS manager "
    f"FROM (SELECT DISTINCT corporationname FROM contacts)"
)
ASSIGN_REGION_SQL = (
    f"SELECT z.zipcode, z.zip_clean, r.name AS neighborhood FROM ("
    f"SELECT zipcode, {clean_zip(nt('zipcode'))} AS zip_clean FROM (SELECT DISTINCT zipcode FROM lots)) z "
    f"LEFT JOIN neighborhood_zips r ON r.zipcode = z.zip_clean"
)
MIXED_USE_FLAG_SQL = (
    f"SELECT landuse, coalesce({strip(nt('landuse'))} = '{CFG.mixed_use_code}', false) AS mixed_use "
    f"FROM (SELECT DISTINCT landuse FROM lots)"
)

PORTFOLIO_SCORE_SQL = _with(
    f"""
SELECT manager, buildings, total_units,
  CAST((CASE WHEN buildings >= {CFG.portfolio_min_buildings} THEN {CFG.portfolio_buildings_points} ELSE 0 END)
     + (CASE WHEN total_units >= {CFG.portfolio_units_min} THEN {CFG.portfolio_units_points} ELSE 0 END) AS INTEGER) AS portfolio_score
FROM mgr"""
)

UNMATCHED_REGISTRATION_KEYS_SQL = _with(
    "SELECT bbl, count(*) AS registrations FROM regs_p WHERE bbl NOT IN (SELECT bbl FROM lots_p) GROUP BY bbl"
)

ORPHAN_CONTACTS_SQL = f"""
SELECT registrationcontactid, {nt('registrationid')} AS registrationid FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM registrations r
                  WHERE {nt('r.registrationid')} IS NOT DISTINCT FROM {nt('c.registrationid')})"""

UNREGISTERED_TARGET_LOTS_SQL = _with(
    """
SELECT bbl, min(zipcode) AS zipcode, max(unitsres) AS unitsres FROM target
WHERE bbl NOT IN (SELECT bbl FROM regs_p) GROUP BY bbl"""
)

KEY_QUALITY_REPORT_SQL = _with(
    """
, keyed AS (
  SELECT 'lots' AS table_name, {lk} AS bbl FROM lots
  UNION ALL SELECT 'registrations', {rk} FROM registrations
  UNION ALL SELECT 'violations', {vk} FROM violations)
SELECT table_name, count(*) AS rows, count(bbl) AS valid, count(*) - count(bbl) AS invalid,
       count(DISTINCT bbl) AS distinct_keys,
       count(DISTINCT CASE WHEN bbl IN (SELECT bbl FROM lots_p) THEN bbl END) AS matched_keys
FROM keyed GROUP BY table_name""".format(
        lk=parts_key(nt("borough"), nt("block"), nt("lot")),
        rk=canon(nt("bbl")),
        vk=parts_key(nt("boro"), nt("block"), nt("lot")),
    )
).replace("\n, keyed AS", ",\nkeyed AS")

LOT_FIELD_QUALITY_SQL = f"""
SELECT count(*) AS rows,
  CAST(count_if(NOT regexp_full_match(z, '[0-9]{{5}}') OR z = '00000') AS BIGINT) AS zip_nonstandard,
  CAST(count_if(u IS NULL) AS BIGINT) AS units_missing,
  CAST(count_if(u IS NOT NULL AND {to_number('u')} IS NULL) AS BIGINT) AS units_unparsed,
  CAST(count_if({to_number('y')} IS NULL OR {to_number('y')} = 0) AS BIGINT) AS year_missing,
  CAST(count_if(lu IS NOT NULL AND NOT regexp_full_match({strip('lu')}, '[0-9]{{2}}')) AS BIGINT) AS landuse_nonstandard
FROM (SELECT {clean_zip(nt('zipcode'))} AS z, {nt('unitsres')} AS u, {nt('yearbuilt')} AS y, {nt('landuse')} AS lu FROM lots)"""

REPEATED_ROW_AUDIT_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'contacts' AS table_name, (SELECT count(*) FROM contacts) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS distinct_rows
  UNION ALL SELECT 'registrations', (SELECT count(*) FROM registrations), (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations))
  UNION ALL SELECT 'lots', (SELECT count(*) FROM lots), (SELECT count(*) FROM (SELECT DISTINCT * FROM lots))
  UNION ALL SELECT 'violations', (SELECT count(*) FROM violations), (SELECT count(*) FROM (SELECT DISTINCT * FROM violations)))"""

MANAGER_NAME_VARIANTS_SQL = f"""
SELECT manager, count(DISTINCT spelling) AS spellings, count(*) AS contacts FROM (
  SELECT {clean_text(nt('corporationname'))} AS spelling, {collapse(clean_text(nt('corporationname')))} AS manager FROM contacts)
GROUP BY manager HAVING count(DISTINCT spelling) > 1"""

MANAGER_DIRECTORY_SQL = _with(
    f"""
SELECT {collapse('managing_agent')} AS manager, count(*) AS contacts, count(DISTINCT registrationid) AS registrations,
  coalesce(arg_min(mailing_address, registrationcontactid) FILTER (WHERE {informative('mailing_address')}), '') AS mailing_address,
  coalesce(arg_min(phone, registrationcontactid) FILTER (WHERE {informative('phone')}), '') AS phone
FROM contacts_p GROUP BY 1"""
)

LOT_KEY_COLLISIONS_SQL = f"""
SELECT bbl, count(DISTINCT (b, bl, lo)) AS spellings, count(*) AS rows FROM (
  SELECT borough AS b, block AS bl, lot AS lo,
         {parts_key(nt('borough'), nt('block'), nt('lot'))} AS bbl FROM lots)
WHERE bbl IS NOT NULL GROUP BY bbl HAVING count(DISTINCT (b, bl, lo)) > 1"""

RUN_LOG_SQL = _with(
    """
, m1 AS (SELECT count(*) AS n FROM contacts_p c LEFT JOIN regs_p r ON c.registrationid IS NOT DISTINCT FROM r.registrationid),
m2 AS (SELECT count(*) AS n FROM contacts_p c JOIN regs_p r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
       JOIN lots_p l ON l.bbl = r.bbl)
SELECT CAST(position AS INTEGER) AS position, metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 1 AS position, 'contacts_rows' AS metric, (SELECT count(*) FROM contacts) AS value
  UNION ALL SELECT 2, 'registrations_rows', (SELECT count(*) FROM registrations)
  UNION ALL SELECT 3, 'pluto_rows', (SELECT count(*) FROM lots)
  UNION ALL SELECT 4, 'violations_rows', (SELECT count(*) FROM violations)
  UNION ALL SELECT 5, 'merged_contacts_regs_rows', (SELECT n FROM m1)
  UNION ALL SELECT 6, 'merged_all_rows', (SELECT n FROM m2)
  UNION ALL SELECT 7, 'filtered_rows', (SELECT count(*) FROM detail)
  UNION ALL SELECT 8, 'managers_rows', (SELECT count(*) FROM mgr))"""
).replace("\n, m1 AS", ",\nm1 AS")

MANAGER_SCORES_NO_VIOLATIONS_SQL = _with(
    """
SELECT position, manager, buildings, total_units, avg_units, violations, violation_score, revenue_score,
       density_score, total_score, tier
FROM ranked_scores""",
    violations="(SELECT * FROM violations WHERE false)",
)

SCORES_AS_OF_SQL = _with(
    "SELECT position, manager, violations, violation_score, total_score, tier FROM ranked_scores",
    violations="(SELECT * FROM violations WHERE loaded_at <= TIMESTAMP '2022-01-01 00:00:00')",
)

REGION_SUMMARY_SQL = _with(
    """
, per_bbl AS (SELECT neighborhood, bbl, max(unitsres) AS u, max(violation_count) AS v FROM detail GROUP BY 1, 2),
agg1 AS (SELECT neighborhood, count(*) AS buildings, sum(u) AS units, CAST(sum(v) AS BIGINT) AS violations FROM per_bbl GROUP BY 1),
agg2 AS (SELECT neighborhood, count(DISTINCT managing_agent_norm) AS managers FROM detail GROUP BY 1)
SELECT neighborhood, buildings, managers, units, violations FROM agg1 JOIN agg2 USING (neighborhood)"""
).replace("\n, per_bbl AS", ",\nper_bbl AS")

ZIP_SUMMARY_SQL = _with(
    """
, per_bbl AS (SELECT zipcode, bbl, max(unitsres) AS u, max(violation_count) AS v FROM detail GROUP BY 1, 2),
agg1 AS (SELECT zipcode, count(*) AS buildings, sum(u) AS units, CAST(sum(v) AS BIGINT) AS violations FROM per_bbl GROUP BY 1),
agg2 AS (SELECT zipcode, count(DISTINCT managing_agent_norm) AS managers,
                count(DISTINCT CASE WHEN density_flag THEN managing_agent END) AS dense_managers FROM detail GROUP BY 1)
SELECT a.zipcode, r.name AS neighborhood, buildings, managers, units, violations, dense_managers
FROM agg1 a JOIN agg2 USING (zipcode) LEFT JOIN regions r ON r.zipcode = a.zipcode"""
).replace("\n, per_bbl AS", ",\nper_bbl AS")

MANAGER_REGION_PORTFOLIO_SQL = _with(
    """
SELECT managing_agent_norm AS manager, neighborhood, count(DISTINCT bbl) AS buildings, sum(unitsres) AS units,
       CAST(sum(violation_count) AS BIGINT) AS violations
FROM detail GROUP BY 1, 2"""
)

TIER_COUNTS_SQL = _with(
    """
SELECT t.tier, count(tot.tier) AS managers, CAST(coalesce(sum(tot.total_score), 0) AS BIGINT) AS score_sum
FROM (VALUES ('A'), ('B'), ('C')) t(tier) LEFT JOIN tot ON tot.tier = t.tier GROUP BY t.tier"""
)

TOP_MANAGERS_BY_REGION_SQL = _with(
    """
, rm AS (SELECT neighborhood, managing_agent_norm AS manager, count(DISTINCT bbl) AS region_buildings FROM detail GROUP BY 1, 2),
ranked AS (SELECT neighborhood, CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY total_score DESC, region_buildings DESC, manager) AS INTEGER) AS rank,
                  manager, total_score, region_buildings FROM rm JOIN tot USING (manager))
SELECT neighborhood, rank, manager, total_score, region_buildings FROM ranked WHERE rank <= 10"""
).replace("\n, rm AS", ",\nrm AS")

TOP_VIOLATION_BUILDINGS_SQL = _with(
    """
, b AS (SELECT bbl, min(neighborhood) AS neighborhood, max(violation_count) AS violation_count,
               count(DISTINCT managing_agent_norm) AS managers FROM detail GROUP BY bbl)
SELECT CAST(row_number() OVER (ORDER BY violation_count DESC, bbl) AS INTEGER) AS rank, bbl, neighborhood, violation_count, managers
FROM b ORDER BY violation_count DESC, bbl LIMIT 100"""
).replace("\n, b AS", ",\nb AS")

BUILDING_PROSPECTS_SQL = _with(
    """
, bm AS (SELECT DISTINCT bbl, managing_agent_norm AS manager FROM detail),
best AS (SELECT bbl, arg_min(manager, (-total_score, manager)) AS best_manager FROM bm JOIN tot USING (manager) GROUP BY bbl),
info AS (SELECT bbl, min(neighborhood) AS neighborhood, count(DISTINCT managing_agent_norm) AS managers FROM detail GROUP BY bbl)
SELECT info.bbl, neighborhood, managers, best_manager, tot.total_score AS best_score, tot.tier AS best_tier
FROM info JOIN best USING (bbl) JOIN tot ON tot.manager = best.best_manager"""
).replace("\n, bm AS", ",\nbm AS")

MANAGER_BUILDING_LINKS_SQL = _with(
    """
SELECT managing_agent_norm AS manager, bbl, count(*) AS rows, count(DISTINCT registrationcontactid) AS contacts
FROM detail GROUP BY 1, 2"""
)

VIOLATION_CLASS_MIX_SQL = _with(
    f"""
, vcls AS (
  SELECT * FROM (
    SELECT {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl,
           upper({strip(nt('class'))}) AS cls, lower({strip(nt('violationstatus'))}) AS st
    FROM violations)
  WHERE bbl IS NOT NULL),
pc AS (
  SELECT bbl, count(*) AS violations,
         count_if(cls = 'A') AS class_a, count_if(cls = 'B') AS class_b,
         count_if(cls = 'C') AS class_c, count_if(cls = 'I') AS class_i,
         count_if(cls IS NULL OR cls NOT IN ('A', 'B', 'C', 'I')) AS class_other,
         count_if(st = 'open') AS open_violations
  FROM vcls GROUP BY bbl),
links AS (SELECT managing_agent_norm AS manager, bbl, count(*) AS n FROM detail GROUP BY 1, 2)
SELECT manager,
       CAST(sum(n * coalesce(violations, 0)) AS BIGINT) AS violations,
       CAST(sum(n * coalesce(class_a, 0)) AS BIGINT) AS class_a,
       CAST(sum(n * coalesce(class_b, 0)) AS BIGINT) AS class_b,
       CAST(sum(n * coalesce(class_c, 0)) AS BIGINT) AS class_c,
       CAST(sum(n * coalesce(class_i, 0)) AS BIGINT) AS class_i,
       CAST(sum(n * coalesce(class_other, 0)) AS BIGINT) AS class_other,
       CAST(sum(n * coalesce(open_violations, 0)) AS BIGINT) AS open_violations
FROM links LEFT JOIN pc USING (bbl) GROUP BY manager"""
)

MANAGER_PORTFOLIO_HISTORY_SQL = _with(
    f"""
, regs_d AS (
  SELECT * FROM (
    SELECT {nt('registrationid')} AS registrationid, {canon(nt('bbl'))} AS bbl, year(lastregistrationdate) AS y
    FROM registrations)
  WHERE bbl IS NOT NULL AND y IS NOT NULL),
fy AS (SELECT registrationid, bbl, min(y) AS y FROM regs_d GROUP BY 1, 2),
names AS (SELECT DISTINCT registrationid, {collapse('managing_agent')} AS manager FROM contacts_p),
pairs AS (
  SELECT n.manager, f.bbl, min(f.y) AS first_year
  FROM names n JOIN fy f ON n.registrationid IS NOT DISTINCT FROM f.registrationid
  WHERE f.bbl IN (SELECT bbl FROM target) GROUP BY 1, 2),
mx AS (SELECT max(y) AS m FROM regs_d),
ex AS (SELECT manager, first_year, unnest(range(first_year, m + 1)) AS year FROM pairs, mx)
SELECT manager, CAST(year AS INTEGER) AS year, count(*) AS buildings,
       CAST(count_if(first_year = year) AS BIGINT) AS added
FROM ex GROUP BY 1, 2"""
)

def _scores_at_end_of(year: int) -> str:
    return _with(
        f"""
SELECT {year} AS year, position, manager, buildings, total_units, avg_units, violations, violation_score, revenue_score,
       density_score, total_score, tier
FROM ranked_scores
WHERE {year} IN (SELECT year(lastregistrationdate) FROM registrations UNION SELECT year(inspectiondate) FROM violations)""",
        violations=f"(SELECT * FROM violations WHERE inspectiondate < TIMESTAMP '{year + 1}-01-01 00:00:00')",
        registrations=f"(SELECT * FROM registrations WHERE lastregistrationdate < TIMESTAMP '{year + 1}-01-01 00:00:00')",
    )


# Years that the registry's extracts cover.
MANAGER_SCORE_HISTORY_SQL = " UNION ALL ".join(f"SELECT * FROM ({_scores_at_end_of(y)})" for y in range(2017, 2027))

ZIP_EXPANSION_SQL = _with(
    f"""
, zlots AS (
  SELECT * FROM lots_p
  WHERE regexp_full_match(zipcode, '[0-9]{{5}}') AND zipcode <> '00000' AND unitsres BETWEEN {CFG.unit_min} AND {CFG.unit_max}),
zrows AS (
  SELECT l.*, c.managing_agent, {collapse('c.managing_agent')} AS manager, coalesce(v.violation_count, 0) AS vc,
         coalesce({strip('l.landuse')} = '{CFG.mixed_use_code}', false) AS mixed
  FROM contacts_p c JOIN regs_p r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
  JOIN zlots l ON r.bbl = l.bbl LEFT JOIN vcounts v ON v.bbl = l.bbl),
zdense AS (
  SELECT zipcode, managing_agent FROM zrows GROUP BY ALL HAVING count(DISTINCT bbl) >= {CFG.density_min_buildings}),
zmgr AS (
  SELECT z.zipcode, manager, count(DISTINCT bbl) AS b, sum(unitsres) AS u, round_even(avg(unitsres) * 10, 0) / 10 AS a,
         sum(vc) / count(DISTINCT bbl) AS rate, bool_or(mixed) AS m, bool_or(d.zipcode IS NOT NULL) AS dense
  FROM zrows z LEFT JOIN zdense d ON d.zipcode = z.zipcode AND d.managing_agent = z.managing_agent GROUP BY ALL),
zq AS (SELECT zipcode, quantile_cont(rate, {CFG.violation_quantile}) AS p FROM zmgr GROUP BY zipcode),
zscore AS (
  SELECT zmgr.*, CAST(
      if(b >= {CFG.portfolio_min_buildings}, {CFG.portfolio_buildings_points}, 0)
    + if(u >= {CFG.portfolio_units_min}, {CFG.portfolio_units_points}, 0)
    + if(p > 0 AND rate >= p, {CFG.violation_points}, 0)
    + if(a BETWEEN {CFG.revenue_avg_min} AND {CFG.revenue_avg_max}, {CFG.revenue_avg_points}, 0)
    + if(m, {CFG.mixed_use_points}, 0) + if(dense, {CFG.density_points}, 0) AS INTEGER) AS score
  FROM zmgr JOIN zq USING (zipcode)),
zplace AS (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY score DESC, b DESC, u DESC, manager) AS place FROM zscore)
SELECT zipcode, zipcode IN (SELECT zipcode FROM neighborhood_zips) AS is_target,
       (SELECT count(DISTINCT bbl) FROM zrows r WHERE r.zipcode = z.zipcode) AS buildings, count(*) AS managers,
       CAST(count_if(score >= {CFG.tier_a_min}) AS BIGINT) AS tier_a,
       CAST(count_if(score < {CFG.tier_a_min} AND score >= {CFG.tier_b_min}) AS BIGINT) AS tier_b,
       CAST(count_if(score < {CFG.tier_b_min}) AS BIGINT) AS tier_c,
       max(manager) FILTER (WHERE place = 1) AS best_manager, max(score) FILTER (WHERE place = 1) AS best_score
FROM zplace z GROUP BY zipcode"""
)

_DATED_VIOLATIONS = (
    f", dated AS (SELECT {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl, inspectiondate AS t FROM violations)"
)

VIOLATION_OWNER_AT_INSPECTION_SQL = _with(
    f"""{_DATED_VIOLATIONS}
, filings AS (
  SELECT DISTINCT {nt('registrationid')} AS id, {canon(nt('bbl'))} AS bbl, lastregistrationdate AS s, registrationenddate AS e
  FROM registrations WHERE {nt('registrationid')} IS NOT NULL AND lastregistrationdate IS NOT NULL AND {canon(nt('bbl'))} IS NOT NULL),
terms AS (SELECT bbl, s, lead(s) OVER (PARTITION BY bbl ORDER BY s) AS next FROM (SELECT DISTINCT bbl, s FROM filings)),
charge AS (
  SELECT manager, f.bbl, f.s, t.next, CASE WHEN count(e) = count(*) THEN max(e) END AS e
  FROM filings f JOIN terms t ON t.bbl = f.bbl AND t.s = f.s
  JOIN (SELECT DISTINCT registrationid, {collapse('managing_agent')} AS manager FROM contacts_p) c ON c.registrationid = f.id
  GROUP BY ALL)
SELECT manager, c.bbl, coalesce(any_value(violation_count), 0) AS violations,
       coalesce(sum((SELECT count(*) FROM dated d WHERE d.bbl = c.bbl AND t >= s AND (next IS NULL OR t < next))), 0)::BIGINT AS own_violations,
       coalesce(sum((SELECT count(*) FROM dated d WHERE d.bbl = c.bbl AND t >= s AND (next IS NULL OR t < next) AND t >= e)), 0)::BIGINT AS lapsed_violations
FROM charge c LEFT JOIN vcounts v ON v.bbl = c.bbl GROUP BY manager, c.bbl"""
)

PORTFOLIO_CUBE_SQL = _with(
    f"""
, city AS (
  SELECT DISTINCT l.bbl, l.zipcode, coalesce(l.unitsres BETWEEN {CFG.unit_min} AND {CFG.unit_max}, false) AS mid_sized, c.type,
         {collapse('c.managing_agent')} AS manager
  FROM contacts_p c JOIN regs_p r ON c.registrationid IS NOT DISTINCT FROM r.registrationid JOIN lots_p l ON r.bbl = l.bbl),
cells AS (
  SELECT concat_ws(',', if(grouping(zipcode) = 0, 'zipcode', NULL), if(grouping(mid_sized) = 0, 'mid_sized', NULL),
                   if(grouping(type) = 0, 'type', NULL)) AS grouping,
         zipcode, mid_sized, type, count(DISTINCT bbl) AS buildings, count(DISTINCT manager) AS managers, list(DISTINCT bbl) AS keys
  FROM city GROUP BY CUBE (zipcode, mid_sized, type))
SELECT grouping, zipcode, mid_sized, type, buildings, managers,
       coalesce((SELECT sum(violation_count) FROM vcounts WHERE list_contains(keys, bbl)), 0)::BIGINT AS violations
FROM cells"""
)

VIOLATION_TREND_BREAKS_SQL = _with(
    f"""{_DATED_VIOLATIONS}
, found AS (SELECT bbl, date_trunc('month', t)::DATE AS m FROM dated WHERE bbl IS NOT NULL AND t IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM found),
links AS (SELECT DISTINCT managing_agent_norm AS manager, bbl FROM detail),
series AS (
  SELECT l.manager, months.m, (SELECT count(*) FROM found f JOIN links k USING (bbl) WHERE k.manager = l.manager AND f.m = months.m) AS n
  FROM (SELECT DISTINCT manager FROM links) l, months),
steps AS (
  SELECT manager, lead(m) OVER w AS next, row_number() OVER w AS k, sum(n) OVER w AS c, sum(n) OVER (PARTITION BY manager) AS s,
         count(*) OVER (PARTITION BY manager) AS months, stddev_pop(n) OVER (PARTITION BY manager) AS sd
  FROM series WINDOW w AS (PARTITION BY manager ORDER BY m)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY manager ORDER BY abs(months * c - k * s) DESC, k) AS place
  FROM steps WHERE next IS NOT NULL AND sd > 0)
SELECT manager, next AS break_month, c / k AS monthly_before, (s - c) / (months - k) AS monthly_after,
       abs(months * c - k * s) / months / (sd * sqrt(months)) AS strength
FROM best WHERE place = 1"""
)

VIOLATION_BURSTS_SQL = f"""
WITH found AS (
  SELECT DISTINCT violationid, {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl, inspectiondate AS t
  FROM violations WHERE loaded_at <= inspectiondate + INTERVAL 90 DAY),
steps AS (
  SELECT bbl, t, if(t > lag(t) OVER (PARTITION BY bbl ORDER BY t) + INTERVAL 14 DAY, 1, 0) AS apart FROM found WHERE bbl IS NOT NULL),
runs AS (SELECT bbl, t, sum(apart) OVER (PARTITION BY bbl ORDER BY t) AS run FROM steps)
SELECT bbl, min(t) AS burst_start, max(t) AS burst_end, count(*) AS violations FROM runs GROUP BY bbl, run HAVING count(*) >= 5
"""

_WORDS = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{Nd}}]+')"

VIOLATION_TEXT_SEARCH_SQL = f"""
WITH asked AS (SELECT unnest(['lead-based paint', 'self-closing door public hallway', 'leak bathroom ceiling']) AS search),
sought AS (SELECT DISTINCT search, unnest({_WORDS.format('search')}) AS word FROM asked),
notices AS (
  SELECT DISTINCT violationid, {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl, {_WORDS.format(nt('novdescription'))} AS words
  FROM violations WHERE {nt('novdescription')} IS NOT NULL),
sizes AS (SELECT count(*) AS n, avg(len(words)) AS a FROM notices),
hits AS (SELECT violationid, bbl, len(words) AS w, unnest(words) AS word FROM notices),
times AS (SELECT violationid, bbl, w, word, count(*) AS f FROM hits WHERE word IN (SELECT word FROM sought) GROUP BY ALL),
rare AS (SELECT word, count(*) AS d FROM times GROUP BY word),
scores AS (
  SELECT search, violationid, bbl,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * w / a))), 6) AS score
  FROM times JOIN rare USING (word) JOIN sought USING (word), sizes GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, violationid) AS position FROM scores)
SELECT search, CAST(position AS INTEGER) AS position, violationid, bbl, score FROM placed WHERE position <= 20
"""

RECOVER_LOST_REGISTRATIONS_SQL = _with(
    f"""
, parcels AS (
  SELECT {parts_key(nt('borough'), nt('block'), nt('lot'))} AS a, {canon(nt('bbl'))} AS b,
         {clean_zip(nt('zipcode'))} IN (SELECT zipcode FROM neighborhood_zips)
           AND coalesce({to_number(nt('unitsres'))} BETWEEN {CFG.unit_min} AND {CFG.unit_max}, false) AS target
  FROM lots),
answers AS (
  SELECT k, bool_or(target) AS target FROM (SELECT a AS k, target FROM parcels UNION ALL SELECT b, target FROM parcels)
  WHERE k IS NOT NULL GROUP BY k),
filed AS (
  SELECT {nt('registrationid')} AS registrationid, buildingid, {canon(nt('bbl'))} AS bbl,
         CASE WHEN {nt('boroid')} IS NOT NULL AND {nt('block')} IS NOT NULL AND {nt('lot')} IS NOT NULL
              THEN {parts_key(nt('boroid'), nt('block'), nt('lot'))} END AS parts
  FROM registrations)
SELECT registrationid, buildingid, bbl, coalesce(x.k, y.k) AS recovered_bbl,
       coalesce(if(x.k IS NULL, y.target, x.target), false) AS is_target
FROM filed LEFT JOIN answers x ON x.k = bbl LEFT JOIN answers y ON y.k = parts
WHERE bbl IS NULL OR bbl NOT IN (SELECT bbl FROM lots_p)"""
)

REGISTRATION_GAPS_SQL = f"""
WITH cover AS (
  SELECT {canon(nt('bbl'))} AS bbl, lastregistrationdate AS s, registrationenddate AS e
  FROM registrations WHERE registrationenddate > lastregistrationdate),
ends AS (
  SELECT DISTINCT bbl, e FROM cover c
  WHERE bbl IS NOT NULL AND e < TIMESTAMP '2025-01-01'
    AND NOT EXISTS (SELECT 1 FROM cover o WHERE o.bbl = c.bbl AND o.s <= c.e AND o.e > c.e)),
gaps AS (
  SELECT bbl, e AS gap_start,
         (SELECT min(s) FROM cover o WHERE o.bbl = ends.bbl AND o.s > ends.e AND o.s < TIMESTAMP '2025-01-01') AS gap_end
  FROM ends),
found AS (SELECT {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl, inspectiondate AS found_at FROM violations)
SELECT g.bbl, gap_start, gap_end, count(found_at) AS violations
FROM gaps g LEFT JOIN found f
  ON f.bbl = g.bbl AND found_at >= gap_start AND found_at < coalesce(gap_end, TIMESTAMP '2025-01-01')
GROUP BY g.bbl, gap_start, gap_end
"""

LATE_VIOLATION_ROWS_SQL = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, count(*) AS rows,
       CAST(count_if(inspectiondate IS NOT NULL AND loaded_at > inspectiondate + INTERVAL 90 DAY) AS BIGINT) AS late_rows,
       CAST(count_if(inspectiondate IS NULL) AS BIGINT) AS undated_rows
FROM violations GROUP BY 1"""

VIOLATION_STREAM_COUNTS_SQL = VIOLATION_COUNTS_SQL

VIOLATION_WINDOW_COUNTS_SQL = _with(
    f"""
, lot_regions AS (SELECT DISTINCT l.bbl, r.name AS neighborhood FROM lots_p l JOIN regions r ON r.zipcode = l.zipcode),
v AS (SELECT {parts_key(nt('boro'), nt('block'), nt('lot'))} AS bbl, inspectiondate, loaded_at FROM violations)
SELECT neighborhood, CAST(date_trunc('month', inspectiondate) AS DATE) AS month, count(*) AS violations
FROM v JOIN lot_regions USING (bbl)
WHERE inspectiondate IS NOT NULL AND loaded_at <= inspectiondate + INTERVAL 90 DAY
GROUP BY 1, 2"""
).replace("\n, lot_regions AS", ",\nlot_regions AS")

STREAMING_MANAGER_SCORES_SQL = _with(
    "SELECT position, manager, buildings, violations, violation_score, total_score, tier FROM ranked_scores"
)

_CONTACT_COLUMNS = (
    "registrationcontactid", "registrationid", "type", "contactdescription", "corporationname", "firstname",
    "lastname", "businessaddress", "businesscity", "businesszip", "phone",
)

NULL_TOKEN_SCAN_SQL = "SELECT registrationcontactid, " + ", ".join(
    f"{nt(c)} AS {c}" for c in _CONTACT_COLUMNS[1:]
) + " FROM contacts"

NORMALIZE_HEADERS_SQL = """
SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name AS source,
       lower(trim(column_name)) AS normalized,
       row_number() OVER (PARTITION BY table_name, lower(trim(column_name)) ORDER BY column_index) = 1 AS kept
FROM duckdb_columns() WHERE table_name IN ('contacts', 'registrations', 'lots', 'violations')"""

JOIN_DIAGNOSTICS_SQL = _with(
    """
SELECT 'registrations' AS side, bbl FROM (SELECT DISTINCT bbl FROM regs_p ORDER BY bbl LIMIT 5)
UNION ALL SELECT 'lots' AS side, bbl FROM (SELECT DISTINCT bbl FROM lots_p ORDER BY bbl LIMIT 5)"""
)

LOAD_INPUTS_SQL = """
SELECT 'contacts' AS input, true AS required, true AS present, (SELECT count(*) FROM contacts) AS rows
UNION ALL SELECT 'registrations', true, true, (SELECT count(*) FROM registrations)
UNION ALL SELECT 'lots', true, true, (SELECT count(*) FROM lots)
UNION ALL SELECT 'violations', false, true, (SELECT count(*) FROM violations)"""

REPORT_SINK_SQL = _with(
    """
SELECT report, table_name, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'phase1' AS report, 'Data_Notes' AS table_name, 12 AS rows
  UNION ALL SELECT 'phase1', 'Run_Log', 8
  UNION ALL SELECT 'phase1', 'Ranked_Managers', (SELECT count(*) FROM mgr)
  UNION ALL SELECT 'phase1', 'Raw_Buildings', (SELECT count(*) FROM detail)
  UNION ALL SELECT 'phase2', 'Data_Notes', 12
  UNION ALL SELECT 'phase2', 'Run_Log', 8
  UNION ALL SELECT 'phase2', 'Ranked_Managers_Scored', (SELECT count(*) FROM mgr)
  UNION ALL SELECT 'phase2', 'Raw_Buildings_Scored', (SELECT count(*) FROM detail))"""
)

# The statements tests compare with, by query name.
REFERENCE_SQL: dict[str, str] = {
    "building_detail": BUILDING_DETAIL_SQL,
    "manager_summary": MANAGER_SUMMARY_SQL,
    "manager_scores": MANAGER_SCORES_SQL,
    "violation_rate_quantile": VIOLATION_RATE_QUANTILE_SQL,
    "density_by_zip": DENSITY_BY_ZIP_SQL,
    "violation_counts": VIOLATION_COUNTS_SQL,
    "prepare_lots": PREPARE_LOTS_SQL,
    "prepare_registrations": PREPARE_REGISTRATIONS_SQL,
    "prepare_contacts": PREPARE_CONTACTS_SQL,
    "prepare_violations": PREPARE_VIOLATIONS_SQL,
    "attach_parcel_key": ATTACH_PARCEL_KEY_SQL,
    "clean_zip": CLEAN_ZIP_SQL,
    "canonical_key": CANONICAL_KEY_SQL,
    "key_from_parts": KEY_FROM_PARTS_SQL,
    "to_number": TO_NUMBER_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "normalize_name": NORMALIZE_NAME_SQL,
    "assign_region": ASSIGN_REGION_SQL,
    "mixed_use_flag": MIXED_USE_FLAG_SQL,
    "portfolio_score": PORTFOLIO_SCORE_SQL,
    "unmatched_registration_keys": UNMATCHED_REGISTRATION_KEYS_SQL,
    "orphan_contacts": ORPHAN_CONTACTS_SQL,
    "unregistered_target_lots": UNREGISTERED_TARGET_LOTS_SQL,
    "key_quality_report": KEY_QUALITY_REPORT_SQL,
    "lot_field_quality": LOT_FIELD_QUALITY_SQL,
    "repeated_row_audit": REPEATED_ROW_AUDIT_SQL,
    "manager_name_variants": MANAGER_NAME_VARIANTS_SQL,
    "manager_directory": MANAGER_DIRECTORY_SQL,
    "lot_key_collisions": LOT_KEY_COLLISIONS_SQL,
    "run_log": RUN_LOG_SQL,
    "manager_scores_no_violations": MANAGER_SCORES_NO_VIOLATIONS_SQL,
    "scores_as_of": SCORES_AS_OF_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "zip_summary": ZIP_SUMMARY_SQL,
    "manager_region_portfolio": MANAGER_REGION_PORTFOLIO_SQL,
    "tier_counts": TIER_COUNTS_SQL,
    "top_managers_by_region": TOP_MANAGERS_BY_REGION_SQL,
    "top_violation_buildings": TOP_VIOLATION_BUILDINGS_SQL,
    "building_prospects": BUILDING_PROSPECTS_SQL,
    "manager_building_links": MANAGER_BUILDING_LINKS_SQL,
    "violation_class_mix": VIOLATION_CLASS_MIX_SQL,
    "manager_portfolio_history": MANAGER_PORTFOLIO_HISTORY_SQL,
    "manager_score_history": MANAGER_SCORE_HISTORY_SQL,
    "zip_expansion": ZIP_EXPANSION_SQL,
    "violation_owner_at_inspection": VIOLATION_OWNER_AT_INSPECTION_SQL,
    "portfolio_cube": PORTFOLIO_CUBE_SQL,
    "violation_trend_breaks": VIOLATION_TREND_BREAKS_SQL,
    "violation_bursts": VIOLATION_BURSTS_SQL,
    "violation_text_search": VIOLATION_TEXT_SEARCH_SQL,
    "recover_lost_registrations": RECOVER_LOST_REGISTRATIONS_SQL,
    "registration_gaps": REGISTRATION_GAPS_SQL,
    "late_violation_rows": LATE_VIOLATION_ROWS_SQL,
    "violation_stream_counts": VIOLATION_STREAM_COUNTS_SQL,
    "violation_window_counts": VIOLATION_WINDOW_COUNTS_SQL,
    "streaming_manager_scores": STREAMING_MANAGER_SCORES_SQL,
    "null_token_scan": NULL_TOKEN_SCAN_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "join_diagnostics": JOIN_DIAGNOSTICS_SQL,
    "load_inputs": LOAD_INPUTS_SQL,
    "report_sink": REPORT_SINK_SQL,
    "full_report": MANAGER_SCORES_SQL,
}
