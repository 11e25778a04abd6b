"""End-to-end scoring run over small CSV inputs built here, with its error variants.

All names, addresses, phone numbers and keys below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from parcelrank.operators.buildings import EmptyParcelJoinError
from parcelrank.operators.headers import MissingColumnError
from parcelrank.plans import catalog
from parcelrank.plans.report import run_report
from parcelrank.sources.tables import MissingInputError

LOTS = """Borough,Block,Lot,ZipCode,UnitsRes,YearBuilt,LandUse
1,100,1,10021,60,1931,04
1,100,2,10021.0,60,1940,03
1,100,3,10021,60,,03
1,101,1,10028,25,1955,03
1,101,2,10028,120,1962,03
3,200,1,11209,40,1928,4
3,200,2,11209,40,1929,03
3,200,3,11209,41,1930,03
4,300,1,11375,100,1950,04
4,300,2,11374,30,1951,03
4,300,3,11375,24,1952,03
4,300,4,11375,121,1953,03
4,300,5,11375,abc,1954,03
2,400,1,10451,50,1960,03
0,0,0,10021,50,1960,03
"""

REGISTRATIONS = """Registration_ID,BBL
1,1001000001
2,1001000002.0
3,1-00100-0003
4,1001010001
5,1001010002
6,3002000001
7,3002000002
8,3002000003
9,4003000001
10,4003000002
11,4003000003
12,4003000004
13,4003000005
14,2004000001
15,0
16,5009990001
,4003000002
"""

# The name on registration 8 has two inner spaces.
CONTACTS = """RegistrationID,Type,CorporationName,BusinessAddress,Phone
1,Agent,ACME MGMT,,555-0101
2,Agent,ACME MGMT,"1 Main St, Fl 2",555-0102
3,Agent,ACME MGMT,0 Other St,
4,Agent,ACME MGMT,,
5,Agent,ACME MGMT,,
6,Agent,BAY CO,none,
6,Owner,BAY CO,9 Shore Rd,
7,Agent,BAY CO,,
8,Agent,BAY  CO,,555-0108
9,Agent,Queens LLC,5 Austin St,
10,Officer,,,
,Agent,ORPHAN INC,,
11,Agent,FILTERED LLC,,
12,Agent,FILTERED LLC,,
13,Agent,FILTERED LLC,,
14,Agent,FILTERED LLC,,
15,Agent,BADKEY LLC,,
16,Agent,NOLOT LLC,,
99,Agent,NOREG LLC,,
"""

VIOLATIONS = """ViolationID,Boro,Block,Lot
1,1,100,1
2,1,100,1
3,3,200,1
4,3,200,1
5,4,300,1
6,4,300,1
7,4,300,1
8,MANHATTAN,100,1
9,0,0,0
"""

# (manager, address, phone, zips, buildings, units, avg, violations, mixed, dense,
#  violation pts, revenue pts, density pts, total, tier), in scored order.
EXPECTED = [
    ("ACME MGMT", "1 Main St, Fl 2", "555-0101", "10021, 10028", 5, 325.0, 65.0, 2, 1, True, 0, 25, 20, 75, "A"),
    ("Queens LLC", "5 Austin St", "", "11375", 1, 100.0, 100.0, 3, 1, False, 25, 25, 0, 50, "B"),
    ("BAY CO", "9 Shore Rd", "555-0108", "11209", 3, 161.0, 40.2, 4, 0, False, 25, 15, 0, 40, "C"),
    ("ORPHAN INC", "", "", "11374", 1, 30.0, 30.0, 0, 0, False, 0, 0, 0, 0, "C"),
    ("nan", "", "", "11374", 1, 30.0, 30.0, 0, 0, False, 0, 0, 0, 0, "C"),
]
COLS = (
    "manager mailing_address phone zip_codes buildings total_units avg_units violations mixed_use_count "
    "density_flag violation_score revenue_score density_score total_score tier"
).split()


def write_inputs(folder, lots=LOTS, regs=REGISTRATIONS, contacts=CONTACTS, violations=VIOLATIONS, skip=()):
    files = {
        "pluto.csv": lots,
        "hpd_registrations.csv": regs,
        "hpd_contacts.csv": contacts,
        "hpd_violations.csv": violations,
    }
    for name, text in files.items():
        if name in skip or text is None:
            continue
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def _run(spark, folder):
    out = os.path.join(folder, "out")
    scores, written = run_report(spark, folder, out)
    return out, scores, written


def _rows(scores):
    return [tuple(r[c] for c in COLS) for r in scores.orderBy("position").collect()]


def test_golden_report(spark, tmp_folder):
    out, scores, written = _run(spark, write_inputs(tmp_folder))
    assert _rows(scores) == EXPECTED
    ranked = spark.read.parquet(os.path.join(out, "phase1", "Ranked_Managers")).orderBy("position")
    assert [r.manager for r in ranked.collect()] == ["ACME MGMT", "BAY CO", "Queens LLC", "ORPHAN INC", "nan"]
    flags = {r.manager: (r.portfolio_flag, r.multi_zip_flag) for r in ranked.collect()}
    assert [m for m, f in flags.items() if any(f)] == ["ACME MGMT"]
    log = spark.read.parquet(os.path.join(out, "phase2", "Run_Log")).orderBy("position")
    assert [r.value for r in log.collect()] == [19, 17, 15, 9, 19, 16, 12, 5]
    notes = spark.read.parquet(os.path.join(out, "phase1", "Data_Notes")).orderBy("position").collect()
    assert len(notes) == 12 and notes[2].value == "25-120 UnitsRes inclusive"
    assert all(len(n.value) == 64 for n in notes[8:])
    counts = {(r.report, r.table_name): r.rows for r in written.collect()}
    assert counts[("phase2", "Raw_Buildings_Scored")] == 12 and counts[("phase1", "Ranked_Managers")] == 5
    # A second run replaces the first run's output instead of adding to it.
    _, scores2, written2 = _run(spark, tmp_folder)
    assert _rows(scores2) == EXPECTED
    assert {(r.report, r.table_name): r.rows for r in written2.collect()} == counts


@pytest.mark.parametrize(
    "violations,skip",
    [(None, ("hpd_violations.csv",)), ("ViolationID,Boro,Block,Lot\n", ()), ("ViolationID,Status\n1,Open\n", ())],
)
def test_without_usable_violations(spark, tmp_folder, violations, skip):
    _, scores, _ = _run(spark, write_inputs(tmp_folder, violations=violations, skip=skip))
    totals = {r.manager: r.total_score for r in scores.collect()}
    assert totals == {"ACME MGMT": 75, "Queens LLC": 25, "BAY CO": 15, "ORPHAN INC": 0, "nan": 0}


def test_missing_required_inputs_named_together(spark, tmp_folder):
    write_inputs(tmp_folder, skip=("pluto.csv", "hpd_contacts.csv"))
    with pytest.raises(MissingInputError) as e:
        _run(spark, tmp_folder)
    assert "contacts" in str(e.value) and "lots" in str(e.value)


def test_missing_required_column_named(spark, tmp_folder):
    write_inputs(tmp_folder, lots=LOTS.replace("ZipCode", "PostCode"))
    with pytest.raises(MissingColumnError) as e:
        _run(spark, tmp_folder)
    assert "zipcode" in str(e.value)


def test_empty_parcel_join_reports_samples(spark, tmp_folder):
    lines = LOTS.splitlines()
    lots = "\n".join([lines[0]] + ["MN" + ln[1:] for ln in lines[1:]]) + "\n"
    write_inputs(tmp_folder, lots=lots)
    with pytest.raises(EmptyParcelJoinError) as e:
        _run(spark, tmp_folder)
    assert "1001000001" in str(e.value) and "0001000001" in str(e.value)


def test_no_target_lots_gives_empty_tables(spark, tmp_folder):
    lines = LOTS.splitlines()
    lots = "\n".join([lines[0]] + [ln.replace(",1002", ",1045").replace(",1137", ",1045").replace(",1120", ",1045") for ln in lines[1:]]) + "\n"
    out, scores, written = _run(spark, write_inputs(tmp_folder, lots=lots))
    assert scores.count() == 0 and "total_score" in scores.columns
    counts = {(r.report, r.table_name): r.rows for r in written.collect()}
    assert counts[("phase1", "Raw_Buildings")] == 0 and counts[("phase1", "Run_Log")] == 8


def test_contact_column_named_like_lot_field(spark, tmp_folder):
    lines = CONTACTS.splitlines()
    contacts = "\n".join([lines[0] + ",BBL,ZipCode"] + [ln + ",x,y" for ln in lines[1:]]) + "\n"
    out, scores, _ = _run(spark, write_inputs(tmp_folder, contacts=contacts))
    assert _rows(scores) == EXPECTED
    detail = spark.read.parquet(os.path.join(out, "phase1", "Raw_Buildings"))
    assert detail.count() == 12


def test_ranked_managers_fail_on_empty_parcel_join(spark, tmp_folder):
    lines = LOTS.splitlines()
    lots = "\n".join([lines[0]] + ["MN" + ln[1:] for ln in lines[1:]]) + "\n"
    write_inputs(tmp_folder, lots=lots)
    with pytest.raises(EmptyParcelJoinError):
        catalog.manager_scores(spark, tmp_folder)


def test_ranked_managers_empty_without_target_lots(spark, tmp_folder):
    lines = LOTS.splitlines()
    lots = "\n".join([lines[0]] + [ln.replace(",1002", ",1045").replace(",1137", ",1045").replace(",1120", ",1045") for ln in lines[1:]]) + "\n"
    write_inputs(tmp_folder, lots=lots)
    assert catalog.manager_summary(spark, tmp_folder).count() == 0
