"""Forecasts, charges, trends, outreach and changes between deliveries, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from parcelrank.operators.changes import extract_changes
from parcelrank.operators.forecast import violation_forecast
from parcelrank.operators.outreach import outreach_order
from parcelrank.operators.tenure import latest_before, violations_in_charge
from parcelrank.operators.trends import trend_breaks
from parcelrank.plans.job import ScoringJob

D = dt.datetime


def test_forecast_beats_the_mean_and_ignores_later_records(spark, small_dir):
    job = ScoringJob(spark, small_dir)
    start = D(2024, 1, 1)
    rows = {r.bbl: r for r in violation_forecast(job.lots, job.registrations, job.violations, start).collect()}
    mean = sum(r.actual_violations for r in rows.values()) / len(rows)
    error = sum(abs(r.expected_violations - r.actual_violations) for r in rows.values())
    assert error <= 0.6 * sum(abs(mean - r.actual_violations) for r in rows.values())
    assert min(r.expected_violations for r in rows.values()) >= 0
    known = job.violations.filter("loaded_at < timestamp_ntz '2024-01-01 00:00:00'")
    again = violation_forecast(job.lots, job.registrations, known, start).collect()
    assert {r.bbl for r in again} == set(rows)
    assert all(abs(r.expected_violations - rows[r.bbl].expected_violations) < 1e-6 for r in again)
    nothing = violation_forecast(job.lots, job.registrations, job.violations.limit(0), start).collect()
    assert len(nothing) == len(rows) and {r.expected_violations for r in nothing} == {0.0}


def test_latest_before_equals_plain_lookup(spark):
    rng = random.Random(4)
    known = {(k, t): f"{k}{t}" for k in "abc" for t in rng.sample(range(1000), 9)}
    # One key holds nearly all rows, so it spreads over several partitions.
    rows = [(rng.choice("aaaaaaaaabd"), rng.randrange(-50, 1100), i) for i in range(4000)]
    got = latest_before(
        spark.createDataFrame(rows, "k string, t int, i int").repartition(7),
        spark.createDataFrame([(k, t, v) for (k, t), v in known.items()], "k string, t int, v string"),
        "k",
        "t",
    )
    expected = {i: known.get((k, max((s for q, s in known if q == k and s <= t), default=None))) for k, t, i in rows}
    assert {r.i: r.known and r.known.v for r in got.collect()} == expected


def test_violations_in_charge_small_example(spark):
    # Made-up filings: ACME until 2021, then BETA and ACME together; BETA's second filing of that moment has no end.
    filings = [
        ("R1", "P1", D(2020, 1, 1), D(2020, 6, 1)),
        ("R2", "P1", D(2021, 1, 1), D(2021, 6, 1)),
        ("R3", "P1", D(2021, 1, 1), None),
        ("R1", "P2", None, None),
    ]
    contacts = [("R1", "ACME"), ("R1", " ACME"), ("R2", "ACME"), ("R2", "BETA"), ("R3", "BETA")]
    found = [D(2019, 5, 1), D(2020, 1, 1), D(2020, 6, 1), D(2020, 6, 1), D(2021, 5, 31), D(2021, 6, 1), None]
    got = violations_in_charge(
        spark.createDataFrame(contacts, "registrationid string, managing_agent string").select("registrationid", F.trim("managing_agent").alias("managing_agent")),
        spark.createDataFrame(filings, "registrationid string, bbl string, lastregistrationdate timestamp_ntz, registrationenddate timestamp_ntz"),
        spark.createDataFrame([("P1", t) for t in found], "bbl string, inspectiondate timestamp_ntz"),
    )
    assert {tuple(r) for r in got.collect()} == {("ACME", "P1", 7, 5, 3), ("BETA", "P1", 7, 2, 0)}


def test_trend_breaks_finds_planted_change_and_no_flat_series(spark):
    months = [D(2022 + m // 12, m % 12 + 1, 5) for m in range(24)]
    rows = [("P1", t) for i, t in enumerate(months) for _ in range(1 if i < 10 else 6)]
    rows += [("P2", t) for t in months] + [("P3", None)]
    links = spark.createDataFrame([("UP", "P1"), ("FLAT", "P2"), ("NONE", "P3")], "manager string, bbl string")
    got = trend_breaks(links, spark.createDataFrame(rows, "bbl string, inspectiondate timestamp_ntz")).collect()
    assert [(r.manager, r.break_month, r.monthly_before, r.monthly_after) for r in got] == [("UP", dt.date(2022, 11, 1), 1.0, 6.0)]
    empty = spark.createDataFrame([], "bbl string, inspectiondate timestamp_ntz")
    assert trend_breaks(links, empty).count() == 0


def test_outreach_order_equals_picking_one_by_one(spark):
    rng = random.Random(9)
    links = {(f"m{rng.randrange(25):02}", f"b{int(rng.random() ** 2 * 40)}") for _ in range(130)}
    got = outreach_order(spark.createDataFrame([*links, ("nan", "b99"), ("", "b98")], "manager string, bbl string"))
    owned, expected, reached = defaultdict(set), [], set()
    for m, b in links:
        owned[m].add(b)
    while True:
        m = min(owned, key=lambda m: (-len(owned[m] - reached), m))
        if not owned[m] - reached:
            break
        gain = len(owned[m] - reached)
        reached |= owned[m]
        expected.append((len(expected) + 1, m, gain, len(reached)))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_extract_changes_small_example(spark):
    schema = "id bigint, a string, b string, c int"
    old = [(1, "x", None, 1), (1, "x", None, 1), (2, None, "x", 1), (3, "é", "y", 3), (4, "gone", None, None), (6, "x", "y", 1)]
    new = [(1, "x", None, 1), (2, "x", None, 1), (3, "é", "Y", 4), (5, "come", None, None), (6, "x", "y", 1), (6, "x", "y", 1)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    both_ways = {("changed", 2, "a,b"), ("changed", 3, "b,c")}
    for first, second, gone, come in ((old, new, 4, 5), (new, old, 5, 4)):
        got = {(r.change, r.id, r.changed_columns) for r in extract_changes(first, second, "id").collect()}
        assert got == both_ways | {("removed", gone, None), ("added", come, None)}
    assert Counter(extract_changes(old, old.orderBy(F.rand()), "id").collect()) == Counter()
