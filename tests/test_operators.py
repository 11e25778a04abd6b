"""Ranking, estimates, networks and plan shape, checked against brute force on rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelrank.operators.components import component_labels, linked_manager_groups
from parcelrank.operators.ranking import add_position, top_k_per_group
from parcelrank.operators.regions import load_regions
from parcelrank.operators.scoring import rate_quantile
from parcelrank.plans import catalog
from parcelrank.plans.job import ScoringJob


def test_add_position_is_a_dense_total_order(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 5), f"m{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, name string").repartition(7)
    got = add_position(df, [F.col("score").desc(), F.col("name")]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.position, r.score, r.name) for r in got) == [(i + 1, s, n) for i, (s, n) in enumerate(want)]


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(9)
    # One hot group holds most rows.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 9)}", rng.randint(0, 50), f"x{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 10, salt_on="k").collect()
    want = {}
    for g, v, k in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        want.setdefault(g, [])
        if len(want[g]) < 10:
            want[g].append(k)
    assert {g: [r.k for r in sorted((r for r in got if r.g == g), key=lambda r: r["rank"])] for g in want} == want


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(400)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    # A long chain, the worst case for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    nodes += [f"c{i:03d}" for i in range(61)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = component_labels(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    ).collect()
    assert {r.node: r.label for r in got} == want


def test_linked_groups_brute_force(spark, odd_dir):
    detail = ScoringJob(spark, odd_dir).detail
    pairs = detail.select("managing_agent_norm", "bbl").distinct().collect()
    by_bbl = {}
    for m, b in pairs:
        by_bbl.setdefault(b, set()).add(m)
    parent = {m: m for m, _ in pairs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for ms in by_bbl.values():
        ms = sorted(ms)
        for m in ms[1:]:
            ra, rb = find(ms[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for m in parent:
        comp.setdefault(find(m), []).append(m)
    want = {m: (min(c), len(c)) for c in comp.values() for m in c}
    got = {r.manager: (r.group_manager, r.group_size) for r in linked_manager_groups(detail).collect()}
    assert got == want


def test_quantile_examples(spark):
    four = spark.createDataFrame([(0, 1), (1, 1), (2, 1), (10, 1)], "violations long, buildings long")
    assert rate_quantile(four).first()["p75"] == 4.0
    five = spark.createDataFrame([(0, 1), (0, 1), (2, 5), (4, 3), (3, 1)], "violations long, buildings long")
    assert rate_quantile(five).first()["p75"] == 4 / 3
    none = spark.createDataFrame([], "violations long, buildings long")
    assert tuple(rate_quantile(none).first()) == (0, 0.0)


def test_quantile_of_many_equal_rates(spark, small_dir):
    ties = spark.createDataFrame([(2, 1)] * 7 + [(0, 0), (9, 3)], "violations long, buildings long")
    assert tuple(rate_quantile(ties).first()) == (9, 2.0)
    managers = ScoringJob(spark, small_dir).managers_unranked
    rates = [r.violations / r.buildings for r in managers.collect()]
    n, p75 = rate_quantile(managers).first()
    assert n == len(rates) and p75 == pytest.approx(np.quantile(rates, 0.75))


def test_long_neighborhood_list(spark):
    """A made-up list of 20,000 ZIPs in which every ZIP is listed twice."""
    rows = [(f"{i:05d}", f"{name} {i % 7}") for name in ("first", "second") for i in range(20_000)]
    regions = load_regions(spark.createDataFrame(rows, "zipcode string, name string"))
    zips = spark.createDataFrame([("00008",), ("19999",), ("20000",), (None,)], "zipcode string")
    assert {r.zipcode: r.neighborhood for r in regions.attach(zips).collect()} == {
        "00008": "first 1", "19999": "first 0", "20000": None, None: None,
    }
    assert regions.note().startswith("first 0: 00000, 00007")


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in catalog.manager_scores(spark, small_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_filter_lots_before_joins(spark, small_dir):
    job = ScoringJob(spark, small_dir)
    detail = job.detail_unchecked
    assert "BatchEvalPython" not in _plan(detail) and "ArrowEvalPython" not in _plan(detail)
    # The detail reads the saved joined rows: its only join is the density join-back.
    assert detail._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    # Parcels meet the ZIP list before anything else: that join is inside the others and has none inside it.
    lines = job.matched._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [(line.index("Join "), "_region_zip" in line) for line in lines if "Join " in line]
    at = [zips for _, zips in joins].index(True)
    assert joins[at][0] > joins[0][0]
    assert at + 1 == len(joins) or joins[at + 1][0] <= joins[at][0]
    scan = job.violation_counts._jdf.queryExecution().executedPlan().toString()
    assert "novdescription" not in scan


def test_portfolio_history_small_example(spark):
    import datetime as dt

    from parcelrank.operators.history import portfolio_history
    from parcelrank.operators.regions import default_regions

    # Made-up rows: ACME reaches P1 (filed 2020, re-filed 2022) and P2 (2022); P3 is outside the
    # target ZIPs; the contact without a registration id reaches P2 through a filing without an id.
    contacts = spark.createDataFrame(
        [("R1", "ACME"), ("R1", "ACME"), ("R2", "ACME"), (None, "NOID")], "registrationid string, managing_agent string"
    )
    d = dt.datetime
    filings = spark.createDataFrame(
        [
            ("R1", "1000010001", d(2020, 5, 1)),
            ("R1", "1000010001", d(2022, 1, 3)),
            ("R2", "1000020002", d(2022, 7, 9)),
            ("R1", "1000030003", d(2021, 2, 2)),
            (None, "1000020002", d(2023, 3, 4)),
            (None, "1000010001", None),
        ],
        "registrationid string, bbl string, lastregistrationdate timestamp",
    )
    lots = spark.createDataFrame(
        [("1000010001", "10021", 30.0), ("1000020002", "10028", 50.0), ("1000030003", "99999", 30.0)],
        "bbl string, zipcode string, unitsres double",
    )
    got = {tuple(r) for r in portfolio_history(contacts, filings, lots, default_regions(spark)).collect()}
    assert got == {
        ("ACME", 2020, 1, 1),
        ("ACME", 2021, 1, 0),
        ("ACME", 2022, 2, 1),
        ("ACME", 2023, 2, 0),
        ("NOID", 2023, 1, 1),
    }
