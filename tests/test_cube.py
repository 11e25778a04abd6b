"""Subtotals of the whole city."""

from __future__ import annotations

from itertools import combinations

from parcelrank.operators.cube import DIMENSIONS, portfolio_cube


def test_a_manager_in_many_places_counts_once_in_each_subtotal(spark):
    # Made-up city: one manager is active in each of 3,000 ZIPs, a second one in every tenth.
    n = 3000
    lots = [(str(i), f"z{i}", float(i % 200)) for i in range(n)]
    contacts = [(str(i), t, "Everywhere LLC") for i in range(n) for t in ("Agent", None)] + [(str(i), "Agent", "Some LLC") for i in range(0, n, 10)]
    cube = portfolio_cube(
        spark.createDataFrame(contacts, "registrationid string, type string, managing_agent string"),
        spark.createDataFrame([(b, b) for b, _, _ in lots], "registrationid string, bbl string"),
        spark.createDataFrame(lots, "bbl string, zipcode string, unitsres double"),
        spark.createDataFrame([("0", 5), ("7", 2)], "bbl string, violation_count bigint"),
    )
    # Spark compares the structs of an array pair by pair, so a manager's places must not lie in one.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "collect_set" in line and "Aggregate [manager" in line]

    found: dict[tuple, tuple[set, set]] = {}
    place = {b: {"zipcode": z, "mid_sized": 25 <= u <= 120} for b, z, u in lots}
    for bbl, role, manager in contacts:
        values = {**place[bbl], "type": role}
        for subset in (s for k in range(4) for s in combinations(DIMENSIONS, k)):
            key = (",".join(subset), *(values[d] if d in subset else None for d in DIMENSIONS))
            buildings, managers = found.setdefault(key, (set(), set()))
            buildings.add(bbl)
            managers.add(manager)
    violations = {"0": 5, "7": 2}
    expected = {(*k, len(b), len(m), sum(violations.get(x, 0) for x in b)) for k, (b, m) in found.items()}
    assert {tuple(r) for r in cube.collect()} == expected
