"""Scores of every ZIP, and manager names that probably mean the same company."""

from __future__ import annotations

import random

from parcelrank.operators.expansion import zip_expansion
from parcelrank.operators.regions import load_regions
from parcelrank.operators.similar_names import possible_pairs, similar_names
from parcelrank.plans.job import ScoringJob


def test_a_zip_scores_as_if_it_were_the_only_target(spark, odd_dir):
    job = ScoringJob(spark, odd_dir)
    rows = zip_expansion(job.contacts, job.registrations, job.lots, job.violation_counts, job.regions)
    zips = {r.zipcode: r for r in rows.collect()}
    assert {z for z, r in zips.items() if r.is_target} <= {r.zipcode for r in job.regions.table.collect()}
    for z in sorted(zips, key=lambda z: -zips[z].managers)[:2]:
        only = load_regions(spark.createDataFrame([(z, "it")], "zipcode string, name string"))
        scores = ScoringJob(spark, odd_dir, regions=only).scores.collect()
        best = min(scores, key=lambda r: r.position)
        tiers = [sum(r.tier == t for r in scores) for t in "ABC"]
        assert [zips[z].tier_a, zips[z].tier_b, zips[z].tier_c] == tiers
        assert (zips[z].managers, zips[z].best_manager, zips[z].best_score) == (len(scores), best.manager, best.total_score)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    # Made-up company names with a shared ending, mistyped at random; some are longer than the limit for deletions.
    rng = random.Random(2)
    names = ["12 Elm LLC", "14 Elm LLC", "12 elm LLC", "12 ELM LLCC", "Short Co", "short co", "Élan Homes", "élan homes", "elan homes", "nan", ""]
    for n in (5, 12, 40, 47, 48, 49, 50, 90):
        for _ in range(3):
            name = "".join(rng.choices("abcdeé 1", k=n)).strip() + " management llc"
            names += [name, name.upper()]
            for _ in range(4):
                changed = list(name)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(changed))
                    changed[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "Y"])
                names.append("".join(changed))
    names = [" ".join(n.split()) for n in names]
    contacts = [(n, rng.choice([None, "1", "2", "3", "4"])) for n in names * 2]
    got = {tuple(r) for r in similar_names(spark.createDataFrame(contacts, "managing_agent string, registrationid string")).collect()}

    expected = set()
    for a in set(names):
        for b in set(names):
            x, y = a.lower(), b.lower()
            same_digits = [c for c in x if c in "0123456789"] == [c for c in y if c in "0123456789"]
            if a < b and min(len(x), len(y)) >= 10 and same_digits and _edits(x, y) <= 2:
                ra, rb = ({r for n, r in contacts if n == name and r} for name in (a, b))
                expected.add((a, b, _edits(x, y), len(ra), len(rb), len(ra | rb)))
    assert got == expected and len(expected) > 60


def test_keys_of_names_are_not_broadcast(spark):
    # Few names, made up for the test, are small enough for a broadcast; their keys are not.
    names = spark.createDataFrame([(1, "elm street homes"), (2, "elm street home"), (3, "oak street homes"), (4, "x" * 70)], "id bigint, lower string")
    pairs = possible_pairs(names)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert (1, 2) in {tuple(r) for r in pairs.collect()}
