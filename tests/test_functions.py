"""Column rules: fixed cases, randomized comparison with plain-Python rules, and laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import rules as R
from parcelrank.functions import (
    canonical_key,
    clean_text,
    clean_zip,
    is_code,
    key_from_parts,
    normalize_name,
    round_half_even,
    to_number,
    zero_fill,
)

ZIP_CASES = [
    ("10021.0", "10021"),
    (" 501 ", "00501"),
    ("10021.0 ", "10021.0"),
    ("10021-1234", "10021-1234"),
    ("-12", "-0012"),
    ("NONE", "00000"),
    (None, "00000"),
]
KEY_CASES = [
    (" 1001230045.0 ", "1001230045"),
    ("1-00123-0045", "1001230045"),
    ("BBL 1001230045", "1001230045"),
    ("123", "0000000123"),
    ("1001230045.00", None),
    ("1.001230045E9", None),
    ("1.0123E9", "0000101239"),
    ("abc", None),
    ("0", None),
    (None, None),
]
PARTS_CASES = [
    (("1", "123", "45"), "1001230045"),
    (("1.0", "123.0", "45.0"), "1001230045"),
    (("MN", "123", "45"), "0001230045"),
    (("1", None, "45"), "0001000045"),
    (("1", "123456", "45"), None),
]
ROUND_CASES = [(40.25, 40.2), (39.95, 40.0), (100.05, 100.0)]
NUMBER_CASES = [
    ("60.5", 60.5),
    ("60.0", 60.0),
    (" 25 ", 25.0),
    (".5", 0.5),
    ("1e2", 100.0),
    ("abc", None),
    ("12 units", None),
    ("inf", None),
    ("0x1p5", None),
    ("25d", None),
    (None, None),
]


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_zip_cases(spark):
    got = _one(spark, clean_zip("v"), [v for v, _ in ZIP_CASES])
    assert got == [e for _, e in ZIP_CASES]


def test_canonical_key_cases(spark):
    got = _one(spark, canonical_key("v"), [v for v, _ in KEY_CASES])
    assert got == [e for _, e in KEY_CASES]


def test_key_from_parts_cases(spark):
    df = spark.createDataFrame([p for p, _ in PARTS_CASES], "b string, bl string, lo string")
    got = [r[0] for r in df.select(key_from_parts("b", "bl", "lo")).collect()]
    assert got == [e for _, e in PARTS_CASES]


def test_round_half_even_cases(spark):
    got = _one(spark, round_half_even("v", 1), [v for v, _ in ROUND_CASES], "v double")
    assert got == [e for _, e in ROUND_CASES]


def test_to_number_cases(spark):
    got = _one(spark, to_number("v"), [v for v, _ in NUMBER_CASES])
    assert got == [e for _, e in NUMBER_CASES]


def test_text_cases(spark):
    # Names with tabs, no-break spaces and doubled spaces, made up for the test.
    vals = [None, " ACME  MGMT\t", "none", " Bay  Co ", "   ", "Acme Mgmt"]
    assert _one(spark, clean_text("v"), vals) == ["nan", "ACME  MGMT", "none", "Bay  Co", "", "Acme Mgmt"]
    assert _one(spark, normalize_name("v"), vals) == ["nan", "ACME MGMT", "none", "Bay Co", "", "Acme Mgmt"]


def test_mixed_use_cases(spark):
    vals = [" 04", "04", "4", "4.0", "004", None]
    assert _one(spark, is_code("v", "04"), vals) == [True, True, False, False, False, False]


@pytest.fixture(scope="module")
def random_rows():
    rng = random.Random(11)
    alphabet = list("0123456789") * 4 + list(" .-+eE\tabN\n x ")

    def one():
        if rng.random() < 0.05:
            return None
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))

    return [(one(), one(), one()) for _ in range(5000)]


def test_rules_match_plain_python(spark, random_rows):
    df = spark.createDataFrame(random_rows, "a string, b string, c string")
    out = df.select(
        "a",
        "b",
        "c",
        canonical_key("a").alias("ck"),
        key_from_parts("a", "b", "c").alias("kp"),
        clean_zip("a").alias("cz"),
        to_number("a").alias("tn"),
        clean_text("a").alias("ct"),
        normalize_name("a").alias("nn"),
        zero_fill("a", 5).alias("zf"),
    ).collect()
    for r in out:
        assert r.ck == R.canonical_key(r.a), r
        assert r.kp == R.key_from_parts(r.a, r.b, r.c), r
        assert r.cz == R.clean_zip(r.a), r
        assert r.tn == R.to_number(r.a), r
        assert r.ct == R.clean_text(r.a), r
        assert r.nn == R.normalize_name(r.a), r
        assert r.zf == (None if r.a is None else r.a.zfill(5)), r


def test_laws(spark, random_rows):
    df = spark.createDataFrame(random_rows, "a string, b string, c string")
    out = df.select(
        canonical_key("a").alias("k"),
        canonical_key(canonical_key("a")).alias("kk"),
        normalize_name("a").alias("n"),
        normalize_name(normalize_name("a")).alias("nn"),
        clean_zip("a").alias("z"),
    ).collect()
    for r in out:
        assert r.k == r.kk
        assert r.k is None or (len(r.k) == 10 and r.k.isdigit())
        assert r.n == r.nn
        assert "  " not in r.n and r.n == r.n.strip()
        assert r.z is not None and len(r.z) >= 5


def test_file_digests_match_hashlib(spark, small_dir, tmp_folder):
    import hashlib
    import os
    import shutil

    from parcelrank.sources.manifest import file_digest, file_digests

    path = os.path.join(small_dir, "lots.parquet")
    with open(path, "rb") as f:
        want = hashlib.sha256(f.read()).hexdigest()
    assert file_digest(spark, path).first()["sha256"] == want

    folder = os.path.join(tmp_folder, "parts")
    os.makedirs(folder)
    shutil.copy(path, os.path.join(folder, "a.parquet"))
    shutil.copy(os.path.join(small_dir, "contacts.parquet"), os.path.join(folder, "b.parquet"))
    per_file = {os.path.basename(r.path): r.sha for r in file_digests(spark, folder, chunk_bytes=100).collect()}
    with open(os.path.join(folder, "b.parquet"), "rb") as f:
        assert per_file == {"a.parquet": want, "b.parquet": hashlib.sha256(f.read()).hexdigest()}
    lines = "\n".join(sorted(f"{n}:{h}" for n, h in per_file.items()))
    assert file_digest(spark, folder).first()["sha256"] == hashlib.sha256(lines.encode()).hexdigest()
