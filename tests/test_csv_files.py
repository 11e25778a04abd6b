"""Quoted CSV read in parallel: records, headers and values survive any number of files and splits."""

from __future__ import annotations

import csv
import os
import random
from collections import Counter

import pytest

from parcelrank.operators.conform import prepare_lots
from parcelrank.operators.headers import header_plan
from parcelrank.sources.csv_files import CsvHeaderError, read_csv_table
from parcelrank.sources.tables import apply_null_tokens

# Made-up values with everything that CSV has to quote or must not alter.
VALUES = ["plain", None, " padded ", "comma, here", 'a "quoted" word', '"', '""', "two\nlines", "\n\n", "crlf\r\nhere", "tab\t", "\\", '\\"', "é§ß", "-", "x" * 300, "'", "#"]


def _write(folder: str, rows: list, header: list, files: int, line_end: str = "\n") -> str:
    path = os.path.join(folder, f"table-{files}.csv")
    os.makedirs(path)
    for i in range(files):
        with open(os.path.join(path, f"part-{i}.csv"), "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator=line_end)
            out.writerow(header)
            out.writerows(rows[i::files])
    return path


@pytest.fixture()
def tiny_splits(spark):
    """Spark cuts files into pieces of a few lines, as it does with large files on a cluster."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    yield lambda size: [spark.conf.set(k, size) for k in before]
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("files, split, line_end", [(1, 10**8, "\n"), (3, 10**8, "\r\n"), (1, 37, "\n"), (1, 700, "\n"), (4, 211, "\r\n")])
def test_every_value_survives(spark, tmp_folder, tiny_splits, files, split, line_end):
    rng = random.Random(split)
    rows = [[str(i), *rng.choices(VALUES, k=3)] for i in range(60)]
    path = _write(tmp_folder, rows, ["id", "a b", 'say "x"', "two\nlines"], files, line_end)
    tiny_splits(split)
    table = read_csv_table(spark, path)
    assert table.columns == ["id", "a b", 'say "x"', "two\nlines"]
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, rows))


def test_headers_that_differ_in_case(spark, tmp_folder):
    path = _write(tmp_folder, [["1", "2", "3", "10021", "99999", "60", None]], ["Borough", "BLOCK", "lot", "ZipCode", "zipcode", "UnitsRes", ""], 1)
    table = apply_null_tokens(read_csv_table(spark, path))
    assert [p[1:] for p in header_plan(table.columns)][3:5] == [("ZipCode", "zipcode", True), ("zipcode", "zipcode", False)]
    assert table.columns[-1] == "_c6"
    # The first of two columns whose names then collide counts.
    assert [(r.bbl, r.zipcode, r.unitsres) for r in prepare_lots(table).collect()] == [("1000020003", "10021", 60.0)]


def test_odd_files(spark, tmp_folder):
    path = os.path.join(tmp_folder, "odd.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('\ufeffa,b\n\n1\n2,3,4\n"",x\n5,"never closed\n6,7\n')
    got = {tuple(r) for r in read_csv_table(spark, path).collect()}
    assert {("1", None), ("2", "3"), (None, "x")} <= got and len(got) == 4
    with open(os.path.join(tmp_folder, "empty.csv"), "w"):
        pass
    with pytest.raises(CsvHeaderError):
        read_csv_table(spark, os.path.join(tmp_folder, "empty.csv"))
