"""Registration gaps on filings worked out by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from parcelrank.operators.coverage import coverage_gaps, violations_in_gaps


def test_gaps_and_their_violations(spark):
    def day(month: int) -> datetime:
        return datetime(2024, month, 1)

    filings = [
        ("touching", day(1), day(3)), ("touching", day(3), day(12)), ("touching", day(12), datetime(2026, 1, 1)),
        ("broken", day(1), day(3)), ("broken", day(1), day(3)), ("broken", day(2), day(4)), ("broken", day(6), day(8)),
        ("inside", day(1), day(9)), ("inside", day(2), day(3)),
        ("unusable", day(5), day(5)), ("unusable", day(5), None), ("unusable", None, day(5)),
        ("resumes later", day(1), day(2)), ("resumes later", datetime(2025, 2, 1), datetime(2026, 2, 1)),
    ]
    found = [("broken", day(4)), ("broken", day(4)), ("broken", day(6)), ("broken", None), ("broken", datetime(2025, 1, 1)), ("inside", day(10))]
    moment = F.lit("2025-01-01").cast("timestamp_ntz")
    gaps = coverage_gaps(
        spark.createDataFrame(filings, "bbl string, lastregistrationdate timestamp_ntz, registrationenddate timestamp_ntz"), moment
    )
    rows = violations_in_gaps(gaps, spark.createDataFrame(found, "bbl string, inspectiondate timestamp_ntz"), moment).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("broken", day(4), day(6), 2),
        ("broken", day(8), None, 0),
        ("inside", day(9), None, 1),
        ("resumes later", day(2), None, 0),
    ]
