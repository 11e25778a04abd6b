"""The month in which the violations of a manager's buildings changed most lastingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trend_breaks(links: DataFrame, violations_prepared: DataFrame) -> DataFrame:
    """One row per manager whose monthly violations are not all equal: when they changed, from what mean to what, how clearly.

    ``links`` has one row per manager and bbl. A cumulative-sum test compares the
    violations up to each month with an even spread over all months; the largest
    difference marks the break, the earliest one if several are equal. All
    managers share the months from the first to the last inspection of any building.
    """
    month = F.trunc(F.col("inspectiondate").cast("timestamp_ntz"), "month")
    found = violations_prepared.select("bbl", month.alias("month")).filter("month is not null")
    first, last = found.agg(F.min("month"), F.max("month")).first()
    counts = found.groupBy("bbl", "month").agg(F.count(F.lit(1)).alias("n"))
    if first is None or first == last:
        first = last = None
    per_month = links.select("manager", "bbl").join(counts, "bbl").groupBy("manager", "month").agg(F.sum("n").alias("n"))
    # A row for each month, also those without violations; a manager has no more rows than there are months.
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    managers = per_month.select("manager").distinct().select("manager", calendar.alias("month"))
    series = managers.join(per_month, ["manager", "month"], "left").na.fill(0, ["n"])

    whole, so_far = Window.partitionBy("manager"), Window.partitionBy("manager").orderBy("month")
    series = series.select(
        "manager",
        F.lead("month").over(so_far).alias("next_month"),
        F.row_number().over(so_far).alias("k"),
        F.sum("n").over(so_far).alias("sum_k"),
        F.count(F.lit(1)).over(whole).alias("months"),
        F.sum("n").over(whole).alias("total"),
        F.stddev_pop("n").over(whole).alias("spread"),
    )
    # In whole numbers, months times the difference, so that ties are exact.
    gap = F.abs(F.col("months") * F.col("sum_k") - F.col("k") * F.col("total"))
    best = series.filter("next_month is not null and spread > 0").groupBy("manager").agg(
        F.max_by(F.struct("*", gap.alias("gap")), F.struct(gap, -F.col("k"))).alias("b")
    )
    return best.select(
        "manager",
        F.col("b.next_month").alias("break_month"),
        (F.col("b.sum_k") / F.col("b.k")).alias("monthly_before"),
        ((F.col("b.total") - F.col("b.sum_k")) / (F.col("b.months") - F.col("b.k"))).alias("monthly_after"),
        (F.col("b.gap") / F.col("b.months") / (F.col("b.spread") * F.sqrt("b.months"))).alias("strength"),
    )
