"""Priority scores (0-100) and tiers of managers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.operators.lineage import materialize
from parcelrank.operators.managers import manager_summary
from parcelrank.operators.ranking import add_position, position_within, with_offsets

SCORE_COLUMNS = ("violation_score", "revenue_score", "density_score", "total_score", "tier")


def score_order() -> list[Column]:
    """total_score, buildings, total_units descending, then manager (code point order)."""
    return [
        F.col("total_score").desc(),
        F.col("buildings").desc(),
        F.col("total_units").desc(),
        F.col("manager").asc(),
    ]


def violation_rate() -> Column:
    """Violations per distinct building; 0 when undefined."""
    return F.coalesce(F.try_divide(F.col("violations").cast("double"), F.col("buildings")), F.lit(0.0))


def rate_quantile(managers: DataFrame, q: float = 0.75) -> DataFrame:
    """One row: managers (count) and the ``q`` quantile of the violation rate (0 if none).

    With rates sorted r0..r(n-1) and h = q * (n - 1), the quantile is
    r[floor(h)] + (h - floor(h)) * (r[ceil(h)] - r[floor(h)]). Equal rates are
    counted first; the distinct ones are sorted across partitions, and running
    totals of their counts show which rates hold the two ranks.
    """
    rates = managers.groupBy(violation_rate().alias("rate")).agg(F.count(F.lit(1)).alias("n"))
    saved, _ = materialize(rates.orderBy("rate").withColumn("_pid", F.spark_partition_id()), "rates")
    n = saved.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    h = q * max(n - 1, 0)
    up_to = F.col("_before") + F.sum("n").over(Window.partitionBy("_pid").orderBy("rate"))
    ranked = with_offsets(saved, F.col("n")).withColumn("up_to", up_to)
    low, high = (F.min(F.when(F.col("up_to") > k, F.col("rate"))) for k in (math.floor(h), math.ceil(h)))
    return ranked.agg(low.alias("low"), high.alias("high")).select(
        F.lit(n).cast("bigint").alias("managers"),
        F.coalesce(F.col("low") + F.lit(h - math.floor(h)) * (F.col("high") - F.col("low")), F.lit(0.0)).alias("p75"),
    )


def quantile_value(managers: DataFrame, q: float = 0.75) -> float:
    return float(rate_quantile(managers, q).first()["p75"])


def portfolio_points(cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    return F.when(F.col("buildings") >= cfg.portfolio_min_buildings, cfg.portfolio_buildings_points).otherwise(
        0
    ) + F.when(F.col("total_units") >= cfg.portfolio_units_min, cfg.portfolio_units_points).otherwise(0)


def score_managers(managers: DataFrame, p: float | Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add violation, revenue and density points, the capped total and the tier.

    ``p`` is the violation-rate quantile; a rate equal to it scores, and
    nobody scores when it is 0.
    """
    p = p if isinstance(p, Column) else F.lit(float(p))
    rate = violation_rate()
    vs = F.when((p > 0) & (rate >= p), cfg.violation_points).otherwise(0)
    rs = F.when(
        F.col("avg_units").between(cfg.revenue_avg_min, cfg.revenue_avg_max), cfg.revenue_avg_points
    ).otherwise(0) + F.when(F.col("mixed_use_count") > 0, cfg.mixed_use_points).otherwise(0)
    ds = F.when(F.col("density_flag"), cfg.density_points).otherwise(0)
    out = managers.withColumns(
        {
            "violation_score": vs.cast("int"),
            "revenue_score": rs.cast("int"),
            "density_score": ds.cast("int"),
        }
    )
    total = F.least(
        portfolio_points(cfg) + F.col("violation_score") + F.col("revenue_score") + F.col("density_score"),
        F.lit(cfg.score_cap),
    ).cast("int")
    out = out.withColumn("total_score", total)
    return out.withColumn("tier", tier_of(F.col("total_score"), cfg))


def tier_of(score: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    return F.when(score >= cfg.tier_a_min, "A").when(score >= cfg.tier_b_min, "B").otherwise("C")


def rank_by_score(scored: DataFrame) -> DataFrame:
    """position 1.. by total_score, buildings, total_units (desc), then manager."""
    ranked = add_position(scored.drop("position"), score_order())
    return ranked.select("position", *[c for c in ranked.columns if c != "position"])


def rate_quantile_within(managers: DataFrame, by: tuple[str, ...], q: float = 0.75) -> DataFrame:
    """(*by, p75): :func:`rate_quantile` for every value of ``by`` at once."""
    rates = position_within(managers.select(*by, violation_rate().alias("rate")), by, [F.col("rate")])
    # The rank between whose neighbours the quantile lies, counted from 0.
    rank = rates.groupBy(*by).agg((q * (F.count(F.lit(1)) - 1)).alias("rank"))
    near = rates.join(rank, list(by)).filter(F.abs(F.col("position") - 1 - F.col("rank")) < 1)
    ends = near.groupBy(*by, "rank").agg(F.min("rate").alias("low"), F.max("rate").alias("high"))
    return ends.select(*by, (F.col("low") + F.col("rank") % 1 * (F.col("high") - F.col("low"))).alias("p75"))


def scores_within(detail: DataFrame, by: tuple[str, ...], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Managers scored, tiered and ranked apart for every value of ``by``, as if it were a run of its own.

    ``detail`` holds the building rows of all values, with their own density flags.
    """
    managers, _ = materialize(manager_summary(detail, cfg, by), "managers-within")
    limits = rate_quantile_within(managers, by, cfg.violation_quantile)
    scored = score_managers(managers.join(limits, list(by)), F.col("p75"), cfg).drop("p75")
    return position_within(scored, by, score_order())
