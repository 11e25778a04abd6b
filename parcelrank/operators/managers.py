"""Rolling the building detail up to one row per manager name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import is_informative, round_half_even
from parcelrank.operators.ranking import add_position

MANAGER_COLUMNS = (
    "manager",
    "mailing_address",
    "phone",
    "neighborhoods",
    "zip_codes",
    "buildings",
    "total_units",
    "avg_units",
    "violations",
    "mixed_use_count",
    "density_flag",
    "portfolio_flag",
    "multi_zip_flag",
    "notes",
)


def first_informative(value: str, order: str, placeholders=("nan", "none")) -> Column:
    """Aggregate: the value of the row with the lowest ``order`` whose value is informative, else ''.

    ``min_by`` is a partial (map-side) aggregate, so a large group is reduced
    on every partition before the shuffle.
    """
    key = F.when(is_informative(F.col(value), placeholders), F.col(order))
    return F.coalesce(F.min_by(F.col(value), key), F.lit(""))


def distinct_joined(c: str) -> Column:
    """Aggregate: distinct values sorted by code point, joined with ', '."""
    return F.array_join(F.array_sort(F.collect_set(F.col(c))), ", ")


def manager_summary(detail: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace-normalized manager name (unranked), and per value of ``by`` if given.

    Units, mean, violations and the mixed-use count run over detail rows,
    so repeated rows count each time; buildings are distinct keys.
    """
    order = cfg.contact_order_column
    g = detail.groupBy(*by, F.col("managing_agent_norm").alias("manager")).agg(
        first_informative("mailing_address", order, cfg.placeholder_words).alias("mailing_address"),
        first_informative("phone", order, cfg.placeholder_words).alias("phone"),
        distinct_joined("neighborhood").alias("neighborhoods"),
        F.collect_set(detail["zipcode"]).alias("_zips"),
        F.count_distinct("bbl").alias("buildings"),
        F.sum("unitsres").alias("total_units"),
        F.avg("unitsres").alias("_avg"),
        F.sum("violation_count").cast("bigint").alias("violations"),
        F.count_if(F.col("mixed_use_flag")).cast("bigint").alias("mixed_use_count"),
        F.bool_or("density_flag").alias("density_flag"),
    )
    return g.select(
        *by,
        "manager",
        "mailing_address",
        "phone",
        "neighborhoods",
        F.array_join(F.array_sort("_zips"), ", ").alias("zip_codes"),
        "buildings",
        "total_units",
        round_half_even(F.col("_avg"), 1).alias("avg_units"),
        "violations",
        "mixed_use_count",
        "density_flag",
        (F.col("buildings") >= cfg.portfolio_min_buildings).alias("portfolio_flag"),
        (F.size("_zips") >= cfg.multi_zip_min).alias("multi_zip_flag"),
        F.lit(cfg.manager_note()).alias("notes"),
    )


def size_order() -> list[Column]:
    """buildings desc, total_units desc, manager ascending (code point order)."""
    return [F.col("buildings").desc(), F.col("total_units").desc(), F.col("manager").asc()]


def rank_by_size(managers: DataFrame) -> DataFrame:
    """position 1.. by buildings desc, total_units desc, manager (code point order)."""
    ranked = add_position(managers, size_order())
    return ranked.select("position", *[c for c in ranked.columns if c != "position"])
