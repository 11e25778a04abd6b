"""The order in which to contact managers, so that each next contact opens the most buildings not yet reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.functions import is_informative
from parcelrank.operators.lineage import materialize
from parcelrank.operators.ranking import add_position, with_offsets


def outreach_order(links: DataFrame) -> DataFrame:
    """position, manager, ``new_buildings`` and ``reached_buildings``; managers who add no building are left out.

    ``links`` has one row per manager and bbl; placeholder names are skipped. The
    next manager is always the one with the most unreached buildings, by name if
    several have as many. Picking one by one would take a job each. But a manager
    who comes first at every one of its unreached buildings keeps all of them
    until it is picked, so all such managers are settled in one round. As gains
    never rise, sorting by gain and name gives the order of the picks.
    """
    open_links, _ = materialize(links.filter(is_informative("manager")).select("manager", "bbl").distinct(), "open-links")
    picked = None
    while not open_links.isEmpty():
        gains = open_links.groupBy("manager").agg(F.count(F.lit(1)).alias("new_buildings"))
        rated = open_links.join(gains, "manager")
        # The smallest of (-gain, name) is the manager who comes first at a building.
        first = rated.groupBy("bbl").agg(F.min(F.struct(-F.col("new_buildings"), "manager", "new_buildings")).alias("first"))
        won = first.groupBy("first.manager", "first.new_buildings").agg(F.count(F.lit(1)).alias("won"))
        now, _ = materialize(won.filter("won = new_buildings").drop("won"), "picked")
        picked = now if picked is None else picked.unionByName(now)
        reached = open_links.join(now, "manager", "left_semi").select("bbl").distinct()
        open_links, _ = materialize(open_links.join(reached, "bbl", "left_anti"), "open-links")
    if picked is None:
        return links.sparkSession.createDataFrame([], "position int, manager string, new_buildings bigint, reached_buildings bigint")
    placed = add_position(picked, [F.col("new_buildings").desc(), F.col("manager")])
    # Running total over all rows: within blocks of positions, after the totals of the blocks before them.
    blocks, _ = materialize(placed.withColumn("_pid", F.floor(F.col("position") / 100_000)), "outreach-order")
    so_far = F.sum("new_buildings").over(Window.partitionBy("_pid").orderBy("position"))
    return with_offsets(blocks, F.col("new_buildings")).select(
        "position", "manager", "new_buildings", (F.col("_before") + so_far).alias("reached_buildings")
    )
