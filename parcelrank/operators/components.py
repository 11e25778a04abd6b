"""Connected networks of managers that share buildings.

Managers are nodes; managers with rows on the same building are linked.
Each building contributes a *star* (every manager of the building linked to
the building's smallest manager name), never all pairs, so a building with
many managers adds a number of edges linear in its managers.

Components are found with the alternating Large-Star / Small-Star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few aggregates and joins over the edge list, the number of
rounds grows with the logarithm of the component size, and the edge list
only shrinks towards a forest of stars centred on each component's smallest
node. Each round's edges are checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.operators.lineage import materialize
from parcelrank.sources.files import remove_own_dir


def _both(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both(edges)
    mins = d.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = d.filter(F.col("dst") > F.col("src")).join(mins, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both(edges).filter(F.col("dst") < F.col("src"))
    mins = d.groupBy("src").agg(F.min("dst").alias("m"))
    moved = d.join(mins, "src").select(F.col("dst").alias("a"), F.col("m").alias("b")).filter(F.col("a") != F.col("b"))
    centre = mins.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge points from a node to a centre; centres and single parents only."""
    parents = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if parents.filter(F.col("n") > 1).limit(1).count() > 0:
        return False
    centres_as_children = edges.select(F.col("b").alias("a")).join(edges.select("a"), "a", "left_semi")
    return centres_as_children.limit(1).count() == 0


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node of the node's connected component.

    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b`` (undirected).
    """
    spark = edges.sparkSession
    e, path = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct(),
        "components",
    )
    while not _is_star_forest(e):
        half, half_path = materialize(_large_star(e), "components")
        e_next, next_path = materialize(_small_star(half), "components")
        remove_own_dir(spark, half_path)
        remove_own_dir(spark, path)
        e, path = e_next, next_path
    return nodes.join(e.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce(F.col("b"), F.col("node")).alias("label")
    )


def linked_manager_groups(detail: DataFrame) -> DataFrame:
    """Per manager: the smallest manager name of its network and the network's size."""
    pairs = detail.select(F.col("managing_agent_norm").alias("manager"), "bbl").distinct()
    hubs = pairs.groupBy("bbl").agg(F.min("manager").alias("hub"))
    edges = pairs.join(hubs, "bbl").select(F.col("manager").alias("a"), F.col("hub").alias("b"))
    nodes = pairs.select(F.col("manager").alias("node")).distinct()
    labels = component_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("manager"), F.col("label").alias("group_manager"), "group_size"
    )
