"""Ranking helpers that never move a whole table into one task.

``add_position`` numbers rows 1..n in a total order. A window without
``partitionBy`` would sort everything in a single task; instead the table is
range-partitioned and sorted by Spark, checkpointed to the shared checkpoint
folder (so both passes below see identical partitions, even after an executor
loss), and each row's position is its partition's offset plus its index
inside the partition. The offsets are a small table, joined by partition.

``top_k_per_group`` keeps the first k rows of each group in two steps: the
group is first split into salted sub-groups that each keep their own top k,
then the survivors are ranked per group, so a hot group is never sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.operators.lineage import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_offsets(saved: DataFrame, size: Column) -> DataFrame:
    """Add ``_before``: the total ``size`` of all partitions (``_pid``) before the row's own."""
    sizes = saved.groupBy("_pid").agg(F.sum(size).alias("_size"))
    up_to = F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per written partition: always small enough to broadcast.
    offsets = F.broadcast(sizes.select("_pid", (up_to - F.col("_size")).alias("_before")))
    return saved.join(offsets, "_pid").select(*saved.columns, "_before")


def add_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The sorted rows are written once, with their partition index and their
    monotonically increasing id (whose low bits count rows within the
    partition), to a fresh folder under the shared checkpoint directory. The
    saved ids fix every row's place, so the per-partition counts and the
    positions read back consistently even if tasks are retried.
    """
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    saved, _ = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    numbered = with_offsets(saved, F.lit(1)).withColumn(name, (F.col("_before") + local + 1).cast("int"))
    return numbered.drop("_pid", "_mid", "_before")


def position_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each value of ``by``, following ``order``.

    All groups are placed in one sort across partitions, so a group of any size
    is no task of its own; its rows then count from its first place.
    """
    placed = add_position(df, [*(F.col(c) for c in by), *order], "_place")
    first = placed.groupBy(*by).agg(F.min("_place").alias("_first"))
    return placed.join(first, list(by)).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 64,
    salt_on: str | None = None,
) -> DataFrame:
    """First ``k`` rows of each group by ``order`` (a total order), with ranks 1..k."""
    salt_col = F.col(salt_on) if salt_on else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)
