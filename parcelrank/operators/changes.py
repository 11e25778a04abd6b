"""What changed between two deliveries of one extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose record differs: added, removed, or changed with the names of the columns that differ.

    Text is compared exactly, and null equals only null. Records with the same key
    are copies of one record; their number plays no part. Only keys and digests
    of all records are shuffled; whole records are fetched where digests differ.
    """
    columns = [c for c in new.columns if c != key]

    def digests(table: DataFrame, name: str) -> DataFrame:
        # A hash skips nulls, so it also takes which columns are null.
        gaps = F.concat(*(F.isnull(F.col(c)).cast("int").cast("string") for c in columns))
        return table.groupBy(key).agg(F.min(F.xxhash64(gaps, *columns)).alias(name))

    both = digests(old, "old").join(digests(new, "new"), key, "full").filter("not old <=> new")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = both.select(key, change.alias("change"))

    def records(table: DataFrame, name: str) -> DataFrame:
        wanted = table.join(differing.filter("change = 'changed'").select(key), key, "left_semi")
        return wanted.groupBy(key).agg(F.min(F.struct(*columns)).alias(name))

    names = F.concat_ws(",", *(F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in columns))
    changed = records(old, "o").join(records(new, "n"), key).select(key, names.alias("changed_columns"))
    return differing.join(changed, key, "left").select(key, "change", "changed_columns")
