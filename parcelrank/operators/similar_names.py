"""Manager names that probably mean the same company but differ in case or by typing errors.

Two names within two edits have a text in common that is left when at most two
characters are deleted from each. Every name therefore lists what is left of it
after each such deletion, and names meet on equal remainders. Unlike shared
words or endings, such as "management llc", a remainder is rare, so no group of
names is compared pair by pair. Long names have too many remainders; they are
cut into three parts, one of which two edits leave whole, at most two places
from where it was. Spark's edit distance then checks every pair that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrank.functions.text import collapse_ws
from parcelrank.operators.lineage import materialize

EDITS = 2
MIN_LENGTH = 10
LONG = 64
NAMES_PER_TASK = 2000


def remainders(name: str) -> Column:
    """All texts left of a name after deleting none, one or two of its characters."""
    size = F.length(name)

    def without(i: Column, j: Column) -> Column:
        """The name without its characters ``i`` < ``j``, counted from 1."""
        return F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, j - i - 1), F.substring(name, j + 1, size))

    # A first place of 0 deletes the second one only, and places 0 and size + 1 delete nothing.
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), size),
            lambda i: F.transform(
                F.sequence(i + 1, F.when(i == 0, size + 1).otherwise(F.greatest(size, i + 1))),
                lambda j: F.when(i == 0, F.concat(F.substring(name, 1, j - 1), F.substring(name, j + 1, size))).otherwise(without(i, j)),
            ),
        )
    )


def parts(name: str, own: bool) -> Column:
    """Keys of a name's three parts; with ``own`` false, of all places where another name's part may lie in it."""
    size = F.length(name)

    def keys(other: Column) -> Column:
        third = F.floor(other / 3).cast("int")
        shifts = F.array(F.lit(0)) if own else F.sequence(F.lit(-EDITS), F.lit(EDITS))
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(2)),
                lambda k: F.transform(
                    shifts, lambda s: F.concat_ws(" ", other, k, F.substring(name, F.greatest(k * third + s, F.lit(0)) + 1, third))
                ),
            )
        )

    return keys(size) if own else F.flatten(F.transform(F.sequence(size - EDITS, size + EDITS), keys))


def possible_pairs(spelled: DataFrame) -> DataFrame:
    """(``id``, ``other``), ``id`` < ``other``, of all spellings in ``lower`` that may be within two edits.

    A name has hundreds of keys, which Spark does not foresee from the size of
    the names. So the joins on keys ask for a sort-merge join: a broadcast would
    bring all keys to the driver.
    """
    digits = F.regexp_replace("lower", "[^0-9]", "")

    def keyed(where: Column, keys: Column) -> DataFrame:
        rows = spelled.filter(where).select("id", digits.alias("digits"), F.explode(F.array_distinct(keys)).alias("key"))
        return rows.select("id", F.xxhash64("key", "digits").alias("key"))

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("id", "other")
        return left.hint("merge").join(right.hint("merge"), "key").filter("id <> other").select("id", "other")

    short, _ = materialize(keyed(F.length("lower") <= LONG + EDITS, remainders("lower")), "name-keys")
    long = F.length("lower") > LONG
    pairs = met(short, short).filter("id < other").unionByName(met(keyed(long, parts("lower", True)), keyed(long, parts("lower", False))))
    return pairs.select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()


def similar_names(contacts_prepared: DataFrame) -> DataFrame:
    """Every pair of manager names of at least ten characters that differ by at most two edits once in lower case.

    Their digits must be the same, as '12 Elm LLC' and '14 Elm LLC' are two
    companies. Each pair comes with the registrations of both names, alone and together.
    """
    held = contacts_prepared.select(collapse_ws(F.col("managing_agent")).alias("manager"), "registrationid").distinct()
    names = held.groupBy("manager").agg(F.count("registrationid").alias("registrations"))
    names = names.withColumn("lower", F.lower("manager")).filter(F.length("lower") >= MIN_LENGTH)
    names, _ = materialize(names, "manager-names")
    # Dealt out by number of names: the files of so small a table would leave all their keys to a few tasks.
    tasks = names.count() // NAMES_PER_TASK + 1
    spelled = names.select("lower").distinct().withColumn("id", F.monotonically_increasing_id())
    spelled, _ = materialize(spelled, "spellings")
    met, _ = materialize(possible_pairs(spelled.repartition(tasks)), "possible-pairs")
    left = spelled.withColumnRenamed("lower", "lower_a")
    right = spelled.select(F.col("lower").alias("lower_b"), F.col("id").alias("other"))
    near = met.join(left, "id").join(right, "other").select("lower_a", "lower_b", F.levenshtein("lower_a", "lower_b", EDITS).alias("edits"))
    near = near.filter("edits >= 0")
    # Names that differ in case only share their spelling.
    near = near.unionByName(near.select(F.col("lower_b").alias("lower_a"), F.col("lower_a").alias("lower_b"), "edits")).unionByName(
        spelled.select(F.col("lower").alias("lower_a"), F.col("lower").alias("lower_b"), F.lit(0).alias("edits"))
    )
    a, b = (names.select(*(F.col(c).alias(f"{c}_{side}") for c in names.columns)) for side in "ab")
    pairs, _ = materialize(near.join(a, "lower_a").join(b, "lower_b").filter("manager_a < manager_b").drop("lower_a", "lower_b"), "similar-names")

    held = held.filter("registrationid is not null")
    both = pairs.select("manager_a", "manager_b").join(held.withColumnRenamed("manager", "manager_a"), "manager_a")
    both = both.join(held.withColumnRenamed("manager", "manager_b"), ["manager_b", "registrationid"])
    both = both.groupBy("manager_a", "manager_b").agg(F.count(F.lit(1)).alias("shared"))
    together = F.col("registrations_a") + F.col("registrations_b") - F.coalesce("shared", F.lit(0))
    return pairs.join(both, ["manager_a", "manager_b"], "left").select(
        "manager_a", "manager_b", "edits", "registrations_a", "registrations_b", together.alias("registrations_together")
    )
