"""Near-duplicate groups by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles. The sketch of a set has
``BINS`` coordinates. In each round every shingle is hashed to a bin and a
value; a bin keeps the smallest value of the first round that reached it. The
last ``BINS`` rounds put every shingle into one named bin each, so all
coordinates are filled even for a single shingle, and the share of equal
coordinates estimates the Jaccard similarity as sharply as independent minhashes
do (Dahlgaard, Knudsen, Thorup, "Fast Similarity Sketching", FOCS 2017).

Sketches are cut into bands; sets that agree on a band are candidates. With 32
bands of 4 coordinates, a pair of similarity 0.8 is missed with probability
5e-8. Every link is confirmed on the full shingle sets.

Pairs within a bucket are never all compared. Each member is compared with the
bucket's most central member, the centre. Write X for the symmetric difference
of a set and its centre. The symmetric difference of two members u and m is that
of X(u) and X(m). If u is not similar enough to the centre, and X(u) and X(m)
have nothing in common, then m is even further from u than the centre is. So a
member that missed its centre can only be linked with members that differ from
the centre in at least one of the same shingles, and only those are compared.
Two similar sets differ in so few shingles that the first common element of X(u)
and X(m), in any fixed order, comes early in both; the rest need not be matched.
The order starts with the rarest differences, so passages that many unrelated
texts share bring few of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import WordHashes, blocks, mix
from parcelrank.operators.components import component_labels
from parcelrank.operators.lineage import materialize, numbered_rows

BANDS, BAND_ROWS = 32, 4
BINS = BANDS * BAND_ROWS
STEP = np.uint64(0x9E3779B97F4A7C15)
UNFILLED = np.uint64(2**64 - 1)
NODE = "struct<no_id: boolean, id: bigint, row: bigint>"  # sorts by id, null ids last, and tells rows with the same id apart


def shingles(text: str | None, k: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's k-word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. A text of
    fewer than k words is one shingle; a text without words has none.
    """
    words = hashes.of((text or "").encode().lower().split())
    if not len(words):
        return words
    k = min(k, len(words))
    out = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        out = mix(out * STEP + words[i : len(words) - k + 1 + i])
    return np.unique(out)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per non-empty shingle set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    out = np.full((len(sets), BINS), UNFILLED)
    flat = out.reshape(-1)
    for r in range(2 * BINS):
        h = mix(items + np.uint64((r + 1) * int(STEP) % 2**64))
        bins = (h % np.uint64(BINS)).astype(np.int64) if r < BINS else r - BINS
        np.minimum.at(flat, owner * BINS + bins, (np.uint64(r) << np.uint64(55)) | (h >> np.uint64(9)))
        open_ = (out == UNFILLED).any(axis=1)
        if not open_.any():
            break
        stay = open_[owner]
        owner, items = owner[stay], items[stay]
    return out


def _sketch_rows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in blocks(batches):
            sets = [shingles(t, k, hashes) for t in b.column("text").to_pylist()]
            n = np.array([len(s) for s in sets])
            full = np.flatnonzero(n)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            content = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                sig = sketches([sets[i] for i in full]).reshape(len(full), BANDS, BAND_ROWS)
                key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS))
                for i in range(BAND_ROWS):
                    key = mix(key * STEP + sig[:, :, i])
                bands[full] = key
                for i in full:
                    content[i] = sets[i].sum(), mix(sets[i]).sum()
            yield pa.record_batch(
                [
                    b.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(content[:, 0].view(np.int64)),
                    pa.array(content[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)),
                        pa.array(bands.reshape(-1).view(np.int64)),
                    ),
                ],
                ["id", "n_shingles", "c0", "c1", "bands"],
            )

    return run


def _set_rows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in blocks(batches):
            sets = [shingles(t, k, hashes).view(np.int64) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _similar(x: str, y: str, percent: int) -> Column:
    common = F.size(F.array_intersect(x, y))
    return 100 * common >= percent * (F.size(x) + F.size(y) - common)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (x, y) with their shingle sets sx and sy."""
    for side in ("x", "y"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"s{side}")), side)
    return pairs


def _leading_differences(placed: DataFrame, percent: int) -> DataFrame:
    """Differences from the centre that other members share, with marks for those that must be matched.

    The differences of a member are ordered from rare to frequent among the
    members of its centre. Similar sets u and m differ in at most
    ``(100 - percent) / percent * |u|`` shingles, so one of the first differences
    of u beyond that number is shared (``early``). If u is not similar to the
    centre, X(u) and X(m) have more than
    ``(|X(m)| + (|centre| - |m|) * (100 - percent) / (100 + percent)) / 2`` in common,
    so the first of these comes even earlier in m (``early_for_outsiders``).
    """
    each = placed.select(
        "x", "y", "n", "centre_n", "x_group", "centre_group", F.size("differing").alias("size"), F.explode("differing").alias("shingle")
    )
    repeated, _ = materialize(
        each.groupBy("y", "shingle").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "repeated-differences"
    )
    member = Window.partitionBy("x", "y")
    # Differences of one member alone come first and match nothing, so only their number is needed.
    place = F.col("size") - F.count(F.lit(1)).over(member) + F.row_number().over(member.orderBy("members", "shingle"))
    common = F.floor(
        ((100 + percent) * F.col("size") + (100 - percent) * (F.col("centre_n") - F.col("n"))) / (2 * (100 + percent))
    )
    placed_differences = each.join(repeated, ["y", "shingle"]).withColumn("place", place)
    leading = placed_differences.select(
        "x", "y", "n", "x_group", "centre_group", "shingle",
        (F.col("place") <= F.floor(F.col("n") * (100 - percent) / percent) + 1).alias("early"),
        (F.col("place") <= F.col("size") - common).alias("early_for_outsiders"),
    )
    return materialize(leading.filter("early or early_for_outsiders"), "leading-differences")[0]


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * |intersection| >= percent * |union|`` of
    their ``words``-word shingle sets; a component is everything reachable over
    links, named by its smallest id, whose document is the kept one. Exactly one
    row of a component is kept, also if ids repeat; null ids come last. Null and
    empty texts have no shingles and stay alone. Ids are integers. An empty
    input gives an empty result; other columns are ignored.
    """
    found = _components(numbered_rows(docs.select(id_col, text_col)), id_col, text_col, words, percent)
    number = lambda node: F.when(~F.col(node)["no_id"], F.col(node)["id"])
    return found.select(
        number("id").alias(id_col), "n_shingles", number("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def _components(rows: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of each numbered row, where rows are named by ``NODE`` values."""
    number = F.col("doc")[id_col].cast("bigint")
    node = F.struct(number.isNull().alias("no_id"), F.coalesce(number, F.lit(0)).alias("id"), "row")
    texts = rows.select(node.alias("id"), F.col("doc")[text_col].alias("text"))
    sketched, _ = materialize(
        texts.mapInArrow(
            _sketch_rows(words),
            f"id {NODE}, n_shingles bigint, c0 bigint, c1 bigint, bands array<bigint>",
        ),
        "sketches",
    )

    # Documents with the same shingle set are one node, named by its smallest id.
    content = ["n_shingles", "c0", "c1"]
    filled = sketched.filter("n_shingles > 0")
    nodes, _ = materialize(
        filled.groupBy(*content).agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands")), "nodes"
    )

    # Buckets of two or more nodes. A member's weight is the number of nodes it meets over all bands.
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries, _ = materialize(entries.join(shared, "bucket"), "buckets")
    weights = entries.groupBy("node").agg(F.sum("n").alias("weight"))
    entries, _ = materialize(entries.join(weights, "node").select("bucket", "node", "weight"), "weighted-buckets")
    centres, _ = materialize(
        entries.groupBy("bucket").agg(F.min(F.struct((-F.col("weight")).alias("lightness"), "node"))["node"].alias("centre")),
        "centres",
    )
    members = entries.select("node").distinct()
    sets, _ = materialize(
        texts.join(members.withColumnRenamed("node", "id"), "id", "left_semi").mapInArrow(
            _set_rows(words), f"id {NODE}, shingles array<bigint>"
        ),
        "shingle-sets",
    )

    spokes = entries.join(centres, "bucket").select(F.col("node").alias("x"), F.col("centre").alias("y"))
    spokes, _ = materialize(spokes.filter("x != y").distinct(), "spokes")
    compared, _ = materialize(
        _with_sets(spokes, sets).select(
            "x",
            "y",
            _similar("sx", "sy", percent).alias("linked"),
            F.size("sx").alias("n"),
            F.size("sy").alias("centre_n"),
            F.concat(F.array_except("sx", "sy"), F.array_except("sy", "sx")).alias("differing"),
        ),
        "compared",
    )
    links = compared.filter("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups, _ = materialize(component_labels(members, links), "first-groups")

    # Second pass: members outside their centre's group meet those that differ from the centre in the same shingles.
    placed = compared.join(groups.select(F.col("node").alias("x"), F.col("label").alias("x_group")), "x").join(
        groups.select(F.col("node").alias("y"), F.col("label").alias("centre_group")), "y"
    )
    crossed = placed.filter("x_group != centre_group").select("y").distinct()
    placed, _ = materialize(placed.join(crossed, "y", "left_semi"), "placed")
    leading = _leading_differences(placed, percent)
    rest = (
        leading.filter("x_group != centre_group and early")
        .select("x", "y", "n", "x_group", "shingle")
        .join(
            leading.filter("early_for_outsiders").select(
                "y", "shingle", F.col("x").alias("m"), F.col("n").alias("m_n"), F.col("x_group").alias("m_group"), "centre_group"
            ),
            ["y", "shingle"],
        )
        .filter("x_group != m_group and (m_group = centre_group or x < m)")
        .filter(100 * F.least("n", "m_n") >= percent * F.greatest("n", "m_n"))
        .select(F.least("x", "m").alias("x"), F.greatest("x", "m").alias("y"))
        .distinct()
    )
    more = _with_sets(rest, sets).filter(_similar("sx", "sy", percent))
    more, _ = materialize(more.select(F.col("x").alias("a"), F.col("y").alias("b")), "more-links")
    labels, _ = materialize(component_labels(members, links.unionByName(more)), "groups")

    by_node = nodes.join(labels, "node", "left").select(*content, F.coalesce("label", "node").alias("component"))
    by_node, _ = materialize(by_node, "labelled-nodes")
    alone = sketched.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    grouped = filled.join(by_node, content).select("id", "n_shingles", "component")
    return grouped.unionByName(alone)


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The documents with one document of each near-duplicate group; all columns stay as they are."""
    rows = numbered_rows(docs)
    dropped = _components(rows, id_col, text_col, words, percent).filter("id != component").select("id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
