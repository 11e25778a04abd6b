"""Best-fit packing of token sequences by linear grouping.

Whatever the size of the corpus, a packing plan needs only the number of pieces
of each length, and there are at most ``capacity`` lengths. The plan is made on
these counts: equal pieces are placed in bulk, so its size depends on the number
of lengths and not on the number of documents.

Large lengths are sorted and cut into groups of equal cardinality, and each is
rounded up to the largest of its group. With few sizes left, configurations (the
sizes that share a sequence) are chosen fullest first, each as often as the
counts allow. Then the actual lengths replace the rounded ones, and the small
pieces go where they fit best. Spark numbers the pieces within each length and
looks up their places.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks
from parcelrank.llm.tokens import piece_ids
from parcelrank.operators.lineage import materialize

CAPACITY = 4096
SIZE_GROUPS = 64
SMALL_SHARE = 8  # pieces of at most capacity / SMALL_SHARE tokens are small
END_ID = 1


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts as token pieces: id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).

    The ids end with ``END_ID``; a null or empty text is that id alone. Only
    longer documents are cut, into pieces of ``capacity`` ids and a rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, step = piece_ids(tokenizer_path), np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for b in blocks(batches):
            rows = []
            for doc, whole in zip(b.column("id").to_pylist(), ids.of(b.column("text").to_pylist())):
                whole += end
                rows += [(doc, i // step, i // 4, whole[i : i + step]) for i in range(0, len(whole), step)]
            doc, piece, start, data = zip(*rows)
            yield pa.record_batch(
                [
                    pa.array(doc, b.column("id").type),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(d) // 4 for d in data], pa.int64()),
                    pa.array(data, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return out.withColumnRenamed("id", id_col)


def _groups(large: dict[int, int], groups: int) -> dict[int, deque]:
    """Rounded size -> [actual length, count] from the largest, in groups of equal cardinality."""
    each = -(-sum(large.values()) // groups) if large else 1
    out: dict[int, deque] = {}
    top, room = 0, 0
    for length in sorted(large, reverse=True):
        n = large[length]
        while n:
            if not room:
                top, room = length, each
            take = min(n, room)
            out.setdefault(top, deque()).append([length, take])
            n, room = n - take, room - take
    return out


def _fullest(sizes: list[int], left: dict[int, int], capacity: int) -> tuple[int, ...]:
    """The configuration that starts with the largest size left and fills the capacity best."""
    first = next(s for s in sizes if left[s])
    best: tuple[int, tuple[int, ...]] = (first, (first,))
    reached = {first: (first,)}
    for s in sizes:
        for total, parts in sorted(reached.items(), reverse=True):
            for k in range(1, min(left[s] - parts.count(s), (capacity - total) // s) + 1):
                reached.setdefault(total + k * s, parts + (s,) * k)
    total = max(reached)
    return max(best, (total, reached[total]))[1]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = SIZE_GROUPS) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each) for the given number of pieces of each length."""
    small_most = capacity // SMALL_SHARE
    large = _groups({s: n for s, n in counts.items() if small_most < s}, groups)
    left = {s: sum(n for _, n in q) for s, q in large.items()}
    sizes = sorted(left, reverse=True)
    by_room: dict[int, list[tuple[int, list[int]]]] = {}

    def put(n: int, lengths: list[int]) -> None:
        by_room.setdefault(capacity - sum(lengths), []).append((n, lengths))

    while any(left.values()):
        config = Counter(_fullest(sizes, left, capacity))
        times = min(left[s] // k for s, k in config.items())
        for s, k in config.items():
            left[s] -= times * k
        while times:  # actual lengths take the places of the rounded ones
            take, lengths = times, []
            for s, k in config.items():
                if large[s][0][1] >= k:
                    take = min(take, large[s][0][1] // k)
                else:
                    take = 1
            for s, k in config.items():
                for _ in range(k):
                    length, n = large[s][0]
                    lengths.append(length)
                    large[s][0][1] = n - take
                    if n == take:
                        large[s].popleft()
            put(take, lengths)
            times -= take

    for length in sorted((s for s in counts if s <= small_most), reverse=True):  # best fit, in bulk
        n = counts[length]
        for room in sorted(r for r in by_room if r >= length):
            while n and by_room[room]:
                bins, lengths = by_room[room].pop()
                each = min(room // length, -(-n // bins))
                used = min(bins, n // each)
                put(used, lengths + [length] * each)
                n -= used * each
                if bins > used:
                    by_room[room].append((bins - used, lengths))
                if used and room < length * (each + 1) and not n:
                    break
            if not n:
                break
        each = capacity // length
        if n >= each:
            put(n // each, [length] * each)
        if n % each:
            put(1, [length] * (n % each))
    return [b for r in by_room.values() for b in r if b[0]]


def _places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """The plan by length: ``times`` pieces from number ``first`` on, ``each`` in a row per sequence."""
    rows, used, sequence = [], Counter(), 0
    for n, lengths in plan:
        offset = 0
        for length, k in Counter(lengths).items():
            rows.append((length, used[length], k, sequence, offset))
            used[length] += n * k
            offset += k * length
        sequence += n
    rows.sort()
    names = ("length", "first", "each", "sequence", "offset")
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = SIZE_GROUPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs an integer column ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie gapless from 0. All other columns stay. Repeated
    rows are packed as often as they occur; an empty input gives an empty result.
    """

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Sorted by length, the pieces of each length have consecutive row numbers within a task. Numbering them in Python
    # would take a second worker per task beside the one that makes the pieces.
    row = F.monotonically_increasing_id()
    numbered, _ = materialize(
        pieces.sortWithinPartitions("length").withColumns({"_task": F.spark_partition_id(), "_row": row}), "numbered-pieces"
    )
    per_task = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    bases = per_task.select("length", "_task", base.alias("_base"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(packing_plan(counts, capacity, groups))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(2**50)
        keys = places["length"] * span + places["first"]
        for b in batches:
            length = b.column("length").to_numpy().astype(np.int64)
            nth = b.column("_row").to_numpy() + b.column("_base").to_numpy()
            i = np.searchsorted(keys, length * span + nth, side="right") - 1
            within = nth - places["first"][i]
            sequence = places["sequence"][i] + within // places["each"][i]
            offset = places["offset"][i] + within % places["each"][i] * length
            kept = [c for c in b.schema.names if c not in ("_row", "_base")]
            yield pa.record_batch(
                [*(b.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    based = numbered.join(bases, ["length", "_task"]).select(*pieces.columns, "_row", "_base")
    return based.mapInArrow(place, f"{columns}, sequence_id bigint, offset bigint")
