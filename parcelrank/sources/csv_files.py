"""Reading quoted CSV in parallel, also where values hold line breaks.

A line break inside quotes does not end a record, so a task that starts in the
middle of a file cannot tell where the next record begins. The number of quotes
before it can: after an odd number, it starts inside a quoted value. Quotes are
counted per split of a file first; then every split finds its own records, and
only records that cross the border of two splits are put together by a shuffle.
Spark's CSV parser reads the fields of each record.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrank.sources.files import size_of

# Quotes inside a value are doubled; nothing is trimmed, and values may have any length.
FIELD_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"}
LINE_COLUMNS = ["file", "start", "inside", "quotes", "value"]
# ``part`` is null for a whole record, 0 for the rest of a record that began in an earlier split, 1 for an unfinished one.
RECORD_SCHEMA = "file string, start bigint, part int, first boolean, record string"


class CsvHeaderError(ValueError):
    """The files of one CSV table have no header line, or different ones."""


def _records(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record. A task's lines come in file order, the splits it reads one after another."""
    split, rest, first, inside = None, [], False, 0

    def out(texts: pa.Array, part: int | None, with_header: bool = False) -> pa.RecordBatch:
        n = len(texts)
        columns = [[split[0]] * n, [split[1]] * n, [part] * n, [with_header and i == 0 for i in range(n)], texts]
        types = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["file", "start", "part", "first", "record"])

    def unfinished() -> Iterator[pa.RecordBatch]:
        if rest:
            yield out(pa.array(["\n".join(rest)]), 1 if inside == 1 else 0, first)

    for batch in lines:
        starts = batch.column("start").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(starts) | np.diff(files)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            b = batch.slice(low, high - low)
            here = b.column("file")[0].as_py(), b.column("start")[0].as_py()
            if here != split:
                yield from unfinished()
                # ``inside``: 0 between records, 1 in a record of this split, 2 in one from an earlier split.
                split, rest, first, inside = here, [], here[1] == 0, 2 * b.column("inside")[0].as_py()
            text, quotes = b.column("value"), b.column("quotes").to_numpy()
            after = (np.cumsum(quotes) + (inside > 0)) % 2
            ends = np.flatnonzero(after == 0)
            if not len(ends):
                rest += text.to_pylist()
                inside = inside or 1
                continue
            if inside:
                rest += text.slice(0, ends[0] + 1).to_pylist()
                yield out(pa.array(["\n".join(rest)]), 0 if inside == 2 else None, first)
                first = first and inside == 2
                done, ends = int(ends[0]) + 1, ends[1:]
            else:
                done = 0
            if len(ends):
                offsets = pa.array(np.append(done, ends + 1) - done, pa.int32())
                whole = pa.ListArray.from_arrays(offsets, text.slice(done, int(ends[-1]) + 1 - done))
                yield out(pc.binary_join(whole, "\n"), None, first)
                first, done = False, int(ends[-1]) + 1
            rest = text.slice(done).to_pylist()
            inside = 1 if rest else 0
    yield from unfinished()


def _without_line_ends(records: DataFrame) -> DataFrame:
    ends = F.regexp_replace("record", "\\r\\z", "")
    return records.select("first", ends.alias("record")).filter("first or record <> ''")


def never_cut(spark: SparkSession, path: str) -> bool:
    """Whether all files together are smaller than the smallest piece that Spark cuts files into."""
    conf = spark._jsparkSession.sessionState().conf()
    return size_of(spark, path) <= min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(``first``, ``record``) of a CSV file or folder of files; ``first`` marks the first record of each file.

    Lines end in a line feed, which a carriage return may precede. Empty lines
    between records are left out. A quote that is never closed makes one record
    of all that follows in its file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
        "value",
    )
    if never_cut(spark, path):
        found = lines.withColumn("inside", F.lit(0)).select(*LINE_COLUMNS).mapInArrow(_records, RECORD_SCHEMA)
        return _without_line_ends(found)
    # One row per split (128 MB by default), so this table is about a millionth of the input.
    splits = lines.groupBy("file", "start").agg((F.sum("quotes") % 2).alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "start", (F.coalesce(before, F.lit(0)) % 2).cast("int").alias("inside"))
    found = lines.join(F.broadcast(splits), ["file", "start"]).select(*LINE_COLUMNS).mapInArrow(_records, RECORD_SCHEMA)

    in_file = Window.partitionBy("file").orderBy("start", "part")
    pieces = found.filter("part is not null").withColumn("number", F.sum("part").over(in_file))
    crossing = pieces.groupBy("file", "number").agg(
        F.bool_or("first").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "part", "record"))), lambda p: p["record"]), "\n").alias("record"),
    )
    records = found.filter("part is null").select("first", "record").unionByName(crossing.select("first", "record"))
    return _without_line_ends(records)


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table with header lines, all columns as text, names exactly as stored.

    Names may repeat or differ only in case; a column without a name is called
    ``_c`` and its number from 0. Quoted and unquoted empty values are null.
    Missing fields at the end of a record are null, surplus ones are dropped.
    """
    records = csv_records(spark, path)
    headers = [r["record"].removeprefix("\ufeff") for r in records.filter("first").select("record").distinct().limit(2).collect()]
    if len(set(headers)) != 1:
        raise CsvHeaderError(f"{path}: {'files have different header lines' if headers else 'no header line'}")
    names = next(csv.reader(io.StringIO(headers[0], newline="")), [""])
    fields = F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(names))), FIELD_OPTIONS)
    values = records.filter("not first").select(fields.alias("row"))
    # Fields are taken by position: two names may differ only in case.
    table = values.select(*(F.nullif(F.col("row")[f"_{i}"], F.lit("")).alias(f"_{i}") for i in range(len(names))))
    return table.toDF(*(name or f"_c{i}" for i, name in enumerate(names)))
