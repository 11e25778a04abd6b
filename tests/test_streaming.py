"""Streaming jobs: results do not depend on batch boundaries or on a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection
from parcelrank.operators.regions import load_regions
from parcelrank.plans import catalog
from parcelrank.plans.reference_sql import REFERENCE_SQL
from parcelrank.sources.tables import load_regions_table, read_table
from parcelrank.streaming import violations as S
from parcelrank.streaming.bursts import find_bursts, violation_bursts


def split_feed(src_dir: str, dest: str, parts: int) -> str:
    """Copy the violation rows into ``parts`` files in arrival order, oldest file first."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(os.path.join(src_dir, "violations.parquet")).sort_by("loaded_at")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"violations-{i:03d}.parquet"))
        os.utime(os.path.join(dest, f"violations-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


@pytest.fixture(scope="module")
def feed(odd_dir, tmp_path_factory):
    return split_feed(odd_dir, str(tmp_path_factory.mktemp("feed")), 5)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_match_batch_after_restart(spark, odd_dir, feed, tmp_folder):
    state = os.path.join(tmp_folder, "state")
    first = os.path.join(tmp_folder, "first")
    os.makedirs(first)
    for name in sorted(os.listdir(feed))[:2]:
        shutil.copy2(os.path.join(feed, name), first)
    # A first run sees two files only; the rest arrive before the restart.
    S.violation_stream_counts(spark, first, state, pattern="violations-*.parquet", max_files_per_trigger=1)
    for name in sorted(os.listdir(feed))[2:]:
        shutil.copy2(os.path.join(feed, name), first)
    got = S.violation_stream_counts(spark, first, state, pattern="violations-*.parquet", max_files_per_trigger=2)
    assert _rows(got) == _rows(catalog.violation_counts(spark, odd_dir))


def test_counts_survive_a_stopped_query(spark, odd_dir, feed, tmp_folder):
    state = os.path.join(tmp_folder, "state")
    table = S.BatchTable(spark, os.path.join(state, "table"), S.COUNTS_SCHEMA)
    stream = S.violation_stream(spark, feed, "violations-*.parquet", max_files_per_trigger=1)
    q = (
        S.parcel_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state, "checkpoint"))
        .foreachBatch(table.write_batch)
        .trigger(processingTime="0 seconds")
        .start()
    )
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    got = S.violation_stream_counts(spark, feed, state, pattern="violations-*.parquet", max_files_per_trigger=1)
    assert _rows(got) == _rows(catalog.violation_counts(spark, odd_dir))


def test_streams_over_part_files_and_without_a_feed(spark, odd_dir, feed, tmp_folder):
    shutil.copytree(feed, os.path.join(tmp_folder, "violations.parquet"))
    got = S.violation_stream_counts(spark, tmp_folder, os.path.join(tmp_folder, "s1"))
    assert _rows(got) == _rows(catalog.violation_counts(spark, odd_dir))
    absent = os.path.join(tmp_folder, "absent")
    os.makedirs(absent)
    assert S.violation_stream_counts(spark, absent, os.path.join(tmp_folder, "s2")).count() == 0


def test_scores_after_a_first_batch_without_countable_rows(spark, odd_dir, feed, tmp_folder):
    """The first file made up here holds only violations that name no parcel."""
    source = os.path.join(tmp_folder, "feed")
    shutil.copytree(feed, source)
    rows = pq.read_table(os.path.join(odd_dir, "violations.parquet")).slice(0, 3)
    for name in ("bbl", "boro", "block", "lot"):
        at = rows.schema.get_field_index(name)
        rows = rows.set_column(at, rows.schema.field(at), pa.nulls(3, rows.schema.field(at).type))
    pq.write_table(rows, os.path.join(source, "violations-first.parquet"))
    os.utime(os.path.join(source, "violations-first.parquet"), (1_600_000_000, 1_600_000_000))
    state = os.path.join(tmp_folder, "s")
    got = S.streaming_manager_scores(spark, odd_dir, source, state, "violations-*.parquet", max_files_per_trigger=1)
    assert _rows(got) == _rows(catalog.manager_scores(spark, odd_dir).select(got.columns))


def test_window_counts_match_reference(spark, odd_dir, feed, tmp_folder):
    regions = load_regions(load_regions_table(spark, odd_dir))
    lots = read_table(spark, os.path.join(odd_dir, "lots.parquet"))
    got = S.violation_window_counts(
        spark, feed, lots, regions, os.path.join(tmp_folder, "w"), "violations-*.parquet", max_files_per_trigger=2
    )
    assert diff(got, duck_connection(odd_dir), REFERENCE_SQL["violation_window_counts"]) is None


def test_streaming_scores_equal_batch_scores(spark, odd_dir, feed, tmp_folder):
    got = S.streaming_manager_scores(
        spark, odd_dir, feed, os.path.join(tmp_folder, "s"), "violations-*.parquet", max_files_per_trigger=2
    )
    want = catalog.manager_scores(spark, odd_dir).select(got.columns)
    assert _rows(got) == _rows(want)
    published = spark.read.parquet(os.path.join(tmp_folder, "s", "published"))
    assert published.select("batch_id").distinct().count() >= 3
    assert published.groupBy("batch_id").agg(F.max("total_score")).filter(F.col("max(total_score)") > 100).count() == 0


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_bursts_do_not_depend_on_batches_or_restarts(spark, odd_dir, feed, tmp_folder, files_per_batch):
    state, source = os.path.join(tmp_folder, "state"), os.path.join(tmp_folder, "source")
    os.makedirs(source)
    for part in (slice(0, 3), slice(3, None)):
        for name in sorted(os.listdir(feed))[part]:
            shutil.copy2(os.path.join(feed, name), source)
        got = violation_bursts(spark, source, state, "violations-*.parquet", files_per_batch)
    assert diff(got, duck_connection(odd_dir), REFERENCE_SQL["violation_bursts"]) is None


def test_a_record_in_time_joins_two_bursts(spark):
    # Made-up violations of one building, 14 days apart at most; the one of day 20 arrives last.
    days = [0, 1, 7, 34, 48, 48.5, 62.6, 20]
    rows = [(i, "P", dt.datetime(2024, 1, 1) + dt.timedelta(days=d)) for i, d in enumerate(days)]

    def bursts(known):
        df = spark.createDataFrame(known + known[:1], "violationid long, bbl string, inspectiondate timestamp_ntz")
        return {(r.burst_start, r.burst_end, r.violations) for r in find_bursts(df, at_least=3).collect()}

    at = [r[2] for r in rows]
    assert bursts(rows[:-1]) == {(at[0], at[2], 3), (at[3], at[5], 3)}
    assert bursts(rows) == {(at[0], at[5], 7)}
