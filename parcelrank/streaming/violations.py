"""Structured Streaming jobs over the violation feed.

Violation records arrive as files (in ``loaded_at`` order). Each job keeps
running counts in Spark's state store under the query's checkpoint folder.
After every micro-batch, ``foreachBatch`` writes the counts that changed to
partition ``batch_id=<id>`` of a :class:`BatchTable`; the last row written for
a key is its current one. A batch that Spark replays after a failure overwrites
its own partition, so stopping and restarting neither loses nor double counts a
row, and a batch costs as much as what it touches. (The job that rescores all
managers needs all counts each time and writes them whole.)

Parcels, neighborhoods and managers are joined to the counts, not to the stream,
so results follow these tables when they change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.operators.conform import prepare_lots, prepare_violations
from parcelrank.operators.regions import Regions
from parcelrank.sources.files import join_path, matching_files, new_scratch_dir, path_exists, remove_own_dir, scratch_root
from parcelrank.sources.tables import apply_null_tokens, no_violations

LATE_AFTER_DAYS = 90


def stream_state_dir(spark: SparkSession, query: str, source: str) -> str:
    """Default state folder of a streaming query: under the shared checkpoint root, per source.

    A feed that is one file has a new state when the file is replaced.
    """
    files = [f for f in matching_files(spark, join_path(source, "violations.parquet")) if f.isFile()]
    version = [source, *(f"{f.getModificationTime()} {f.getLen()}" for f in files)]
    tag = hashlib.sha1("\n".join(version).encode("utf-8")).hexdigest()[:16]
    return join_path(scratch_root(spark), "parcelrank", "streams", query, tag)


def violation_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "violations.parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """The violation files of ``source_dir`` matching ``pattern``, read as a stream (token rule applied).

    A match may be a folder of part files. Without any match the stream is empty.
    """
    found = matching_files(spark, join_path(source_dir, pattern))
    if len(found) == 1 and found[0].isDirectory():
        source_dir, pattern = found[0].getPath().toString(), "*.parquet"
    if schema is None:
        files = spark.read.option("pathGlobFilter", pattern)
        schema = files.parquet(source_dir).schema if found else no_violations(spark).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return apply_null_tokens(reader.parquet(source_dir))


class BatchTable:
    """A table to which every micro-batch writes its own partition: all rows, or only those that it changes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.written: list[int] = []

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )
        self.written.append(batch_id)

    def drop_superseded(self) -> None:
        """Remove partitions that this object wrote and has replaced; the last two stay for readers."""
        for batch_id in self.written[:-2]:
            remove_own_dir(self.spark, join_path(self.path, f"batch_id={batch_id}"))
        self.written = self.written[-2:]

    def _all(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], StructType([*self.schema.fields]).add("batch_id", "long"))
        return self.spark.read.schema(StructType([*self.schema.fields]).add("batch_id", "long")).parquet(self.path)

    def rows(self) -> DataFrame:
        """The rows of all batches together."""
        return self._all().drop("batch_id")

    def newest(self, *keys: str) -> DataFrame:
        """The last row written for each key, for batches that write only what they change."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        last = self._all().groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
        return last.select(*keys, "_last.*")

    def last_batch(self) -> int:
        last = self._all().agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def current(self) -> DataFrame:
        return self._all().filter(F.col("batch_id") == self.last_batch()).drop("batch_id")


def run_stream(query_df: DataFrame, checkpoint: str, sink, output_mode: str = "complete") -> None:
    q = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def parcel_counts(stream: DataFrame) -> DataFrame:
    """Running count of rows per valid parcel key (repeats included)."""
    return prepare_violations(stream).groupBy("bbl").agg(F.count(F.lit(1)).alias("violation_count"))


COUNTS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "bbl", "type": "string", "nullable": True, "metadata": {}},
            {"name": "violation_count", "type": "long", "nullable": False, "metadata": {}},
        ],
    }
)


def violation_stream_counts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    pattern: str = "violations.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every violation file that has arrived, then return the per-parcel count table."""
    table = BatchTable(spark, join_path(state_dir, "table"), COUNTS_SCHEMA)

    stream = violation_stream(spark, source_dir, pattern, max_files_per_trigger)
    run_stream(parcel_counts(stream), join_path(state_dir, "checkpoint"), table.write_batch, "update")
    return table.newest("bbl")


WINDOW_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "bbl", "type": "string", "nullable": True, "metadata": {}},
            {"name": "month", "type": "date", "nullable": True, "metadata": {}},
            {"name": "violations", "type": "long", "nullable": False, "metadata": {}},
        ],
    }
)


def on_time(late_after_days: int = LATE_AFTER_DAYS):
    insp, loaded = F.col("inspectiondate"), F.col("loaded_at")
    return insp.isNotNull() & (loaded <= insp + F.expr(f"INTERVAL {int(late_after_days)} DAYS"))


def violation_window_counts(
    spark: SparkSession,
    source_dir: str,
    lots: DataFrame,
    regions: Regions,
    state_dir: str,
    pattern: str = "violations.parquet",
    max_files_per_trigger: int | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Monthly on-time violation counts per neighborhood (by inspection month).

    A record is late, and left out, when it arrived more than
    ``late_after_days`` after its inspection; this is decided per row, so it
    does not depend on batch boundaries. The stream counts per parcel and
    month; parcels get their neighborhoods afterwards. No watermark evicts
    state, as it would also drop on-time rows of long-past inspections.
    """
    month = F.trunc(F.col("inspectiondate"), "month").alias("month")
    rows = prepare_violations(violation_stream(spark, source_dir, pattern, max_files_per_trigger))
    counts = rows.filter(on_time(late_after_days)).groupBy("bbl", month).agg(F.count(F.lit(1)).alias("violations"))
    table = BatchTable(spark, join_path(state_dir, "table"), WINDOW_SCHEMA)

    run_stream(counts, join_path(state_dir, "checkpoint"), table.write_batch, "update")
    lot_regions = regions.attach(prepare_lots(lots).select("bbl", "zipcode"), how="inner").select("bbl", "neighborhood")
    return (
        table.newest("bbl", "month")
        .join(lot_regions.distinct(), "bbl")
        .groupBy("neighborhood", "month")
        .agg(F.sum("violations").cast("bigint").alias("violations"))
    )


def streaming_manager_scores(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    state_dir: str,
    pattern: str = "violations.parquet",
    max_files_per_trigger: int | None = None,
    cfg: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Republish the full scored manager table after every violation micro-batch.

    The static side (contacts, registrations, parcels) is reduced once to
    (manager, building, detail rows) links and the no-violation manager
    table. Each batch updates the running count of every parcel, then a
    manager's violations are
    ``sum(detail rows of the link * count of its building)``; percentile,
    points, tiers and positions are recomputed over all managers and the
    whole table is written as the batch's partition. A run without new
    violations publishes the last batch again, as the static side may have changed.
    """
    from parcelrank.operators.scoring import quantile_value, rank_by_score, score_managers
    from parcelrank.plans.job import ScoringJob

    job = ScoringJob(spark, data_dir, cfg, with_violations=False)
    scratch = new_scratch_dir(spark, "stream-static")
    try:
        links_path = join_path(scratch, "links")
        managers_path = join_path(scratch, "managers")
        detail = job.detail
        detail.groupBy(F.col("managing_agent_norm").alias("manager"), "bbl").agg(
            F.count(F.lit(1)).alias("n_rows")
        ).write.parquet(links_path)
        job.managers_unranked.drop("violations").write.parquet(managers_path)
        links = spark.read.parquet(links_path)
        base = spark.read.parquet(managers_path)

        counts_table = BatchTable(spark, join_path(state_dir, "counts"), COUNTS_SCHEMA)
        published = None
        out_cols = ["position", "manager", "buildings", "violations", "violation_score", "total_score", "tier"]

        def scored_with(counts: DataFrame) -> DataFrame:
            per_manager = (
                links.join(counts, "bbl", "left")
                .groupBy("manager")
                .agg(F.sum(F.col("n_rows") * F.coalesce(F.col("violation_count"), F.lit(0))).alias("violations"))
            )
            managers = base.join(per_manager, "manager", "left").withColumn(
                "violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
            )
            p = quantile_value(managers, cfg.violation_quantile)
            return rank_by_score(score_managers(managers, p, cfg)).select(*out_cols)

        def publish_scores(batch_id: int) -> None:
            nonlocal published
            scored = scored_with(counts_table.current())
            published = BatchTable(spark, join_path(state_dir, "published"), scored.schema)
            published.write_batch(scored, batch_id)

        def publish(batch: DataFrame, batch_id: int) -> None:
            counts_table.write_batch(batch, batch_id)
            publish_scores(batch_id)
            counts_table.drop_superseded()

        stream = violation_stream(spark, source_dir, pattern, max_files_per_trigger)
        run_stream(parcel_counts(stream), join_path(state_dir, "checkpoint"), publish)
        if published is None:
            publish_scores(counts_table.last_batch())
    finally:
        remove_own_dir(spark, scratch)
    return published.current()
