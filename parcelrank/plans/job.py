"""One scoring run over a data folder: inputs -> detail -> managers -> scores.

``ScoringJob`` builds each stage lazily once and hands the same DataFrame to
every consumer, so a query that needs managers and scores plans the detail
only once. Ranked tables are checkpointed (see ``operators.ranking``), which
also cuts their lineage for later stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrank.config import DEFAULT_CONFIG, ScoringConfig
from parcelrank.functions import normalize_name
from parcelrank.operators import buildings as B
from parcelrank.operators import conform as P
from parcelrank.operators.managers import manager_summary, rank_by_size
from parcelrank.operators.regions import Regions, default_regions, load_regions
from parcelrank.operators.scoring import quantile_value, rank_by_score, score_managers
from parcelrank.sources.tables import InputTables, MissingInputError, load_inputs, load_regions_table


class ScoringJob:
    """Stages of the manager scoring job over the tables of ``data_dir``.

    ``with_violations=False`` scores as if no violation data existed;
    ``violations_filter`` restricts the violation rows (e.g. to those that had
    arrived by some moment) before they are counted, ``registrations_filter``
    the registration filings.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cfg: ScoringConfig = DEFAULT_CONFIG,
        with_violations: bool = True,
        violations_filter: Column | None = None,
        registrations_filter: Column | None = None,
        inputs: InputTables | None = None,
        regions: Regions | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.inputs = inputs or load_inputs(spark, data_dir, cfg.null_tokens)
        self._regions = regions
        self.with_violations = with_violations
        self.violations_filter = violations_filter
        self.registrations_filter = registrations_filter
        # Folders this job wrote under the checkpoint directory for its own stages.
        self.saved_folders: list[str] = []

    @cached_property
    def regions(self) -> Regions:
        if self._regions is not None:
            return self._regions
        try:
            table = load_regions_table(self.spark, self.data_dir)
        except MissingInputError:
            return default_regions(self.spark)
        return load_regions(table)

    @cached_property
    def contacts(self) -> DataFrame:
        return P.prepare_contacts(self.inputs.contacts, self.cfg)

    @cached_property
    def registrations(self) -> DataFrame:
        r = self.inputs.registrations
        return P.prepare_registrations(r if self.registrations_filter is None else r.filter(self.registrations_filter))

    @cached_property
    def lots(self) -> DataFrame:
        return P.prepare_lots(self.inputs.lots)

    @cached_property
    def violations(self) -> DataFrame | None:
        if not self.with_violations or self.inputs.violations is None:
            return None
        v = self.inputs.violations
        if self.violations_filter is not None:
            v = v.filter(self.violations_filter)
        return P.prepare_violations(v)

    @cached_property
    def violation_counts(self) -> DataFrame | None:
        return B.violation_counts(self.violations)

    def check_join(self) -> DataFrame:
        """Key samples; raises when the parcel join is empty."""
        return B.check_parcel_join(self.contacts, self.registrations, self.lots)

    @cached_property
    def detail(self) -> DataFrame:
        self.check_join()
        return self.detail_unchecked

    @cached_property
    def detail_unchecked(self) -> DataFrame:
        return B.building_detail(
            self.contacts,
            self.registrations,
            self.lots,
            self.violation_counts,
            self.regions,
            self.cfg,
            save_matched_rows=True,
            saved_folders=self.saved_folders,
        )

    @cached_property
    def matched(self) -> DataFrame:
        """The joined rows the detail is made of, before the density columns (lazy, not saved).

        The density join neither drops nor repeats a row, so counts over these
        rows equal counts over the detail, without planning the density branch.
        """
        return B.matched_rows(
            self.contacts, self.registrations, self.lots, self.violation_counts, self.regions, self.cfg
        )

    @cached_property
    def managers_unranked(self) -> DataFrame:
        return manager_summary(self.detail, self.cfg)

    @cached_property
    def managers(self) -> DataFrame:
        """Ranked managers. Ranking writes the table, so a non-empty result already proves the
        parcel join matched; only an empty one pays for the full join check (which then fails)."""
        ranked = self.managers_unchecked
        if ranked.isEmpty():
            self.check_join()
        return ranked

    @cached_property
    def managers_unchecked(self) -> DataFrame:
        """Ranked managers; none, without an error, where the parcel join is empty."""
        return rank_by_size(manager_summary(self.detail_unchecked, self.cfg))

    @cached_property
    def p75(self) -> float:
        return quantile_value(self.managers, self.cfg.violation_quantile)

    @cached_property
    def scores(self) -> DataFrame:
        return rank_by_score(score_managers(self.managers, self.p75, self.cfg))

    def stage_counts(self) -> DataFrame:
        return B.join_stage_counts(self.contacts, self.registrations, self.lots)

    def run_log(self, detail: DataFrame | None = None, managers: DataFrame | None = None) -> DataFrame:
        """Eight (position, metric, value) rows: raw inputs, join stages, detail and managers.

        Built as one plan; pass already-materialized ``detail``/``managers`` to count those instead.
        """
        if detail is None:
            self.check_join()
            detail = self.matched.withColumn(
                "managing_agent_norm", normalize_name(F.col("managing_agent"), self.cfg.missing_text)
            )
        raw = []
        for name in ("contacts", "registrations", "lots", "violations"):
            df = self.inputs.table(name)
            if df is None:
                raw.append(self.spark.range(1).select(F.lit(0).cast("bigint").alias("n")))
            else:
                raw.append(df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
        stages = self.stage_counts()
        filtered = detail.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        if managers is not None:
            mgr = managers.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        else:
            mgr = detail.agg(F.count_distinct("managing_agent_norm").cast("bigint").alias("n"))
        metrics = [
            ("contacts_rows", raw[0]),
            ("registrations_rows", raw[1]),
            ("pluto_rows", raw[2]),
            ("violations_rows", raw[3]),
            ("merged_contacts_regs_rows", stages.select(F.col("merged_contacts_regs_rows").alias("n"))),
            ("merged_all_rows", stages.select(F.col("merged_all_rows").alias("n"))),
            ("filtered_rows", filtered),
            ("managers_rows", mgr),
        ]
        parts = [
            df.select(F.lit(i).alias("position"), F.lit(m).alias("metric"), F.col("n").alias("value"))
            for i, (m, df) in enumerate(metrics, start=1)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
