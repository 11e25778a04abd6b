"""SparkSession settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied by :func:`build_session` (any can be overridden).
RECOMMENDED_CONF: dict[str, str] = {
    # Runtime re-planning: broadcast small join sides once their real size is
    # known, coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fall back from whole-stage code generation when a generated method would
    # exceed the JVM's JIT limit (8000 bytes) instead of running it interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Month boundaries of timestamps are computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    # No web UI: batch jobs are watched through explain() and the event log.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "parcelrank", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
