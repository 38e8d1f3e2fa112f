"""SparkSession setup with the recommended settings for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results never depend on these settings; they only make jobs faster and output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default encoding, INT96, has no statistics, which prevents data skipping on date filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning a small refresh.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates the same code on every run; these two settings keep the compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let AQE coalesce cached aggregates; otherwise small runs use as many tasks as the largest.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark regenerates the full plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("rangefold")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
