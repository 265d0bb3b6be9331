"""SparkSession setup with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Shuffle files are never reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Adaptive query execution (AQE) handles skewed join keys and sizes the output files.
# DataFrame debugging is off because capturing each column's Python call site would double plan construction time.
RECOMMENDED_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SHUFFLE_CLEANUP_KEY: "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tarnflow",
    master: str | None = None,
    extra_config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_shuffle_file_cleanup(spark: SparkSession) -> None:
    """Enable shuffle file cleanup on an externally created session, unless the option is already set."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
