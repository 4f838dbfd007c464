"""Spark session setup and default tuning for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affects results.
DEFAULT_SPARK_CONF = {
    # Unlike the legacy default, this encoding has statistics for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each stream runs in its own session. With isolation, each would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh generates far more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(app_name: str, conf: Mapping[str, str]) -> SparkSession:
    """Get or create the session. ``conf`` overrides the defaults and can enable the web UI."""
    defaults = DEFAULT_SPARK_CONF | {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **conf})
        .getOrCreate()
    )
