"""Duplicate record counts and rates per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.tables import StoredTables, open_tables
from tillhouse.sources.lines import LINE_HASH_COLUMN
from tillhouse.sources.schemas import FEEDS


def measure_duplicates(lines_df: DataFrame) -> DataFrame:
    """Compute each feed's count and rate of exact duplicates, based on ``content``.

    Long lines are compared by SHA-256 hash, so at most 32 bytes of content are shuffled per line.
    """
    content = F.col("content").cast("binary")
    fingerprint = F.when(F.length(content) < 32, content).otherwise(
        F.unhex(F.sha2(content, 256))
    )
    counts_df = lines_df.groupBy("feed").agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(fingerprint).alias("distinct_rows"),
    )
    duplicate_count = F.col("total_rows") - F.col("distinct_rows")
    return counts_df.withColumns(
        {
            "duplicate_rows": duplicate_count,
            "duplicate_rate": duplicate_count / F.col("total_rows"),
        }
    )


def _stored_deliveries(tables: StoredTables) -> DataFrame:
    """Build ``content`` from each line's key and hash, since bronze doesn't store the raw text."""
    return union_all(
        tables.bronze(name).select(
            F.lit(name).alias("feed"),
            F.to_json(F.struct(*feed.key, LINE_HASH_COLUMN)).alias("content"),
        )
        for name, feed in FEEDS.items()
    )


def feed_duplicate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's exact duplicate rate; corrected resends don't count as duplicates."""
    tables = open_tables(spark, folder)
    if isinstance(tables, StoredTables):
        return measure_duplicates(_stored_deliveries(tables))
    return measure_duplicates(tables.landing.deliveries())
