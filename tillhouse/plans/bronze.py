"""The bronze layer: raw data with ingestion metadata and quality checks; no rows are dropped."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import business_columns, union_all
from tillhouse.parallel import run_concurrently
from tillhouse.quality.rulebook import BRONZE_RULES
from tillhouse.sources.database import read_database_table
from tillhouse.sources.landing import LandingZone, assign_line_ids, open_landing_zone
from tillhouse.sources.lines import (
    ARRIVED_AT_COLUMN,
    RESCUED_DATA_COLUMN,
    SOURCE_FILE_COLUMN,
)
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.triggers import run_available_now

# Feeds used for operational reports and monitoring rather than the star schema or finance.
OPERATIONAL_FEEDS = (
    "supplier_invoices",
    "return_requests",
    "shipping_manifests",
    "social_media",
    "push_notifications",
    "clickstream",
)


def store_snapshot(
    lake: Lakehouse, name: str, df: DataFrame, source_system: str
) -> None:
    """Overwrite a snapshot source's bronze table with ``df``, tagged with its source system."""
    tagged = df.withColumn("_source_system", F.lit(source_system))
    lake.replace("bronze", f"bronze_{name}", tagged, BRONZE_RULES[name])


def ingest_feed(lake: Lakehouse, landing: LandingZone, name: str) -> None:
    """Append a feed's new records since the last run to its bronze table."""
    table = f"bronze_{name}"

    def append_batch(batch_df: DataFrame, load_id: int) -> None:
        lake.append(
            "bronze", table, assign_line_ids(batch_df), load_id, BRONZE_RULES[name]
        )

    run_available_now(
        landing.read(name, streaming=True), lake.checkpoint_path(table), append_batch
    )


def ingest(lake: Lakehouse, folder: str, names: Iterable[str]) -> None:
    """Ingest the named database tables and feeds into their bronze tables."""
    landing = open_landing_zone(lake.spark, folder)

    def ingest_source(name: str) -> None:
        if name in FEEDS:
            ingest_feed(lake, landing, name)
        else:
            df = read_database_table(lake.spark, folder, name)
            store_snapshot(lake, name, df, lake.settings.source_system)

    run_concurrently(lake.spark, names, ingest_source)


def bronze_database_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the eight database tables into bronze, and return their row and null key counts."""
    lake = Lakehouse.scratch(spark)
    ingest(lake, folder, DATABASE_TABLES)
    return union_all(
        lake.read("bronze", f"bronze_{name}").agg(
            F.lit(f"bronze_{name}").alias("table_name"),
            F.lit(lake.settings.source_system).alias("source_system"),
            F.lit(BRONZE_RULES[name][0].name).alias("rule"),
            F.count("*").alias("row_count"),
            F.count(table.key[0]).alias("passed_records"),
            F.count_if(F.isnull(table.key[0])).alias("failed_records"),
        )
        for name, table in DATABASE_TABLES.items()
    )


def bronze_other_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the six operational feeds, and return ingestion metrics by feed and month."""
    lake = Lakehouse.scratch(spark)
    ingest(lake, folder, OPERATIONAL_FEEDS)
    ingested = union_all(
        lake.read("bronze", f"bronze_{name}").selectExpr(
            f"'{name}' AS feed",
            f"{FEEDS[name].key[0]} IS NULL AS keyless",
            *("year", "month", RESCUED_DATA_COLUMN, ARRIVED_AT_COLUMN),
        )
        for name in OPERATIONAL_FEEDS
    )
    return ingested.groupBy("feed", "year", "month").agg(
        F.count("*").alias("row_count"),
        F.count(RESCUED_DATA_COLUMN).alias("malformed_rows"),
        F.count_if("keyless").alias("null_keys"),
        F.max(ARRIVED_AT_COLUMN).alias("last_arrival"),
    )


def _ingested_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    ingest(lake, folder, [name])
    df = lake.read("bronze", f"bronze_{name}")
    return df.select(*business_columns(df), RESCUED_DATA_COLUMN, SOURCE_FILE_COLUMN)


def bronze_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the advertising spend CSV feed, keeping malformed and duplicate records."""
    return _ingested_lines(spark, folder, "ad_spend")


def bronze_competitor_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the scraped competitor price CSV feed, keeping malformed and duplicate records."""
    return _ingested_lines(spark, folder, "competitor_pricing")


def bronze_payment_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the gateway settlement CSV feed, keeping malformed and duplicate records."""
    return _ingested_lines(spark, folder, "payment_settlements")


def bronze_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exchange rate JSON feed, keeping malformed records and sorting fields by name."""
    df = _ingested_lines(spark, folder, "exchange_rates")
    return df.select(
        *sorted(business_columns(df)), RESCUED_DATA_COLUMN, SOURCE_FILE_COLUMN
    )
