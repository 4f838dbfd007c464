"""Freshness, row count and filter rate checks based on a table profile."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import case_when
from tillhouse.functions.money import rounded_percent, rounded_ratio
from tillhouse.monitoring.profile import (
    TableId,
    bronze_and_silver_tables,
    profile_tables,
)
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.tables import open_tables
from tillhouse.sources.schemas import FEEDS

SECONDS_PER_HOUR = 3600
STALE_WARNING_HOURS = 24
STALE_ALERT_HOURS = 48

FILTERED_WARNING_PCT = 20
FILTERED_ALERT_PCT = 50
# Scraped data is validated strictly, so a filter rate above this threshold is expected.
FILTERED_SCRAPES_EXPECTED_PCT = 80

# Minimum row counts for a healthy load, as (bronze, silver).
SOURCE_MINIMUMS = {
    "customers": (9_000, 9_000),
    "products": (30, 30),
    "stores": (40, 40),
    "sales_orders": (1_000_000, 1_000_000),
    "payment_transactions": (1_000_000, 1_000_000),
    "shipping_details": (1_000_000, 1_000_000),
    "inventory_movements": (400_000, 400_000),
    "product_reviews": (80_000, 80_000),
    "ad_spend": (30_000, 25_000),
    "competitor_pricing": (40_000, 4_000),
    "exchange_rates": (4_000, 3_500),
    "payment_settlements": (80_000, 75_000),
    "supplier_invoices": (200, 180),
    "return_requests": (1_000, 900),
    "shipping_manifests": (150_000, 140_000),
    "clickstream": (1_000_000, 900_000),
    "social_media": (100_000, 90_000),
    "push_notifications": (50_000, 45_000),
    "customer_segmentation": (9_000, 9_000),
    "demand_forecasts": (150_000, 140_000),
}
GOLD_MINIMUMS = {
    "dim_customers": 9_000,
    "dim_products": 30,
    "dim_stores": 40,
    "dim_date": 2_000,
    "dim_payment_method": 5,
    "fact_sales": 1_000_000,
    "fact_ad_spend": 25_000,
    "fact_competitor_pricing": 4_000,
}
MINIMUM_ROWS = {
    **{
        TableId("bronze", name): bronze for name, (bronze, _) in SOURCE_MINIMUMS.items()
    },
    **{
        TableId("silver", name): silver for name, (_, silver) in SOURCE_MINIMUMS.items()
    },
    **{TableId("gold", name): min_rows for name, min_rows in GOLD_MINIMUMS.items()},
}


def age_in_seconds(timestamp: Column, now: datetime) -> Column:
    """Return the whole seconds elapsed between ``timestamp`` and ``now``."""
    return F.unix_seconds(F.lit(now)) - F.unix_seconds(timestamp)


def check_freshness(profile: DataFrame, now: datetime) -> DataFrame:
    """Report the time since each feed table last received data, stalest first."""
    age_seconds = age_in_seconds(F.col("last_update"), now)
    age_hours = age_seconds / SECONDS_PER_HOUR
    status = case_when(
        [
            (age_seconds.isNull(), "ALERT - No data"),
            (age_hours > STALE_ALERT_HOURS, f"ALERT - Stale >{STALE_ALERT_HOURS}h"),
            (
                age_hours > STALE_WARNING_HOURS,
                f"WARNING - Stale >{STALE_WARNING_HOURS}h",
            ),
        ],
        "FRESH",
    )
    return (
        profile.filter(F.col("source").isin(*FEEDS))
        .select(
            "table_name",
            "last_update",
            rounded_ratio(age_seconds, F.lit(SECONDS_PER_HOUR), places=1).alias(
                "hours_since_update"
            ),
            status.alias("status"),
        )
        .orderBy("last_update", "table_name")
    )


def check_row_counts(profile: DataFrame) -> DataFrame:
    """Compare row counts with their minimums: empty tables first, then the lowest percentage."""
    minimums = literal_frame(
        profile.sparkSession,
        [(table.table_name, min_rows) for table, min_rows in MINIMUM_ROWS.items()],
        "table_name string, expected_min bigint",
    )
    row_count = F.col("row_count")
    expected_min = F.col("expected_min")
    status = case_when(
        [
            (row_count == 0, "ALERT - Empty table"),
            (row_count * 2 < expected_min, "ALERT - Below 50%"),
            (row_count < expected_min, "WARNING - Below expected"),
        ],
        "PASS",
    )
    return (
        profile.join(minimums, "table_name")
        .select(
            *("layer", "table_name", "row_count", "expected_min"),
            rounded_percent(row_count, expected_min, places=1).alias("pct_of_expected"),
            status.alias("status"),
        )
        .orderBy(row_count > 0, "pct_of_expected", "table_name")
    )


def check_filter_rates(profile: DataFrame) -> DataFrame:
    """Report each feed's percentage of rows dropped between bronze and silver, highest first."""
    feed_counts = (
        profile.filter(F.col("source").isin(*FEEDS))
        .groupBy("source")
        .agg(
            F.expr("sum(row_count) FILTER (WHERE layer = 'bronze') AS bronze_rows"),
            F.expr("sum(row_count) FILTER (WHERE layer = 'silver') AS silver_rows"),
        )
    )
    rows_filtered = F.col("bronze_rows") - F.col("silver_rows")
    filter_pct = F.try_divide(rows_filtered * 100, "bronze_rows")
    is_scraped = F.col("source") == "competitor_pricing"
    is_expected = is_scraped & (filter_pct > FILTERED_SCRAPES_EXPECTED_PCT)
    status = case_when(
        [
            (filter_pct.isNull(), "ALERT - No data"),
            (is_expected, "EXPECTED - Strict price validation"),
            (filter_pct > FILTERED_ALERT_PCT, "ALERT - Excessive filtering"),
            (filter_pct > FILTERED_WARNING_PCT, "WARNING - High filter rate"),
        ],
        "NORMAL",
    )
    return feed_counts.select(
        "*",
        rows_filtered.alias("rows_filtered"),
        rounded_percent(rows_filtered, "bronze_rows", places=1).alias("filter_pct"),
        status.alias("status"),
    ).orderBy(F.desc("filter_pct"), "source")


def monitor_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each feed table's freshness against the 24-hour and 48-hour thresholds."""
    tables = open_tables(spark, folder)
    return check_freshness(
        profile_tables(tables, bronze_and_silver_tables(FEEDS)), tables.settings.as_of
    )


def monitor_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check the row counts of all 48 tables against their expected minimums."""
    return check_row_counts(profile_tables(open_tables(spark, folder), MINIMUM_ROWS))


def monitor_filter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report the percentage of each feed's rows dropped by cleaning, flagging excessive rates."""
    return check_filter_rates(
        profile_tables(open_tables(spark, folder), bronze_and_silver_tables(FEEDS))
    )
