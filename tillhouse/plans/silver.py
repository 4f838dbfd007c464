"""The silver layer: one normalised row per key, excluding rows that fail a drop rule.

Snapshot sources are fully refreshed on every run. Feeds are streamed from their bronze tables, so
each run only processes rows ingested since the previous run.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.dates import to_date_key, utc_date
from tillhouse.parallel import run_concurrently
from tillhouse.plans.bronze import ingest
from tillhouse.plans.cleaning import normalise, drop_malformed
from tillhouse.plans.tables import SourceViews, StoredTables
from tillhouse.quality.faults import GROUP_FAULTS, log_group_fault
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.sources.lines import ARRIVAL_ORDER, ARRIVED_AT_COLUMN
from tillhouse.sources.schemas import FEEDS
from tillhouse.storage.lakehouse import Lakehouse, get_write_timestamp_column
from tillhouse.streaming.seen_keys import SeenKeys
from tillhouse.streaming.triggers import run_available_now

# Large tables that reports filter by date range are partitioned by month on these columns.
DATE_COLUMNS = {"sales_orders": "order_date", "clickstream": "event_timestamp"}


def _date_of(name: str) -> Column | None:
    return to_date_key(utc_date(DATE_COLUMNS[name])) if name in DATE_COLUMNS else None


def clean_snapshot(lake: Lakehouse, name: str) -> None:
    """Overwrite a snapshot source's silver table with the latest records from bronze."""
    candidates_df = StoredTables(lake).candidates(name)
    lake.replace(
        "silver", f"silver_{name}", candidates_df, SILVER_RULES[name], _date_of(name)
    )


def clean_feed(lake: Lakehouse, name: str) -> None:
    """Deduplicate a feed's bronze rows and append the first record for each new key to silver."""
    table = f"silver_{name}"
    seen_keys = SeenKeys(
        lake.state_path(f"{table}_keys"),
        FEEDS[name].key,
        order=ARRIVAL_ORDER,
        clock=get_write_timestamp_column("bronze"),
        memory=timedelta(hours=lake.settings.key_memory_hours),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        normalised_df = normalise(
            seen_keys.admit(batch_df, batch_id), name, carry=[ARRIVED_AT_COLUMN]
        )
        lake.append(
            "silver", table, normalised_df, batch_id, SILVER_RULES[name], _date_of(name)
        )

    # Clickstream duplicates are identical. Other feeds' duplicates may differ, so they must be
    # deduplicated in a single batch.
    stream_df = lake.read_stream(
        "bronze", f"bronze_{name}", in_portions=name == "clickstream"
    )
    run_available_now(
        drop_malformed(stream_df, name), lake.checkpoint_path(table), append_batch
    )


def clean(lake: Lakehouse, names: Iterable[str]) -> None:
    """Update the given sources' silver tables from their bronze tables."""

    def clean_source(name: str) -> None:
        if name in FEEDS:
            clean_feed(lake, name)
            log_group_fault(lake, name)
        else:
            clean_snapshot(lake, name)

    run_concurrently(lake.spark, names, clean_source)


def backfill(lake: Lakehouse, sources: SourceViews, names: Iterable[str]) -> None:
    """Write silver tables directly from the sources, for a lakehouse with no bronze layer."""

    def backfill_table(name: str) -> None:
        lake.replace(
            "silver", f"silver_{name}", sources.candidates(name), SILVER_RULES[name]
        )

    run_concurrently(lake.spark, names, backfill_table)


def build_scratch_silver(spark: SparkSession, folder: str, *names: str) -> Lakehouse:
    """Return a scratch lakehouse with the given sources loaded into bronze and silver."""
    lake = Lakehouse.scratch(spark)
    lookup_tables = (GROUP_FAULTS[name].needs for name in names if name in GROUP_FAULTS)
    ingest(lake, folder, set(names).union(*lookup_tables))
    clean(lake, names)
    return lake


def _build_silver_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return StoredTables(build_scratch_silver(spark, folder, name)).silver(name)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each customer, unless its email address is invalid."""
    return _build_silver_table(spark, folder, "customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each product, with its profit margin."""
    return _build_silver_table(spark, folder, "products")


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each store."""
    return _build_silver_table(spark, folder, "stores")


def silver_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, with string IDs and lower-case codes."""
    return _build_silver_table(spark, folder, "sales_orders")


def silver_payment_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each payment; an order may have several."""
    return _build_silver_table(spark, folder, "payment_transactions")


def silver_shipping_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each shipment, with its delivery days and a late flag."""
    return _build_silver_table(spark, folder, "shipping_details")


def silver_inventory_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per inventory movement; outbound quantities are negative."""
    return _build_silver_table(spark, folder, "inventory_movements")


def silver_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each review, with its full text."""
    return _build_silver_table(spark, folder, "product_reviews")


def silver_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per day, campaign, platform and country, if it has date and spend."""
    return _build_silver_table(spark, folder, "ad_spend")


def silver_competitor_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each scraped offer."""
    return _build_silver_table(spark, folder, "competitor_pricing")


def silver_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first quote per day, currency pair and source, if its date can be parsed."""
    return _build_silver_table(spark, folder, "exchange_rates")


def silver_payment_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each gateway transaction."""
    return _build_silver_table(spark, folder, "payment_settlements")


def silver_supplier_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each supplier invoice."""
    return _build_silver_table(spark, folder, "supplier_invoices")


def silver_return_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each return request; an order may have several."""
    return _build_silver_table(spark, folder, "return_requests")


def silver_shipping_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each carrier scan, with a parsed timestamp."""
    return _build_silver_table(spark, folder, "shipping_manifests")


def silver_social_media(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each social media post, with its full text."""
    return _build_silver_table(spark, folder, "social_media")


def silver_push_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record received for each notification log entry, with parsed timestamps."""
    return _build_silver_table(spark, folder, "push_notifications")


def silver_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per storefront event, including anonymous, bot and late-arriving events."""
    return _build_silver_table(spark, folder, "clickstream")
