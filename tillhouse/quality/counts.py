"""Pass and fail counts per data quality rule, as logged in the rule metrics table.

All of a table's rules are evaluated on the same input: one row per key, including the null key,
before any rule drops rows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.parallel import run_concurrently
from tillhouse.plans.gold import build_star
from tillhouse.plans.silver import backfill, build_scratch_silver
from tillhouse.plans.star import DIMENSIONS, FACTS, GOLD_TABLES, silver_sources
from tillhouse.plans.tables import StoredTables, Tables, open_tables
from tillhouse.quality.rulebook import BRONZE_RULES, GOLD_RULES, SILVER_RULES
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS
from tillhouse.storage.lakehouse import Lakehouse


def rule_totals(lake: Lakehouse, layer: str) -> DataFrame:
    """Sum each rule's pass and fail counts over the current loads of a layer's tables."""
    return (
        lake.rule_log.current()
        .filter(F.col("layer") == layer)
        .groupBy("table_name", "rule", "action")
        .agg(
            *(F.sum(name).alias(name) for name in ("passed_records", "failed_records"))
        )
    )


def _get_logged_counts(
    tables: Tables,
    layer: str,
    names: Iterable[str],
    run_checks: Callable[[], Lakehouse],
) -> DataFrame:
    """Return a lakehouse's logged rule counts; for source views, ``run_checks`` logs them first."""
    lake = tables.lake if isinstance(tables, StoredTables) else run_checks()
    prefix = "" if layer == "gold" else f"{layer}_"
    return rule_totals(lake, layer).filter(
        F.col("table_name").isin([prefix + n for n in names])
    )


def _get_audit_counts(
    spark: SparkSession, folder: str, *names: str, layer: str = "silver"
) -> DataFrame:
    tables = open_tables(spark, folder)
    read_table = tables.bronze if layer == "bronze" else tables.candidates
    rules = BRONZE_RULES if layer == "bronze" else SILVER_RULES

    def run_audit() -> Lakehouse:
        lake = Lakehouse.scratch(spark)
        run_concurrently(
            spark,
            names,
            lambda n: lake.audit(layer, f"{layer}_{n}", read_table(n), rules[n]),
        )
        return lake

    return _get_logged_counts(tables, layer, names, run_audit)


def _get_streaming_counts(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    tables = open_tables(spark, folder)
    return _get_logged_counts(
        tables, "silver", names, lambda: build_scratch_silver(spark, folder, *names)
    )


def quality_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows with and without a key in every database table and feed."""
    return _get_audit_counts(spark, folder, *DATABASE_TABLES, *FEEDS, layer="bronze")


def quality_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts for customers, products and stores."""
    return _get_audit_counts(spark, folder, "customers", "products", "stores")


def quality_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts for orders."""
    return _get_audit_counts(spark, folder, "sales_orders")


def quality_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts for payments."""
    return _get_audit_counts(spark, folder, "payment_transactions")


def quality_fulfilment_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts for shipments, inventory movements and reviews."""
    return _get_audit_counts(
        spark, folder, "shipping_details", "inventory_movements", "product_reviews"
    )


def quality_ad_spend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts logged by the ad spend stream."""
    return _get_streaming_counts(spark, folder, "ad_spend")


def quality_market_feeds_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts logged by the competitor pricing and exchange rate streams."""
    return _get_streaming_counts(spark, folder, "competitor_pricing", "exchange_rates")


def quality_settlements_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts logged by the settlement stream."""
    return _get_streaming_counts(spark, folder, "payment_settlements")


def quality_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return rule counts for the five dimensions and three fact tables."""
    tables = open_tables(spark, folder)

    def build_and_audit_gold() -> Lakehouse:
        lake = Lakehouse.scratch(spark)
        backfill(lake, tables, silver_sources(GOLD_TABLES))
        build_star(lake, DIMENSIONS)
        derive_gold = StoredTables(lake).derive_gold
        run_concurrently(
            spark, FACTS, lambda n: lake.audit("gold", n, derive_gold(n), GOLD_RULES[n])
        )
        return lake

    return _get_logged_counts(tables, "gold", GOLD_TABLES, build_and_audit_gold)
