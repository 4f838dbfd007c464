"""The gold layer: the star schema, rebuilt from the silver tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.parallel import run_concurrently
from tillhouse.plans.silver import backfill
from tillhouse.plans.star import DIMENSIONS, FACTS, GOLD_TABLES, silver_sources
from tillhouse.plans.tables import SourceViews, StoredTables
from tillhouse.quality.rulebook import GOLD_RULES
from tillhouse.storage.lakehouse import Lakehouse


def build_star(lake: Lakehouse, names: Collection[str] = GOLD_TABLES) -> None:
    """Overwrite the named gold tables: dimensions first, then the facts that reference them."""
    tables = StoredTables(lake)

    def build_table(name: str) -> None:
        date_key = F.col("date_key") if name in FACTS else None
        df = tables.derive_gold(name, to_store=True)
        lake.replace("gold", name, df, GOLD_RULES[name], date_key)

    for table_group in (DIMENSIONS, FACTS):
        run_concurrently(
            lake.spark, [name for name in table_group if name in names], build_table
        )


def _build_gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Build one gold table and only its upstream dependencies in a scratch lakehouse."""
    names = [name, *FACTS[name].dimensions] if name in FACTS else [name]
    lake = Lakehouse.scratch(spark)
    backfill(lake, SourceViews(spark, folder), silver_sources(names))
    build_star(lake, names)
    return StoredTables(lake).gold(name)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension covering all orders, with a Friday and Saturday weekend."""
    return _build_gold_table(spark, folder, "dim_date")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with a surrogate key and sales zone."""
    return _build_gold_table(spark, folder, "dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with a surrogate key, margin, price tier and stock status."""
    return _build_gold_table(spark, folder, "dim_products")


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension with a surrogate key and sales zone."""
    return _build_gold_table(spark, folder, "dim_stores")


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment method dimension with payment type, and digital and BNPL flags."""
    return _build_gold_table(spark, folder, "dim_payment_method")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build one row per order, payment and shipment, with all five dimension keys and profit."""
    return _build_gold_table(spark, folder, "fact_sales")


def fact_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ad spend fact with click-through rate, cost per conversion and net revenue."""
    return _build_gold_table(spark, folder, "fact_ad_spend")


def fact_competitor_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the competitor pricing fact, comparing scraped and catalog prices by product name."""
    return _build_gold_table(spark, folder, "fact_competitor_pricing")
