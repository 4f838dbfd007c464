"""Competitor pricing reports based on scraped offers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import to_decimal, rounded_percent
from tillhouse.operators.joins import lookup_dimension
from tillhouse.plans.tables import open_tables

# Rounding tolerance for advertised discounts, in percentage points.
DISCOUNT_TOLERANCE = Decimal("0.15")


def audit_discounts(offers: DataFrame) -> DataFrame:
    """Recompute discounts from prices and count misreported offers by competitor and month."""
    discount_amount = to_decimal("original_price") - to_decimal("current_price")
    discount_error = F.abs(to_decimal("discount_percentage") - to_decimal("discount"))
    return (
        offers.filter("current_price > 0 AND original_price > 0")
        .withColumn(
            "discount", rounded_percent(discount_amount, "original_price", places=1)
        )
        .groupBy("competitor_id", year_month("scrape_date").alias("year_month"))
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.col("discount") > 0).alias("discounted"),
            F.avg("discount").alias("avg_discount_pct"),
            F.max("discount").alias("max_discount_pct"),
            F.count_if(discount_error > DISCOUNT_TOLERANCE).alias("misreported"),
        )
    )


def compare_competitor_prices(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare each product's price with each competitor's latest offer, joined on product name."""
    join_key = F.lower("product_name").alias("name")
    sort_key = F.struct("scrape_timestamp", F.col("scrape_id").cast("bigint"))
    latest_offers = (
        offers.filter("competitor_id IS NOT NULL AND scrape_timestamp IS NOT NULL")
        .filter("current_price > 0")
        .groupBy(join_key, "competitor_id")
        .agg(F.max_by("current_price", sort_key).alias("price"))
    )
    catalog = products.select(
        "product_id", join_key, F.col("unit_price").alias("our_unit_price")
    )
    matched_offers = lookup_dimension(
        latest_offers, catalog, "name", "competitor_id"
    ).filter("product_id IS NOT NULL")
    # Union with the catalog so that products without competitor offers are still included.
    price = F.col("price")
    our_price = F.col("our_unit_price")
    cheapest_offer = F.min(
        F.when(price.isNotNull(), F.struct("price", "competitor_id"))
    )
    return (
        matched_offers.unionByName(catalog, allowMissingColumns=True)
        .groupBy("product_id", "our_unit_price")
        .agg(
            F.count(price).alias("competitors"),
            F.count_if(price < our_price).alias("cheaper"),
            F.count_if(price > our_price).alias("dearer"),
            cheapest_offer["price"].alias("lowest_price"),
            cheapest_offer["competitor_id"].alias("lowest_competitor_id"),
        )
    )


def competitor_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Report actual competitor discounts and the number of offers that misreport them."""
    return audit_discounts(open_tables(spark, folder).silver("competitor_pricing"))


def competitor_position_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count lower- and higher-priced competitors per product and identify the cheapest."""
    tables = open_tables(spark, folder)
    return compare_competitor_prices(
        tables.silver("products"), tables.silver("competitor_pricing")
    )
