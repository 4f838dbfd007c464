"""Advertising reports: campaign KPIs, seasonal spend and spend versus sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    explode_year_dates,
    is_weekend,
    utc_date,
    year_month,
)
from tillhouse.functions.labels import map_to_value
from tillhouse.functions.money import to_decimal, rounded_ratio, sum_or_zero, total
from tillhouse.functions.seasons import get_season
from tillhouse.plans.tables import open_tables

# Spend multipliers relative to the baseline, for each season and for weekends.
SEASON_MULTIPLIERS = {
    "ramadan": 2.0,
    "white_friday": 3.0,
    "national_day": 1.8,
    "summer": 0.8,
}
WEEKEND_MULTIPLIER = 0.7


def _ratio_or_zero(numerator: Column | str, denominator: str) -> Column:
    return F.when(
        F.col(denominator) > 0, rounded_ratio(numerator, denominator)
    ).otherwise(0.0)


def compute_campaign_kpis(ads: DataFrame) -> DataFrame:
    """Aggregate ad metrics by campaign, platform and month.

    Ratios are recomputed from the totals rather than taken from the source feed.
    """
    count_columns = ("impressions", "clicks", "conversions")
    totals = ads.groupBy(
        "campaign_name", "platform", year_month("date").alias("year_month")
    ).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        sum_or_zero("spend_sar").alias("spend_sar"),
        sum_or_zero("revenue_sar").alias("revenue_sar"),
    )
    return totals.withColumns(
        {
            "roas": _ratio_or_zero("revenue_sar", "spend_sar"),
            "cpc": _ratio_or_zero("spend_sar", "clicks"),
            "cpm": _ratio_or_zero(to_decimal("spend_sar") * 1000, "impressions"),
        }
    )


def compute_seasonal_spend(ads: DataFrame, year: int) -> DataFrame:
    """Return actual and seasonally adjusted spend per platform for every day of ``year``."""
    daily_spend = (
        ads.filter("platform IS NOT NULL")
        .groupBy("platform", "date")
        .agg(sum_or_zero("spend_sar").alias("spend_sar"))
    )
    # Each platform's map has at most 366 entries, so date gaps can be filled without a second scan.
    entry = F.when(F.year("date") == year, F.struct("date", "spend_sar"))
    platforms = daily_spend.groupBy("platform").agg(
        F.map_from_entries(F.collect_list(entry)).alias("spend_by_day")
    )
    date_spine = platforms.withColumn("date", explode_year_dates(year)).withColumn(
        "season", get_season("date")
    )
    return date_spine.select(
        "date",
        "platform",
        "season",
        map_to_value("season", SEASON_MULTIPLIERS, 1.0).alias("season_mult"),
        F.when(is_weekend("date"), WEEKEND_MULTIPLIER)
        .otherwise(1.0)
        .alias("weekend_mult"),
        F.zeroifnull(F.try_element_at("spend_by_day", "date")).alias("spend_sar"),
    ).withColumn("adjusted_spend", F.expr("spend_sar / (season_mult * weekend_mult)"))


def compare_spend_to_sales(
    ads: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare ad spend and platform-reported revenue with booked sales by month and category."""
    booked_sales = (
        orders.filter("order_date IS NOT NULL AND order_status != 'cancelled'")
        .groupBy("product_id", F.trunc(utc_date("order_date"), "month").alias("date"))
        .agg(F.count("*").alias("orders"), total("final_amount").alias("booked"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .select("date", F.lower("category").alias("category"), "orders", "booked")
    )
    ad_metrics = ads.selectExpr(
        "date", "campaign_category AS category", "spend_sar", "revenue_sar"
    )
    spend = F.col("spend_sar")
    revenue = F.col("booked_revenue")
    return (
        booked_sales.unionByName(ad_metrics, allowMissingColumns=True)
        .groupBy(year_month("date").alias("year_month"), "category")
        .agg(
            sum_or_zero("spend_sar").alias("spend_sar"),
            sum_or_zero("revenue_sar").alias("claimed_revenue"),
            F.zeroifnull(F.sum("orders")).alias("orders"),
            sum_or_zero("booked").alias("booked_revenue"),
        )
        .withColumn("spend_share", F.when(revenue > 0, F.try_divide(spend, revenue)))
    )


def ad_campaign_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report ROAS, CPC and CPM by campaign, platform and month."""
    return compute_campaign_kpis(open_tables(spark, folder).silver("ad_spend"))


def ad_spend_season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report a gap-filled, seasonally adjusted daily spend series for each platform."""
    tables = open_tables(spark, folder)
    return compute_seasonal_spend(
        tables.silver("ad_spend"), tables.settings.report_year
    )


def ad_spend_versus_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare platform-reported revenue with booked sales by product category and month."""
    tables = open_tables(spark, folder)
    orders = tables.silver(
        "sales_orders", "product_id", "order_date", "order_status", "final_amount"
    )
    return compare_spend_to_sales(
        tables.silver("ad_spend"), orders, tables.silver("products")
    )
