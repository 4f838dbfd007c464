"""Daily exchange rates and currency conversion for sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_date_range, in_year, utc_date, year_month
from tillhouse.functions.money import round_half_up, sum_or_zero, total
from tillhouse.plans.tables import open_tables

BASE_CURRENCY = "SAR"
RATE_TYPE = "decimal(30,18)"


def forward_fill_rates(rates: DataFrame, year: int) -> DataFrame:
    """Return the latest quote for each quoted currency as of every day of ``year``.

    Quotes are first deduplicated by currency and day, with dates before the year clamped to
    January 1. Each quote is then exploded over its validity period, which avoids a range join.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    valid_from = F.least(
        F.greatest("date", F.lit(year_start)), F.lit(year_end + timedelta(days=1))
    )
    daily_quotes = (
        rates.filter(F.col("base_currency") == BASE_CURRENCY)
        .filter("target_currency IS NOT NULL AND exchange_rate > 0")
        .groupBy("target_currency", valid_from.alias("valid_from"))
        .agg(F.max(F.struct("date", "fetch_timestamp", "exchange_rate")).alias("quote"))
    )
    # Start each currency's first period on January 1 to include the days before its first quote.
    window = Window.partitionBy("target_currency").orderBy("valid_from")
    is_first_period = F.row_number().over(window) == 1
    periods = daily_quotes.withColumns(
        {
            "start": F.when(is_first_period, year_start).otherwise(F.col("valid_from")),
            "end": F.coalesce(
                F.date_sub(F.lead("valid_from").over(window), 1), F.lit(year_end)
            ),
        }
    ).filter("start <= end")
    date_spine = periods.withColumn(
        "date", explode_date_range(F.col("start"), F.col("end"))
    )
    quote = F.when(F.col("date") >= F.col("valid_from"), F.col("quote"))
    rate = quote["exchange_rate"]
    return date_spine.select(
        "date",
        "target_currency",
        rate.alias("exchange_rate"),
        round_half_up(F.try_divide(F.lit(1), rate.try_cast(RATE_TYPE)), 6).alias(
            "inverse_rate"
        ),
        quote["date"].alias("quote_date"),
    )


def convert_sales(orders: DataFrame, rates: DataFrame, year: int) -> DataFrame:
    """Compute monthly revenue per store in every quoted currency, using order-date rates.

    Orders are pre-aggregated by store and day before the join fans them out across currencies.
    """
    daily_sales = (
        orders.filter(in_year("order_date", year) & F.isnotnull("final_amount"))
        .groupBy("store_id", utc_date("order_date").alias("date"))
        .agg(F.count("*").alias("orders"), total("final_amount").alias("revenue"))
    )
    unconverted_orders = F.when(F.isnull("exchange_rate"), F.col("orders")).otherwise(0)
    return (
        daily_sales.join(forward_fill_rates(rates, year), "date")
        .groupBy("store_id", year_month("date").alias("year_month"), "target_currency")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(unconverted_orders).alias("unconverted_orders"),
            sum_or_zero("revenue").alias("revenue_sar"),
            F.sum(F.col("revenue") * F.col("exchange_rate")).alias("revenue_converted"),
        )
    )


def exchange_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report the forward-filled rate and its inverse per currency and day of the report year."""
    tables = open_tables(spark, folder)
    return forward_fill_rates(
        tables.silver("exchange_rates"), tables.settings.report_year
    )


def sales_in_foreign_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue by store and month in every quoted currency for the report year."""
    tables = open_tables(spark, folder)
    orders = tables.silver("sales_orders", "store_id", "order_date", "final_amount")
    return convert_sales(
        orders, tables.silver("exchange_rates"), tables.settings.report_year
    )
