"""Inventory analytics: the stock ledger and replenishment planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.demand import PRODUCT_STORE_KEY, forecasts
from tillhouse.functions.dates import utc_date, year_month
from tillhouse.functions.money import to_decimal, round_half_up
from tillhouse.plans.tables import open_tables


def build_stock_ledger(movements: DataFrame) -> DataFrame:
    """Compute monthly movements and running balances per product and store, null dates first."""
    quantity = F.col("quantity").cast("bigint")
    net_change = F.col("stock_in") - F.col("stock_out")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("month")
    )
    return (
        movements.groupBy(
            *PRODUCT_STORE_KEY,
            F.trunc(utc_date("movement_date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("movements"),
            F.sum(F.greatest(quantity, F.lit(0))).alias("stock_in"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("stock_out"),
        )
        .select(
            *PRODUCT_STORE_KEY,
            year_month("month").alias("year_month"),
            "movements",
            (closing_balance - net_change).alias("opening_balance"),
            *("stock_in", "stock_out"),
            closing_balance.alias("closing_balance"),
        )
    )


def plan_replenishment(
    products: DataFrame, forecast: DataFrame, as_of_date: date
) -> DataFrame:
    """Project each product's reorder date, stockout date and order quantity from available stock."""
    daily_demand = forecast.groupBy("product_id", "forecast_date").agg(
        F.sum(to_decimal("predicted_demand")).alias("units")
    )
    stock_levels = products.select(
        "product_id",
        (F.col("current_stock").cast("bigint") - F.zeroifnull("reserved_stock")).alias(
            "available"
        ),
        F.zeroifnull("reorder_level").alias("reorder_level"),
        "cost_price",
    )
    cumulative_demand = F.sum("units").over(
        Window.partitionBy("product_id").orderBy("forecast_date")
    )
    # With no stores there are no forecast rows, so stock stays at its level on the as-of date.
    projection_date = F.coalesce("forecast_date", F.lit(as_of_date))
    remaining_stock = F.col("remainder")
    shortfall = F.ceil(
        F.col("units") + F.col("reorder_level") - F.col("available")
    ).cast("bigint")
    order_quantity = F.when(shortfall < 0, 0).otherwise(shortfall)
    return (
        stock_levels.join(daily_demand, "product_id", "left")
        .withColumn("remainder", F.col("available") - F.zeroifnull(cumulative_demand))
        .groupBy(stock_levels.columns)
        .agg(
            F.zeroifnull(F.sum("units")).alias("units"),
            F.min(
                F.when(remaining_stock <= F.col("reorder_level"), projection_date)
            ).alias("reorder_date"),
            F.min(F.when(remaining_stock <= 0, projection_date)).alias("stockout_date"),
        )
        .select(
            *("product_id", "available"),
            F.col("units").cast("double").alias("forecast_units"),
            *("reorder_date", "stockout_date"),
            order_quantity.alias("order_quantity"),
            round_half_up(order_quantity * to_decimal("cost_price")).alias(
                "order_cost"
            ),
        )
    )


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly stock in, stock out and running balance per product and store."""
    tables = open_tables(spark, folder)
    return build_stock_ledger(
        tables.silver(
            "inventory_movements", *PRODUCT_STORE_KEY, "quantity", "movement_date"
        )
    )


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's available stock with its 90-day forecast demand across all stores."""
    tables = open_tables(spark, folder)
    return plan_replenishment(
        tables.silver("products"), forecasts(tables), tables.settings.today
    )
