"""Customer cohort retention by month of first order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date, year_month
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.plans.tables import open_tables


def compute_cohort_activity(orders: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and revenue by cohort and months since first order.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row
    per month.
    """
    first_order_month = F.min("month").over(Window.partitionBy("customer_id"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return (
        orders.filter("order_status != 'cancelled'")
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.trunc(utc_date("order_date"), "month").alias("month"))
        .agg(F.count("*").alias("orders"), total("final_amount").alias("revenue"))
        .withColumn("cohort", first_order_month)
        .groupBy(
            year_month("cohort").alias("cohort_month"),
            F.round(F.months_between("month", "cohort"))
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            *("cohort_month", "months_since"),
            cohort_size.alias("cohort_customers"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention_rate"),
            *("orders", "revenue"),
            (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly retention and revenue for each acquisition cohort."""
    columns = "customer_id", "order_date", "order_status", "final_amount"
    return compute_cohort_activity(
        open_tables(spark, folder).silver("sales_orders", *columns)
    )
