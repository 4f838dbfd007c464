"""Fulfilment analytics: expected carrier scans, delivery SLAs and return rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, utc_date, year_month
from tillhouse.functions.labels import map_to_label
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.operators.joins import HotKeys, skew_aware_left_join, lookup_dimension
from tillhouse.plans.tables import open_tables

# Delivery SLA for each region, in days from pickup.
TRANSIT_DAYS = {
    2: ["Riyadh Region"],
    3: ["Makkah Region", "Eastern Region"],
    5: ["Madinah Region", "Asir Region"],
}
REMOTE_TRANSIT_DAYS = 7
RETURN_TRIP_DAYS = 3


def _transit_days(region_col: str) -> Column:
    return map_to_label(region_col, TRANSIT_DAYS, REMOTE_TRANSIT_DAYS)


def _scan_event(
    event_seq: int,
    event_type: str,
    days_after_pickup: Column | int,
    location: Column | str,
) -> Column:
    return F.struct(
        F.lit(event_seq).alias("event_seq"),
        F.lit(event_type).alias("event_type"),
        F.date_add("pickup", days_after_pickup).alias("event_date"),
        F.lit(location).alias("location"),
    )


def build_expected_scans(
    orders: DataFrame, shipments: DataFrame, customers: DataFrame, year: int
) -> DataFrame:
    """Build the four expected carrier scans per shipment for non-cancelled orders in ``year``.

    Pickup is the day after the order. Orders that have no shipment yet are also included.
    """
    non_cancelled_orders = orders.filter(
        in_year("order_date", year) & (F.col("order_status") != "cancelled")
    )
    addresses = customers.select("customer_id", "city", "region")
    routes = lookup_dimension(
        non_cancelled_orders, addresses, "customer_id", "order_id"
    ).select(
        "order_id",
        "city",
        (F.col("order_status") == "returned").alias("is_returned"),
        F.date_add(utc_date("order_date"), 1).alias("pickup"),
        _transit_days("region").alias("transit_days"),
    )
    shipments = shipments.select("order_id", "shipping_id", "carrier")
    hot_keys = HotKeys(shipments, "order_id", "shipping_id")
    order_shipments = skew_aware_left_join(
        routes, shipments, "order_id", hot_right=hot_keys
    )

    transit_days = F.col("transit_days")
    city = F.col("city")
    return_scan = _scan_event(
        4, "returned", transit_days + RETURN_TRIP_DAYS, "Return Hub"
    )
    scans = F.array(
        _scan_event(1, "picked_up", 0, "Warehouse"),
        _scan_event(2, "in_transit", 1, "Sorting Hub"),
        _scan_event(3, "out_for_delivery", transit_days - 1, city),
        F.when(F.col("is_returned"), return_scan).otherwise(
            _scan_event(4, "delivered", transit_days, city)
        ),
    )
    return order_shipments.select("order_id", "shipping_id", "carrier", F.inline(scans))


def compute_on_time_rates(shipments: DataFrame) -> DataFrame:
    """Compute on-time rates by carrier and region, ignoring null or negative delivery times."""
    delivery_days = F.when(F.col("delivery_days") >= 0, F.col("delivery_days"))
    on_time_count = F.count_if(delivery_days <= F.col("expected_days"))
    return (
        shipments.withColumn("expected_days", _transit_days("delivery_region"))
        .groupBy("carrier", "delivery_region", "expected_days")
        .agg(
            F.count("*").alias("shipments"),
            on_time_count.alias("on_time"),
            (F.count(delivery_days) - on_time_count).alias("late"),
            F.try_divide(on_time_count, F.count(delivery_days)).alias("on_time_rate"),
            F.avg(delivery_days).alias("avg_delivery_days"),
        )
    )


def compute_return_rates(orders: DataFrame, return_requests: DataFrame) -> DataFrame:
    """Compute return rates by order month, reason and status, relative to that month's orders.

    Requests are pre-aggregated per order, reason and status to limit join fan-out.
    Each order is counted only on its first joined row, so the orders are scanned only once.
    """
    dated_orders = orders.filter("order_date IS NOT NULL").select(
        "order_id",
        F.trunc(utc_date("order_date"), "month").alias("month"),
        "final_amount",
    )
    days_to_resolve = F.datediff("resolution_date", "request_date")
    returns_per_order = return_requests.groupBy(
        "order_id", "return_reason", "status"
    ).agg(
        F.count("*").alias("returns"),
        total("refund_amount").alias("refunded"),
        F.sum(days_to_resolve).alias("days"),
        F.count(days_to_resolve).alias("resolved"),
    )
    row_num = F.row_number().over(
        Window.partitionBy("order_id").orderBy("return_reason", "status")
    )
    monthly_returns = (
        dated_orders.join(
            returns_per_order.withColumn("place", row_num), "order_id", "left"
        )
        .groupBy("month", "return_reason", "status")
        .agg(
            F.count_if(F.zeroifnull("place") <= 1).alias("orders"),
            F.sum("returns").alias("returns"),
            sum_or_zero("refunded").alias("refunded"),
            sum_or_zero(F.col("final_amount") * F.col("returns")).alias("ordered"),
            F.try_divide(F.sum("days"), F.sum("resolved")).alias("avg_days_to_resolve"),
        )
        .withColumn("orders", F.sum("orders").over(Window.partitionBy("month")))
    )
    return monthly_returns.filter("returns > 0").select(
        year_month("month").alias("year_month"),
        *("return_reason", "status", "returns", "orders"),
        (F.col("returns") / F.col("orders")).alias("return_rate"),
        "refunded",
        F.when(F.col("ordered") > 0, F.try_divide("refunded", "ordered")).alias(
            "refund_ratio"
        ),
        "avg_days_to_resolve",
    )


def shipment_scan_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the report year's shipments into expected carrier scans, with dates and locations."""
    tables = open_tables(spark, folder)
    return build_expected_scans(
        tables.silver(
            "sales_orders", "order_id", "customer_id", "order_date", "order_status"
        ),
        tables.silver("shipping_details", "shipping_id", "order_id", "carrier"),
        tables.silver("customers", "customer_id", "city", "region"),
        tables.settings.report_year,
    )


def delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Measure on-time delivery against the regional targets, by carrier and region."""
    return compute_on_time_rates(open_tables(spark, folder).silver("shipping_details"))


def return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return rate, refund ratio and days to resolve by order month, reason and status."""
    tables = open_tables(spark, folder)
    orders = tables.silver("sales_orders", "order_id", "order_date", "final_amount")
    return compute_return_rates(orders, tables.silver("return_requests"))
