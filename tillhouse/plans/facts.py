"""Build the fact tables of the star schema from silver tables and the dimensions.

An unmatched dimension lookup produces a null foreign key; the fact row is never dropped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_date_key, utc_date
from tillhouse.functions.keys import composite_key, surrogate_key
from tillhouse.functions.labels import case_when
from tillhouse.functions.money import (
    to_decimal,
    round_half_up,
    rounded_difference,
    rounded_percent,
    rounded_ratio,
    sum_or_null,
)
from tillhouse.operators.frames import is_small
from tillhouse.operators.joins import HotKeys, skew_aware_left_join, lookup_dimension
from tillhouse.storage.writes import MONTH_COLUMN, repartition_by_month

Dimensions = Mapping[str, DataFrame]

# For each sales dimension: the natural key to join on, followed by the columns to look up.
SALES_LOOKUPS = {
    "dim_customers": ("customer_id", "customer_key"),
    "dim_products": ("product_id", "product_key", "cost_price"),
    "dim_stores": ("store_id", "store_key"),
    "dim_date": ("full_date", "date_key"),
    "dim_payment_method": ("payment_method", "payment_method_key"),
}
SMALL_DIMENSIONS = ("dim_products", "dim_stores", "dim_date", "dim_payment_method")

SALES_COLUMNS = """
    fact_sales_key date_key customer_key product_key store_key payment_method_key order_id quantity
    order_status carrier payment_method shipping_status payment_status settlement_status
    delivery_days unit_price discount_amount total_amount vat_amount final_amount gateway_fee
    shipping_cost cost_price estimated_profit is_refund order_date shipped_date actual_delivery
""".split()

ORDER_COLUMNS = """
    order_id date_key customer_key product_key store_key payment_method_key payments shipments
    final_amount gateway_fee shipping_cost estimated_profit is_refund
""".split()

AD_SPEND_COLUMNS = """
    fact_ad_spend_key date_key date campaign_name platform currency country campaign_type
    campaign_category impressions clicks spend_sar conversions revenue_sar roas cost_per_click
    cost_per_mille ctr_pct cost_per_conversion net_revenue_sar
""".split()

COMPETITOR_PRICING_COLUMNS = """
    fact_competitor_key date_key product_key scrape_id scrape_date scrape_timestamp competitor_id
    competitor_name competitor_country product_name product_category product_subcategory currency
    in_stock current_price original_price discount_percentage rating review_count our_unit_price
    price_diff_sar price_diff_pct competitive_position
""".split()


def order_lines(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Left join orders to payments and shipments, with one row per order, payment and shipment."""
    payments = payments.filter("order_id IS NOT NULL")
    payment_hot_keys = HotKeys(payments, "order_id", "payment_id", multiplied=True)
    shipment_hot_keys = HotKeys(shipments, "order_id", "shipping_id", multiplied=True)
    joined = skew_aware_left_join(
        orders, payments, "order_id", hot_right=payment_hot_keys
    )
    return skew_aware_left_join(
        joined, shipments, "order_id", payment_hot_keys, shipment_hot_keys
    )


def sales(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    dimensions: Dimensions,
    to_store: bool = False,
) -> DataFrame:
    """Build the sales fact at the order, payment and shipment grain.

    Order amounts repeat on every line; sum them over :func:`order_totals` to avoid double counting.

    Surrogate keys are long and don't compress. When the output will be written (``to_store``),
    rows are therefore repartitioned by month before the broadcastable dimensions are joined.
    """
    small_dims = {
        name
        for name in SALES_LOOKUPS
        if to_store and is_small(_select_lookup_columns(dimensions, name))
    }
    repartition_first = small_dims.issuperset(SMALL_DIMENSIONS)
    defer_customer_join = repartition_first and "dim_customers" in small_dims
    lines = order_lines(
        (
            orders
            if defer_customer_join
            else _with_customer_key(orders, dimensions, orders)
        ),
        payments.select(
            "payment_id",
            "order_id",
            "payment_method",
            "payment_status",
            "settlement_status",
            "gateway_fee",
        ),
        shipments.select(
            "shipping_id",
            "order_id",
            "carrier",
            "shipping_status",
            "shipping_cost",
            "shipped_date",
            "actual_delivery",
            "delivery_days",
        ),
    )
    if repartition_first:
        lines = repartition_by_month(lines, to_date_key(utc_date("order_date")))
    if defer_customer_join:
        lines = _with_customer_key(lines, dimensions, orders)
    line_id = F.struct("order_id", "payment_id", "shipping_id")
    return (
        _with_other_keys_and_profit(lines, dimensions, line_id)
        .withColumn("fact_sales_key", surrogate_key("order_id"))
        .select([*SALES_COLUMNS, MONTH_COLUMN] if repartition_first else SALES_COLUMNS)
    )


def order_totals(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build a sales fact with exactly one row per order, using its last payment's method."""
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        sum_or_null("gateway_fee").alias("gateway_fee"),
        F.max_by("payment_method", F.col("payment_id").cast("bigint")).alias(
            "payment_method"
        ),
    )
    shipment_totals = shipments.groupBy("order_id").agg(
        F.count("*").alias("shipments"),
        sum_or_null("shipping_cost").alias("shipping_cost"),
    )
    totals = (
        orders.join(payment_totals, "order_id", "left")
        .join(shipment_totals, "order_id", "left")
        .fillna(0, ["payments", "shipments", "gateway_fee", "shipping_cost"])
    )
    # Rows are still hash-partitioned by order ID, so only the customer join adds a shuffle.
    enriched = _with_customer_key(totals, dimensions, orders)
    return _with_other_keys_and_profit(enriched, dimensions, "order_id").select(
        ORDER_COLUMNS
    )


def ad_spend(ads: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build daily campaign metrics with click-through rate, cost per conversion and net revenue."""
    key = composite_key("date", "campaign_name", "platform", "country")
    metrics = ads.withColumnsRenamed({"cpc": "cost_per_click", "cpm": "cost_per_mille"})
    metrics = metrics.withColumns(
        {
            "fact_ad_spend_key": key,
            "ctr_pct": rounded_percent("clicks", "impressions", places=4),
            "cost_per_conversion": F.when(
                F.col("conversions") > 0, rounded_ratio("spend_sar", "conversions")
            ),
            "net_revenue_sar": rounded_difference("revenue_sar", "spend_sar"),
        }
    )
    df = _with_date_key(metrics, F.col("date"), dimensions, "fact_ad_spend_key")
    return df.select(AD_SPEND_COLUMNS)


def competitor_pricing(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join each scraped offer to all catalog products with the same name, ignoring case.

    If either price is null, the position defaults to "Same price" and ``price_diff_sar`` is null.
    """
    join_key = F.lower("product_name")
    catalog = dimensions["dim_products"].select(
        join_key.alias("match_name"),
        "product_key",
        F.col("unit_price").alias("our_unit_price"),
    )
    df = _with_date_key(offers, F.col("scrape_date"), dimensions, "scrape_id")
    joined = lookup_dimension(
        df.withColumn("match_name", join_key), catalog, "match_name", "scrape_id"
    )

    price = F.col("current_price")
    our_price = F.col("our_unit_price")
    cases = [
        (price < our_price, "We are more expensive"),
        (price > our_price, "We are cheaper"),
    ]
    return joined.withColumns(
        {
            "fact_competitor_key": composite_key("scrape_id", "competitor_id"),
            "price_diff_sar": rounded_difference(price, our_price),
            "price_diff_pct": rounded_percent(
                to_decimal(price) - to_decimal(our_price), our_price
            ),
            "competitive_position": case_when(cases, "Same price"),
        }
    ).select(COMPETITOR_PRICING_COLUMNS)


def _with_date_key(
    df: DataFrame, day: Column, dimensions: Dimensions, row_id: str
) -> DataFrame:
    calendar = dimensions["dim_date"].select("full_date", "date_key")
    return lookup_dimension(
        df.withColumn("full_date", day), calendar, "full_date", row_id
    )


def _select_lookup_columns(dimensions: Dimensions, name: str) -> DataFrame:
    return dimensions[name].select(*SALES_LOOKUPS[name])


def _with_customer_key(
    df: DataFrame, dimensions: Dimensions, orders: DataFrame
) -> DataFrame:
    """Join customers, the only dimension that keeps growing, detecting hot keys from ``orders``."""
    customers = _select_lookup_columns(dimensions, "dim_customers")
    return skew_aware_left_join(
        df, customers, "customer_id", HotKeys(orders, "customer_id", "order_id")
    )


def _with_other_keys_and_profit(
    sales_df: DataFrame, dimensions: Dimensions, row_id: Column | str
) -> DataFrame:
    """Add the remaining dimension keys, the estimated profit and the refund flag.

    The small dimensions are joined last to avoid shuffling their surrogate keys.
    """
    df = base_df = sales_df.withColumn("full_date", utc_date("order_date"))
    for name in SMALL_DIMENSIONS:
        dimension = _select_lookup_columns(dimensions, name)
        key = SALES_LOOKUPS[name][0]
        df = skew_aware_left_join(
            df, dimension, key, hot_left=HotKeys(base_df, key, row_id)
        )
    cogs = F.zeroifnull("cost_price") * F.col("quantity")
    handling_cost = F.zeroifnull("gateway_fee") + F.zeroifnull("shipping_cost")
    return df.withColumns(
        {
            "estimated_profit": round_half_up(
                F.col("final_amount") - cogs - handling_cost
            ),
            "is_refund": F.col("order_status").eqNullSafe("refunded").cast("int"),
        }
    )
