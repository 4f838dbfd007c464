"""Build the five dimensions of the star schema from silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    explode_date_range,
    is_weekend,
    utc_date,
    year_month,
)
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.labels import case_when, map_to_label
from tillhouse.functions.money import to_decimal, rounded_percent

DAYS_BEFORE_FIRST_ORDER = 30
DAYS_AFTER_LAST_ORDER = 730

# Administrative regions by sales zone.
STORE_ZONES = {
    "Central": ["Riyadh Region"],
    "Western": ["Makkah Region", "Madinah Region"],
    "Eastern": ["Eastern Region"],
}
CUSTOMER_ZONES = STORE_ZONES | {
    "Southern": ["Asir Region", "Jizan Region", "Najran Region"]
}

# Exclusive upper price bound of each tier, in SAR; all other products are "Luxury".
PRICE_TIERS = {"Budget": 100, "Mid-Range": 500, "Premium": 2000}

# Payment methods by payment type.
PAYMENT_TYPES = {
    "Card": ["visa", "mastercard", "mada"],
    "BNPL": ["tamara", "tabby"],
    "Digital Wallet": ["stc pay"],
    "Cash": ["cash on delivery"],
}

_CALENDAR_NUMBERS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.dayofmonth,
    "day_of_week": F.dayofweek,
    "day_of_year": F.dayofyear,
    "week_of_year": F.weekofyear,
}
_CALENDAR_LABELS = {
    "month_name": "MMMM",
    "month_short": "MMM",
    "day_name": "EEEE",
    "day_short": "EEE",
    "quarter_label": "'Q'Q-yyyy",
}


def dates(orders: DataFrame) -> DataFrame:
    """Build a daily calendar from a month before the first order to two years after the last."""
    day = F.col("full_date")
    bounds = orders.agg(
        F.min("order_date").alias("earliest"), F.max("order_date").alias("latest")
    )
    calendar = bounds.select(
        explode_date_range(
            F.date_sub(utc_date("earliest"), DAYS_BEFORE_FIRST_ORDER),
            F.date_add(utc_date("latest"), DAYS_AFTER_LAST_ORDER),
        ).alias("full_date")
    )
    return calendar.select(
        (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).alias(
            "date_key"
        ),
        day,
        *(date_part(day).alias(name) for name, date_part in _CALENDAR_NUMBERS.items()),
        *(
            F.date_format(day, pattern).alias(name)
            for name, pattern in _CALENDAR_LABELS.items()
        ),
        year_month(day).alias("year_month"),
        F.year(day).alias("fiscal_year"),
        is_weekend(day).cast("int").alias("is_weekend"),
        (~is_weekend(day)).cast("int").alias("is_weekday"),
    )


def customers(silver: DataFrame) -> DataFrame:
    """Build the customer dimension. Unmapped or null regions get the "Northern" sales zone."""
    return silver.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_name",
        "email",
        "phone",
        "city",
        "region",
        map_to_label("region", CUSTOMER_ZONES, "Northern").alias("region_zone"),
        F.col("created_at").alias("customer_since"),
        F.col("updated_at").alias("last_updated"),
    )


def products(silver: DataFrame) -> DataFrame:
    """Build the product dimension with margin, tier and stock status. Null prices are "Luxury"."""
    price = F.col("unit_price")
    stock = F.col("current_stock")
    tier_cases = [(price < limit, tier) for tier, limit in PRICE_TIERS.items()]
    stock_cases = [
        (stock <= 0, "Out of Stock"),
        (stock <= F.col("reorder_level"), "Low Stock"),
    ]
    return silver.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "product_status",
        "unit_price",
        "cost_price",
        rounded_percent(to_decimal(price) - to_decimal("cost_price"), price).alias(
            "margin_pct"
        ),
        case_when(tier_cases, "Luxury").alias("price_tier"),
        "current_stock",
        "reserved_stock",
        "reorder_level",
        case_when(stock_cases, "In Stock").alias("stock_status"),
        F.col("created_at").alias("listed_at"),
        F.col("updated_at").alias("last_updated"),
    )


def stores(silver: DataFrame) -> DataFrame:
    """Build the store dimension. Regions outside the three main sales zones map to "Other"."""
    return silver.select(
        surrogate_key("store_id").alias("store_key"),
        "store_id",
        "store_name",
        "city",
        "region",
        "store_type",
        map_to_label("region", STORE_ZONES, "Other").alias("region_zone"),
        F.col("created_at").alias("opened_at"),
        F.col("updated_at").alias("last_updated"),
    )


def payment_methods(payments: DataFrame) -> DataFrame:
    """Return one row per payment method, including null, with its alphabetically first gateway."""
    methods = payments.groupBy("payment_method").agg(
        F.min("payment_gateway").alias("payment_gateway")
    )
    payment_type = map_to_label("payment_method", PAYMENT_TYPES, "Other")
    return methods.select(
        surrogate_key("payment_method").alias("payment_method_key"),
        "payment_method",
        "payment_gateway",
        payment_type.alias("payment_type"),
        (payment_type != "Cash").cast("int").alias("is_digital"),
        (payment_type == "BNPL").cast("int").alias("is_bnpl"),
    )
