"""Historical demand and the baseline planning forecast per product and store."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_date_range, is_weekend, utc_date
from tillhouse.functions.labels import case_when, map_to_label
from tillhouse.functions.money import to_decimal, round_half_up, rounded_ratio
from tillhouse.functions.seasons import in_ramadan
from tillhouse.operators.frames import repartition_across_cores
from tillhouse.plans.tables import Tables, open_tables

PRODUCT_STORE_KEY = ["product_id", "store_id"]
HORIZON_DAYS = 90
NUM_STORE_BUCKETS = 64

# The planning assumptions behind the forecast.
DEFAULT_DAILY_DEMAND = 1.5
SEASON_FACTORS = {
    "ramadan": Decimal("1.75"),
    "weekend": Decimal("0.75"),
    "weekday": Decimal(1),
}
CATEGORY_BOOSTS = {
    Decimal("1.3"): ["Food", "Grocery", "Personal Care"],
    Decimal("1.1"): ["Electronics", "Fashion"],
}
RELATIVE_DEVIATION = Decimal("0.25")
CONFIDENCE_LEVEL = 0.95
CONFIDENCE_Z = Decimal("1.96")
SATURDAY = 5


def load_demand_orders(tables: Tables) -> DataFrame:
    """Load the product, store and UTC date of every non-cancelled order."""
    orders = tables.silver(
        "sales_orders", *PRODUCT_STORE_KEY, "order_date", "order_status"
    )
    non_cancelled_orders = orders.filter("order_status != 'cancelled'")
    return non_cancelled_orders.select(
        *PRODUCT_STORE_KEY, utc_date("order_date").alias("order_day")
    )


def compute_average_demand(orders: DataFrame) -> DataFrame:
    """Compute each product-store pair's average daily orders between its first and last order."""
    pair_stats = orders.groupBy(*PRODUCT_STORE_KEY).agg(
        F.count("*").alias("order_count"),
        F.datediff(F.max("order_day"), F.min("order_day")).alias("span_days"),
    )
    return pair_stats.withColumn(
        "avg_daily_demand", rounded_ratio("order_count", "span_days")
    )


def build_product_store_grid(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Cross join products and stores to get the grain that forecasts are published at.

    The grid is no larger than the output and doesn't grow with order volume. Stores are hashed
    into buckets and products are replicated to each, so neither side has to fit on one executor.
    """
    store_bucket = F.pmod(F.hash("store_id"), F.lit(NUM_STORE_BUCKETS))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(NUM_STORE_BUCKETS - 1)))
    return (
        products.withColumn("store_group", all_buckets)
        .join(stores.withColumn("store_group", store_bucket), "store_group")
        .drop("store_group")
    )


def explode_forecast_dates(pairs: DataFrame, start_date: date) -> DataFrame:
    """Explode each product-store pair into one row per ``forecast_date`` in the horizon."""
    end_date = start_date + timedelta(days=HORIZON_DAYS - 1)
    return repartition_across_cores(pairs, *PRODUCT_STORE_KEY).withColumn(
        "forecast_date", explode_date_range(start_date, end_date)
    )


def _daily_forecast_metrics(base_demand: Column, season_factor: Decimal) -> Column:
    """Build a struct of daily forecast metrics, rounding to one decimal place at each step."""
    demand = F.round(base_demand * season_factor, 1)
    stddev = F.round(demand * RELATIVE_DEVIATION, 1)
    margin = stddev * CONFIDENCE_Z
    return F.struct(
        demand.cast("double").alias("predicted_demand"),
        round_half_up(F.greatest(demand - margin, F.lit(0)), 1).alias("lower_bound"),
        round_half_up(demand + margin, 1).alias("upper_bound"),
        F.lit(CONFIDENCE_LEVEL).alias("confidence_level"),
        stddev.cast("double").alias("prediction_std"),
        F.lit(float(season_factor)).alias("season_factor"),
    )


def forecast_baseline_demand(
    products: DataFrame, stores: DataFrame, history: DataFrame, start_date: date
) -> DataFrame:
    """Forecast 90 days, with bounds, by scaling each pair's average demand by season and category.

    There are only three day types, so each pair's metrics are precomputed before exploding by
    date. Planning runs weekly: ``training_date`` is the Saturday before ``start_date``.
    """
    grid = build_product_store_grid(
        products.select("product_id", "product_name", "category"),
        stores.selectExpr(
            "store_id", "store_name", "city AS store_city", "region AS store_region"
        ),
    )
    baseline = F.coalesce("avg_daily_demand", F.lit(DEFAULT_DAILY_DEMAND))
    category_boost = map_to_label("category", CATEGORY_BOOSTS, Decimal(1))
    boosted_demand = to_decimal(baseline) * category_boost
    pairs = grid.join(history, PRODUCT_STORE_KEY, "left").select(
        *grid.columns,
        baseline.alias("historical_avg_demand"),
        category_boost.cast("double").alias("category_boost"),
        *(
            _daily_forecast_metrics(boosted_demand, factor).alias(day_type)
            for day_type, factor in SEASON_FACTORS.items()
        ),
    )
    daily_metrics = case_when(
        [
            (in_ramadan("forecast_date"), F.col("ramadan")),
            (is_weekend("forecast_date"), F.col("weekend")),
        ],
        F.col("weekday"),
    )
    last_saturday = start_date - timedelta(
        days=(start_date.weekday() - SATURDAY - 1) % 7 + 1
    )
    return (
        explode_forecast_dates(pairs, start_date)
        .withColumn("figures", daily_metrics)
        .select(
            *grid.columns,
            *("forecast_date", "figures.*", "historical_avg_demand", "category_boost"),
            F.lit(last_saturday).alias("training_date"),
            F.year("forecast_date").alias("year"),
            F.month("forecast_date").alias("month"),
            F.dayofmonth("forecast_date").alias("day"),
        )
    )


def forecasts(tables: Tables) -> DataFrame:
    """Build the baseline planning forecast, starting today, for all current products and stores."""
    history = compute_average_demand(load_demand_orders(tables))
    products = tables.silver("products")
    stores = tables.silver("stores")
    return forecast_baseline_demand(products, stores, history, tables.settings.today)


def historical_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return average daily orders for each product-store pair with order history."""
    return compute_average_demand(load_demand_orders(open_tables(spark, folder)))
