"""A demand forecasting model trained on order history.

Sales per product and store are too sparse to estimate seasonality, so the model is top-down:
a Poisson regression on calendar features predicts total daily orders, which are then allocated
by each product-store pair's share. Both steps weight recent history more heavily.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.demand import (
    CONFIDENCE_LEVEL,
    CONFIDENCE_Z,
    HORIZON_DAYS,
    PRODUCT_STORE_KEY,
    build_product_store_grid,
    load_demand_orders,
    explode_forecast_dates,
)
from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.seasons import FIXED_SEASONS, get_season
from tillhouse.plans.tables import open_tables
from tillhouse.storage.scratch import materialize

# Power-law decay: a day's weight halves after about six months, then decays more slowly and never
# reaches 0, so history of any age contributes.
AGE_SCALE_DAYS = 2000
AGE_POWER = 8
# Shrinkage strength: the number of orders at which a pair's own history has the same weight as the
# prior from its product and store.
PRIOR_ORDERS = 10.0
# Expected magnitude of each calendar effect, on the log scale. Features are scaled by these priors,
# so that the single L2 penalty regularises weak effects more than strong ones.
YEARLY_TREND_PRIOR = 0.1
MONTH_PRIOR = 0.03
WEEKDAY_PRIOR = 0.3
SEASON_PRIOR = 0.7
# Outlier days far above peak-season volume, such as order backfills, don't reflect seasonality.
# They are downweighted by the square of their ratio to the threshold, which bounds their influence.
PEAK_QUANTILE = 0.95
PEAK_MARGIN = 2

_Z = float(CONFIDENCE_Z)


class _HistoryStats(NamedTuple):
    """The history's start date, recency-weighted order total and peak daily order count."""

    since: date | None
    orders: float
    peak: int


def _decay_weight(age: Column | int) -> Column | float:
    return (1 + age / AGE_SCALE_DAYS) ** -AGE_POWER


def _recency_weight(date_col: str, cutoff: date) -> Column:
    return _decay_weight(F.datediff(F.lit(cutoff), date_col))


def _build_calendar_features(
    spark: SparkSession, start_date: date, end_date: date, cutoff: date
) -> DataFrame:
    """Build trend, month, weekday and season features for each ``order_day`` in a date range."""
    features = [
        f"asinh(datediff(order_day, DATE '{cutoff}') / 365) * {YEARLY_TREND_PRIOR}",
        *(
            f"IF(month(order_day) = {month}, {MONTH_PRIOR}, 0)"
            for month in range(1, 13)
        ),
        *(
            f"IF(dayofweek(order_day) = {day}, {WEEKDAY_PRIOR}, 0)"
            for day in range(1, 8)
        ),
        *(
            f"IF(season = '{name}', {SEASON_PRIOR}, 0)"
            for name in ("ramadan", *FIXED_SEASONS)
        ),
    ]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    return (
        spark.range(1, numPartitions=1)
        .select(explode_date_range(start_date, end_date).alias("order_day"))
        .withColumn("season", get_season("order_day"))
        .select("order_day", feature_vector.alias("features"))
    )


def _forecast_totals(
    daily_totals: DataFrame, stats: _HistoryStats, cutoff: date
) -> tuple[DataFrame, float]:
    """Return the predicted ``total`` orders per ``forecast_date`` and the estimated dispersion.

    A count with mean m is assumed to have variance m + dispersion * m^2. The dispersion is the
    smallest value that gives 95% interval coverage over both the past year and the horizon's
    dates a year earlier, since some seasons are harder to predict than others.
    """
    spark = daily_totals.sparkSession
    ages = range(1, (cutoff - stats.since).days + 1)
    weighted_mean = stats.orders / sum(map(_decay_weight, ages))
    actual = F.zeroifnull("orders")
    outlier_weight = F.greatest(actual / (PEAK_MARGIN * stats.peak), F.lit(1.0)) ** -2
    training_data = (
        _build_calendar_features(spark, stats.since, cutoff - timedelta(days=1), cutoff)
        .join(daily_totals, "order_day", "left")
        .withColumns(
            {
                "label": actual / weighted_mean,
                "weight": outlier_weight * _recency_weight("order_day", cutoff),
            }
        )
    )
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1 / (1 + stats.orders), tol=1e-4
    ).fit(training_data)

    predicted = F.col("prediction") * weighted_mean
    day_offset = F.datediff("order_day", F.add_months(F.lit(cutoff), -12))
    daily_dispersion = (((actual - predicted) / _Z) ** 2 - predicted) / predicted**2
    seasonal_dispersion = F.when(day_offset < HORIZON_DAYS, daily_dispersion)
    required_dispersion = F.greatest(
        *(
            F.percentile(column, CONFIDENCE_LEVEL)
            for column in (daily_dispersion, seasonal_dispersion)
        )
    )
    (dispersion,) = (
        model.transform(training_data.filter(day_offset >= 0))
        .agg(required_dispersion)
        .first()
    )
    horizon = _build_calendar_features(
        spark, cutoff, cutoff + timedelta(days=HORIZON_DAYS - 1), cutoff
    )
    forecast = (
        model.transform(horizon)
        .select("order_day", predicted)
        .toDF("forecast_date", "total")
    )
    return forecast, max(round(dispersion, 6), 0.0)


def _estimate_pair_shares(
    products: DataFrame, stores: DataFrame, history: DataFrame, weighted_total: float
) -> DataFrame:
    """Estimate each pair's share of all orders, shrunk towards product share times store share."""

    def with_weighted_orders(
        df: DataFrame, output_col: str, join_keys: list[str]
    ) -> DataFrame:
        totals = history.groupBy(join_keys).agg(
            F.sum("weighted_orders").alias(output_col)
        )
        return df.join(totals, join_keys, "left").fillna(0, [output_col])

    pairs = build_product_store_grid(
        with_weighted_orders(products, "of_product", ["product_id"]),
        with_weighted_orders(stores, "of_store", ["store_id"]),
    )
    pairs = with_weighted_orders(pairs, "of_pair", PRODUCT_STORE_KEY)
    expected = F.col("of_product") * F.col("of_store") / weighted_total
    affinity = (F.col("of_pair") + PRIOR_ORDERS) / (expected + PRIOR_ORDERS)
    return pairs.select(
        *PRODUCT_STORE_KEY, (expected * affinity / weighted_total).alias("share")
    )


def fit_and_forecast_demand(
    products: DataFrame, stores: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before ``cutoff`` and return a 90-day forecast from that date, with actuals.

    The bounds are the central 95% prediction interval of an overdispersed Poisson count. The upper
    bound is corrected for skewness; a normal interval would miss single orders of slow sellers.
    """
    products = products.select("product_id")
    stores = stores.select("store_id")
    daily_orders = materialize(
        orders.groupBy(*PRODUCT_STORE_KEY, "order_day").agg(
            F.count("*").alias("orders")
        )
    )
    history = daily_orders.filter(F.col("order_day") < cutoff)
    history = history.withColumn(
        "weighted_orders", F.col("orders") * _recency_weight("order_day", cutoff)
    )
    daily_totals = history.groupBy("order_day").agg(
        *(F.sum(name).alias(name) for name in ("orders", "weighted_orders"))
    )
    peak = F.percentile_approx("orders", PEAK_QUANTILE)
    stats = _HistoryStats(
        *daily_totals.agg(F.min("order_day"), F.sum("weighted_orders"), peak).first()
    )

    if stats.since is None:
        predictions = explode_forecast_dates(
            build_product_store_grid(products, stores), cutoff
        )
        mean, dispersion = F.lit(0.0), 0.0
    else:
        shares = _estimate_pair_shares(products, stores, history, stats.orders)
        predicted_totals, dispersion = _forecast_totals(daily_totals, stats, cutoff)
        predictions = explode_forecast_dates(shares, cutoff).join(
            F.broadcast(predicted_totals), "forecast_date"
        )
        # Casting to float drops the least significant digits, which vary with summation order.
        mean = (F.col("share") * F.col("total")).cast("float").cast("double")

    actuals = daily_orders.filter(F.col("order_day") >= cutoff)
    actuals = actuals.withColumnRenamed("order_day", "forecast_date")
    margin = F.sqrt(mean + mean**2 * dispersion) * _Z
    skew_correction = (_Z**2 - 1) / 6
    return predictions.join(
        actuals, [*PRODUCT_STORE_KEY, "forecast_date"], "left"
    ).select(
        *PRODUCT_STORE_KEY,
        "forecast_date",
        F.zeroifnull("orders").alias("actual_demand"),
        mean.alias("predicted_demand"),
        F.greatest(mean - margin, F.lit(0.0)).alias("lower_bound"),
        (mean + margin + skew_correction).alias("upper_bound"),
    )


def demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the demand model on the last 90 days."""
    tables = open_tables(spark, folder)
    cutoff = tables.settings.today - timedelta(days=HORIZON_DAYS)
    products = tables.silver("products", "product_id")
    stores = tables.silver("stores", "store_id")
    return fit_and_forecast_demand(products, stores, load_demand_orders(tables), cutoff)
