"""Customer value analytics: RFM (recency, frequency, monetary) scores, segments and 12-month CLV."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.labels import case_when, map_to_value
from tillhouse.functions.money import (
    to_decimal,
    round_half_up,
    rounded_ratio,
    sum_or_zero,
    total,
)
from tillhouse.plans.tables import Tables, open_tables

# Thresholds for scores 5, 4, 3 and 2; anything else scores 1.
RECENCY_THRESHOLDS_DAYS = (30, 90, 180, 365)
FREQUENCY_THRESHOLDS = (200, 100, 50, 10)
MONETARY_THRESHOLDS = (50_000, 20_000, 5_000, 1_000)

RFM_SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
DEFAULT_ORDER_VALUE = 150.0


class Segment(NamedTuple):
    """A marketing segment.

    Attributes:
        scores: The inclusive (min, max) score range for each of ``RFM_SCORE_COLUMNS``.
        base_orders, orders_per_point: Annual orders are predicted as
            ``base_orders + orders_per_point * frequency_score``.
    """

    scores: tuple[tuple[int, int], ...]
    churn_probability: float
    base_orders: str = "3.5"
    orders_per_point: int = 0


# Order matters: a customer is assigned to the first matching segment.
SEGMENTS = {
    "Champions": Segment(((4, 5), (4, 5), (4, 5)), 0.045, "15", 50),
    "Loyal": Segment(((3, 5), (3, 5), (3, 5)), 0.1, "10", 30),
    "New": Segment(((4, 5), (1, 2), (1, 5)), 0.3, "12.5"),
    "Potential Loyalist": Segment(((3, 5), (2, 5), (2, 5)), 0.175),
    "Promising": Segment(((3, 5), (1, 2), (2, 5)), 0.3, "12.5"),
    "Need Attention": Segment(((2, 2), (3, 5), (1, 5)), 0.45),
    "About to Sleep": Segment(((2, 2), (1, 5), (1, 5)), 0.6),
    "Cant Lose": Segment(((1, 1), (4, 5), (1, 5)), 0.525, "5", 10),
    "At Risk": Segment(((1, 1), (2, 5), (1, 5)), 0.7, "5", 10),
    "Hibernating": Segment(((1, 5), (1, 5), (1, 5)), 0.85),
}


def load_customer_orders(tables: Tables) -> DataFrame:
    """Load the order columns needed for RFM metrics, regardless of order status."""
    return tables.silver("sales_orders", "customer_id", "order_date", "final_amount")


def compute_rfm_metrics(
    customers: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Return every customer with their last order date, recency in days, order count and spend.

    Orders are aggregated before the join, so high-volume shared accounts don't skew it.
    """
    total_spend = total("final_amount")
    order_metrics = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.datediff(F.lit(as_of_date), F.max(utc_date("order_date"))).alias(
            "recency_days"
        ),
        F.count("*").alias("total_orders"),
        round_half_up(total_spend).alias("total_spend"),
        rounded_ratio(total_spend, F.count("final_amount")).alias("avg_order_value"),
    )
    return customers.join(order_metrics, "customer_id", "left").fillna(
        0, ["total_orders"]
    )


def _score(conditions: list[Column]) -> Column:
    return case_when(zip(conditions, (5, 4, 3, 2), strict=True), 1)


def with_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add the three RFM scores (1 to 5, based on fixed thresholds) and their sum."""
    scored_customers = rfm_metrics.withColumns(
        {
            "recency_score": _score(
                [F.col("recency_days") <= days for days in RECENCY_THRESHOLDS_DAYS]
            ),
            "frequency_score": _score(
                [F.col("total_orders") >= count for count in FREQUENCY_THRESHOLDS]
            ),
            "monetary_score": _score(
                [F.col("total_spend") >= spend for spend in MONETARY_THRESHOLDS]
            ),
        }
    )
    return scored_customers.withColumn(
        "rfm_total", F.expr(" + ".join(RFM_SCORE_COLUMNS))
    )


def _matches_segment(segment: Segment) -> Column:
    ranges = zip(RFM_SCORE_COLUMNS, segment.scores, strict=True)
    return F.expr(
        " AND ".join(f"{name} BETWEEN {low} AND {high}" for name, (low, high) in ranges)
    )


def with_segment(scored_customers: DataFrame) -> DataFrame:
    """Add each customer's marketing segment based on their RFM scores."""
    cases = [(_matches_segment(segment), name) for name, segment in SEGMENTS.items()]
    return scored_customers.withColumn("segment", case_when(cases))


def with_segment_predictions(segmented_customers: DataFrame) -> DataFrame:
    """Add segment-based predictions of 12-month CLV, churn probability and annual orders."""
    annual_orders = map_to_value(
        "segment",
        {
            name: F.col("frequency_score") * segment.orders_per_point
            + Decimal(segment.base_orders)
            for name, segment in SEGMENTS.items()
        },
    )
    churn_by_segment = {
        name: segment.churn_probability for name, segment in SEGMENTS.items()
    }
    clv = round_half_up(
        to_decimal("avg_order_value") * annual_orders.cast("decimal(5,1)")
    )
    return segmented_customers.withColumns(
        {
            "clv_12_months": F.coalesce(clv, F.lit(DEFAULT_ORDER_VALUE)),
            "churn_probability": map_to_value("segment", churn_by_segment),
            "predicted_annual_orders": annual_orders.cast("int"),
        }
    )


def load_rfm_metrics(tables: Tables) -> DataFrame:
    """Run :func:`compute_rfm_metrics` for the customer IDs in the silver layer."""
    customers = tables.silver("customers", "customer_id")
    return compute_rfm_metrics(
        customers, load_customer_orders(tables), tables.settings.today
    )


def segmentation(tables: Tables) -> DataFrame:
    """Return each customer's contact details, RFM metrics, scores, segment and predictions."""
    today = tables.settings.today
    customers = tables.silver(
        "customers",
        "customer_id",
        "customer_name",
        "email",
        "city",
        "region",
        "created_at",
    ).withColumnRenamed("created_at", "customer_since")
    rfm_metrics = compute_rfm_metrics(customers, load_customer_orders(tables), today)
    predictions = with_segment_predictions(with_segment(with_rfm_scores(rfm_metrics)))
    return predictions.withColumn("scoring_date", F.lit(today))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return with_rfm_scores(load_rfm_metrics(open_tables(spark, folder)))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of ten marketing segments."""
    scored_customers = customer_rfm_scores(spark, folder)
    return with_segment(scored_customers).select(
        "customer_id", *RFM_SCORE_COLUMNS, "segment"
    )


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and value of each segment, sorted by customer count descending."""
    segments = (
        segmentation(open_tables(spark, folder))
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            sum_or_zero("total_spend").alias("total_spend"),
            sum_or_zero("clv_12_months").alias("clv_12_months"),
        )
    )
    # There are at most ten segments, so it is safe to collect them into one row with the total.
    segments_with_total = segments.agg(
        F.sum("customers").alias("everyone"),
        F.collect_list(F.struct("*")).alias("segments"),
    ).select("everyone", F.inline("segments"))
    return segments_with_total.select(
        "segment",
        "customers",
        (F.col("customers") / F.col("everyone")).alias("share"),
        *("total_orders", "total_spend", "clv_12_months"),
    ).orderBy(F.desc("customers"), "segment")
