"""Last-touch marketing attribution for orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_micros
from tillhouse.operators.as_of import as_of_join
from tillhouse.plans.tables import open_tables
from tillhouse.quality.rulebook import BOT_REFERRER

LOOKBACK = timedelta(hours=168)
USER_PREFIX = "user_"


def build_touchpoints(clicks: DataFrame, notifications: DataFrame) -> DataFrame:
    """Union referred page views and opened notifications into customer touchpoints."""
    visits = clicks.filter(
        (F.col("event_type") == "page_view")
        & (F.lower("referrer") != BOT_REFERRER)
        & F.col("user_id").startswith(USER_PREFIX)
    ).selectExpr(
        f"substring(user_id, {len(USER_PREFIX) + 1}) AS customer_id",
        "'visit' AS touch_type",
        "event_id AS touch_id",
        "lower(referrer) AS touch_source",
        "event_timestamp AS touched_at",
    )
    opened_notifications = notifications.filter("opened").selectExpr(
        "customer_id",
        "'notification'",
        "notification_id",
        "notification_type",
        "opened_at",
    )
    return visits.union(opened_notifications)


def attribute_orders(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Join each order to the customer's latest touchpoint within the 7-day lookback window.

    Notifications take precedence over visits with the same timestamp.
    """
    precedence = (
        "touched_at, touch_type = 'notification', touch_id, touch_type, touch_source"
    )
    touch_structs = touchpoints.selectExpr(
        "customer_id", "touched_at AS order_date", f"struct({precedence}) AS touch"
    )
    touch_age_micros = F.unix_micros("order_date") - F.unix_micros("touch.touched_at")
    return (
        as_of_join(orders, touch_structs, "customer_id", "order_date", "touch")
        .withColumn(
            "touch", F.when(touch_age_micros <= to_micros(LOOKBACK), F.col("touch"))
        )
        .select(*orders.columns, *(f"touch.{name}" for name in touchpoints.columns[1:]))
        .fillna("none", ["touch_type"])
    )


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to the customer's last referred visit or opened notification."""
    tables = open_tables(spark, folder)
    return attribute_orders(
        tables.silver(
            "sales_orders", "order_id", "customer_id", "order_date", "final_amount"
        ),
        build_touchpoints(
            tables.silver("clickstream"), tables.silver("push_notifications")
        ),
    )
