"""Customer engagement analytics: social media mentions, notifications and review requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import case_when
from tillhouse.functions.text import fill_template
from tillhouse.operators.joins import lookup_dimension
from tillhouse.plans.tables import open_tables
from tillhouse.quality.rulebook import BOT_LIKES_THRESHOLD

REVIEW_REQUEST_TEMPLATE = "How is your {product} from {store}? Let {store} know."
MICROS_PER_MINUTE = 60_000_000


def roll_up_mentions(posts: DataFrame) -> DataFrame:
    """Aggregate mentions by platform, sentiment and language: overall, per store and per day.

    Bot posts count as mentions but are excluded from the engagement totals.
    """
    base_cols = ["platform", "sentiment", "language"]
    group_cols = [*base_cols, "store_mentioned", "post_date"]
    engagement_cols = ["likes", "shares", "comments"]
    is_bot = F.col("likes").eqNullSafe(BOT_LIKES_THRESHOLD)
    level = case_when(
        [
            (F.grouping("store_mentioned") == 0, "store"),
            (F.grouping("post_date") == 0, "day"),
        ],
        "overall",
    )
    return (
        posts.groupingSets(
            [base_cols, [*base_cols, "store_mentioned"], [*base_cols, "post_date"]],
            *group_cols,
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("mentions"),
            F.count_if(is_bot).alias("bots"),
            *(
                F.zeroifnull(F.sum(F.when(~is_bot, F.col(name)))).alias(name)
                for name in engagement_cols
            ),
        )
        .select("level", *group_cols, "mentions", "bots", *engagement_cols)
    )


def compute_notification_rates(notifications: DataFrame) -> DataFrame:
    """Compute delivery and open rates by type and channel, counting opens only if delivered."""
    is_delivered = F.col("delivery_status") == "delivered"
    is_opened = is_delivered & F.col("opened")
    minutes_to_open = (
        F.unix_micros("opened_at") - F.unix_micros("sent_at")
    ) / MICROS_PER_MINUTE
    sent = F.count("*")
    delivered = F.count_if(is_delivered)
    opened = F.count_if(is_opened)
    return notifications.groupBy("notification_type", "channel").agg(
        sent.alias("sent"),
        delivered.alias("delivered"),
        opened.alias("opened"),
        (delivered / sent).alias("delivery_rate"),
        F.try_divide(opened, delivered).alias("open_rate"),
        F.avg(F.when(is_opened & (minutes_to_open >= 0), minutes_to_open)).alias(
            "avg_minutes_to_open"
        ),
    )


def render_order_messages(
    orders: DataFrame, stores: DataFrame, products: DataFrame, template: str
) -> DataFrame:
    """Render ``template`` for each delivered order. The message is null if a name is missing."""
    delivered_orders = orders.filter("order_status = 'delivered'")
    enriched_orders = lookup_dimension(
        delivered_orders,
        stores.select("store_id", "store_name"),
        "store_id",
        "order_id",
    )
    enriched_orders = lookup_dimension(
        enriched_orders,
        products.select("product_id", "product_name"),
        "product_id",
        "order_id",
    )
    substitutions = {"store": F.col("store_name"), "product": F.col("product_name")}
    message = fill_template(F.lit(template), substitutions)
    return enriched_orders.select("order_id", "customer_id", message.alias("message"))


def social_sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall, store and daily mentions and engagement by platform, sentiment and language."""
    return roll_up_mentions(open_tables(spark, folder).silver("social_media"))


def notification_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery rate, open rate and mean minutes to open by notification type and channel."""
    return compute_notification_rates(
        open_tables(spark, folder).silver("push_notifications")
    )


def order_message_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Render a review request with the store and product names for every delivered order."""
    tables = open_tables(spark, folder)
    orders = tables.silver(
        "sales_orders",
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        "order_status",
    )
    stores = tables.silver("stores")
    products = tables.silver("products")
    return render_order_messages(orders, stores, products, REVIEW_REQUEST_TEMPLATE)
