"""Maintain the abandoned carts table from the stream of storefront events.

Each batch is aggregated to the latest timestamp per event type. Merging these is idempotent and
order-independent, so duplicates, late events and replayed batches need no special handling.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_month_key
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import without_metadata
from tillhouse.operators.joins import lookup_dimension
from tillhouse.plans.cleaning import normalise, drop_malformed
from tillhouse.plans.tables import SourceViews
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.upserts import UpsertTable
from tillhouse.storage.writes import LOAD_COLUMN, write_micro_batch
from tillhouse.streaming.triggers import run_available_now

ABANDONED_CARTS_TABLE = "abandoned_carts"
ABANDONED_AFTER = timedelta(minutes=30)
CART_EVENTS = {
    "added": "add_to_cart",
    "removed": "remove_from_cart",
    "bought": "checkout_complete",
}


def _aggregate_cart_activity(events: DataFrame) -> DataFrame:
    """Return the latest event timestamps per session and product.

    Events other than cart additions and removals are grouped under a null product ID.
    """
    event_type = F.col("event_type")
    event_time = F.col("event_timestamp")
    cart_product_id = F.when(
        event_type.isin(CART_EVENTS["added"], CART_EVENTS["removed"]),
        F.col("product_id"),
    )
    return (
        events.dropna(subset=["session_id", "event_timestamp"])
        .groupBy("session_id", cart_product_id.alias("product_id"))
        .agg(
            F.max("user_id").alias("user_id"),
            F.max(event_time).alias("last_event_at"),
            *(
                F.max(F.when(event_type == CART_EVENTS[name], event_time)).alias(name)
                for name in CART_EVENTS
            ),
        )
    )


def _find_open_carts(activity: DataFrame) -> DataFrame:
    """Return sessions with items that were neither removed nor purchased since last being added."""
    session_aggs = [
        F.max(name).alias(name) for name in ("user_id", "last_event_at", "bought")
    ]
    last_added_at = F.max("added")
    is_in_cart = F.isnotnull("product_id") & F.coalesce(
        last_added_at > F.max("removed"), last_added_at.isNotNull()
    )
    cart_item = F.when(is_in_cart, F.struct("product_id", last_added_at.alias("at")))
    unpurchased_items = F.filter(
        "items", lambda item: F.isnull("bought") | (item.at > F.col("bought"))
    )
    return (
        activity.groupBy("session_id", "product_id")
        .agg(*session_aggs, cart_item.alias("item"))
        .groupBy("session_id")
        .agg(*session_aggs, F.sort_array(F.collect_list("item")).alias("items"))
        .select(
            "session_id",
            "user_id",
            "last_event_at",
            unpurchased_items.product_id.alias("product_ids"),
        )
        .filter(F.size("product_ids") > 0)
    )


def _get_open_carts_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(lake, "mart", "open_carts", to_month_key("last_event_at"))


def update_open_carts(lake: Lakehouse, clicks: DataFrame) -> None:
    """Recompute the cart of each session that has new events in the raw clickstream."""
    carts_table = _get_open_carts_table(lake)
    activity_path = lake.state_path("cart_activity")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_micro_batch(_aggregate_cart_activity(batch_df), activity_path, batch_id)
        activity = lake.spark.read.parquet(activity_path)
        if batch_id <= 0:
            carts_table.create(_find_open_carts(activity))
            return
        sessions = lake.spark.read.parquet(
            f"{activity_path}/{LOAD_COLUMN}={batch_id}"
        ).select("session_id")
        carts_table.upsert(
            _find_open_carts(activity.join(sessions, "session_id", "left_semi")),
            lambda existing, changes: existing.join(
                sessions, "session_id", "left_anti"
            ).unionByName(changes),
            reach=lambda _: carts_table.read().join(
                sessions, "session_id", "left_semi"
            ),
        )

    columns = [
        "event_id",
        "session_id",
        "user_id",
        "event_type",
        "event_timestamp",
        "product_id",
    ]
    events = normalise(drop_malformed(clicks, "clickstream"), "clickstream", columns)
    run_available_now(
        events.filter("event_id IS NOT NULL"),
        lake.checkpoint_path("open_carts"),
        process_batch,
    )


def refresh_abandoned_carts(
    lake: Lakehouse, products: DataFrame, as_of: datetime
) -> None:
    """Overwrite ``abandoned_carts`` with the idle open carts, valued at current prices."""
    idle_carts = (
        _get_open_carts_table(lake)
        .read()
        .filter(F.col("last_event_at") < as_of - ABANDONED_AFTER)
    )
    items = idle_carts.withColumn("product_id", F.explode("product_ids")).drop(
        "product_ids"
    )
    abandoned_carts = (
        lookup_dimension(
            items,
            products.select("product_id", "unit_price"),
            "product_id",
            "session_id",
        )
        .groupBy("session_id", "user_id", "last_event_at")
        .agg(
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
            sum_or_zero("unit_price").alias("cart_value"),
        )
    )
    lake.replace("mart", ABANDONED_CARTS_TABLE, abandoned_carts)


def stream_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions whose open cart has been idle for over 30 minutes, with the cart's value."""
    lake = Lakehouse.scratch(spark)
    sources = SourceViews(spark, folder)
    update_open_carts(lake, sources.landing.read("clickstream", streaming=True))
    refresh_abandoned_carts(lake, sources.silver("products"), lake.settings.as_of)
    return without_metadata(lake.read("mart", ABANDONED_CARTS_TABLE))
