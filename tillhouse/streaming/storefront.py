"""Hourly traffic and visit summaries, updated incrementally from the storefront event stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_micros, to_month_key
from tillhouse.operators.spans import merge_spans
from tillhouse.plans.cleaning import normalise, drop_malformed
from tillhouse.sources.landing import open_landing_zone
from tillhouse.sources.lines import ARRIVED_AT_COLUMN
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.seen_keys import SeenKeys
from tillhouse.streaming.summaries import RunningSummary

LATE_AFTER = timedelta(hours=1)
VISIT_TIMEOUT = timedelta(minutes=30)

# Maps each traffic counter column to the event type it counts.
COUNTED_EVENTS = {
    "page_views": "page_view",
    "cart_adds": "add_to_cart",
    "purchases": "checkout_complete",
}


def _indicator(condition: Column | bool) -> Column:
    return F.zeroifnull(F.lit(condition).cast("bigint"))


def _event_indicator(name: str) -> Column:
    return _indicator(F.col("event_type") == COUNTED_EVENTS[name]).alias(name)


def _parse_event_timestamps(events: DataFrame) -> DataFrame:
    """Drop events whose parsed timestamp is null.

    Applied per micro-batch, since filtering in the streaming plan would parse each timestamp twice.
    """
    return events.filter("event_timestamp IS NOT NULL")


def _to_hourly_rows(events: DataFrame) -> DataFrame:
    epoch_seconds = F.unix_seconds("event_timestamp")
    delay_micros = F.unix_micros(ARRIVED_AT_COLUMN) - F.unix_micros("event_timestamp")
    return _parse_event_timestamps(events).select(
        F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600))).alias(
            "hour_start"
        ),
        "store_id",
        _indicator(True).alias("events"),
        *map(_event_indicator, COUNTED_EVENTS),
        _indicator(delay_micros > to_micros(LATE_AFTER)).alias("late_events"),
    )


def _aggregate_hourly_traffic(hours: DataFrame) -> DataFrame:
    counter_columns = ["events", *COUNTED_EVENTS, "late_events"]
    return hours.groupBy("hour_start", "store_id").agg(
        *(F.sum(name).alias(name) for name in counter_columns)
    )


def _to_single_event_visits(events: DataFrame) -> DataFrame:
    return _parse_event_timestamps(events).select(
        "user_id",
        F.col("event_timestamp").alias("started_at"),
        F.col("event_timestamp").alias("ended_at"),
        _indicator(True).alias("events"),
        _event_indicator("purchases"),
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    return merge_spans(visits, "user_id", VISIT_TIMEOUT, ["events", "purchases"])


def _find_visits_within_timeout(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the stored visits within ``VISIT_TIMEOUT`` of a new visit by the same user."""
    (cutoff,) = new.agg(
        F.min(F.unix_micros("started_at")) - to_micros(VISIT_TIMEOUT)
    ).first()
    recent = stored.filter(
        F.col("ended_at") >= F.timestamp_micros(F.lit(cutoff).cast("bigint"))
    )
    join_conditions = [
        recent["user_id"] == new["user_id"],
        *(
            F.unix_micros(later["started_at"]) - F.unix_micros(earlier["ended_at"])
            <= to_micros(VISIT_TIMEOUT)
            for earlier, later in ((recent, new), (new, recent))
        ),
    ]
    return recent.join(new, join_conditions, "left_semi")


HOURLY_TRAFFIC = RunningSummary(
    "hourly_traffic",
    _to_hourly_rows,
    _aggregate_hourly_traffic,
    lambda: to_month_key("hour_start"),
)
VISITS = RunningSummary(
    "visits",
    _to_single_event_visits,
    _merge_visits,
    lambda: to_month_key("ended_at"),
    _find_visits_within_timeout,
)


def _select_events(clicks: DataFrame, *extra_columns: str) -> DataFrame:
    columns = ["event_id", "event_type", "event_timestamp", *extra_columns]
    events = normalise(drop_malformed(clicks, "clickstream"), "clickstream", columns)
    return events.filter("event_id IS NOT NULL")


def _update_summary(
    summary: RunningSummary, lake: Lakehouse, events: DataFrame
) -> None:
    # Duplicate events share the same event time, so a batch only needs to be deduplicated against
    # the IDs seen for its own event dates.
    state_path = lake.state_path(f"{summary.table}_keys")
    seen_keys = SeenKeys(
        state_path, ["event_id"], clock="event_timestamp", whole_rows=True
    )
    summary.update(lake, events, seen_keys)


def update_hourly_traffic(lake: Lakehouse, clicks: DataFrame) -> None:
    """Update ``hourly_traffic`` from the raw clickstream, bucketing late events by event time."""
    _update_summary(
        HOURLY_TRAFFIC, lake, _select_events(clicks, "store_id", ARRIVED_AT_COLUMN)
    )


def update_visits(lake: Lakehouse, clicks: DataFrame) -> None:
    """Update ``visits`` from the raw clickstream. A late event may merge two existing visits."""
    _update_summary(
        VISITS, lake, _select_events(clicks, "user_id").filter("user_id IS NOT NULL")
    )


def stream_hourly_traffic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count events, page views, cart adds and purchases per store and UTC hour."""
    lake = Lakehouse.scratch(spark)
    clicks = open_landing_zone(spark, landing_dir).read("clickstream", streaming=True)
    update_hourly_traffic(lake, clicks)
    return HOURLY_TRAFFIC.read(lake)


def stream_visitor_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sessionise each known user's events into visits using a 30-minute inactivity timeout.

    Source session IDs are ignored because they are unreliable.
    """
    lake = Lakehouse.scratch(spark)
    clicks = open_landing_zone(spark, landing_dir).read("clickstream", streaming=True)
    update_visits(lake, clicks)
    return VISITS.read(lake)
