"""Storefront session analytics: session summaries, the purchase funnel and visitor counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import case_when, map_to_value
from tillhouse.plans.tables import open_tables
from tillhouse.quality.rulebook import BOT_REFERRER, FUNNEL_STEPS

STEP_NUMBERS = {name: number for number, name in enumerate(FUNNEL_STEPS, start=1)}
# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per session without collecting a whole session in memory.

    Device and referrer come from the first event; events with null timestamps sort last.
    """
    first_event = F.min(
        F.struct(
            F.isnull("event_timestamp"),
            "event_timestamp",
            "event_id",
            "device_type",
            "referrer",
        )
    )
    return (
        events.filter("session_id IS NOT NULL")
        .withColumn("referrer", F.lower("referrer"))
        .groupBy("session_id")
        .agg(
            first_event["device_type"].alias("device_type"),
            first_event["referrer"].alias("referrer"),
            F.count("*").alias("events"),
            F.max(map_to_value("event_type", STEP_NUMBERS, 0)).alias("depth"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            (F.count_if(F.col("referrer") == BOT_REFERRER) > 0).alias("is_bot"),
            (F.count_if(F.col("event_type") == "page_view") == 0).alias("is_orphan"),
        )
    )


def _funnel_step(step_number: int, step_name: str) -> Column:
    current_count = F.col(f"reached_{step_number}")
    previous_count = (
        F.col(f"reached_{step_number - 1}") if step_number > 1 else F.lit(None)
    )
    return F.struct(
        F.lit(step_number).alias("step"),
        F.lit(step_name).alias("step_name"),
        current_count.alias("sessions"),
        F.try_divide(current_count, "reached_1").alias("rate_from_first"),
        F.try_divide(current_count, previous_count).alias("rate_from_previous"),
    )


def compute_funnel_conversion(sessions: DataFrame) -> DataFrame:
    """Count sessions with a page view that reached or passed each step, by device and referrer."""
    step_counts = (
        F.count_if(F.col("depth") >= number).alias(f"reached_{number}")
        for number in STEP_NUMBERS.values()
    )
    steps = F.array(
        *(_funnel_step(number, name) for name, number in STEP_NUMBERS.items())
    )
    return (
        sessions.filter("NOT is_orphan")
        .groupBy("device_type", "referrer")
        .agg(*step_counts)
        .select("device_type", "referrer", F.inline(steps))
    )


def estimate_visitors(events: DataFrame) -> DataFrame:
    """Estimate distinct sessions and users by store and month, by store, and in total.

    Each store and month is aggregated into two HyperLogLog sketches, which are unioned for the
    totals. No IDs are shuffled, and events don't need to be deduplicated first.
    """
    measures = {"sessions": "session_id", "users": "user_id"}
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(F.trim(column))), HLL_LG_CONFIG_K
        )
        for column in measures.values()
    )
    monthly_sketches = (
        events.groupBy(F.trim("store_id"), "year", "month")
        .agg(*sketches)
        .toDF("store_id", "year", "month", *measures)
        .withColumn("year_month", F.format_string("%04d-%02d", "year", "month"))
    )
    level = case_when(
        [
            (F.grouping("store_id") == 1, "total"),
            (F.grouping("year_month") == 1, "store"),
        ],
        "store_month",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in measures
    )
    return (
        monthly_sketches.rollup("store_id", "year_month")
        .agg(level.alias("level"), *estimates)
        .select("level", "store_id", "year_month", *measures)
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's funnel depth, start and end times, and bot and orphan flags."""
    return summarise_sessions(open_tables(spark, folder).silver("clickstream"))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversion rates for the five funnel steps, by device and referrer."""
    return compute_funnel_conversion(session_summary(spark, folder))


def approx_store_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's monthly distinct sessions and users, with deduplicated totals."""
    return estimate_visitors(open_tables(spark, folder).bronze("clickstream"))
