"""Counts of known data quality faults in the operational feeds.

Row-level faults are defined by each feed's warning rules. Three more are group-level faults; for
those, the feed is pre-aggregated by group so that it is still scanned only once.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.rules import TESTED, Rule
from tillhouse.plans.tables import StoredTables, Tables, open_tables
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.storage.lakehouse import Lakehouse


def _counters(tables: Tables, feed: str) -> dict[str, Column]:
    counters = {"records": F.count("*").alias("records")}
    for rule in SILVER_RULES[feed]:
        if rule.action == "warn":
            fails_rule = F.expr(f"NOT {rule.holds_sql(tables.settings.as_of)}")
            counters[rule.name] = F.count_if(fails_rule).alias(rule.name)
    return counters


def _unpivot_fault_counts(totals_df: DataFrame, feed: str) -> DataFrame:
    """Unpivot a single row with ``records`` and one column per fault into one row per fault."""
    return totals_df.unpivot("records", None, "fault", "faulty_rows").select(
        F.lit(feed).alias("feed"),
        "fault",
        "faulty_rows",
        "records",
        F.try_divide("faulty_rows", "records").alias("share"),
    )


def _flag_weight_conflicts(tables: Tables, counters: Iterable[Column]) -> DataFrame:
    """Flag orders whose carrier scans report different weights."""
    has_conflict = F.isnotnull("order_id") & (F.min("weight_kg") != F.max("weight_kg"))
    scans_by_order = tables.silver("shipping_manifests").groupBy("order_id")
    return scans_by_order.agg(*counters, has_conflict.alias("faulty"))


def _flag_orphan_sessions(tables: Tables, counters: Iterable[Column]) -> DataFrame:
    """Flag sessions with no page view event."""
    is_orphan = F.isnotnull("session_id") & (
        F.count_if(F.col("event_type") == "page_view") == 0
    )
    return (
        tables.silver("clickstream")
        .groupBy("session_id")
        .agg(*counters, is_orphan.alias("faulty"))
    )


def _flag_unknown_recipients(tables: Tables, counters: Iterable[Column]) -> DataFrame:
    """Flag notification recipients with no record in the bronze customers table."""
    known_customers = (
        tables.bronze("customers")
        .selectExpr("string(customer_id)", "true AS known")
        .distinct()
    )
    return (
        tables.silver("push_notifications")
        .groupBy("customer_id")
        .agg(*counters)
        .join(known_customers, "customer_id", "left")
        .withColumn("faulty", F.isnotnull("customer_id") & F.isnull("known"))
    )


class GroupFault(NamedTuple):
    """A fault that applies to every record in a group; the check may need another bronze table."""

    name: str
    groups: Callable[[Tables, Iterable[Column]], DataFrame]
    needs: tuple[str, ...] = ()


GROUP_FAULTS = {
    "shipping_manifests": GroupFault("weight_conflict", _flag_weight_conflicts),
    "clickstream": GroupFault("orphan_event", _flag_orphan_sessions),
    "push_notifications": GroupFault(
        "unknown_customer", _flag_unknown_recipients, needs=("customers",)
    ),
}


def _aggregate_feed_totals(
    tables: Tables, feed: str, counters: dict[str, Column]
) -> DataFrame:
    """Aggregate ``counters`` over a feed into one row, including any group-level fault count."""
    if feed not in GROUP_FAULTS:
        return tables.silver(feed).agg(*counters.values())
    fault = GROUP_FAULTS[feed]
    counts = {name: F.col(name) for name in counters}
    counts[fault.name] = F.when(F.col("faulty"), F.col("records"))
    sums = (F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    return fault.groups(tables, counters.values()).agg(*sums)


def count_feed_faults(tables: Tables, *feeds: str) -> DataFrame:
    """Count faulty rows per feed and known fault."""
    return union_all(
        _unpivot_fault_counts(
            _aggregate_feed_totals(tables, feed, _counters(tables, feed)), feed
        )
        for feed in feeds
    )


def log_group_fault(lake: Lakehouse, feed: str) -> None:
    """Log a feed's group-level fault count, if it has one, over its entire silver table.

    Later rows can change whether a group passes, so per-load counts are not additive.
    """
    fault = GROUP_FAULTS.get(feed)
    if fault and all(lake.has("bronze", f"bronze_{name}") for name in fault.needs):
        counters = {"records": F.count("*").alias("records")}
        total_count, faulty_count = _aggregate_feed_totals(
            StoredTables(lake), feed, counters
        ).first()
        rules = [Rule(fault.name, "NOT faulty")]
        counts = {TESTED: total_count, fault.name: total_count - faulty_count}
        lake.rule_log.add(
            "silver", f"silver_{feed}", uuid4().hex, rules, counts, supersedes=True
        )


def feed_faults_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Count each known fault in supplier invoices, return requests and carrier scans."""
    tables = open_tables(spark, folder)
    return count_feed_faults(
        tables, "supplier_invoices", "return_requests", "shipping_manifests"
    )


def feed_faults_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count each known fault in storefront events, social media posts and notifications."""
    tables = open_tables(spark, folder)
    return count_feed_faults(
        tables, "clickstream", "social_media", "push_notifications"
    )
