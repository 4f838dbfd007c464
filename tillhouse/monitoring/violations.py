"""Report data quality rule violations in recent loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_percent
from tillhouse.plans.tables import StoredTables, open_tables
from tillhouse.sources.database import read_extract
from tillhouse.sources.lines import CORRUPT_RECORD_COLUMN, parse_json

EVENT_LOG = "flow_events"
LOOKBACK = timedelta(hours=24)
MONITORED_LAYERS = ("bronze", "silver")
FAILURE_ALERT_PCT = 5

DETAILS_SCHEMA = """
    flow_progress struct<data_quality: struct<expectations: array<struct<
        name: string, dataset: string, passed_records: bigint, failed_records: bigint
    >>>>
"""


def parse_rule_counts(events: DataFrame) -> DataFrame:
    """Parse the JSON event log of other pipelines into the rule metrics format."""
    details = parse_json(
        F.col("details"), f"{DETAILS_SCHEMA}, {CORRUPT_RECORD_COLUMN} string"
    )
    return (
        events.filter("event_type = 'flow_progress'")
        .select("*", F.inline(details["flow_progress"]["data_quality"]["expectations"]))
        .withColumnsRenamed({"dataset": "table_name", "name": "rule"})
        .select(
            "layer",
            "table_name",
            "rule",
            "passed_records",
            "failed_records",
            "logged_at",
        )
    )


def check_rule_violations(rule_counts: DataFrame, now: datetime) -> DataFrame:
    """Report bronze and silver rules violated in the last 24 hours, highest failure rate first."""
    passed = F.col("total_passed")
    failed = F.col("total_failed")
    is_alert = F.try_divide(failed * 100, passed + failed) > FAILURE_ALERT_PCT
    return (
        rule_counts.filter(F.col("layer").isin(*MONITORED_LAYERS))
        .filter(F.col("logged_at") >= now - LOOKBACK)
        .groupBy("layer", "table_name", F.col("rule").alias("expectation_name"))
        .agg(
            F.sum("passed_records").alias("total_passed"),
            F.sum("failed_records").alias("total_failed"),
        )
        .filter(failed > 0)
        .select(
            "*",
            rounded_percent(failed, passed + failed).alias("failure_rate_pct"),
            F.when(is_alert, "ALERT").otherwise("WARNING").alias("status"),
        )
        .orderBy(F.desc("failure_rate_pct"), "layer", "table_name", "expectation_name")
    )


def monitor_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report rules violated in the last 24 hours of loads; a failure rate above 5% is an alert.

    Reads the rule metrics if ``folder`` is a lakehouse, or the event log if it is a source folder.
    """
    tables = open_tables(spark, folder)
    if isinstance(tables, StoredTables):
        rule_counts = tables.lake.rule_log.current()
    else:
        rule_counts = parse_rule_counts(read_extract(spark, folder, EVENT_LOG))
    return check_rule_violations(rule_counts, tables.settings.as_of)
