"""Overall pass/fail health verdict for the business-critical tables."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_percent, rounded_ratio
from tillhouse.monitoring.checks import (
    FILTERED_ALERT_PCT,
    MINIMUM_ROWS,
    SECONDS_PER_HOUR,
    STALE_ALERT_HOURS,
    STALE_WARNING_HOURS,
    age_in_seconds,
)
from tillhouse.monitoring.profile import (
    TableId,
    bronze_and_silver_tables,
    profile_tables,
)
from tillhouse.plans.tables import open_tables
from tillhouse.storage.scratch import materialize

logger = logging.getLogger(__name__)

_BRONZE_ORDERS, _SILVER_ORDERS = bronze_and_silver_tables(["sales_orders"])
_BRONZE_CLICKS, _SILVER_CLICKS = bronze_and_silver_tables(["clickstream"])
_SALES_FACT = TableId("gold", "fact_sales")

MUST_HAVE_ROWS = (_BRONZE_ORDERS, _SILVER_ORDERS, _SALES_FACT, _BRONZE_CLICKS)
MUST_BE_FRESH = (_BRONZE_CLICKS, _BRONZE_ORDERS)
MUST_MEET_ROW_COUNT = (_SALES_FACT, _BRONZE_CLICKS, _SILVER_CLICKS)
MUST_PASS_FILTER_RATE = ("social_media", "clickstream")

CRITICAL_TABLES = sorted(
    {
        *MUST_HAVE_ROWS,
        *MUST_BE_FRESH,
        *MUST_MEET_ROW_COUNT,
        *bronze_and_silver_tables(MUST_PASS_FILTER_RATE),
    }
)


def _rows(table: TableId) -> Column:
    return F.col(f"{table.table_name}.row_count")


def _format_one_decimal(number: Column) -> Column:
    return number.cast("decimal(18,1)").cast("string")


def _empty_table_issue(table: TableId) -> Column:
    label = f"gold.{table.name}" if table.layer == "gold" else table.table_name
    return F.when(_rows(table) == 0, f"EMPTY TABLE: {label}")


def _stale_table_issue(table: TableId, now: datetime, critical: bool) -> Column:
    age_seconds = age_in_seconds(F.col(f"{table.table_name}.last_update"), now)
    age_hours = rounded_ratio(age_seconds, F.lit(SECONDS_PER_HOUR), places=1)
    if critical:
        title = f"STALE DATA (>{STALE_ALERT_HOURS}h)"
        condition = age_hours > STALE_ALERT_HOURS
    else:
        title = f"Stale data (>{STALE_WARNING_HOURS}h)"
        condition = (age_hours > STALE_WARNING_HOURS) & (age_hours <= STALE_ALERT_HOURS)
    message = F.format_string(
        f"{title}: {table.table_name} - %sh", _format_one_decimal(age_hours)
    )
    return F.when(condition, message)


def _low_row_count_issue(table: TableId) -> Column:
    min_rows = MINIMUM_ROWS[table]
    template = f"LOW ROW COUNT: {table.table_name} has %s rows (expected {min_rows:,})"
    message = F.format_string(template, F.format_number(_rows(table), 0))
    return F.when(_rows(table) * 2 < min_rows, message)


def _high_filter_rate_issue(feed: str) -> Column:
    bronze_rows, silver_rows = map(_rows, bronze_and_silver_tables([feed]))
    filter_pct = _format_one_decimal(
        rounded_percent(bronze_rows - silver_rows, bronze_rows, places=1)
    )
    message = F.format_string(
        f"EXCESSIVE DQ FILTERING: {feed} - %s%% filtered", filter_pct
    )
    return F.when(
        (bronze_rows - silver_rows) * 100 > bronze_rows * FILTERED_ALERT_PCT, message
    )


def evaluate_health(profile: DataFrame, now: datetime) -> DataFrame:
    """Return one row listing the critical issues and warnings; any critical issue means FAIL."""
    issues = [
        *map(_empty_table_issue, MUST_HAVE_ROWS),
        *(_stale_table_issue(table, now, critical=True) for table in MUST_BE_FRESH),
        *map(_low_row_count_issue, MUST_MEET_ROW_COUNT),
        *map(_high_filter_rate_issue, MUST_PASS_FILTER_RATE),
    ]
    warnings = [
        _stale_table_issue(table, now, critical=False) for table in MUST_BE_FRESH
    ]
    pivoted = profile.selectExpr(
        *(
            f"max(struct(row_count, last_update)) FILTER (WHERE table_name = '{name}') AS {name}"
            for name in (table.table_name for table in CRITICAL_TABLES)
        )
    )
    return pivoted.select(
        F.array_compact(F.array(*issues)).alias("critical_issues"),
        F.array_compact(F.array(*warnings)).alias("warnings"),
    ).selectExpr(
        "IF(size(critical_issues) > 0, 'FAIL', 'PASS') AS status",
        "size(critical_issues) AS critical_count",
        "size(warnings) AS warning_count",
        "critical_issues",
        "warnings",
    )


def emit_verdict(verdict: DataFrame) -> dict:
    """Log the verdict and run timestamp as a single JSON line, and return the logged record."""
    record = verdict.first().asDict() | {
        "run_at": datetime.now(UTC).isoformat(timespec="seconds")
    }
    logger.log(
        logging.INFO if record["status"] == "PASS" else logging.ERROR,
        json.dumps(record),
    )
    return record


def monitor_health_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Report PASS or FAIL, listing empty, stale, low-volume or over-filtered critical tables."""
    tables = open_tables(spark, folder)
    profile = profile_tables(tables, CRITICAL_TABLES)
    verdict = materialize(evaluate_health(profile, tables.settings.as_of))
    emit_verdict(verdict)
    return verdict
