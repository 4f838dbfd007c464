"""Boundary tests for the health check thresholds."""

from datetime import timedelta

from tests.samples import make_progress_details
from tests.support import records, values
from tillhouse.monitoring.checks import (
    MINIMUM_ROWS,
    check_filter_rates,
    check_freshness,
    check_row_counts,
)
from tillhouse.monitoring.verdict import evaluate_health
from tillhouse.monitoring.violations import (
    check_rule_violations,
    monitor_rule_violations,
)
from tillhouse.operators.frames import literal_frame
from tillhouse.settings import Settings

NOW = Settings().as_of
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def _make_table_profile(spark, row_counts=(), ages=()):
    """Build a profile where each table defaults to its minimum row count and an age of one hour."""
    return literal_frame(
        spark,
        [
            (
                *table,
                table.table_name,
                dict(row_counts).get(table.table_name, min_rows),
                NOW - dict(ages).get(table.table_name, HOUR),
            )
            for table, min_rows in MINIMUM_ROWS.items()
        ],
        "layer string, source string, table_name string, row_count bigint, last_update timestamp",
    )


def _first_rows(df, limit, *columns):
    return [tuple(row[name] for name in columns) for row in records(df)[:limit]]


def test_freshness_uses_unrounded_hours_and_sorts_stalest_first(spark):
    ages = {
        "bronze_ad_spend": 24 * HOUR,
        "silver_ad_spend": 24 * HOUR + SECOND,
        "bronze_clickstream": 48 * HOUR,
        "silver_clickstream": 48 * HOUR + SECOND,
    }
    report_df = check_freshness(_make_table_profile(spark, ages=ages), NOW)
    assert _first_rows(report_df, 4, "hours_since_update", "status") == [
        (48, "ALERT - Stale >48h"),
        (48, "WARNING - Stale >24h"),
        (24, "WARNING - Stale >24h"),
        (24, "FRESH"),
    ]


def test_row_count_check_sorts_empty_tables_first(spark):
    row_counts = {
        "silver_stores": 0,
        "fact_sales": 1,
        "dim_stores": 19,
        "bronze_stores": 20,
    }
    assert _first_rows(
        check_row_counts(_make_table_profile(spark, row_counts)),
        5,
        "pct_of_expected",
        "status",
    ) == [
        (0, "ALERT - Empty table"),
        (0, "ALERT - Below 50%"),
        (47.5, "ALERT - Below 50%"),
        (50, "WARNING - Below expected"),
        (100, "PASS"),
    ]


def test_filter_rate_check_exempts_only_competitor_pricing(spark):
    silver_counts = {
        "competitor_pricing": 18,
        "ad_spend": 19,
        "social_media": 50,
        "clickstream": 80,
    }
    row_counts = {f"bronze_{feed}": 100 for feed in silver_counts} | {
        f"silver_{f}": n for f, n in silver_counts.items()
    }
    assert _first_rows(
        check_filter_rates(_make_table_profile(spark, row_counts)),
        4,
        "filter_pct",
        "status",
    ) == [
        (82, "EXPECTED - Strict price validation"),
        (81, "ALERT - Excessive filtering"),
        (50, "WARNING - High filter rate"),
        (20, "NORMAL"),
    ]


def test_health_check_passes_with_only_warnings(spark):
    health_df = evaluate_health(
        _make_table_profile(spark, ages={"bronze_clickstream": 48.04 * HOUR}), NOW
    )
    assert values(health_df) == [
        ("PASS", 0, 1, [], ["Stale data (>24h): bronze_clickstream - 48.0h"])
    ]


def test_health_check_fails_and_lists_critical_issues_in_fixed_order(spark):
    row_counts = {"fact_sales": 0, "silver_clickstream": 385_000}
    profile_df = _make_table_profile(
        spark, row_counts, ages={"bronze_sales_orders": 50 * HOUR}
    )
    (health,) = records(evaluate_health(profile_df, NOW))
    assert health["status"] == "FAIL"
    assert health["critical_issues"] == [
        "EMPTY TABLE: gold.fact_sales",
        "STALE DATA (>48h): bronze_sales_orders - 50.0h",
        "LOW ROW COUNT: fact_sales has 0 rows (expected 1,000,000)",
        "LOW ROW COUNT: silver_clickstream has 385,000 rows (expected 900,000)",
        "EXCESSIVE DQ FILTERING: clickstream - 61.5% filtered",
    ]


def test_violations_alert_above_five_percent_in_last_24_hours(spark):
    rule_counts = [
        ("silver", "t", "at limit", 95, 5, NOW - 24 * HOUR),
        ("bronze", "t", "above limit", 94_999, 5_001, NOW),
        ("silver", "t", "too old", 0, 5, NOW - 24 * HOUR - SECOND),
        ("silver", "t", "kept", 5, 0, NOW),
        ("gold", "t", "unwatched", 0, 5, NOW),
    ]
    schema = """
        layer string, table_name string, rule string, passed_records bigint,
        failed_records bigint, logged_at timestamp
    """
    report_df = check_rule_violations(literal_frame(spark, rule_counts, schema), NOW)
    assert _first_rows(
        report_df, 9, "expectation_name", "failure_rate_pct", "status"
    ) == [
        ("above limit", 5, "ALERT"),
        ("at limit", 5, "WARNING"),
    ]


def test_violation_monitor_ignores_malformed_json(spark, sources):
    valid = make_progress_details(
        {"name": "rule", "passed_records": 1, "failed_records": 1}
    )
    # These payloads are intentionally malformed.
    invalid = [
        valid.replace('"', "'"),
        f"{valid} junk",
        valid + valid,
        valid[:-1],
        None,
    ]
    sources.add(
        "flow_events", *({"details": details} for details in [f" {valid} ", *invalid])
    )
    assert values(monitor_rule_violations(spark, sources.folder), "total_failed") == [1]
