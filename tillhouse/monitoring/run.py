"""Run all health checks on a lakehouse."""

from pyspark.sql import DataFrame

from tillhouse.monitoring.checks import (
    MINIMUM_ROWS,
    check_filter_rates,
    check_freshness,
    check_row_counts,
)
from tillhouse.monitoring.profile import profile_tables
from tillhouse.monitoring.verdict import emit_verdict, evaluate_health
from tillhouse.monitoring.violations import check_rule_violations, parse_rule_counts
from tillhouse.operators.frames import without_metadata
from tillhouse.parallel import run_concurrently
from tillhouse.plans.tables import StoredTables
from tillhouse.storage.lakehouse import Lakehouse

TABLE_PROFILE = "table_profile"


def run_health_checks(lake: Lakehouse, events: DataFrame | None = None) -> dict:
    """Write each check's report to the ops layer, then log and return the verdict.

    ``events`` is the event log of other pipelines. It is unrelated to this lakehouse's tables, so
    its violations are written to a separate report.
    """
    now = lake.settings.as_of
    lake.replace("ops", TABLE_PROFILE, profile_tables(StoredTables(lake), MINIMUM_ROWS))
    profile = lake.read("ops", TABLE_PROFILE)
    reports = {
        "rule_violations": check_rule_violations(lake.rule_log.current(), now),
        "freshness": check_freshness(profile, now),
        "row_counts": check_row_counts(profile),
        "filter_rates": check_filter_rates(profile),
        "health_verdict": evaluate_health(profile, now),
    }
    if events is not None:
        reports["other_rule_violations"] = check_rule_violations(
            parse_rule_counts(events), now
        )
    run_concurrently(
        lake.spark, reports, lambda name: lake.replace("ops", name, reports[name])
    )
    return emit_verdict(without_metadata(lake.read("ops", "health_verdict")))
