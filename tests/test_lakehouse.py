"""Tests that a refreshed lakehouse matches its sources and replaces tables atomically."""

import pytest
from pyspark.sql import functions as F

from tests.samples import NOON
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan, values
from tillhouse.cli import available_jobs
from tillhouse.exports.model_results import MODELS, ingest_results, validate_results
from tillhouse.monitoring.profile import TableId, profile_tables
from tillhouse.operators.frames import without_metadata
from tillhouse.plans.daily import refresh
from tillhouse.plans.incremental import catch_up
from tillhouse.plans.mart import build_mart
from tillhouse.plans.tables import StoredTables
from tillhouse.quality.counts import rule_totals
from tillhouse.quality.quarantine import AUDITED_SOURCES
from tillhouse.statements import prepend_dependency_ctes, build_statement
from tillhouse.storage.lakehouse import Lakehouse

REPORTS = """
    feed_duplicate_rates quarantine_sales_orders quality_sales_orders quality_bronze quality_gold
    quality_ad_spend_stream monitor_freshness star_sales_rollup
""".split()


@pytest.fixture(scope="module")
def root(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("refreshed"))
    lake = Lakehouse(spark, folder)
    refresh(lake, odd_folder)
    build_mart(lake, StoredTables(lake))
    return folder


@pytest.fixture(scope="module")
def database(odd_folder):
    with connect_duckdb(odd_folder) as connection:
        yield connection


@pytest.mark.parametrize("name", REPORTS)
def test_lakehouse_report_matches_reference_sql_on_sources(spark, root, database, name):
    assert_same_rows(
        available_jobs()[name](spark, root), database.sql(build_statement(name))
    )


@pytest.mark.parametrize(
    ("table", "report"),
    [
        ("freshness", "monitor_freshness"),
        ("row_counts", "monitor_row_counts"),
        ("other_rule_violations", "monitor_rule_violations"),
        ("foreign_keys", "foreign_key_check"),
    ],
)
def test_daily_job_writes_monitoring_results(spark, root, database, table, report):
    expected = database.sql(build_statement(report)).to_arrow_table()
    stored_df = Lakehouse(spark, root).read("ops", table)
    assert_same_rows(stored_df.select(expected.column_names), expected)


def test_daily_job_writes_order_quarantine_and_lifecycle_tables(spark, root, database):
    lake = Lakehouse(spark, root)
    expected = database.sql(build_statement("quarantine_sales_orders")).to_arrow_table()
    quarantine_df = lake.read("ops", "quarantine_sales_orders").filter(
        "size(broken_rules) > 0"
    )
    assert_same_rows(quarantine_df.select(expected.column_names), expected)
    lifecycle_df = StoredTables(lake).gold("fact_order_lifecycle")
    assert_same_rows(
        lifecycle_df, database.sql(build_statement("fact_order_lifecycle"))
    )


def test_audit_totals_match_rule_failure_and_orphan_counts(
    spark, root, odd_folder, database
):
    audit_df = available_jobs()["daily_audit_run"](spark, odd_folder)

    def sum_row_counts_by(column):
        exploded_df = audit_df.withColumn(
            "name", F.explode(F.split(column, ","))
        ).filter("name != ''")
        return values(exploded_df.groupBy("table_name", "name").sum("row_count"))

    is_audited = F.col("table_name").isin(
        [f"silver_{name}" for name in AUDITED_SOURCES]
    )
    failed_df = rule_totals(Lakehouse(spark, root), "silver").filter(is_audited)
    failed_df = failed_df.filter("failed_records > 0")
    assert sum_row_counts_by("broken_rules") == values(
        failed_df, "table_name", "rule", "failed_records"
    )
    orphans_query = """
        SELECT 'silver_' || child_table, child_column, orphan_rows FROM foreign_key_check
        WHERE orphan_rows > 0
    """
    assert sum_row_counts_by("orphan_columns") == sorted(
        database.sql(prepend_dependency_ctes(orphans_query)).fetchall()
    )


def test_rule_violations_are_isolated_from_other_pipelines(spark, root, database):
    stored_df = without_metadata(Lakehouse(spark, root).read("ops", "rule_violations"))
    assert_same_rows(
        available_jobs()["monitor_rule_violations"](spark, root), stored_df
    )
    ad_spend_violations_df = stored_df.filter("table_name = 'silver_ad_spend'")
    expected_query = """
        SELECT rule, passed_records, failed_records FROM quality_ad_spend_stream
        WHERE failed_records > 0
    """
    actual = values(
        ad_spend_violations_df, "expectation_name", "total_passed", "total_failed"
    )
    assert actual and actual == sorted(
        database.sql(prepend_dependency_ctes(expected_query)).fetchall()
    )


@pytest.mark.parametrize(
    ("layer", "table", "time"),
    [
        ("gold", "fact_sales", "order_date"),
        ("silver", "silver_sales_orders", "order_date"),
        ("silver", "silver_clickstream", "event_timestamp"),
    ],
)
def test_month_filter_prunes_partitions(spark, root, layer, table, time):
    lake = Lakehouse(spark, root)
    june_df = lake.read(layer, table, month=202406)
    assert (
        "202406"
        in get_physical_plan(june_df).split("PartitionFilters: [")[1].split("]")[0]
    )
    june_filter = (
        f"{time} >= '2024-06-01 00:00:00Z' AND {time} < '2024-07-01 00:00:00Z'"
    )
    assert june_df.count() == lake.read(layer, table).filter(june_filter).count() > 0


def test_export_validation_counts_rule_violations(spark, root, lake, tmp_path):
    columns_to_corrupt = {
        "customer_segmentation": "churn_probability",
        "demand_forecasts": "confidence_level",
    }
    for name in MODELS:
        sample = (
            spark.read.parquet(Lakehouse(spark, root).export_path(name))
            .limit(3)
            .toArrow()
        )
        invalid_df = spark.createDataFrame(sample).withColumn(
            columns_to_corrupt[name], F.lit(1.5)
        )
        invalid_df.union(invalid_df).write.parquet(str(tmp_path / name))
        ingest_results(lake, name, str(tmp_path / name))
    assert values(validate_results(lake).filter("failed_records > 0")) == [
        ("customer_segmentation", "churn_valid", 6, 3, 3),
        ("demand_forecasts", "confidence_valid", 6, 3, 3),
    ]


def test_registered_table_is_replaced_atomically(spark, tmp_path, configure):
    configure("spark.tillhouse.gold_schema", "versioned")
    lake, other_lake = (
        Lakehouse(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    lake.replace("gold", "numbers", spark.range(1))
    lake.register()
    for size in (2, 3):
        previous_df = lake.read("gold", "numbers")
        with pytest.raises(Exception, match="made up"):
            failing_df = spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made up')) AS id"
            )
            lake.replace("gold", "numbers", failing_df)
        assert spark.table("versioned.numbers").count() == size - 1
        lake.replace("gold", "numbers", spark.range(size))
        other_lake.replace("gold", "numbers", spark.range(50))
        assert (previous_df.count(), spark.table("versioned.numbers").count()) == (
            size - 1,
            size,
        )


def test_silver_freshness_ignores_dropped_rows(lake, sources):
    sources.deliver("ad_spend", {}, at=NOON)
    catch_up(lake, sources.folder, ["ad_spend"])
    sources.deliver("ad_spend", {}, {"campaign_name": "Dropped", "spend_sar": 0})
    catch_up(lake, sources.folder, ["ad_spend"])
    profile_df = profile_tables(StoredTables(lake), [TableId("silver", "ad_spend")])
    assert values(profile_df, "row_count", "last_update") == [(1, NOON)]


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, lake, configure):
    lake.replace("ops", "numbers", spark.range(9))
    assert lake.read("ops", "numbers").inputFiles()[0].endswith(".zstd.parquet")
    configure("spark.sql.parquet.compression.codec", "snappy")
    lake.replace("ops", "numbers", spark.range(9))
    assert lake.read("ops", "numbers").inputFiles()[0].endswith(".snappy.parquet")
