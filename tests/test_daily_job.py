"""End-to-end tests for the daily job and the CLI."""

import json
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows, connect_duckdb, values
from tillhouse import cli
from tillhouse.plans import daily
from tillhouse.plans.incremental import catch_up
from tillhouse.plans.tables import StoredTables
from tillhouse.quality.faults import GROUP_FAULTS
from tillhouse.quality.rulebook import BRONZE_RULES, GOLD_RULES, SILVER_RULES
from tillhouse.settings import Settings
from tillhouse.statements import build_statement
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import make_scratch_folder

AS_OF_ARGS = ["--as-of", "2025-01-01T06:00"]


def test_refresh_builds_lakehouse_queryable_by_sql_and_reports(
    spark, configure, odd_folder, tmp_path, capsys
):
    configure("spark.tillhouse.gold_schema", "star")
    root = str(tmp_path / "lake")
    report_path = str(tmp_path / "report")
    exit_code = cli.main(
        ["refresh", "--source", odd_folder, "--lake", root, "--register", *AS_OF_ARGS]
    )
    health = json.loads(capsys.readouterr().out)
    assert (exit_code, health["status"]) == (1, "FAIL")
    assert health["run_at"] and health["critical_issues"][0].startswith("LOW ROW COUNT")

    rule_sets = (BRONZE_RULES, SILVER_RULES, GOLD_RULES)
    rule_count = sum(
        len(rules) for rule_set in rule_sets for rules in rule_set.values()
    )
    assert Lakehouse(spark, root).rule_log.read().count() == rule_count + len(
        GROUP_FAULTS
    )

    assert cli.main(["mart", "--lake", root, *AS_OF_ARGS]) == 0
    assert (
        cli.main(
            [
                "run",
                "return_rates",
                "--source",
                root,
                "--output",
                report_path,
                *AS_OF_ARGS,
            ]
        )
        == 0
    )
    with connect_duckdb(odd_folder) as database:
        assert_same_rows(
            spark.read.parquet(report_path),
            database.sql(build_statement("return_rates")),
        )
        registered_df = spark.table("star.fact_sales").drop("_gold_timestamp", "_month")
        assert_same_rows(registered_df, database.sql(build_statement("fact_sales")))


def test_layers_can_be_built_individually(lake, sources, configure, tmp_path):
    sources.add("stores", {}, {})
    common_args = ["--lake", str(tmp_path / "lake"), "--only"]
    assert cli.main(["bronze", "--source", sources.folder, *common_args, "stores"]) == 0
    assert cli.main(["silver", *common_args, "stores"]) == 0
    assert cli.main(["gold", *common_args, "dim_stores"]) == 0
    assert values(lake.read("gold", "dim_stores"), "store_id", "region_zone") == [
        ("1", "Central")
    ]


def test_stage_failure_skips_downstream_stages(lake, empty_folder):
    with patch.object(daily, "SOURCES", ["stores"]):
        with patch.object(daily, "clean", side_effect=InterruptedError):
            with pytest.raises(InterruptedError):
                daily.refresh(lake, empty_folder)
    assert lake.has("bronze", "bronze_stores")
    assert not lake.has("gold", "dim_stores")
    assert not lake.has("ops", "health_verdict")


def test_full_refresh_replaces_streaming_tables_and_resets_dedup_state(
    lake, sources, empty_folder
):
    for name in ("first", "second"):
        sources.deliver("ad_spend", {"campaign_name": name})
        catch_up(lake, sources.folder, ["ad_spend"])
    for folder, campaigns in [
        (sources.folder, ["first", "second"]),
        (empty_folder, []),
    ]:
        lake.start_over()
        assert values(catch_up(lake, folder, ["ad_spend"]), "silver_added") == [
            len(campaigns)
        ]
        assert (
            values(StoredTables(lake).bronze("ad_spend"), "campaign_name") == campaigns
        )
        assert (
            values(StoredTables(lake).silver("ad_spend"), "campaign_name") == campaigns
        )


def test_monitor_exits_zero_when_health_checks_pass(spark, configure, tmp_path):
    with patch.object(cli, "run_health_checks", return_value={"status": "PASS"}):
        assert cli.main(["monitor", "--lake", str(tmp_path)]) == 0


def test_cli_lists_jobs_and_rejects_unknown_job(capsys):
    assert cli.main(["list"]) == 0
    assert "fact_sales" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="there is no job"):
        cli.main(["run", "fortune_telling", "--source", "unused"])


def test_settings_are_read_from_session_config(spark, configure):
    configure("spark.tillhouse.as_of", "2026-01-01T01:00+03:00")
    configure("spark.tillhouse.parallel_tables", 2)
    settings = Settings.of(spark)
    assert (str(settings.today), settings.report_year) == ("2025-12-31", 2025)
    assert settings.parallel_tables == 2


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert make_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
