"""Test line parsing, landing zone ingestion and JDBC reads. Malformed lines are synthetic."""

import os
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.samples import NEXT_MORNING, NOON, make_feed_line
from tests.support import assert_same_rows, get_physical_plan, records, values
from tillhouse.exports.feed_folders import export_feed, read_exported_feed
from tillhouse.operators.frames import without_metadata
from tillhouse.plans.incremental import catch_up
from tillhouse.plans.tables import SourceViews, StoredTables
from tillhouse.quality.malformed import feed_malformed_lines, find_line_defects
from tillhouse.settings import Settings
from tillhouse.sources.database import read_database_table
from tillhouse.sources.landing import LandingArchive
from tillhouse.sources.schemas import FEEDS


def test_malformed_csv_line_retains_parseable_fields(spark, sources):
    valid_line = make_feed_line("ad_spend", campaign_name=" Sale, big ")
    malformed_lines = [
        make_feed_line("ad_spend", clicks="many"),
        valid_line + ",surplus",
        "2024-06-01,Cut off",
    ]
    sources.deliver("ad_spend", valid_line, *malformed_lines)
    parsed_df = LandingArchive(spark, sources.folder).read("ad_spend")
    assert values(
        parsed_df, "campaign_name", "clicks", "country", "day", "_rescued_data"
    ) == [
        (" Sale, big ", 40, "sa", 2, None),
        (" Sale, big ", 40, "sa", 2, malformed_lines[1]),
        ("Cut off", None, None, 2, malformed_lines[2]),
        ("Summer", None, "sa", 2, malformed_lines[0]),
    ]


def test_json_values_must_match_schema_types(spark, sources):
    expected = {
        '{"post_id": "1", "likes": 2, "other": 3} ': ("1", 2, False),
        '{"post_id": "a\\": 1", "text": null}': ('a": 1', None, False),
        '{"post_id": 1, "likes": 2}': (None, 2, True),
        '{"post_\\u0069d" : true, "likes": 2}': (None, 2, True),
        '{"post_id": "1", "likes": "2"}': ("1", None, True),
        '{"post_id": "1", "likes": 2': (None, None, True),
        "{'post_id': '1'}": (None, None, True),
        "": (None, None, True),
    }
    sources.deliver("social_media", *expected)
    rows = records(
        LandingArchive(spark, sources.folder).read("social_media").orderBy("_line_id")
    )
    actual = [
        (row["post_id"], row["likes"], row["_rescued_data"] is not None) for row in rows
    ]
    assert actual == list(expected.values())


def test_malformed_lines_are_counted_by_defect(spark, sources):
    sources.deliver(
        "ad_spend", {}, {"clicks": "many", "date": "2024-13-01"}, "1,2", at=NOON
    )
    sources.deliver("ad_spend", {"clicks": "few"}, {"clicks": None}, "")
    sources.deliver(
        "social_media", {"likes": "3", "text": 7}, {"text": None}, '{"likes": 3'
    )
    assert values(feed_malformed_lines(spark, sources.folder)) == [
        ("ad_spend", "clicks is no int", 2, NOON, NEXT_MORNING, "few"),
        ("ad_spend", "date is no date", 1, NOON, NOON, "2024-13-01"),
        ("ad_spend", "wrong number of fields", 2, NOON, NEXT_MORNING, ""),
        ("social_media", "likes is no int", 1, NEXT_MORNING, NEXT_MORNING, "3"),
        (
            "social_media",
            "no JSON object",
            1,
            NEXT_MORNING,
            NEXT_MORNING,
            '{"likes": 3',
        ),
        ("social_media", "text is no string", 1, NEXT_MORNING, NEXT_MORNING, "7"),
    ]


@pytest.mark.parametrize("feed", ["competitor_pricing", "push_notifications"])
def test_every_malformed_line_has_a_reported_defect(spark, odd_folder, feed):
    bronze_df = LandingArchive(spark, odd_folder).read(feed)
    indexed_df = bronze_df.withColumn("_arrived_at", bronze_df["_line_id"])
    reported_line_ids = set(values(find_line_defects(indexed_df, feed), "_arrived_at"))
    assert reported_line_ids == set(
        values(bronze_df.filter("_rescued_data IS NOT NULL"), "_line_id")
    )


def test_csv_is_parsed_once_and_feed_filter_is_pushed_down(spark, sources, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plan = get_physical_plan(SourceViews(spark, sources.folder).silver("ad_spend"))
    assert plan.count("from_csv(") == 1
    assert "EqualTo(feed,ad_spend)" in plan


@pytest.fixture
def landing(tmp_path, configure) -> Path:
    configure("spark.tillhouse.landing_dir", tmp_path / "landing")
    return tmp_path / "landing"


def _write_landing_file(landing_dir, feed, filename, lines, arrived_at):
    header = [",".join(FEEDS[feed].fields)] if FEEDS[feed].format == "csv" else []
    path = (
        landing_dir
        / feed
        / "year=2024"
        / "month=6"
        / f"day={arrived_at.day}"
        / filename
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\r\n".join([*header, *lines, "", ""]), encoding="utf-8-sig")
    os.utime(path, (arrived_at.timestamp(),) * 2)


@pytest.mark.parametrize("files_per_batch", [0, 1])
def test_landing_files_are_ingested_once_and_deduplication_keeps_first_record(
    lake, landing, configure, files_per_batch
):
    configure("spark.tillhouse.max_files_per_trigger", files_per_batch)
    feeds = ["ad_spend", "exchange_rates"]
    lines = [make_feed_line("ad_spend", clicks=clicks) for clicks in (5, 1, 9)]
    _write_landing_file(landing, "ad_spend", "a.csv", [lines[2], "junk"], NEXT_MORNING)
    _write_landing_file(landing, "ad_spend", "b.csv", lines[:2], NOON)
    assert values(catch_up(lake, "", feeds)) == [
        ("ad_spend", 4, 1),
        ("exchange_rates", 0, 0),
    ]
    assert values(StoredTables(lake).silver("ad_spend"), "clicks", "month", "day") == [
        (5, 6, 1)
    ]

    _write_landing_file(
        landing, "exchange_rates", "c.json", [make_feed_line("exchange_rates")], NOON
    )
    assert values(catch_up(lake, "", feeds)) == [
        ("ad_spend", 0, 0),
        ("exchange_rates", 1, 1),
    ]
    (rate_row,) = records(StoredTables(lake).bronze("exchange_rates"))
    assert rate_row["_source_file"].endswith("day=1/c.json")


def test_late_arriving_file_with_old_modification_time_is_ingested(lake, landing):
    _write_landing_file(
        landing, "ad_spend", "new.csv", [make_feed_line("ad_spend")], NOON
    )
    catch_up(lake, "", ["ad_spend"])
    last_year = NOON.replace(year=2023)
    _write_landing_file(
        landing,
        "ad_spend",
        "old.csv",
        [make_feed_line("ad_spend", date="2023-06-01")],
        last_year,
    )
    assert values(catch_up(lake, "", ["ad_spend"])) == [("ad_spend", 1, 1)]


def test_missing_source_path_raises_file_not_found(lake, tmp_path, configure):
    with pytest.raises(FileNotFoundError):
        catch_up(lake, str(tmp_path / "no archive"), ["ad_spend"])
    configure("spark.tillhouse.landing_dir", tmp_path / "no landing zone")
    with pytest.raises(FileNotFoundError):
        catch_up(lake, "", ["ad_spend"])


def test_batch_views_match_streaming_results_for_landing_files(spark, lake, landing):
    _write_landing_file(
        landing,
        "ad_spend",
        "a.csv",
        [make_feed_line("ad_spend", clicks=n) for n in (5, 1)],
        NOON,
    )
    catch_up(lake, "", ["ad_spend"])
    views = SourceViews(spark, "")
    assert_same_rows(views.silver("ad_spend"), StoredTables(lake).silver("ad_spend"))
    assert values(views.landing.deliveries(), "feed") == ["ad_spend"] * 2


def test_export_overwrites_directory_and_round_trips(spark, sources, tmp_path):
    names = ['Say "hi", twice', " padded ", "عرض 🛒", "back\\slash", None]
    sources.deliver("ad_spend", *({"campaign_name": name} for name in names))
    source_df = without_metadata(LandingArchive(spark, sources.folder).read("ad_spend"))
    export_dir = str(tmp_path / "export")
    export_feed(source_df.withColumn("day", source_df.day + 1), export_dir, "ad_spend")
    export_feed(source_df, export_dir, "ad_spend")
    exported_df = read_exported_feed(spark, export_dir, "ad_spend")
    assert_same_rows(exported_df, source_df)
    assert set(values(exported_df, "campaign_name")) == set(names)


def _mock_jdbc_session(key_bounds):
    # The URL and credentials are placeholders; no connection is opened.
    conf = {
        "spark.tillhouse.jdbc_url": "jdbc:postgresql://db.example/shop",
        "spark.tillhouse.jdbc_user": "reader",
        "spark.tillhouse.jdbc_password": "made-up",
        "spark.tillhouse.jdbc_connections": "4",
    }
    session = MagicMock(conf=conf)
    session.read.load.return_value.first.return_value = key_bounds
    return session


def test_jdbc_read_is_partitioned_by_key_range():
    session = _mock_jdbc_session(key_bounds=(3, 900))
    read_database_table(session, "unused", "sales_orders")
    assert session.read.load.call_args.kwargs == {
        "format": "jdbc",
        "url": "jdbc:postgresql://db.example/shop",
        "user": "reader",
        "password": "made-up",
        "fetchsize": "10000",
        "dbtable": "sales_orders",
        "partitionColumn": "order_id",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert "made-up" not in repr(Settings.of(session))


def test_jdbc_driver_and_extra_properties_apply_to_every_connection():
    session = _mock_jdbc_session(key_bounds=(3, 900))
    session.conf["spark.tillhouse.jdbc_driver"] = "org.postgresql.Driver"
    session.conf["spark.tillhouse.jdbc_properties"] = "sslmode=require&fetchsize=50"
    read_database_table(session, "unused", "sales_orders")
    expected_options = {
        "driver": "org.postgresql.Driver",
        "sslmode": "require",
        "fetchsize": "50",
    }
    assert all(
        expected_options.items() <= call.kwargs.items()
        for call in session.read.load.call_args_list
    )


def test_jdbc_read_is_unpartitioned_when_key_bounds_are_null():
    session = _mock_jdbc_session(key_bounds=(None, None))
    read_database_table(session, "unused", "stores")
    assert "partitionColumn" not in session.read.load.call_args.kwargs
