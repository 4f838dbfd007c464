"""Test that streaming tables are independent of batch boundaries, arrival order and failures."""

import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import NOON
from tests.support import assert_same_rows, connect_duckdb, fail_once, utc, values
from tillhouse.operators.frames import literal_frame, without_metadata
from tillhouse.plans.bronze import ingest
from tillhouse.plans.silver import backfill
from tillhouse.plans.tables import SourceViews
from tillhouse.sources.landing import LandingArchive
from tillhouse.statements import build_statement
from tillhouse.storage import files
from tillhouse.storage.upserts import UpsertTable
from tillhouse.streaming.carts import (
    ABANDONED_CARTS_TABLE,
    refresh_abandoned_carts,
    update_open_carts,
)
from tillhouse.streaming.parcels import shipment_status, update_shipment_status
from tillhouse.streaming.resends import PASSED_SETTLEMENTS_TABLE, suppress_resends
from tillhouse.streaming.run import update_stream_tables
from tillhouse.streaming.storefront import HOURLY_TRAFFIC, VISITS, update_visits
from tillhouse.streaming.triggers import get_last_committed_batch_id

NUM_BATCHES = 3


def _read_feed_stream(lake, sources, feed):
    return LandingArchive(lake.spark, sources.folder).read(feed, streaming=True)


def _get_batch(rows, index):
    return rows[
        len(rows) * index // NUM_BATCHES : len(rows) * (index + 1) // NUM_BATCHES
    ]


def test_incremental_runs_match_single_run(lake, sources, odd_folder):
    clicks = pq.read_table(f"{odd_folder}/clickstream.parquet").to_pylist()
    random.Random(3).shuffle(clicks)
    csv_lines = pq.read_table(f"{odd_folder}/landing_csv.parquet").to_pylist()
    random.Random(4).shuffle(csv_lines)
    backfill(lake, SourceViews(lake.spark, odd_folder), ["products"])
    for batch_index in range(NUM_BATCHES):
        sources.append("clickstream", _get_batch(clicks, batch_index))
        sources.append("landing_csv", _get_batch(csv_lines, batch_index))
        ingest(
            lake,
            sources.folder,
            ["clickstream", "shipping_manifests", "payment_settlements"],
        )
        update_stream_tables(lake)

    summaries = {
        "stream_hourly_traffic": HOURLY_TRAFFIC.read(lake),
        "stream_visitor_sessions": VISITS.read(lake),
        "stream_shipment_status": shipment_status(lake).read(),
        "stream_abandoned_carts": without_metadata(
            lake.read("mart", ABANDONED_CARTS_TABLE)
        ),
    }
    with connect_duckdb(odd_folder) as conn:
        for name, summary in summaries.items():
            assert_same_rows(summary, conn.sql(build_statement(name)))
        keys = {
            key
            for key, *_ in conn.sql(build_statement("stream_dedup_horizon")).fetchall()
        }
    assert (
        set(
            values(
                lake.read("mart", PASSED_SETTLEMENTS_TABLE), "gateway_transaction_id"
            )
        )
        == keys
    )


def test_late_event_merges_sessions_across_month_boundary(lake, sources):
    def ingest_and_get_sessions(*timestamps):
        sources.add(
            "clickstream",
            *({"event_id": ts, "event_timestamp": ts} for ts in timestamps),
        )
        update_visits(lake, _read_feed_stream(lake, sources, "clickstream"))
        return values(VISITS.read(lake), "started_at", "ended_at", "events")

    assert (
        len(ingest_and_get_sessions("2024-05-31T23:30:00Z", "2024-06-01T00:30:00Z"))
        == 2
    )
    assert ingest_and_get_sessions("2024-06-01T00:00:00Z", "2024-05-31T23:30:00Z") == [
        (utc("2024-05-31T23:30"), utc("2024-06-01T00:30"), 3)
    ]


def test_late_scan_and_modified_duplicate_do_not_overwrite_status(lake, sources):
    feed = "shipping_manifests"
    delivered = {
        "scan_id": 2,
        "event_type": "delivered",
        "scan_timestamp": "2024-06-03T09:00:00Z",
    }
    duplicate = {
        "scan_id": 2,
        "event_type": "returned",
        "scan_timestamp": "2024-06-09T09:00:00Z",
    }
    for scans in ([delivered], [{"scan_id": 1}, duplicate]):
        sources.deliver(feed, *scans)
        update_shipment_status(lake, _read_feed_stream(lake, sources, feed))
    status = shipment_status(lake).read()
    assert values(status, "status", "picked_up_at", "scans") == [("delivered", NOON, 2)]


@pytest.mark.parametrize("failing_step", [2, 3])
def test_original_scan_processed_late_replaces_its_duplicate(
    lake, sources, failing_step
):
    feed = "shipping_manifests"
    sources.deliver(feed, {"order_id": "900000", "event_type": "delivered"})
    update_shipment_status(lake, _read_feed_stream(lake, sources, feed))
    sources.deliver(feed, {"order_id": "1"}, at=NOON)
    with fail_once(UpsertTable, "upsert", failing_step), pytest.raises(
        StreamingQueryException
    ):
        update_shipment_status(lake, _read_feed_stream(lake, sources, feed))
    update_shipment_status(lake, _read_feed_stream(lake, sources, feed))
    status = shipment_status(lake).read()
    assert values(status, "order_id", "status", "scans") == [("1", "picked_up", 1)]


def test_late_click_rewrites_only_affected_month_partition(lake, sources):
    def ingest_and_list_files(*timestamps):
        sources.add(
            "clickstream",
            *({"event_id": ts, "event_timestamp": ts} for ts in timestamps),
        )
        update_visits(lake, _read_feed_stream(lake, sources, "clickstream"))
        return set(VISITS.read(lake).inputFiles())

    before = ingest_and_list_files(
        *(f"2024-{month:02}-10T12:00:00Z" for month in range(1, 7))
    )
    rewritten = before - ingest_and_list_files(
        "2024-01-10T12:20:00Z", "2024-05-10T12:00:00Z"
    )
    assert [path.split("/")[-2] for path in rewritten] == ["_partition=202401"]
    assert values(VISITS.read(lake), "events") == [1, 1, 1, 1, 1, 2]


def test_cart_idle_over_30_minutes_is_abandoned_until_checkout(spark, lake, sources):
    prices = literal_frame(spark, [("10", 5.0)], "product_id string, unit_price double")

    def refresh_carts(idle_minutes, *events):
        sources.add(
            "clickstream", *({"event_type": e, "product_id": p} for e, p in events)
        )
        update_open_carts(lake, _read_feed_stream(lake, sources, "clickstream"))
        refresh_abandoned_carts(lake, prices, NOON + timedelta(minutes=idle_minutes))
        return values(
            lake.read("mart", ABANDONED_CARTS_TABLE), "product_ids", "cart_value"
        )

    assert (
        refresh_carts(
            30, *(("add_to_cart", item) for item in ("9", "10", "10", "7", None))
        )
        == []
    )
    assert refresh_carts(31, ("remove_from_cart", "7")) == [(["10", "9"], 5)]
    assert refresh_carts(31, ("checkout_complete", None)) == []


def test_backlog_split_into_micro_batches_gives_same_result(lake, sources):
    for event_ids in ("ab", "bc"):
        sources.add("clickstream", *({"event_id": event_id} for event_id in event_ids))
        ingest(lake, sources.folder, ["clickstream"])
    lake.settings = replace(lake.settings, max_batch_bytes=1)
    update_visits(
        lake, lake.read_stream("bronze", "bronze_clickstream", in_portions=True)
    )
    assert get_last_committed_batch_id(lake.spark, lake.checkpoint_path("visits")) >= 1
    assert values(VISITS.read(lake), "events") == [3]


def test_duplicate_is_emitted_only_after_dedup_state_expires(lake, sources):
    feed = "payment_settlements"
    for key, minutes in [("a", 0), ("a", 60), ("b", 150), ("a", 160), ("straggler", 5)]:
        row = {"gateway_transaction_id": key, "amount": minutes}
        sources.deliver(
            feed, row, row | {"amount": -1}, at=NOON + timedelta(minutes=minutes)
        )
        suppress_resends(lake, _read_feed_stream(lake, sources, feed))
    emitted = values(
        lake.read("mart", PASSED_SETTLEMENTS_TABLE), "gateway_transaction_id", "amount"
    )
    assert emitted == [("a", 0), ("a", 160), ("b", 150), ("straggler", 5)]


def test_deduplication_keeps_first_record_across_micro_batches(lake, sources):
    feed = "payment_settlements"
    keys = [str(i) for i in range(20)]
    for minutes in (1, 2):
        rows = [
            {"gateway_transaction_id": key, "amount": minutes} for key in keys * minutes
        ]
        sources.deliver(feed, *rows, at=NOON + timedelta(minutes=minutes))
    landing = LandingArchive(lake.spark, sources.folder, max_files_per_trigger=1)
    suppress_resends(lake, landing.read(feed, streaming=True))
    assert values(lake.read("mart", PASSED_SETTLEMENTS_TABLE), "amount") == [1] * len(
        keys
    )


def _create_counts_df(spark, *keys):
    return literal_frame(spark, [(key, 1) for key in keys], "key int, n bigint")


def _merge_counts(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, lake):
    counts_table = UpsertTable(lake, "mart", "counts", F.col("key"))
    counts_table.create(_create_counts_df(spark, 1, 2))
    return counts_table


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    unaffected_files = {
        path for path in table.read().inputFiles() if "_partition=2" in path
    }
    table.upsert(_create_counts_df(spark, 1, 3), _merge_counts, load=1)
    table.upsert(_create_counts_df(spark, 1, 3), _merge_counts, load=1)
    assert values(table.read()) == [(1, 2), (2, 1), (3, 1)]
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("call", "after"),
    [(1, False), (1, True), (2, False)],
    ids=["unstaged", "staged", "copied"],
)
def test_interrupted_upsert_is_idempotent_on_retry(spark, table, call, after):
    with fail_once(files, "create_text", call, after), pytest.raises(InterruptedError):
        table.upsert(_create_counts_df(spark, 1), _merge_counts, load=1)
    table.upsert(_create_counts_df(spark, 1), _merge_counts, load=1)
    assert values(table.read()) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_upsert_interrupted_between_partitions_completes_on_retry(spark, table, move):
    with fail_once(files, "move", move), pytest.raises(InterruptedError):
        table.upsert(_create_counts_df(spark, 1, 2), _merge_counts, load=1)
    table.upsert(_create_counts_df(spark, 1, 2), _merge_counts, load=1)
    assert values(table.read()) == [(1, 2), (2, 2)]


def test_recreating_table_resets_load_history(spark, table):
    table.upsert(_create_counts_df(spark, 1), _merge_counts, load=1)
    table.create(_create_counts_df(spark, 2))
    table.upsert(_create_counts_df(spark, 2), _merge_counts, load=1)
    assert values(table.read()) == [(2, 2)]
