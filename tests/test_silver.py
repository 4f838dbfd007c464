"""Test silver-layer cleaning, including incremental runs and failure recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import NEXT_MORNING, NOON
from tests.support import assert_same_rows, fail_once, get_physical_plan, utc, values
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.bronze import ingest
from tillhouse.plans.incremental import catch_up
from tillhouse.plans.order_merge import merge_orders, orders_with_merge_outcome
from tillhouse.plans.silver import backfill, clean
from tillhouse.plans.tables import SourceViews, StoredTables
from tillhouse.quality.counts import rule_totals
from tillhouse.quality.faults import GROUP_FAULTS, count_feed_faults
from tillhouse.sources.database import read_extract
from tillhouse.storage.rule_log import RuleLog
from tillhouse.streaming.seen_keys import SeenKeys


def _get_rule_counts(lake, rule):
    totals_df = rule_totals(lake, "silver").filter(f"rule = '{rule}'")
    return values(totals_df, "passed_records", "failed_records")[0]


def test_invalid_latest_version_does_not_fall_back_to_older_valid_version(
    lake, sources
):
    sources.add(
        "customers",
        {"customer_id": 1},
        {"customer_id": 1, "email": "a@bxco", "updated_at": NEXT_MORNING},
        {"customer_id": 2, "email": " A@B.CO "},
        {"customer_id": 3, "email": "a@b.co\n"},
        {"customer_id": None},
    )
    ingest(lake, sources.folder, ["customers"])
    clean(lake, ["customers"])
    bronze_df = lake.read("bronze", "bronze_customers")
    silver_df = lake.read("silver", "silver_customers")
    assert values(silver_df, "customer_id", "email") == [("2", "a@b.co")]
    assert bronze_df.count() == 5
    assert bronze_df.columns[-2:] == ["_source_system", "_bronze_timestamp"]
    assert [name for name in silver_df.columns if name[0] == "_"] == [
        "_silver_timestamp"
    ]
    assert _get_rule_counts(lake, "email_valid") == (2, 2)


@pytest.mark.parametrize("small_batch", ["10MB", -1])
def test_deduplication_state_retains_keys_of_dropped_rows(
    lake, sources, configure, small_batch
):
    configure("spark.sql.autoBroadcastJoinThreshold", small_batch)
    sources.deliver(
        "ad_spend", {"campaign_name": "Bad", "spend_sar": 0}, {"campaign_name": None}
    )
    assert values(catch_up(lake, sources.folder, ["ad_spend"])) == [("ad_spend", 2, 1)]

    sources.deliver(
        "ad_spend", *({"campaign_name": name} for name in (" Bad ", None, "BAD"))
    )
    assert values(catch_up(lake, sources.folder, ["ad_spend"])) == [("ad_spend", 3, 1)]
    assert values(catch_up(lake, sources.folder, ["ad_spend"])) == [("ad_spend", 0, 0)]
    assert values(StoredTables(lake).silver("ad_spend"), "campaign_name") == [
        None,
        "BAD",
    ]
    assert _get_rule_counts(lake, "spend_positive") == (2, 1)


@pytest.mark.parametrize("counts_were_logged", [False, True])
def test_batch_retry_is_idempotent_for_rows_and_rule_counts(
    lake, sources, counts_were_logged
):
    feed = "payment_settlements"
    sources.deliver(feed, {"gateway_transaction_id": "a"})
    catch_up(lake, sources.folder, [feed])
    sources.deliver(
        feed, {"gateway_transaction_id": "a"}, {"gateway_transaction_id": "b"}
    )
    for run_stage in (
        lambda: ingest(lake, sources.folder, [feed]),
        lambda: clean(lake, [feed]),
    ):
        with fail_once(RuleLog, "add", after=counts_were_logged):
            with pytest.raises(StreamingQueryException):
                run_stage()
        run_stage()
    assert values(StoredTables(lake).bronze(feed), "gateway_transaction_id") == [
        "a",
        "a",
        "b",
    ]
    assert values(StoredTables(lake).silver(feed), "gateway_transaction_id") == [
        "a",
        "b",
    ]
    assert _get_rule_counts(lake, "pk_not_null") == (2, 0)


def test_deduplication_key_expires_only_after_ttl(spark, tmp_path):
    seen_keys = SeenKeys(str(tmp_path), ["key"], clock="at", memory=timedelta(hours=1))

    def count_new_rows(batch_id, key, minutes):
        rows = [(key, NOON + timedelta(minutes=minutes))]
        return seen_keys.admit(
            literal_frame(spark, rows, "key string, at timestamp"), batch_id
        ).count()

    events = [("a", 0), ("b", 0), ("a", 60), ("b", 61)]
    assert [
        count_new_rows(batch_id, *event) for batch_id, event in enumerate(events)
    ] == [1, 1, 0, 1]


def test_out_of_order_merges_match_full_rebuild(spark, lake, odd_folder):
    orders_df = read_extract(spark, odd_folder, "sales_orders")
    for bucket in (2, 0, 1):
        merge_orders(lake, "hourly", orders_df.filter(f"pmod(hash(*), 3) = {bucket}"))
    rebuilt_df = SourceViews(spark, odd_folder).silver("sales_orders")
    assert_same_rows(StoredTables(lake).silver("sales_orders"), rebuilt_df)

    files_before = set(StoredTables(lake).silver("sales_orders").inputFiles())
    merge_orders(lake, "replay", orders_df)
    assert set(StoredTables(lake).silver("sales_orders").inputFiles()) == files_before


def test_merge_upserts_into_latest_rebuild(spark, lake, sources):
    sources.add("sales_orders", *({"order_id": order_id} for order_id in (1, 2, 3)))
    ingest(lake, sources.folder, ["sales_orders"])
    clean(lake, ["sales_orders"])
    sources.add(
        "sales_orders",
        {"order_id": 2, "quantity": 7, "updated_at": NEXT_MORNING},
        {"order_id": 3, "quantity": 7, "updated_at": None},
        {"order_id": 4, "quantity": 7},
    )
    changes_df = read_extract(spark, sources.folder, "sales_orders").filter(
        "quantity = 7"
    )
    merge_orders(lake, "noon", changes_df)
    assert values(
        orders_with_merge_outcome(lake, "noon"), "order_id", "quantity", "outcome"
    ) == [
        ("1", 2, "kept"),
        ("2", 7, "updated"),
        ("3", 2, "kept"),
        ("4", 7, "inserted"),
    ]


def test_merge_after_backfill_preserves_all_orders_and_reuses_most_files(
    spark, lake, data_dir
):
    source_dir = str(data_dir / "sf0.1")
    backfill(lake, SourceViews(spark, source_dir), ["sales_orders"])
    order_count = StoredTables(lake).silver("sales_orders").count()
    order_df = (
        read_extract(spark, source_dir, "sales_orders")
        .orderBy(F.desc("order_id"))
        .limit(1)
    )
    files_by_version = []
    for year in (2098, 2099):
        updates = {"quantity": F.lit(year), "updated_at": F.lit(utc(f"{year}-01-01"))}
        merge_orders(lake, "hourly", order_df.withColumns(updates))
        merged_df = StoredTables(lake).silver("sales_orders")
        assert (merged_df.count(), merged_df.filter(f"quantity = {year}").count()) == (
            order_count,
            1,
        )
        files_by_version.append(set(merged_df.inputFiles()))
    assert len(files_by_version[0] & files_by_version[1]) > 0.8 * len(
        files_by_version[0]
    )


def test_logged_counts_match_fault_report_after_each_run(spark, lake, sources):
    def run_and_verify_fault_counts():
        catch_up(lake, sources.folder, list(GROUP_FAULTS))
        logged_df = rule_totals(lake, "silver").filter("action = 'warn'")
        logged_df = logged_df.selectExpr(
            "rule", "failed_records", "failed_records + passed_records"
        )
        report_df = count_feed_faults(SourceViews(spark, sources.folder), *GROUP_FAULTS)
        assert values(logged_df) == values(report_df, "fault", "faulty_rows", "records")
        failures_by_rule = dict(values(logged_df, "rule", "failed_records"))
        return [failures_by_rule[fault.name] for fault in GROUP_FAULTS.values()]

    sources.add("customers", {})
    ingest(lake, sources.folder, ["customers"])
    sources.deliver("shipping_manifests", {})
    sources.add("clickstream", {"event_type": "search"})
    sources.deliver(
        "push_notifications", {}, {"notification_id": "N-2", "customer_id": "7"}
    )
    assert run_and_verify_fault_counts() == [0, 1, 1]
    sources.deliver("shipping_manifests", {"scan_id": 2, "weight_kg": 9})
    sources.add("clickstream", {"event_id": "E-2"})
    assert run_and_verify_fault_counts() == [2, 0, 1]


def test_projected_view_prunes_columns_and_returns_same_rows(spark, odd_folder):
    views = SourceViews(spark, odd_folder)
    columns = ("order_id", "payment_method")
    projected_df = views.silver("payment_transactions", *columns)
    assert_same_rows(
        projected_df, views.silver("payment_transactions").select(*columns)
    )
    assert "net_amount" not in get_physical_plan(projected_df)


def test_stored_rows_with_unique_keys_are_not_shuffled(lake, sources, configure):
    sources.add("stores", *({"store_id": n} for n in [*range(100), 0]))
    ingest(lake, sources.folder, ["stores"])
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    candidates_df = StoredTables(lake).candidates("stores")
    assert values(candidates_df.groupBy(F.spark_partition_id()).count(), "count") == [
        1,
        99,
    ]
    assert_same_rows(
        candidates_df, SourceViews(lake.spark, sources.folder).candidates("stores")
    )


def test_silver_tables_match_views_with_broadcast_disabled(
    spark, lake, odd_folder, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = ["sales_orders", "ad_spend", "clickstream"]
    ingest(lake, odd_folder, tables)
    clean(lake, tables)
    stored = StoredTables(lake)
    views = SourceViews(spark, odd_folder)
    for table in tables:
        assert_same_rows(stored.silver(table), views.silver(table))
