"""Maintain each order's latest shipment status from carrier scans.

A scan may arrive several times, with any field changed, and the earliest arrival is kept. If that
record is read after a later duplicate, it must replace it. The deduplicated scans are therefore
stored twice: by scan ID, to look up the existing record, and by order ID, to recompute the status.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import id_range_partition
from tillhouse.operators.dedup import first_per_key
from tillhouse.parallel import run_concurrently
from tillhouse.plans.cleaning import normalise, drop_malformed
from tillhouse.sources.landing import assign_line_ids, open_landing_zone
from tillhouse.sources.lines import ARRIVAL_ORDER
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize
from tillhouse.storage.upserts import UpsertTable
from tillhouse.streaming.triggers import run_available_now

FEED = "shipping_manifests"
SCAN_COLUMNS = (
    "scan_id",
    "order_id",
    "carrier",
    "scan_timestamp",
    "event_type",
    "scan_location",
)


def shipment_status(lake: Lakehouse) -> UpsertTable:
    """Return the shipment status table, which has one row per order."""
    return UpsertTable(lake, "mart", "shipment_status", id_range_partition("order_id"))


def get_latest_status(scans: DataFrame) -> DataFrame:
    """Return each order's latest status by scan time, so late scans never overwrite newer ones."""
    scan_struct = F.struct(
        F.col("scan_timestamp").alias("last_scan_at"),
        F.col("scan_id").cast("bigint"),
        F.col("event_type").alias("status"),
        "carrier",
        F.col("scan_location").alias("location"),
    )
    milestone_aggs = (
        F.min(F.when(F.col("event_type") == event, F.col("scan_timestamp"))).alias(
            f"{event}_at"
        )
        for event in ("picked_up", "delivered")
    )
    return (
        scans.filter("order_id IS NOT NULL AND scan_timestamp IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max(scan_struct).alias("latest"),
            *milestone_aggs,
            F.count("*").alias("scans"),
        )
        .select(
            "order_id",
            *(
                f"latest.{name}"
                for name in ("status", "carrier", "location", "last_scan_at")
            ),
            *("picked_up_at", "delivered_at", "scans"),
        )
    )


def update_shipment_status(lake: Lakehouse, lines: DataFrame) -> None:
    """Upsert a stream of raw, possibly out-of-order carrier scans into ``shipment_status``."""
    status_table = shipment_status(lake)
    scans_by_id = UpsertTable(
        lake, "mart", "scans_by_id", id_range_partition("scan_id")
    )
    scans_by_order = UpsertTable(
        lake, "mart", "scans_by_order", id_range_partition("order_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(
            first_per_key(assign_line_ids(batch_df), ["scan_id"], ARRIVAL_ORDER)
        )
        if batch_id <= 0:
            initial_data = {
                scans_by_id: deduped_df,
                scans_by_order: deduped_df,
                status_table: get_latest_status(deduped_df),
            }
            run_concurrently(
                lake.spark,
                initial_data,
                lambda table: table.create(initial_data[table]),
            )
            return
        scans_to_upsert = materialize(
            _select_scans_to_upsert(deduped_df, scans_by_id.read_near(deduped_df))
        )
        affected_orders = scans_to_upsert.select(F.explode("orders").alias("order_id"))
        scans = scans_to_upsert.drop("orders")
        # Each step is idempotent, and a retry selects the same scans until the last step completes.
        scans_by_order.upsert(scans, _upsert_scans, reach=lambda _: affected_orders)
        updated_statuses = get_latest_status(scans_by_order.read_near(affected_orders))
        status_table.upsert(
            updated_statuses,
            lambda _, changes: changes,
            reach=lambda _: affected_orders,
        )
        scans_by_id.upsert(scans, _upsert_scans)

    scans = normalise(
        drop_malformed(lines, FEED), FEED, SCAN_COLUMNS, carry=ARRIVAL_ORDER
    )
    checkpoint = lake.checkpoint_path("shipment_status")
    run_available_now(scans.filter("scan_id IS NOT NULL"), checkpoint, process_batch)


def _select_scans_to_upsert(scans: DataFrame, stored: DataFrame) -> DataFrame:
    """Return scans that are new or arrived before the stored record with the same scan ID.

    The ``orders`` column holds the order IDs of both the incoming and the stored record.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    existing_scans = stored.select(
        "scan_id", F.struct(arrival_order.alias("arrival"), "order_id").alias("held")
    )
    return (
        scans.join(existing_scans, "scan_id", "left")
        .filter(F.isnull("held") | (arrival_order < F.col("held.arrival")))
        .withColumn("orders", F.array_compact(F.array("order_id", "held.order_id")))
        .drop("held")
    )


def _upsert_scans(stored: DataFrame, winners: DataFrame) -> DataFrame:
    return stored.join(winners.select("scan_id"), "scan_id", "left_anti").unionByName(
        winners
    )


def stream_shipment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest scan status and location, with its pickup and delivery times."""
    lake = Lakehouse.scratch(spark)
    update_shipment_status(
        lake, open_landing_zone(spark, folder).read(FEED, streaming=True)
    )
    return shipment_status(lake).read()
