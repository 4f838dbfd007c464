"""Deduplicate resent settlements in an unbounded stream, using bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_micros
from tillhouse.operators.dedup import first_per_key
from tillhouse.plans.cleaning import drop_malformed
from tillhouse.sources.landing import assign_line_ids, open_landing_zone
from tillhouse.sources.lines import ARRIVAL_ORDER, ARRIVED_AT_COLUMN
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.writes import LOAD_COLUMN, write_micro_batch
from tillhouse.streaming.triggers import run_available_now

FEED = "payment_settlements"
DEDUP_KEY = "gateway_transaction_id"
PASSED_SETTLEMENTS_TABLE = "passed_settlements"
FIRST_DELIVERIES_TABLE = "settlement_first_deliveries"
DEDUP_WINDOW = timedelta(hours=1)
INGESTED_AT_COLUMN = "_ingested_at"


def filter_valid_settlements(lines: DataFrame) -> DataFrame:
    """Return the well-formed settlement records that have a transaction ID."""
    return drop_malformed(lines, FEED).filter(F.isnotnull(DEDUP_KEY))


def _get_latest_ingest_time(spark: SparkSession, path: str, batch_id: int) -> Column:
    """Return the latest ingest time so far, from the last non-empty batch before ``batch_id``."""
    for previous_batch_id in reversed(range(batch_id)):
        batch_df = spark.read.parquet(f"{path}/{LOAD_COLUMN}={previous_batch_id}")
        (latest_micros,) = batch_df.agg(
            F.max(F.unix_micros(INGESTED_AT_COLUMN))
        ).first()
        if latest_micros is not None:
            return F.timestamp_micros(F.lit(latest_micros))
    return F.lit(None)


def suppress_resends(lake: Lakehouse, lines: DataFrame) -> None:
    """Deduplicate a raw stream within ``DEDUP_WINDOW`` and append it to ``passed_settlements``.

    Keys are held in Spark's state store and evicted as the watermark advances, so a duplicate
    that arrives after the dedup window may be emitted again.

    ``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate within a batch, doesn't reduce
    duplicates before its shuffle, and drops records behind the watermark. An upstream query
    therefore keeps the earliest record per key in each batch, assigns an ingest time that never
    decreases across batches, and feeds the results downstream one batch at a time.
    """
    settlements = filter_valid_settlements(lines)
    staging_path = lake.state_path(FIRST_DELIVERIES_TABLE)
    schema = settlements.withColumn(INGESTED_AT_COLUMN, F.col(ARRIVED_AT_COLUMN)).schema

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.append("mart", PASSED_SETTLEMENTS_TABLE, batch_df, batch_id)

    def deduplicate_across_batches() -> None:
        deduped_df = (
            lake.spark.readStream.schema(schema)
            .parquet(staging_path)
            .drop(LOAD_COLUMN)
            .withWatermark(
                INGESTED_AT_COLUMN, f"{DEDUP_WINDOW.total_seconds():.0f} seconds"
            )
            .dropDuplicatesWithinWatermark([DEDUP_KEY])
        )
        run_available_now(
            deduped_df, lake.checkpoint_path(PASSED_SETTLEMENTS_TABLE), append_batch
        )

    def deduplicate_and_stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            deduplicate_across_batches()
        ingested_at = F.greatest(
            ARRIVED_AT_COLUMN,
            _get_latest_ingest_time(lake.spark, staging_path, batch_id),
        )
        deduped_df = first_per_key(
            assign_line_ids(batch_df), [DEDUP_KEY], ARRIVAL_ORDER
        )
        write_micro_batch(
            deduped_df.withColumn(INGESTED_AT_COLUMN, ingested_at),
            staging_path,
            batch_id,
        )

    run_available_now(
        settlements,
        lake.checkpoint_path(FIRST_DELIVERIES_TABLE),
        deduplicate_and_stage_batch,
    )
    deduplicate_across_batches()


def compare_deliveries(settlements: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Count the records received, received after the dedup window, and emitted for each key."""
    # The window function sees one row per key and arrival time, so at most one per source file.
    arrivals = settlements.groupBy(DEDUP_KEY, ARRIVED_AT_COLUMN).agg(
        F.count("*").alias("lines")
    )
    first_arrival = F.min(ARRIVED_AT_COLUMN).over(Window.partitionBy(DEDUP_KEY))
    delay_micros = F.unix_micros(ARRIVED_AT_COLUMN) - F.unix_micros(first_arrival)
    delivery_counts = (
        arrivals.withColumn("is_late", delay_micros > to_micros(DEDUP_WINDOW))
        .groupBy(DEDUP_KEY)
        .agg(
            F.min(ARRIVED_AT_COLUMN).alias("first_arrived_at"),
            F.sum("lines").alias("deliveries"),
            F.sum(F.when(F.col("is_late"), F.col("lines")).otherwise(0)).alias(
                "late_deliveries"
            ),
        )
    )
    output_counts = deduped_df.groupBy(DEDUP_KEY).agg(F.count("*").alias("passed"))
    return delivery_counts.join(output_counts, DEDUP_KEY, "left").fillna(0, ["passed"])


def stream_dedup_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate settlements within one hour, and return input and output counts per key."""
    lake = Lakehouse.scratch(spark)
    landing = open_landing_zone(spark, folder)
    suppress_resends(lake, landing.read(FEED, streaming=True))
    return compare_deliveries(
        filter_valid_settlements(landing.read(FEED)),
        lake.read("mart", PASSED_SETTLEMENTS_TABLE),
    )
