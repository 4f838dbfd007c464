"""Upsert incremental loads into the silver orders table instead of rebuilding it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import id_range_partition
from tillhouse.functions.labels import case_when
from tillhouse.operators.dedup import version_order
from tillhouse.operators.frames import business_columns, without_metadata
from tillhouse.plans.cleaning import CONVENTIONS, deduplicate_snapshot, normalise
from tillhouse.sources.schemas import DATABASE_TABLES
from tillhouse.storage.lakehouse import Lakehouse, get_write_timestamp_column
from tillhouse.storage.upserts import UpsertTable

SNAPSHOT_LOAD = "snapshot"

_NAME = "sales_orders"
_SOURCE = DATABASE_TABLES[_NAME]
# Versions are ranked by raw source values, so the table retains them for normalised columns.
_CONVERTED = [
    name for name in CONVENTIONS[_NAME].conversions() if name not in _SOURCE.key
]


def merge_orders(lake: Lakehouse, load_id: str, source_df: DataFrame) -> None:
    """Upsert a load of source orders, identified by ``load_id``, into ``silver_sales_orders``.

    A stored row is only replaced by a newer version, so merges are idempotent and loads may
    arrive out of order. A load with nothing new is a no-op. The first merge after a daily refresh
    initialises the table from that refresh's bronze snapshot, or from the existing silver rows
    if the lakehouse has no bronze table.
    """
    table = _orders_table(lake)
    incoming_df = _to_stored_rows(source_df, load_id)
    if not table.exists():
        if lake.has("bronze", f"bronze_{_NAME}"):
            table.create(
                _to_stored_rows(lake.read("bronze", f"bronze_{_NAME}"), SNAPSHOT_LOAD)
            )
        elif lake.has("silver", f"silver_{_NAME}"):
            ranking_values = F.struct(*_CONVERTED).cast(
                incoming_df.schema["_as_sent"].dataType
            )
            silver_df = without_metadata(lake.read("silver", f"silver_{_NAME}"))
            table.create(
                _with_audit_columns(
                    silver_df.withColumn("_as_sent", ranking_values), SNAPSHOT_LOAD
                )
            )
    if table.exists():
        table.upsert(
            _filter_new_versions(incoming_df, table.read_near(source_df)),
            _upsert_orders,
        )
    else:
        table.create(incoming_df)


def orders_with_merge_outcome(lake: Lakehouse, load_id: str) -> DataFrame:
    """Return the merged orders with their outcome for ``load_id``: inserted, updated or kept."""
    orders = _orders_table(lake).read()
    outcome = case_when(
        [
            (F.col("_inserted_by") == load_id, "inserted"),
            (F.col("_written_by") == load_id, "updated"),
        ],
        "kept",
    )
    return orders.select(*business_columns(orders), outcome.alias("outcome"))


def _orders_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(
        lake, "silver", f"silver_{_NAME}", id_range_partition("order_id")
    )


def _to_stored_rows(source_df: DataFrame, load_id: str) -> DataFrame:
    latest_df = deduplicate_snapshot(source_df.filter("order_id IS NOT NULL"), _NAME)
    normalised_df = normalise(
        latest_df, _NAME, carry=[f"struct({', '.join(_CONVERTED)}) AS _as_sent"]
    )
    return _with_audit_columns(normalised_df, load_id)


def _with_audit_columns(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumns(
        {
            "_inserted_by": F.lit(load_id),
            "_written_by": F.lit(load_id),
            get_write_timestamp_column("silver"): F.current_timestamp(),
        }
    )


def _version_rank(orders: DataFrame) -> Column:
    sort_columns = version_order(business_columns(orders), _SOURCE.key, _SOURCE.version)
    return F.struct(
        *(f"_as_sent.{name}" if name in _CONVERTED else name for name in sort_columns)
    )


def _filter_new_versions(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming orders that are not yet stored or are newer than the stored version."""
    stored_versions_df = stored.select(
        "order_id",
        _version_rank(stored).alias("_held_rank"),
        F.col("_inserted_by").alias("_held_since"),
    )
    return (
        incoming_df.join(stored_versions_df, "order_id", "left")
        .filter(
            F.isnull("_held_rank") | (_version_rank(incoming_df) > F.col("_held_rank"))
        )
        .withColumn("_inserted_by", F.coalesce("_held_since", "_inserted_by"))
        .select(incoming_df.columns)
    )


def _upsert_orders(stored: DataFrame, later: DataFrame) -> DataFrame:
    return stored.join(later.select("order_id"), "order_id", "left_anti").unionByName(
        later
    )
