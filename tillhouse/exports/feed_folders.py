"""Export feeds as date-partitioned CSV and JSON, matching the landing zone layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_null
from tillhouse.operators.frames import (
    is_small,
    repartition_across_cores,
    union_all,
    without_metadata,
)
from tillhouse.parallel import run_concurrently
from tillhouse.plans.cleaning import deduplicate_feed
from tillhouse.plans.tables import open_tables
from tillhouse.sources.lines import ARRIVED_AT_COLUMN, CSV_DIALECT
from tillhouse.sources.schemas import FEEDS
from tillhouse.storage.scratch import make_scratch_folder
from tillhouse.storage.writes import create_overwrite_writer

FORMAT_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "header": True,
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}

# SQL expression summed as the control total for each export.
CONTROL_TOTALS = {
    "ad_spend": "spend_sar",
    "supplier_invoices": "total_amount",
    "clickstream": "double(NULL)",
}


def export_feed(df: DataFrame, root: str, name: str) -> None:
    """Overwrite ``<root>/<name>`` with ``df`` in the feed's format, partitioned by date.

    Rebalancing writes one file for a small partition and splits a large one as needed. Small
    exports are dominated by directory creation, so their partitions are spread across all cores.
    """
    feed = FEEDS[name]
    partition_cols = list(feed.folder_fields)
    output_df = (
        repartition_across_cores(df, *partition_cols)
        if is_small(df)
        else df.hint("rebalance", *partition_cols)
    )
    writer = create_overwrite_writer(output_df).partitionBy(*partition_cols)
    writer.save(f"{root}/{name}", feed.format, **FORMAT_OPTIONS[feed.format])


def read_exported_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an exported feed with its declared schema."""
    feed = FEEDS[name]
    schema = f"{feed.schema}, {feed.folders}"
    return spark.read.load(
        f"{root}/{name}", feed.format, schema, **FORMAT_OPTIONS[feed.format]
    )


def landing_folder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export ad spend, invoices and clickstream, then read them back for per-partition totals."""
    tables = open_tables(spark, folder)
    root = make_scratch_folder(spark)
    invoices_df = deduplicate_feed(
        tables.bronze("supplier_invoices"), "supplier_invoices"
    )
    exports = {
        "ad_spend": deduplicate_feed(tables.bronze("ad_spend"), "ad_spend"),
        "supplier_invoices": invoices_df.filter("invoice_number IS NOT NULL"),
        "clickstream": tables.bronze("clickstream").withColumnRenamed(
            ARRIVED_AT_COLUMN, "received_at"
        ),
    }

    def export_and_read_back(name: str) -> DataFrame:
        export_feed(without_metadata(exports[name]), root, name)
        day_expr = "day" if "day" in FEEDS[name].folder_fields else "int(NULL) AS day"
        return read_exported_feed(spark, root, name).selectExpr(
            f"'{name}' AS feed",
            "year",
            "month",
            day_expr,
            f"{CONTROL_TOTALS[name]} AS amount",
        )

    return (
        union_all(run_concurrently(spark, exports, export_and_read_back))
        .groupBy("feed", "year", "month", "day")
        .agg(F.count("*").alias("row_count"), sum_or_null("amount").alias("amount"))
    )
