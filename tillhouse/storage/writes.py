"""Idempotent Parquet writes that are safe to retry after a failure."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.storage import files

LOAD_COLUMN = "_load"
MONTH_COLUMN = "_month"
PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def repartition_by_month(rows: DataFrame, date_key: Column) -> DataFrame:
    """Derive the month column from a yyyyMMdd key; rebalance by it unless it already existed."""
    with_month_df = rows.withColumn(
        MONTH_COLUMN, F.zeroifnull(date_key / 100).cast("int")
    )
    return (
        with_month_df
        if MONTH_COLUMN in rows.columns
        else with_month_df.hint("rebalance", MONTH_COLUMN)
    )


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole target, ignoring the session's overwrite mode."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def replace_partitioned(rows: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite a table, optionally partitioned by integer columns.

    Uses zstd unless the session sets a codec, as it compresses far better than Spark's default.
    """
    codec = rows.sparkSession.conf.get(PARQUET_CODEC_CONF, "zstd")
    create_overwrite_writer(rows).partitionBy(*partitions).parquet(
        path, compression=codec
    )
    if partitions and not any(
        "=" in name for name in files.list_folder(rows.sparkSession, path)
    ):
        # An empty partitioned write creates no data files; add one so readers can infer the schema.
        folder = "/".join(f"{name}=0" for name in partitions)
        rows.drop(*partitions).limit(0).write.parquet(f"{path}/{folder}")


def write_micro_batch(
    rows: DataFrame, path: str, batch_id: int, *partitions: str
) -> None:
    """Append a micro-batch to a table as its own partition.

    A replayed batch overwrites that partition, so no rows are duplicated. A stream's first batch
    overwrites the whole table, as any existing data comes from a discarded checkpoint.
    """
    if batch_id <= 0 and files.exists(rows.sparkSession, path):
        replace_partitioned(
            rows.withColumn(LOAD_COLUMN, F.lit(batch_id)),
            path,
            LOAD_COLUMN,
            *partitions,
        )
    else:
        replace_partitioned(rows, f"{path}/{LOAD_COLUMN}={batch_id}", *partitions)
