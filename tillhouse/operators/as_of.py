"""An as-of join that keeps partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

BUCKET_SECONDS = 60


def as_of_join(
    df: DataFrame, events: DataFrame, key_col: str, time_col: str, event_col: str
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    ``events`` has only ``key_col``, ``time_col`` and ``event_col``, a struct whose first field is
    the timestamp. Ties go to the greatest struct. A null key or timestamp never matches.

    To avoid skew, a key's full history is never shuffled to one partition. One window runs within
    each one-minute bucket, and a second over only the last event of each bucket.
    """
    bucket = F.floor(F.unix_seconds(time_col) / BUCKET_SECONDS)
    timeline = materialize(
        df.unionByName(
            events.dropna(subset=[key_col, time_col]), allowMissingColumns=True
        ).withColumn("_slot", F.when(F.isnotnull(key_col), bucket))
    )
    bucketed = timeline.filter("_slot IS NOT NULL")
    event_is_null = F.isnull(event_col)
    prior_buckets = (
        Window.partitionBy(key_col)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        bucketed.groupBy(key_col, "_slot")
        .agg(F.max(event_col).alias("_last"), F.bool_or(event_is_null).alias("_wanted"))
        .withColumn(event_col, F.max("_last").over(prior_buckets))
        .filter(F.col("_wanted") & ~event_is_null)
        .select(key_col, "_slot", event_col)
    )
    # Forward-filled events have a null timestamp, so they sort first within their bucket.
    latest_event = F.max(event_col).over(
        Window.partitionBy(key_col, "_slot").orderBy(time_col)
    )
    matched = (
        bucketed.unionByName(forward_filled, allowMissingColumns=True)
        .withColumn("_latest", latest_event)
        .filter(event_is_null)
        .select(*df.columns, F.col("_latest").alias(event_col))
    )
    return matched.unionByName(timeline.filter("_slot IS NULL").drop("_slot"))
