"""Incrementally load feeds into bronze and silver between daily refreshes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.plans.bronze import ingest
from tillhouse.plans.silver import clean
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.triggers import get_last_committed_batch_id

_LAYERS = ("bronze", "silver")


def catch_up(lake: Lakehouse, folder: str, feeds: Sequence[str]) -> DataFrame:
    """Process the feed data that has arrived since the last run, then stop.

    Returns one row per feed with the number of rows appended to its bronze and silver tables.
    """
    last_batch_ids = {
        (layer, feed): get_last_committed_batch_id(
            lake.spark, lake.checkpoint_path(f"{layer}_{feed}")
        )
        for layer in _LAYERS
        for feed in feeds
    }
    ingest(lake, folder, feeds)
    clean(lake, feeds)
    appended_dfs = [
        lake.read(layer, f"{layer}_{feed}", after_load=batch_id).selectExpr(
            f"'{feed}' AS feed", f"'{layer}' AS layer"
        )
        for (layer, feed), batch_id in last_batch_ids.items()
    ]
    placeholder_df = literal_frame(
        lake.spark, [(feed, None) for feed in feeds], "feed string, layer string"
    )
    counts = (
        F.count_if(F.col("layer") == layer).alias(f"{layer}_added") for layer in _LAYERS
    )
    return union_all([placeholder_df, *appended_dfs]).groupBy("feed").agg(*counts)
