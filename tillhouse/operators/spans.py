"""Sessionise events by key into activity spans separated by inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_micros


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing ``sum_cols``.

    A span runs from ``started_at`` to ``ended_at``; a single event is a zero-length span. The
    output has the same structure, so stored spans can be merged incrementally with later events.

    Spans that start in the same time bucket of width ``gap`` always merge, so they are
    pre-aggregated. The window function then processes at most one row per key and bucket,
    regardless of how many events the key has.
    """
    gap_micros = to_micros(gap)
    start = F.unix_micros("started_at")
    bucketed = _aggregate_spans(
        spans, key, start - F.pmod(start, F.lit(gap_micros)), sum_cols
    )

    window = Window.partitionBy(key).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionised = bucketed.withColumn(
        "_after_gap", start - F.unix_micros(prev_max_end) > gap_micros
    ).withColumn("_gaps_before", F.count_if("_after_gap").over(window))
    return _aggregate_spans(sessionised, key, F.col("_gaps_before"), sum_cols)


def _aggregate_spans(
    spans: DataFrame, key: str, group: Column, sum_cols: Sequence[str]
) -> DataFrame:
    return (
        spans.groupBy(key, group.alias("_group"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_group")
    )
