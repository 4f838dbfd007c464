"""Test deduplication, quality rules, skew joins and span merging against naive implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import NOON
from tests.support import assert_same_rows, get_physical_plan, values
from tillhouse.operators import dedup
from tillhouse.operators.dedup import first_per_stored_key, latest_per_key
from tillhouse.operators.frames import literal_frame, trim_text
from tillhouse.operators.joins import HotKeys, skew_aware_left_join, lookup_dimension
from tillhouse.operators.rules import Rule, broken_rules, drop_failing, rule_counters
from tillhouse.operators.spans import merge_spans

SESSION_GAP = timedelta(minutes=30)


def test_trim_removes_only_spaces_and_skips_verbatim_columns(spark):
    df = literal_frame(
        spark, [(" a ", "  \tb c  ", 1)], "id string, text string, n int"
    )
    assert values(trim_text(df, verbatim=["id"])) == [(" a ", "\tb c ", 1)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_keeps_latest_version_regardless_of_partitioning(spark, partitions):
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, *range(40)]),
            choice([None, "", "B", "a", "é"]),
            choice([None, 1, 2]),
        )
        for _ in range(150)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[:0:-1]]
    )
    expected = {row[0]: row for row in sorted_rows}

    df = literal_frame(spark, rows, "id int, text string, version int").repartition(
        partitions
    )
    actual = values(latest_per_key(df, ["id"], "version"))
    assert len(actual) == len(expected)
    assert set(actual) == set(expected.values())


@pytest.mark.parametrize("cells", [1, dedup.BITMAP_CELLS])
def test_stored_key_dedup_is_independent_of_bitmap_size(
    spark, configure, monkeypatch, cells
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(dedup, "BITMAP_CELLS", cells)
    df = spark.range(530).selectExpr(
        "nullif(id % 500, 0) AS a", "string(nullif(id % 5, 0)) AS b", "id AS version"
    )
    latest_df = latest_per_key(df, ["a", "b"], "version", first_per_stored_key)
    assert values(latest_df, "version") == list(range(30, 530))


def test_dedup_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS version")
    pre_shuffle_plan = get_physical_plan(latest_per_key(df, ["key"], "version")).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_null_rule_result_fails_and_only_drop_rules_filter_rows(spark):
    rules = [Rule("small", "x < 10"), Rule("positive", "x > 0", "drop")]
    df = literal_frame(spark, [(None,), (-1,), (5,), (20,)], "x int")
    assert values(df.agg(*rule_counters(rules, NOON))) == [(4, 2, 2)]
    assert values(drop_failing(df, rules, NOON), "x") == [5, 20]
    assert values(df.select("x", broken_rules(rules, NOON))) == [
        (None, ["positive", "small"]),
        (-1, ["positive"]),
        (5, []),
        (20, ["small"]),
    ]


@pytest.fixture
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.tillhouse.hot_key_rows", 20)


def _create_keyed_df(spark, key_counts, row_id_col):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return literal_frame(spark, list(enumerate(keys)), f"{row_id_col} int, key string")


@pytest.mark.parametrize(
    ("split_left", "split_right"), [(True, False), (False, True), (True, True)]
)
def test_skew_aware_join_matches_plain_left_join(
    spark, nothing_is_small, split_left, split_right
):
    left_counts = {"both": 50, "left": 70, "right": 2, "alone": 45, "cold": 1, None: 60}
    right_counts = {"both": 65, "left": 2, "right": 21, "stray": 30, None: 50}
    left_df = _create_keyed_df(spark, left_counts, "l")
    right_df = _create_keyed_df(spark, right_counts, "r")
    joined_df = skew_aware_left_join(
        left_df,
        right_df,
        "key",
        hot_left=HotKeys(left_df, "key", "l") if split_left else None,
        hot_right=HotKeys(right_df, "key", "r") if split_right else None,
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_hot_key_is_distributed_across_partitions(spark, nothing_is_small):
    orders_df = _create_keyed_df(spark, {"guest": 3000, "regular": 5}, "order_id")
    joined_df = lookup_dimension(
        orders_df,
        _create_keyed_df(spark, {"guest": 1, "regular": 1}, "member"),
        "key",
        "order_id",
    )
    rows_per_partition = values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 3005
    assert max(rows_per_partition) < 3000 / 4


def test_dimension_lookup_respects_broadcast_threshold(spark, configure):
    fact_df = _create_keyed_df(spark, {"a": 9}, "id")
    dim_df = _create_keyed_df(spark, {"a": 1, "b": 1}, "member")
    assert "Broadcast" in get_physical_plan(
        lookup_dimension(fact_df, dim_df, "key", "id")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    assert "Broadcast" not in get_physical_plan(
        lookup_dimension(fact_df, dim_df, "key", "id")
    )


def _reference_spans(events):
    spans = []
    for key, ts in sorted(events):
        if spans and spans[-1][0] == key and ts - spans[-1][2] <= SESSION_GAP:
            spans[-1] = (key, spans[-1][1], ts, spans[-1][3] + 1)
        else:
            spans.append((key, ts, ts, 1))
    return spans


def test_batch_and_incremental_span_merges_match_reference(spark):
    randrange = random.Random(2).randrange
    events = [
        (
            randrange(3),
            NOON + timedelta(minutes=15 * randrange(200), microseconds=randrange(2)),
        )
        for _ in range(300)
    ]

    def to_spans(batch):
        schema = "id int, started_at timestamp, ended_at timestamp, n bigint"
        return literal_frame(spark, [(key, ts, ts, 1) for key, ts in batch], schema)

    def merge(spans_df):
        return merge_spans(spans_df, "id", SESSION_GAP, ["n"])

    assert values(merge(to_spans(events))) == _reference_spans(events)
    incremental_df = merge(
        merge(to_spans(events[:200])).unionByName(to_spans(events[200:]))
    )
    assert values(incremental_df) == _reference_spans(events)
