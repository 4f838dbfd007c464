"""Test joins that prefilter rows with a broadcast Bloom filter."""

import pytest

from tests.support import get_physical_plan, values
from tillhouse.llm.sieve import apply_bloom_filter, bloom_filter_join


@pytest.fixture
def table(spark):
    return spark.range(2000).selectExpr("xxhash64(id DIV 2) AS key", "id AS entry")


@pytest.mark.parametrize(
    ("cells", "most_others"), [(1 << 20, 500), (100, 10_000), (1, 99_000)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, table, cells, most_others
):
    df = spark.range(100_000).selectExpr("xxhash64(id) AS key", "id")
    filtered_df = apply_bloom_filter(df, table, "key", cells)
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    candidate_ids = values(filtered_df, "id")
    assert candidate_ids[:1000] == list(range(1000))
    assert len(candidate_ids) <= 1000 + most_others


def test_bloom_filter_join_matches_inner_join_with_hot_key(spark, configure, table):
    configure("spark.tillhouse.hot_key_rows", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(9000).selectExpr("xxhash64(if(id % 3 = 0, 7L, id)) AS key", "id")
    assert values(bloom_filter_join(df, table, "key", "id")) == values(
        df.join(table, "key")
    )


def test_returns_no_rows_when_either_side_is_empty(spark, table):
    df = spark.range(10).selectExpr("xxhash64(id) AS key", "id")
    assert bloom_filter_join(df, table.limit(0), "key", "id").isEmpty()
    assert bloom_filter_join(df.limit(0), table, "key", "id").isEmpty()
