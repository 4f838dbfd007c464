"""Tests for deduplicating input rows into documents."""

import pytest

from tests.llm.corpora import EDGE_CASE_CORPUS, create_edge_case_docs
from tests.support import get_physical_plan, values
from tillhouse.llm.corpus import documents, deduplicate_by_key


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_keeps_max_text_per_id_with_and_without_broadcast(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert values(documents(create_edge_case_docs(spark))) == sorted(
        EDGE_CASE_CORPUS.items()
    )


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark):
    df = spark.range(3000).selectExpr(
        "greatest(id, 999) AS doc_id", "string(id) AS text"
    )
    deduplicated = deduplicate_by_key(df, "doc_id")
    assert "hashpartitioning" not in get_physical_plan(deduplicated)
    assert values(deduplicated) == [
        (doc_id, str(doc_id)) for doc_id in range(999, 3000)
    ]
