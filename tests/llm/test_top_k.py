"""Test exact top-k search."""

import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import values
from tillhouse.llm.top_k import quantize, sufficient_entries, top_k
from tillhouse.operators.frames import literal_frame


def create_vectors_df(spark, rows):
    return literal_frame(spark, list(rows), "vec_id long, vector array<long>")


@pytest.mark.parametrize("slices, largest", [(1, 2), (2, 30), (5, 10**8)])
def test_top_k_matches_brute_force_across_multiple_blocks(spark, slices, largest):
    rng = random.Random(slices)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(12)] for i in range(400)
    }
    vectors |= dict.fromkeys(range(400, 600), vectors[0])
    queries = {i: vector for i, vector in vectors.items() if i % 20 == 0}
    input_dfs = create_vectors_df(spark, queries.items()), create_vectors_df(
        spark, vectors.items()
    )
    result = top_k(
        *input_dfs, k=7, slices=slices, queries_per_block=11, vectors_per_shard=170
    )
    assert values(result) == brute_force.top_k(queries, vectors, 7)


def test_uniform_threshold_has_no_false_negatives_and_few_false_positives():
    partial_scores = (
        np.random.default_rng(0).normal(0, 100, (2, 3, 5000)).astype(np.int64)
    )
    cutoffs = np.array([400, 0, -301])
    candidate_mask = sufficient_entries(partial_scores, cutoffs)
    assert candidate_mask[partial_scores.sum(axis=0) >= cutoffs[:, None]].all()
    assert candidate_mask[0].mean() < 0.06


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 5], 5: [2] * 5000}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [0]),
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, rows), "score", "cell", "query_id"
    )
    assert values(top_k(df, df)) == brute_force.top_k(valid_vectors, valid_vectors, 20)


def test_returns_no_rows_when_either_side_is_empty(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df).count() == top_k(empty_df, vectors_df).count() == 0
    )


def test_score_overflow_fails_job(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_k(vectors_df, vectors_df).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.lit([0.5, -0.001, float("nan"), float("-inf"), None])
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]
