"""Exact top-k search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into ``m`` slices. For a given query, each slice yields a list of partial
scores, and a vector's score is the sum of its ``m`` partial scores. Each shard of vectors holds its
local part of every list.

1. Collect the top entries of each local list. The k-th highest score among those vectors is the
   cutoff, a lower bound on the true k-th highest score.
2. Send the cutoff to every shard and select candidates with a partial score of at least
   ``cutoff / m``. Any vector that reaches the cutoff must have such a partial score.
3. Compute and rank the candidates' exact scores. All slices of a vector are in the same shard, so
   this runs in the same task without a shuffle.

Queries are shuffled to the shards in blocks, so neither input has to fit in memory on one node.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_lists, concat_ranges, run_offsets
from tillhouse.llm.corpus import checkpoint_phase, deduplicate_by_key

ENTRIES_PER_TILE = 1 << 20
MIN_INT64 = np.iinfo(np.int64).min
SCORES = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))

# Maps partial scores (slice, query, vector) and per-query cutoffs to a (query, vector) mask.
Selection = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    slices: int = 2,
    queries_per_block: int = 32_768,
    vectors_per_shard: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches the
    vector with its own id. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored, and an empty input returns no rows. If a score could overflow 64 bits, the job fails
    instead of returning an incorrect ranking.
    """
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    num_blocks = max(1, ceil(queries.count() / queries_per_block))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(parallelism / num_blocks), ceil(vectors.count() / vectors_per_shard)
    )
    grid = _SearchGrid(vectors, num_blocks, num_shards, k, slices)

    queries = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    candidates = grid.best(
        queries.withColumn("cutoff", F.lit(MIN_INT64)), partial(list_heads, k=k)
    )
    cutoffs = candidates.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("cutoff")
    )
    with_cutoffs = queries.join(checkpoint_phase(cutoffs), "query_id", "left")
    return grid.best(
        with_cutoffs.withColumn("cutoff", F.coalesce("cutoff", F.lit(MIN_INT64))),
        sufficient_entries,
    )


def list_heads(lists: np.ndarray, _cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: select each list's top ``k + 1`` vectors; the extra one allows for a self-match."""
    top_start = max(0, lists.shape[2] - k - 1)
    mask = np.zeros(lists.shape[1:], bool)
    for scores in lists:
        np.put_along_axis(
            mask, np.argpartition(scores, top_start)[:, top_start:], True, axis=1
        )
    return mask


def sufficient_entries(lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: select vectors that score at least ``cutoff // m`` in any of the ``m`` slices."""
    return (lists >= (cutoffs // len(lists))[:, None]).any(axis=0)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return checkpoint_phase(
        deduplicate_by_key(typed.filter(F.forall("vector", F.isnotnull)), "vec_id")
    )


@dataclass(frozen=True)
class _SearchGrid:
    """A grid with one task for each pair of query block and vector shard."""

    vectors: DataFrame
    blocks: int
    shards: int
    k: int
    slices: int

    def best(self, queries: DataFrame, selector: Selection) -> DataFrame:
        """Return each query's top ``k`` among the candidates ``selector`` picks across shards."""
        k = self.k
        slices = self.slices
        num_cells = self.blocks * self.shards
        block_start = F.pmod(F.hash("query_id"), F.lit(self.blocks)) * self.shards
        shard_id = F.pmod(F.hash("vec_id"), F.lit(self.shards))

        def replicate_to_cells(df: DataFrame, first: Column, last: Column, step: int):
            replicated = df.withColumn(
                "cell", F.explode(F.sequence(first, last, F.lit(step)))
            )
            return replicated.repartitionById(num_cells, "cell").groupBy("cell")

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _compute_local_top_k(block, shard, selector, k, slices), SCORES
            )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            replicate_to_cells(queries, block_start, block_start + self.shards - 1, 1)
            .cogroup(
                replicate_to_cells(
                    self.vectors, shard_id, F.lit(num_cells - 1), self.shards
                )
            )
            .applyInArrow(search_cell, "query_id long, vec_id long, score long")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def _compute_local_top_k(
    block: pa.Table, shard: pa.Table, selector: Selection, k: int, slices: int
) -> Iterator[pa.RecordBatch]:
    if not len(block) or not len(shard):
        return
    queries, vectors = _to_matrices(
        block["query"].combine_chunks(), shard["vector"].combine_chunks()
    )
    query_ids = block["query_id"].to_numpy()
    cutoffs = block["cutoff"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    vec_slices = np.array_split(vectors.T, slices)
    tile_size = max(1, ENTRIES_PER_TILE // (slices * len(shard)))
    for tile in (
        slice(start, start + tile_size) for start in range(0, len(block), tile_size)
    ):
        lists = [
            q @ v
            for q, v in zip(np.array_split(queries[tile], slices, axis=1), vec_slices)
        ]
        lists = np.array(lists, np.int64)
        candidate_mask = selector(lists, cutoffs[tile]) & (
            query_ids[tile, None] != vec_ids
        )
        yield _compute_exact_scores(
            lists, candidate_mask, cutoffs[tile], query_ids[tile], vec_ids, k
        )


def _compute_exact_scores(
    lists: np.ndarray,
    candidate_mask: np.ndarray,
    cutoffs: np.ndarray,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Phase 3: return exact scores that reach the cutoff. Only a shard's top ``k`` are needed."""
    query_idx, vec_idx = np.nonzero(candidate_mask)
    scores = lists[:, query_idx, vec_idx].sum(axis=0)
    top_idx = np.flatnonzero(scores >= cutoffs[query_idx])
    top_idx = top_idx[
        np.lexsort((vec_ids[vec_idx[top_idx]], -scores[top_idx], query_idx[top_idx]))
    ]
    top_idx = top_idx[concat_ranges(0, np.diff(run_offsets(query_idx[top_idx]))) < k]
    return pa.record_batch(
        [query_ids[query_idx[top_idx]], vec_ids[vec_idx[top_idx]], scores[top_idx]],
        SCORES,
    )


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width: float64 if products stay exact, else int64."""
    flattened = [flatten_lists(array) for array in arrays]
    width = max(lengths.max() for _, lengths in flattened)
    matrices, score_bound = [], 1.0
    for components, lengths in flattened:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = components.to_numpy()
        score_bound *= np.linalg.norm(matrix, axis=1).max()
        matrices.append(matrix)
    if score_bound >= 2.0**62:
        raise OverflowError("the vectors are too large for scores of 64 bits")
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2.0**52
        else matrices
    )
