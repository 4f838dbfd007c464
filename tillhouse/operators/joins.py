"""Joins that handle data skew by salting hot keys."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, isqrt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import is_small, literal_frame
from tillhouse.settings import Settings

# Number of sampled rows that represent one salt bucket, i.e. one task's share of a key.
SAMPLES_PER_SALT = 50
# Only the most frequent keys are salted, which caps the list that is collected and broadcast. Any
# remaining key holds less than 1/10,000 of the rows, and is joined without salting.
MAX_HOT_KEYS = 10_000
# Allowed join output per task, as a multiple of the per-key input row limit.
FAN_OUT = 20


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Detects values of ``key`` that occur in ``rows`` too often for a single task.

    ``row_id`` identifies rows within a key. The salt is derived from its hash, so it is stable
    across task retries. Set ``multiplied`` for many-to-many joins, where the cross product of two
    salt buckets has to fit in one task.
    """

    rows: DataFrame
    key: str
    row_id: Column | str
    multiplied: bool = False

    @cached_property
    def pieces(self) -> dict[Any, int]:
        """The number of salt buckets for each hot key.

        Estimated from a sample. This affects only partitioning, never the join result.
        """
        rows_per_bucket = Settings.of(self.rows.sparkSession).hot_key_rows
        if self.multiplied:
            rows_per_bucket = isqrt(FAN_OUT * rows_per_bucket)
        samples_per_bucket = min(SAMPLES_PER_SALT, rows_per_bucket)
        top_key_counts = (
            self.rows.select(self.key)
            .sample(samples_per_bucket / rows_per_bucket, seed=0)
            .groupBy(self.key)
            .count()
            .filter(F.col("count") > samples_per_bucket)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return {
            value: ceil(count / samples_per_bucket) for value, count in top_key_counts
        }


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, "left")`` while avoiding straggler tasks caused by skew.

    The right side is broadcast if it is within the broadcast threshold. Otherwise the potentially
    skewed sides are sampled for hot keys, and only those keys are salted. AQE skew handling alone
    is not enough: it can't split the right side of a left join, or a join next to an aggregation.
    A broadcast join doesn't split keys, so it is skipped when right-side hot keys cause fan-out.
    """
    fans_out = bool(
        hot_right and hot_right.multiplied and hot_right.pieces.keys() - {None}
    )
    if is_small(right) and not fans_out:
        return left.join(F.broadcast(right), key, "left")
    left_buckets = hot_left.pieces if hot_left else {}
    right_buckets = dict(hot_right.pieces) if hot_right else {}
    right_buckets.pop(None, None)
    if not left_buckets and not right_buckets:
        return left.join(right, key, "left")

    salt_grids = literal_frame(
        left.sparkSession,
        [
            (value, left_buckets.get(value, 1), right_buckets.get(value, 1))
            for value in left_buckets | right_buckets
        ],
        f"_hot_key {left.schema[key].dataType.simpleString()}, _rows int, _columns int",
    )
    # Salt each hot key on a 2D grid. A left record is replicated across one grid row and a right
    # record across one grid column, so each pair matches in exactly one cell.
    salted_left = (
        _with_salt_grid(left, salt_grids, key)
        .withColumn("_row", _hash_salt(hot_left, "_rows"))
        .withColumn("_column", _explode_salts("_columns"))
    )
    if fans_out:
        # AQE coalesces partitions by input size, and would otherwise put all cells in one task.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_left = salted_left.repartition(num_partitions, key, "_row", "_column")
    salted_right = (
        _with_salt_grid(right, salt_grids, key)
        .withColumn("_row", _explode_salts("_rows"))
        .withColumns(
            {"_column": _hash_salt(hot_right, "_columns"), "_matched": F.lit(True)}
        )
        .drop("_rows", "_columns")
    )
    # A right-side hot key always has matches, so unmatched replicas of its left rows are
    # artifacts of salting and must be dropped.
    return (
        salted_left.join(salted_right, [key, "_row", "_column"], "left")
        .filter("_matched OR _columns = 1")
        .drop("_row", "_column", "_rows", "_columns", "_matched")
    )


def _with_salt_grid(df: DataFrame, salt_grids: DataFrame, key: str) -> DataFrame:
    return (
        df.join(
            F.broadcast(salt_grids), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        .drop("_hot_key")
        .fillna(1, ["_rows", "_columns"])
    )


def _hash_salt(hot: HotKeys | None, bucket_count_col: str) -> Column:
    return (
        F.pmod(F.xxhash64(hot.row_id), F.col(bucket_count_col)).cast("int")
        if hot
        else F.lit(0)
    )


def _explode_salts(bucket_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(bucket_count_col) - 1))


def lookup_dimension(
    df: DataFrame, dimension: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join a dimension to ``df``, which may be skewed on a few join keys or on null."""
    return skew_aware_left_join(df, dimension, key, hot_left=HotKeys(df, key, row_id))
