"""Deterministic deduplication to one row per key.

``dropDuplicates`` keeps whichever row comes first, which changes from run to run. These
operators use a total ordering instead. Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import is_small

# Number of 64-bit cells in the duplicate-key bitmap, which caps the broadcast row count. More
# duplicate keys only add false positives: unique rows that collide on a bit and are shuffled too.
BITMAP_CELLS = 1 << 19

DedupStrategy = Callable[[DataFrame, Sequence[str], Sequence[Column | str]], DataFrame]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Safe for skewed keys. Spark plans a filter on the first row number as a window group limit
    that also runs before the shuffle, so each input partition shuffles only one row per key,
    regardless of the number of duplicates.
    """
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_num).filter("_position = 1").drop("_position")
    )


def first_per_stored_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, for deterministic input that is cheap to rescan.

    Duplicate keys are found in a separate key-only scan, using ``keys`` if provided. Only rows
    whose key may be duplicated are then sorted and shuffled; all others skip the shuffle.
    """
    if is_small(rows):
        return first_per_key(rows, key, order)
    hashed = F.xxhash64(*key)
    cell = F.pmod(hashed, F.lit(BITMAP_CELLS))
    bit = F.shiftrightunsigned(hashed, 58).cast("int")
    bitmap = F.broadcast(
        (rows if keys is None else keys)
        .groupBy(*key)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(cell.alias("_cell"), bit.alias("_bit"))
        .groupBy("_cell")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    in_bitmap = (cell == F.col("_cell")) & (F.bit_get("_bits", bit) == 1)
    unique, candidates = (
        rows.join(bitmap, in_bitmap, how) for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(first_per_key(candidates, key, order))


def version_order(
    columns: Sequence[str], key: Sequence[str], version: str
) -> list[str]:
    """Return the sort columns: ``version``, then the other non-key columns in schema order."""
    return sorted(
        (name for name in columns if name not in key), key=lambda name: name != version
    )


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    version: str,
    strategy: DedupStrategy = first_per_key,
) -> DataFrame:
    """Return the latest row for each key by :func:`version_order`, descending with nulls last."""
    sort_columns = version_order(rows.columns, key, version)
    if not sort_columns:
        return rows.distinct()
    return strategy(
        rows, key, [F.desc_nulls_last(f"`{name}`") for name in sort_columns]
    )
