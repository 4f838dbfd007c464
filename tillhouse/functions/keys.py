"""Deterministic keys derived from column values, stable across runs and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_RESOLUTION = 1_000_000
IDS_IN_FIRST_RANGE = 1024
NUM_ID_RANGES = 4096
TEXT_ID_PARTITIONS = 16


def surrogate_key(column: str) -> Column:
    """Return the MD5 hex digest of a natural key, or null if the key is null."""
    return F.md5(column)


def composite_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns concatenated with ``|``, skipping nulls."""
    return F.md5(F.concat_ws("|", *columns))


def in_sample(key: str, fraction: float) -> Column:
    """Check whether a key is in a deterministic hash sample of about ``fraction`` of all keys."""
    return F.pmod(F.xxhash64(key), F.lit(SAMPLE_RESOLUTION)) < round(
        fraction * SAMPLE_RESOLUTION
    )


def id_range_partition(key: str) -> Column:
    """Return an ID's range partition number. Non-numeric IDs are hashed to negative partitions.

    Changes affect recent IDs, so updates touch only a few partitions. Ranges widen as IDs grow:
    a million IDs span 32 partitions, and a billion span about a thousand.
    """
    range_sql = f"floor(sqrt(abs(try_cast({key} AS bigint) / {IDS_IN_FIRST_RANGE}))) % {NUM_ID_RANGES}"
    return F.expr(
        f"int(coalesce({range_sql}, -1 - pmod(hash({key}), {TEXT_ID_PARTITIONS})))"
    )
