"""Bloom filter join for a large input with few matches in a table too large to broadcast.

Uses a blocked Bloom filter, with all bits for a key in one 64-bit cell (Putze et al., 2007).
The filter is therefore a two-column table, built by an aggregation and probed by a join.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_phase
from tillhouse.operators.joins import lookup_dimension

KEYS_PER_CELL = 2
# Maximum number of rows to broadcast. Additional keys only raise the false positive rate.
MAX_CELLS = 1 << 21
# Offsets of the 6-bit fields in a key that select which bits to set in its cell.
BIT_FIELDS = (40, 46, 52, 58)


def bloom_filter_join(
    probe_df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Inner join on ``join_key``, a 64-bit hash, checkpointing and shuffling only candidate rows.

    ``probe_df`` is evaluated once, and rows with a hot key are distributed by ``row_id``.
    """
    candidates = checkpoint_phase(apply_bloom_filter(probe_df, lookup_df, join_key))
    flagged_lookup_df = lookup_df.withColumn("_found", F.lit(True))
    return (
        lookup_dimension(candidates, flagged_lookup_df, join_key, row_id)
        .filter("_found")
        .drop("_found")
    )


def apply_bloom_filter(
    probe_df: DataFrame, lookup_df: DataFrame, join_key: str, n_cells: int = MAX_CELLS
) -> DataFrame:
    """Return the rows of ``probe_df`` whose ``join_key`` may be in ``lookup_df``.

    The filter uses at most ``n_cells`` cells. It allows false positives but no false negatives.
    """
    n_cells = min(n_cells, max(1, ceil(lookup_df.count() / KEYS_PER_CELL)))
    cell_index = F.pmod(F.col(join_key), F.lit(n_cells))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((`{join_key}` >> {shift}) & 63))"
            for shift in BIT_FIELDS
        )
    )
    bloom_filter = checkpoint_phase(
        lookup_df.groupBy(cell_index.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (cell_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
