"""Deduplicate across micro-batches and restarts, keeping the first record for each key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.operators.dedup import first_per_key, first_per_stored_key
from tillhouse.operators.frames import is_small
from tillhouse.storage.writes import LOAD_COLUMN, write_micro_batch

SEEN_AT_COLUMN = "_seen_at"
SEEN_ON_COLUMN = "_seen_on"


@dataclass(frozen=True)
class SeenKeys:
    """A deduplication state table of the keys seen in earlier micro-batches.

    Spark's ``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate within a batch,
    shuffles all duplicates of a key to one task, and drops records behind its watermark.
    Checking each batch against a key table avoids all three problems.

    Attributes:
        path: Location of the key table.
        order: Sort columns that rank duplicates within a batch. Optional for exact duplicates.
        clock: A timestamp column. Keys are retained for at least ``memory``, measured on this
            column. Without it, they never expire.
        whole_rows: Store full rows rather than just keys, so that a batch is evaluated only once.
            Useful for narrow rows that are expensive to parse.
    """

    path: str
    key: Sequence[str]
    order: Sequence[str] = ()
    clock: str | None = None
    memory: timedelta = timedelta(0)
    whole_rows: bool = False

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's keys, and return the first record for each previously unseen key."""
        seen_at = F.zeroifnull(F.unix_seconds(self.clock)) if self.clock else F.lit(0)
        time_columns = {
            SEEN_AT_COLUMN: seen_at,
            SEEN_ON_COLUMN: F.floor(seen_at / SECONDS_PER_DAY),
        }
        state_df = batch_df.withColumns(time_columns)
        if not self.whole_rows:
            state_df = state_df.select(*self.key, *time_columns)
        write_micro_batch(
            state_df.sortWithinPartitions(SEEN_ON_COLUMN), self.path, batch_id
        )
        stored_batch_df = batch_df.sparkSession.read.schema(state_df.schema).parquet(
            f"{self.path}/{LOAD_COLUMN}={batch_id}"
        )
        if self.whole_rows:
            batch_df = stored_batch_df.drop(*time_columns)
        order_by = self.order or self.key
        if batch_id <= 0:
            return first_per_stored_key(batch_df, self.key, order_by, stored_batch_df)

        # Union in previously seen keys and rank them first. This takes one shuffle where an
        # anti-join would add a second, and it also matches null key columns.
        seen_keys = self._remembered(stored_batch_df, batch_id).withColumn(
            "_remembered", F.lit(True)
        )
        combined_df = batch_df.unionByName(seen_keys, allowMissingColumns=True)
        deduped_df = first_per_key(
            combined_df, self.key, [F.desc("_remembered"), *order_by]
        )
        return deduped_df.filter("_remembered IS NULL").drop("_remembered")

    def _remembered(self, stored_batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys from earlier batches that this batch may duplicate.

        For a small batch, a broadcast semi-join ensures that only matching keys are shuffled.
        Keys are stored sorted by day, so the scan skips days outside the batch's lookback windows.
        A very old record adds only its own window, not all the days in between.
        """
        lookback_start = F.col(SEEN_AT_COLUMN) - int(self.memory.total_seconds())
        lookback_ranges = (
            stored_batch_df.groupBy(SEEN_ON_COLUMN).agg(F.min(lookback_start)).collect()
        )
        days = {
            day
            for end_day, start_seconds in lookback_ranges
            for day in range(start_seconds // SECONDS_PER_DAY, end_day + 1)
        }
        min_seen_at = min(
            (start_seconds for _, start_seconds in lookback_ranges), default=0
        )
        seen_keys = (
            stored_batch_df.sparkSession.read.schema(stored_batch_df.schema)
            .parquet(self.path)
            .filter(
                (F.col(LOAD_COLUMN) < batch_id)
                & F.col(SEEN_ON_COLUMN).isin(days)
                & (F.col(SEEN_AT_COLUMN) >= min_seen_at)
            )
            .select(*self.key)
        )
        batch_keys = stored_batch_df.select(*self.key)
        if not is_small(batch_keys):
            return seen_keys
        join_condition = [
            seen_keys[name].eqNullSafe(batch_keys[name]) for name in self.key
        ]
        return seen_keys.join(F.broadcast(batch_keys), join_condition, "left_semi")
