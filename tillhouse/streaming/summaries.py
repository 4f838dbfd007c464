"""Incrementally update a summary table from a stream, handling late and out-of-order events."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillhouse.sources.landing import assign_line_ids
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.upserts import UpsertTable
from tillhouse.streaming.seen_keys import SeenKeys
from tillhouse.streaming.triggers import run_available_now


@dataclass(frozen=True)
class RunningSummary:
    """A mart table of aggregates that are updated incrementally as events arrive.

    A watermarked aggregation would drop very late events and delay emitting the latest groups. Here
    the table itself is the state, so nothing is dropped and the table is complete after every run.

    Attributes:
        lift: Maps each event to a single-event summary row.
        combine: Merges summary rows in the same group. Must be order-independent.
        partition: Returns the expression for the table's numeric partition key.
        reach: Takes the stored and incoming summaries and returns the stored rows that may merge
            with the incoming ones. Only needed if those rows can be in other partitions.
    """

    table: str
    lift: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    partition: Callable[[], Column]
    reach: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def read(self, lake: Lakehouse) -> DataFrame:
        """Return the summary as of the last run."""
        return self._stored(lake).read()

    def update(self, lake: Lakehouse, events: DataFrame, seen_keys: SeenKeys) -> None:
        """Deduplicate new ``events`` using ``seen_keys``, aggregate them and upsert the result."""
        target_table = self._stored(lake)

        def find_merge_candidates(changes: DataFrame) -> DataFrame:
            return self.reach(target_table.read(), changes)

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            changes = self.combine(
                self.lift(seen_keys.admit(assign_line_ids(batch), batch_id))
            )
            if batch_id <= 0:
                target_table.create(changes)
            else:
                target_table.upsert(
                    changes,
                    self._merge,
                    batch_id,
                    find_merge_candidates if self.reach else None,
                )

        run_available_now(events, lake.checkpoint_path(self.table), upsert_batch)

    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return self.combine(stored.unionByName(changes))

    def _stored(self, lake: Lakehouse) -> UpsertTable:
        return UpsertTable(lake, "mart", self.table, self.partition())
