"""Row count and last update time per table, computed once and shared by all checks."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.exports.model_results import MODELS
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.parallel import run_concurrently
from tillhouse.plans.star import FACTS, silver_sources
from tillhouse.plans.tables import SharedViews, SourceViews, StoredTables, Tables
from tillhouse.sources.lines import ARRIVED_AT_COLUMN
from tillhouse.sources.schemas import FEEDS, SNAPSHOTS
from tillhouse.storage.rule_log import LAST_ARRIVAL_COLUMN

_NULL_TIMESTAMP = "timestamp(NULL)"


class TableId(NamedTuple):
    """A table identifier. For the bronze and silver layers, ``name`` is the source name."""

    layer: str
    name: str

    @property
    def table_name(self) -> str:
        """The name that the table is stored under."""
        return self.name if self.layer == "gold" else f"{self.layer}_{self.name}"


def bronze_and_silver_tables(source_names: Iterable[str]) -> list[TableId]:
    """Return the bronze and silver table identifiers for the given sources."""
    return [
        TableId(layer, name) for name in source_names for layer in ("bronze", "silver")
    ]


def profile_tables(tables: Tables, table_ids: Collection[TableId]) -> DataFrame:
    """Return layer, source, table_name, row_count and last_update for each table, even if empty.

    Uses source timestamps, because a reload refreshes load timestamps even for a stale source.
    """
    is_stored = isinstance(tables, StoredTables)
    dfs = (
        _stored_rows(tables, table_ids)
        if is_stored
        else _source_rows(tables, table_ids)
    )
    expected_tables = literal_frame(
        tables.spark,
        [(*table, table.table_name) for table in table_ids],
        "layer string, source string, table_name string",
    )
    metrics = (
        union_all(dfs)
        .groupBy("layer", "source")
        .agg(F.sum("rows").alias("row_count"), F.max("loaded_at").alias("last_update"))
    )
    return expected_tables.join(metrics, ["layer", "source"], "left").fillna(
        0, ["row_count"]
    )


def _load_times(
    df: DataFrame, table: TableId, time_expr: str = _NULL_TIMESTAMP
) -> DataFrame:
    layer, name = table
    return df.selectExpr(
        f"'{layer}' AS layer",
        f"'{name}' AS source",
        "1 AS rows",
        f"{time_expr} AS loaded_at",
    )


def _stored_rows(
    tables: StoredTables, table_ids: Collection[TableId]
) -> list[DataFrame]:
    """Read stored tables for profiling. Silver lacks arrival times, so use the rule log's."""

    def read_load_times(table: TableId) -> DataFrame:
        time_expr = _NULL_TIMESTAMP
        if table.layer == "bronze":
            time_expr = (
                ARRIVED_AT_COLUMN
                if table.name in FEEDS
                else SNAPSHOTS[table.name].version
            )
        return _load_times(
            tables.lake.read(table.layer, table.table_name), table, time_expr
        )

    silver_arrivals = (
        tables.lake.rule_log.current()
        .filter("layer = 'silver'")
        .selectExpr(
            "layer",
            "replace(table_name, 'silver_') AS source",
            "0 AS rows",
            f"timestamp_micros({LAST_ARRIVAL_COLUMN}) AS loaded_at",
        )
    )
    return [
        silver_arrivals,
        *run_concurrently(tables.spark, table_ids, read_load_times),
    ]


def _source_rows(views: SourceViews, table_ids: Collection[TableId]) -> list[DataFrame]:
    """Derive each table from its sources for profiling. Raw feeds share one unparsed scan."""
    facts = [name for _, name in table_ids if name in FACTS]
    gold_tables = [name for fact in facts for name in (fact, *FACTS[fact].dimensions)]
    views = SharedViews(views, silver_sources(gold_tables))
    raw_feeds = [
        table for table in table_ids if table.layer == "bronze" and table.name in FEEDS
    ]
    lines = views.landing.deliveries().filter(
        F.col("feed").isin([name for _, name in raw_feeds])
    )
    derived_tables = [table for table in table_ids if table not in raw_feeds]
    raw_rows = lines.selectExpr(
        "'bronze' AS layer", "feed AS source", "1 AS rows", "arrived_at AS loaded_at"
    )
    return [
        raw_rows,
        *run_concurrently(
            views.spark, derived_tables, lambda table: _derived_rows(views, table)
        ),
    ]


def _derived_rows(views: SourceViews, table: TableId) -> DataFrame:
    layer, name = table
    if name in FEEDS:
        return _load_times(views.accepted(name), table, ARRIVED_AT_COLUMN)
    if name in MODELS:
        return _load_times(MODELS[name].results(views), table)
    if layer == "bronze":
        return _load_times(views.bronze(name), table, SNAPSHOTS[name].version)
    if layer == "silver":
        return _load_times(views.silver(name, *SNAPSHOTS[name].key), table)
    return _load_times(views.gold(name), table)
