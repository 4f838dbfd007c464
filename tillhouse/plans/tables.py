"""Read access to the bronze, silver and gold layers, either stored or computed on demand.

Reports are written against :class:`Tables`, so the same report runs on the lakehouse in
production and directly on a folder of source extracts for ad hoc analysis.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dedup import first_per_key, first_per_stored_key
from tillhouse.operators.frames import without_metadata
from tillhouse.operators.rules import drop_failing
from tillhouse.parallel import run_concurrently
from tillhouse.plans.cleaning import deduplicate_snapshot, deduplicate_feed, normalise
from tillhouse.plans.star import DIMENSIONS, FACTS
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.settings import Settings
from tillhouse.sources.database import read_database_table
from tillhouse.sources.landing import open_landing_zone
from tillhouse.sources.lines import ARRIVED_AT_COLUMN
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS
from tillhouse.storage import files
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


class Tables(ABC):
    """Interface to the three layers. Bronze and silver tables are looked up by source name."""

    spark: SparkSession
    settings: Settings
    _choose = staticmethod(first_per_key)

    @abstractmethod
    def bronze(self, name: str) -> DataFrame:
        """Return a source's raw rows."""

    @abstractmethod
    def silver(self, name: str, *columns: str) -> DataFrame:
        """Return a source's cleaned rows, selecting ``columns`` or else all business columns."""

    @abstractmethod
    def gold(self, name: str) -> DataFrame:
        """Return a dimension or fact table."""

    def candidates(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Return the rows to validate against the silver rules; feeds keep their arrival time."""
        bronze_df = self.bronze(name)
        if name in FEEDS:
            return normalise(
                deduplicate_feed(bronze_df, name, self._choose),
                name,
                carry=[ARRIVED_AT_COLUMN],
            )
        required_columns = _required_source_columns(bronze_df.columns, name, columns)
        pruned_df = (
            bronze_df.select(required_columns) if required_columns else bronze_df
        )
        return normalise(
            deduplicate_snapshot(pruned_df, name, self._choose), name, required_columns
        )

    def derive_gold(self, name: str, to_store: bool = False) -> DataFrame:
        """Compute a dimension or fact from this instance's silver tables and dimensions."""
        if name in DIMENSIONS:
            dimension = DIMENSIONS[name]
            return dimension.build(self.silver(dimension.source, *dimension.columns))
        fact = FACTS[name]
        dimensions = {dimension: self.gold(dimension) for dimension in fact.dimensions}
        build = fact.build_to_store if to_store and fact.build_to_store else fact.build
        return build(*(self.silver(source) for source in fact.sources), dimensions)


class StoredTables(Tables):
    """Tables persisted in a lakehouse."""

    _choose = staticmethod(first_per_stored_key)

    def __init__(self, lake: Lakehouse) -> None:
        self.lake = lake
        self.spark = lake.spark
        self.settings = lake.settings

    def bronze(self, name: str) -> DataFrame:
        return self.lake.read("bronze", f"bronze_{name}")

    def silver(self, name: str, *columns: str) -> DataFrame:
        df = self.lake.read("silver", f"silver_{name}")
        return df.select(*columns) if columns else without_metadata(df)

    def gold(self, name: str) -> DataFrame:
        return without_metadata(self.lake.read("gold", name))


class SourceViews(Tables):
    """Lazy batch views over the sources that return the rows a full refresh would write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.settings = Settings.of(spark)
        self.landing = open_landing_zone(spark, folder)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.landing.read(name)
        if name not in self._opened:
            self._opened[name] = read_database_table(self.spark, self.folder, name)
        return self._opened[name]

    def silver(self, name: str, *columns: str) -> DataFrame:
        df = self.accepted(name, columns)
        return df.select(*columns) if columns else without_metadata(df)

    def gold(self, name: str) -> DataFrame:
        return self.derive_gold(name)

    def accepted(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Return the candidate rows that pass all drop rules."""
        return drop_failing(
            self.candidates(name, columns), SILVER_RULES[name], self.settings.as_of
        )


class SharedViews(SourceViews):
    """Source views for workloads that read the same tables repeatedly.

    The given silver tables and the dimensions derived from them are materialised once, up front.
    """

    def __init__(self, views: SourceViews, names: Collection[str]) -> None:
        super().__init__(views.spark, views.folder)
        silver_dfs = run_concurrently(
            self.spark, names, lambda name: materialize(views.accepted(name))
        )
        self._shared = dict(zip(names, silver_dfs, strict=True))
        dimensions = [name for name in DIMENSIONS if DIMENSIONS[name].source in names]
        dimension_dfs = run_concurrently(
            self.spark, dimensions, lambda name: materialize(self.derive_gold(name))
        )
        self._shared |= zip(dimensions, dimension_dfs, strict=True)

    def accepted(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        return (
            self._shared[name]
            if name in self._shared
            else super().accepted(name, columns)
        )

    def gold(self, name: str) -> DataFrame:
        return self._shared[name] if name in self._shared else super().gold(name)


def _required_source_columns(
    source_columns: list[str], name: str, requested: Sequence[str]
) -> list[str]:
    """Return the source columns that ``requested`` depends on, or ``[]`` if all may be needed.

    Versions are ranked by all columns, which prevents Spark's column pruning. Columns are compared
    in schema order, so those after the last required one only break ties and can safely be pruned.
    """
    if not requested or not set(requested) <= set(source_columns):
        return []
    drop_conditions = [
        rule.condition for rule in SILVER_RULES[name] if rule.action == "drop"
    ]
    rule_columns = [
        column
        for column in source_columns
        if any(column in expr for expr in drop_conditions)
    ]
    source = DATABASE_TABLES[name]
    non_key_columns = {*requested, *rule_columns} - set(source.key)
    if not non_key_columns:
        return list(source.key)
    last_index = max(map(source_columns.index, non_key_columns))
    return list(
        dict.fromkeys([*source.key, *source_columns[: last_index + 1], source.version])
    )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Return stored tables if ``folder`` is a lakehouse root, otherwise views over its sources."""
    lake = Lakehouse(spark, folder)
    if files.exists(spark, lake.folder("silver")):
        return StoredTables(lake)
    return SourceViews(spark, folder)
