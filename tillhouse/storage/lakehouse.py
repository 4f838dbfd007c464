"""Table storage for all lakehouse layers, as Parquet folders under one root."""

from collections.abc import Callable, Sequence
from typing import Self, TypeVar
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.rules import Rule, passes_drop_rules, rule_counters
from tillhouse.settings import Settings
from tillhouse.sources.lines import ARRIVED_AT_COLUMN
from tillhouse.storage import files
from tillhouse.storage.rule_log import LAST_ARRIVAL_COLUMN, RuleLog
from tillhouse.storage.scratch import make_scratch_folder
from tillhouse.storage.writes import (
    LOAD_COLUMN,
    MONTH_COLUMN,
    repartition_by_month,
    replace_partitioned,
    write_micro_batch,
)

LAYERS = ("bronze", "silver", "gold", "mart", "ops")
RULE_METRICS = "rule_metrics"
DAY_COLUMN = "_day"
PUBLISHED_MARKER = "_published"

Result = TypeVar("Result")


def get_write_timestamp_column(layer: str) -> str:
    """Return the name of the column that records when a row was written to a layer."""
    return f"_{layer}_timestamp"


class Lakehouse:
    """Reads and writes the tables at ``<root>/<catalog>/<layer name>/<table>``.

    Every write adds a write timestamp, applies the table's data quality rules and logs their
    metrics. The metrics are observed during the write, so rules need no extra pass over the data.

    Each table alternates between two folders. A new version is built in the inactive one and then
    published with a marker file, so readers see the old version until the new one is complete.

    With ``by_name``, tables are also registered in Spark's catalog, and batch reads go through it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        by_name: bool = False,
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.by_name = by_name
        self.settings = settings or Settings.of(spark)
        self.home = f"{root.rstrip('/')}/{self.settings.catalog}"
        self.rule_log = RuleLog(spark, f"{self.folder('ops')}/{RULE_METRICS}")
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse for a one-off run, removed when the application ends."""
        return cls(spark, make_scratch_folder(spark))

    def folder(self, layer: str) -> str:
        """Return the folder that contains a layer's tables."""
        return f"{self.home}/{self.settings.schema(layer)}"

    def path(self, layer: str, table: str) -> str:
        """Return the path of a table's current version."""
        return self._version_path(layer, table, self._version(layer, table))

    def name(self, layer: str, *table: str) -> str:
        """Return the quoted, fully qualified name of a layer's schema or of a table in it."""
        parts = self.settings.catalog, self.settings.schema(layer), *table
        return ".".join(f"`{part}`" for part in parts)

    def export_path(self, name: str) -> str:
        """Return the output path of an export."""
        return f"{self.home}/exports/{name}"

    def state_path(self, name: str) -> str:
        """Return the path where a job persists state between runs."""
        return f"{self.home}/state/{name}"

    def checkpoint_path(self, stream: str) -> str:
        """Return a stream's checkpoint location for the current epoch."""
        return f"{self.home}/checkpoints/{self.epoch()}/{stream}"

    def epoch(self) -> int:
        """Return the current epoch: the number of times the checkpoints have been reset."""
        names = files.list_folder(self.spark, f"{self.home}/checkpoints")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def start_over(self) -> None:
        """Reset all checkpoints, so each stream reprocesses its source and replaces its table."""
        files.make_folder(self.spark, f"{self.home}/checkpoints/{self.epoch() + 1}")

    def has(self, layer: str, table: str) -> bool:
        """Return whether a table has a published version."""
        return self._version(layer, table) > 0

    def read(
        self,
        layer: str,
        table: str,
        after_load: int | None = None,
        month: int | None = None,
    ) -> DataFrame:
        """Read a table, optionally only batches after ``after_load`` or one ``month`` (yyyyMM)."""
        if self.by_name and self._is_registered(layer, table):
            df = self.spark.table(self.name(layer, table))
        else:
            path = self.path(layer, table)
            df = self.spark.read.schema(self._schema(path)).parquet(path)
        if after_load is not None:
            df = df.filter(F.col(LOAD_COLUMN) > after_load)
        if month is not None:
            df = df.filter(F.col(MONTH_COLUMN) == month)
        return df.drop(LOAD_COLUMN, MONTH_COLUMN)

    def read_stream(
        self, layer: str, table: str, in_portions: bool = False
    ) -> DataFrame:
        """Read an append-only table as a stream.

        ``in_portions`` caps the micro-batch size. Jobs whose results don't depend on batch
        boundaries should set it, so that a failure reprocesses only one batch of a backlog.
        """
        path = self.path(layer, table)
        reader = self.spark.readStream.schema(self._schema(path))
        if in_portions:
            reader = reader.option("maxBytesPerTrigger", self.settings.max_batch_bytes)
        return reader.parquet(path).drop(LOAD_COLUMN)

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        rules: Sequence[Rule] = (),
        dated_by: Column | None = None,
    ) -> None:
        """Overwrite a table with ``df``, partitioned by month if ``dated_by`` (yyyyMMdd) is set."""
        metrics = self.rebuild(
            layer, table, lambda path: self._write(layer, df, rules, dated_by, path)
        )
        if rules:
            self.rule_log.add(
                layer, table, uuid4().hex, rules, metrics, supersedes=True
            )

    def append(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        load: int,
        rules: Sequence[Rule] = (),
        dated_by: Column | None = None,
    ) -> None:
        """Append micro-batch ``load`` idempotently: a retry duplicates neither rows nor metrics.

        An epoch's first batch starts a new version, as the old one predates the checkpoint reset.
        """
        epoch = self.epoch()
        if self.rule_log.has(layer, table, f"{epoch}-{load}"):
            return

        def write_batch(path: str) -> dict:
            return self._write(layer, df, rules, dated_by, path, load)

        is_first = load <= 0 and not self.rule_log.has(
            layer, table, f"{epoch}-{load - 1}"
        )
        metrics = (
            self.rebuild(layer, table, write_batch)
            if is_first
            else write_batch(self.path(layer, table))
        )
        if rules:
            self.rule_log.add(
                layer, table, f"{epoch}-{load}", rules, metrics, supersedes=is_first
            )

    def rebuild(
        self, layer: str, table: str, write_fn: Callable[[str], Result]
    ) -> Result:
        """Overwrite a table's inactive folder using ``write_fn``, and publish it on success."""
        version = self._version(layer, table) + 1
        path = self._version_path(layer, table, version)
        self._schemas.pop(path, None)
        result = write_fn(path)
        files.create_text(
            self.spark, f"{self.folder(layer)}/{table}/{PUBLISHED_MARKER}", str(version)
        )
        if self.by_name or (version > 1 and self._is_registered(layer, table)):
            self._register(layer, table)
        return result

    def audit(
        self, layer: str, table: str, df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Log rule metrics for ``df``, a table's full contents, without writing the data."""
        metrics = df.agg(*rule_counters(rules, self.settings.as_of)).first()
        self.rule_log.add(
            layer, table, uuid4().hex, rules, metrics.asDict(), supersedes=True
        )

    def register(self) -> None:
        """Register every stored table as a view named ``<catalog>.<layer name>.<table>``.

        Once registered, a view is updated whenever a new version is published.
        """
        for layer in LAYERS:
            for table in files.list_folder(self.spark, self.folder(layer)):
                if table == RULE_METRICS or self.has(layer, table):
                    self._register(layer, table)

    def _is_registered(self, layer: str, table: str) -> bool:
        """Return whether this lakehouse has registered a view for the table.

        A view with that name may belong to another lakehouse, and the catalog may not exist.
        """
        try:
            return (
                self.spark.catalog.getTable(self.name(layer, table)).description
                == self.home
            )
        except AnalysisException:
            return False

    def _register(self, layer: str, table: str) -> None:
        source = f"parquet.`{self.path(layer, table)}`"
        if table == RULE_METRICS:
            source = f"json.`{self.rule_log.folder}`"
        location = f"{self.home}/schemas/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name(layer)} LOCATION {location!r}"
        )
        # Replacing a view drops it first, whereas ALTER VIEW keeps it available to readers.
        name = self.name(layer, table)
        command = f"CREATE OR REPLACE VIEW {name} COMMENT {self.home!r}"
        if self._is_registered(layer, table):
            command = f"ALTER VIEW {name}"
        self.spark.sql(f"{command} AS SELECT * FROM {source}")

    def _version(self, layer: str, table: str) -> int:
        names = files.list_folder(
            self.spark, f"{self.folder(layer)}/{table}/{PUBLISHED_MARKER}"
        )
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _version_path(self, layer: str, table: str, version: int) -> str:
        return f"{self.folder(layer)}/{table}/{('even', 'odd')[version % 2]}"

    def _schema(self, path: str) -> StructType:
        if path not in self._schemas:
            self._schemas[path] = (
                self.spark.read.parquet(path).drop(LOAD_COLUMN, MONTH_COLUMN).schema
            )
        return self._schemas[path]

    def _write(
        self,
        layer: str,
        df: DataFrame,
        rules: Sequence[Rule],
        dated_by: Column | None,
        path: str,
        load: int | None = None,
    ) -> dict:
        """Write the rows that pass all drop rules, and return the observed metrics."""
        as_of = self.settings.as_of
        observation = Observation()
        if dated_by is not None:
            df = repartition_by_month(df, dated_by)
        if rules:
            is_valid = passes_drop_rules(rules, as_of)
            metric_exprs = rule_counters(rules, as_of)
            if ARRIVED_AT_COLUMN in df.columns:
                metric_exprs.append(
                    F.max(F.when(is_valid, F.unix_micros(ARRIVED_AT_COLUMN))).alias(
                        LAST_ARRIVAL_COLUMN
                    )
                )
            # There is no shuffle between here and the write, so a retried task is counted once.
            df = df.observe(observation, *metric_exprs).filter(is_valid)
        if layer == "silver":
            df = df.drop(ARRIVED_AT_COLUMN)
        df = df.withColumn(get_write_timestamp_column(layer), F.current_timestamp())
        partition_columns = []
        if dated_by is not None:
            # Precompute the sort key; an expression would be re-evaluated for every comparison.
            df = (
                df.withColumn(DAY_COLUMN, dated_by)
                .sortWithinPartitions(MONTH_COLUMN, DAY_COLUMN)
                .drop(DAY_COLUMN)
            )
            partition_columns = [MONTH_COLUMN]
        if load is None:
            replace_partitioned(df, path, *partition_columns)
        else:
            write_micro_batch(df, path, load, *partition_columns)
        self._schemas[path] = df.drop(MONTH_COLUMN).schema
        return observation.get if rules else {}
