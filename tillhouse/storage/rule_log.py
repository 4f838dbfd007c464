"""The rule metrics table: how many rows passed and failed each rule in each load."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.rules import TESTED, Rule
from tillhouse.storage import files

# Latest arrival time among the rows a load wrote, in microseconds since the Unix epoch.
LAST_ARRIVAL_COLUMN = "last_arrival_micros"
RULE_LOG_SCHEMA = f"""
    layer string, table_name string, rule string, action string, passed_records bigint,
    failed_records bigint, load_id string, logged_at timestamp, supersedes boolean,
    {LAST_ARRIVAL_COLUMN} bigint
"""


@dataclass(frozen=True)
class RuleLog:
    """Stores rule metrics as one JSON Lines file per load, so that no load is counted twice."""

    spark: SparkSession
    folder: str

    def has(self, layer: str, table: str, load_id: str) -> bool:
        """Return whether a load's metrics have been logged."""
        return files.exists(
            self.spark, f"{self.folder}/{_file_name(layer, table, load_id)}"
        )

    def add(
        self,
        layer: str,
        table: str,
        load_id: str,
        rules: Sequence[Rule],
        metrics: Mapping[str, int],
        supersedes: bool,
    ) -> None:
        """Append one load's metrics, as computed by ``rule_counters``.

        Full-table metrics supersede all earlier entries for their rules; others are incremental.
        """
        logged_at = datetime.now(UTC).isoformat(timespec="milliseconds")
        entries = (
            {
                "layer": layer,
                "table_name": table,
                "rule": rule.name,
                "action": rule.action,
                "passed_records": metrics[rule.name],
                "failed_records": metrics[TESTED] - metrics[rule.name],
                "load_id": load_id,
                "logged_at": logged_at,
                "supersedes": supersedes,
                LAST_ARRIVAL_COLUMN: metrics.get(LAST_ARRIVAL_COLUMN),
            }
            for rule in rules
        )
        json_lines = "".join(json.dumps(entry) + "\n" for entry in entries)
        files.create_text(
            self.spark, self.folder, _file_name(layer, table, load_id), json_lines
        )

    def read(self) -> DataFrame:
        """Return the full history, with one row per load and rule."""
        return self.spark.read.schema(RULE_LOG_SCHEMA).json(self.folder)

    def current(self) -> DataFrame:
        """Return the entries that have not been superseded, which describe the current tables."""
        rule_window = Window.partitionBy("layer", "table_name", "rule")
        last_superseded_at = F.max(
            F.when(F.col("supersedes"), F.col("logged_at"))
        ).over(rule_window)
        entries = self.read().withColumn("since", last_superseded_at)
        return entries.filter("since IS NULL OR logged_at >= since").drop("since")


def _file_name(layer: str, table: str, load_id: str) -> str:
    return f"{layer}.{table}.{load_id}.json"
