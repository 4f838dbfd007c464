"""Upserts into a plain partitioned Parquet table."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import business_columns
from tillhouse.storage import files
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.writes import replace_partitioned, create_overwrite_writer

PARTITION_COLUMN = "_partition"
# Changes skew toward the newest partition, so each is salted to allow at least this many writers.
MIN_WRITERS = 16

# Marker files. Spark's readers ignore them, as they do _SUCCESS.
CREATED_MARKER = "_CREATED"
STAGED_MARKER = "_STAGED"
APPLIED_MARKER = "_APPLIED"
DISCARDED_MARKER = "_DISCARDED"


class UpsertTable:
    """A table that is updated by rewriting only the partitions affected by a load.

    The rewritten partitions are staged first, which makes a load safe to retry: once staged, it
    is never merged again, only moved into the table, and an interrupted move is completed by
    the next load. The replaced partitions are kept in the state folder.

    Args:
        partition_expr: An integer expression of bounded cardinality giving each row's partition.
    """

    def __init__(
        self, lake: Lakehouse, layer: str, table: str, partition_expr: Column
    ) -> None:
        self._lake, self._name = lake, (layer, table)
        self._spark = lake.spark
        self._partition = partition_expr
        self._replaced = lake.state_path(f"{table}_replaced")
        self._incoming = lake.state_path(f"{table}_changes")
        self._staging = lake.state_path(f"{table}_staging")

    @property
    def _path(self) -> str:
        return self._lake.path(*self._name)

    def exists(self) -> bool:
        """Return whether the table has been created and not since replaced by another writer."""
        return files.exists(self._spark, f"{self._path}/{CREATED_MARKER}")

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._spark.read.parquet(self._path).drop(PARTITION_COLUMN)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Commit any staged load, then read only the partitions that the rows of ``df`` map to."""
        self._finish_staged_load()
        return self._read_partitions(self._partitions_of(df))

    def create(self, df: DataFrame) -> None:
        """Create or replace the table with ``df``, discarding any staged load."""
        if self._staged_note() is not None:
            files.create_text(self._spark, self._staging, DISCARDED_MARKER)

        def write_table(path: str) -> None:
            replace_partitioned(self._arranged(df), path, PARTITION_COLUMN)
            files.create_text(self._spark, path, CREATED_MARKER)

        self._lake.rebuild(*self._name, write_table)

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: int | None = None,
        reach: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge one load of changes into the table.

        Args:
            changes: Rows with the table's columns. They are evaluated only once.
            merge_fn: Builds the affected partitions from their existing rows and the changes.
            load: The batch ID, for non-idempotent merges. A replay of the latest load is skipped.
            reach: Maps the changes to additional rows whose partitions may also be affected.
        """
        last_load = self._finish_staged_load()
        if load is not None and load == last_load:
            return
        create_overwrite_writer(changes).parquet(self._incoming)
        changes = self._spark.read.schema(changes.schema).parquet(self._incoming)
        affected_partitions = self._partitions_of(changes)
        if reach:
            affected_partitions |= self._partitions_of(reach(changes))
        if affected_partitions:
            self._stage(
                merge_fn(self._read_partitions(affected_partitions), changes),
                affected_partitions,
                load,
            )
            self._finish_staged_load()

    def _stage(self, df: DataFrame, partitions: set[int], load: int | None) -> None:
        replace_partitioned(self._arranged(df), self._staging, PARTITION_COLUMN)
        staged_names = set(files.list_folder(self._spark, self._staging))
        folders = sorted(f"{PARTITION_COLUMN}={partition}" for partition in partitions)
        for empty_folder in set(folders) - staged_names:
            df.limit(0).write.parquet(f"{self._staging}/{empty_folder}")
        manifest = {"load": load, "folders": folders, "name": uuid4().hex}
        files.create_text(
            self._spark, self._staging, STAGED_MARKER, json.dumps(manifest)
        )

    def _partitions_of(self, df: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def _read_partitions(self, partitions: set[int]) -> DataFrame:
        df = self._spark.read.parquet(self._path)
        return df.filter(F.col(PARTITION_COLUMN).isin(sorted(partitions))).drop(
            PARTITION_COLUMN
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows into well-sized files, salting to spread large partitions across tasks."""
        salt = F.pmod(F.hash(*business_columns(df)), F.lit(MIN_WRITERS))
        salted_df = df.withColumns({PARTITION_COLUMN: self._partition, "_writer": salt})
        return salted_df.hint("rebalance", PARTITION_COLUMN, "_writer").drop("_writer")

    def _staged_note(self) -> dict | None:
        staged_names = files.list_folder(self._spark, self._staging)
        if STAGED_MARKER not in staged_names or DISCARDED_MARKER in staged_names:
            return None
        return json.loads(
            files.read_text(self._spark, f"{self._staging}/{STAGED_MARKER}")
        )

    def _finish_staged_load(self) -> int | None:
        """Commit the staged load if it is still pending, and return its batch ID, if any."""
        manifest = self._staged_note()
        if manifest is None:
            return None
        staged_names = files.list_folder(self._spark, self._staging)
        if APPLIED_MARKER not in staged_names:
            table_path = self._path
            backup_path = f"{self._replaced}/{manifest['name']}"
            for folder in sorted(set(manifest["folders"]) & set(staged_names)):
                if files.exists(self._spark, f"{table_path}/{folder}"):
                    files.move(
                        self._spark, f"{table_path}/{folder}", f"{backup_path}/{folder}"
                    )
                files.move(
                    self._spark, f"{self._staging}/{folder}", f"{table_path}/{folder}"
                )
            files.create_text(self._spark, self._staging, APPLIED_MARKER)
        return manifest["load"]
