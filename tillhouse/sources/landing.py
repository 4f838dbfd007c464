"""Landing zone readers, backed by delivered files or by archive tables of their lines."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.settings import Settings
from tillhouse.sources.lines import (
    ARRIVED_AT_COLUMN,
    LINE_HASH_COLUMN,
    LINE_ID_COLUMN,
    RESCUED_DATA_COLUMN,
    SOURCE_FILE_COLUMN,
    parse_lines,
)
from tillhouse.sources.schemas import FEEDS
from tillhouse.storage import files

LINE_SCHEMA = (
    "line_id bigint, feed string, file_path string, arrived_at timestamp, line string"
)


class LandingZone(Protocol):
    """Interface for reading the data that feeds deliver."""

    def read(self, name: str, streaming: bool = False) -> DataFrame:
        """Read a feed as one typed row per line, with the output schema of ``parse_lines``."""

    def deliveries(self) -> DataFrame:
        """Return all raw lines as feed, arrived_at and content (equal only for duplicates)."""


def open_landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    """Open the landing directory if configured, otherwise the archive tables in ``folder``."""
    settings = Settings.of(spark)
    if settings.landing_dir:
        return LandingFolders(
            spark, settings.landing_dir, settings.max_files_per_trigger
        )
    return LandingArchive(spark, folder, settings.max_files_per_trigger)


def _create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    """Create a file stream reader that also picks up old files, such as those copied in late.

    By default, Spark skips files that are more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise if the path is missing, so that a typo is not mistaken for an empty source."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)


def _build_glob_pattern(folder: str, name: str) -> str:
    """Build a glob for one name. File streams accept it even for a single file or missing path."""
    return f"{folder}/{{{name}}}"


@dataclass(frozen=True)
class LandingFolders:
    """Files at ``<root>/<feed>/year=Y/month=M/day=D/``; CSV files begin with a header line.

    A file's arrival time is its modification time. Streaming reads have no line IDs, so they are
    left null for ``assign_line_ids`` to fill in each micro-batch.
    """

    spark: SparkSession
    root: str
    max_files_per_trigger: int = 0

    def read(self, name: str, streaming: bool = False) -> DataFrame:
        parsed_df = parse_lines(self._lines(name, streaming), FEEDS[name])
        return parsed_df if streaming else assign_line_ids(parsed_df)

    def deliveries(self) -> DataFrame:
        lines_df = union_all(self._lines(name, streaming=False) for name in FEEDS)
        return lines_df.selectExpr("feed", "arrived_at", "line AS content")

    def _lines(self, name: str, streaming: bool) -> DataFrame:
        """Read a feed's raw lines, excluding headers and blank lines."""
        _require_path_exists(self.spark, self.root)
        if not streaming and not files.exists(self.spark, f"{self.root}/{name}"):
            return literal_frame(self.spark, [], LINE_SCHEMA)
        reader = self.spark.read
        if streaming:
            reader = _create_file_stream_reader(self.spark, self.max_files_per_trigger)
        lines_df = reader.text(
            _build_glob_pattern(self.root, name), recursiveFileLookup=True
        ).selectExpr(
            "bigint(NULL) AS line_id",
            f"'{name}' AS feed",
            "_metadata.file_path AS file_path",
            "_metadata.file_modification_time AS arrived_at",
            "value AS line",
        )
        return lines_df.filter(~F.col("line").isin("", ",".join(FEEDS[name].fields)))


def assign_line_ids(df: DataFrame) -> DataFrame:
    """Fill null line IDs with IDs that increase within each file, if ``df`` has that column.

    Call this before any shuffle, so that a task that rereads a split assigns the same IDs.
    """
    if LINE_ID_COLUMN not in df.columns:
        return df
    return df.withColumn(
        LINE_ID_COLUMN, F.coalesce(LINE_ID_COLUMN, F.monotonically_increasing_id())
    )


@dataclass(frozen=True)
class LandingArchive:
    """A landing zone backed by Parquet archives of the delivered files.

    ``landing_csv`` and ``landing_json`` hold one row per data line. Storefront events are stored
    already typed in ``clickstream``, where rows with the same event_id are exact duplicates.
    """

    spark: SparkSession
    folder: str
    max_files_per_trigger: int = 0

    def read(self, name: str, streaming: bool = False) -> DataFrame:
        feed = FEEDS[name]
        if name == "clickstream":
            return self.events(streaming).selectExpr(
                *feed.fields,
                *feed.folder_fields,
                f"string(NULL) AS {RESCUED_DATA_COLUMN}",
                f"_metadata.file_path AS {SOURCE_FILE_COLUMN}",
                f"received_at AS {ARRIVED_AT_COLUMN}",
                f"0L AS {LINE_ID_COLUMN}",
                f"0L AS {LINE_HASH_COLUMN}",
            )
        lines_df = self._table(f"landing_{feed.format}", LINE_SCHEMA, streaming)
        return parse_lines(lines_df.filter(f"feed = '{name}'"), feed)

    def deliveries(self) -> DataFrame:
        lines_df = union_all(
            self._table(f"landing_{fmt}", LINE_SCHEMA) for fmt in ("csv", "json")
        )
        events_df = self.events().selectExpr("'clickstream'", "received_at", "event_id")
        return lines_df.selectExpr("feed", "arrived_at", "line AS content").union(
            events_df
        )

    def events(self, streaming: bool = False) -> DataFrame:
        """Read the storefront events as they were received."""
        feed = FEEDS["clickstream"]
        schema = f"{feed.schema}, {feed.folders}, received_at timestamp"
        return self._table("clickstream", schema, streaming)

    def _table(self, name: str, schema: str, streaming: bool = False) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not streaming:
            return self.spark.read.schema(schema).parquet(path)
        _require_path_exists(self.spark, path)
        reader = _create_file_stream_reader(self.spark, self.max_files_per_trigger)
        return reader.schema(schema).parquet(
            _build_glob_pattern(self.folder, f"{name}.parquet")
        )
