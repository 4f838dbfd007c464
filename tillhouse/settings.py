"""Settings, read from the Spark session's configuration."""

from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.tillhouse."


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp as a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Set a field with ``spark.tillhouse.<field name>``.

    Attributes:
        as_of: Reference time for all rules and reports, used instead of the system clock so that
            runs are reproducible. Defaults to the 2024 year-end close; the CLI passes the
            current time.
        catalog: Spark catalog that the tables are registered in, and their top-level directory.
        bronze_schema, silver_schema, gold_schema: Schema names of the three medallion layers.
        mart_schema: Schema for the order-level star schema and the streaming aggregates.
        ops_schema: Schema for rule metrics, quarantine tables and health reports.
        source_system: Label added to rows ingested from the operational database.
        jdbc_url, jdbc_user, jdbc_password: Connection details for the operational database.
            Without a URL, its tables are read from Parquet extracts.
        jdbc_driver: JDBC driver class, if it cannot be inferred from the URL.
        jdbc_properties: Extra connection properties, like ``sslmode=require&loginTimeout=9``.
        jdbc_connections: Parallel connections per database table.
        landing_dir: Directory that feeds deliver their files to. If unset, the raw lines are
            read from archive tables.
        max_files_per_trigger: Maximum landing files per micro-batch; 0 means no limit.
        max_batch_bytes: Bronze bytes per micro-batch for rate-limited streams.
        key_memory_hours: Deduplication window of silver streams, measured from ingestion time.
        hot_key_rows: Maximum rows of one join key per task before the skewed key is split.
        parallel_tables: Number of tables built concurrently within a stage.
    """

    as_of: datetime = datetime(2025, 1, 1, 6, tzinfo=UTC)
    catalog: str = "spark_catalog"
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    mart_schema: str = "mart"
    ops_schema: str = "ops"
    source_system: str = "postgresql"
    jdbc_url: str = field(default="", repr=False)
    jdbc_user: str = ""
    jdbc_password: str = field(default="", repr=False)
    jdbc_driver: str = ""
    jdbc_properties: str = field(default="", repr=False)
    jdbc_connections: int = 8
    landing_dir: str = ""
    max_files_per_trigger: int = 0
    max_batch_bytes: int = 64 << 30
    key_memory_hours: int = 168
    hot_key_rows: int = 50_000
    parallel_tables: int = 8

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Load settings from the session configuration, using defaults for unset fields."""
        overrides = {}
        for setting in fields(cls):
            raw_value = spark.conf.get(CONF_PREFIX + setting.name, None)
            if raw_value is not None:
                convert = parse_instant if setting.type is datetime else setting.type
                overrides[setting.name] = convert(raw_value)
        return cls(**overrides)

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.date()

    @property
    def report_year(self) -> int:
        """The year of the last complete day, which yearly reports cover."""
        return (self.today - timedelta(days=1)).year

    def schema(self, layer: str) -> str:
        """Return the configured schema name for a layer such as ``"silver"``."""
        return getattr(self, f"{layer}_schema")
