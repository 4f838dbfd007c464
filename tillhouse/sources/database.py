"""Full loads from the operational database, over JDBC or from Parquet extracts."""

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import Settings
from tillhouse.sources.schemas import DATABASE_TABLES


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_over_jdbc(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """Read a full database table in parallel, partitioned by key range.

    The bounds only set the partition stride: Spark still reads null keys, and keys that are
    inserted outside the bounds in the meantime.
    """
    jdbc_options = {"fetchsize": "10000", **dict(parse_qsl(settings.jdbc_properties))}
    for option in ("url", "user", "password", "driver"):
        if value := getattr(settings, f"jdbc_{option}"):
            jdbc_options[option] = value
    (key,) = DATABASE_TABLES[name].key
    bounds_query = f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {name}"
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    if lower_bound is None:
        return spark.read.load(format="jdbc", dbtable=name, **jdbc_options)
    return spark.read.load(
        format="jdbc",
        dbtable=name,
        partitionColumn=key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=settings.jdbc_connections,
        **jdbc_options,
    )


def read_database_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table over JDBC if a URL is configured, otherwise from its extract in ``folder``."""
    settings = Settings.of(spark)
    if settings.jdbc_url:
        return read_over_jdbc(spark, settings, name)
    return read_extract(spark, folder, name)
