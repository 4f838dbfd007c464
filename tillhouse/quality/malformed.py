"""Report why lines were malformed, so that each data provider can be told what to fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.tables import open_tables
from tillhouse.sources.lines import (
    ARRIVED_AT_COLUMN,
    CORRUPT_RECORD_COLUMN,
    RESCUED_DATA_COLUMN,
    parse_raw_fields,
)
from tillhouse.sources.schemas import FEEDS

# The defect reported for a line that cannot be parsed into fields, by file format.
LINE_DEFECTS = {"csv": "wrong number of fields", "json": "no JSON object"}


def find_line_defects(bronze_df: DataFrame, name: str) -> DataFrame:
    """Return one row per defect in a feed's malformed lines, with the rejected text.

    Only rescued lines are parsed again. A field is invalid if it is present in the raw line but
    null in bronze. A corrupt record may have shifted fields, so it only gets a line-level defect.
    """
    feed = FEEDS[name]
    field_defects_sql = ", ".join(
        f"CASE WHEN given.{field} IS NOT NULL AND {field} IS NULL"
        f" THEN struct('{field} is no {data_type}' AS defect, given.{field} AS refused) END"
        for field, data_type in feed.fields.items()
    )
    defects_sql = f"""
        CASE WHEN given IS NULL OR given.{CORRUPT_RECORD_COLUMN} IS NOT NULL
            THEN array(struct('{LINE_DEFECTS[feed.format]}' AS defect, {RESCUED_DATA_COLUMN} AS refused))
            ELSE array_compact(array({field_defects_sql}))
        END
    """
    return (
        bronze_df.filter(F.isnotnull(RESCUED_DATA_COLUMN))
        .withColumn("given", parse_raw_fields(F.col(RESCUED_DATA_COLUMN), feed))
        .selectExpr(f"'{name}' AS feed", f"inline({defects_sql})", ARRIVED_AT_COLUMN)
    )


def feed_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, first and last arrival, and an example per feed and defect."""
    tables = open_tables(spark, folder)
    return (
        union_all(find_line_defects(tables.bronze(name), name) for name in FEEDS)
        .groupBy("feed", "defect")
        .agg(
            F.count("*").alias("lines"),
            F.min(ARRIVED_AT_COLUMN).alias("first_arrival"),
            F.max(ARRIVED_AT_COLUMN).alias("last_arrival"),
            F.min("refused").alias("example"),
        )
    )
