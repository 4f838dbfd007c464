"""General-purpose DataFrame utilities."""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name.

    The unions form a balanced tree because Spark re-analyses the whole plan on every union.
    """
    dfs = list(frames)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def business_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding underscore-prefixed metadata columns."""
    return [name for name in df.columns if not name.startswith("_")]


def without_metadata(df: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed metadata columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def trim_text(df: DataFrame, verbatim: Collection[str] = ()) -> DataFrame:
    """Trim leading and trailing spaces from all string columns except those in ``verbatim``."""
    return df.selectExpr(
        *(
            (
                f"trim(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, StringType) and field.name not in verbatim
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    AQE coalesces partitions by input size, and would otherwise run that step in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)
