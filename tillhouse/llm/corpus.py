"""Input preparation and checkpointing helpers shared by all corpus operators."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import (
    estimated_bytes,
    is_small,
    repartition_across_cores,
)
from tillhouse.storage.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BYTES_PER_CORE = 8 << 20
BYTES_PER_ROW = 16


def deduplicate_by_key(
    df: DataFrame, key: str, agg_expr: Column | None = None
) -> DataFrame:
    """Keep one row per non-null ``key``: the struct chosen by ``agg_expr``, by default the maximum.

    Duplicates are detected from the key column alone. If the duplicate keys are small enough to
    broadcast, only their rows are shuffled. Selected rows are checkpointed to avoid recomputation.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return df
    agg_expr = F.max(F.struct("*")) if agg_expr is None else agg_expr

    def deduplicate(candidates_df: DataFrame) -> DataFrame:
        return checkpoint_phase(
            candidates_df.groupBy(key).agg(agg_expr.alias("best")).select("best.*")
        )

    duplicate_keys_df = checkpoint_phase(duplicate_keys_df)
    if not is_small(duplicate_keys_df):
        return deduplicate(df)
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_keys_df), df[key] == duplicate_keys_df[key], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(deduplicate(duplicates_df))


def documents(docs_df: DataFrame) -> DataFrame:
    """Normalize the input to ``doc_id`` and ``text`` for the document comparison operators.

    Null text becomes an empty string. Rows without an ID can't be referenced and are dropped. Rows
    are deduplicated by ID, keeping the lexicographically greatest text. Other columns are ignored.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return repartition_small_input(deduplicate_by_key(texts_df, "doc_id"), "doc_id")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files, whose scan would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) < num_cores * SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return repartition_across_cores(df, key)
    return df


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join document texts or sets to a narrow table of per-document results on ``doc_id``.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return docs_df.join(results_df.hint("shuffle_hash"), "doc_id", how)


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, plus a per-row overhead so empty texts count."""
    return docs_df.agg(F.sum(F.octet_length("text") + BYTES_PER_ROW)).first()[0] or 0


def compute_task_count(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``size_per_task``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(total_size / (num_cores * size_per_task)))


def checkpoint_phase(df: DataFrame) -> DataFrame:
    """Materialize a phase's result to shared storage and clean up its shuffle files.

    This truncates the lineage, so losing an executor later never forces the phase to be recomputed.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_setting)
