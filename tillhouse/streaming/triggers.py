"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_frame
from tillhouse.storage import files

NO_BATCH_ID = -1

# PySpark starts its callback server on first use, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def get_last_committed_batch_id(spark: SparkSession, checkpoint_path: str) -> int:
    """Return the ID of the last committed micro-batch, or ``NO_BATCH_ID`` if there is none."""
    commit_files = files.list_folder(spark, f"{checkpoint_path}/commits")
    return max(
        (int(name) for name in commit_files if name.isdigit()), default=NO_BATCH_ID
    )


def run_available_now(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(batch, batch_id)`` for each new micro-batch in ``stream``, then stop.

    After a failure, the uncommitted batch is replayed with the same rows and batch ID. If the
    source has never delivered a file, an empty batch is passed so that the target table is created.
    """
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if get_last_committed_batch_id(stream.sparkSession, checkpoint_path) == NO_BATCH_ID:
        process_batch(
            literal_frame(stream.sparkSession, [], stream.schema), NO_BATCH_ID
        )
