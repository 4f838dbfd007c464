"""Test duplicate key detection with a hot key and a task retry."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import values
from tillhouse.llm.shared_keys import rows_with_shared_key


def test_hot_key_is_spread_across_partitions_and_task_retry_preserves_results(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)

    def extract_keys(batch):
        if TaskContext.get().attemptNumber() == 0 and 0 in batch.doc_ids:
            raise InterruptedError("a failure made up for the test")
        ids = batch.doc_ids
        return pa.record_batch(
            {"key": np.where(ids % 3 == 0, -1, ids % 8997), "doc_id": ids}
        )

    docs_df = spark.range(9000, numPartitions=4).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    duplicates_df = rows_with_shared_key(
        docs_df, extract_keys, "key long, doc_id long", ["key"]
    )
    actual = values(duplicates_df.select("doc_id", F.spark_partition_id()))
    assert [doc_id for doc_id, _ in actual] == sorted(
        [1, 2, 8998, 8999, *range(0, 9000, 3)]
    )
    assert np.bincount([partition_id for _, partition_id in actual]).max() < 3000 / 4
