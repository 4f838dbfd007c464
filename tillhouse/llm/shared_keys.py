"""Find rows with duplicate keys in a single shuffle, salting hot keys to avoid skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Texts, concat_ranges, run_offsets, iter_text_chunks

SALT_BATCH_ROWS = 1 << 19


def rows_with_shared_key(
    docs: DataFrame,
    extract_rows: Callable[[Texts], pa.RecordBatch],
    schema: str,
    key: Sequence[str],
) -> DataFrame:
    """Apply ``extract_rows`` to the texts and return the rows whose key occurs more than once.

    Two rows are enough to detect a duplicate, so at most two rows per key in each batch are left
    unsalted and shuffled together with other tasks' rows for that key. The rest are already known
    to be duplicates and are salted to spread them across partitions.
    """

    def extract_salted_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(map(extract_rows, iter_text_chunks(batches))):
            yield batch.append_column(
                "salt", _compute_salts([batch[name].to_numpy() for name in key])
            )

    # Sort so that each row gets the same salt if its task is retried.
    return (
        docs.sortWithinPartitions("doc_id")
        .mapInArrow(extract_salted_rows, f"{schema}, salt int")
        .withColumn("peers", F.count("*").over(Window.partitionBy(*key, "salt")))
        .filter("salt > 0 OR peers > 1")
        .drop("salt", "peers")
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= SALT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _compute_salts(key: list[np.ndarray]) -> pa.Array:
    sort_indices = np.argsort(key[0], kind="stable")
    group_offsets = run_offsets(*(column[sort_indices] for column in key))
    salted_indices = sort_indices[concat_ranges(0, np.diff(group_offsets)) >= 2]
    salts = np.zeros(len(sort_indices), np.int32)
    salts[salted_indices] = salted_indices + 1
    return pa.array(salts)
