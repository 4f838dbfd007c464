"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder with this layout:

- ``shards/part-NNNNNN.tfrecord`` files contain the documents in ascending id order, in TFRecord
  framing: the payload's length (uint64), its masked CRC-32C (uint32), the payload, and the
  payload's masked CRC-32C. A payload consists of the ``doc_id`` (int64), the bytes per token id
  (uint32, 2 or 4) and the token ids. All numbers are little-endian.
- ``index`` is a Parquet table of ``doc_id``, ``shard``, ``offset`` and ``size``. It is committed
  after all shards, so its presence marks the dataset as complete.

Tasks access the shards through ``pyarrow.fs``: local or mounted folders, HDFS, S3 and GCS.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, split_batch_by_size, run_offsets
from tillhouse.llm.checksums import masked_crc32c
from tillhouse.llm.corpus import documents, compute_task_count, total_text_bytes
from tillhouse.llm.tokenizing import CHUNK_BYTES, Encoder, broadcast_tokenizer
from tillhouse.storage import files

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
PAYLOAD_HEADER = "<qI"


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_shard: int = 48 << 20,
) -> None:
    """Tokenize every document using ``tokenizer_path`` and write a new dataset to ``path``.

    Each document becomes one record, regardless of length, terminated by ``end_id``. Null or empty
    text produces only ``end_id``. Rows with a null id are dropped, and rows with the same id are
    deduplicated by keeping the maximum text. Other columns are ignored, and empty input produces
    an empty dataset.

    A shard is moved to its final path only after it is fully written, so task retries are safe.
    """
    spark = docs.sparkSession
    corpus, path = documents(docs), files.qualify_path(spark, path)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            encoder = Encoder(tokenizer_broadcast.value, end_id)
            shard_id = TaskContext.get().partitionId()
            yield from _write_shard(
                chain([first_batch], batches), encoder, path, shard_id
            )

    (
        corpus.repartitionByRange(
            compute_task_count(corpus, total_text_bytes(corpus), text_bytes_per_shard),
            "doc_id",
        )
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, "doc_id long, shard int, offset long, size long")
        .write.parquet(f"{path}/index")
    )


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a dataset's records as ``doc_id``, ``shard`` and ``ids`` (little-endian uint32 bytes).

    Records are returned in file order, or in a random order determined by ``shuffle_seed``. Only
    the index is shuffled; records are fetched by offset. A length or checksum mismatch fails the
    job.
    """
    path = files.qualify_path(spark, path)
    index = spark.read.parquet(f"{path}/index")
    sort_cols = [F.col("shard"), F.col("offset")]
    if shuffle_seed is not None:
        sort_cols.insert(0, F.xxhash64(F.lit(shuffle_seed), "doc_id"))

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _open_folder(path)
        for batch in batches:
            for entries in split_batch_by_size(
                batch, batch["size"].to_numpy(), CHUNK_BYTES
            ):
                payloads = unframe_payloads(
                    list(_read_frames(filesystem, folder, entries))
                )
                doc_ids, token_ids = zip(*map(_deserialize, payloads))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shard": entries["shard"], "ids": token_ids}
                )

    return (
        index.repartitionByRange(
            compute_task_count(index, len(index.inputFiles()), 1), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(fetch_records, "doc_id long, shard int, ids binary")
    )


def with_stream_start(records: DataFrame) -> DataFrame:
    """Add ``start``, the sum of ``n_tokens`` over all earlier records of the dataset.

    Running totals are computed per shard; only the shard totals need a global sort.
    """
    n_tokens = F.col("n_tokens")
    shard_starts = (
        records.groupBy("shard")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(
            "shard",
            (F.sum(n_tokens).over(Window.orderBy("shard")) - n_tokens).alias("start"),
        )
    )
    offset_in_shard = (
        F.sum(n_tokens).over(Window.partitionBy("shard").orderBy("doc_id")) - n_tokens
    )
    return records.join(shard_starts, "shard").withColumn(
        "start", F.col("start") + offset_in_shard
    )


def frame_payloads(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    return [
        length
        + struct.pack("<I", length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for length, length_crc, payload, payload_crc in zip(
            lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads)
        )
    ]


def unframe_payloads(frames: list[bytes]) -> list[bytes]:
    """Extract each frame's payload, raising ``ValueError`` on a length or checksum mismatch."""
    payloads = [
        frame[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES] for frame in frames
    ]
    if frame_payloads(payloads) != frames:
        raise ValueError("a record is corrupt: its length or checksum doesn't match")
    return payloads


def _serialize_documents(
    docs: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield document ids and serialized payloads in chunks of roughly ``CHUNK_BYTES``."""
    doc_ids, payloads, buffered_bytes = [], [], 0
    for doc_id, token_ids in docs:
        bytes_per_id = 2 if token_ids.max() < 1 << 16 else 4
        header = struct.pack(PAYLOAD_HEADER, doc_id, bytes_per_id)
        doc_ids.append(doc_id)
        payloads.append(header + token_ids.astype(f"<u{bytes_per_id}").tobytes())
        buffered_bytes += len(payloads[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield doc_ids, payloads
            doc_ids, payloads, buffered_bytes = [], [], 0
    if doc_ids:
        yield doc_ids, payloads


def _deserialize(payload: bytes) -> tuple[int, bytes]:
    doc_id, bytes_per_id = struct.unpack_from(PAYLOAD_HEADER, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEADER)
    )
    return doc_id, token_ids.astype("<u4").tobytes()


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a dataset's Hadoop URI to a PyArrow filesystem and the path of its shard folder."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"{location}/shards"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{location}/shards"
    )


def _shard_file(folder: str, shard_id: int) -> str:
    return f"{folder}/part-{shard_id:06}.tfrecord"


def _write_shard(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, path: str, shard_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its index entries."""
    filesystem, folder = _open_folder(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        for doc_ids, payloads in _serialize_documents(
            encoder.documents(batches, "doc_id")
        ):
            frames = frame_payloads(payloads)
            sizes = [len(frame) for frame in frames]
            offsets = stream.tell() + lengths_to_offsets(sizes)[:-1]
            stream.write(b"".join(frames))
            shard_ids = np.full(len(frames), shard_id, np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shard_ids,
                    "offset": offsets,
                    "size": sizes,
                }
            )
    filesystem.move(temp_path, _shard_file(folder, shard_id))


def _read_frames(
    filesystem: fs.FileSystem, folder: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frames for the given index entries, coalescing contiguous frames into one read."""
    shard_ids, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    for run_start, run_end in pairwise(
        run_offsets(shard_ids, offsets - lengths_to_offsets(sizes)[:-1])
    ):
        boundaries = lengths_to_offsets(sizes[run_start:run_end]).tolist()
        with filesystem.open_input_file(
            _shard_file(folder, shard_ids[run_start])
        ) as shard:
            data = shard.read_at(boundaries[-1], offsets[run_start])
        yield from (data[start:stop] for start, stop in pairwise(boundaries))
