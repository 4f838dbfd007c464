"""Executor-side array helpers for text buffers, word tokenization, ranges and hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned values."""
    hashes = left * GOLDEN_RATIO
    hashes += right
    for multiplier in HASH_MULTIPLIERS:
        hashes ^= hashes >> 30
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sliding_reduce(
    reduce_fn: Callable, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce sliding windows of ``width`` by merging overlapping ones, from size ``covered`` up."""
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned values."""
    return sliding_reduce(combine, combine(values, seed << 32 | width), width)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes."""
    chunk_size = min(width, 8)
    values = sliding_uint64_view(data)[: max(0, len(data) - chunk_size + 1)] << 8 * (
        8 - chunk_size
    )
    return sliding_reduce(combine, combine(values, width), width, covered=chunk_size)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_valid_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start offset of each window that fits within one segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        offsets[:-1], counts
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list, treating null lists as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one row."""
    for start, end in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Texts:
    """A record batch with its ``text`` column as a contiguous byte buffer. Text must be non-null."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Texts":
        """Create a zero-copy view of the batch's text buffer."""
        column = batch["text"].cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(batch, data, offsets - offsets[0])

    @property
    def doc_ids(self) -> np.ndarray:
        """The document ID of each text."""
        return self.rows["doc_id"].to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 17
) -> Iterator[Texts]:
    """Yield chunks of about ``size`` bytes of text to bound a task's memory use."""
    for batch in batches:
        yield from map(
            Texts.of, split_batch_by_size(batch, np.diff(Texts.of(batch).offsets), size)
        )


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, fold_case: bool = False) -> "Words":
        """Tokenize texts into words, lowercasing ASCII letters if ``fold_case`` is set."""
        data = texts.data
        if fold_case:
            data = data + (data - ord("A") < 26) * np.uint8(32)
        is_space = np.ones(len(data) + 2, bool)
        is_space[1:-1] = (data == ord(" ")) | (data - ord("\t") < 5)
        is_doc_boundary = np.zeros(len(data) + 1, bool)
        is_doc_boundary[texts.offsets] = True
        starts = np.flatnonzero(~is_space[1:] & (is_space[:-1] | is_doc_boundary))
        ends = np.flatnonzero(~is_space[:-1] & (is_space[1:] | is_doc_boundary))
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        chunks = sliding_uint64_view(self.data)[
            np.repeat(self.starts, chunk_counts) + chunk_offsets
        ]
        chunks <<= (8 - np.minimum(remaining_bytes, 8)) << 3
        prefix_sums = np.cumulative_sum(
            combine(chunks, remaining_bytes), include_initial=True
        )
        return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])
