"""Pack documents into training sequences using first-fit decreasing within hash-based groups."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.corpus import documents, compute_task_count, total_text_bytes
from tillhouse.llm.tokenizing import Encoder, broadcast_tokenizer

TEXT_PER_TASK = 48 << 20
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    pad_id: int = 0,
    text_per_group: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Encode documents with the tokenizer at ``tokenizer_path`` and pack them into sequences.

    Each document ends with ``end_id`` and is split only at multiples of ``capacity``. A hash of its
    id and ``seed`` assigns it to a group of about ``text_per_group`` bytes, so hot sources and
    duplicate texts don't cause skew. The result is independent of the cluster and partitioning.

    Returns one row per sequence: ``sequence_id``, ``ids`` (little-endian uint32 bytes),
    ``n_tokens`` (excluding padding) and ``pieces``, each with ``doc_id``, its ``start`` in the
    document, ``length``, ``doc_tokens`` and its ``offset`` in the sequence. ``ids`` is padded to
    ``capacity`` unless its length is a power of two, as those sequences can be batched by length.

    Null or empty text encodes to just ``end_id``, and long texts span multiple sequences. Pieces of
    equal length are placed in document id order. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text. Other columns are ignored, and empty input
    returns no rows.
    """
    corpus = documents(docs)
    total_bytes = total_text_bytes(corpus)
    n_groups = max(1, ceil(total_bytes / text_per_group))
    group_col = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_groups)).cast("int")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = Encoder(tokenizer_broadcast.value, end_id).documents(
            batches, "group", "doc_id"
        )
        for group_id, group_docs in groupby(encoded, itemgetter(0)):
            pieces = [
                Piece(doc_id, start, len(ids), ids[start : start + capacity])
                for _, doc_id, ids in group_docs
                for start in range(0, len(ids), capacity)
            ]
            bins = first_fit_decreasing([len(piece.ids) for piece in pieces], capacity)
            sequences = [
                _build_sequence(
                    group_id << 32 | bin_id,
                    [pieces[item] for item in items],
                    capacity,
                    pad_id,
                )
                for bin_id, items in enumerate(bins)
            ]
            yield pa.RecordBatch.from_pylist(sequences, SEQUENCES)

    return (
        corpus.withColumn("group", group_col)
        .repartitionById(
            min(n_groups, compute_task_count(corpus, total_bytes, TEXT_PER_TASK)),
            "group",
        )
        .sortWithinPartitions("group", "doc_id")
        .mapInArrow(pack_partition, from_arrow_schema(SEQUENCES))
    )


class TournamentTree:
    """Track the remaining capacity of each bin. Internal nodes store the maximum of their leaves."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin that fits and return its index, in O(log n) time."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_id = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_id


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, largest first, to the first bin that fits. Return the item indices per bin."""
    tree = TournamentTree(len(sizes), capacity)
    bins = [[] for _ in sizes]
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bins[tree.place(sizes[item])].append(item)
    return [items for items in bins if items]


def _build_sequence(
    sequence_id: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = pad_id.to_bytes(4, "little") * (
        0 if length.bit_count() == 1 else capacity - length
    )
    return {
        "sequence_id": sequence_id,
        "ids": np.concatenate([piece.ids for piece in pieces], dtype="<u4").tobytes()
        + padding,
        "n_tokens": length,
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
