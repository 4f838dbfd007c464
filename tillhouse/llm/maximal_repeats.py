"""Find and remove the maximal repeats in a corpus using a sparse, partitioned suffix array.

A full suffix array is several times the size of the text. This one indexes only the suffixes where
a maximal repeat of ``min_length`` bytes can start, and is partitioned by content:

1. Each window of ``min_length`` bytes has an anchor (minimizer): its k-gram with the lowest hash.
   Equal windows have equal anchors, so all occurrences of a repeat share a partition key.
2. An anchor is branching if it occurs more than once with different left contexts. Maximal repeats
   start only at these. An excerpt extends from one through the following run of shared anchors.
3. Excerpts are deduplicated and sorted by anchor. For each anchor, a task builds the suffix and
   LCP arrays and traverses the LCP interval tree. It compares bytes, not hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    Texts,
    byte_window_hashes,
    combine,
    flatten_lists,
    lengths_to_offsets,
    run_offsets,
    sliding_reduce,
    iter_text_chunks,
)
from tillhouse.llm.corpus import documents, checkpoint_phase, join_doc_results
from tillhouse.llm.interval_tree import DIVERSE, Excerpt, maximal_groups, suffix_arrays
from tillhouse.llm.shared_keys import rows_with_shared_key

MAX_ANCHOR_LENGTH = 32
ROWS_PER_BATCH = 4096
SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WorkLimits:
    """Limits on data amplification and skew. They never affect which bytes count as repeated.

    Shared text is split after every ``branches`` branching anchors, which caps the number of
    excerpts per byte; a repeat that crosses a split is reported in overlapping parts. An anchor
    with more than ``anchor_bytes`` of distinct excerpts is redistributed across all tasks by
    window, and its repeats are reported in parts of the minimum length.
    """

    branches: int = 8
    anchor_bytes: int = 16 << 20


def find_repeat_occurrences(
    docs: DataFrame, min_length: int = 100, limits: WorkLimits = WorkLimits()
) -> DataFrame:
    """Return all occurrences of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    A repeat is maximal if extending it in either direction would lose an occurrence. Each row has
    the occurrence's ``doc_id`` and ``start``, and its group's ``length``, ``n_occurrences``,
    ``first_doc_id`` and ``first_start``. See ``remove_repeats`` for input handling.
    """
    schema = (
        "offset int, length int, n_occurrences long, first_doc_id long, first_start int"
    )
    occurrences = _scan_anchors(
        documents(docs), min_length, limits, _group_members, schema
    )
    return occurrences.withColumn("start", F.col("start") + F.col("offset")).drop(
        "offset"
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 100, limits: WorkLimits = WorkLimits()
) -> DataFrame:
    """Remove all but the first occurrence of each maximal repeat of at least ``min_length`` bytes.

    This removes exactly the bytes covered by a ``min_length`` substring that also occurs in a
    document with a smaller id, or earlier in the same document. Returns one row per document:
    ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes. A span boundary
    may split a character; use ``make_valid_utf8`` to convert the kept bytes back to text.

    Null text is treated as empty, and short texts are unchanged. Rows with a null id are dropped,
    and duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and
    empty input returns no rows. Texts are never truncated, so a task's memory use is proportional
    to its longest text.
    """
    corpus = documents(docs)
    schema = f"first_doc_id long, first_start int, in_first {SPANS}, in_later {SPANS}"
    is_first = (F.col("doc_id") == F.col("first_doc_id")) & (
        F.col("start") == F.col("first_start")
    )
    duplicate_spans = F.when(is_first, F.col("in_first")).otherwise(F.col("in_later"))
    span = F.struct(
        *(
            (F.col("start") + F.col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    spans = (
        _scan_anchors(corpus, min_length, limits, _later_occurrences, schema)
        .withColumn("span", F.explode(duplicate_spans))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return join_doc_results(corpus, checkpoint_phase(spans), "left").mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {SPANS}, kept binary"
    )


def _scan_anchors(
    corpus: DataFrame,
    min_length: int,
    limits: WorkLimits,
    scan_fn: Callable[[list[Excerpt], int], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``scan_fn`` to each anchor's distinct excerpts and join the results to every copy."""
    excerpts = _split_hot_anchors(
        _build_excerpts(corpus, min_length, limits), min_length, limits
    )
    result_schema = StructType.fromDDL(f"anchor long, digest long, {schema}")
    row_type = to_arrow_type(result_schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excerpt_rows = (
            row for batch in batches for row in map(Excerpt, *_python_columns(batch))
        )
        rows = (
            (excerpt.anchor, excerpt.digest, *rest)
            for _, group in groupby(excerpt_rows, attrgetter("anchor"))
            for excerpt, *rest in scan_fn(list(group), min_length)
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    results = (
        excerpts.groupBy("anchor", "digest", "lead", "windows", "before", "text")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "start")).alias("first"),
        )
        .select("*", "first.*")
        .select(*Excerpt._fields)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", F.col("start") + F.col("lead"))
        .mapInArrow(scan_partition, result_schema)
    )
    keys = ["anchor", "digest"]
    return (
        excerpts.select(*keys, "doc_id", "start")
        .join(checkpoint_phase(results), keys)
        .drop(*keys)
    )


def _python_columns(batch: pa.RecordBatch) -> list[list]:
    return [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]


def _build_excerpts(
    corpus: DataFrame, min_length: int, limits: WorkLimits
) -> DataFrame:
    shared_anchors = checkpoint_phase(
        rows_with_shared_key(
            corpus,
            partial(_extract_anchors, min_length=min_length),
            "anchor long, approach long, doc_id long, start int, windows int, lead int",
            key=["anchor"],
        )
    )
    is_branching = (F.min("approach") != F.max("approach")) | (F.min("start") == 0)
    branching_anchors = (
        shared_anchors.groupBy("anchor")
        .agg(is_branching.alias("branches"))
        .where("branches")
    )
    anchor_hash = (
        F.when(F.col("branches"), F.col("anchor")).otherwise(0).alias("anchor")
    )
    anchor = F.struct("start", "windows", "lead", anchor_hash, "branches")
    doc_anchors = (
        shared_anchors.join(
            checkpoint_phase(branching_anchors).hint("shuffle_hash"), "anchor", "left"
        )
        .fillna(False, "branches")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(anchor)).alias("anchors"))
    )
    excerpts = join_doc_results(corpus, checkpoint_phase(doc_anchors)).mapInArrow(
        partial(_extract_excerpts, min_length=min_length, branches=limits.branches),
        "anchor long, lead int, windows int, before int, text binary, doc_id long, start int",
    )
    return checkpoint_phase(_with_digest(excerpts))


def _with_digest(excerpts: DataFrame) -> DataFrame:
    return excerpts.withColumn(
        "digest", F.xxhash64("lead", "windows", "before", "text")
    )


def _split_hot_anchors(
    excerpts: DataFrame, min_length: int, limits: WorkLimits
) -> DataFrame:
    """Mitigate skew by splitting oversized anchors' excerpts into windows keyed by their own hash."""
    hot_anchors = checkpoint_phase(
        excerpts.select("anchor", "digest", F.length("text").alias("size"))
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") > limits.anchor_bytes)
    )
    if hot_anchors.isEmpty():
        return excerpts
    # Excerpts with the same end offset are suffixes of the longest, which covers all their windows.
    windows = (
        excerpts.join(hot_anchors, "anchor", "left_semi")
        .groupBy("doc_id", F.col("start") + F.length("text"))
        .agg(F.min("start").alias("start"), F.min_by("text", "start").alias("text"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("text") - min_length))
        )
        .select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            F.substring("text", F.col("offset") + 1, min_length).alias("text"),
        )
        .withColumn("anchor", F.xxhash64("text"))
        .withColumns({"lead": F.lit(0), "windows": F.lit(1), "before": F.lit(DIVERSE)})
    )
    return excerpts.join(hot_anchors, "anchor", "left_anti").unionByName(
        _with_digest(windows)
    )


def _extract_anchors(texts: Texts, min_length: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same anchor.

    ``approach`` hashes the left context, from the byte before the run to the end of the anchor.
    """
    anchor_length = min(MAX_ANCHOR_LENGTH, (min_length + 1) // 2)
    n_kgrams = min_length - anchor_length + 1
    hashes = byte_window_hashes(texts.data, anchor_length)
    minimizers = sliding_reduce(
        np.minimum, hashes << 32 | np.arange(len(hashes), dtype=np.uint64), n_kgrams
    )
    # Also split runs where windows begin to cross into the next text, and at text boundaries.
    start_limits = texts.offsets[1:] - min_length + 1
    bounds = np.sort(
        np.concatenate((run_offsets(minimizers), texts.offsets, start_limits.clip(0)))
    )
    doc_index = np.searchsorted(texts.offsets[1:-1], bounds[:-1], side="right")
    is_valid = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < start_limits[doc_index])
    doc_index = doc_index[is_valid]
    starts = bounds[:-1][is_valid]
    windows = np.diff(bounds)[is_valid]
    positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    context_hash = (positions - starts).astype(np.uint64)
    for offset in range(-1, n_kgrams, anchor_length):
        context_hash = combine(
            context_hash, hashes[np.minimum(starts + offset, positions)]
        )
    return pa.record_batch(
        {
            "anchor": hashes[positions].view(np.int64),
            "approach": context_hash.view(np.int64),
            "doc_id": texts.doc_ids[doc_index],
            "start": (starts - texts.offsets[doc_index]).astype(np.int32),
            "windows": windows.astype(np.int32),
            "lead": (positions - starts).astype(np.int32),
        }
    )


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], min_length: int, branches: int
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches):
        anchors, counts = flatten_lists(texts.rows["anchors"])
        start, windows, lead, anchor_hash, is_branching = (
            field.to_numpy(zero_copy_only=False) for field in anchors.flatten()
        )
        doc_index = np.repeat(np.arange(len(counts)), counts)
        positions = texts.offsets[doc_index] + start

        run_bounds = run_offsets(positions - lengths_to_offsets(windows)[:-1])
        branch_cumsum = lengths_to_offsets(is_branching)
        branch_index = (
            branch_cumsum[1:]
            - np.repeat(branch_cumsum[run_bounds[:-1]], np.diff(run_bounds))
            - 1
        )
        splits = run_offsets(
            positions - lengths_to_offsets(windows)[:-1], branch_index // branches
        )
        ends = (
            np.repeat((positions + windows)[splits[1:] - 1], np.diff(splits))
            + min_length
            - 1
        )
        at_boundary = (start == 0) | (branch_index > 0) & (branch_index % branches == 0)
        prev_byte = np.where(at_boundary, np.int32(DIVERSE), texts.data[positions - 1])

        data, selected = texts.data.tobytes(), np.flatnonzero(is_branching)
        spans = zip(positions[selected].tolist(), ends[selected].tolist())
        yield pa.record_batch(
            {
                "anchor": anchor_hash[selected],
                "lead": lead[selected],
                "windows": windows[selected],
                "before": prev_byte[selected],
                "text": pa.array(
                    [data[span_start:span_end] for span_start, span_end in spans],
                    pa.binary(),
                ),
                "doc_id": texts.doc_ids[doc_index[selected]],
                "start": start[selected],
            }
        )


def _group_members(excerpts: list[Excerpt], min_length: int) -> Iterator[tuple]:
    for suffixes in suffix_arrays(excerpts):
        for group in maximal_groups(suffixes, min_length):
            members = [
                suffixes[rank]
                for rank in group.ranks
                if not suffixes[rank].later_copies
            ]
            n_occurrences = sum(excerpts[member.excerpt].copies for member in members)
            earliest = suffixes[group.earliest]
            first = excerpts[earliest.excerpt]
            group_fields = (
                group.length,
                n_occurrences,
                first.doc_id,
                first.start + earliest.offset,
            )
            yield from (
                (excerpts[member.excerpt], member.offset, *group_fields)
                for member in members
            )


def _later_occurrences(excerpts: list[Excerpt], min_length: int) -> Iterator[tuple]:
    """Yield the spans to remove from each excerpt's first copy and from its later copies."""
    spans = [([], []) for _ in excerpts]
    for suffixes in suffix_arrays(excerpts):
        match_lengths = [0] * len(suffixes)
        for length, ranks, earliest in reversed(
            list(maximal_groups(suffixes, min_length))
        ):
            saved_length = match_lengths[earliest]
            match_lengths[ranks.start : ranks.stop] = [length] * len(ranks)
            match_lengths[earliest] = saved_length
        for (_, index, later_copies, offset, _), length in zip(suffixes, match_lengths):
            if length:
                spans[index][later_copies].append((offset, offset + length))
    for excerpt, (in_first, in_later) in zip(excerpts, spans):
        if in_first or in_later:
            yield excerpt, excerpt.doc_id, excerpt.start, _merge_spans(
                in_first
            ), _merge_spans(in_later)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for texts in iter_text_chunks(batches):
        spans, counts = flatten_lists(texts.rows["spans"])
        pairs = zip(*(field.to_numpy().tolist() for field in spans.flatten()))
        removed_spans = [_merge_spans(islice(pairs, count)) for count in counts]
        kept_bytes = []
        for (start, end), doc_spans in zip(pairwise(texts.offsets), removed_spans):
            text = texts.data[start:end].tobytes()
            gaps = pairwise([(0, 0), *doc_spans, (len(text), len(text))])
            kept_bytes.append(
                b"".join(text[left[1] : right[0]] for left, right in gaps)
            )
        yield pa.record_batch(
            {
                "doc_id": texts.doc_ids,
                "n_bytes": np.diff(texts.offsets),
                "removed": pa.array(removed_spans, spans_type),
                "kept": kept_bytes,
            }
        )
