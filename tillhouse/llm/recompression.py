"""Remove repeated passages of words, found by recompression (Jeż, 2015).

Each round replaces runs of one symbol, and then pairs of a "left" and a "right" symbol, by new
symbols. A symbol's name is a hash of what it replaces, and its side a hash of its name and the
round. All tasks thus agree on names and sides, and the rounds need no dictionary and no shuffle.

Equal passages are compressed alike except near their ends. Every symbol keeps track of its
context, the words that decided on its forming. A window that holds that context holds the symbol,
and so does each copy of the window. The job has three phases:

1. Every window is represented by its longest such symbol. Neighbours mostly agree, so one row
   stands for a stretch of windows. A shuffle by name keeps the symbols that are shared.
2. Their windows are verified by fingerprints of all their words: a whole stretch at once if it has
   a copy, and one by one only where a symbol's stretches differ, as at the ends of a repeat.
3. The verified windows are cut from their documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Texts,
    Words,
    combine,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
    window_hashes,
    find_valid_windows,
)
from tillhouse.llm.corpus import documents, checkpoint_phase, join_doc_results
from tillhouse.llm.shared_keys import rows_with_shared_key

# Shorter symbols match by chance too often to be useful for finding duplicates.
MIN_SYMBOL_LENGTH = 4
# Each round merges about a quarter of all adjacent symbol pairs.
GROWTH_PER_ROUND = 4 / 3


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document, and repeats are detected
    on the original input. Returns one row per document: ``doc_id``, ``text`` (the remaining words,
    joined by single spaces), ``n_words`` and ``n_removed``. Words are split on ASCII whitespace
    and compared without normalization.

    Null text is treated as empty, and a text shorter than the window keeps all its words. Rows
    with a null id are dropped, and rows with the same id are deduplicated by keeping the maximum
    text. Other columns are ignored, and empty input produces empty output. Texts are never split,
    so a task needs memory proportional to its longest text.
    """
    corpus = documents(docs)
    candidate_ranges = rows_with_shared_key(
        corpus,
        partial(_extract_representative_symbols, window=window),
        "name long, fingerprint long, doc_id long, start int, windows int",
        key=["name"],
    )
    duplicate_ranges, ranges_to_verify = _compare_window_ranges(
        checkpoint_phase(candidate_ranges)
    )
    repeated_windows = rows_with_shared_key(
        join_doc_results(corpus, _group_ranges_by_document(ranges_to_verify)),
        partial(_fingerprint_windows, window=window),
        "high long, low long, doc_id long, start int",
        key=["high", "low"],
    )
    repeats = duplicate_ranges.union(
        repeated_windows.select("doc_id", "start", F.lit(1))
    )
    return join_doc_results(
        corpus, _group_ranges_by_document(repeats), "left"
    ).mapInArrow(
        partial(_remove_repeated_words, window=window),
        "doc_id long, text string, n_words long, n_removed long",
    )


def _compare_window_ranges(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate ranges and the ranges that need per-window verification.

    The latter has one range per fingerprint for each symbol with at least one unmatched range.
    """
    key_cols = ["name", "fingerprint"]
    range_cols = ["doc_id", "start", "windows"]
    range_groups = checkpoint_phase(
        ranges.groupBy(key_cols).agg(
            F.count("*").alias("copies"), F.min(F.struct(*range_cols)).alias("first")
        )
    )
    duplicate_ranges = ranges.join(
        range_groups.filter("copies > 1"), key_cols, "left_semi"
    )
    unresolved_symbols = checkpoint_phase(
        range_groups.filter("copies = 1").select("name").distinct()
    )
    return duplicate_ranges.select(range_cols), range_groups.join(
        unresolved_symbols, "name"
    ).select("first.*")


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "windows")))
    return checkpoint_phase(
        ranges.groupBy("doc_id").agg(sorted_ranges.alias("stretches"))
    )


class Symbols(NamedTuple):
    """Symbol names with their word spans and context spans. End positions are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the symbols created by run compression and then by pair compression in each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for round_index in range(rounds if len(word_hashes) else 0):
        symbols, runs = _compress_runs(symbols, word_hashes)
        yield symbols.at(runs)
        symbols, pairs = _compress_pairs(symbols, round_index)
        yield symbols.at(pairs)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # A neighbour's nearest word is usually enough to show that it is a different symbol. The run
    # boundary depends on the neighbour's full context only when that word matches.
    first_words = word_hashes[symbols.start]
    last_words = word_hashes[symbols.end - 1]
    symbols = _extend_context(
        symbols, last_words[1:] == last_words[:-1], first_words[:-1] == first_words[1:]
    )
    np.minimum(symbols.context_start, symbols.start - 1, out=symbols.context_start)
    np.maximum(symbols.context_end, symbols.end + 1, out=symbols.context_end)

    offsets = run_offsets(symbols.name)
    merged, runs = _merge(symbols, offsets)
    merged.name[runs] = combine(
        merged.name[runs], np.diff(offsets)[runs].astype(np.uint64)
    )
    return merged, runs


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    is_left = combine(~symbols.name, round_index) >> 63 == 0
    symbols = _extend_context(symbols, ~is_left[1:], is_left[:-1])
    is_second = is_left[:-1] & ~is_left[1:]
    offsets = np.flatnonzero(np.concatenate(([True], ~is_second, [True])))
    merged, pairs = _merge(symbols, offsets)
    merged.name[pairs] = combine(merged.name[pairs], symbols.name[offsets[pairs] + 1])
    return merged, pairs


def _extend_context(
    symbols: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context to include the contexts of the neighbours it depends on."""

    def extend_bounds(bounds: np.ndarray, min_or_max: np.ufunc) -> np.ndarray:
        pair_bounds = min_or_max(bounds[1:], bounds[:-1])
        result = bounds.copy()
        result[1:] += depends_on_prev * (pair_bounds - bounds[1:])
        result[:-1] = min_or_max(
            result[:-1], bounds[:-1] + depends_on_next * (pair_bounds - bounds[:-1])
        )
        return result

    return symbols._replace(
        context_start=extend_bounds(symbols.context_start, np.minimum),
        context_end=extend_bounds(symbols.context_end, np.maximum),
    )


def _merge(symbols: Symbols, offsets: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each group into one symbol that keeps the name of its first member.

    Returns the merged symbols and the indices of the groups with more than one member.
    """
    merged = symbols.at(offsets[:-1])
    sizes = np.diff(offsets)
    group_indices = np.flatnonzero(sizes > 1)
    members = concat_ranges(offsets[group_indices], sizes[group_indices])
    group_starts = lengths_to_offsets(sizes[group_indices])[:-1]
    merged.end[group_indices] = symbols.end[offsets[group_indices + 1] - 1]
    merged.context_start[group_indices] = np.minimum.reduceat(
        symbols.context_start[members], group_starts
    )
    merged.context_end[group_indices] = np.maximum.reduceat(
        symbols.context_end[members], group_starts
    )
    return merged, group_indices


def interior_symbols(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and start of the longest symbol whose context fits inside each window.

    A window with no such symbol, for example inside a long run, is treated as its own symbol.
    """
    names = window_hashes(word_hashes, window)
    starts = np.arange(len(names))
    if len(names):
        steps = recompress(word_hashes, rounds=1 + ceil(log(window, GROWTH_PER_ROUND)))
        symbols = Symbols(*map(np.concatenate, zip(*steps)))
        first_window = np.maximum(symbols.context_end - window, 0)
        last_window = np.minimum(symbols.context_start, len(names) - 1)
        lengths = (symbols.end - symbols.start).astype(np.int64)
        candidates = np.flatnonzero(
            (first_window <= last_window) & (lengths >= MIN_SYMBOL_LENGTH)
        )
        # Break ties by the symbol created last, which is the same in every duplicate of a window.
        scores = lengths[candidates] << 32 | candidates
        best_scores = _max_covering_value(
            first_window[candidates], last_window[candidates], scores, len(names)
        )
        covered_windows = np.flatnonzero(best_scores)
        best_indices = best_scores[covered_windows] & 0xFFFFFFFF
        names[covered_windows], starts[covered_windows] = (
            symbols.name[best_indices],
            symbols.start[best_indices],
        )
    return names, starts


def _max_covering_value(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the inclusive ranges covering each position, or 0 if none do.

    Uses a reverse sparse table: each range is covered by two power-of-two blocks, and each block
    propagates its value to its two halves.
    """
    levels = np.frexp(last - first + 1)[1] - 1
    max_values = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        block_size = 1 << level
        range_indices = np.flatnonzero(levels == level)
        max_values[block_size:] = np.maximum(
            max_values[block_size:], max_values[:-block_size]
        )
        np.maximum.at(max_values, first[range_indices], values[range_indices])
        np.maximum.at(
            max_values, last[range_indices] - block_size + 1, values[range_indices]
        )
    return max_values


def _extract_representative_symbols(texts: Texts, window: int) -> pa.RecordBatch:
    """Return one row per range of consecutive windows with the same representative symbol."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    names, starts = interior_symbols(word_hashes, window)
    text_indices, positions = find_valid_windows(words.offsets, window)
    offsets = run_offsets(text_indices, names[positions], starts[positions])
    prefix_sums = np.cumulative_sum(
        window_hashes(word_hashes, window, seed=1)[positions], include_initial=True
    )
    text_indices = text_indices[offsets[:-1]]
    positions = positions[offsets[:-1]]
    return pa.record_batch(
        {
            "name": names[positions].view(np.int64),
            "fingerprint": np.diff(prefix_sums[offsets]).view(np.int64),
            "doc_id": texts.doc_ids[text_indices],
            "start": (positions - words.offsets[text_indices]).astype(np.int32),
            "windows": np.diff(offsets).astype(np.int32),
        }
    )


def _expand_window_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges in the ``stretches`` column into a text index and start for each window."""
    ranges, range_counts = flatten_lists(texts.rows["stretches"])
    starts, window_counts = (field.to_numpy() for field in ranges.flatten())
    return np.repeat(
        np.repeat(np.arange(len(range_counts)), range_counts), window_counts
    ), concat_ranges(starts, window_counts)


def _fingerprint_windows(texts: Texts, window: int) -> pa.RecordBatch:
    words = Words.of(texts)
    word_hashes = words.hashes()
    text_indices, starts = _expand_window_ranges(texts)
    positions = words.offsets[text_indices] + starts
    return pa.record_batch(
        {
            "high": window_hashes(word_hashes, window, seed=1)[positions].view(
                np.int64
            ),
            "low": window_hashes(word_hashes, window, seed=2)[positions].view(np.int64),
            "doc_id": texts.doc_ids[text_indices],
            "start": starts.astype(np.int32),
        }
    )


def _remove_repeated_words(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches):
        words = Words.of(texts)
        text_indices, starts = _expand_window_ranges(texts)
        starts += words.offsets[text_indices]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
        kept_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
        kept_offsets = np.searchsorted(kept_indices, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": texts.doc_ids,
                "text": _join_kept_words(words, kept_indices, kept_offsets),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
            }
        )


def _join_kept_words(
    words: Words, kept_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Join the remaining words of each text with single spaces."""
    boundaries = np.append(np.column_stack((words.starts, words.ends)), len(words.data))
    words_and_gaps = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(words.data),
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words_and_gaps.take(2 * kept_indices)), " "
    )
