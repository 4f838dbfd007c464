"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte: marks the start of a text, or an interval whose suffixes are
# preceded by different bytes (left-diverse).
DIVERSE = -1


class Excerpt(NamedTuple):
    """The text surrounding an anchor at offset ``lead``, with ``copies`` identical occurrences.

    A repeat may start at any of the first ``windows`` offsets. ``before`` is the byte preceding
    the excerpt, and ``doc_id`` and ``start`` locate its earliest occurrence.
    """

    anchor: int
    digest: int
    lead: int
    windows: int
    before: int
    text: bytes
    copies: int
    doc_id: int
    start: int

    def backwards(self) -> bytes:
        """Return all known bytes preceding the anchor, in reverse order."""
        return self.text[: self.lead][::-1] + bytes(
            [] if self.before == DIVERSE else [self.before]
        )


class Suffix(NamedTuple):
    """A suffix array entry for either an excerpt's earliest occurrence or all its later ones."""

    text: bytes
    excerpt: int
    later_copies: bool
    offset: int
    before: int


class Group(NamedTuple):
    """A repeat of ``length`` bytes, with the suffix ranks of all occurrences and of the earliest."""

    length: int
    ranks: range
    earliest: int


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def suffix_arrays(excerpts: Sequence[Excerpt]) -> Iterator[list[Suffix]]:
    """Yield the segments of the corpus suffix array that contain one anchor's maximal repeats.

    All occurrences of a repeat start the same distance before the anchor, and the repeat can only
    be maximal at a distance where the left contexts diverge. Each such distance yields one segment.
    """
    left_contexts = sorted({excerpt.backwards() for excerpt in excerpts})
    distances = {common_prefix(*neighbours) for neighbours in pairwise(left_contexts)}
    for distance in distances | {e.lead for e in excerpts if e.before == DIVERSE}:
        yield sorted(
            Suffix(
                text[offset:],
                index,
                is_later_copy,
                offset,
                text[offset - 1] if offset else prev_byte,
            )
            for index, (
                _,
                _,
                anchor_offset,
                n_windows,
                prev_byte,
                text,
                n_copies,
                _,
                _,
            ) in enumerate(excerpts)
            if 0 <= (offset := anchor_offset - distance) < n_windows
            for is_later_copy in (False, True)[:n_copies]
        )


def maximal_groups(suffixes: Sequence[Suffix], min_length: int) -> Iterator[Group]:
    """Yield the left-diverse intervals of the LCP interval tree in post-order.

    A stack holds the open intervals. Each entry stores the byte preceding all its suffixes, or
    ``DIVERSE`` if those bytes differ. Excerpts must be indexed in corpus order.
    """
    lcp_array = [
        (
            common_prefix(left.text, right.text)
            if right.text.startswith(left.text[:min_length])
            else 0
        )
        for left, right in pairwise(suffixes)
    ]
    stack = []
    for rank, (suffix, length) in enumerate(zip(suffixes, [*lcp_array, 0])):
        start_rank = rank
        prev_byte = suffix.before
        earliest = (suffix.excerpt, rank)
        while stack and stack[-1][0] >= length:
            open_length, start_rank, open_prev_byte, open_earliest = stack.pop()
            prev_byte = prev_byte if prev_byte == open_prev_byte else DIVERSE
            earliest = min(earliest, open_earliest)
            if open_length > length and prev_byte == DIVERSE:
                yield Group(open_length, range(start_rank, rank + 1), earliest[1])
        if length:
            stack.append((length, start_rank, prev_byte, earliest))
