"""Exact Jaccard set similarity join using recursive Voronoi partitioning.

See Jacox and Samet (2008) and Silva and Reed (2012). Pivots split a region into subregions. A set
is an owner in the region of its nearest pivot, and is replicated as a partner to every region that,
by the triangle inequality, may own a similar set. Each owner is therefore compared with each of its
candidate partners exactly once.

Regions too large for one task are split by successive Spark jobs, and smaller ones within their
task. Pivots can't separate roughly equidistant sets, so those fall back to grid partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import combine, flatten_lists, lengths_to_offsets
from tillhouse.llm.corpus import checkpoint_phase
from tillhouse.operators.frames import union_all

NUM_PIVOTS = 8
# Sets further than this from every pivot go to an outer region. They are roughly equidistant from
# all pivots, so they would otherwise be replicated across every region boundary.
PIVOT_REACH = 0.6
# Stop splitting when a split leaves more than this fraction of the work.
PROGRESS_THRESHOLD = 0.75
EPSILON = 1e-9
TILE_SIZE = 256
MATRIX_ENTRIES = 1 << 22
# Fixed weight added to each set's element count, so the number of sets per task is also bounded.
BASE_SET_WEIGHT = 200
MEMBER_COLUMNS = (
    "region",
    "doc_id",
    "copies",
    "owner",
    "partner",
    "earlier",
    "shingles",
)


def join_regions(
    members: DataFrame, percent: int, count_links: bool, task_weight: int
) -> DataFrame:
    """Link the sets in each region whose Jaccard similarity is at least ``percent``.

    Each member has a ``region``, ``doc_id``, ``shingles``, the number of ``copies`` it represents,
    and the ``earlier`` regions it also belongs to; a pair is counted only in its first shared
    region. The result has ``doc_id``, a ``relative`` in the same connected component, and a partial
    ``n_links`` count. Each member produces only a few rows, regardless of its number of links.

    If ``count_links`` is false, members of a large region that are similar to one group of linked
    pivots aren't compared with each other, because they are already known to be connected.
    """
    true_lit = F.lit(True)
    members = members.withColumns(
        {"owner": true_lit, "partner": true_lit, "parent_weight": F.lit(2**62)}
    )
    partitioned, links = [], []
    for depth in count():
        members = checkpoint_phase(members)
        if depth == 1 and not count_links:
            links.append(
                members.select(
                    "doc_id", "relative", F.lit(0).alias("n_links")
                ).distinct()
            )
        oversized = checkpoint_phase(
            _compute_region_weights(members).filter(F.col("weight") > task_weight)
        )
        if oversized.isEmpty():
            break
        partitioned.append(members.join(oversized, "region", "left_anti"))
        to_split = members.join(oversized.filter("owned > 0"), "region")
        is_stalled = F.col("weight") > PROGRESS_THRESHOLD * F.col("parent_weight")
        partitioned.append(_partition_by_grid(to_split.filter(is_stalled), task_weight))
        prune_connected = depth == 0 and not count_links
        members = _partition_by_pivots(
            to_split.filter(~is_stalled), percent, prune_connected, task_weight
        )

    def join_region(region: pa.Table) -> pa.Table:
        return _join_region(region, percent)

    joined = (
        union_all(df.select(*MEMBER_COLUMNS) for df in [*partitioned, members])
        .groupBy("region")
        .applyInArrow(join_region, "doc_id long, relative long, n_links long")
    )
    return checkpoint_phase(union_all([joined, *links]))


def _compute_region_weights(members: DataFrame) -> DataFrame:
    weight = F.size("shingles") + BASE_SET_WEIGHT
    return members.groupBy("region").agg(
        F.sum(weight).alias("weight"),
        F.sum(F.when(F.col("owner"), weight)).alias("owned"),
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _partition_by_grid(members: DataFrame, task_weight: int) -> DataFrame:
    """Split each region into a grid with one cell per pair of owner block and partner block."""
    num_rows, num_cols = (
        F.ceil(2 * F.col(name) / task_weight) for name in ("owned", "weight")
    )
    owners = members.filter("owner").withColumn("column", _explode_buckets(num_cols))
    partners = members.withColumn("row", _explode_buckets(num_rows))
    return (
        owners.withColumns({"row": _hash_bucket(num_rows), "partner": F.lit(False)})
        .unionByName(
            partners.withColumns(
                {"column": _hash_bucket(num_cols), "owner": F.lit(False)}
            )
        )
        .withColumn("region", F.xxhash64("region", "row", "column"))
    )


def _partition_by_pivots(
    members: DataFrame, percent: int, prune_connected: bool, task_weight: int
) -> DataFrame:
    """Run one partitioning round, bucketing each region and copying its pivots to every bucket."""
    num_buckets = F.ceil(F.col("weight") / task_weight)
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64("region", "doc_id"), "doc_id"
    )
    pivots = (
        members.filter("owner")
        .withColumn("pivot", F.row_number().over(sample_window))
        .filter(F.col("pivot") <= NUM_PIVOTS)
        .select(
            "region",
            _explode_buckets(num_buckets).alias("part"),
            "pivot",
            "doc_id",
            "shingles",
        )
    )
    projected = members.select(*MEMBER_COLUMNS, F.col("weight").alias("parent_weight"))

    def assign_bucket(bucket: pa.Table, region_pivots: pa.Table) -> pa.Table:
        return _assign_regions(
            bucket.drop_columns("part"),
            region_pivots.sort_by("pivot"),
            percent,
            prune_connected,
        )

    return (
        projected.withColumn(
            "part", _hash_bucket(F.ceil(F.col("parent_weight") / task_weight))
        )
        .groupBy("region", "part")
        .cogroup(checkpoint_phase(pivots).groupBy("region", "part"))
        .applyInArrow(
            assign_bucket, projected.withColumn("relative", F.col("doc_id")).schema
        )
    )


@dataclass(frozen=True)
class Sets:
    """A batch of sets and their full ``sizes``. ``elements`` may omit values unique to one set."""

    elements: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, only_shared: bool = False) -> "Sets":
        """Build sets from an Arrow list column."""
        elements, sizes = flatten_lists(column.combine_chunks())
        elements = elements.to_numpy()
        offsets = lengths_to_offsets(sizes)
        if only_shared:
            _, inverse, counts = np.unique(
                elements, return_inverse=True, return_counts=True
            )
            is_shared = counts[inverse] > 1
            elements = elements[is_shared]
            offsets = lengths_to_offsets(is_shared)[offsets]
        return cls(np.split(elements, offsets[1:])[:-1], sizes.astype(np.int64))

    def __getitem__(self, indices: Sequence[int]) -> "Sets":
        return Sets([self.elements[i] for i in indices], self.sizes[indices])

    def overlaps(self, other: "Sets") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and ``other``."""
        sides = [self._flat(), other._flat()]
        shape = len(self.sizes), len(other.sizes)
        vocabulary = np.sort(sides[0][1])
        vocabulary = vocabulary[np.diff(vocabulary, prepend=vocabulary[:1] - 1) != 0]
        intersection = np.zeros(shape, np.int64)
        step = max(1, MATRIX_ENTRIES // max(*shape, 1))
        for chunk in (
            vocabulary[start : start + step]
            for start in range(0, len(vocabulary), step)
        ):
            left, right = (
                _build_incidence_matrix(*side, num_rows, chunk)
                for side, num_rows in zip(sides, shape)
            )
            intersection += (left @ right.T).astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection

    def _flat(self) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.repeat(
            np.arange(len(self.sizes)), [len(values) for values in self.elements]
        )
        return row_idx, np.concatenate([np.zeros(0, np.int64), *self.elements])


def _build_incidence_matrix(
    row_idx: np.ndarray, elements: np.ndarray, num_rows: int, vocabulary: np.ndarray
) -> np.ndarray:
    in_range = (vocabulary[0] <= elements) & (elements <= vocabulary[-1])
    row_idx = row_idx[in_range]
    elements = elements[in_range]
    col_idx = np.searchsorted(vocabulary, elements)
    in_vocabulary = vocabulary[col_idx] == elements
    matrix = np.zeros((num_rows, len(vocabulary)), np.float32)
    matrix[row_idx[in_vocabulary], col_idx[in_vocabulary]] = 1
    return matrix


def voronoi_regions(
    intersection: np.ndarray, union: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and each region's partner mask, given pivot-to-set overlaps.

    If a set is within ``radius`` of an owner, its distance to that owner's pivot exceeds the
    distance to its own pivot by at most twice the radius. The last region is the outer region.
    """
    distances = 1 - intersection / union
    radius = 1 - percent / 100 + EPSILON
    min_distance = distances.min(axis=0)
    home_regions = np.where(
        min_distance <= PIVOT_REACH, distances.argmin(axis=0), len(distances)
    )
    in_window = distances <= np.minimum(min_distance + 2 * radius, PIVOT_REACH + radius)
    return home_regions, np.vstack((in_window, min_distance > PIVOT_REACH - radius))


def _assign_regions(
    members: pa.Table, pivots: pa.Table, percent: int, prune_connected: bool
) -> pa.Table:
    pivot_sets = Sets.of(pivots["shingles"])
    intersection, union = pivot_sets.overlaps(Sets.of(members["shingles"]))
    home_regions, partner_masks = voronoi_regions(intersection, union, percent)
    relative_ids = members["doc_id"].to_numpy().copy()
    if prune_connected:
        pivot_intersection, pivot_union = pivot_sets.overlaps(pivot_sets)
        labels = _merge_components(
            np.arange(len(pivots)),
            *np.nonzero(100 * pivot_intersection >= percent * pivot_union)
        )
        largest_component = np.bincount(labels).argmax()
        connected = (100 * intersection >= percent * union)[
            labels == largest_component
        ].any(axis=0)
        home_regions[connected], relative_ids[connected] = (
            -1,
            pivots["doc_id"][largest_component].as_py(),
        )
    child_idx, member_idx = np.nonzero(partner_masks)
    regions = combine(
        members["region"].to_numpy().view(np.uint64)[member_idx],
        child_idx.astype(np.uint64),
    )
    replicated = members.take(member_idx)
    updates = {
        "region": regions.view(np.int64),
        "owner": home_regions[member_idx] == child_idx,
    }
    columns = dict(zip(replicated.column_names, replicated.columns))
    return pa.table(columns | updates | {"relative": relative_ids[member_idx]})


def _iter_tiles(
    sets: Sets, owners: np.ndarray, partners: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of owner and partner indices that cover each similar pair exactly once."""
    num_pairs = len(owners) * len(partners)
    if num_pairs > TILE_SIZE**2:
        pivots = np.random.default_rng(num_pairs).choice(
            owners, min(NUM_PIVOTS, len(owners)), replace=False
        )
        home_regions, _ = voronoi_regions(*sets[pivots].overlaps(sets[owners]), percent)
        _, partner_masks = voronoi_regions(
            *sets[pivots].overlaps(sets[partners]), percent
        )
        regions = [
            (owners[home_regions == i], partners[mask])
            for i, mask in enumerate(partner_masks)
        ]
        if (
            sum(len(left) * len(right) for left, right in regions)
            <= PROGRESS_THRESHOLD * num_pairs
        ):
            for region in regions:
                yield from _iter_tiles(sets, *region, percent)
            return
    for row in range(0, len(owners), TILE_SIZE):
        for column in range(0, len(partners), TILE_SIZE):
            yield owners[row : row + TILE_SIZE], partners[column : column + TILE_SIZE]


def _join_region(members: pa.Table, percent: int) -> pa.Table:
    members = members.sort_by("doc_id")
    doc_ids = members["doc_id"].to_numpy()
    copy_counts = members["copies"].to_numpy()
    sets = Sets.of(members["shingles"], only_shared=True)
    earlier_regions = Sets.of(members["earlier"])
    role_indices = (np.flatnonzero(members[role]) for role in ("owner", "partner"))
    labels = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for owners, partners in _iter_tiles(sets, *role_indices, percent):
        intersection, union = sets[owners].overlaps(sets[partners])
        linked = (100 * intersection >= percent * union) & (
            doc_ids[owners, None] != doc_ids[partners]
        )
        if linked.any():
            row_idx, col_idx = np.nonzero(linked)
            labels = _merge_components(labels, owners[row_idx], partners[col_idx])
            earlier_overlap, _ = earlier_regions[owners].overlaps(
                earlier_regions[partners]
            )
            n_links[owners] += (linked & (earlier_overlap == 0)) @ copy_counts[partners]
    result = pa.table(
        {"doc_id": doc_ids, "relative": doc_ids[labels], "n_links": n_links}
    )
    return result.filter((n_links > 0) | (doc_ids != doc_ids[labels]))


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each link, keeping the smallest label in each component."""
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
