"""Cluster documents by Jaccard similarity of their word shingles, using an exact metric-space join.

Unrelated documents are all at distance 1 from each other, so random pivots cannot partition a
corpus. The initial pivots are therefore chosen by content. No step loses a link (a similar pair):

1. Prefix filtering: similar sets share many of their smallest hashes, so a set has no links if too
   few of its smallest hashes are shared with other sets.
2. Deduplication: identical candidate sets are merged. So are variants of one text, such as filled-in
   copies of a form: linked sets of equal size that differ only in shingles found in no other set.
   Every other set is equidistant from all of the variants.
3. Blocking: similar sets share one of their rarest shingles. The first document with such a shingle
   is a pivot, and its region contains every set in which that shingle is among the rarest.
4. Similarity join: regions are partitioned by further pivots and joined (see ``voronoi``), and the
   links are grouped into connected components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Texts,
    Words,
    run_offsets,
    iter_text_chunks,
    window_hashes,
)
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.corpus import (
    documents,
    checkpoint_phase,
    deduplicate_by_key,
    text_or_empty,
    join_doc_results,
)
from tillhouse.llm.shared_keys import rows_with_shared_key
from tillhouse.llm.voronoi import join_regions
from tillhouse.operators.joins import lookup_dimension

# Extend the shortest prefix in which similar sets must overlap by one hash per this many shingles.
EVIDENCE_DIVISOR = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard index (``percent``) for linking documents."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be 1 to 100 percent"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        return (self.percent * size + 99) // 100

    def evidence(self, size: int) -> int:
        """Return how many of a set's smallest hashes are guaranteed to occur in any similar set."""
        return min(1 + size // EVIDENCE_DIVISOR, self.least_overlap(size))


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    shingles_per_task: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    The component id is the smallest id in the connected component. Text is split on ASCII
    whitespace, and A to Z are lowercased. A text shorter than a shingle forms a single shingle.
    Shingles are compared by 64-bit hash. Pairs are never materialised, but counting links still
    compares all near-duplicates that are not variants of one text. Without ``count_links``, members
    of a very large group are compared with the rest only if they link to none of its central pivots.

    Texts that are null or have no words have no links. Rows with a null id are dropped, and
    duplicate ids are deduplicated to the text that sorts last. Other columns are ignored, and empty
    input returns no rows. Texts are never truncated, and the threshold is inclusive.
    """
    profiles = _build_document_profiles(documents(docs), similarity)
    candidates = profiles.filter("may_link")
    fingerprint_groups = checkpoint_phase(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    shingle_sets = checkpoint_phase(
        join_doc_results(candidates, fingerprint_groups).select(
            "doc_id", "copies", "shingles"
        )
    )
    signatures = checkpoint_phase(_compute_signatures(shingle_sets, similarity))
    signature_components = _join_by_signature(
        shingle_sets, signatures, similarity.percent, count_links, shingles_per_task
    )

    group_signatures = join_doc_results(
        fingerprint_groups, signatures.select("doc_id", "outline"), "left"
    )
    group_components = lookup_dimension(
        group_signatures, signature_components, "outline", row_id="doc_id"
    ).select(
        "fingerprint",
        F.coalesce("root", "doc_id").alias("root"),
        F.coalesce("links", F.col("copies") - 1).alias("links"),
    )
    doc_fingerprints = profiles.select("doc_id", "n_shingles", "fingerprint")
    result = lookup_dimension(
        doc_fingerprints,
        checkpoint_phase(group_components),
        "fingerprint",
        row_id="doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similarity_components`` component.

    All columns are preserved. If that id has several rows, keep the one whose text sorts last,
    breaking ties by the JSON representation that sorts last.
    """
    components = find_similarity_components(docs, similarity, count_links=False)
    duplicate_ids = checkpoint_phase(
        components.filter("doc_id > component_id").select("doc_id")
    )
    preferred_row = F.max_by(
        F.struct("*"), F.struct(text_or_empty(), F.to_json(F.struct("*")))
    )
    docs = deduplicate_by_key(docs, "doc_id", preferred_row)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def compute_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of(texts, fold_case=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            doc_shingles = shingles[start : end - width + 1]
        else:
            doc_shingles = window_hashes(word_hashes[start:end], end - start)
        sorted_shingles = np.sort(doc_shingles.view(np.int64))
        shingle_sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
    return shingle_sets


def _build_document_profiles(
    corpus: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's shingle count and fingerprint, plus shingles for link candidates."""
    shared_hashes = rows_with_shared_key(
        corpus,
        partial(_extract_smallest_hashes, similarity=similarity),
        "hash long, doc_id long",
        ["hash"],
    )
    shared_counts = checkpoint_phase(
        shared_hashes.groupBy("doc_id").agg(F.count("*").alias("shared"))
    )
    return checkpoint_phase(
        join_doc_results(corpus, shared_counts, "left").mapInArrow(
            partial(_profile_batches, similarity=similarity),
            "doc_id long, n_shingles long, fingerprint binary, may_link boolean, "
            "shingles array<long>",
        )
    )


def _extract_smallest_hashes(
    texts: Texts, similarity: SimilarityConfig
) -> pa.RecordBatch:
    prefixes = [
        hashes[
            : len(hashes)
            - similarity.least_overlap(len(hashes))
            + similarity.evidence(len(hashes))
        ]
        for hashes in compute_shingle_sets(texts, similarity.words)
    ]
    doc_ids = np.repeat(texts.doc_ids, [len(hashes) for hashes in prefixes])
    return pa.record_batch({"hash": np.concatenate(prefixes), "doc_id": doc_ids})


def _profile_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches):
        shingle_sets = compute_shingle_sets(texts, similarity.words)
        candidate_mask = [
            n_shared is not None
            and n_shared >= similarity.evidence(similarity.least_overlap(len(hashes)))
            for hashes, n_shared in zip(shingle_sets, texts.rows["shared"].to_pylist())
        ]
        shingles = [
            hashes if is_candidate else None
            for hashes, is_candidate in zip(shingle_sets, candidate_mask)
        ]
        yield pa.record_batch(
            {
                "doc_id": texts.doc_ids,
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "fingerprint": [
                    blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets
                ],
                "may_link": candidate_mask,
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
            }
        )


def _compute_signatures(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each set's initial pivots (``regions``) and the signature (``outline``) variants share.

    Shingles are ordered by ascending frequency. In two linked sets, the first shared shingle must
    be followed by enough others to reach the required overlap, so the most frequent shingles never
    assign a set to a region.
    """
    shingles = shingle_sets.withColumn("size", F.size("shingles").cast("long")).select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), F.min("doc_id").alias("region"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("region")
    )
    size, overlap = F.col("size"), F.sum("count")
    is_rare = 100 * F.col("remaining") >= similarity.percent * size
    variants_are_similar = 100 * overlap >= similarity.percent * (2 * size - overlap)
    signature_parts = (
        size,
        F.bit_xor("high"),
        F.bit_xor("low"),
        F.when(~variants_are_similar, F.col("doc_id")),
    )
    signatures = (
        shingles.join(checkpoint_phase(shared_shingles), "shingle")
        .groupBy("doc_id", "size", "frequency", "region")
        .agg(
            F.count("*").alias("count"),
            F.bit_xor("shingle").alias("high"),
            F.bit_xor(F.xxhash64("shingle")).alias("low"),
        )
        .withColumn("remaining", overlap.over(frequency_window))
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_set(F.when(is_rare, F.col("region")))).alias(
                "regions"
            ),
            F.concat_ws(":", *signature_parts).alias("outline"),
        )
        .filter(F.size("regions") > 0)
    )
    return join_doc_results(
        signatures.drop("size"), shingle_sets.select("doc_id", "copies")
    )


def _join_by_signature(
    shingle_sets: DataFrame,
    signatures: DataFrame,
    percent: int,
    count_links: bool,
    shingles_per_task: int,
) -> DataFrame:
    """Join one representative set per signature and return each signature's ``root`` and ``links``."""
    representatives = checkpoint_phase(
        signatures.groupBy("outline").agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("copies"),
            F.min("regions").alias("regions"),
        )
    )
    region_assignments = representatives.select(
        "*", F.posexplode("regions").alias("place", "region")
    ).select(
        "doc_id",
        "copies",
        "region",
        F.slice("regions", 1, F.col("place")).alias("earlier"),
    )
    members = join_doc_results(shingle_sets.drop("copies"), region_assignments)
    links = join_regions(members, percent, count_links, shingles_per_task)
    roots = find_connected_components(links.select("doc_id", "relative")).toDF(
        "doc_id", "root"
    )
    return checkpoint_phase(
        representatives.join(roots, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("others")),
            "doc_id",
            "left",
        )
        .select(
            "outline",
            F.coalesce("root", "doc_id").alias("root"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
