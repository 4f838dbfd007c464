"""Tests for the Jaccard similarity join, Voronoi partitioning and connected components."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_CORPUS,
    create_docs_df,
    replace_random_words,
    create_edge_case_docs,
    generate_overlapping_sequences,
)
from tests.support import values
from tillhouse.llm import jaccard
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_components,
)
from tillhouse.llm.voronoi import Sets, voronoi_regions
from tillhouse.operators.frames import literal_frame


def generate_near_duplicates(seed: int, count: int) -> dict[int, str]:
    """Generate near-duplicates by copying earlier texts with up to two word substitutions."""
    rng = random.Random(seed)
    texts = [[f"f{cluster}w{pos}" for pos in range(70)] for cluster in range(4)]
    while len(texts) < count:
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(3)))
    return dict(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize("shingles_per_task", [1 << 20, 9000])
def test_components_and_link_counts_match_brute_force(spark, shingles_per_task):
    corpus = generate_near_duplicates(1, 700)
    result = find_similarity_components(
        create_docs_df(spark, corpus), SimilarityConfig(4, 85), True, shingles_per_task
    )
    assert values(result) == brute_force.find_similarity_clusters(corpus, 4, 85)


def test_oversized_region_is_subdivided_within_task(spark):
    rng = random.Random(2)
    base_sets = [rng.sample(range(150), 40) for _ in range(12)]
    corpus = {
        i: " ".join(map(str, rng.sample(rng.choice(base_sets), 38)))
        for i in range(1500)
    }
    result = find_similarity_components(
        create_docs_df(spark, corpus), SimilarityConfig(1, 93)
    )
    assert values(result) == brute_force.find_similarity_clusters(corpus, 1, 93)


def test_skipping_already_connected_pairs_preserves_components(spark):
    corpus = generate_near_duplicates(3, 500)
    result = find_similarity_components(
        create_docs_df(spark, corpus), count_links=False, shingles_per_task=9000
    )
    assert values(result) == [
        row[:3] for row in brute_force.find_similarity_clusters(corpus, 5, 80)
    ]


def test_collapses_template_variants_before_join_without_losing_links(spark, configure):
    configure("spark.tillhouse.hot_key_rows", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def make_variant(prefix: str, doc_id: int, num_fields: int) -> str:
        return " ".join(
            f"{prefix}{i}-{doc_id}" if i < num_fields else f"{prefix}{i}"
            for i in range(40)
        )

    corpus = {
        doc_id: make_variant("a", doc_id % 450, 1 + doc_id % 3) for doc_id in range(600)
    }
    corpus |= dict.fromkeys(range(700, 900), corpus[7])
    # These also share templates but fall below the threshold. Only document 606 connects three.
    corpus |= {
        doc_id: make_variant("bc"[doc_id % 2], doc_id, 5) for doc_id in range(600, 606)
    }
    corpus[606] = " ".join(make_variant("b", 0, 0).split()[5:])
    with patch.object(jaccard, "join_regions", wraps=jaccard.join_regions) as spy:
        result = find_similarity_components(
            create_docs_df(spark, corpus), SimilarityConfig(1, 85)
        )
    assert values(result) == brute_force.find_similarity_clusters(corpus, 1, 85)
    assert len(set(values(spy.call_args.args[0], "doc_id"))) <= 10


def test_short_and_repetitive_texts_match_brute_force(spark):
    corpus = {
        doc_id: " ".join(("a", "A", "É", "é", "b")[token] for token in tokens)
        for doc_id, tokens in generate_overlapping_sequences(4, 300, 5, 8).items()
    }
    result = find_similarity_components(
        create_docs_df(spark, corpus), SimilarityConfig(4, 60)
    )
    assert values(result) == brute_force.find_similarity_clusters(corpus, 4, 60)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(20)]
    corpus = {1: " ".join(words), 2: " ".join(words[:17]), 3: " ".join(words[4:])}
    corpus |= {4: LONG_TEXT, 5: LONG_TEXT[:400_000], 6: LONG_TEXT[5000:]}
    result = find_similarity_components(
        create_docs_df(spark, corpus), SimilarityConfig(1, 85)
    )
    assert dict(values(result, "doc_id", "component_id")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 4,
    }


def test_handles_edge_case_rows(spark):
    result = find_similarity_components(
        create_edge_case_docs(spark, "shingles", "component_id")
    )
    assert values(result) == brute_force.find_similarity_clusters(
        EDGE_CASE_CORPUS, 5, 80
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = create_edge_case_docs(spark, "component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [-7, 1, 2, 3, 4, 5, 9, 2**62]


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(create_docs_df(spark, [])).count() == 0


def test_voronoi_regions_cover_all_similar_pairs_and_prune_most_candidates():
    elements = [np.arange(start, start + 40) for start in range(400)]
    sets = Sets(elements, np.full(400, 40))
    region_ids, candidate_mask = voronoi_regions(
        *sets[np.arange(0, 400, 50)].overlaps(sets), 85
    )
    intersection, union = sets.overlaps(sets)
    left_indices, right_indices = np.nonzero(100 * intersection >= 85 * union)
    assert candidate_mask[region_ids[left_indices], right_indices].all()
    assert candidate_mask[region_ids].mean() < 0.3


def test_long_chain_and_high_degree_node_converge_to_min_id(spark, configure):
    configure("spark.tillhouse.hot_key_rows", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 400)),
        (500, 500),
    ]
    roots = dict(
        values(find_connected_components(literal_frame(spark, edges, "a long, b long")))
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
