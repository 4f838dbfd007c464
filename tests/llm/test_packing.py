"""Tests for packing documents into sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_CORPUS, create_docs_df, create_edge_case_docs
from tests.support import records, values
from tillhouse.llm.packing import first_fit_decreasing, pack_sequences
from tillhouse.llm.tokenizing import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
PAD_ID = 50256


def pack_docs(docs, **options):
    return pack_sequences(
        docs, tokenizer_file(TOKENIZER), end_id=0, pad_id=PAD_ID, **options
    )


def unpack_sequences(
    sequences: list[dict], capacity: int, pad: int = PAD_ID
) -> dict[int, list[int]]:
    """Validate the packed sequences and reconstruct each document's token ids."""
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    pieces = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            piece_tokens = token_ids[piece["offset"] : offset]
            pieces.append(
                (piece["doc_id"], piece["start"], piece["doc_tokens"], piece_tokens)
            )
        assert offset == sequence["n_tokens"] <= capacity
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [pad] * (capacity - offset)
        )
    tokens_by_doc = defaultdict(list)
    for doc_id, start, _, token_ids in sorted(pieces):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += token_ids
    assert all(total == len(tokens_by_doc[doc_id]) for doc_id, _, total, _ in pieces)
    return tokens_by_doc


@pytest.mark.parametrize("count", [0, 1, 2, 64, 65, 500])
def test_first_fit_decreasing_matches_linear_scan(count):
    sizes = random.Random(count).choices(range(1, 51), k=count)
    bins = []
    for item in sorted(range(count), key=lambda item: (-sizes[item], item)):
        candidate_bins = [
            b for b in bins if sum(sizes[i] for i in b) + sizes[item] <= 50
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            bins.append([item])
    assert first_fit_decreasing(sizes, 50) == bins


def test_packs_each_edge_case_token_exactly_once(spark):
    sequences = records(
        pack_docs(create_edge_case_docs(spark, "ids", "pieces", "sequence_id"))
    )
    assert unpack_sequences(sequences, 1024) == brute_force.tokenize_corpus(
        EDGE_CASE_CORPUS, TOKENIZER, 0
    )


def test_multi_group_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    corpus = {doc_id: " word" * int(rng.expovariate(1 / 80)) for doc_id in range(2000)}
    docs = create_docs_df(spark, corpus)
    options = {"capacity": 128, "text_per_group": 70_000}
    sequences = records(pack_docs(docs, **options))
    assert unpack_sequences(sequences, 128) == brute_force.tokenize_corpus(
        corpus, TOKENIZER, 0
    )
    assert len({sequence["sequence_id"] >> 32 for sequence in sequences}) > 10
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.98 * 128 * len(
        sequences
    )
    repacked = values(pack_docs(docs.repartition(3), **options), "sequence_id", "ids")
    assert repacked == sorted(
        (sequence["sequence_id"], sequence["ids"]) for sequence in sequences
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_docs(create_docs_df(spark, [])).count() == 0
