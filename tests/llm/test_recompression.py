"""Removal of repeated passages of words."""

from itertools import cycle

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    PASSAGE,
    create_docs_df,
    create_edge_case_docs,
    generate_overlapping_sequences,
)
from tests.support import values
from tillhouse.llm.arrays import combine
from tillhouse.llm.recompression import interior_symbols, remove_repeated_passages


@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
@pytest.mark.parametrize("window", [6, 35, 70])
def test_identical_windows_share_interior_symbol_regardless_of_context(
    vocabulary, window
):
    tokens = sum(
        generate_overlapping_sequences(1, 300, vocabulary, 3 * window).values(), []
    )
    symbol_ids, starts = interior_symbols(
        combine(np.array(tokens, np.uint64), 7), window
    )
    symbol_by_window = {}
    for offset, symbol in enumerate(zip(symbol_ids, starts - np.arange(len(starts)))):
        assert (
            symbol_by_window.setdefault(tuple(tokens[offset : offset + window]), symbol)
            == symbol
        )
    assert len(symbol_by_window) < len(symbol_ids)


def test_few_interior_symbols_cover_all_windows():
    _, starts = interior_symbols(combine(np.arange(20_000, dtype=np.uint64), 7), 35)
    assert len(set(starts)) < 20_000 / 8


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (12, 3), (35, 500)])
def test_passage_removal_matches_brute_force(spark, window, vocabulary):
    separators = cycle((" ", "\n", " \t "))
    corpus = {
        doc_id: "".join(f"é{token}{next(separators)}" for token in tokens)
        for doc_id, tokens in generate_overlapping_sequences(
            window, 120, vocabulary, 90
        ).items()
    }
    result = remove_repeated_passages(create_docs_df(spark, corpus), window)
    assert values(result) == brute_force.without_repeated_passages(corpus, window)


def test_removal_requires_full_window_within_one_document(spark):
    words = PASSAGE.split()
    texts = [words[:35], ["a", *words[:35], "b"], words[:34], words[34:], words[20:54]]
    docs_df = create_docs_df(spark, enumerate(map(" ".join, texts)))
    removed_counts = values(remove_repeated_passages(docs_df), "doc_id", "n_removed")
    assert removed_counts == [(0, 35), (1, 35), (2, 0), (3, 0), (4, 0)]


def test_handles_edge_case_rows(spark):
    result = remove_repeated_passages(
        create_edge_case_docs(spark, "stretches", "windows", "n_words")
    )
    assert values(result) == brute_force.without_repeated_passages(EDGE_CASE_CORPUS, 35)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).count() == 0
