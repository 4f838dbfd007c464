"""Tests for finding maximal repeats and removing their later occurrences."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    PASSAGE,
    create_docs_df,
    create_edge_case_docs,
    generate_overlapping_sequences,
)
from tests.support import values
from tillhouse.llm.interval_tree import DIVERSE, Suffix, maximal_groups
from tillhouse.llm.maximal_repeats import (
    WorkLimits,
    remove_repeats,
    find_repeat_occurrences,
)


def sequences_to_texts(sequences: dict[int, list[int]]) -> dict[int, str]:
    return {
        doc_id: "".join("abcé日 efgh"[n] for n in tokens)
        for doc_id, tokens in sequences.items()
    }


def summary(result: DataFrame) -> list[tuple]:
    return values(result.withColumn("removed", F.size("removed")))


def test_stack_scan_finds_maximal_repeats_in_word():
    word = b"mississippi"
    suffixes = sorted(
        Suffix(word[i:], i, False, 0, word[i - 1] if i else DIVERSE)
        for i in range(len(word))
    )
    actual = {
        suffixes[group.earliest].text[: group.length]: (
            suffixes[group.earliest].excerpt,
            sorted(suffixes[rank].excerpt for rank in group.ranks),
        )
        for group in maximal_groups(suffixes, 1)
    }
    assert actual == {
        b"i": (1, [1, 4, 7, 10]),
        b"issi": (1, [1, 4]),
        b"p": (8, [8, 9]),
        b"s": (2, [2, 3, 5, 6]),
    }


@pytest.mark.parametrize("min_length, letters", [(6, 2), (11, 9)])
def test_repeat_occurrences_match_brute_force(spark, min_length, letters):
    corpus = sequences_to_texts(
        generate_overlapping_sequences(min_length, 40, letters, 40)
    )
    result = find_repeat_occurrences(
        create_docs_df(spark, corpus), min_length, WorkLimits(branches=1000)
    )
    assert values(result) == brute_force.find_maximal_repeats(corpus, min_length)


def test_groups_all_occurrences_of_shared_passage(spark):
    corpus = {9: f"A{PASSAGE}1", 4: f"BB{PASSAGE}2", 7: f"{PASSAGE}3C{PASSAGE}"}
    size = len(PASSAGE)
    assert values(find_repeat_occurrences(create_docs_df(spark, corpus))) == [
        (doc_id, start, size, 4, 4, 2)
        for doc_id, start in [(4, 2), (7, 0), (7, size + 2), (9, 1)]
    ]


@pytest.mark.parametrize(
    "min_length, letters, bounds",
    [
        (100, 9, WorkLimits()),
        (100, 3, WorkLimits(branches=2, anchor_bytes=900)),
        (15, 2, WorkLimits(branches=1)),
    ],
)
def test_removal_matches_brute_force_across_work_limits(
    spark, min_length, letters, bounds
):
    corpus = sequences_to_texts(
        generate_overlapping_sequences(letters, 150, letters, 4 * min_length)
    )
    corpus |= {5000 + i: max(corpus.values(), key=len) for i in range(30)}
    result = remove_repeats(create_docs_df(spark, corpus), min_length, bounds)
    assert summary(result) == brute_force.remove_repeated_substrings(corpus, min_length)


def test_handles_edge_case_rows(spark):
    result = remove_repeats(create_edge_case_docs(spark, "anchors", "spans", "kept"))
    assert summary(result) == brute_force.remove_repeated_substrings(
        EDGE_CASE_CORPUS, 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_docs_df(spark, [])).count() == 0
