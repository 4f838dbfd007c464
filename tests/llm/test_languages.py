"""Tests for language identification."""

from collections import Counter

import pytest

from tests.llm.corpora import create_docs_df, with_conflicting_columns
from tests.support import values
from tillhouse.llm.languages import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tillhouse.operators.frames import literal_frame

SAMPLES = [
    (
        "en",
        "The weather was nice, so they walked through the town and thought of nothing.",
    ),
    ("en", "Where there is a will there is a way, and what is done is done."),
    (
        "de",
        "Das Wetter war schön, also gingen sie durch die Stadt und dachten an nichts.",
    ),
    (
        "de",
        "Wo ein Wille ist, da ist auch ein Weg, und was geschehen ist, ist geschehen.",
    ),
]


def create_labelled_df(spark, rows):
    return literal_frame(spark, rows, "lang string, text string")


def reference_ngram_profile(text: str, size: int) -> list[str]:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    counts = Counter(
        f" {word} "[start : start + length]
        for word in words
        for length in (1, 2, 3)
        for start in range(len(word) + 3 - length)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def reference_nearest_language(
    text: str, size: int, profile_size: int
) -> tuple[str, float]:
    doc_profile = reference_ngram_profile(text, size)
    distances = {}
    for lang in ("de", "en"):
        lang_profile = reference_ngram_profile(
            " ".join(t for label, t in SAMPLES if label == lang), profile_size
        )
        distances[lang] = sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else profile_size
            )
            for rank, ngram in enumerate(doc_profile)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (profile_size * len(doc_profile))
    )


def test_scores_match_reference_out_of_place_distance(spark):
    long_text = "the way " * 9000 + "schön gingen sie durch die Stadt " * 20_000
    texts = ["They went there", "GESCHEHEN, nichts!", "a", "日本語 1x2y", long_text]
    profiles = learn_profiles(create_labelled_df(spark, SAMPLES), size=120)
    result = identify_languages(
        create_docs_df(spark, enumerate(texts)), profiles, size=50
    )
    actual = values(result, "doc_id", "lang_pred", "score")
    assert [row[1:] for row in actual] == [
        reference_nearest_language(text, 50, 120) for text in texts
    ]
    assert actual[-1][1] == "de"


def test_handles_edge_case_rows(spark):
    training_rows = [*SAMPLES, *SAMPLES, (None, "zzz"), ("fr", None), ("es", "123")]
    profiles = learn_profiles(
        with_conflicting_columns(create_labelled_df(spark, training_rows), "gram")
    )
    assert profiles.languages == ["de", "en"]
    rows = [
        (None, "the way"),
        (1, None),
        (2, ""),
        (3, "1 ½ !"),
        (4, "жук"),
        (5, "the"),
        (5, "the"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "score", "lang_pred")
    actual = values(identify_languages(docs, profiles), "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == ["en", "und", "und", "und", "de", "en", "en"]
    assert [row[2] for row in actual[1:5]] == [0, 0, 0, 0]
    filtered = keep_known_languages(docs, profiles)
    assert values(filtered, "doc_id", "score") == [
        (None, "extra"),
        (5, "extra"),
        (5, "extra"),
    ]


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    profiles = learn_profiles(create_labelled_df(spark, []))
    docs = create_docs_df(spark, {1: "the way", 2: "42"})
    assert values(identify_languages(docs, profiles), "lang_pred") == ["und", "und"]
    assert values(keep_known_languages(docs, profiles), "doc_id") == [1]
    assert identify_languages(create_docs_df(spark, []), profiles).count() == 0


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        learn_profiles(create_labelled_df(spark, SAMPLES), size=10, max_languages=1)
