"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, create_docs_df, with_conflicting_columns
from tests.support import records, values
from tillhouse.llm.pii import redact, train_detector
from tillhouse.llm.pii_candidates import find_strict_spans, passes_luhn
from tillhouse.llm.pii_examples import generate_synthetic_examples

# Unoptimised reference regexes for the strict PII formats.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@..-+ (é01",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "a@b.c",
    "4111 1111 1111 1111",
    "+49",
]
EXPECTED_REDACTIONS = {
    "😀 ann@example.com, 192.0.2.1!": "😀 <EMAIL>, <IP>!",
    "pay 4111-1111-1111-1111 or call +1 (202) 555-0143.": "pay <CARD> or call <PHONE>.",
    "ring (202) 555-0143 today": "ring <PHONE> today",
    "Phone: 2025550143": "Phone: <PHONE>",
    "write to ann [at] example [dot] com soon": "write to <EMAIL> soon",
    "mine is 078-05-1120 and": "mine is <SSN> and",
    "IBAN DE89 3704 0044 0532 0130 00 it is": "IBAN <IBAN> it is",
    "use password=9f2c41d07be3a6c85d1 there": "use password=<SECRET> there",
    'TOKEN = "9F2C41D07BE3A6C85D19F2C41D07BE3A6C85D1AB"!': 'TOKEN = "<SECRET>"!',
    "so +1 (202) 555-0143 4111111111111111 then": "so <PHONE> <CARD> then",
    "root@192.0.2.1 overlaps": "<EMAIL> overlaps",
}
NON_PII_TEXTS = [
    "Your order 2025550143 was sent on 2024-03-15 at 12:30:05.",
    "See commit 9f2c41d07be3a6c85d19f2c41d07be3a6c85d1ab of version 3.11.",
    "From 1990-2004 it grew to 1.250.000 people, under CC BY-NC 4.0.",
    "Note: nothing is hidden at 999.1.2.3 or in 1234567890123456.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert list(find_strict_spans(text)) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_only_one_check_digit_passes_luhn():
    assert [digit for digit in range(10) if passes_luhn(f"7992739871{digit}")] == [3]


def test_high_precision_and_recall_on_holdout_set(spark, detector):
    holdout = generate_synthetic_examples(spark, 1000, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    rows = records(redact(holdout, detector))
    predicted, expected = (
        {
            (i, s["kind"], s["start"], s["end"])
            for i, row in enumerate(rows)
            for s in row[column]
        }
        for column in ("spans", "truth")
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_similar_non_pii(spark, detector):
    cases = EXPECTED_REDACTIONS | {text: text for text in NON_PII_TEXTS}
    result = redact(create_docs_df(spark, enumerate(cases)), detector)
    assert values(result, "doc_id", "text") == list(enumerate(cases.values()))
    spans = result.filter("doc_id = 0").first().spans
    assert [span[:4] for span in spans] == [
        ("email", 2, 17, True),
        ("ip", 19, 28, True),
    ]


def test_redacts_each_pii_value_in_numeric_sequence(spark, detector):
    # Synthetic card and phone numbers.
    cards = "4111 1111 1111 1111 5500 0000 0000 0004 4012 8888 8888 1881"
    non_pii_numbers = [
        " ".join(map(str, range(start, start + 60))) for start in (1, 100, 1990)
    ]
    cases = {
        cards: "<CARD> <CARD> <CARD>",
        " ".join([cards] * 20): " ".join(["<CARD>"] * 60),
        "17 4111 1111 1111 1111 12/27": "17 <CARD> 12/27",
        "2024 4111 1111 1111 1111. 12 more": "2024 <CARD>. 12 more",
        "01 99 00 12 34 06 39 98 56 78 02 61 91 43 21": "<PHONE> <PHONE> <PHONE>",
        "020 7946 0018 020 7946 0321 020 7946 0654": "<PHONE> <PHONE> <PHONE>",
        "(202) 555-0143 (202) 555-0144 (202) 555-0145": "<PHONE> <PHONE> <PHONE>",
        "Phone: 202 555 0143 202 555 0144 202 555 0145": "Phone: <PHONE> <PHONE> <PHONE>",
        "7 (202) 555-0143 3782 822463 10005 12/27": "7 <PHONE> <CARD> 12/27",
    } | {text: text for text in non_pii_numbers}
    result = redact(create_docs_df(spark, enumerate(cases)), detector)
    assert values(result, "doc_id", "text") == list(enumerate(cases.values()))


def test_handles_edge_case_rows(spark, detector):
    clean_rows = [(1, None), (2, ""), (3, "7" * 200_000), (4, "a" * 200_000 + "@")]
    rows = [
        (None, "a@b.cd"),
        *clean_rows,
        (5, "a@b.cd"),
        (5, "a@b.cd"),
        (6, f"{LONG_TEXT} a@b.cd"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "spans", "candidate")
    expected = [
        (doc_id, text and text.replace("a@b.cd", "<EMAIL>")) for doc_id, text in rows
    ]
    assert values(redact(docs, detector), "doc_id", "text") == expected
    redacted_without_spans = redact(docs, detector, spans=None)
    assert redacted_without_spans.columns == docs.columns
    assert set(values(redacted_without_spans, "spans")) == {"extra"}


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark, detector):
    assert redact(create_docs_df(spark, []), detector).count() == 0
    with pytest.raises(ValueError, match="too few"):
        train_detector(generate_synthetic_examples(spark, 10).limit(0))
