"""Benchmark decontamination. The questions and names are made up for the tests."""

import re
from unittest.mock import patch

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    PASSAGE,
    create_docs_df,
    create_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_templates,
)
from tillhouse.operators.frames import literal_frame

QUESTION_TEMPLATE = (
    "{0} buys {2} {3} of flour at the market and gives {4} of them to {1} on the way home. "
    "How many {3} of flour does {5} still have after meeting {6} there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Ben", 12, "pounds", 5, "Anna", "Ben"
)
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which river flows through the capital?"),
    (3, NUMERIC_TEXT),
    (4, "Yes no"),
]
CASES = {
    "verbatim": (f"Before. {ORIGINAL_QUESTION} After.", [1], False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", " \n"), [1], False),
    "lower case": (ORIGINAL_QUESTION.lower().replace(".", ""), [1], False),
    "title case": (ORIGINAL_QUESTION.title(), [1], False),
    "at the end of a long text": (f"{LONG_TEXT} {ORIGINAL_QUESTION}", [1], False),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[4:17]), [1], False),
    "twelve words": (" ".join(ORIGINAL_QUESTION.split()[4:16]), [], False),
    "other values": (
        QUESTION_TEMPLATE.format("Li", "Omar", "3.5", "kg", "two", "Li", "Omar"),
        [1],
        True,
    ),
    "roles change": (
        QUESTION_TEMPLATE.format("Li", "Omar", 7, "kg", 2, "Omar", "Li"),
        [],
        False,
    ),
    "names merge": (
        QUESTION_TEMPLATE.format("Li", "Li", 7, "kg", 2, "Li", "Li"),
        [],
        False,
    ),
    "wrong types": (
        QUESTION_TEMPLATE.format(1, 2, "Li", "Omar", "Bo", 1, 2),
        [],
        False,
    ),
    "short item": ("Quiz: which river flows through the capital", [2], False),
    "part of a short item": ("Which river flows through the town?", [], False),
    "same figures": (NUMERIC_TEXT, [3], False),
    "other figures": (" ".join(map(str, range(500, 540))), [], False),
    "vague item": ("Yes no", [], False),
    "two items": (f"{ORIGINAL_QUESTION} {NUMERIC_TEXT}", [1, 3], False),
}


def create_benchmark_df(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_classifies_cases_with_and_without_broadcast(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    docs = create_docs_df(spark, enumerate(text for text, _, _ in CASES.values()))
    result = find_contamination(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    actual = values(result, "doc_id", "contaminated", "item_ids", "reparameterised")
    assert {name: row[1:] for name, row in zip(CASES, actual, strict=True)} == {
        name: (bool(ids), ids, reparameterised)
        for name, (_, ids, reparameterised) in CASES.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_items_with_many_slots_but_not_numeric_tables(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    variants = {
        "Tom has 5 kg, Anna 3 kg and Ben 2 kg. How many kg in all?": (
            "Omar has 7 kg, Li 4 kg and Zoe 9 kg. How many kg in all?"
        ),
        "Find the mean of 1 2 3 4 5 6 7 8 9": "Find the mean of 9 8 7 6 5 4 3 2 1",
        "1 2 3 4 5 6 7 8: which number comes next?": "0 2 4 6 8 10 12 14: which number comes next?",
        "1 2 3 4 5 6 total 7 8 9 10 11 12": "21 22 23 24 25 26 total 27 28 29 30 31 32",
    }
    docs = create_docs_df(spark, enumerate(variants.values()))
    result = find_contamination(
        docs, create_benchmark_df(spark, list(enumerate(variants)))
    )
    assert values(result) == [
        (0, True, [0], 16, True),
        (1, True, [1], 13, True),
        (2, True, [2], 12, True),
        (3, False, [], 0, False),
    ]


def test_detects_partially_capitalised_copy(spark):
    format_item = "who played the lead role in the film about {} that won the {} in {} last {}".format
    texts = [
        format_item("Paris", "Oscar", "London", unit) for unit in ("year", "month")
    ]
    docs = create_docs_df(
        spark, enumerate([*texts, format_item("Rome", "Palm", "Cannes", "year")])
    )
    benchmark = create_benchmark_df(
        spark, [(1, format_item("paris", "oscar", "london", "year"))]
    )
    assert values(find_contamination(docs, benchmark)) == [
        (0, True, [1], 18, False),
        (1, True, [1], 18, True),
        (2, False, [], 0, False),
    ]


def test_classifies_edge_case_rows_independently(spark):
    docs = create_edge_case_docs(spark, "text_hash", "item_ids", "tokens")
    items = [(8, PASSAGE), (8, PASSAGE), (9, None), (9, ""), (None, "la " * 20)]
    benchmark = with_conflicting_columns(create_benchmark_df(spark, items), "doc_id")
    result = find_contamination(docs, benchmark)
    assert result.count() == docs.count()
    assert values(result.filter("contaminated"), "doc_id", "item_ids") == [
        *((doc_id, [8]) for doc_id in (None, -7, 5, 5, 6)),
        (2**62, []),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert values(decontaminated, "doc_id") == [1, 2, 3, 4, 6, 9, 10]


def test_empty_corpus_or_benchmark_yields_no_matches(spark):
    assert (
        find_contamination(
            create_docs_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result = find_contamination(
        create_docs_df(spark, {1: ORIGINAL_QUESTION}), create_benchmark_df(spark, [])
    )
    assert values(result) == [(1, False, [], 0, False)]


def test_templates_have_typed_slots_and_use_no_python_udfs(spark):
    templates = build_templates(create_docs_df(spark, {1: "Then Zoë ran 1,500.5 km"}))
    assert templates.first().codes[1::2] == [
        decontamination.NAME,
        decontamination.NUMBER,
    ]
    assert templates.first().codes[4] == decontamination.UNIT
    assert "Python" not in get_physical_plan(templates)


@pytest.mark.parametrize("lengths", [[20], [5, 6, 7, 20]])
def test_codegen_stays_within_jit_method_size_limit(spark, configure, capsys, lengths):
    configure("spark.sql.adaptive.enabled", "false")
    items = [
        (length, " ".join(ORIGINAL_QUESTION.split()[:length])) for length in lengths
    ]
    with patch.object(
        decontamination, "_alignments", wraps=decontamination._alignments
    ) as spy:
        find_contamination(
            create_docs_df(spark, {1: ORIGINAL_QUESTION}),
            create_benchmark_df(spark, items),
        )
    (matches,) = spy.call_args.args
    matches.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
