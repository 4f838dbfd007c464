"""URL rules and the URL model. All addresses are made up for the tests."""

import random

from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, values
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tillhouse.operators.frames import literal_frame

NEUTRAL_MODEL = UrlModel([0.0], 0.0)
CASES = {
    "https://WWW.Example.NET/en/a?x=/de/#y": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://a.net?b=/": ("a.net", "", None, ALLOW),
    "http://internet/": ("internet", "/", None, ALLOW),
    "http://example.com/de": ("example.com", "/de", None, ALLOW),
    "http://É.example.com/de/\nx://y": (
        "É.example.com",
        "/de/\nx://y",
        "example.com/de/",
        BLOCK,
    ),
    "a.org/fr/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_urls_df(spark, rows):
    return literal_frame(spark, list(rows), "url string, verdict string")


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate URLs, labelled ``BLOCK`` if the host or path contains a blocked keyword."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "news", "garden", "school"])
        path = rng.choice(["jackpot", "recipes", "sports", "about"])
        prefix = "".join(rng.choices("abcdefghij", k=5))
        url = f"https://{prefix}{host}.example/{path}/{rng.randrange(10**5)}"
        rows.append((url, BLOCK if host == "casino" or path == "jackpot" else ALLOW))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    result = classify_urls(
        create_urls_df(spark, ((url, None) for url in CASES)), NEUTRAL_MODEL, URL_RULES
    )
    actual = values(result, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in actual} == CASES


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [UrlRule(BLOCK, "org", "/a/"), UrlRule(ALLOW, "b.org")]
    result = classify_urls(
        create_urls_df(spark, [("x://b.org/a/", None)]), NEUTRAL_MODEL, rules
    )
    assert values(result, "rule", "verdict") == [("org/a/", BLOCK)]


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffle(spark):
    model = train_url_model(
        create_urls_df(spark, generate_labelled_urls(1, 900)), max_examples=600
    )
    test_rows = generate_labelled_urls(2, 400)
    result = classify_urls(create_urls_df(spark, test_rows).coalesce(1), model)
    assert len(set(values(result, "url", "verdict")) & set(test_rows)) > 0.98 * len(
        test_rows
    )
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Arrow", "Exchange", "UDF")
    )


def test_handles_edge_case_rows(spark):
    long_url = "http://a.example/" + "path/" * 40_000
    rows = [
        (None, BLOCK),
        (long_url, BLOCK),
        (long_url, BLOCK),
        ("x://b", None),
        ("x://c", "?"),
    ]
    pages_df = with_conflicting_columns(
        create_urls_df(spark, rows), "host", "grams", "label", "features"
    )
    result = classify_urls(pages_df, train_url_model(pages_df))
    assert [round(prob, 6) for prob in values(result, "block_probability")] == [
        0.666667
    ] * 5
    assert values(result, "host") == ["", "a.example", "a.example", "b", "c"]


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    assert train_url_model(create_urls_df(spark, [])) == NEUTRAL_MODEL
    assert classify_urls(create_urls_df(spark, []), NEUTRAL_MODEL).count() == 0
