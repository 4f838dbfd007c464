"""Synthetic edge-case and malformed rows, generated by varying one field at a time."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from tests.samples import (
    NEXT_MORNING,
    DEFAULT_ROWS,
    SourceFolder,
    make_feed_line,
    make_progress_details,
)
from tests.support import utc
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS

FIRST_ID = 9_999_990
EDGE_CASE_TIMESTAMPS = [
    utc("1969-12-31T23:59:59.5"),
    utc("2023-12-31T23:59:59.999999"),
    utc("2024-01-01T00:00"),
    utc("2025-01-01T00:00"),
    utc("2025-01-01T06:00:01"),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "2024-06-01T01:30:00+03:00",
    "2024-06-01T23:59:59.999999-05:30",
    "1969-12-31T23:59:59.5Z",
    "2024-02-30T12:00:00Z",
    "2024-06-01T25:00:00Z",
    "2024-06-01T12:00:00+99:00",
    "yesterday",
]
EDGE_CASE_DATE_STRINGS = [
    "2023-12-31",
    "2024-02-29",
    "2025-01-02",
    "2099-01-01",
    "2023-02-29",
    "2024",
    "soon",
]


def _edge_case_values(default: object) -> list:
    if isinstance(default, bool):
        return [None, False]
    if isinstance(default, int):
        return [None, 0, -1, 10_000, FIRST_ID + 12]
    if isinstance(default, float):
        return [None, 0.0, -0.35, 0.01, 2.05, 123_456_789.99]
    if isinstance(default, datetime):
        return [None, *EDGE_CASE_TIMESTAMPS]
    if default.startswith("2024-"):
        return [
            None,
            *(
                EDGE_CASE_TIMESTAMP_STRINGS
                if "T" in default
                else EDGE_CASE_DATE_STRINGS
            ),
        ]
    return [
        None,
        "",
        "  ",
        f" {default.swapcase()}  ",
        f"{default} ",
        "Ää متجر, $1 \\ {product}",
    ]


def _generate_row_variants(source: str) -> Iterator[dict]:
    """Yield single-field overrides of the default row for every field except the first."""
    for field, default in list(DEFAULT_ROWS[source].items())[1:]:
        for value in _edge_case_values(default):
            yield {field: value}


def _add_table_rows(sources: SourceFolder, table: str) -> None:
    """Add each row variant three times: with a unique key, a duplicate key and a null key."""
    (key,) = DATABASE_TABLES[table].key
    variants = list(enumerate(_generate_row_variants(table)))
    sources.add(
        table,
        *({key: FIRST_ID + index} | variant for index, variant in variants),
        *({key: -1 - index // 3} | variant for index, variant in variants),
        *({key: None} | variant for _, variant in variants),
    )


def _malformed_lines(feed: str) -> Iterator[str]:
    line = make_feed_line(feed)
    if FEEDS[feed].format == "csv":
        invalid_values = ["n/a", "1.5", "NaN", 2**31, 2**63]
        yield from (line + ",surplus", line + ",", line.rsplit(",", 1)[0], "no commas")
    else:
        invalid_values = ["1", 1.5, True, 2**31, [1], {"a": "b"}]
        yield from (
            line[:-1],
            line[: len(line) // 2],
            f"[{line}]",
            line + " junk",
            "null",
            "{}",
        )
        yield make_feed_line(feed, unknown=7, _broken="no")
    for field in FEEDS[feed].fields:
        yield from (make_feed_line(feed, **{field: value}) for value in invalid_values)


def _add_feed_lines(sources: SourceFolder, feed: str) -> None:
    key = {"ad_spend": "campaign_name", "exchange_rates": "source"}.get(
        feed, FEEDS[feed].key[0]
    )
    first_field, default = next(iter(DEFAULT_ROWS[feed].items()))
    variants = [
        *_generate_row_variants(feed),
        *({first_field: value} for value in _edge_case_values(default)),
    ]
    lines = [
        {key: str(FIRST_ID + index)} | variant for index, variant in enumerate(variants)
    ]
    corrections = [{key: line[key]} for line in lines]
    sources.deliver(feed, *corrections[::2], at=NEXT_MORNING + timedelta(days=40))
    sources.deliver(feed, *lines, *_malformed_lines(feed), *corrections[1::2])


def _add_clicks(sources: SourceFolder) -> None:
    non_null_fields = {"year", "month", "day", "received_at"}
    variants = [
        variant
        for variant in _generate_row_variants("clickstream")
        if non_null_fields.isdisjoint(variant)
    ]
    events = [
        {"event_id": f" odd-{index}", "session_id": f"odd-{index // 3}"} | variant
        for index, variant in enumerate(variants)
    ]
    sources.add("clickstream", *events, *events[::2], {"event_id": "odd-0"})


def _add_flow_events(sources: SourceFolder) -> None:
    metrics = {
        "name": "odd",
        "dataset": "odd",
        "passed_records": 2**31 - 1,
        "failed_records": 7,
    }
    partial_metrics = [
        {name: metrics[name] for name in metrics if name != missing}
        for missing in metrics
    ]
    payload = make_progress_details(metrics, metrics, *partial_metrics)
    details = [
        payload,
        payload[:-1],
        payload[:-30],
        make_progress_details(),
        "{}",
        "[]",
        "",
        None,
    ]
    sources.add(
        "flow_events",
        *(
            {"event_id": FIRST_ID + index, "details": text}
            for index, text in enumerate(details)
        ),
    )


def add_edge_case_rows(sources: SourceFolder) -> None:
    """Add nulls, padding, ties, extreme values, duplicates and malformed lines to every source."""
    for table in DATABASE_TABLES:
        _add_table_rows(sources, table)
    for feed in FEEDS:
        if feed != "clickstream":
            _add_feed_lines(sources, feed)
    _add_clicks(sources)
    _add_flow_events(sources)
