"""Test parsing of synthetic malformed lines against pure-Python reference parsers."""

import csv
import json
import random

from tests.samples import NOON
from tests.support import values
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.landing import LINE_SCHEMA
from tillhouse.sources.lines import parse_lines
from tillhouse.sources.schemas import Feed

FIELDS = "id string, count int, note string"
UNPARSEABLE_ROW = (None, None, None, True)


def _parse_lines(spark, file_format, lines):
    """Parse lines with Spark and map each to its three fields and a malformed flag."""
    rows = [
        (line_id, "test", "test/drop", NOON, line) for line_id, line in enumerate(lines)
    ]
    parsed_df = parse_lines(
        literal_frame(spark, rows, LINE_SCHEMA), Feed(file_format, ("id",), FIELDS)
    )
    result = parsed_df.selectExpr(
        "_line_id", "id", "count", "note", "_rescued_data IS NOT NULL"
    )
    return {lines[row[0]]: row[1:] for row in values(result)}


def _read_json(line):
    try:
        document = json.loads(line)
    except ValueError:
        return UNPARSEABLE_ROW
    if not isinstance(document, dict):
        return UNPARSEABLE_ROW
    raw_values = [document.get(name) for name in ("id", "count", "note")]
    value_type_pairs = zip(raw_values, (str, int, str), strict=True)
    valid_values = [
        value if type(value) is dtype else None for value, dtype in value_type_pairs
    ]
    return (*valid_values, valid_values != raw_values)


def _read_csv(line):
    raw_values = [field or None for field in next(csv.reader([line]))]
    key, count, note = [*raw_values, None, None, None][:3]
    is_number = count is not None and count.isdigit()
    is_malformed = len(raw_values) != 3 or (count is not None and not is_number)
    return (key, int(count) if is_number else None, note, is_malformed)


def test_truncated_or_corrupted_json_matches_reference_parser(spark):
    originals = [
        '{"id":"a}","count":12,"extra":{"id":[3]},"note":"say \\"x\\": 1}"}',
        '{"id":7,"count":"many","extra":{},"note":"\\u00e9}"}',
        '{"id":"a","count":12,"note":"b\\nc"}',
    ]
    lines = [
        original + suffix
        for original in originals
        for suffix in ("", " ", "}", *originals)
    ]
    for line in originals:
        for pos in range(len(line)):
            lines += [line[:pos], line[pos:], line[:pos] + line[pos + 1 :]]
            lines += [line[:pos] + char + line[pos:] for char in '{}",: ']
    assert _parse_lines(spark, "json", lines) == {
        line: _read_json(line) for line in lines
    }


def test_csv_with_edge_case_values_and_field_counts_matches_reference_parser(spark):
    fields = [
        "",
        " ",
        "7",
        "#",
        "a\\",
        "\\N",
        "null",
        "it's",
        "\t",
        "\0",
        "متجر 🛒",
        '" a, b "',
    ]
    fields += ["x" * 50_000]
    rng = random.Random(5)
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([1, 2, 3, 3, 4]))) for _ in range(400)
    ]
    lines += ["a,7,b" + "," * 30_000, 'a,7,"' + "," * 30_000 + '"', "a,7,b", ""]
    assert _parse_lines(spark, "csv", lines) == {
        line: _read_csv(line) for line in lines
    }
