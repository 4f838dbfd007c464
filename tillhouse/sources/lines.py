"""Parse raw CSV and JSON lines into typed rows without failing on malformed input."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strict_cast_sql
from tillhouse.sources.schemas import Feed

RESCUED_DATA_COLUMN = "_rescued_data"
SOURCE_FILE_COLUMN = "_source_file"
ARRIVED_AT_COLUMN = "_arrived_at"
LINE_ID_COLUMN = "_line_id"
# Distinguishes lines whose raw text differs but whose parsed values are equal.
LINE_HASH_COLUMN = "_line_hash"
ARRIVAL_ORDER = (ARRIVED_AT_COLUMN, LINE_ID_COLUMN)

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"escape": '"'}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Above this many fields, Spark's CSV parser fails the job, even in permissive mode.
_MAX_CSV_FIELDS = 20_480
CORRUPT_RECORD_COLUMN = "_broken"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


class _ParseSpec(NamedTuple):
    """Expressions for parsing one file format.

    Attributes:
        parsed: Parser output columns by name. The ``given`` struct holds the raw fields.
        values: SQL for each typed field, which is null if the raw value is not of that type.
    """

    parsed: dict[str, Column]
    values: dict[str, str]


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a batch or streaming DataFrame into one typed row per line.

    ``lines_df`` has the columns line, file_path, arrived_at and line_id. A line is malformed if it
    has the wrong number of fields, is not a JSON object, or contains a value of the wrong type.
    Its parseable fields are kept, and ``_rescued_data`` holds the whole line.
    """
    spec = (
        _build_csv_parse_spec(feed)
        if feed.format == "csv"
        else _build_json_parse_spec(feed)
    )
    typed_df = lines_df.withColumns(spec.parsed).selectExpr(
        "*", *(f"{value} AS {name}" for name, value in spec.values.items())
    )
    defect_conditions = [
        f"given IS NULL OR given.{CORRUPT_RECORD_COLUMN} IS NOT NULL",
        *(f"(given.{name} IS NOT NULL AND {name} IS NULL)" for name in feed.fields),
    ]
    rescued_sql = f"CASE WHEN {' OR '.join(defect_conditions)} THEN line END"
    # The generator blocks predicate pushdown. With a plain projection, Spark would push later
    # filters down and parse the line again for each field that they reference.
    fields_sql = f"inline_outer(array(struct({', '.join(feed.fields)}, {rescued_sql} AS {RESCUED_DATA_COLUMN})))"
    hash_sql = f"xxhash64(line) AS {LINE_HASH_COLUMN}"
    return typed_df.selectExpr(
        fields_sql, "file_path", "arrived_at", "line_id", hash_sql
    ).selectExpr(
        *feed.fields,
        *(
            _partition_value_sql(name, data_type)
            for name, data_type in feed.folder_fields.items()
        ),
        RESCUED_DATA_COLUMN,
        f"file_path AS {SOURCE_FILE_COLUMN}",
        f"arrived_at AS {ARRIVED_AT_COLUMN}",
        f"line_id AS {LINE_ID_COLUMN}",
        LINE_HASH_COLUMN,
    )


def parse_raw_fields(line: Column, feed: Feed) -> Column:
    """Parse a line into a struct of string fields; see :func:`_split` for corrupt records."""
    return _split(line, feed.format, dict.fromkeys(feed.fields, "string"))


def _split(line: Column, file_format: str, field_types: dict[str, str]) -> Column:
    """Parse a line into a struct, which is null or has ``CORRUPT_RECORD_COLUMN`` set on failure."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (field_types | {CORRUPT_RECORD_COLUMN: "string"}).items()
    )
    if file_format == "csv":
        record = _truncate_extra_fields(line, len(field_types))
        return F.when(
            line != "", F.from_csv(record, schema, CSV_DIALECT | _PERMISSIVE_OPTIONS)
        )
    return parse_json(line, schema)


def parse_json(text: Column, schema: str) -> Column:
    """Parse strict JSON using a schema that ends with ``CORRUPT_RECORD_COLUMN``.

    For invalid input, the result is null or has that field set.
    """
    return F.when(
        _is_single_json_value(text),
        F.from_json(text, schema, STRICT_JSON_OPTIONS | _PERMISSIVE_OPTIONS),
    )


def _truncate_extra_fields(line: Column, num_fields: int) -> Column:
    """Truncate a very long CSV line to its expected fields plus the first extra comma, if any."""
    truncate_pattern = rf'(?s)^((?:(?:"[^"]*")*+[^,]*,){{{num_fields}}}).*'
    is_long = F.octet_length(line) >= _MAX_CSV_FIELDS
    return F.when(is_long, F.regexp_replace(line, truncate_pattern, "$1")).otherwise(
        line
    )


def _is_single_json_value(line: Column) -> Column:
    """Check that a line contains exactly one JSON value.

    The parser would ignore anything after the first value, such as a concatenated second record.
    A flat object with no inner braces skips the extra parse needed to rule that out.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    return line.rlike(r"^\{[^{}]*}\z") | is_single_value


def _partition_value_sql(name: str, data_type: str) -> str:
    path_suffix_sql = f"substring_index('/' || file_path, '/{name}=', -1)"
    return (
        f"try_cast(substring_index({path_suffix_sql}, '/', 1) AS {data_type}) AS {name}"
    )


def _build_csv_parse_spec(feed: Feed) -> _ParseSpec:
    """Build a spec that parses CSV fields as strings, then casts them strictly."""
    return _ParseSpec(
        parsed={"given": parse_raw_fields(F.col("line"), feed)},
        values={
            name: strict_cast_sql(f"given.{name}", data_type)
            for name, data_type in feed.fields.items()
        },
    )


def _build_json_parse_spec(feed: Feed) -> _ParseSpec:
    """Build a spec that type-checks JSON strings, leaving numbers and booleans to the parser.

    The parser accepts any value for a string field. Checking the actual type needs a second, much
    slower parse as variants, so it only runs on lines with an unexpected unquoted value.
    """
    quoted_fields = [
        name
        for name, data_type in feed.fields.items()
        if data_type in ("string", "date")
    ]
    unquoted_fields = {
        name: data_type
        for name, data_type in feed.fields.items()
        if name not in quoted_fields
    }
    unexpected_unquoted_pattern = r'"(?=\s*:\s*[^"n\s])' + "".join(
        f'(?<!"{name}")' for name in unquoted_fields
    )

    line = F.col("line")
    variants = F.from_json(line, ", ".join(f"{name} variant" for name in quoted_fields))
    parsed = {
        "given": _split(
            line, "json", dict.fromkeys(quoted_fields, "string") | unquoted_fields
        ),
        "variants": F.when(line.rlike(unexpected_unquoted_pattern), variants),
    }
    values = {name: f"given.{name}" for name in unquoted_fields}
    for name in quoted_fields:
        is_string = f"variants IS NULL OR schema_of_variant(variants.{name}) = 'STRING'"
        value = strict_cast_sql(f"given.{name}", feed.fields[name])
        values[name] = f"CASE WHEN {is_string} THEN {value} END"
    return _ParseSpec(parsed, values)
