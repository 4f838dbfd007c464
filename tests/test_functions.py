"""Tests for the column expression helpers."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.support import utc, values
from tillhouse.functions.dates import explode_date_range, in_year, is_weekend, utc_date
from tillhouse.functions.keys import composite_key, id_range_partition
from tillhouse.functions.money import (
    to_decimal,
    round_half_up,
    rounded_ratio,
    sum_or_null,
    sum_or_zero,
)
from tillhouse.functions.seasons import get_season
from tillhouse.functions.text import fill_template, strict_cast_sql
from tillhouse.operators.frames import literal_frame


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x``, preserving input order."""

    def evaluate(expression, inputs, data_type):
        df = literal_frame(
            spark, list(enumerate(inputs)), f"position int, x {data_type}"
        )
        return [result for _, result in values(df.select("position", expression))]

    return evaluate


def test_decimal_ties_round_away_from_zero(apply):
    amounts = [1.005, -1.005, 2.675, float("nan"), None]
    assert apply(round_half_up(to_decimal("x")), amounts, "double") == [
        1.01,
        -1.01,
        2.68,
        None,
        None,
    ]


def test_ratio_is_exact_and_null_for_zero_or_null_divisor(apply):
    assert apply(rounded_ratio(F.lit(0.29), "x"), [2, 0, None], "int") == [
        0.15,
        None,
        None,
    ]


def test_sums_preserve_precision_with_large_amounts(spark):
    df = literal_frame(spark, [(1e16,), (0.01,), (-1e16,), (None,)], "x double")
    assert values(df.agg(sum_or_zero("x"))) == [(0.01,)]
    assert values(df.filter("x IS NULL").agg(sum_or_zero("x"), sum_or_null("x"))) == [
        (0, None)
    ]


def test_sum_and_ratio_do_not_overflow_on_finite_amounts(spark):
    amounts = [(4e18,), (1e300,), (-1e300,), (5.0,), (float("inf"),), (float("nan"),)]
    df = literal_frame(spark, amounts, "x double")
    assert values(df.filter("x != 1e300 AND x != -1e300").agg(sum_or_zero("x"))) == [
        (4e18,)
    ]
    assert values(df.filter("x > 0").agg(sum_or_zero("x"))) == [(1e300,)]
    assert values(df.filter("x = 4e18").select(rounded_ratio("x", F.lit(2)))) == [
        (2e18,)
    ]


def test_date_and_year_boundaries_use_utc(apply):
    timestamps = [
        utc("1969-12-31T23:59:59.5"),
        utc("2024-01-01T00:00"),
        utc("2025-01-01T00:00"),
    ]
    assert apply(utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(in_year("x", 2024), timestamps, "timestamp") == [False, True, False]


def test_weekend_is_friday_and_saturday(apply):
    thursday_to_sunday = [date(2024, 6, day) for day in range(6, 10)]
    assert apply(is_weekend("x"), thursday_to_sunday, "date") == [
        False,
        True,
        True,
        False,
    ]


def test_date_range_supports_custom_step(apply):
    weekly_dates = explode_date_range(F.col("x"), date(2024, 3, 7), step_days=7)
    expected = [date(2024, 2, 22), date(2024, 2, 29), date(2024, 3, 7)]
    assert apply(weekly_dates, [date(2024, 2, 22), None], "date") == expected


def test_season_boundaries_are_inclusive(apply):
    seasons = {
        date(2024, 3, 9): "regular",
        date(2024, 3, 10): "ramadan",
        date(2024, 4, 9): "ramadan",
        date(2024, 8, 31): "summer",
        date(2024, 9, 23): "national_day",
        date(2024, 11, 25): "white_friday",
        date(2024, 12, 1): "regular",
    }
    assert apply(get_season("x"), seasons, "date") == list(seasons.values())


@pytest.mark.parametrize(
    ("data_type", "text", "value", "refused"),
    [
        ("int", "-7", -7, ["2147483648", "1.5", "seven"]),
        ("double", "1.5e2", 150.0, ["NaN", "Infinity", "1d", "1,5"]),
        ("boolean", "false", False, ["y", "1"]),
        (
            "date",
            "2024-02-29",
            date(2024, 2, 29),
            ["2023-02-29", "2024", "2024-02-29 junk"],
        ),
        (
            "timestamp",
            "2024-06-01T01:00:00.25+03:00",
            utc("2024-05-31T22:00:00.25"),
            ["2024-06-01T01:00:00", "2024-06-01", "2024-06-01T24:30:00Z"],
        ),
    ],
)
def test_strict_cast_returns_null_for_invalid_strings(
    apply, data_type, text, value, refused
):
    cast_expr = F.expr(strict_cast_sql("x", data_type))
    assert apply(cast_expr, [text, *refused], "string") == [value] + [None] * len(
        refused
    )


def test_template_placeholders_are_replaced_literally_and_in_order(apply):
    message = fill_template(F.lit("{a}/{b}"), {"a": F.col("x"), "b": F.lit("B")})
    assert apply(message, [r"$1\n", "{b}", None], "string") == [r"$1\n/B", "B/B", None]


def test_composite_key_skips_nulls(spark):
    df = literal_frame(spark, [("a", None, "c")], "x string, y string, z string")
    assert values(df.select(composite_key("x", "y", "z"))) == [
        (md5(b"a|c").hexdigest(),)
    ]


def test_numeric_ids_are_range_partitioned(apply):
    ids = ["1", "1023", "1024", "1000000", "1040000", "1000000000"]
    assert apply(id_range_partition("x"), ids, "string") == [0, 0, 1, 31, 31, 988]


def test_non_numeric_ids_are_distributed_across_negative_partitions(apply):
    partitions = apply(
        id_range_partition("x"), [None, *(f"order {n}" for n in range(99))], "string"
    )
    assert max(partitions) < 0 and len(set(partitions)) > 10
