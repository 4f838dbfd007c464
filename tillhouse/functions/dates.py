"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Friday and Saturday in dayofweek numbering (Sunday = 1).
WEEKEND_DAYS = (6, 7)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_date_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(timestamp_col))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time.min, UTC))


def in_year(timestamp_col: str, year: int) -> Column:
    """Check whether a timestamp is in a UTC year, using a range for Parquet predicate pushdown."""
    column = F.col(timestamp_col)
    return (column >= utc_midnight(date(year, 1, 1))) & (
        column < utc_midnight(date(year + 1, 1, 1))
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-01``."""
    return F.date_format(date_col, "yyyy-MM")


def to_date_key(date_col: Column) -> Column:
    """Convert a date to an integer date key, e.g. 20240131."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def to_month_key(timestamp_col: str) -> Column:
    """Convert a timestamp to an integer key for its UTC month, e.g. 202401."""
    date_col = utc_date(timestamp_col)
    return F.year(date_col) * 100 + F.month(date_col)


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date falls on the Saudi weekend."""
    return F.dayofweek(date_col).isin(*WEEKEND_DAYS)


def explode_date_range(
    start: Column | date, end: Column | date, step_days: int = 1
) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; no rows if either is null."""
    return F.explode(
        F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step_days} DAYS"))
    )


def explode_year_dates(year: int) -> Column:
    """Generate one row per date in ``year``."""
    return explode_date_range(date(year, 1, 1), date(year, 12, 31))
