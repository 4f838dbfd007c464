"""The retail calendar of the Saudi market."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.labels import case_when

# The Ramadan trading season, from the day before Ramadan through its last day. It follows the
# lunar calendar, so future dates are estimates.
RAMADAN = (
    (date(2020, 4, 23), date(2020, 5, 23)),
    (date(2021, 4, 12), date(2021, 5, 12)),
    (date(2022, 4, 1), date(2022, 5, 1)),
    (date(2023, 3, 22), date(2023, 4, 20)),
    (date(2024, 3, 10), date(2024, 4, 9)),
    (date(2025, 2, 28), date(2025, 3, 29)),
    (date(2026, 2, 17), date(2026, 3, 19)),
    (date(2027, 2, 7), date(2027, 3, 8)),
    (date(2028, 1, 27), date(2028, 2, 25)),
    (date(2029, 1, 15), date(2029, 2, 13)),
    (date(2030, 1, 4), date(2030, 2, 3)),
)

# Fixed-date seasons: inclusive start and end dates as MM-dd.
FIXED_SEASONS = {
    "white_friday": ("11-25", "11-30"),
    "national_day": ("09-23", "09-23"),
    "summer": ("07-01", "08-31"),
}


def in_ramadan(date_col: str) -> Column:
    """Check whether a date falls in the Ramadan trading season."""
    return reduce(
        or_,
        (
            F.expr(f"{date_col} BETWEEN DATE '{start}' AND DATE '{end}'")
            for start, end in RAMADAN
        ),
    )


def get_season(date_col: str) -> Column:
    """Return a date's season, or ``regular``. Ramadan takes precedence over fixed seasons."""
    month_day = F.date_format(date_col, "MM-dd")
    fixed_cases = [
        (month_day.between(*bounds), season) for season, bounds in FIXED_SEASONS.items()
    ]
    return case_when([(in_ramadan(date_col), "ramadan"), *fixed_cases], "regular")
