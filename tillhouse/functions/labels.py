"""Classification by ordered conditions and by lookup tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs; null conditions don't match."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def map_to_label(
    column: str, groups: Mapping[Any, Sequence[Any]], default: Any = None
) -> Column:
    """Map a column's value to the label of its group, or ``default`` if unmatched or null."""
    value = F.col(column)
    return case_when(
        ((value.isin(*group), label) for label, group in groups.items()), default
    )


def map_to_value(
    column: str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a column's value in ``mapping``, returning ``default`` if unmatched or null."""
    key_col = F.col(column)
    return case_when(
        ((key_col == key, value) for key, value in mapping.items()), default
    )
