"""Row-level data quality rules with warn or drop actions, and their metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TESTED = "_tested"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should meet.

    The condition may use the ``:now`` and ``:today`` placeholders. A null result counts as a
    failure. Failures are always counted; the ``drop`` action also excludes the row from the table.
    """

    name: str
    condition: str
    action: Literal["warn", "drop"] = "warn"

    def holds_sql(self, as_of: datetime) -> str:
        """Render the condition as a SQL predicate that never evaluates to null."""
        condition = self.condition.replace(":now", f"TIMESTAMP '{as_of.isoformat()}'")
        condition = condition.replace(":today", f"DATE '{as_of.date()}'")
        return f"coalesce({condition}, false)"


def rule_counters(rules: Sequence[Rule], as_of: datetime) -> list[Column]:
    """Build single-pass aggregates: the total row count and a pass count named after each rule."""
    pass_counts = [
        F.expr(f"count_if({rule.holds_sql(as_of)}) AS `{rule.name}`") for rule in rules
    ]
    return [F.count("*").alias(TESTED), *pass_counts]


def passes_drop_rules(rules: Sequence[Rule], as_of: datetime) -> Column:
    """Return a predicate for rows that pass every rule with the ``drop`` action."""
    predicates = [rule.holds_sql(as_of) for rule in rules if rule.action == "drop"]
    return F.expr(" AND ".join(predicates) or "true")


def violates_any_rule(rules: Sequence[Rule], as_of: datetime) -> Column:
    """Return a predicate for rows that violate any rule; much cheaper than :func:`broken_rules`."""
    return ~F.expr(" AND ".join(rule.holds_sql(as_of) for rule in rules) or "true")


def drop_failing(df: DataFrame, rules: Sequence[Rule], as_of: datetime) -> DataFrame:
    """Filter out rows that violate any ``drop`` rule."""
    return df.filter(passes_drop_rules(rules, as_of))


def broken_rules(rules: Sequence[Rule], as_of: datetime) -> Column:
    """Return an array column of each row's violated rule names, in ascending order."""
    cases_sql = ", ".join(
        f"CASE WHEN NOT {rule.holds_sql(as_of)} THEN '{rule.name}' END"
        for rule in sorted(rules, key=lambda rule: rule.name)
    )
    return F.expr(f"array_compact(array({cases_sql}))")
