"""Quarantine rows with rule violations or orphaned foreign keys, to be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_dimension
from tillhouse.operators.rules import violates_any_rule, broken_rules, passes_drop_rules
from tillhouse.parallel import run_concurrently
from tillhouse.plans.bronze import OPERATIONAL_FEEDS
from tillhouse.plans.silver import build_scratch_silver
from tillhouse.plans.tables import StoredTables, open_tables
from tillhouse.quality.foreign_keys import (
    FOREIGN_KEYS,
    count_orphans,
    resolve_references,
)
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize

AUDITED_SOURCES = {
    name: source
    for name, source in (DATABASE_TABLES | FEEDS).items()
    if name not in OPERATIONAL_FEEDS
}
VIOLATION_COLUMNS = ("broken_rules", "orphan_columns")


def write_quarantine_table(
    lake: Lakehouse,
    name: str,
    candidates_df: DataFrame,
    violation_columns: Sequence[str] = VIOLATION_COLUMNS[:1],
) -> DataFrame:
    """Overwrite ``quarantine_<name>`` with the full rows that have violations, and return it.

    ``violation_columns`` selects the checks to apply. ``broken_rules`` lists the silver rules that
    a row violates. ``dropped`` is true if one of them excludes the row from the silver table; the
    other rows appear in both tables.
    """
    rules = SILVER_RULES[name]
    as_of = lake.settings.as_of
    table = f"quarantine_{name}"
    has_violation = F.lit(False)
    for column in violation_columns:
        has_violation |= (
            violates_any_rule(rules, as_of)
            if column == "broken_rules"
            else F.size(column) > 0
        )
    quarantine_df = candidates_df.filter(has_violation).withColumns(
        {
            "broken_rules": broken_rules(rules, as_of),
            "dropped": ~passes_drop_rules(rules, as_of),
        }
    )
    lake.replace("ops", table, quarantine_df)
    return lake.read("ops", table)


def with_orphan_columns(
    candidates_df: DataFrame, name: str, references_df: DataFrame
) -> DataFrame:
    """Add a sorted array of orphaned foreign key column names, empty if the primary key is null."""
    primary_key = AUDITED_SOURCES[name].key[0]
    df = candidates_df.withColumn("orphan_columns", F.array().cast("array<string>"))
    for column in sorted(FOREIGN_KEYS.get(name, ())):
        orphans_df = references_df.filter(
            (F.col("child_table") == name) & (F.col("child_column") == column)
        ).select(F.col("orphan").alias(column), "child_column")
        is_orphan = F.isnotnull(primary_key) & F.isnotnull("child_column")
        existing = F.col("orphan_columns")
        updated = F.when(
            is_orphan, F.concat(existing, F.array("child_column"))
        ).otherwise(existing)
        df = lookup_dimension(df, orphans_df, column, primary_key).select(
            *candidates_df.columns, updated.alias("orphan_columns")
        )
    return df


def audit(lake: Lakehouse) -> list[DataFrame]:
    """Overwrite ``foreign_keys`` and each core table's quarantine; return the quarantine tables."""
    tables = StoredTables(lake)
    references_df = materialize(resolve_references(tables))
    lake.replace("ops", "foreign_keys", count_orphans(references_df))

    def audit_table(name: str) -> DataFrame:
        candidates_df = with_orphan_columns(
            tables.candidates(name), name, references_df
        )
        return write_quarantine_table(lake, name, candidates_df, VIOLATION_COLUMNS)

    return run_concurrently(lake.spark, AUDITED_SOURCES, audit_table)


def daily_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and audit the twelve core tables, and count quarantined rows by their violations."""
    quarantine_dfs = audit(build_scratch_silver(spark, folder, *AUDITED_SOURCES))
    violations_df = union_all(
        df.select(
            F.lit(f"silver_{name}").alias("table_name"),
            *(F.array_join(column, ",").alias(column) for column in VIOLATION_COLUMNS),
            "dropped",
        )
        for name, df in zip(AUDITED_SOURCES, quarantine_dfs, strict=True)
    )
    return violations_df.groupBy(violations_df.columns).agg(
        F.count("*").alias("row_count")
    )


def quarantine_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders that violate a rule, and return them with the violated rules."""
    candidates_df = open_tables(spark, folder).candidates("sales_orders")
    return write_quarantine_table(
        Lakehouse.scratch(spark), "sales_orders", candidates_df
    ).select(
        "order_id",
        "order_date",
        "order_status",
        "total_amount",
        "broken_rules",
        "dropped",
    )
