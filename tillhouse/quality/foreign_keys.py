"""Referential integrity checks that find orphaned foreign keys in the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.plans.tables import Tables, open_tables
from tillhouse.sources.schemas import DATABASE_TABLES

# The parent table referenced by each foreign key column.
PARENT_TABLE_BY_KEY = {
    "customer_id": "customers",
    "product_id": "products",
    "store_id": "stores",
    "order_id": "sales_orders",
    "merchant_order_id": "sales_orders",
}
PARENT_TABLES = tuple(dict.fromkeys(PARENT_TABLE_BY_KEY.values()))

FOREIGN_KEYS = {
    "sales_orders": ("customer_id", "product_id", "store_id"),
    "payment_transactions": ("order_id",),
    "shipping_details": ("order_id",),
    "inventory_movements": ("product_id", "store_id"),
    "product_reviews": ("product_id", "customer_id", "order_id"),
    "payment_settlements": ("merchant_order_id",),
}


def resolve_references(tables: Tables) -> DataFrame:
    """Count rows per foreign key and ``orphan`` value; ``orphan`` is null for all other rows.

    Primary and foreign keys are counted by value in a single aggregation. This scans each table
    once, avoids joins and sorts, and shuffles only one row per partition for a skewed key.
    """
    table_names = dict.fromkeys([*PARENT_TABLES, *FOREIGN_KEYS])
    key_values_df = union_all(
        _extract_key_values(tables, table) for table in table_names
    )
    fks_by_parent = [_get_referencing_columns(parent) for parent in PARENT_TABLES]
    counts = [
        F.count_if(F.col("origin") == fk_index)
        for fk_index in range(max(map(len, fks_by_parent)))
    ]
    ref_count = F.col("uses")
    orphan_value = F.when(~F.col("found"), F.col("value"))
    foreign_key = F.lit(fks_by_parent)[F.col("parent")][F.col("origin")]
    return (
        key_values_df.groupBy("value", "parent")
        .agg(
            F.bool_or(F.isnull("origin")).alias("found"),
            F.array(*counts).alias("counts"),
        )
        .select(
            "value", "parent", "found", F.posexplode("counts").alias("origin", "uses")
        )
        .filter(ref_count > 0)
        .groupBy("parent", "origin", orphan_value.alias("orphan"))
        .agg(
            F.sum(ref_count).alias("uses"),
            F.sum(F.when(F.isnull("value"), ref_count)).alias("nulls"),
        )
        .withColumns({"child_table": foreign_key[0], "child_column": foreign_key[1]})
        .select("child_table", "child_column", "orphan", "uses", "nulls")
    )


def count_orphans(references_df: DataFrame) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned values per foreign key."""
    counts_df = references_df.groupBy("child_table", "child_column").agg(
        F.sum("uses").alias("child_rows"),
        F.sum("nulls").alias("null_rows"),
        F.sum(F.when(F.isnotnull("orphan"), F.col("uses"))).alias("orphan_rows"),
        F.count("orphan").alias("orphan_keys"),
    )
    foreign_keys_df = literal_frame(
        references_df.sparkSession,
        [
            (child, column)
            for child, columns in FOREIGN_KEYS.items()
            for column in columns
        ],
        "child_table string, child_column string",
    )
    return foreign_keys_df.join(
        counts_df, ["child_table", "child_column"], "left"
    ).fillna(0)


def _get_referencing_columns(parent: str) -> list[list[str]]:
    """Return the table and column of each foreign key that references ``parent``."""
    return [
        [child, column]
        for child, columns in FOREIGN_KEYS.items()
        for column in columns
        if PARENT_TABLE_BY_KEY[column] == parent
    ]


def _extract_key_values(tables: Tables, table: str) -> DataFrame:
    """Unpivot a table's key columns into ``value`` rows tagged with the ``parent`` table index.

    ``origin`` indexes the foreign keys that reference that parent, and is null for a primary key.
    """
    key_indices = {}
    for column in FOREIGN_KEYS.get(table, ()):
        parent = PARENT_TABLE_BY_KEY[column]
        key_indices[column] = PARENT_TABLES.index(parent), _get_referencing_columns(
            parent
        ).index([table, column])
    if table in PARENT_TABLES:
        key_indices[DATABASE_TABLES[table].key[0]] = (
            PARENT_TABLES.index(table),
            "int(NULL)",
        )
    stack_args = ", ".join(
        f"{parent}, {fk_index}, {column}"
        for column, (parent, fk_index) in key_indices.items()
    )
    return tables.silver(table, *key_indices).selectExpr(
        f"stack({len(key_indices)}, {stack_args}) AS (parent, origin, value)"
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys; parent rows dropped by a rule count as missing."""
    return count_orphans(resolve_references(open_tables(spark, folder)))
