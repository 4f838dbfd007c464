"""The sales mart: a star schema that is safe to aggregate and inner-join.

The fact table has one row per order, and unmatched foreign keys reference the dimension's
Unknown member instead of being null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.labels import case_when
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import literal_frame, without_metadata
from tillhouse.operators.joins import lookup_dimension
from tillhouse.parallel import run_concurrently
from tillhouse.plans.facts import Dimensions, order_totals
from tillhouse.plans.star import DIMENSIONS, Dimension
from tillhouse.plans.tables import StoredTables, Tables, open_tables
from tillhouse.storage.lakehouse import Lakehouse

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"

# The attribute of each dimension that the sales dashboard groups by.
DASHBOARD_ATTRIBUTES = {
    "dim_date": "year_month",
    "dim_stores": "region_zone",
    "dim_products": "price_tier",
    "dim_payment_method": "payment_type",
}


def with_unknown_member(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add an Unknown member with key -1 and its string attributes set to "Unknown".

    Its natural key is null, so lookups never match it. It replaces any row with a null key.
    """
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    member = {name: UNKNOWN if name in string_columns else None for name in df.columns}
    member[dimension.natural_key] = None
    member[dimension.key] = (
        str(UNKNOWN_KEY) if dimension.key in string_columns else UNKNOWN_KEY
    )
    unknown_df = literal_frame(
        df.sparkSession, [tuple(member.values())], df.schema.toNullable()
    )
    return df.filter(F.isnotnull(dimension.key)).unionByName(unknown_df)


def build_dimensions(lake: Lakehouse, tables: Tables) -> Dimensions:
    """Overwrite the mart's five dimensions and return the stored tables."""

    def build_dimension(name: str) -> DataFrame:
        lake.replace(
            "mart", name, with_unknown_member(tables.gold(name), DIMENSIONS[name])
        )
        return lake.read("mart", name)

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(lake.spark, DIMENSIONS, build_dimension),
            strict=True,
        )
    )


def order_fact(tables: Tables, dimensions: Dimensions) -> DataFrame:
    """Return one row per order, with every foreign key resolving to a row in ``dimensions``."""
    fact_df = order_totals(
        tables.silver("sales_orders"),
        tables.silver(
            "payment_transactions",
            "payment_id",
            "order_id",
            "payment_method",
            "gateway_fee",
        ),
        tables.silver("shipping_details", "order_id", "shipping_cost"),
        dimensions,
    )
    foreign_keys = [fact_df.schema[dimension.key] for dimension in DIMENSIONS.values()]
    return fact_df.withColumns(
        {
            key.name: F.coalesce(key.name, F.lit(UNKNOWN_KEY).cast(key.dataType))
            for key in foreign_keys
        }
    )


def build_mart(lake: Lakehouse, tables: Tables) -> None:
    """Overwrite the mart's dimensions and its ``fact_orders`` table."""
    dimensions = build_dimensions(lake, tables)
    lake.replace(
        "mart",
        "fact_orders",
        order_fact(tables, dimensions),
        dated_by=F.col("date_key"),
    )


def roll_up_sales(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate sales by month, zone, price tier and payment type, with monthly and grand totals."""
    attributes = list(DASHBOARD_ATTRIBUTES.values())
    for name, attribute in DASHBOARD_ATTRIBUTES.items():
        join_key = DIMENSIONS[name].key
        fact_df = lookup_dimension(
            fact_df, dimensions[name].select(join_key, attribute), join_key, "order_id"
        )
    orders = fact_df.select(
        *attributes,
        "is_refund",
        F.nullif("customer_key", F.lit(str(UNKNOWN_KEY))).alias("customer_key"),
        F.col("final_amount").alias("revenue"),
        F.col("estimated_profit").alias("profit"),
    )
    level = case_when(
        [
            (F.grouping("year_month") == 1, "total"),
            (F.grouping("region_zone") == 1, "month"),
        ],
        "detail",
    )
    return (
        orders.groupingSets([attributes, ["year_month"], []], *attributes)
        .agg(
            level.alias("level"),
            F.count("*").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
            F.sum("is_refund").alias("refunds"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("profit").alias("profit"),
        )
        .filter("orders > 0")
        .select(
            "level", *attributes, "orders", "customers", "refunds", "revenue", "profit"
        )
    )


def fact_orders_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales mart and return its fact table: one row per order, with no null keys."""
    lake = Lakehouse.scratch(spark)
    build_mart(lake, open_tables(spark, folder))
    return without_metadata(lake.read("mart", "fact_orders"))


def star_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's orders, customers, revenue and profit, with monthly and grand totals.

    If the lakehouse already has a mart, the results reflect that mart's last build.
    """
    tables = open_tables(spark, folder)
    if isinstance(tables, StoredTables) and tables.lake.has("mart", "fact_orders"):
        stored_dimensions = {
            name: tables.lake.read("mart", name) for name in DASHBOARD_ATTRIBUTES
        }
        return roll_up_sales(tables.lake.read("mart", "fact_orders"), stored_dimensions)
    dimensions = build_dimensions(Lakehouse.scratch(spark), tables)
    return roll_up_sales(order_fact(tables, dimensions), dimensions)
