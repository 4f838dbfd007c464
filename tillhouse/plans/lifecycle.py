"""Gold accumulating snapshot fact that tracks each order from placement to return."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_date_key, utc_date, utc_date_sql
from tillhouse.functions.labels import case_when
from tillhouse.plans.silver import backfill
from tillhouse.plans.tables import SourceViews, StoredTables, Tables
from tillhouse.storage.lakehouse import Lakehouse

LIFECYCLE = "fact_order_lifecycle"
STAGES = ("paid", "shipped", "delivered", "return_requested")
DURATIONS = {"ship": "shipped_on", "deliver": "delivered_on", "settle": "settled_on"}


class Milestones(NamedTuple):
    """SQL expressions for a source's milestone ``dates`` and its row filter, ``counted``."""

    dates: dict[str, str]
    counted: str = "true"
    order_id: str = "order_id"


MILESTONES = {
    "payment_transactions": Milestones(
        {"paid_on": utc_date_sql("transaction_date")},
        "payment_status IN ('paid', 'completed', 'refunded')",
    ),
    "payment_settlements": Milestones(
        {"settled_on": "settlement_date"}, "status = 'settled'", "merchant_order_id"
    ),
    "shipping_details": Milestones(
        {
            "shipped_on": utc_date_sql("shipped_date"),
            "delivered_on": utc_date_sql("actual_delivery"),
        }
    ),
    "product_reviews": Milestones({"reviewed_on": utc_date_sql("review_date")}),
    "return_requests": Milestones({"return_requested_on": "request_date"}),
}


def order_lifecycle(tables: Tables) -> DataFrame:
    """Return each order's earliest date per milestone, aggregating sources before joining."""
    orders = tables.silver("sales_orders", "order_id", "order_status", "order_date")
    orders = orders.withColumn("ordered_on", utc_date("order_date")).drop("order_date")
    for source, (dates, predicate, join_key) in MILESTONES.items():
        grouped = (
            tables.silver(source)
            .filter(predicate)
            .groupBy(F.col(join_key).alias("order_id"))
        )
        earliest_df = grouped.agg(
            *(F.expr(f"min({expr}) AS {name}") for name, expr in dates.items())
        )
        orders = orders.join(earliest_df, "order_id", "left")
    durations = {
        f"days_to_{step}": F.datediff(date_col, "ordered_on")
        for step, date_col in DURATIONS.items()
    }
    stage_conditions = [
        (F.isnotnull(f"{stage}_on"), stage) for stage in reversed(STAGES)
    ]
    return orders.withColumns(
        durations | {"stage": case_when(stage_conditions, "ordered")}
    )


def build_lifecycle(lake: Lakehouse) -> None:
    """Rebuild ``fact_order_lifecycle`` from the silver tables."""
    lifecycle_df = order_lifecycle(StoredTables(lake))
    lake.replace(
        "gold", LIFECYCLE, lifecycle_df, dated_by=to_date_key(F.col("ordered_on"))
    )


def fact_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's payment, settlement, ship, delivery, review and return request dates."""
    lake = Lakehouse.scratch(spark)
    backfill(lake, SourceViews(spark, folder), ["sales_orders", *MILESTONES])
    build_lifecycle(lake)
    return StoredTables(lake).gold(LIFECYCLE)
