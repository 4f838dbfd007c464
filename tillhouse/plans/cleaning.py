"""Bronze-to-silver transformations: deduplicate by key, then normalise values.

The order matters. Deduplication runs before case normalisation and before any drop rule, so an
older valid version never replaces a newer invalid one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date_sql
from tillhouse.functions.text import strict_cast_sql
from tillhouse.operators.dedup import DedupStrategy, first_per_key, latest_per_key
from tillhouse.operators.frames import business_columns, trim_text, without_metadata
from tillhouse.sources.lines import (
    ARRIVAL_ORDER,
    LINE_HASH_COLUMN,
    RESCUED_DATA_COLUMN,
    SOURCE_FILE_COLUMN,
)
from tillhouse.sources.schemas import FEEDS, SNAPSHOTS


@dataclass(frozen=True)
class CleaningConfig:
    """Silver normalisation settings for a source. Column lists are whitespace-separated.

    Attributes:
        ids: Numeric IDs to cast to string, so join keys have the same type across sources.
        lower, upper: Columns to lowercase (codes) or uppercase (currencies and countries).
        times: ISO timestamp strings to parse; invalid values become null.
        computed: SQL expressions for derived columns and custom conversions.
        layout: The silver output columns, if they differ from the source columns.
    """

    ids: str = ""
    lower: str = ""
    upper: str = ""
    times: str = ""
    computed: Mapping[str, str] = field(default_factory=dict)
    layout: str = ""

    def conversions(self) -> dict[str, str]:
        """Return the SQL expression for each converted or derived column."""
        return {
            **{name: f"string({name})" for name in self.ids.split()},
            **{name: f"lower({name})" for name in self.lower.split()},
            **{name: f"upper({name})" for name in self.upper.split()},
            **{name: strict_cast_sql(name, "timestamp") for name in self.times.split()},
            **self.computed,
        }


CONVENTIONS = {
    "customers": CleaningConfig(ids="customer_id", lower="email"),
    "products": CleaningConfig(
        ids="product_id",
        lower="product_status",
        computed={
            "profit_margin_pct": "try_divide(unit_price - cost_price, unit_price) * 100"
        },
        layout="""
            product_id product_name category subcategory brand unit_price cost_price
            profit_margin_pct current_stock reorder_level reserved_stock product_status
            created_at updated_at
        """,
    ),
    "stores": CleaningConfig(ids="store_id", lower="store_type"),
    "sales_orders": CleaningConfig(
        ids="order_id customer_id store_id product_id",
        lower="order_status shipping_method",
    ),
    "payment_transactions": CleaningConfig(
        ids="payment_id order_id",
        lower="payment_method payment_gateway payment_status settlement_status",
        upper="currency",
    ),
    "shipping_details": CleaningConfig(
        ids="shipping_id order_id",
        lower="carrier shipping_status",
        computed={
            "delivery_days": (
                f"datediff({utc_date_sql('actual_delivery')}, {utc_date_sql('shipped_date')})"
            ),
            "is_late_delivery": "(actual_delivery > estimated_delivery) IS TRUE",
        },
        layout="""
            shipping_id order_id carrier tracking_number shipping_cost shipping_status
            shipped_date estimated_delivery actual_delivery delivery_days is_late_delivery
            delivery_address delivery_city delivery_region created_at updated_at
        """,
    ),
    "inventory_movements": CleaningConfig(
        ids="movement_id product_id store_id reference_id", lower="movement_type"
    ),
    "product_reviews": CleaningConfig(ids="review_id product_id customer_id order_id"),
    "ad_spend": CleaningConfig(
        lower="campaign_type campaign_category platform", upper="currency country"
    ),
    "competitor_pricing": CleaningConfig(
        ids="scrape_id", upper="competitor_country currency"
    ),
    "exchange_rates": CleaningConfig(
        upper="base_currency target_currency",
        times="fetch_timestamp",
        computed={
            "date": strict_cast_sql("date", "date"),
            "month": "int(month)",
            "day": "int(day)",
        },
        layout="""
            date base_currency target_currency exchange_rate inverse_rate source fetch_timestamp
            year month day
        """,
    ),
    "payment_settlements": CleaningConfig(
        ids="merchant_order_id",
        lower="payment_method status gateway",
        upper="currency country",
    ),
    "supplier_invoices": CleaningConfig(lower="contact_email status", upper="currency"),
    "return_requests": CleaningConfig(lower="return_reason status"),
    "shipping_manifests": CleaningConfig(
        ids="scan_id", lower="carrier event_type", times="scan_timestamp"
    ),
    "social_media": CleaningConfig(
        lower="platform language sentiment", times="post_timestamp"
    ),
    "push_notifications": CleaningConfig(
        lower="notification_type channel delivery_status", times="sent_at opened_at"
    ),
    "clickstream": CleaningConfig(
        lower="event_type device_type", times="event_timestamp"
    ),
    "customer_segmentation": CleaningConfig(),
    "demand_forecasts": CleaningConfig(),
}


def deduplicate_snapshot(
    bronze: DataFrame, name: str, strategy: DedupStrategy = first_per_key
) -> DataFrame:
    """Trim a snapshot's strings and keep the latest row per key, including one null-key row.

    The key is cast to string before the shuffle, so a later join on it avoids a second shuffle.
    """
    source = SNAPSHOTS[name]
    numeric_key_cols = set(source.key) & set(CONVENTIONS[name].ids.split())
    df = trim_text(without_metadata(bronze))
    df = df.withColumns(
        {column: F.col(column).cast("string") for column in numeric_key_cols}
    )
    return latest_per_key(df, source.key, source.version, strategy)


def drop_malformed(bronze: DataFrame, name: str) -> DataFrame:
    """Drop a feed's malformed records and trim strings. Supports batch and streaming input."""
    well_formed = bronze.filter(f"{RESCUED_DATA_COLUMN} IS NULL").drop(
        RESCUED_DATA_COLUMN, SOURCE_FILE_COLUMN, LINE_HASH_COLUMN
    )
    return trim_text(well_formed, FEEDS[name].verbatim)


def deduplicate_feed(
    bronze: DataFrame, name: str, strategy: DedupStrategy = first_per_key
) -> DataFrame:
    """Keep the first well-formed record per key by arrival order, including one null-key record."""
    return strategy(drop_malformed(bronze, name), FEEDS[name].key, ARRIVAL_ORDER)


def normalise(
    df: DataFrame, name: str, columns: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Normalise deduplicated rows to the silver columns (or just ``columns``), plus ``carry``."""
    config = CONVENTIONS[name]
    conversions = config.conversions()
    selected = columns or config.layout.split() or business_columns(df)
    return df.selectExpr(
        *(
            f"{conversions.get(column, f'`{column}`')} AS `{column}`"
            for column in selected
        ),
        *carry,
    )
