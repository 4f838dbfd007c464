"""Schemas and keys of all ingested sources."""

from dataclasses import dataclass


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


@dataclass(frozen=True)
class Snapshot:
    """A source that is fully loaded on every run and may contain several versions of a key.

    Attributes:
        version: The column whose highest value identifies the latest version.
        schema: DDL schema of an exported file. Database tables provide their own.
    """

    key: tuple[str, ...]
    version: str = "updated_at"
    schema: str = ""

    @property
    def fields(self) -> dict[str, str]:
        """The data type of each declared column, by name."""
        return _columns(self.schema)


@dataclass(frozen=True)
class Feed:
    """An incremental source that delivers CSV or JSON Lines files to date-partitioned directories.

    Attributes:
        key: Deduplication key. Bronze counts the lines where its first field is null.
        schema: DDL schema of a line; for CSV, in column order.
        folders: DDL schema of the partition columns encoded in the directory names.
        verbatim: String fields that are never trimmed.
    """

    format: str
    key: tuple[str, ...]
    schema: str
    folders: str = "year int, month int, day int"
    verbatim: tuple[str, ...] = ()

    @property
    def fields(self) -> dict[str, str]:
        """The data type of each field, by name."""
        return _columns(self.schema)

    @property
    def folder_fields(self) -> dict[str, str]:
        """The data type of each partition column, by name."""
        return _columns(self.folders)


DATABASE_TABLES = {
    "customers": Snapshot(("customer_id",)),
    "products": Snapshot(("product_id",)),
    "stores": Snapshot(("store_id",)),
    "sales_orders": Snapshot(("order_id",)),
    "payment_transactions": Snapshot(("payment_id",)),
    "shipping_details": Snapshot(("shipping_id",)),
    "inventory_movements": Snapshot(("movement_id",), version="movement_date"),
    "product_reviews": Snapshot(("review_id",), version="review_date"),
}

MODEL_EXPORTS = {
    "customer_segmentation": Snapshot(
        key=("customer_id",),
        version="scored_at",
        schema="""
            customer_id string, customer_name string, email string, city string, region string,
            customer_since timestamp, last_order_date timestamp, recency_days int,
            total_orders bigint, total_spend double, avg_order_value double, recency_score int,
            frequency_score int, monetary_score int, rfm_total int, segment string,
            clv_12_months double, churn_probability double, predicted_annual_orders int,
            scoring_date date, model_version string, scored_at timestamp
        """,
    ),
    "demand_forecasts": Snapshot(
        key=("product_id", "store_id", "forecast_date"),
        version="forecast_generated_at",
        schema="""
            product_id string, product_name string, category string, store_id string,
            store_name string, store_city string, store_region string, forecast_date date,
            predicted_demand double, lower_bound double, upper_bound double,
            confidence_level double, prediction_std double, historical_avg_demand double,
            season_factor double, category_boost double, training_date date, year int, month int,
            day int, model_version string, forecast_generated_at timestamp
        """,
    ),
}

SNAPSHOTS = DATABASE_TABLES | MODEL_EXPORTS

# Formats, keys and schemas of the file feeds.
FEEDS = {
    "ad_spend": Feed(
        format="csv",
        key=("date", "campaign_name", "platform", "country"),
        schema="""
            date date, campaign_name string, campaign_type string, campaign_category string,
            platform string, impressions int, clicks int, spend_sar double, conversions int,
            revenue_sar double, roas double, cpc double, cpm double, currency string,
            country string
        """,
    ),
    "competitor_pricing": Feed(
        format="csv",
        key=("scrape_id",),
        schema="""
            scrape_id bigint, scrape_timestamp timestamp, scrape_date date, competitor_id string,
            competitor_name string, competitor_country string, product_name string,
            product_category string, product_subcategory string, current_price double,
            original_price double, discount_percentage double, currency string, in_stock boolean,
            rating double, review_count int
        """,
    ),
    "exchange_rates": Feed(
        format="json",
        key=("base_currency", "target_currency", "date", "source"),
        schema="""
            api_url string, base_currency string, date string, exchange_rate double,
            fetch_timestamp string, inverse_rate double, source string, target_currency string
        """,
        folders="year int, month bigint, day bigint",
    ),
    "payment_settlements": Feed(
        format="csv",
        key=("gateway_transaction_id",),
        schema="""
            gateway_transaction_id string, merchant_order_id bigint, payment_method string,
            transaction_date date, amount double, currency string, gateway_fee double,
            net_amount double, status string, settlement_date date, gateway string, country string
        """,
    ),
    "supplier_invoices": Feed(
        format="csv",
        key=("invoice_number",),
        schema="""
            invoice_number string, invoice_date date, due_date date, supplier_id string,
            supplier_name string, contact_email string, contact_phone string,
            supplier_city string, po_number string, product_id string, product_name string,
            brand string, quantity int, unit_cost double, line_total double, vat_amount double,
            total_amount double, currency string, payment_terms string, status string,
            amount_paid double
        """,
        folders="year int, month int",
    ),
    "return_requests": Feed(
        format="csv",
        key=("return_request_id",),
        schema="""
            return_request_id string, order_id string, customer_id string, product_id string,
            store_id string, request_date date, return_reason string, status string,
            refund_amount double, resolution_date date, resolution_notes string,
            return_quantity int
        """,
    ),
    "shipping_manifests": Feed(
        format="csv",
        key=("scan_id",),
        schema="""
            scan_id bigint, order_id string, tracking_number string, carrier string,
            scan_date date, scan_timestamp string, event_type string, scan_location string,
            weight_kg double, customer_city string, customer_region string
        """,
    ),
    "social_media": Feed(
        format="json",
        key=("post_id",),
        schema="""
            post_id string, platform string, post_timestamp string, post_date date,
            author_id string, language string, text string, sentiment string,
            store_mentioned string, product_mentioned string, likes int, shares int, comments int
        """,
    ),
    "push_notifications": Feed(
        format="json",
        key=("notification_id",),
        schema="""
            notification_id string, customer_id string, order_id string,
            notification_type string, channel string, device_token string, title string,
            sent_at string, delivery_status string, opened boolean, opened_at string
        """,
    ),
    "clickstream": Feed(
        format="json",
        key=("event_id",),
        schema="""
            event_id string, session_id string, user_id string, event_type string,
            event_timestamp string, page_url string, product_id string, store_id string,
            device_type string, user_agent string, referrer string
        """,
        verbatim=("event_id",),
    ),
}
