"""Data quality rules for every table. A rule fails on null, so "> 0" also implies "not null"."""

from tillhouse.functions.money import VAT_RATE, to_decimal_sql
from tillhouse.functions.text import full_match_sql
from tillhouse.operators.rules import Rule
from tillhouse.sources.schemas import FEEDS, SNAPSHOTS

# Regex for a valid email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Accepted values for source system codes, in lowercase.
ORDER_STATUSES = (
    "delivered",
    "confirmed",
    "cancelled",
    "returned",
    "pending",
    "ship_pending",
    "processing",
    "shipped",
    "refunded",
)
PAYMENT_STATUSES = ("paid", "refunded", "failed", "processing", "pending", "completed")
SHIPPING_STATUSES = (
    "delivered",
    "out_for_delivery",
    "pending",
    "in_transit",
    "cancelled",
    "returned",
    "shipped",
    "unknown",
)
MOVEMENT_TYPES = (
    "stock_out",
    "stock_in",
    "return",
    "transfer",
    "sale",
    "restock",
    "adjustment",
)
INVOICE_STATUSES = ("paid", "pending", "overdue", "partially_paid")
RETURN_STATUSES = ("refunded", "completed", "approved", "requested", "rejected")
SCAN_EVENTS = (
    "picked_up",
    "in_transit",
    "out_for_delivery",
    "delivered",
    "failed_attempt",
    "returned",
)
FUNNEL_STEPS = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_start",
    "checkout_complete",
)
PRODUCT_EVENTS = (*FUNNEL_STEPS[1:], "remove_from_cart")
STOREFRONT_EVENTS = ("page_view", "search", *PRODUCT_EVENTS)
SENTIMENTS = ("positive", "negative", "neutral")
LANGUAGES = ("ar", "en")

# Accepted marketing segments in a segmentation export.
SEGMENTS = (
    "Champions",
    "Loyal",
    "New",
    "Potential Loyalist",
    "Promising",
    "Need Attention",
    "About to Sleep",
    "Cant Lose",
    "At Risk",
    "Hibernating",
)

# Indicators of bot traffic.
BOT_REFERRER = "bot/crawler"
BOT_LIKES_THRESHOLD = 10_000

# Rounding tolerance when comparing two amounts.
AMOUNT_TOLERANCE = 0.02
NET_AMOUNT_CHECK = f"abs(net_amount - (amount - gateway_fee)) <= {AMOUNT_TOLERANCE}"


def _fault_rule(name: str, failure_condition: str) -> Rule:
    """Build a rule for a known fault. It fails only if the condition is true, so null passes."""
    return Rule(name, f"({failure_condition}) IS NOT TRUE")


def _amount_mismatch_sql(amount: str, expected: str) -> str:
    return f"abs({to_decimal_sql(amount)} - ({expected})) > {AMOUNT_TOLERANCE}"


# Shared by internal payment transactions and gateway settlement reports.
_PAYOUT_RULES = [
    Rule("amount_positive", "amount > 0"),
    Rule("fee_valid", "gateway_fee >= 0"),
    Rule("net_positive", "net_amount > 0"),
    Rule("net_calc_valid", NET_AMOUNT_CHECK),
    Rule(
        "settlement_logic",
        "settlement_date IS NULL OR settlement_date >= transaction_date",
    ),
    Rule("method_not_null", "payment_method IS NOT NULL"),
]

BRONZE_RULES = {
    name: [Rule(f"valid_{source.key[0]}", f"{source.key[0]} IS NOT NULL")]
    for name, source in (SNAPSHOTS | FEEDS).items()
}

SILVER_RULES = {
    "customers": [
        Rule("pk_not_null", "customer_id IS NOT NULL", "drop"),
        Rule("email_valid", full_match_sql("email", EMAIL_PATTERN), "drop"),
        Rule("phone_valid", "length(phone) >= 7"),
        Rule("name_not_null", "customer_name IS NOT NULL"),
        Rule("city_not_null", "city IS NOT NULL"),
        Rule("region_not_null", "region IS NOT NULL"),
        Rule("created_not_future", "created_at IS NULL OR created_at <= :now"),
    ],
    "products": [
        Rule("pk_not_null", "product_id IS NOT NULL", "drop"),
        Rule("name_not_null", "product_name IS NOT NULL"),
        Rule("price_positive", "unit_price > 0"),
        Rule("cost_positive", "cost_price > 0"),
        Rule("price_gte_cost", "unit_price >= cost_price"),
        Rule("stock_valid", "current_stock >= 0"),
        Rule("category_not_null", "category IS NOT NULL"),
        Rule("brand_not_null", "brand IS NOT NULL"),
    ],
    "stores": [
        Rule("pk_not_null", "store_id IS NOT NULL", "drop"),
        Rule("name_not_null", "store_name IS NOT NULL"),
        Rule("city_not_null", "city IS NOT NULL"),
        Rule("region_not_null", "region IS NOT NULL"),
        Rule("type_not_null", "store_type IS NOT NULL"),
    ],
    "sales_orders": [
        Rule("pk_not_null", "order_id IS NOT NULL", "drop"),
        Rule("customer_fk", "customer_id IS NOT NULL"),
        Rule("store_fk", "store_id IS NOT NULL"),
        Rule("product_fk", "product_id IS NOT NULL"),
        Rule("date_not_null", "order_date IS NOT NULL"),
        Rule("date_not_future", "order_date <= :now"),
        Rule("date_not_too_old", "order_date >= TIMESTAMP '2020-01-01T00:00:00Z'"),
        Rule("quantity_positive", "quantity > 0"),
        Rule("price_positive", "unit_price > 0"),
        Rule("total_positive", "total_amount > 0"),
        Rule("discount_valid", "discount_amount >= 0"),
        Rule("status_valid", f"order_status IN {ORDER_STATUSES}"),
        Rule(
            "total_calc_valid",
            "abs(total_amount - (quantity * unit_price - discount_amount)) <= total_amount * 0.05",
        ),
    ],
    "payment_transactions": [
        Rule("pk_not_null", "payment_id IS NOT NULL", "drop"),
        Rule("order_fk", "order_id IS NOT NULL"),
        Rule("status_valid", f"payment_status IN {PAYMENT_STATUSES}"),
        *_PAYOUT_RULES,
        Rule("txn_date_valid", "transaction_date <= :now"),
    ],
    "shipping_details": [
        Rule("pk_not_null", "shipping_id IS NOT NULL", "drop"),
        Rule("order_fk", "order_id IS NOT NULL"),
        Rule("cost_valid", "shipping_cost >= 0"),
        Rule("status_valid", f"shipping_status IN {SHIPPING_STATUSES}"),
        Rule("shipped_not_future", "shipped_date IS NULL OR shipped_date <= :now"),
        Rule("delivery_after_ship", "(actual_delivery >= shipped_date) IS NOT FALSE"),
    ],
    "inventory_movements": [
        Rule("pk_not_null", "movement_id IS NOT NULL", "drop"),
        Rule("product_fk", "product_id IS NOT NULL"),
        Rule("quantity_not_zero", "quantity != 0"),
        Rule("type_valid", f"movement_type IN {MOVEMENT_TYPES}"),
        Rule("date_valid", "movement_date <= :now"),
    ],
    "product_reviews": [
        Rule("pk_not_null", "review_id IS NOT NULL", "drop"),
        Rule("product_fk", "product_id IS NOT NULL"),
        Rule("customer_fk", "customer_id IS NOT NULL"),
        Rule("order_fk", "order_id IS NOT NULL"),
        Rule("rating_valid", "rating BETWEEN 1 AND 5"),
        Rule("date_valid", "review_date <= :now"),
    ],
    "ad_spend": [
        Rule("date_not_null", "date IS NOT NULL", "drop"),
        Rule("spend_positive", "spend_sar > 0", "drop"),
        Rule("date_not_future", "date <= :today"),
        Rule("impressions_valid", "impressions >= 0"),
        Rule("clicks_valid", "clicks >= 0"),
        Rule("conversions_valid", "conversions >= 0"),
        Rule("clicks_lte_impressions", "impressions IS NULL OR clicks <= impressions"),
        Rule("platform_not_null", "platform IS NOT NULL"),
        Rule("campaign_not_null", "campaign_name IS NOT NULL"),
    ],
    "competitor_pricing": [
        Rule("pk_not_null", "scrape_id IS NOT NULL", "drop"),
        Rule("price_positive", "current_price > 0"),
        Rule("original_price_valid", "original_price IS NULL OR original_price > 0"),
        Rule("discount_valid", "(discount_percentage BETWEEN 0 AND 100) IS NOT FALSE"),
        Rule("competitor_not_null", "competitor_name IS NOT NULL"),
        Rule("product_not_null", "product_name IS NOT NULL"),
        Rule("scrape_date_valid", "scrape_date <= :today"),
        Rule("rating_valid", "(rating BETWEEN 0 AND 5) IS NOT FALSE"),
    ],
    "exchange_rates": [
        Rule("date_not_null", "date IS NOT NULL", "drop"),
        Rule("date_not_future", "date <= :today"),
        Rule("rate_positive", "exchange_rate > 0"),
        Rule("inverse_valid", "inverse_rate IS NULL OR inverse_rate > 0"),
        Rule("base_not_null", "base_currency IS NOT NULL"),
        Rule("target_not_null", "target_currency IS NOT NULL"),
    ],
    "payment_settlements": [
        Rule("pk_not_null", "gateway_transaction_id IS NOT NULL", "drop"),
        *_PAYOUT_RULES,
        Rule("txn_date_valid", "transaction_date <= :today"),
        Rule("status_not_null", "status IS NOT NULL"),
        Rule("gateway_not_null", "gateway IS NOT NULL"),
    ],
    "supplier_invoices": [
        Rule("pk_not_null", "invoice_number IS NOT NULL", "drop"),
        _fault_rule("missing_po", "po_number IS NULL"),
        _fault_rule(
            "bad_email",
            f"contact_email LIKE '%.invalid' OR NOT {full_match_sql('contact_email', EMAIL_PATTERN)}",
        ),
        _fault_rule(
            "wrong_total",
            _amount_mismatch_sql(
                "total_amount",
                f"{to_decimal_sql('line_total')} + {to_decimal_sql('vat_amount')}",
            ),
        ),
        _fault_rule(
            "wrong_vat",
            _amount_mismatch_sql(
                "vat_amount", f"{VAT_RATE} * {to_decimal_sql('line_total')}"
            ),
        ),
        _fault_rule("due_before_invoice", "due_date < invoice_date"),
        _fault_rule("overpaid", "amount_paid > total_amount"),
        _fault_rule("unknown_status", f"status NOT IN {INVOICE_STATUSES}"),
    ],
    "return_requests": [
        Rule("pk_not_null", "return_request_id IS NOT NULL", "drop"),
        _fault_rule("missing_reason", "return_reason IS NULL"),
        _fault_rule("negative_refund", "refund_amount < 0"),
        _fault_rule("resolved_before_request", "resolution_date < request_date"),
        _fault_rule("unknown_status", f"status NOT IN {RETURN_STATUSES}"),
    ],
    "shipping_manifests": [
        Rule("pk_not_null", "scan_id IS NOT NULL", "drop"),
        _fault_rule("missing_tracking", "tracking_number IS NULL"),
        _fault_rule("bad_weight", "weight_kg <= 0 OR weight_kg > 15"),
        _fault_rule("unknown_event", f"event_type NOT IN {SCAN_EVENTS}"),
    ],
    "clickstream": [
        Rule("pk_not_null", "event_id IS NOT NULL", "drop"),
        _fault_rule("missing_session", "session_id IS NULL"),
        _fault_rule("missing_user_agent", "user_agent IS NULL"),
        _fault_rule("bot", f"lower(referrer) = '{BOT_REFERRER}'"),
        _fault_rule("unknown_event", f"event_type NOT IN {STOREFRONT_EVENTS}"),
        _fault_rule(
            "missing_product", f"product_id IS NULL AND event_type IN {PRODUCT_EVENTS}"
        ),
    ],
    "social_media": [
        Rule("pk_not_null", "post_id IS NOT NULL", "drop"),
        _fault_rule("missing_engagement", "likes IS NULL OR shares IS NULL"),
        _fault_rule("negative_engagement", "likes < 0 OR shares < 0"),
        _fault_rule("bot", f"likes = {BOT_LIKES_THRESHOLD}"),
        _fault_rule("unknown_sentiment", f"sentiment NOT IN {SENTIMENTS}"),
        _fault_rule("unknown_language", f"language NOT IN {LANGUAGES}"),
    ],
    "push_notifications": [
        Rule("pk_not_null", "notification_id IS NOT NULL", "drop"),
        _fault_rule("missing_token", "device_token IS NULL"),
        _fault_rule("opened_undelivered", "opened AND delivery_status != 'delivered'"),
        _fault_rule("opened_before_sent", "opened_at < sent_at"),
    ],
    "customer_segmentation": [
        Rule(
            "scores_valid",
            "recency_score BETWEEN 1 AND 5 AND frequency_score BETWEEN 1 AND 5"
            " AND monetary_score BETWEEN 1 AND 5",
        ),
        Rule(
            "total_valid",
            "rfm_total = recency_score + frequency_score + monetary_score",
        ),
        Rule("churn_valid", "churn_probability BETWEEN 0 AND 1"),
        Rule("segment_valid", f"segment IN {SEGMENTS}"),
    ],
    "demand_forecasts": [
        Rule("demand_valid", "predicted_demand >= 0"),
        Rule("bounds_valid", "predicted_demand BETWEEN lower_bound AND upper_bound"),
        Rule("confidence_valid", "confidence_level = 0.95"),
        Rule("date_valid", "forecast_date >= training_date"),
    ],
}

GOLD_RULES = {
    "dim_date": [
        Rule("valid_date_key", "date_key IS NOT NULL"),
        Rule("valid_full_date", "full_date IS NOT NULL"),
    ],
    "dim_customers": [
        Rule("valid_customer_key", "customer_key IS NOT NULL"),
        Rule("valid_customer_id", "customer_id IS NOT NULL"),
    ],
    "dim_products": [
        Rule("valid_product_key", "product_key IS NOT NULL"),
        Rule("valid_unit_price", "unit_price >= 0"),
        Rule("valid_cost_price", "cost_price >= 0"),
    ],
    "dim_stores": [Rule("valid_store_key", "store_key IS NOT NULL")],
    "dim_payment_method": [Rule("valid_payment_key", "payment_method_key IS NOT NULL")],
    "fact_sales": [
        Rule("valid_fact_key", "fact_sales_key IS NOT NULL"),
        Rule("valid_quantity", "quantity > 0"),
        Rule("valid_final_amount", "final_amount >= 0 OR is_refund = 1"),
    ],
    "fact_ad_spend": [Rule("valid_ad_key", "fact_ad_spend_key IS NOT NULL")],
    "fact_competitor_pricing": [
        Rule("valid_competitor_key", "fact_competitor_key IS NOT NULL")
    ],
}
