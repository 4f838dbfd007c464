"""Test that silver data quality rules flag the expected invalid rows and pass the default rows."""

from datetime import timedelta

import pytest

from tests.samples import NOON, DEFAULT_ROWS
from tests.support import records, utc, values
from tillhouse.operators.frames import literal_frame, trim_text
from tillhouse.operators.rules import broken_rules
from tillhouse.plans.cleaning import normalise
from tillhouse.plans.tables import SourceViews
from tillhouse.quality.faults import feed_faults_engagement, feed_faults_supply
from tillhouse.quality.quarantine import write_quarantine_table
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.settings import Settings
from tillhouse.sources.schemas import FEEDS

NOW = Settings().as_of
FUTURE_TIME = NOW + timedelta(seconds=1)

# Per source: pairs of (default row overrides, exact rule violations expected).
CASES = {
    "customers": [
        ({"created_at": NOW, "phone": "1234567"}, ""),
        ({"created_at": None}, ""),
        (
            {"created_at": FUTURE_TIME, "phone": " 123456 "},
            "created_not_future phone_valid",
        ),
        ({"customer_id": None, "email": "a@b.c"}, "email_valid pk_not_null"),
        ({"customer_name": None, "city": None}, "city_not_null name_not_null"),
        ({"region": None, "email": None}, "email_valid region_not_null"),
    ],
    "products": [
        ({"cost_price": 50.0, "current_stock": 0}, ""),
        ({"unit_price": 0.0}, "price_gte_cost price_positive"),
        ({"cost_price": None}, "cost_positive price_gte_cost"),
        ({"product_id": None, "current_stock": -1}, "pk_not_null stock_valid"),
        ({"product_name": None, "brand": None}, "brand_not_null name_not_null"),
        ({"category": None}, "category_not_null"),
    ],
    "stores": [
        ({"store_name": ""}, ""),
        ({"store_id": None, "store_name": None}, "name_not_null pk_not_null"),
        ({"city": None, "store_type": None}, "city_not_null type_not_null"),
        ({"region": None}, "region_not_null"),
    ],
    "sales_orders": [
        ({"order_date": utc("2020-01-01"), "total_amount": 105.0}, ""),
        ({"order_date": utc("2019-12-31T23:59:59")}, "date_not_too_old"),
        (
            {"order_date": FUTURE_TIME, "total_amount": 106.0},
            "date_not_future total_calc_valid",
        ),
        ({"order_date": None}, "date_not_future date_not_null date_not_too_old"),
        ({"order_id": None, "customer_id": None}, "customer_fk pk_not_null"),
        ({"store_id": None, "product_id": None}, "product_fk store_fk"),
        ({"quantity": 0, "total_amount": 0.0}, "quantity_positive total_positive"),
        ({"unit_price": None}, "price_positive total_calc_valid"),
        (
            {"discount_amount": -1.0, "order_status": "lost"},
            "discount_valid status_valid",
        ),
    ],
    "payment_transactions": [
        ({"net_amount": 113.01, "settlement_date": None}, ""),
        (
            {"net_amount": 112.95, "payment_status": "lost"},
            "net_calc_valid status_valid",
        ),
        ({"gateway_fee": None}, "fee_valid net_calc_valid"),
        ({"amount": 0.0, "net_amount": -2.0}, "amount_positive net_positive"),
        ({"transaction_date": FUTURE_TIME}, "settlement_logic txn_date_valid"),
        ({"payment_id": None, "order_id": None}, "order_fk pk_not_null"),
        ({"payment_method": None}, "method_not_null"),
    ],
    "shipping_details": [
        ({"shipped_date": None, "shipping_cost": 0.0}, ""),
        ({"shipped_date": FUTURE_TIME}, "delivery_after_ship shipped_not_future"),
        ({"shipping_cost": -1.0, "shipping_status": None}, "cost_valid status_valid"),
        ({"shipping_id": None, "order_id": None}, "order_fk pk_not_null"),
    ],
    "inventory_movements": [
        ({"quantity": 0, "movement_type": "theft"}, "quantity_not_zero type_valid"),
        ({"movement_id": None, "product_id": None}, "pk_not_null product_fk"),
        ({"movement_date": FUTURE_TIME}, "date_valid"),
    ],
    "product_reviews": [
        ({"rating": 5}, ""),
        ({"rating": 6, "review_date": None}, "date_valid rating_valid"),
        ({"review_id": None, "product_id": None}, "pk_not_null product_fk"),
        ({"customer_id": None, "order_id": None}, "customer_fk order_fk"),
    ],
    "ad_spend": [
        ({"date": "2025-01-01", "clicks": 1000}, ""),
        ({"date": "2025-01-02", "spend_sar": 0}, "date_not_future spend_positive"),
        ({"date": None}, "date_not_future date_not_null"),
        (
            {"impressions": None, "conversions": -1},
            "conversions_valid impressions_valid",
        ),
        ({"clicks": None}, "clicks_lte_impressions clicks_valid"),
        (
            {"platform": None, "campaign_name": None},
            "campaign_not_null platform_not_null",
        ),
    ],
    "competitor_pricing": [
        ({"original_price": None, "discount_percentage": 100, "rating": None}, ""),
        (
            {"original_price": 0, "current_price": 0},
            "original_price_valid price_positive",
        ),
        ({"discount_percentage": 100.1, "rating": 5.1}, "discount_valid rating_valid"),
        ({"scrape_id": None, "scrape_date": None}, "pk_not_null scrape_date_valid"),
        (
            {"competitor_name": None, "product_name": None},
            "competitor_not_null product_not_null",
        ),
    ],
    "exchange_rates": [
        ({"inverse_rate": None}, ""),
        ({"date": "2024-13-01"}, "date_not_future date_not_null"),
        ({"exchange_rate": 0, "inverse_rate": 0}, "inverse_valid rate_positive"),
        (
            {"base_currency": None, "target_currency": None},
            "base_not_null target_not_null",
        ),
    ],
    "payment_settlements": [
        ({"gateway_fee": -2}, "fee_valid net_calc_valid"),
        ({"amount": 0, "net_amount": -2}, "amount_positive net_positive"),
        ({"transaction_date": "2025-01-02"}, "settlement_logic txn_date_valid"),
        (
            {"gateway_transaction_id": None, "status": None},
            "pk_not_null status_not_null",
        ),
        ({"payment_method": None, "gateway": None}, "gateway_not_null method_not_null"),
    ],
    "supplier_invoices": [
        (
            {
                "total_amount": 345.04,
                "vat_amount": 45.02,
                "contact_email": None,
                "status": None,
            },
            "",
        ),
        ({"vat_amount": 45.03}, "wrong_total wrong_vat"),
        ({"po_number": None, "contact_email": "a@b.INVALID"}, "bad_email missing_po"),
        (
            {"due_date": "2024-05-31", "amount_paid": 345.01},
            "due_before_invoice overpaid",
        ),
        ({"status": "lost"}, "unknown_status"),
    ],
    "return_requests": [
        (
            {"return_reason": None, "refund_amount": -1},
            "missing_reason negative_refund",
        ),
        ({"resolution_date": "2024-05-31"}, "resolved_before_request"),
        ({"status": "lost"}, "unknown_status"),
    ],
    "shipping_manifests": [
        ({"weight_kg": 15}, ""),
        ({"weight_kg": 15.01, "tracking_number": None}, "bad_weight missing_tracking"),
        ({"event_type": "lost"}, "unknown_event"),
    ],
    "social_media": [
        ({"likes": None, "shares": -1}, "missing_engagement negative_engagement"),
        ({"likes": 10_000, "sentiment": "mixed"}, "bot unknown_sentiment"),
        ({"language": "fr"}, "unknown_language"),
    ],
    "push_notifications": [
        (
            {"device_token": None, "delivery_status": "failed"},
            "missing_token opened_undelivered",
        ),
        ({"opened_at": "2024-06-01T14:00:00+03:00"}, "opened_before_sent"),
    ],
    "clickstream": [
        ({"product_id": None}, ""),
        ({"product_id": None, "event_type": "add_to_cart"}, "missing_product"),
        (
            {"session_id": None, "user_agent": None},
            "missing_session missing_user_agent",
        ),
        ({"referrer": " Bot/Crawler", "event_type": "wish"}, "bot unknown_event"),
        ({"product_id": None, "event_type": "remove_from_cart"}, "missing_product"),
    ],
}


def _broken(df, name):
    rows = records(df.select(broken_rules(SILVER_RULES[name], NOW).alias("rules")))
    return [" ".join(row["rules"]) for row in rows]


@pytest.mark.parametrize("name", CASES)
def test_rows_violate_exactly_the_expected_rules(spark, sources, name):
    overrides, expected = zip(({}, ""), *CASES[name], strict=True)
    if name in FEEDS and name != "clickstream":
        sources.deliver(name, *overrides)
    else:
        sources.add(name, *overrides)
    normalised_df = normalise(
        trim_text(SourceViews(spark, sources.folder).bronze(name)), name
    )
    assert _broken(normalised_df, name) == list(expected)
    warning_rules = {rule.name for rule in SILVER_RULES[name] if rule.action == "warn"}
    assert warning_rules <= set(" ".join(expected).split())


def test_invalid_model_outputs_violate_rules(spark):
    scores_ddl = (
        "recency_score int, frequency_score int, monetary_score int, rfm_total int"
    )
    customers_df = literal_frame(
        spark,
        [(1, 5, 3, 9, 1.0, "Loyal"), (1, 6, 3, 9, 1.1, "Royal")],
        f"{scores_ddl}, churn_probability double, segment string",
    )
    expected_violations = "churn_valid scores_valid segment_valid total_valid"
    assert _broken(customers_df, "customer_segmentation") == ["", expected_violations]

    prediction_ddl = "lower_bound double, predicted_demand double, upper_bound double"
    forecasts_df = literal_frame(
        spark,
        [
            (0, 0, 1, 0.95, NOW.date(), NOW.date()),
            (0, -1, 1, 0.9, NOON.date(), NOW.date()),
        ],
        f"{prediction_ddl}, confidence_level double, forecast_date date, training_date date",
    )
    expected_violations = "bounds_valid confidence_valid date_valid demand_valid"
    assert _broken(forecasts_df, "demand_forecasts") == ["", expected_violations]


def test_quarantine_stores_full_rows_with_rule_violations(spark, lake, sources):
    sources.add(
        "sales_orders", {}, {"order_id": 2, "store_id": None}, {"order_id": None}
    )
    write_quarantine_table(
        lake,
        "sales_orders",
        SourceViews(spark, sources.folder).candidates("sales_orders"),
    )
    quarantine_df = lake.read("ops", "quarantine_sales_orders")
    assert set(DEFAULT_ROWS["sales_orders"]) < set(quarantine_df.columns)
    assert values(quarantine_df, "order_id", "broken_rules", "dropped") == [
        (None, ["pk_not_null"], True),
        ("2", ["store_fk"], False),
    ]


def test_group_level_faults_flag_every_record_in_the_group(spark, sources):
    scans = [
        ("1", 1),
        ("1", 2),
        ("1", None),
        (None, 1),
        (None, 2),
        ("2", 1),
        ("2", None),
    ]
    rows = (
        {"scan_id": i, "order_id": order_id, "weight_kg": weight}
        for i, (order_id, weight) in enumerate(scans)
    )
    sources.deliver("shipping_manifests", *rows)
    sources.add(
        "clickstream",
        *({"event_id": event_id, "event_type": "search"} for event_id in "ab"),
    )
    sources.deliver(
        "push_notifications", {}, {"notification_id": "N-2", "customer_id": None}
    )
    faults_df = feed_faults_supply(spark, sources.folder)
    faults_df = faults_df.union(feed_faults_engagement(spark, sources.folder)).filter(
        "faulty_rows > 0"
    )
    assert values(faults_df, "fault", "faulty_rows", "records") == [
        ("orphan_event", 2, 2),
        ("unknown_customer", 1, 2),
        ("weight_conflict", 3, 7),
    ]
