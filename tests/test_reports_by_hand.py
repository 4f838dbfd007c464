"""Test reports against hand-calculated results, covering nulls, ties and boundary values."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.samples import NOON, make_feed_line
from tests.support import records, utc, values
from tillhouse.cli import available_jobs

JOBS = available_jobs()
DAY = timedelta(days=1)


@pytest.fixture
def report(spark, sources):
    return lambda name: JOBS[name](spark, sources.folder)


def with_sequential_ids(id_column, *rows, kind=int):
    return [{id_column: kind(row_id), **row} for row_id, row in enumerate(rows, 1)]


def test_campaign_ratios_use_totals_and_are_zero_for_invalid_denominators(
    sources, report
):
    sources.deliver(
        "ad_spend",
        {"spend_sar": 0.5, "clicks": 5, "revenue_sar": 1.0},
        {"spend_sar": 0.5, "clicks": 3, "revenue_sar": None, "platform": "TESTADS"},
        {"campaign_name": None, "clicks": -2, "impressions": None, "conversions": None},
    )
    assert values(report("ad_campaign_kpis")) == [
        (None, "testads", "2024-06", 0, -2, 0, 80, 200, 2.5, 0, 0),
        ("Summer", "testads", "2024-06", 2000, 8, 6, 1, 1, 1, 0.13, 0.5),
    ]


def test_spend_calendar_covers_every_day_with_inclusive_season_bounds(sources, report):
    sources.deliver(
        "ad_spend", {"date": "2024-11-30", "spend_sar": 21}, {"platform": None}
    )
    days = {
        str(day): tuple(rest)
        for day, _, *rest in values(report("ad_spend_season_calendar"))
    }
    assert len(days) == report("ad_spend_season_calendar").count() == 366
    assert days["2024-11-30"] == ("white_friday", 3, 0.7, 21, approx(10))
    assert days["2024-12-01"] == days["2024-04-10"] == ("regular", 1, 1, 0, 0)
    assert days["2024-03-10"] == days["2024-04-09"] == ("ramadan", 2, 1, 0, 0)
    assert days["2024-09-23"] == ("national_day", 1.8, 1, 0, 0)
    assert days["2024-08-31"] == ("summer", 0.8, 0.7, 0, 0)


def test_spend_and_sales_use_null_safe_join_on_category(sources, report):
    sources.add("products", {})
    excluded_orders = [
        {"order_status": "CANCELLED"},
        {"order_status": None},
        {"order_date": None},
    ]
    orphan_order = {"product_id": 9, "final_amount": -5.0}
    sources.add(
        "sales_orders",
        *with_sequential_ids(
            "order_id", {"final_amount": 160.0}, orphan_order, *excluded_orders
        ),
    )
    uncategorised = {"campaign_name": "Other", "campaign_category": None}
    sources.deliver("ad_spend", {}, uncategorised, {"date": "2024-07-01"})
    assert values(report("ad_spend_versus_sales")) == [
        ("2024-06", None, 80, 200, 1, -5, None),
        ("2024-06", "electronics", 80, 200, 1, 160, 0.5),
        ("2024-07", "electronics", 80, 200, 0, 0, None),
    ]


def test_discounts_are_rounded_before_tolerance_check(sources, report):
    offers = [
        {"discount_percentage": 25.15},
        {"discount_percentage": 24.84},
        {"current_price": 2001, "original_price": 2000, "discount_percentage": None},
        {"current_price": 0},
        {"original_price": None},
    ]
    sources.deliver("competitor_pricing", *with_sequential_ids("scrape_id", *offers))
    assert values(report("competitor_discounts")) == [
        ("C1", "2024-06", 3, 2, approx((25 + 25 - 0.1) / 3), 25, 1)
    ]


def test_price_comparison_uses_latest_offer_per_competitor(sources, report):
    products = [{}, {"unit_price": None}, {"product_name": "Unrivalled"}]
    sources.add("products", *with_sequential_ids("product_id", *products))
    sources.deliver(
        "competitor_pricing",
        {"scrape_id": 9, "current_price": 10},
        {"scrape_id": 10, "current_price": 60},
        {
            "scrape_id": 11,
            "current_price": 5,
            "scrape_timestamp": "2024-05-01T00:00:00Z",
        },
        {"scrape_id": 12, "competitor_id": "C2"},
        {"scrape_id": 13, "competitor_id": "C10", "in_stock": False},
        {"scrape_id": 14, "competitor_id": "C3", "current_price": 50},
        {"scrape_id": 15, "competitor_id": None, "current_price": 1},
    )
    assert values(report("competitor_position_summary")) == [
        ("1", 50, 4, 2, 1, 45, "C10"),
        ("2", None, 4, 0, 0, 45, "C10"),
        ("3", 50, 0, 0, 0, None, None),
    ]


def _add_demand(sources):
    later_order = {"order_date": NOON + 8 * DAY}
    edge_cases = [
        {"order_date": None},
        {"order_status": "Cancelled"},
        {"store_id": None},
    ]
    sources.add(
        "sales_orders", *with_sequential_ids("order_id", {}, later_order, *edge_cases)
    )


def test_average_demand_includes_undated_orders_and_is_null_for_zero_day_span(
    sources, report
):
    _add_demand(sources)
    assert values(report("historical_demand")) == [
        ("1", None, 1, 0, None),
        ("1", "1", 3, 8, 0.38),
    ]


def test_forecast_rounds_intermediate_results(sources, report):
    _add_demand(sources)
    sources.add("products", {}, {"product_id": 2, "category": "Food"})
    sources.add("stores", {})
    columns = ["predicted_demand", "prediction_std", "lower_bound", "upper_bound"]
    rows = values(report("demand_forecasts"), "product_id", "forecast_date", *columns)
    forecasts = {
        (product_id, str(day)): tuple(metrics) for product_id, day, *metrics in rows
    }
    assert len(rows) == 2 * 90
    assert forecasts["1", "2025-01-01"] == (0.4, 0.1, 0.2, 0.6)
    assert (
        forecasts["2", "2025-01-01"]
        == forecasts["2", "2025-03-30"]
        == (2.0, 0.5, 1.0, 3.0)
    )
    assert forecasts["2", "2025-01-03"] == (1.5, 0.4, 0.7, 2.3)
    assert (
        forecasts["2", "2025-02-28"]
        == forecasts["2", "2025-03-29"]
        == (3.4, 0.9, 1.6, 5.2)
    )


def _add_customers(sources):
    sources.add(
        "customers",
        *with_sequential_ids("customer_id", {}, {}, {}, {"email": "invalid"}),
    )
    recent_order = {"order_date": utc("2024-10-03T23:00"), "final_amount": 0.01}
    sources.add(
        "sales_orders",
        *with_sequential_ids("order_id", recent_order, {"final_amount": 999.99}),
    )
    sources.add("sales_orders", {"order_id": 3, "final_amount": None})


def test_customer_segments_and_predictions_with_and_without_orders(sources, report):
    _add_customers(sources)
    columns = """
        recency_days total_orders total_spend avg_order_value rfm_total segment clv_12_months
        churn_probability predicted_annual_orders
    """
    no_orders_row = (None, 0, None, None, 3, "Hibernating", 150, 0.85, 3)
    assert values(report("customer_segmentation"), *columns.split()) == [
        no_orders_row,
        no_orders_row,
        (90, 3, 1000, 500, 4 + 1 + 2, "New", 6250, 0.3, 12),
    ]


def test_segments_are_sorted_by_size_descending(sources, report):
    _add_customers(sources)
    assert [tuple(row.values()) for row in records(report("segment_distribution"))] == [
        ("Hibernating", 2, 2 / 3, 0, 0, 300),
        ("New", 1, 1 / 3, 3, 1000, 6250),
    ]


def test_bot_posts_count_as_mentions_but_not_engagement(sources, report):
    posts = [
        {},
        {"likes": 10_000},
        {"likes": -1, "shares": None, "store_mentioned": None},
    ]
    sources.deliver("social_media", *with_sequential_ids("post_id", *posts, kind=str))
    group_key = ("testnet", "positive", "en")
    assert values(report("social_sentiment_rollup")) == [
        ("day", *group_key, None, date(2024, 6, 1), 3, 1, 2, 2, 2),
        ("overall", *group_key, None, None, 3, 1, 2, 2, 2),
        ("store", *group_key, None, None, 1, 0, -1, 0, 1),
        ("store", *group_key, "Test Store", None, 2, 1, 3, 2, 1),
    ]


def test_open_metrics_exclude_undelivered_notifications_and_negative_delays(
    sources, report
):
    opened_immediately, opened_before_sent = (
        {"opened_at": f"2024-06-01T{hour}:00:00Z"} for hour in (12, 11)
    )
    failed = {"delivery_status": "Failed"}
    notifications = [
        {},
        opened_immediately,
        opened_before_sent,
        {"opened": None},
        failed,
        failed | {"channel": None},
    ]
    sources.deliver(
        "push_notifications",
        *with_sequential_ids("notification_id", *notifications, kind=str),
    )
    assert values(report("notification_rates")) == [
        ("parcel", None, 1, 0, 0, 0, None, None),
        ("parcel", "app", 5, 4, 3, 0.8, 0.75, 15),
    ]


def test_settlement_summary_treats_null_fee_as_mismatch_and_includes_early_payouts(
    sources, report
):
    settlements = [
        {"net_amount": 113.01},
        {
            "payment_method": "MADA",
            "net_amount": 113.03,
            "settlement_date": "2024-05-31",
        },
        {"payment_method": None, "gateway_fee": None, "settlement_date": None},
    ]
    sources.deliver(
        "payment_settlements",
        *with_sequential_ids("gateway_transaction_id", *settlements),
    )
    assert values(report("gateway_settlement_summary")) == [
        ("testpay", "card", "2024-06", 2, 230, 4, 226.04, 1, 0.5),
        ("testpay", "other", "2024-06", 1, 115, 0, 113, 1, None),
    ]


def test_delivery_sla_deadline_is_inclusive(sources, report):
    delivery_times = [
        utc("2024-06-03T23:59"),
        utc("2024-06-04T00:00"),
        NOON - DAY,
        None,
    ]
    unmatched_region = {"delivery_region": "riyadh region", "shipped_date": None}
    shipments = [
        *({"actual_delivery": delivered_at} for delivered_at in delivery_times),
        unmatched_region,
    ]
    sources.add("shipping_details", *with_sequential_ids("shipping_id", *shipments))
    assert values(report("delivery_sla")) == [
        ("testpost", "Riyadh Region", 2, 4, 1, 1, 0.5, 2.5),
        ("testpost", "riyadh region", 7, 1, 0, 0, None, None),
    ]


def test_return_rates_count_order_amount_once_per_request(sources, report):
    orders = [
        {},
        {"final_amount": 0.0},
        {"order_date": None},
        {"order_status": "cancelled"},
        {},
    ]
    sources.add("sales_orders", *with_sequential_ids("order_id", *orders))
    requests = [
        {},
        {"refund_amount": None, "resolution_date": None},
        {"order_id": "2", "return_reason": None, "resolution_date": "2024-05-30"},
        {"order_id": "3"},
        {"order_id": "01"},
    ]
    sources.deliver(
        "return_requests", *with_sequential_ids("return_request_id", *requests)
    )
    assert values(report("return_rates")) == [
        ("2024-06", None, "refunded", 1, 4, 0.25, 57.5, None, -2),
        ("2024-06", "damaged", "refunded", 2, 4, 0.5, 57.5, 0.25, 3),
    ]


def test_session_attributes_come_from_first_event_including_nulls(sources, report):
    sources.add(
        "clickstream",
        {"event_id": "1", "event_timestamp": "soon", "event_type": "Checkout_Start"},
        {"event_id": "10", "device_type": None},
        {"event_id": "9", "referrer": "BOT/crawler"},
        {
            "event_id": "2",
            "session_id": "V-2",
            "event_type": "search",
            "event_timestamp": None,
        },
        {"event_id": "3", "session_id": None},
    )
    assert values(report("session_summary")) == [
        ("V-1", None, "direct", 3, 4, NOON, NOON, True, False),
        ("V-2", "mobile", "direct", 1, 0, None, None, False, True),
    ]


def test_sales_rollup_counts_distinct_orders_and_known_customers(sources, report):
    for table in ("customers", "products", "stores"):
        sources.add(table, {})
    orphan_order = {
        "customer_id": 9,
        "store_id": 9,
        "order_date": None,
        "order_status": "Refunded",
    }
    sources.add(
        "sales_orders",
        *with_sequential_ids("order_id", {}, {"final_amount": None}, orphan_order),
    )
    sources.add(
        "payment_transactions",
        *with_sequential_ids("payment_id", {}, {}, {"order_id": 2}),
    )
    june_metrics = (2, 1, 0, 115, 115 - 60 - 4)
    undated_metrics = (1, 0, 1, 115, 115 - 60)
    assert values(report("star_sales_rollup")) == [
        ("detail", "2024-06", "Central", "Budget", "Card", *june_metrics),
        ("detail", "Unknown", "Unknown", "Budget", "Unknown", *undated_metrics),
        ("month", "2024-06", None, None, None, *june_metrics),
        ("month", "Unknown", None, None, None, *undated_metrics),
        ("total", None, None, None, None, 3, 1, 1, 230, 106),
    ]


def test_dropped_parents_create_orphans_but_null_foreign_keys_do_not(sources, report):
    sources.add("customers", {}, {"customer_id": 2, "email": "invalid"})
    orders = ({"customer_id": customer_id} for customer_id in (1, 2, 2, 3, None))
    sources.add("sales_orders", *with_sequential_ids("order_id", *orders))
    counts_by_fk = {row[:2]: row[2:] for row in values(report("foreign_key_check"))}
    assert len(counts_by_fk) == 11
    assert counts_by_fk["sales_orders", "customer_id"] == (5, 1, 3, 2)
    assert counts_by_fk["sales_orders", "store_id"] == (5, 0, 5, 1)
    assert counts_by_fk["product_reviews", "order_id"] == (0, 0, 0, 0)


def test_duplicate_rates_count_only_exact_duplicates(sources, report):
    line = make_feed_line("ad_spend")
    sources.deliver("ad_spend", line, f"{line} ", "broken")
    sources.deliver("ad_spend", line, "broken", at=NOON)
    sources.add("clickstream", {}, {}, {}, {"event_id": "E-2"})
    assert values(report("feed_duplicate_rates")) == [
        ("ad_spend", 5, 3, 2, 0.4),
        ("clickstream", 4, 2, 2, 0.5),
    ]


def test_gold_rules_count_repeated_order_lines_and_exempt_refunds(sources, report):
    refund = {"final_amount": -1.0, "order_status": "refunded"}
    sources.add("products", {"unit_price": 0.0, "cost_price": None})
    invalid_order = {"quantity": 0, "final_amount": -1.0}
    sources.add("sales_orders", *with_sequential_ids("order_id", invalid_order, refund))
    sources.add("payment_transactions", *with_sequential_ids("payment_id", {}, {}))
    counts_by_rule = {
        rule: tuple(counts) for _, rule, _, *counts in values(report("quality_gold"))
    }
    assert len(counts_by_rule) == 14
    assert (
        counts_by_rule["valid_quantity"]
        == counts_by_rule["valid_final_amount"]
        == (1, 2)
    )
    assert (counts_by_rule["valid_unit_price"], counts_by_rule["valid_cost_price"]) == (
        (1, 0),
        (0, 1),
    )
    assert counts_by_rule["valid_ad_key"] == (0, 0)


def test_hourly_traffic_groups_by_event_time_and_flags_events_over_an_hour_late(
    sources, report
):
    events = [
        {"received_at": utc("2024-06-01T13:00:00")},
        {"received_at": utc("2024-06-01T13:00:01"), "event_type": " Add_To_Cart "},
        {
            "event_timestamp": "2024-06-01T14:59:59+03:00",
            "store_id": None,
            "event_type": None,
        },
        {"event_timestamp": "noon"},
    ]
    sources.add("clickstream", *with_sequential_ids("event_id", *events, kind=str) * 2)
    assert values(report("stream_hourly_traffic")) == [
        (utc("2024-06-01T11:00"), None, 1, 0, 0, 0, 0),
        (NOON, "1", 2, 1, 1, 0, 1),
    ]


def test_stock_ledger_orders_null_dates_first(sources, report):
    undated = {"movement_date": None, "quantity": 5}
    august = {"movement_date": utc("2024-08-01T00:00"), "quantity": -(2**31)}
    movements = with_sequential_ids(
        "movement_id", {}, {"quantity": None}, {"quantity": 1}, undated, august
    )
    sources.add("inventory_movements", *movements)
    assert values(report("stock_ledger")) == [
        ("1", "1", None, 1, 0, 5, 0, 5),
        ("1", "1", "2024-06", 3, 5, 1, 2, 4),
        ("1", "1", "2024-08", 1, 4, 0, 2**31, 4 - 2**31),
    ]


def test_stock_is_reordered_on_the_day_it_reaches_reorder_level(sources, report):
    toy = {
        "category": "Toys",
        "current_stock": 4,
        "reserved_stock": None,
        "reorder_level": 1,
    }
    products = [toy, toy | {"current_stock": None}, toy | {"current_stock": 999}]
    sources.add("products", *with_sequential_ids("product_id", *products))
    assert values(report("replenishment_plan"))[0] == ("1", 4, 0, None, None, 0, 0)
    sources.add("stores", {})
    expected_demand = approx(30 * 2.6 + 16 * 1.1 + 44 * 1.5)
    assert values(report("replenishment_plan")) == [
        ("1", 4, expected_demand, date(2025, 1, 2), date(2025, 1, 3), 159, 4770),
        ("2", None, expected_demand, None, None, None, None),
        ("3", 999, expected_demand, None, None, 0, 0),
    ]


def test_ratings_include_unreviewed_and_unknown_products(sources, report):
    sources.add("products", {}, {"product_id": 2})
    reviews = [
        {},
        {"rating": 1, "verified_purchase": None},
        {"product_id": None, "rating": 6},
    ]
    sources.add("product_reviews", *with_sequential_ids("review_id", *reviews))
    assert values(report("product_ratings")) == [
        (None, None, 1, 0, 0, 0, 0, 0, 1, None, 1, 1),
        ("1", "Test Kettle", 2, 1, 0, 0, 1, 0, 0, 2.5, 1, 0.5),
        ("2", "Test Kettle", 0, 0, 0, 0, 0, 0, 0, None, 0, None),
    ]


def test_cohort_assignment_ignores_cancelled_orders(sources, report):
    cancelled_order = {
        "order_date": utc("2024-01-01T00:00"),
        "order_status": "Cancelled",
    }
    repeat_order = {"order_date": utc("2025-01-01T00:00"), "final_amount": -30.0}
    sources.add(
        "sales_orders",
        *with_sequential_ids(
            "order_id", {}, {"customer_id": 2}, cancelled_order, repeat_order
        ),
    )
    assert values(report("customer_cohort_retention")) == [
        ("2024-06", 0, 2, 2, 1, 2, 230, 115),
        ("2024-06", 7, 2, 1, 0.5, 1, -30, 100),
    ]


def test_attribution_uses_seven_day_lookback_and_prefers_notifications_on_ties(
    sources, report
):
    second = timedelta(seconds=1)
    order_times = [
        NOON - second,
        NOON,
        NOON + 7 * DAY + second,
        NOON + 7 * DAY + 2 * second,
        None,
    ]
    sources.add(
        "sales_orders",
        *with_sequential_ids("order_id", *({"order_date": ts} for ts in order_times)),
    )
    sources.add(
        "clickstream", {}, {"event_id": "Z", "event_timestamp": "2024-06-01T12:00:01Z"}
    )
    sources.deliver("push_notifications", {"opened_at": "2024-06-01T12:00:01Z"})
    assert values(
        report("order_attribution"), "order_id", "touch_type", "touch_source"
    ) == [
        ("1", "none", None),
        ("2", "visit", "direct"),
        ("3", "notification", "parcel"),
        ("4", "none", None),
        ("5", "none", None),
    ]


def test_order_stage_is_furthest_milestone_regardless_of_dates(sources, report):
    sources.add("sales_orders", {}, {"order_id": 2})
    failed_payment = {"order_id": 2, "payment_status": "failed"}
    sources.add(
        "payment_transactions",
        *with_sequential_ids("payment_id", {}, {}, failed_payment),
    )
    early_delivery = {"shipped_date": None, "actual_delivery": NOON - DAY}
    sources.add(
        "shipping_details", *with_sequential_ids("shipping_id", {}, early_delivery)
    )
    sources.deliver("payment_settlements", {})
    columns = (
        "order_id paid_on days_to_ship days_to_deliver days_to_settle stage".split()
    )
    assert values(report("fact_order_lifecycle"), *columns) == [
        ("1", date(2024, 6, 1), 0, -1, 2, "delivered"),
        ("2", None, None, None, None, "ordered"),
    ]


def test_audit_quarantines_rows_once_and_skips_orphan_check_for_null_keys(
    sources, report
):
    sources.add("customers", {})
    sources.add(
        "sales_orders", {}, {}, {"order_id": None}, {"order_id": 2, "store_id": None}
    )
    assert values(report("daily_audit_run")) == [
        ("silver_sales_orders", "", "product_id,store_id", False, 1),
        ("silver_sales_orders", "pk_not_null", "", True, 1),
        ("silver_sales_orders", "store_fk", "product_id", False, 1),
    ]
