"""Test reports against hand-computed results and check their physical plans."""

from datetime import date, timedelta

import pytest

from tests.support import get_physical_plan, utc, values
from tillhouse.analytics.currency import (
    exchange_rate_calendar,
    sales_in_foreign_currency,
)
from tillhouse.analytics.customers import with_rfm_scores, with_segment
from tillhouse.analytics.finance import invoice_ageing, settlement_reconciliation
from tillhouse.analytics.fulfilment import shipment_scan_plan
from tillhouse.analytics.sessions import session_funnel
from tillhouse.cli import available_jobs
from tillhouse.operators.frames import literal_frame

REPORTS = {
    name: job
    for name, job in available_jobs().items()
    if job.__module__.startswith("tillhouse.analytics")
    and "model" not in job.__module__
}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_broadcast_cross_join_or_python_udf(
    spark, empty_folder, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(REPORTS[name](spark, empty_folder))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "Python", "InPandas")
        if node in plan
    ]


def test_rfm_segments_at_score_boundaries(spark):
    rfm_by_segment = {
        "Champions": (90, 100, 20_000),
        "Loyal": (91, 100, 20_000),
        "New": (90, 49, 0),
        "Potential Loyalist": (180, 10, 1_000),
        "Promising": (180, 9, 1_000),
        "Need Attention": (181, 50, 0),
        "About to Sleep": (365, 49, 0),
        "Cant Lose": (366, 100, 0),
        "At Risk": (366, 99, 0),
        "Hibernating": (None, 0, None),
    }
    rfm_df = literal_frame(
        spark,
        [(segment, *metrics) for segment, metrics in rfm_by_segment.items()],
        "expected string, recency_days int, total_orders bigint, total_spend double",
    )
    actual = values(with_segment(with_rfm_scores(rfm_df)), "expected", "segment")
    assert actual == [(segment, segment) for segment in sorted(rfm_by_segment)]


def test_exchange_rates_are_forward_filled_only(spark, sources):
    quotes = {"2024-06-01": 0.25, "2024-06-03": 0.5, "2025-01-01": 9}
    sources.deliver(
        "exchange_rates", *({"date": d, "exchange_rate": r} for d, r in quotes.items())
    )
    rates = dict(
        values(exchange_rate_calendar(spark, sources.folder), "date", "inverse_rate")
    )
    days = [date(2024, 5, 31), date(2024, 6, 2), date(2024, 12, 31)]
    assert len(rates) == 366
    assert [rates[day] for day in days] == [None, 4, 2]

    orders = (
        {"order_id": n, "order_date": utc(str(day))} for n, day in enumerate(days)
    )
    sources.add("sales_orders", *orders)
    sales_df = sales_in_foreign_currency(spark, sources.folder)
    assert values(
        sales_df, "year_month", "unconverted_orders", "revenue_converted"
    ) == [
        ("2024-05", 1, None),
        ("2024-06", 0, 115 * 0.25),
        ("2024-12", 0, 115 * 0.5),
    ]


def test_settlement_reconciliation_classifies_each_outcome(spark, sources):
    sources.add("sales_orders", *({"order_id": order_id} for order_id in range(1, 6)))
    for i, order_id in enumerate([1, 1, 2, 3, 4]):
        sources.add("payment_transactions", {"payment_id": i, "order_id": order_id})
    for i, (order_id, amount) in enumerate(
        [(1, 115.02), (2, 115.03), (3, 1), (3, 2), (5, 115)]
    ):
        settlement = {
            "gateway_transaction_id": i,
            "merchant_order_id": order_id,
            "amount": amount,
        }
        sources.deliver("payment_settlements", settlement)
    outcomes = values(
        settlement_reconciliation(spark, sources.folder), "order_id", "outcome"
    )
    expected = ["matched", "mismatch", "multiple", "unsettled", "unexpected"]
    assert [outcome for _, outcome in outcomes] == expected


def test_invoice_ageing_buckets_by_days_overdue(spark, sources):
    buckets = {0: "current", 1: "1-30", 30: "1-30", 31: "31-60", 90: "61-90", 91: "90+"}
    for days in buckets:
        invoice_date = date(2025, 1, 1) - timedelta(days=30 + days)
        sources.deliver(
            "supplier_invoices", {"invoice_number": days, "invoice_date": invoice_date}
        )
    ageing_df = invoice_ageing(spark, sources.folder)
    assert dict(values(ageing_df, "days_overdue", "bucket")) == buckets
    assert set(values(ageing_df, "open_amount")) == {300}


def test_returned_shipment_ends_at_return_hub(spark, sources):
    sources.add("customers", {})
    sources.add("sales_orders", {"order_status": "Returned"})
    scans_df = shipment_scan_plan(spark, sources.folder)
    assert values(scans_df, "event_seq", "event_type", "event_date", "location") == [
        (1, "picked_up", date(2024, 6, 2), "Warehouse"),
        (2, "in_transit", date(2024, 6, 3), "Sorting Hub"),
        (3, "out_for_delivery", date(2024, 6, 3), "Testville"),
        (4, "returned", date(2024, 6, 7), "Return Hub"),
    ]


def test_funnel_counts_skipped_steps_and_excludes_sessions_without_page_view(
    spark, sources
):
    events = [
        ("a", "page_view"),
        ("a", "add_to_cart"),
        ("b", "page_view"),
        ("c", "add_to_cart"),
    ]
    sources.add(
        "clickstream",
        *(
            {"event_id": s + event_type, "session_id": s, "event_type": event_type}
            for s, event_type in events
        ),
    )
    funnel = values(
        session_funnel(spark, sources.folder), "step", "sessions", "rate_from_previous"
    )
    assert funnel == [(1, 2, None), (2, 1, 0.5), (3, 1, 1), (4, 0, 0), (5, 0, None)]
