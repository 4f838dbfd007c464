"""Test dimensions, facts and the sales mart against hand-calculated results."""

from hashlib import md5
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, values
from tillhouse.plans.facts import order_lines
from tillhouse.plans.gold import build_star
from tillhouse.plans.mart import build_dimensions, build_mart, order_fact
from tillhouse.plans.silver import backfill
from tillhouse.plans.star import DIMENSIONS, silver_sources
from tillhouse.plans.tables import SourceViews, StoredTables
from tillhouse.storage import lakehouse


def _collect_gold_rows(spark, sources, table_name, *columns):
    return values(SourceViews(spark, sources.folder).gold(table_name), *columns)


def test_unmapped_regions_default_to_northern_for_customers_and_other_for_stores(
    spark, sources
):
    regions = list(enumerate([" Makkah Region", "Asir Region", "riyadh region", None]))
    sources.add(
        "customers", *({"customer_id": i, "region": region} for i, region in regions)
    )
    sources.add("stores", *({"store_id": i, "region": region} for i, region in regions))
    customers = _collect_gold_rows(
        spark, sources, "dim_customers", "customer_id", "region_zone"
    )
    stores = _collect_gold_rows(spark, sources, "dim_stores", "store_id", "region_zone")
    assert [zone for _, zone in customers] == [
        "Western",
        "Southern",
        "Northern",
        "Northern",
    ]
    assert [zone for _, zone in stores] == ["Western", "Other", "Other", "Other"]


def test_price_tier_margin_and_stock_status_boundary_values(spark, sources):
    expected = [
        (None, None, "Luxury", None, "In Stock"),
        (0.0, 0, "Budget", None, "Out of Stock"),
        (100.0, 5, "Mid-Range", 70.0, "Low Stock"),
        (960.0, 6, "Premium", 96.88, "In Stock"),
        (2000.0, -1, "Luxury", 98.5, "Out of Stock"),
    ]
    for i, (price, stock, *_) in enumerate(expected):
        sources.add(
            "products", {"product_id": i, "unit_price": price, "current_stock": stock}
        )
    columns = [
        "unit_price",
        "current_stock",
        "price_tier",
        "margin_pct",
        "stock_status",
    ]
    assert _collect_gold_rows(spark, sources, "dim_products", *columns) == expected


def test_date_dimension_spans_one_month_back_and_two_years_ahead(spark, sources):
    sources.add("sales_orders", {})
    days = _collect_gold_rows(
        spark, sources, "dim_date", "date_key", "day_short", "quarter_label"
    )
    assert len(days) == 30 + 1 + 730
    assert (days[0], days[-1]) == (
        (20240502, "Thu", "Q2-2024"),
        (20260601, "Mon", "Q2-2026"),
    )


def _add_two_orders(sources):
    sources.add("products", {})
    orphan_order = {
        "order_id": 2,
        "product_id": 9,
        "order_status": "Refunded",
        "order_date": None,
    }
    sources.add("sales_orders", {"order_status": "returned"}, orphan_order)
    voucher_payment = {"payment_id": 10, "payment_method": "voucher"}
    sources.add("payment_transactions", {"payment_id": 9}, voucher_payment)
    sources.add("shipping_details", *({"shipping_id": i} for i in range(3)))


def test_fact_sales_has_one_row_per_payment_and_shipment_pair(spark, sources):
    _add_two_orders(sources)
    columns = ["order_id", "product_key", "date_key", "estimated_profit", "is_refund"]
    row = ("1", md5(b"1").hexdigest(), 20240601, 115 - 2 * 30 - 2 - 10, 0)
    assert _collect_gold_rows(spark, sources, "fact_sales", *columns) == [row] * 6 + [
        ("2", None, None, 115, 1)
    ]


def test_mart_has_one_row_per_order_and_valid_foreign_keys(spark, lake, sources):
    _add_two_orders(sources)
    build_mart(lake, SourceViews(spark, sources.folder))
    joined = lake.read("mart", "fact_orders")
    for name, dimension in DIMENSIONS.items():
        joined = joined.join(lake.read("mart", name), dimension.key)
    assert values(
        joined, "order_id", "payment_type", "price_tier", "estimated_profit"
    ) == [
        ("1", "Other", "Budget", 115 - 2 * 30 - 2 * 2 - 3 * 10),
        ("2", "Unknown", "Unknown", 115),
    ]


def test_ad_ratios_are_null_when_denominator_is_zero(spark, sources):
    sources.deliver(
        "ad_spend", {}, {"platform": "TESTADS", "impressions": 0, "conversions": 0}
    )
    key = md5(b"2024-06-01|Summer|testads|SA").hexdigest()
    columns = ["fact_ad_spend_key", "ctr_pct", "cost_per_conversion"]
    assert _collect_gold_rows(spark, sources, "fact_ad_spend", *columns) == [
        (key, None, None),
        (key, 4, 26.67),
    ]


def test_competitor_offers_left_join_products_by_name(spark, sources):
    sources.add(
        "products",
        {},
        {"product_id": 2, "product_name": "TEST KETTLE ", "unit_price": 40},
    )
    sources.deliver(
        "competitor_pricing", {}, {"scrape_id": 2, "product_name": "Not ours"}
    )
    columns = ["scrape_id", "price_diff_pct", "competitive_position"]
    assert _collect_gold_rows(spark, sources, "fact_competitor_pricing", *columns) == [
        ("1", -10, "We are more expensive"),
        ("1", 12.5, "We are cheaper"),
        ("2", None, "Same price"),
    ]


def test_fact_sales_is_unchanged_with_broadcast_disabled_and_hot_keys_split(
    spark, odd_folder, configure
):
    expected = SourceViews(spark, odd_folder).gold("fact_sales").toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.tillhouse.hot_key_rows", 50)
    assert_same_rows(SourceViews(spark, odd_folder).gold("fact_sales"), expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_skewed_order_lines_are_distributed_across_partitions(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.tillhouse.hot_key_rows", 1000)
    payments, shipments = (
        spark.range(900).selectExpr(
            "string(id DIV 900) AS order_id", f"string(id) AS {key}"
        )
        for key in ("payment_id", "shipping_id")
    )
    lines = order_lines(payments.select("order_id").limit(1), payments, shipments)
    rows_per_partition = values(lines.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(rows_per_partition) == 900 * 900
    assert max(rows_per_partition) < 900 * 900 / 3


def test_orders_are_shuffled_once_by_order_id_and_once_by_customer_id(
    spark, lake, odd_folder, configure
):
    views = SourceViews(spark, odd_folder)
    dimensions = build_dimensions(lake, views)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(order_fact(views, dimensions))
    order_payment_shipment_shuffles = 3
    order_customer_shuffles = 2
    assert (
        plan.count("Exchange hashpartitioning(order_id")
        == order_payment_shipment_shuffles
    )
    assert (
        plan.count("Exchange hashpartitioning(customer_id") == order_customer_shuffles
    )


def test_surrogate_keys_are_joined_after_write_shuffle(spark, lake, odd_folder):
    views = SourceViews(spark, odd_folder)
    table_names = [*DIMENSIONS, "fact_sales"]
    backfill(lake, views, silver_sources(table_names))
    with patch.object(
        lakehouse, "replace_partitioned", wraps=lakehouse.replace_partitioned
    ) as spy:
        build_star(lake, table_names)
    after_shuffle, before_shuffle = get_physical_plan(spy.call_args.args[0]).split(
        "REBALANCE_PARTITIONS"
    )
    assert after_shuffle.count("BroadcastHashJoin") == len(DIMENSIONS)
    assert "md5" not in before_shuffle
    assert_same_rows(StoredTables(lake).gold("fact_sales"), views.gold("fact_sales"))
