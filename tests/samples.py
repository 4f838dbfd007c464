"""Small source tables. All names, addresses and tokens in them are made up for the tests."""

import csv
import io
import json
import os
import shutil
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS

NOON = utc("2024-06-01T12:00")
NEXT_MORNING = utc("2024-06-02T06:00")
_AUDIT_FIELDS = {"created_at": NOON, "updated_at": NOON}
_LOCATION_FIELDS = {"city": "Testville", "region": "Riyadh Region"}

# One default row per source that passes all data quality rules.
DEFAULT_ROWS = {
    "customers": {
        "customer_id": 1,
        "customer_name": "Test Customer",
        "email": "customer@example.com",
        "phone": "+0001234567",
        **_LOCATION_FIELDS,
        **_AUDIT_FIELDS,
    },
    "products": {
        "product_id": 1,
        "product_name": "Test Kettle",
        "category": "Electronics",
        "subcategory": "Kitchen",
        "brand": "Testbrand",
        "unit_price": 50.0,
        "cost_price": 30.0,
        "current_stock": 20,
        "reorder_level": 5,
        "reserved_stock": 1,
        "product_status": "Active",
        **_AUDIT_FIELDS,
    },
    "stores": {
        "store_id": 1,
        "store_name": "Test Store",
        **_LOCATION_FIELDS,
        "store_type": "Mall",
        **_AUDIT_FIELDS,
    },
    "sales_orders": {
        "order_id": 1,
        "customer_id": 1,
        "store_id": 1,
        "product_id": 1,
        "order_date": NOON,
        "order_status": "Delivered",
        "quantity": 2,
        "unit_price": 50.0,
        "discount_amount": 0.0,
        "total_amount": 100.0,
        "vat_amount": 15.0,
        "final_amount": 115.0,
        "shipping_method": "Express",
        **_AUDIT_FIELDS,
    },
    "payment_transactions": {
        "payment_id": 1,
        "order_id": 1,
        "payment_method": "Visa",
        "payment_gateway": "Testpay",
        "amount": 115.0,
        "gateway_fee": 2.0,
        "net_amount": 113.0,
        "currency": "sar",
        "payment_status": "Paid",
        "settlement_status": "Settled",
        "transaction_id": "T-1",
        "transaction_date": NOON,
        "settlement_date": NEXT_MORNING,
        **_AUDIT_FIELDS,
    },
    "shipping_details": {
        "shipping_id": 1,
        "order_id": 1,
        "carrier": "Testpost",
        "tracking_number": "TRK1",
        "shipping_cost": 10.0,
        "shipping_status": "Delivered",
        "shipped_date": NOON,
        "estimated_delivery": NEXT_MORNING,
        "actual_delivery": NEXT_MORNING,
        "delivery_address": "1 Test Street",
        "delivery_city": "Testville",
        "delivery_region": "Riyadh Region",
        **_AUDIT_FIELDS,
    },
    "inventory_movements": {
        "movement_id": 1,
        "product_id": 1,
        "store_id": 1,
        "movement_type": "Sale",
        "quantity": -2,
        "movement_date": NOON,
        "reference_id": 1,
        "notes": "Sold",
    },
    "product_reviews": {
        "review_id": 1,
        "product_id": 1,
        "customer_id": 1,
        "order_id": 1,
        "rating": 4,
        "review_text": "Boils water",
        "review_date": NOON,
        "verified_purchase": True,
    },
    "ad_spend": {
        "date": "2024-06-01",
        "campaign_name": "Summer",
        "campaign_type": "Search",
        "campaign_category": "Electronics",
        "platform": "Testads",
        "impressions": 1000,
        "clicks": 40,
        "spend_sar": 80.0,
        "conversions": 3,
        "revenue_sar": 200.0,
        "roas": 2.5,
        "cpc": 2.0,
        "cpm": 80.0,
        "currency": "sar",
        "country": "sa",
    },
    "competitor_pricing": {
        "scrape_id": 1,
        "scrape_timestamp": "2024-06-01T12:00:00Z",
        "scrape_date": "2024-06-01",
        "competitor_id": "C1",
        "competitor_name": "Rival, Ltd.",
        "competitor_country": "sa",
        "product_name": "test kettle",
        "product_category": "Electronics",
        "product_subcategory": "Kitchen",
        "current_price": 45.0,
        "original_price": 60.0,
        "discount_percentage": 25.0,
        "currency": "sar",
        "in_stock": True,
        "rating": 4.5,
        "review_count": 12,
    },
    "exchange_rates": {
        "api_url": "https://rates.example/daily",
        "base_currency": "sar",
        "date": "2024-06-01",
        "exchange_rate": 0.25,
        "fetch_timestamp": "2024-06-01T12:00:00Z",
        "inverse_rate": 4.0,
        "source": "rates.example",
        "target_currency": "xts",
    },
    "payment_settlements": {
        "gateway_transaction_id": "G-1",
        "merchant_order_id": 1,
        "payment_method": "Visa",
        "transaction_date": "2024-06-01",
        "amount": 115.0,
        "currency": "sar",
        "gateway_fee": 2.0,
        "net_amount": 113.0,
        "status": "Settled",
        "settlement_date": "2024-06-03",
        "gateway": "Testpay",
        "country": "sa",
    },
    "supplier_invoices": {
        "invoice_number": "I-1",
        "invoice_date": "2024-06-01",
        "due_date": "2024-07-01",
        "supplier_id": "S1",
        "supplier_name": "Test Supplies",
        "contact_email": "Billing@example.com",
        "contact_phone": "+0007654321",
        "supplier_city": "Testville",
        "po_number": "P-1",
        "product_id": "1",
        "product_name": "Test Kettle",
        "brand": "Testbrand",
        "quantity": 10,
        "unit_cost": 30.0,
        "line_total": 300.0,
        "vat_amount": 45.0,
        "total_amount": 345.0,
        "currency": "sar",
        "payment_terms": "Net30",
        "status": "Pending",
        "amount_paid": 45.0,
    },
    "return_requests": {
        "return_request_id": "R-1",
        "order_id": "1",
        "customer_id": "1",
        "product_id": "1",
        "store_id": "1",
        "request_date": "2024-06-01",
        "return_reason": "Damaged",
        "status": "Refunded",
        "refund_amount": 57.5,
        "resolution_date": "2024-06-04",
        "resolution_notes": "Dented",
        "return_quantity": 1,
    },
    "shipping_manifests": {
        "scan_id": 1,
        "order_id": "1",
        "tracking_number": "TRK1",
        "carrier": "Testpost",
        "scan_date": "2024-06-01",
        "scan_timestamp": "2024-06-01T12:00:00Z",
        "event_type": "Picked_Up",
        "scan_location": "Dock 1",
        "weight_kg": 1.5,
        "customer_city": "Testville",
        "customer_region": "Riyadh Region",
    },
    "social_media": {
        "post_id": "M-1",
        "platform": "Testnet",
        "post_timestamp": "2024-06-01T12:00:00Z",
        "post_date": "2024-06-01",
        "author_id": "fan1",
        "language": "EN",
        "text": "Nice kettle",
        "sentiment": "Positive",
        "store_mentioned": "Test Store",
        "product_mentioned": "Test Kettle",
        "likes": 3,
        "shares": 2,
        "comments": 1,
    },
    "push_notifications": {
        "notification_id": "N-1",
        "customer_id": "1",
        "order_id": "1",
        "notification_type": "Parcel",
        "channel": "App",
        "device_token": "made-up-token",
        "title": "On its way",
        "sent_at": "2024-06-01T12:00:00Z",
        "delivery_status": "Delivered",
        "opened": True,
        "opened_at": "2024-06-01T12:30:00Z",
    },
    "clickstream": {
        "event_id": "E-1",
        "session_id": "V-1",
        "user_id": "user_1",
        "event_type": "Page_View",
        "event_timestamp": "2024-06-01T12:00:00Z",
        "page_url": "/",
        "product_id": "1",
        "store_id": "1",
        "device_type": "Mobile",
        "user_agent": "Testbrowser/1",
        "referrer": "Direct",
        "year": 2024,
        "month": 6,
        "day": 1,
        "received_at": NOON,
    },
    "flow_events": {
        "event_id": 1,
        "layer": "silver",
        "logged_at": utc("2025-01-01T00:00"),
        "event_type": "flow_progress",
        "details": "{}",
    },
}
_DEFAULT_LINE_ROW = {
    "line_id": 1,
    "feed": "",
    "file_path": "",
    "arrived_at": NOON,
    "line": "",
}
_DEFAULT_TABLE_ROWS = {
    name: DEFAULT_ROWS[name]
    for name in [*DATABASE_TABLES, "clickstream", "flow_events"]
}
_DEFAULT_TABLE_ROWS |= {
    "landing_csv": _DEFAULT_LINE_ROW,
    "landing_json": _DEFAULT_LINE_ROW,
}


def _schema(table: str) -> pa.Schema:
    inferred_schema = pa.Table.from_pylist([_DEFAULT_TABLE_ROWS[table]]).schema
    return pa.schema(
        (
            field.with_type(pa.int32())
            if field.type == "int64" and "_id" not in field.name
            else field
        )
        for field in inferred_schema
    )


def make_feed_line(feed: str, **changes: object) -> str:
    """Serialize the feed's default row as a CSV or JSON line, with ``changes`` applied."""
    fields = {name: DEFAULT_ROWS[feed][name] for name in FEEDS[feed].fields} | changes
    if FEEDS[feed].format == "json":
        return json.dumps(fields)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        str(value).lower() if isinstance(value, bool) else value
        for value in fields.values()
    )
    return buffer.getvalue()


def make_progress_details(*expectations: Mapping[str, object]) -> str:
    """Build the JSON payload of a flow progress event with data quality metrics."""
    return json.dumps(
        {"flow_progress": {"data_quality": {"expectations": expectations}}}
    )


class SourceFolder:
    """A directory of all source tables. Each append writes a new file for streams to pick up."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._file_numbers = count()
        # File streams process files in modification time order, so each needs a unique mtime.
        self._clock = count(NOON.timestamp())
        self._line_ids = count(10**9)
        for table in _DEFAULT_TABLE_ROWS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.append(table, [])

    def copy_from(self, source_dir: Path) -> None:
        """Append all rows from the tables in ``source_dir``."""
        for table in _DEFAULT_TABLE_ROWS:
            shutil.copyfile(source_dir / f"{table}.parquet", self._next_file(table))

    def append(self, table: str, rows: Sequence[Mapping[str, object]]) -> None:
        """Append complete rows to a table."""
        path = self._next_file(table)
        pq.write_table(pa.Table.from_pylist(rows, _schema(table)), path)
        os.utime(path, (next(self._clock),) * 2)

    def add(self, table: str, *changes: Mapping[str, object]) -> None:
        """Append one row per mapping in ``changes``, using defaults for unspecified fields."""
        self.append(table, [DEFAULT_ROWS[table] | change for change in changes])

    def deliver(
        self, feed: str, *lines: Mapping[str, object] | str, at: datetime = NEXT_MORNING
    ) -> None:
        """Add one file to the landing table. Lines are raw text or overrides of the default row."""
        file_format = FEEDS[feed].format
        partition_path = "/".join(
            f"{name}={getattr(at, name)}" for name in FEEDS[feed].folder_fields
        )
        metadata = {
            "feed": feed,
            "file_path": f"{feed}/{partition_path}/drop.{file_format}",
            "arrived_at": at,
        }
        raw_lines = (
            line if isinstance(line, str) else make_feed_line(feed, **line)
            for line in lines
        )
        self.append(
            f"landing_{file_format}",
            [
                metadata | {"line_id": next(self._line_ids), "line": text}
                for text in raw_lines
            ],
        )

    def _next_file(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet/part-{next(self._file_numbers)}.parquet"
