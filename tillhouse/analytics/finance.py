"""Finance analytics: gateway settlements, supplier invoice ageing and audit sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, year_month
from tillhouse.functions.keys import in_sample
from tillhouse.functions.labels import case_when, map_to_label, map_to_value
from tillhouse.functions.money import (
    VAT_RATE,
    to_decimal,
    round_half_up,
    rounded_difference,
    sum_or_zero,
    total,
)
from tillhouse.plans.dimensions import PAYMENT_TYPES
from tillhouse.plans.tables import open_tables
from tillhouse.quality.rulebook import AMOUNT_TOLERANCE, NET_AMOUNT_CHECK

PAYMENT_ROUTES = {"card": PAYMENT_TYPES["Card"], "bnpl": PAYMENT_TYPES["BNPL"]}

# Days until an invoice is due, by supplier payment terms.
TERM_DAYS = {"Net30": 30, "Net60": 60}
MAX_TERM_DAYS = 90
# Inclusive upper bound on days overdue for each ageing bucket.
AGEING_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}

AUDIT_SAMPLE_FRACTION = 0.25


def get_paid_orders(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return one row per order in ``year`` that has payments, with its payment count."""
    payment_counts = payments.groupBy("order_id").agg(F.count("*").alias("payments"))
    return orders.filter(in_year("order_date", year)).join(payment_counts, "order_id")


def reconcile(expected_orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Full outer join expected orders with gateway settlements and classify each order's outcome."""
    settlement_totals = (
        settlements.filter("merchant_order_id IS NOT NULL")
        .groupBy(F.col("merchant_order_id").alias("order_id"))
        .agg(F.count("*").alias("settlements"), total("amount").alias("settled"))
    )
    difference = rounded_difference("settled", "final_amount")
    outcome = case_when(
        [
            (F.isnull("is_expected"), "unexpected"),
            (F.isnull("settlements"), "unsettled"),
            (F.col("settlements") > 1, "multiple"),
            (F.abs(difference) <= AMOUNT_TOLERANCE, "matched"),
        ],
        "mismatch",
    )
    return (
        expected_orders.withColumn("is_expected", F.lit(True))
        .join(settlement_totals, "order_id", "full")
        .select(
            "order_id",
            "final_amount",
            F.zeroifnull("settlements").alias("settlements"),
            round_half_up(F.col("settled")).alias("settled_amount"),
            difference.alias("difference"),
            outcome.alias("outcome"),
        )
    )


def summarise_settlements(settlements: DataFrame) -> DataFrame:
    """Aggregate volume, fees, net amount mismatches and payout lag by gateway, route and month."""
    return settlements.groupBy(
        "gateway",
        map_to_label("payment_method", PAYMENT_ROUTES, "other").alias("route"),
        year_month("transaction_date").alias("year_month"),
    ).agg(
        F.count("*").alias("settlements"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("amount", "gateway_fee", "net_amount")
        ),
        F.count_if(F.expr(f"({NET_AMOUNT_CHECK}) IS NOT TRUE")).alias("mismatches"),
        F.avg(F.datediff("settlement_date", "transaction_date")).alias("avg_lag_days"),
    )


def age_invoices(invoices: DataFrame, as_of_date: date) -> DataFrame:
    """Recompute each invoice's totals and due date, and bucket its open balance by days overdue."""
    line_total = F.round(to_decimal("unit_cost") * F.col("quantity"), 2)
    vat = F.round(line_total * VAT_RATE, 2)
    balance = line_total + vat - F.zeroifnull(to_decimal("amount_paid"))
    due_date = F.date_add(
        "invoice_date", map_to_value("payment_terms", TERM_DAYS, MAX_TERM_DAYS)
    )
    days_since_due = F.datediff(F.lit(as_of_date), due_date)
    aged_invoices = invoices.select(
        "invoice_number",
        "supplier_id",
        round_half_up(line_total).alias("line_total"),
        round_half_up(vat).alias("vat_amount"),
        round_half_up(line_total + vat).alias("total_amount"),
        round_half_up(F.when(balance < 0, 0).otherwise(balance)).alias("open_amount"),
        due_date.alias("due_date"),
        F.when(days_since_due < 0, 0).otherwise(days_since_due).alias("days_overdue"),
    )
    buckets = [
        (F.col("open_amount") == 0, "settled"),
        (F.isnull("open_amount") | F.isnull("days_overdue"), "unknown"),
        *(
            (F.col("days_overdue") <= max_days, name)
            for name, max_days in AGEING_BUCKETS.items()
        ),
    ]
    return aged_invoices.withColumn("bucket", case_when(buckets, "90+"))


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the report year's paid orders against gateway settlements."""
    tables = open_tables(spark, folder)
    expected_orders = get_paid_orders(
        tables.silver("sales_orders", "order_id", "order_date", "final_amount"),
        tables.silver("payment_transactions", "order_id"),
        tables.settings.report_year,
    )
    return reconcile(expected_orders, tables.silver("payment_settlements"))


def gateway_settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each gateway's settled amounts, fees and mismatches by payment route and month."""
    return summarise_settlements(
        open_tables(spark, folder).silver("payment_settlements")
    )


def invoice_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute supplier invoices with VAT and payment terms, and age the outstanding balances."""
    tables = open_tables(spark, folder)
    return age_invoices(tables.silver("supplier_invoices"), tables.settings.today)


def order_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 25% of the report year's paid orders, deterministically by order ID."""
    tables = open_tables(spark, folder)
    is_sampled = in_sample("order_id", AUDIT_SAMPLE_FRACTION)
    orders = tables.silver(
        "sales_orders", "order_id", "order_date", "order_status", "final_amount"
    )
    payments = tables.silver("payment_transactions", "order_id")
    return get_paid_orders(
        orders.filter(is_sampled),
        payments.filter(is_sampled),
        tables.settings.report_year,
    )
