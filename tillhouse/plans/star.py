"""Star schema definitions: the builder and dependencies of each gold table."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans import dimensions, facts


@dataclass(frozen=True)
class Dimension:
    """A dimension that ``build`` derives from one silver table, requiring only ``columns``."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    key: str
    natural_key: str
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Fact:
    """A fact table. ``build`` takes the silver ``sources`` in order, then a dict of dimensions.

    ``build_to_store`` returns the same rows, but may repartition them by month for writing.
    """

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    dimensions: tuple[str, ...]
    build_to_store: Callable[..., DataFrame] | None = None


DIMENSIONS = {
    "dim_date": Dimension(
        dimensions.dates,
        "sales_orders",
        "date_key",
        "full_date",
        columns=("order_date",),
    ),
    "dim_customers": Dimension(
        dimensions.customers, "customers", "customer_key", "customer_id"
    ),
    "dim_products": Dimension(
        dimensions.products, "products", "product_key", "product_id"
    ),
    "dim_stores": Dimension(dimensions.stores, "stores", "store_key", "store_id"),
    "dim_payment_method": Dimension(
        dimensions.payment_methods,
        "payment_transactions",
        "payment_method_key",
        "payment_method",
        columns=("payment_method", "payment_gateway"),
    ),
}

FACTS = {
    "fact_sales": Fact(
        facts.sales,
        ("sales_orders", "payment_transactions", "shipping_details"),
        tuple(DIMENSIONS),
        build_to_store=partial(facts.sales, to_store=True),
    ),
    "fact_ad_spend": Fact(facts.ad_spend, ("ad_spend",), ("dim_date",)),
    "fact_competitor_pricing": Fact(
        facts.competitor_pricing, ("competitor_pricing",), ("dim_date", "dim_products")
    ),
}

GOLD_TABLES = (*DIMENSIONS, *FACTS)


def silver_sources(names: Iterable[str]) -> list[str]:
    """Return the silver tables that the given gold tables read."""
    sources = set()
    for name in names:
        sources.update(
            FACTS[name].sources if name in FACTS else [DIMENSIONS[name].source]
        )
    return sorted(sources)
