"""Update all streaming tables in a lakehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.parallel import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming import carts, parcels, resends, storefront

# Maps each streaming job to its source feed.
STREAM_JOBS = {
    storefront.update_hourly_traffic: "clickstream",
    storefront.update_visits: "clickstream",
    carts.update_open_carts: "clickstream",
    parcels.update_shipment_status: parcels.FEED,
    resends.suppress_resends: resends.FEED,
}


def update_stream_tables(lake: Lakehouse) -> None:
    """Run each streaming job on the rows appended to its bronze table since its last run."""

    def run_job(job: Callable[[Lakehouse, DataFrame], None]) -> None:
        # Watermark-based deduplication depends on batch boundaries; the aggregations don't.
        limit_batch_size = job is not resends.suppress_resends
        job(
            lake,
            lake.read_stream("bronze", f"bronze_{STREAM_JOBS[job]}", limit_batch_size),
        )

    run_concurrently(lake.spark, STREAM_JOBS, run_job)
    if lake.has("silver", "silver_products"):
        products = lake.read("silver", "silver_products")
        carts.refresh_abandoned_carts(lake, products, lake.settings.as_of)
