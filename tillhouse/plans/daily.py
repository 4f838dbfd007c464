"""The daily job: bronze, silver, gold, model exports and the audit, then the health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.exports.model_results import MODELS, export_results, ingest_results
from tillhouse.monitoring.run import TABLE_PROFILE, run_health_checks
from tillhouse.monitoring.violations import EVENT_LOG
from tillhouse.parallel import run_concurrently
from tillhouse.plans.bronze import OPERATIONAL_FEEDS, ingest
from tillhouse.plans.gold import build_star
from tillhouse.plans.lifecycle import build_lifecycle
from tillhouse.plans.silver import clean
from tillhouse.plans.tables import StoredTables
from tillhouse.quality.quarantine import audit
from tillhouse.sources.database import read_extract
from tillhouse.sources.schemas import DATABASE_TABLES, FEEDS
from tillhouse.storage import files
from tillhouse.storage.lakehouse import Lakehouse

SOURCES = (*FEEDS, *DATABASE_TABLES)


def refresh_models(lake: Lakehouse) -> None:
    """Export model results from the silver tables, then ingest them like any other source."""

    def refresh_model(name: str) -> None:
        export_results(StoredTables(lake), name, lake.export_path(name))
        ingest_results(lake, name, lake.export_path(name))

    run_concurrently(lake.spark, MODELS, refresh_model)


def refresh(lake: Lakehouse, folder: str, full: bool = True) -> dict:
    """Refresh the lakehouse from the sources in ``folder``, and return the health check result.

    Each layer reads the previous layer's output, and a failure stops downstream layers. The job
    is safe to rerun after an interruption at any point. A full refresh resets the streaming
    checkpoints and rebuilds their tables; an incremental refresh loads only new files into them.
    """
    if full:
        lake.start_over()
    ingest(lake, folder, SOURCES)
    clean(lake, SOURCES)
    stages = (build_star, build_lifecycle, refresh_models, audit)
    run_concurrently(lake.spark, stages, lambda stage: stage(lake))
    has_events = files.exists(lake.spark, f"{folder}/{EVENT_LOG}.parquet")
    events = read_extract(lake.spark, folder, EVENT_LOG) if has_events else None
    return run_health_checks(lake, events)


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh and return row counts for the 32 core tables, regardless of health."""
    lake = Lakehouse.scratch(spark)
    refresh(lake, folder)
    profile = lake.read("ops", TABLE_PROFILE)
    core_tables = profile.filter(~F.col("source").isin(*OPERATIONAL_FEEDS, *MODELS))
    return core_tables.select("layer", "table_name", "row_count")
