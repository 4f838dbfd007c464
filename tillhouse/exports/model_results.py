"""Export segmentation and forecast results, and ingest them back into the lakehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import segmentation
from tillhouse.analytics.demand import forecasts
from tillhouse.operators.frames import union_all
from tillhouse.plans.bronze import store_snapshot
from tillhouse.plans.silver import clean_snapshot
from tillhouse.plans.tables import Tables, open_tables
from tillhouse.quality.rulebook import SILVER_RULES
from tillhouse.sources.schemas import MODEL_EXPORTS
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import make_scratch_folder
from tillhouse.storage.writes import create_overwrite_writer


@dataclass(frozen=True)
class ModelSpec:
    """The result builder, model version and partition columns of an export."""

    results: Callable[[Tables], DataFrame]
    version: str
    folders: tuple[str, ...] = ()


MODELS = {
    "customer_segmentation": ModelSpec(segmentation, "rfm-rules-1"),
    "demand_forecasts": ModelSpec(
        forecasts, "seasonal-average-1", folders=("year", "month")
    ),
}


def export_results(tables: Tables, name: str, path: str) -> None:
    """Overwrite the Parquet export at ``path``, adding model version and timestamp columns."""
    model = MODELS[name]
    metadata_cols = {
        "model_version": F.lit(model.version),
        MODEL_EXPORTS[name].version: F.current_timestamp(),
    }
    create_overwrite_writer(
        model.results(tables).withColumns(metadata_cols)
    ).partitionBy(*model.folders).parquet(path)


def read_results(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an export with its declared schema and column order, regardless of partitioning."""
    export = MODEL_EXPORTS[name]
    return spark.read.schema(export.schema).parquet(path).select(*export.fields)


def ingest_results(lake: Lakehouse, name: str, path: str) -> None:
    """Load an export into bronze and then silver, where redelivered rows are deduplicated."""
    store_snapshot(lake, name, read_results(lake.spark, name, path), "model_export")
    clean_snapshot(lake, name)


def validate_results(lake: Lakehouse) -> DataFrame:
    """Return bronze and silver row counts and silver failure counts for each export and rule."""

    def validate_export(name: str) -> DataFrame:
        failure_counts = {
            rule.name: F.expr(f"count_if(NOT {rule.holds_sql(lake.settings.as_of)})")
            for rule in SILVER_RULES[name]
        }
        bronze_count = lake.read("bronze", f"bronze_{name}").agg(F.count("*")).scalar()
        return (
            lake.read("silver", f"silver_{name}")
            .agg(F.count("*"), *failure_counts.values())
            .toDF("silver_rows", *failure_counts)
            .unpivot("silver_rows", None, "rule", "failed_records")
            .withColumns({"feed": F.lit(name), "bronze_rows": bronze_count})
            .select("feed", "rule", "bronze_rows", "silver_rows", "failed_records")
        )

    return union_all(map(validate_export, MODELS))


def _export_and_read_back(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{make_scratch_folder(spark)}/{name}"
    export_results(open_tables(spark, folder), name, path)
    return read_results(spark, name, path).drop(
        "model_version", MODEL_EXPORTS[name].version
    )


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Export every customer's scores, segment, twelve-month value and churn band."""
    return _export_and_read_back(spark, folder, "customer_segmentation")


def demand_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Export a 90-day seasonal demand forecast, with bounds, for every product and store."""
    return _export_and_read_back(spark, folder, "demand_forecasts")
