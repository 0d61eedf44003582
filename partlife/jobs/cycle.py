"""Entry point for the daily pipeline: update the detail store or run a conversion from it."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs import convert as conversion
from partlife.jobs.sync import detail_store, sync
from partlife.plans.summary import summarize
from partlife.sources.tables import Snapshot, read_snapshot
from partlife.storage.releases import Release
from partlife.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def details_root(warehouse_dir: str) -> str:
    """Return the root path of the warehouse's detail store."""
    return f"{warehouse_dir}/details"


def relations_root(warehouse_dir: str) -> str:
    """Return the root path of the warehouse's published relations."""
    return f"{warehouse_dir}/relations"


def current_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> Snapshot:
    """Read the raw lists and the detail store, using the raw details if no store exists yet."""
    snapshot = read_snapshot(spark, data_dir)
    store = detail_store(spark, details_root(warehouse_dir))
    return replace(snapshot, details=store.read()) if store.exists() else snapshot


def run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    *,
    update: bool = False,
    convert: bool = False,
    strict: bool = False,
    run_key: str | None = None,
) -> None:
    """Run an update or a conversion on a warehouse. `convert` takes precedence if both are set.

    `strict` and `run_key` apply only to the conversion.
    """
    if convert:
        snapshot = current_snapshot(spark, data_dir, warehouse_dir)
        conversion.convert(snapshot, relations_root(warehouse_dir), strict, run_key)
    elif update:
        sync(detail_store(spark, details_root(warehouse_dir)), data_dir)
    else:
        log.warning("Nothing to do: ask for update or convert")


def sync_then_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update, convert, and return each component's placement based on the refreshed histories."""
    warehouse_dir = output or new_scratch_path(spark, "warehouse")
    run(spark, data_dir, warehouse_dir, update=True)
    run(spark, data_dir, warehouse_dir, convert=True)

    release = Release.current(spark, relations_root(warehouse_dir))
    tables = conversion.stored_base_tables(release)
    counts_df = (
        tables["installations"].groupBy(F.col("component_id").alias("id")).count()
    )
    return (
        summarize(tables)
        .join(counts_df, "id", "left")
        .select(
            "id",
            "status",
            "bike_id",
            "parent_component_id",
            "bike",
            "added_at",
            "distance_km",
            F.coalesce("count", F.lit(0)).alias("installation_count"),
        )
    )
