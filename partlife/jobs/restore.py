"""Rebuild the relations from list file backups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.convert import convert
from partlife.jobs.cycle import relations_root
from partlife.operators.keyed import lookup
from partlife.plans.normalize import get_source_column
from partlife.service import FEEDS
from partlife.sources.backups import (
    extract_backup_records,
    filter_by_feeds,
    parse_files,
    build_snapshot_from_elements,
)
from partlife.sources.tables import read_table
from partlife.storage.releases import Release, publish_table
from partlife.storage.scratch import materialize, new_scratch_path


def restore(files_df: DataFrame, details_df: DataFrame, warehouse: str) -> Release:
    """Convert the latest readable backup per account and feed, and quarantine unreadable files."""
    files_df = filter_by_feeds(files_df, FEEDS)
    parse_results_df = materialize(
        parse_files(files_df, with_bikes=True).drop("elements")
    )
    publish_table(
        parse_results_df.filter("reason IS NOT NULL"),
        "quarantine",
        f"{warehouse}/unreadable_files",
    )

    latest_keys_df = (
        parse_results_df.filter("reason IS NULL")
        .groupBy("user_id", "feed")
        .agg(F.max("taken_at").alias("taken_at"))
    )
    latest_files_df = lookup(
        files_df, latest_keys_df, ["user_id", "feed", "taken_at"], "semi"
    )
    records_df = extract_backup_records(latest_files_df, with_bikes=True)
    records_df = records_df.withColumn("list_pos", F.struct("file_id", "pos"))
    snapshot = build_snapshot_from_elements(
        records_df, details_df, explicit_nulls=("notes",)
    )
    return convert(snapshot, relations_root(warehouse))


def restore_from_backups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore all relations into a warehouse and return the components with their distance."""
    release = restore(
        read_table(spark, data_dir, "list_backups"),
        read_table(spark, data_dir, "component_details", missing_ok=True),
        output or new_scratch_path(spark, "warehouse"),
    )
    usage_df = release.read("component_usage")
    source_col = get_source_column(usage_df)
    distances_df = usage_df.filter(f"{source_col}.usage_type = 'current'").select(
        f"{source_col}.id", "distance"
    )
    return release.read("components").join(distances_df, "id", "left")
