"""Recovery drills: interrupt a job, restart it, and report the state visible to readers.

Drills write only to scratch folders, so they are always safe to run on real inputs and storage.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.convert import conversion_report, convert, stage_base_tables
from partlife.jobs.sync import (
    detail_store,
    list_store,
    prepare_refresh,
    commit_batch,
    sync,
)
from partlife.operators.keyed import union_all
from partlife.service import RETIRED_SUFFIX
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.keyed_table import KeyedTable
from partlife.storage.releases import Release
from partlife.storage.scratch import new_scratch_path


def convert_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published row counts per relation after a conversion is `stopped` and `restarted`.

    The baseline release, published before the interruption, is built from the bike list only.
    """
    output = new_scratch_path(spark, "relations")
    empty_dir = new_scratch_path(spark, "no-input")
    snapshot = read_snapshot(spark, data_dir)
    bikes_only = replace(
        snapshot,
        component_list=read_table(spark, empty_dir, "component_list", missing_ok=True),
        details=read_table(spark, empty_dir, "component_details", missing_ok=True),
    )
    convert(bikes_only, output)

    run_key = "all-inputs"
    stage_base_tables(snapshot, Release.draft(spark, output, run_key))
    releases_by_stage = {"stopped": Release.current(spark, output)}

    convert(snapshot, output, run_key=run_key)
    releases_by_stage["restarted"] = Release.current(spark, output)

    return union_all(
        conversion_report(release).select(
            F.lit(stage).alias("stage"), "relation", "row_count"
        )
        for stage, release in releases_by_stage.items()
    )


def run_partial_sync(store: KeyedTable, data_dir: str) -> None:
    """Commit about half of the changed components: at least one, but never all of several."""
    outcomes_df, _ = prepare_refresh(store, data_dir)
    changes_df = outcomes_df.filter(
        "action != 'skip' AND (paired_at IS NOT NULL OR superseded_file IS NOT NULL)"
    ).withColumn("draw", F.shiftright(F.xxhash64("stem"), 2))
    hash_midpoint = changes_df.select(
        F.shiftright(F.min("draw") + F.max("draw"), 1)
    ).first()[0]
    commit_batch(store, changes_df.filter(F.col("draw") <= F.lit(hash_midpoint)))


def sync_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail store totals after restarting a partially completed sync."""
    root = new_scratch_path(spark, "details")
    run_partial_sync(detail_store(spark, root), data_dir)

    reopened_store = detail_store(spark, root)
    sync(reopened_store, data_dir)
    return (
        list_store(reopened_store)
        .groupBy(
            F.col("file_name").endswith(RETIRED_SUFFIX).alias("is_retired"), "origin"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("installation_count").alias("installations"),
            F.sum("distance").alias("distance"),
        )
    )
