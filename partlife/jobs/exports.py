"""Export jobs for backups, external tools and fast lookups.

Each job reads back its own output, so the result also serves as a round-trip check.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.usage import extract_distance
from partlife.operators.keyed import union_all
from partlife.operators.open_columns import widen
from partlife.plans.normalize import drop_source_column, build_components
from partlife.plans.screening import ScreenedSnapshot
from partlife.service import BIKES, COMPONENT_FEEDS
from partlife.session import run_concurrently
from partlife.sources.backups import filter_by_feeds
from partlife.sources.folders import DETAIL_FOLDER, read_packed_details
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.catalog import (
    BucketSpec,
    aggregate_bucketed,
    get_persistent_folder,
    register_external_table,
    require_replaceable,
    write_bucketed,
)
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize
from partlife.storage.text_files import FORMATS, read_text_files, write_text_files

DEFAULT_BUCKETS = 16

_COMPONENT_KEYS = {
    "components": "id",
    "component_usage": "component_id",
    "installations": "component_id",
}


def publish_text_files(
    spark: SparkSession, exports: dict[str, tuple[DataFrame, str]], output: str | None
) -> dict[str, DataFrame]:
    """Replace the export folders, given as {name: (df, file format)}, and read them back."""
    release = Release.draft(spark, output)
    write_tasks = [
        partial(write_text_files, df, release.path(name), file_format)
        for name, (df, file_format) in exports.items()
    ]
    run_concurrently(spark, *write_tasks)
    release.publish()
    return {
        name: read_text_files(spark, release.path(name), file_format, df.schema)
        for name, (df, file_format) in exports.items()
    }


def backup_lists_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Back up each of the four raw lists to its own JSON folder and return the reloaded records."""
    component_list_df = read_table(spark, data_dir, "component_list")
    feed_dfs = {
        BIKES: read_table(spark, data_dir, "bike_list").withColumn(
            "feed", F.lit(BIKES)
        ),
        **{
            feed: filter_by_feeds(component_list_df, [feed]) for feed in COMPONENT_FEEDS
        },
    }
    reloaded_dfs = publish_text_files(
        spark, {feed: (df, "json") for feed, df in feed_dfs.items()}, output
    )
    return union_all(reloaded_dfs.values()).select(
        "feed",
        "list_pos",
        "id",
        "name",
        "notes",
        "retired_at",
        F.array_size("components").cast("bigint").alias("embedded_count"),
        extract_distance("usage").alias("distance"),
    )


def export_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the components table as CSV and JSON, and return the rows reloaded from both."""
    components_df = materialize(build_components(read_snapshot(spark, data_dir)))
    reloaded_dfs = publish_text_files(
        spark, {fmt: (components_df, fmt) for fmt in FORMATS}, output
    )
    return union_all(
        df.select(F.lit(fmt).alias("file_format"), "*")
        for fmt, df in reloaded_dfs.items()
    )


def detail_folder_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the component details as JSON documents and return the reloaded history entries."""
    release = Release.draft(spark, output)
    details_dir = release.path(DETAIL_FOLDER)
    write_text_files(
        read_table(spark, data_dir, "component_details"), details_dir, "json"
    )
    release.publish()
    entries_df = read_packed_details(spark, details_dir).selectExpr(
        "file_name", "component.id", "posexplode_outer(installations) AS (pos, entry)"
    )
    return entries_df.selectExpr(
        "file_name",
        "pos",
        "id AS document_component_id",
        "entry.id AS installation_id",
        "entry.target_type",
        "entry.target_id",
        "entry.added_at",
        "entry.removed_at",
        "array_size(entry.ride_tags) AS tag_count",
    )


def clustered_component_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replace the bucketed `<table>_by_component` tables and return row counts per component.

    The catalog is updated only after all three tables are written. `output` defaults to a path in
    the session's warehouse directory. The existing bucket count is reused unless `buckets` is set.
    """
    root = output or get_persistent_folder(
        spark, f"{spark.catalog.currentDatabase()}/by_component"
    )
    previous = Release.find(spark, root)
    release = Release.draft(spark, root)
    num_buckets = buckets or (
        previous.notes["buckets"] if previous else DEFAULT_BUCKETS
    )
    bucket_specs = {
        name: BucketSpec(key, num_buckets) for name, key in _COMPONENT_KEYS.items()
    }
    screened_snapshot = ScreenedSnapshot(read_snapshot(spark, data_dir))

    def write_table(name: str) -> None:
        require_replaceable(spark, f"{name}_by_component")
        df = drop_source_column(widen(screened_snapshot.base_table(name)))
        release.write(name, df, partial(write_bucketed, buckets=bucket_specs[name]))

    run_concurrently(spark, *(partial(write_table, name) for name in bucket_specs))
    release.notes["buckets"] = num_buckets
    release.publish()
    for name, spec in bucket_specs.items():
        register_external_table(
            spark,
            f"{name}_by_component",
            release.path(name),
            release.schema(name),
            spec,
        )

    def count_by_component(name: str, *count_exprs: str) -> DataFrame:
        df = spark.table(f"{name}_by_component").withColumn("id", F.col("component_id"))
        return aggregate_bucketed(df, "id", *map(F.expr, count_exprs))

    open_count_expr = "count_if(removed_at IS NULL) AS open_installations"
    counts_df = count_by_component(
        "installations", "count(*) AS installations", open_count_expr
    )
    return (
        spark.table("components_by_component")
        .select("id", "type", "status", "bike_id")
        .join(
            count_by_component("component_usage", "count(*) AS usage_rows"),
            "id",
            "left",
        )
        .join(counts_df, "id", "left")
        .fillna(0)
    )
