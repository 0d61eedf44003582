"""Standalone jobs that build a single relation without running the full conversion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from partlife.jobs.convert import write_base_table
from partlife.operators.open_columns import widen, with_extra_keys_listed
from partlife.plans import normalize
from partlife.plans.histories import (
    get_placements_from_details,
    deduplicate_installations,
)
from partlife.plans.lists import deduplicate_bikes
from partlife.plans.screening import ScreenedSnapshot
from partlife.plans.summary import (
    LIFETIMES,
    SUMMARY,
    sort_lifetimes,
    analyze_lifetimes,
    summarize,
    summarize_snapshot,
    build_summary_view,
)
from partlife.session import run_concurrently
from partlife.sources.schemas import INSTALLATION_FIELDS
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.releases import Release, publish_table
from partlife.storage.scratch import materialize


def normalize_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `bikes` table."""
    return normalize.build_bikes(
        deduplicate_bikes(read_table(spark, data_dir, "bike_list"))
    )


def normalize_bike_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `bike_usage` with a column per payload key; return its metrics and extra keys."""
    bikes_df = deduplicate_bikes(read_table(spark, data_dir, "bike_list"))
    return _publish_dynamic_schema_table(
        normalize.bike_usage(bikes_df), "bike_usage", output
    )


def normalize_bike_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `bike_strava` with a column per payload key; return its known fields and extra keys."""
    bikes_df = deduplicate_bikes(read_table(spark, data_dir, "bike_list"))
    return _publish_dynamic_schema_table(
        normalize.build_bike_profiles(bikes_df), "bike_strava", output
    )


def normalize_component_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `component_usage` with a column per payload key; return its key columns and metrics."""
    merged_df = normalize.merge_records(
        read_table(spark, data_dir, "bike_list"),
        read_table(spark, data_dir, "component_list"),
    )
    usage_df = normalize.component_usage(merged_df)
    return _publish_dynamic_schema_table(usage_df, "component_usage", output).drop(
        "extra_keys"
    )


def _publish_dynamic_schema_table(
    df: DataFrame, name: str, output: str | None
) -> DataFrame:
    narrow_df = materialize(df.drop(normalize.SOURCE_COLUMN))
    return with_extra_keys_listed(publish_table(widen(narrow_df), name, output))


def normalize_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `installations` table."""
    details_df = read_table(spark, data_dir, "component_details")
    return normalize.build_installations(
        deduplicate_installations(details_df, *INSTALLATION_FIELDS)
    )


def resolve_component_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each component's bike and parent component from its installation history."""
    return get_placements_from_details(read_table(spark, data_dir, "component_details"))


def normalize_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `components` table."""
    return normalize.build_components(read_snapshot(spark, data_dir))


def component_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary's four base tables and create or replace the temp view over them."""
    draft = Release.draft(spark, output)
    screened_snapshot = ScreenedSnapshot(read_snapshot(spark, data_dir))
    table_names = ("bikes", "components", "component_usage", "installations")
    run_concurrently(
        spark,
        *(
            partial(write_base_table, screened_snapshot, draft, name)
            for name in table_names
        )
    )
    draft.publish()
    summary_df = build_summary_view(
        summarize({name: draft.read(name) for name in table_names})
    )
    summary_df.createOrReplaceTempView(SUMMARY)
    return summary_df


def component_lifetime_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the lifetime table, with one row per bike name and component type."""
    lifetimes_df = analyze_lifetimes(summarize_snapshot(read_snapshot(spark, data_dir)))
    published_df = sort_lifetimes(publish_table(lifetimes_df, LIFETIMES, output))
    published_df.createOrReplaceTempView(LIFETIMES)
    return published_df
