"""The component summary and the lifetime analysis built on it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.times import (
    MICROS_PER_YEAR,
    parse_timestamp,
    micros_between,
    utc_date,
)
from partlife.functions.usage import (
    MEASURES,
    convert_units,
    decimal_mean,
    extract_measures,
)
from partlife.operators.keyed import lookup
from partlife.plans import normalize
from partlife.plans.histories import (
    TARGET_FIELDS,
    placements,
    deduplicate_installations_low_shuffle,
)
from partlife.plans.lists import is_installed, is_retired, is_spare, deduplicate_bikes
from partlife.service import METRES_PER_KM, SECONDS_PER_HOUR, UNSET_TIME
from partlife.session import empty_table
from partlife.sources.records import extract_strings
from partlife.sources.tables import Snapshot
from partlife.storage.scratch import materialize

SUMMARY = "component_summary"
LIFETIMES = "component_lifetime_analysis"
LIFETIME_KEY = ("bike", "type")

SUMMARY_COLUMNS = (
    "name",
    "type",
    "status",
    "bike",
    "added_at",
    "retired_at",
    "rides",
    "distance_km",
    "moving_time_hours",
    "elevation_gain",
)


def summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the base tables into one row per component with ids and `SUMMARY_COLUMNS`, unsorted."""
    source_column = normalize.get_source_column(tables["component_usage"])
    current_usage = tables["component_usage"].filter(
        f"{source_column}.usage_type = 'current'"
    )
    current_usage = current_usage.select(
        f"{source_column}.id", "component_id", *MEASURES
    )
    components_with_usage = tables["components"].join(current_usage, "id", "left")
    return _finalize_summary(
        components_with_usage, tables["bikes"], tables["installations"]
    )


def build_lifetime_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids and summary columns for `analyze_lifetimes` without reading installations."""
    empty_installations = empty_table(
        tables["bikes"].sparkSession, "component_id STRING, added_at STRING"
    )
    summary = summarize({**tables, "installations": empty_installations})
    return summary.drop(
        "user_id", "parent_component_id", "name", "added_at", "elevation_gain"
    )


def build_summary_sql(source_column: str | None = None, is_ordered: bool = True) -> str:
    """Build the summary as a storable SQL template with a `{name}` placeholder per base table.

    Given the usage table's `source_column`, the query matches `summarize`. Otherwise, a component
    gets one row per current usage row that references it, regardless of the source record.
    """
    usage_join_condition = "u.component_id = c.id AND u.usage_type = 'current'"
    if source_column:
        usage_join_condition = f"""u.{source_column}.id = c.id AND u.{source_column}.usage_type = 'current'
            AND (u.component_id = u.{source_column}.id) IS NOT FALSE"""
    return f"""
        SELECT c.name, c.type, c.status, b.name AS bike, i.added_at, c.retired_at, u.rides,
               round(u.distance / {METRES_PER_KM}, 2) AS distance_km,
               round(u.moving_time / {SECONDS_PER_HOUR}, 2) AS moving_time_hours,
               u.elevation_gain
        FROM {{components}} c
        LEFT JOIN {{component_usage}} u ON {usage_join_condition}
        LEFT JOIN (
            SELECT component_id, min(added_at) AS added_at
            FROM {{installations}} WHERE added_at != '{UNSET_TIME}' GROUP BY component_id
        ) i ON i.component_id = c.id
        LEFT JOIN {{bikes}} b ON b.id <=> c.bike_id
        {"ORDER BY added_at DESC NULLS LAST" if is_ordered else ""}
    """


def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
    """Compute `summarize` directly from a snapshot, without building and rejoining base tables."""
    history = deduplicate_installations_low_shuffle(
        snapshot.details, *TARGET_FIELDS, "added_at"
    )
    history = materialize(history.drop("id"))
    records = normalize.merge_records(snapshot.bike_list, snapshot.component_list)
    components_with_usage = records.withColumns(
        extract_measures("current") | extract_strings("current", "component_id")
    )
    with_placement = normalize.with_placement(
        components_with_usage, placements(history)
    )
    return _finalize_summary(
        with_placement, deduplicate_bikes(snapshot.bike_list), history
    )


def _finalize_summary(
    components: DataFrame, bikes: DataFrame, installations: DataFrame
) -> DataFrame:
    """Build the summary from components that include their usage's measures and `component_id`.

    Measures are set to null when the usage references a different component.
    """
    usage_columns = {
        "rides": F.col("rides"),
        "distance_km": convert_units("distance", METRES_PER_KM),
        "moving_time_hours": convert_units("moving_time", SECONDS_PER_HOUR),
        "elevation_gain": F.col("elevation_gain"),
    }
    is_own_usage = F.expr("(component_id = id) IS NOT FALSE")
    enriched = components.withColumns(
        {name: F.when(is_own_usage, value) for name, value in usage_columns.items()}
    )
    enriched = enriched.join(get_earliest_added_at(installations), "id", "left")
    summary = lookup(
        enriched, bikes.selectExpr("id AS bike_id", "name AS bike"), ["bike_id"]
    )
    return summary.select(
        "id", "user_id", "bike_id", "parent_component_id", *SUMMARY_COLUMNS
    )


def get_earliest_added_at(installations: DataFrame) -> DataFrame:
    """Return each component's minimum `added_at`, compared as strings and ignoring `UNSET_TIME`."""
    return (
        installations.filter(F.col("added_at") != UNSET_TIME)
        .groupBy(F.col("component_id").alias("id"))
        .agg(F.min("added_at").alias("added_at"))
    )


def build_summary_view(summary: DataFrame) -> DataFrame:
    """Return the user-facing summary without ids, sorted by `added_at` descending."""
    return summary.select(*SUMMARY_COLUMNS).orderBy(F.desc_nulls_last("added_at"))


def analyze_lifetimes(
    summary: DataFrame, by: Sequence[str] = LIFETIME_KEY
) -> DataFrame:
    """Aggregate stock counts, usage at retirement, current usage and replacement rate per group.

    Bikes are grouped by name by default, so an owner's successive "Road" bikes count as one.
    """
    aggregates = _stock_counts() | _usage_statistics() | _retirement_timeline()
    with_retired_on = summary.withColumn(
        "retired_on", utc_date(parse_timestamp("retired_at"))
    )
    return with_retired_on.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def retired_km_by_bike(summary: DataFrame) -> DataFrame:
    """Count retired components with a positive distance and sum their km per bike and type."""
    return (
        summary.filter(is_retired() & F.expr("type IS NOT NULL AND distance_km > 0"))
        .groupBy("bike_id", "type")
        .agg(F.count("*").alias("retired"), F.sum("distance_km").alias("km"))
    )


def sort_lifetimes(lifetimes: DataFrame) -> DataFrame:
    """Sort by bike, then by total and retired component counts in descending order."""
    return lifetimes.orderBy(
        F.asc_nulls_first("bike"), F.desc("total_components"), F.desc("retired_count")
    )


def _stock_counts() -> dict[str, Column]:
    return {
        "total_components": F.count("*"),
        "currently_installed": F.count_if(is_installed()),
        "retired_count": F.count_if(is_retired()),
        "inventory_count": F.count_if(is_spare()),
    }


def _usage_statistics() -> dict[str, Column]:
    km = F.col("distance_km")
    hours = F.col("moving_time_hours")
    rides = F.col("rides")
    retired, installed = is_retired(), is_installed()
    return {
        "avg_km_at_retirement": decimal_mean(F.when(retired, km), 2),
        "min_km_at_retirement": F.min(F.when(retired, km)),
        "max_km_at_retirement": F.max(F.when(retired, km)),
        "avg_hours_at_retirement": decimal_mean(F.when(retired, hours), 2),
        "avg_rides_at_retirement": decimal_mean(F.when(retired, rides), 0),
        "avg_km_currently_installed": decimal_mean(F.when(installed, km), 2),
        "avg_hours_currently_installed": decimal_mean(F.when(installed, hours), 2),
        "avg_rides_currently_installed": decimal_mean(F.when(installed, rides), 0),
    }


def _retirement_timeline() -> dict[str, Column]:
    """Return retirement aggregates for all components with a `retired_at`, regardless of status."""
    earliest = F.min("retired_on")
    latest = F.max("retired_on")
    retirement_count = F.count("retired_at")
    span_micros = micros_between(
        parse_timestamp(F.min("retired_at")), parse_timestamp(F.max("retired_at"))
    )
    avg_years = F.try_divide(span_micros, (retirement_count - 1) * MICROS_PER_YEAR)
    return {
        "earliest_retirement": earliest,
        "latest_retirement": latest,
        "components_with_retirement_dates": retirement_count,
        "avg_years_between_replacements": F.when(
            earliest != latest, F.round(avg_years, 2)
        ),
    }
