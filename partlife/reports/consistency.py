"""Consistency checks for conflicting records, which a load resolves silently."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import parse_timestamp
from partlife.functions.usage import extract_distance
from partlife.operators.intervals import find_overlapping_pairs
from partlife.operators.keyed import first_per_key
from partlife.plans.histories import (
    TIME_FIELDS,
    is_open,
    get_installation_periods,
    deduplicate_installations,
)
from partlife.plans.lists import (
    explode_embedded_components,
    is_installed,
    is_retired,
    get_listed_components,
    get_listings,
)
from partlife.service import INSTALLED, UNSET_TIME
from partlife.sources.tables import read_table


def _explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per true condition, holding the condition's name."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.explode(F.array_compact(names))


def find_status_rule_violations(
    component_list: DataFrame, details: DataFrame
) -> DataFrame:
    """Return one row per listed component and violated `rule`."""
    installation_stats = (
        deduplicate_installations(details, "component_id", *TIME_FIELDS)
        .groupBy(F.col("component_id").alias("id"))
        .agg(
            F.count_if(is_open()).alias("open_installations"),
            F.max(parse_timestamp("added_at")).alias("last_added"),
        )
    )
    open_count = F.col("open_installations")
    has_retired_time = F.isnotnull("retired_time")
    rules = {
        "installed_not_mounted": is_installed() & (open_count == 0),
        "inactive_but_mounted": ~is_installed() & (open_count > 0),
        "mounted_twice": open_count > 1,
        "retired_without_date": is_retired() & ~has_retired_time,
        "active_with_date": ~is_retired() & has_retired_time,
        "mounted_after_retirement": is_retired() & F.expr("last_added > retired_time"),
    }
    return (
        get_listed_components(component_list)
        .join(installation_stats, "id", "left")
        .fillna({"open_installations": 0})
        .withColumn("rule", _explode_true_conditions(rules))
        .selectExpr("id AS component_id", "rule", "status", "open_installations")
    )


def compare_embedded_copies(
    bike_list: DataFrame, component_list: DataFrame
) -> DataFrame:
    """Compare each component's first embedded copy and first listing, with one row per `issue`."""
    compared_fields = F.struct(
        "name", "type", extract_distance("usage").alias("distance")
    )
    sort_key = F.struct("list_pos", "pos")
    embedded = (
        explode_embedded_components(bike_list)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min_by(compared_fields, sort_key).alias("embedded"),
            F.min_by("bike_id", sort_key).alias("bike_id"),
            F.expr("min(bike_id) != max(bike_id) AS several_bikes"),
        )
    )
    installed = get_listings(component_list).filter(F.col("feed") == INSTALLED)
    listed = first_per_key(installed, ["id"], "list_pos").select(
        "id", compared_fields.alias("listed")
    )
    issues = {
        "not_listed": F.isnull("listed"),
        "name": F.expr("listed IS NOT NULL AND NOT embedded.name <=> listed.name"),
        "type": F.expr("listed IS NOT NULL AND NOT embedded.type <=> listed.type"),
        "distance": F.expr("embedded.distance != listed.distance"),
        "several_bikes": F.col("several_bikes"),
    }
    return (
        embedded.join(listed, "id", "left")
        .withColumn("issue", _explode_true_conditions(issues))
        .selectExpr(
            "id AS component_id",
            "issue",
            "bike_id",
            "embedded.distance AS embedded_distance",
            "listed.distance AS listed_distance",
        )
    )


def compare_first_installs(details: DataFrame) -> DataFrame:
    """Check whether each component's lexicographic and chronological minimum `added_at` match."""
    timestamps_match = parse_timestamp("first_text") == F.col("first_instant")
    return (
        deduplicate_installations(details, "component_id", "added_at")
        .filter(F.isnotnull("component_id") & (F.col("added_at") != UNSET_TIME))
        .withColumn("added", parse_timestamp("added_at"))
        .groupBy("component_id")
        .agg(
            F.min("added_at").alias("first_text"),
            F.min("added").alias("first_instant"),
            F.count_if(F.isnull("added")).alias("junk_times"),
        )
        .withColumn("agrees", F.coalesce(timestamps_match, F.lit(False)))
    )


def find_overlapping_installations(details: DataFrame) -> DataFrame:
    """Return each component's overlapping installation pairs with their overlap interval."""
    target_cols = ("target_type", "target_id")
    periods = get_installation_periods(details, *target_cols).select(
        "component_id", "id", "start_at", "end_at", *target_cols
    )
    same_target = " AND ".join(
        f"earlier_{name} <=> later_{name}" for name in target_cols
    )
    return find_overlapping_pairs(periods, ["component_id"], "id").selectExpr(
        "least(earlier_id, later_id) AS first_id",
        "greatest(earlier_id, later_id) AS second_id",
        "component_id",
        "later_start_at AS overlap_from",
        "least(earlier_end_at, later_end_at) AS overlap_to",
        f"{same_target} AS same_target",
    )


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report components whose listed status conflicts with their history or retirement date."""
    return find_status_rule_violations(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
    )


def embedded_listing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between components embedded in bike records and the installed list."""
    return compare_embedded_copies(
        read_table(spark, data_dir, "bike_list"),
        read_table(spark, data_dir, "component_list"),
    )


def first_install_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if UTC offsets or invalid timestamps affect the summary's text-sorted first install."""
    return compare_first_installs(read_table(spark, data_dir, "component_details"))


def overlapping_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installations of the same component that overlap in time."""
    return find_overlapping_installations(
        read_table(spark, data_dir, "component_details")
    )
