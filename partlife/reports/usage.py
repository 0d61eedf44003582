"""Usage and inventory aggregate reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import null_if_unset, utc_date
from partlife.functions.usage import MEASURES, extract_measures
from partlife.operators.keyed import lookup
from partlife.plans.histories import deduplicate_installations
from partlife.plans.lists import (
    get_component_types,
    is_installed,
    is_retired,
    is_spare,
    km,
    get_listed_components,
    deduplicate_bikes,
)
from partlife.plans.normalize import merge_records
from partlife.sources.schemas import TAG_LISTS
from partlife.sources.tables import read_table


def subtract_initial_usage(records: DataFrame) -> DataFrame:
    """Subtract initial from current measures in merged records. Null initial values count as 0."""
    current = extract_measures("current")
    initial = extract_measures("initial")
    return records.filter("current IS NOT NULL").select(
        F.col("id").alias("component_id"),
        *(
            F.try_subtract(current[name], F.coalesce(initial[name], F.lit(0))).alias(
                f"net_{name}"
            )
            for name in MEASURES
        ),
        F.isnotnull("initial").alias("has_initial"),
    )


def build_usage_cube(components: DataFrame) -> DataFrame:
    """Aggregate component counts and km over a cube of type, status and retirement year.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for type, 2 for status and 1 for year.
    """
    dimensions = ["type", "status", "retired_year"]
    # Pre-aggregate by account to reduce the row count before the cube expands it 8x.
    account_totals = (
        components.withColumn("retired_year", F.year(utc_date("retired_time")))
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("km").alias("km"),
            F.count("km").alias("measured"),
        )
    )
    aggregations = {
        "components": F.sum("n"),
        "accounts": F.count_distinct("user_id"),
        "total_km": F.sum("km"),
        "mean_km": F.try_divide(F.sum("km"), F.sum("measured")),
    }
    return (
        account_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("rolled_up", *dimensions, *aggregations)
    )


def count_tags(component_list: DataFrame, details: DataFrame) -> DataFrame:
    """Count installations by component type and tag for each of the three tag lists."""
    all_tags = F.array_distinct(
        F.concat(*(F.coalesce(name, F.array()) for name in TAG_LISTS))
    )
    installation_tags = (
        deduplicate_installations(details, "component_id", *TAG_LISTS)
        .withColumn("tag", F.explode(all_tags))
        .filter("tag != ''")
        .withColumns({name: F.array_contains(name, F.col("tag")) for name in TAG_LISTS})
    )
    return (
        lookup(installation_tags, get_component_types(component_list), ["component_id"])
        .groupBy("type", "tag")
        .agg(
            F.count_if("ride_tags").alias("in_ride_tags"),
            F.count_if("included_ride_tags").alias("in_included"),
            F.count_if("excluded_ride_tags").alias("in_excluded"),
            F.expr(
                "count_if(included_ride_tags AND excluded_ride_tags) AS contradictions"
            ),
            F.count_distinct("component_id").alias("components"),
        )
    )


def aggregate_accounts(bike_list: DataFrame, component_list: DataFrame) -> DataFrame:
    """Aggregate bikes and component inventory by account.

    The main bike is the default bike, falling back to the one with the greatest distance.
    """
    main_bike_sort_key = F.expr("struct(is_default IS NOT TRUE, km IS NULL, -km, id)")
    bike_totals = (
        deduplicate_bikes(bike_list)
        .withColumn("km", km())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("bikes"),
            F.count_if(null_if_unset("retired_at").isNull()).alias("active_bikes"),
            F.sum("km").alias("bike_km"),
            F.min_by("id", main_bike_sort_key).alias("main_bike_id"),
        )
    )
    statuses = {
        "installed": is_installed(),
        "retired": is_retired(),
        "spare": is_spare(),
    }
    most_retired_sort_key = F.expr(
        "IF(type IS NOT NULL AND retired > 0, struct(-retired, type), NULL)"
    )
    inventory = (
        get_listed_components(component_list)
        .groupBy("user_id", "type")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in statuses.items())
        )
        .groupBy("user_id")
        .agg(
            F.min_by("type", most_retired_sort_key).alias("most_retired_type"),
            *(F.sum(name).alias(name) for name in statuses),
        )
    )
    return (
        bike_totals.join(inventory, "user_id", "full")
        .filter("user_id IS NOT NULL")
        .fillna(0, ["bikes", "active_bikes", *statuses])
        .select(*bike_totals.columns, *statuses, "most_retired_type")
    )


def net_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's total usage minus its usage at first installation."""
    records = merge_records(
        read_table(spark, data_dir, "bike_list"),
        read_table(spark, data_dir, "component_list"),
    )
    return subtract_initial_usage(records)


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component counts and distance by type, status and retirement year, with subtotals."""
    return build_usage_cube(
        get_listed_components(read_table(spark, data_dir, "component_list"))
    )


def ride_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride tag counts and include/exclude conflicts by component type."""
    return count_tags(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
    )


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its bikes, inventory and most often retired type."""
    return aggregate_accounts(
        read_table(spark, data_dir, "bike_list"),
        read_table(spark, data_dir, "component_list"),
    )
