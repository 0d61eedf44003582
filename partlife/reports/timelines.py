"""Reports on component installations over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife.functions.times import (
    MICROS_PER_DAY,
    to_micros,
    parse_timestamp,
    micros_between,
    midnight,
    utc_month,
)
from partlife.operators.intervals import merge_periods
from partlife.operators.keyed import lookup, union_all
from partlife.operators.ordered import (
    previous_row,
    running_sum,
    with_running_aggregates,
)
from partlife.plans.histories import (
    TARGET_FIELDS,
    TIME_FIELDS,
    get_mounts,
    get_installation_periods,
    deduplicate_installations,
)
from partlife.plans.lists import get_component_types
from partlife.sources.tables import read_table
from partlife.storage.scratch import materialize

# Date range of the standard reports. The end date is exclusive.
REPORTING_FROM = date(2018, 1, 1)
REPORTING_UNTIL = date(2025, 7, 1)


def compute_time_in_service(details: DataFrame, end_date: date) -> DataFrame:
    """Summarize each component's continuous mounted periods and idle time before `end_date`."""
    cutoff = midnight(end_date)
    periods = get_installation_periods(details).filter(F.col("start_at") < cutoff)
    merged_periods = merge_periods(
        periods.withColumn("end_at", F.least("end_at", cutoff)), ["component_id"]
    )
    duration_micros = micros_between("start_at", "end_at")
    first_start = F.min("start_at")
    last_end = F.max("end_at")
    idle_micros = micros_between(first_start, last_end) - F.sum(duration_micros)
    return merged_periods.groupBy("component_id").agg(
        F.count("*").alias("spells"),
        first_start.alias("first_on"),
        last_end.alias("last_off"),
        (F.sum(duration_micros) / MICROS_PER_DAY).alias("service_days"),
        (F.max(duration_micros) / MICROS_PER_DAY).alias("longest_days"),
        (idle_micros / MICROS_PER_DAY).alias("idle_days"),
    )


def count_mounted_by_month(
    component_list: DataFrame, details: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count components mounted at month start, added and removed, per type and month in a range."""
    first_month = F.lit(start_date.replace(day=1))
    last_day = F.lit(end_date - timedelta(days=1))
    periods = lookup(
        get_installation_periods(details),
        get_component_types(component_list),
        ["component_id"],
    )
    periods = materialize(periods.select("component_id", "type", "start_at", "end_at"))

    endpoints = F.posexplode(F.array("start_at", "end_at")).alias("is_end", "moment")
    events = periods.select("type", endpoints).withColumn("month", utc_month("moment"))

    # A component's merged periods are disjoint, so adding +1 at each start and -1 at each end never
    # double-counts it, and a long period produces two rows rather than one per month.
    previous_microsecond = F.timestamp_micros(F.unix_micros("moment") - 1)
    deltas = (
        merge_periods(periods, ["component_id", "type"])
        .select("type", endpoints)
        .filter("moment IS NOT NULL")
        .select(
            "type",
            F.greatest(
                F.add_months(utc_month(previous_microsecond), 1), first_month
            ).alias("month"),
            F.expr("IF(is_end = 1, -1, 1) AS change"),
        )
    )
    months = F.explode(F.sequence(first_month, last_day, F.expr("INTERVAL 1 MONTH")))
    calendar = periods.select("type").distinct().select("type", months.alias("month"))
    # The window is applied after the aggregation, so each partition has one row per month.
    cumulative_window = Window.partitionBy("type").orderBy("month")
    return (
        union_all([events, deltas, calendar.withColumn("change", F.lit(0))])
        .filter(F.col("month").between(first_month, last_day))
        .groupBy("type", "month")
        .agg(
            F.sum(F.sum("change")).over(cumulative_window).alias("mounted_components"),
            F.expr("count_if(is_end = 0) AS added"),
            F.expr("count_if(is_end = 1) AS removed"),
        )
    )


def count_moves_between_bikes(details: DataFrame) -> DataFrame:
    """Count component moves per source and destination bike, based on consecutive bike mounts."""
    bike_mounts = get_mounts(get_installation_periods(details, *TARGET_FIELDS)).filter(
        "on_bike IS NOT NULL"
    )
    ordered = with_running_aggregates(
        bike_mounts.select("component_id", "id", "on_bike", "start_at", "end_at"),
        ["component_id"],
        ["start_at", "id"],
        {"before": previous_row("on_bike", "end_at")},
    )
    idle_micros = F.greatest(micros_between("before.end_at", "start_at"), F.lit(0))
    return (
        ordered.filter("before.on_bike != on_bike")
        .groupBy(
            F.expr("before.on_bike AS from_bike_id"), F.expr("on_bike AS to_bike_id")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("component_id").alias("components"),
            F.max("start_at").alias("last_move_at"),
            (F.avg(idle_micros) / MICROS_PER_DAY).alias("mean_shelf_days"),
        )
    )


def sessionize_service_visits(
    details: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Group each bike's mounts and removals into sessions, split at gaps longer than `max_gap`."""
    timestamps = F.array(*(parse_timestamp(name) for name in TIME_FIELDS))
    events = (
        get_mounts(deduplicate_installations(details, *TARGET_FIELDS, *TIME_FIELDS))
        .filter("on_bike IS NOT NULL")
        .select(
            "bike_id",
            "id",
            "component_id",
            F.posexplode(timestamps).alias("is_removal", "moment"),
        )
        .filter("moment IS NOT NULL")
    )
    is_same_visit = micros_between("before.moment", "moment") <= to_micros(max_gap)
    # Avoid a session window, which would process all events of a high-volume bike in one task.
    visits = with_running_aggregates(
        events,
        ["bike_id"],
        ["moment", "id", "is_removal"],
        {"before": previous_row("moment")},
        {"visit_no": running_sum(F.when(is_same_visit, 0).otherwise(1))},
    )
    return visits.groupBy("bike_id", "visit_no").agg(
        F.min("moment").alias("started_at"),
        F.max("moment").alias("ended_at"),
        F.expr("count_if(is_removal = 0) AS mounts"),
        F.expr("count_if(is_removal = 1) AS removals"),
        F.count_distinct("component_id").alias("components"),
    )


def time_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each component's total mounted time, counting overlapping installations once."""
    return compute_time_in_service(
        read_table(spark, data_dir, "component_details"), REPORTING_UNTIL
    )


def monthly_installed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of mounted components per type, including months with no activity."""
    return count_mounted_by_month(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
        REPORTING_FROM,
        REPORTING_UNTIL,
    )


def component_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report component moves between bikes and the mean idle time between mounts."""
    return count_moves_between_bikes(read_table(spark, data_dir, "component_details"))


def service_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bike's service visits: consecutive mounts and removals at most a day apart."""
    return sessionize_service_visits(read_table(spark, data_dir, "component_details"))
