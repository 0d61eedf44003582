"""Reports on component history and changes across successive list backups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import days_between
from partlife.operators.keyed import lookup, union_all
from partlife.operators.ordered import (
    previous_row,
    running_sum,
    with_running_aggregates,
)
from partlife.service import COMPONENT_FEEDS, METRES_PER_KM, RETIRED
from partlife.sources.backups import (
    explode_file_elements,
    filter_by_feeds,
    get_component_observations,
)
from partlife.sources.tables import read_table
from partlife.storage.releases import publish_table
from partlife.storage.scratch import materialize


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever status, name or type changes."""
    tracked_columns = ["status", "name", "type"]
    is_new_version = ~F.col("before").eqNullSafe(F.struct(*tracked_columns))
    versioned = with_running_aggregates(
        observations.select("component_id", "taken_at", *tracked_columns),
        ["component_id"],
        ["taken_at"],
        {"before": previous_row(*tracked_columns)},
        {"version_no": running_sum(is_new_version.cast("int"))},
    )
    # The first observation of a version also sets `valid_to` for the previous version.
    version_ends = versioned.filter(is_new_version & F.isnotnull("before")).selectExpr(
        "component_id", "version_no - 1 AS version_no", "taken_at AS valid_to"
    )
    is_reactivated = (F.col("before.status") == RETIRED) & (F.col("status") != RETIRED)
    return (
        union_all([versioned, version_ends])
        .groupBy("component_id", F.col("version_no").cast("int").alias("version_no"))
        .agg(
            *(F.max(name).alias(name) for name in tracked_columns),
            F.min("taken_at").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.count("taken_at").alias("sightings"),
            (F.count_if(is_reactivated) > 0).alias("unretired"),
        )
    )


def compute_distance_deltas(observations: DataFrame) -> DataFrame:
    """Compute the delta between each component's consecutive non-null distance observations."""
    delta_km = F.expr("distance - before.distance") / METRES_PER_KM
    intervals = with_running_aggregates(
        observations.filter("distance IS NOT NULL").select(
            "component_id", "taken_at", "distance"
        ),
        ["component_id"],
        ["taken_at"],
        {"before": previous_row("taken_at", "distance")},
        {"ridden_km": running_sum(F.greatest(delta_km, F.lit(0.0)))},
    )
    days = days_between("before.taken_at", "taken_at")
    return intervals.filter("before IS NOT NULL").select(
        "component_id",
        F.col("taken_at").alias("to_at"),
        F.col("before.taken_at").alias("from_at"),
        delta_km.alias("delta_km"),
        (delta_km < 0).alias("went_back"),
        F.when(delta_km >= 0, delta_km / days).alias("km_per_day"),
        "ridden_km",
    )


def find_status_changes(files: DataFrame) -> DataFrame:
    """Find components whose status differs between consecutive backups of an account.

    Backups with a missing or unreadable list are skipped, as its components would appear deleted.
    """
    backup_key = ["user_id", "taken_at"]
    elements = explode_file_elements(filter_by_feeds(files, COMPONENT_FEEDS))
    elements = materialize(
        elements.select(*backup_key, "file_id", "pos", "feed", "id", "reason")
    )
    complete_backups = (
        elements.groupBy(*backup_key)
        .agg(
            F.collect_set("feed").alias("feeds"),
            F.expr(
                "bool_or(pos IS NULL AND reason IS NOT NULL) AS has_unreadable_file"
            ),
        )
        .filter(f"size(feeds) = {len(COMPONENT_FEEDS)} AND NOT has_unreadable_file")
        .select(*backup_key)
    )
    backup_pairs = (
        with_running_aggregates(
            complete_backups,
            ["user_id"],
            ["taken_at"],
            {"before": previous_row("taken_at")},
        )
        .filter("before IS NOT NULL")
        .selectExpr("user_id", "taken_at AS new_at", "before.taken_at AS previous_at")
        .withColumn("taken_at", F.explode(F.array("previous_at", "new_at")))
    )

    def status_at(time_column: str) -> Column:
        return F.expr(
            f"max_by(feed, IF(taken_at = {time_column}, struct(file_id, pos), NULL))"
        )

    return (
        lookup(elements.filter("id IS NOT NULL"), backup_pairs, backup_key, "inner")
        .groupBy("user_id", "new_at", "previous_at", "id")
        .agg(
            status_at("previous_at").alias("old_status"),
            status_at("new_at").alias("new_status"),
        )
        .filter("NOT old_status <=> new_status")
        .selectExpr(
            "user_id",
            "new_at AS taken_at",
            "id AS component_id",
            "previous_at",
            "CASE WHEN old_status IS NULL THEN 'appeared'"
            " WHEN new_status IS NULL THEN 'vanished' ELSE 'status' END AS change",
            "old_status",
            "new_status",
        )
    )


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return each component's status, name and type history with validity intervals."""
    history = build_version_history(
        get_component_observations(read_table(spark, data_dir, "list_backups"))
    )
    return publish_table(history, "status_history", output)


def usage_between_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's distance change between consecutive backups, flagging decreases."""
    return compute_distance_deltas(
        get_component_observations(read_table(spark, data_dir, "list_backups"))
    )


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component additions, removals and status changes between an account's backups."""
    return find_status_changes(read_table(spark, data_dir, "list_backups"))
