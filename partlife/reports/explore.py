"""Exploratory queries on the relations: ad hoc SQL, facets, pagination and other groupings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.operators.browsing import count_facets, paginate
from partlife.plans.relations import derive_relations, register_views
from partlife.plans.summary import analyze_lifetimes, summarize_snapshot
from partlife.sources.tables import read_snapshot

# Per bike, count installed components, those with more distance than the bike (so moved from
# another bike), and removals. `<=>` keeps the join splittable when a bike id is heavily skewed.
PARTS_OLDER_THAN_THEIR_BIKE = """
WITH bike_distance AS (
    SELECT bike_id, max(distance) AS distance FROM bike_usage GROUP BY bike_id
), component_distance AS (
    SELECT component_id AS id, max(distance) AS distance
    FROM component_usage WHERE usage_type = 'current' GROUP BY component_id
), installed AS (
    SELECT c.bike_id, count(*) AS components, count_if(own.distance > bike.distance) AS older
    FROM components c
    LEFT JOIN component_distance own USING (id)
    LEFT JOIN bike_distance bike ON bike.bike_id <=> c.bike_id
    WHERE c.status = 'installed'
    GROUP BY c.bike_id
), removed AS (
    SELECT bike_id, count(removed_at) AS removals FROM installations GROUP BY bike_id
)
SELECT b.id AS bike_id,
       b.name AS bike,
       d.distance / 1000 AS bike_km,
       coalesce(i.components, 0) AS installed_components,
       coalesce(i.older, 0) AS older_than_bike,
       coalesce(r.removals, 0) AS removals
FROM bikes b
LEFT JOIN bike_distance d ON d.bike_id = b.id
LEFT JOIN installed i ON i.bike_id = b.id
LEFT JOIN removed r ON r.bike_id = b.id
"""


def query_relations(
    spark: SparkSession, relations: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Register the relations as views and run a Spark SQL query against them."""
    register_views(relations)
    return spark.sql(sql)


def sql_over_relations(
    spark: SparkSession, data_dir: str, sql: str = PARTS_OLDER_THAN_THEIR_BIKE
) -> DataFrame:
    """Query the eight relations derived from the raw tables, without storing them first."""
    return query_relations(spark, derive_relations(read_snapshot(spark, data_dir)), sql)


def lifetime_by_bike_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze lifetimes by account and bike id, so bikes with the same name are not merged."""
    summary = summarize_snapshot(read_snapshot(spark, data_dir))
    return analyze_lifetimes(summary, by=["user_id", "bike_id", "type", "bike"])


def lifetime_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and component counts for each facet value of the lifetime table."""
    return count_facets(
        analyze_lifetimes(summarize_snapshot(read_snapshot(spark, data_dir))),
        ["bike", "type", "currently_installed", "retired_count"],
        {"components": F.sum("total_components")},
    )


def browse_summary(
    spark: SparkSession,
    data_dir: str,
    where: str = "status IN ('installed', 'retired') AND distance_km >= 100",
    page_size: int = 100,
) -> DataFrame:
    """Return all pages of the filtered summary, most recently installed first."""
    display_cols = ["name", "type", "bike", "added_at", "distance_km"]
    summary = (
        summarize_snapshot(read_snapshot(spark, data_dir))
        .filter(where)
        .select("id", *display_cols)
    )
    pages = paginate(summary, [F.desc_nulls_last("added_at"), "id"], page_size)
    return pages.select("id", "row_no", "page_no", *display_cols)
