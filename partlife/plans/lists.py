"""Deduplication and precedence rules for the service's current bike and component lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.names import rank_in
from partlife.functions.times import parse_timestamp
from partlife.functions.usage import extract_distance
from partlife.operators.keyed import first_per_key, union_all
from partlife.service import (
    COMPONENT_FEEDS,
    INSTALLED,
    METRES_PER_KM,
    NOT_INSTALLED,
    RETIRED,
)
from partlife.sources.schemas import COMPONENT_FIELDS


def km() -> Column:
    """Return the distance in a record's `usage`, in kilometres."""
    return extract_distance("usage") / METRES_PER_KM


def is_retired() -> Column:
    return F.col("status") == RETIRED


def is_installed() -> Column:
    return F.col("status") == INSTALLED


def is_spare() -> Column:
    return F.col("status") == NOT_INSTALLED


def deduplicate_bikes(bike_list: DataFrame) -> DataFrame:
    """Return the first row for each bike id."""
    return first_per_key(bike_list.filter("id IS NOT NULL"), ["id"], "list_pos")


def explode_embedded_components(bike_list: DataFrame) -> DataFrame:
    """Explode each bike's `components` into rows with `bike_id`, `list_pos` and `pos`."""
    exploded = bike_list.selectExpr(
        "id AS bike_id", "list_pos", "posexplode(components) AS (pos, component)"
    )
    return exploded.select("bike_id", "list_pos", "pos", "component.*")


def get_listings(component_list: DataFrame) -> DataFrame:
    """Return the rows of the three component lists that have a non-null id."""
    return component_list.filter(
        F.isnotnull("id") & F.col("feed").isin(*COMPONENT_FEEDS)
    )


def get_listed_components(component_list: DataFrame) -> DataFrame:
    """Return the first listing for each id, with `status`, `distance`, `km` and `retired_time`."""
    # Parse first so that the shuffle carries a number instead of the payload text.
    listings = get_listings(component_list).withColumn(
        "distance", extract_distance("usage")
    )
    deduplicated = first_per_key(
        listings, ["id"], rank_in("feed", COMPONENT_FEEDS), "list_pos"
    )
    return deduplicated.withColumnRenamed("feed", "status").withColumns(
        {
            "km": F.col("distance") / METRES_PER_KM,
            "retired_time": parse_timestamp("retired_at"),
        }
    )


def get_component_types(component_list: DataFrame) -> DataFrame:
    """Return (`component_id`, `type`) for each listed component."""
    return get_listed_components(component_list).selectExpr(
        "id AS component_id", "type"
    )


def filter_worn_out(components: DataFrame) -> DataFrame:
    """Keep the listed components with a complete lifetime: retired, with a positive distance."""
    return components.filter(is_retired() & (F.col("km") > 0))


def get_component_candidates(
    bike_list: DataFrame, component_list: DataFrame
) -> DataFrame:
    """Union all embedded and listed component records, including duplicates and null ids.

    `precedence` orders the records of an id: embedded copies first, then the installed, retired
    and spare lists, each in source order. `bike_id` is set for embedded copies only.
    """
    embedded = explode_embedded_components(bike_list).withColumns(
        {"status": F.lit(INSTALLED), "source_rank": F.lit(0)}
    )
    listed = component_list.filter(F.col("feed").isin(*COMPONENT_FEEDS)).withColumns(
        {"status": F.col("feed"), "source_rank": rank_in("feed", COMPONENT_FEEDS)}
    )
    return union_all([embedded, listed]).selectExpr(
        *COMPONENT_FIELDS,
        "status",
        "bike_id",
        "source_rank = 0 AS is_embedded",
        "struct(source_rank, list_pos, pos) AS precedence",
    )
