"""DuckDB SQL queries for the relations produced by a conversion."""

from partlife.plans.terms_sql import HISTORY_SQL, LISTS_SQL, RELATIONS_SQL

WITH_RELATIONS = f"WITH RECURSIVE {LISTS_SQL}, {HISTORY_SQL}, {RELATIONS_SQL}"

BIKES_SQL = f"{WITH_RELATIONS} SELECT * FROM bikes"
BIKE_USAGE_SQL = f"{WITH_RELATIONS} SELECT * FROM bike_usage"
BIKE_PROFILES_SQL = f"{WITH_RELATIONS} SELECT * FROM bike_strava"
COMPONENTS_SQL = f"{WITH_RELATIONS} SELECT * FROM components"
COMPONENT_USAGE_SQL = f"{WITH_RELATIONS} SELECT * FROM component_usage"
INSTALLATIONS_SQL = f"{WITH_RELATIONS} SELECT * FROM installations"
COMPONENT_BIKES_SQL = f"{WITH_RELATIONS} SELECT * FROM placements"

COMPONENT_SUMMARY_SQL = f"""{WITH_RELATIONS}
SELECT name, type, status, bike, added_at, retired_at, rides, distance_km, moving_time_hours,
       elevation_gain
FROM summary ORDER BY added_at DESC NULLS LAST
"""

LIFETIME_ANALYSIS_SQL = f"""{WITH_RELATIONS}
SELECT * FROM lifetimes ORDER BY bike NULLS FIRST, total_components DESC, retired_count DESC
"""
