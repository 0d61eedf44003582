"""DuckDB SQL equivalents of the usage and inventory reports."""

from partlife.functions.expressions_sql import UNSET_TIME_SQL, count_where, number_at
from partlife.plans.terms_sql import HISTORY_SQL, LISTED_SQL, LISTS_SQL, PAYLOADS_SQL

NET_USAGE_SQL = f"""
WITH {LISTS_SQL}, {PAYLOADS_SQL}
SELECT c.id AS component_id, c.rides - coalesce(i.rides, 0) AS net_rides,
       c.distance - coalesce(i.distance, 0) AS net_distance,
       c.moving_time - coalesce(i.moving_time, 0) AS net_moving_time,
       c.elevation_gain - coalesce(i.elevation_gain, 0) AS net_elevation_gain,
       i.id IS NOT NULL AS has_initial
FROM payloads c LEFT JOIN payloads i ON i.id = c.id AND i.kind = 'initial'
WHERE c.kind = 'current'
"""

USAGE_CUBE_SQL = f"""
WITH {LISTED_SQL}
SELECT grouping(type, status, retired_year)::INT AS rolled_up, type, status, retired_year,
       count(*) AS components, count(DISTINCT user_id) AS accounts, sum(km) AS total_km,
       avg(km) AS mean_km
FROM (SELECT *, year(retired_time)::INT AS retired_year FROM listed)
GROUP BY CUBE (type, status, retired_year) HAVING count(*) > 0
"""

RIDE_TAG_USAGE_SQL = f"""
WITH {LISTED_SQL}, {HISTORY_SQL}, tagged AS (
    SELECT component_id, tag, list_contains(ride_tags, tag) AS ridden,
           list_contains(included_ride_tags, tag) AS included,
           list_contains(excluded_ride_tags, tag) AS excluded
    FROM (SELECT *, unnest(list_distinct(
              list_concat(ride_tags, included_ride_tags, excluded_ride_tags))) AS tag FROM history)
    WHERE tag <> ''
)
SELECT type, tag, {count_where("ridden")} AS in_ride_tags, {count_where("included")} AS in_included,
       {count_where("excluded")} AS in_excluded,
       {count_where("included AND excluded")} AS contradictions,
       count(DISTINCT component_id) AS components
FROM tagged LEFT JOIN listed ON id = component_id GROUP BY type, tag
"""

ACCOUNT_OVERVIEW_SQL = f"""
WITH {LISTS_SQL}, fleets AS (
    SELECT user_id, count(*) AS bikes,
           {count_where(f"coalesce(retired_at = {UNSET_TIME_SQL}, true)")} AS active_bikes,
           sum(km) AS bike_km,
           first(id ORDER BY is_default IS TRUE DESC, km DESC NULLS LAST, id) AS main_bike_id
    FROM (SELECT *, {number_at("usage", "distance")} / 1000 AS km FROM bike_rows) GROUP BY user_id
), stock AS (
    SELECT user_id, {count_where("status = 'installed'")} AS installed,
           {count_where("status = 'retired'")} AS retired,
           {count_where("status = 'not_installed'")} AS spare
    FROM listed GROUP BY user_id
), most_retired AS (
    SELECT user_id, type AS most_retired_type FROM listed
    WHERE status = 'retired' AND type IS NOT NULL GROUP BY user_id, type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, type) = 1
)
SELECT user_id, coalesce(bikes, 0) AS bikes, coalesce(active_bikes, 0) AS active_bikes, bike_km,
       main_bike_id, coalesce(installed, 0) AS installed, coalesce(retired, 0) AS retired,
       coalesce(spare, 0) AS spare, most_retired_type
FROM fleets FULL JOIN stock USING (user_id) LEFT JOIN most_retired USING (user_id)
WHERE user_id IS NOT NULL
"""
