"""DuckDB SQL for the exploratory queries on the relations."""

from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import LIFETIME_MEASURES_SQL

PARTS_OLDER_THAN_THEIR_BIKE_SQL = f"""{WITH_RELATIONS}
SELECT id AS bike_id, name AS bike, metres / 1000 AS bike_km,
       (SELECT count(*) FROM components c WHERE c.bike_id = b.id AND status = 'installed')
           AS installed_components,
       (SELECT count(DISTINCT c.id) FROM components c JOIN component_usage u ON component_id = c.id
        WHERE c.bike_id = b.id AND status = 'installed' AND usage_type = 'current'
          AND u.distance > b.metres) AS older_than_bike,
       (SELECT count(removed_at) FROM installations i WHERE i.bike_id = b.id) AS removals
FROM (SELECT *, (SELECT max(distance) FROM bike_usage WHERE bike_id = bikes.id) AS metres
      FROM bikes) b
"""

LIFETIME_BY_BIKE_ID_SQL = f"""{WITH_RELATIONS}
SELECT user_id, bike_id, type, max(bike) AS bike, {LIFETIME_MEASURES_SQL}
FROM summary GROUP BY user_id, bike_id, type
"""

LIFETIME_FACETS_SQL = f"""{WITH_RELATIONS}
SELECT facet, facet_value, count(*) AS row_count, sum(total_components)::BIGINT AS components,
       row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value NULLS LAST)
           AS facet_rank
FROM (SELECT unnest(['bike', 'type', 'currently_installed', 'retired_count']) AS facet,
             unnest([bike, type, currently_installed::VARCHAR, retired_count::VARCHAR])
                 AS facet_value,
             total_components
      FROM lifetimes)
GROUP BY facet, facet_value
"""

SUMMARY_PAGES_SQL = f"""{WITH_RELATIONS}
SELECT id, row_number() OVER (ORDER BY added_at DESC NULLS LAST, id) AS row_no,
       (row_no + 99) // 100 AS page_no, name, type, bike, added_at, distance_km
FROM summary WHERE status IN ('installed', 'retired') AND distance_km >= 100
"""
