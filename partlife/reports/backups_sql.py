"""DuckDB SQL for the backup history reports."""

from partlife.functions.expressions_sql import days
from partlife.sources.terms_sql import BACKUPS_SQL, COMPONENT_FEEDS_SQL

STATUS_HISTORY_SQL = f"""
WITH {BACKUPS_SQL}, starts AS (
    SELECT *, row_number() OVER own AS n, count(*) OVER (PARTITION BY component_id) AS total
    FROM sightings WINDOW own AS (PARTITION BY component_id ORDER BY taken_at)
    QUALIFY lag([status, name, type]) OVER own IS DISTINCT FROM [status, name, type]
)
SELECT component_id, (row_number() OVER own)::INT AS version_no, status, name, type,
       taken_at AS valid_from, lead(taken_at) OVER own AS valid_to,
       coalesce(lead(n) OVER own, total + 1) - n AS sightings,
       coalesce(lag(status) OVER own = 'retired' AND status <> 'retired', false) AS unretired
FROM starts WINDOW own AS (PARTITION BY component_id ORDER BY taken_at)
"""

USAGE_BETWEEN_BACKUPS_SQL = f"""
WITH {BACKUPS_SQL}
SELECT *, delta_km < 0 AS went_back,
       if(delta_km < 0, NULL, delta_km / {days("from_at", "to_at")}) AS km_per_day,
       sum(greatest(delta_km, 0)) OVER (PARTITION BY component_id ORDER BY to_at) AS ridden_km
FROM (SELECT component_id, taken_at AS to_at, lag(taken_at) OVER own AS from_at,
             (distance - lag(distance) OVER own) / 1000 AS delta_km
      FROM sightings WHERE distance IS NOT NULL
      WINDOW own AS (PARTITION BY component_id ORDER BY taken_at))
WHERE from_at IS NOT NULL
"""

BACKUP_DIFF_SQL = f"""
WITH {BACKUPS_SQL}, whole AS (
    SELECT user_id, taken_at,
           lag(taken_at) OVER (PARTITION BY user_id ORDER BY taken_at) AS previous_at
    FROM backup_files WHERE feed IN {COMPONENT_FEEDS_SQL}
    GROUP BY user_id, taken_at HAVING count(DISTINCT feed) = 3 AND bool_and(readable)
    QUALIFY previous_at IS NOT NULL
), statuses AS (
    SELECT user_id, taken_at AS seen_at, id AS component_id,
           last(feed ORDER BY file_id, pos) AS status
    FROM component_records GROUP BY 1, 2, 3
), compared AS (
    SELECT user_id, taken_at, component_id, previous_at,
           max(status) FILTER (seen_at = previous_at) AS old_status,
           max(status) FILTER (seen_at = taken_at) AS new_status
    FROM whole JOIN statuses USING (user_id) GROUP BY 1, 2, 3, 4
)
SELECT user_id, taken_at, component_id, previous_at,
       if(old_status IS NULL, 'appeared', if(new_status IS NULL, 'vanished', 'status')) AS change,
       old_status, new_status
FROM compared WHERE old_status IS DISTINCT FROM new_status
"""
