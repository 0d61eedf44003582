"""DuckDB SQL for the data consistency reports."""

from partlife.functions.expressions_sql import UNSET_TIME_SQL, count_where, number_at
from partlife.plans.terms_sql import HISTORY_SQL, LISTED_SQL, LISTS_SQL

STATUS_CONFLICTS_SQL = f"""
WITH {LISTED_SQL}, {HISTORY_SQL}, checked AS (
    SELECT l.id AS component_id, status, retired_time IS NOT NULL AS dated,
           {count_where("is_open")} AS open_installations, bool_or(start_at > retired_time) AS later
    FROM listed l LEFT JOIN history h ON h.component_id = l.id GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT component_id, unnest([
        if(status = 'installed' AND open_installations = 0, 'installed_not_mounted', NULL),
        if(status <> 'installed' AND open_installations > 0, 'inactive_but_mounted', NULL),
        if(open_installations > 1, 'mounted_twice', NULL),
        if(status = 'retired' AND NOT dated, 'retired_without_date', NULL),
        if(status <> 'retired' AND dated, 'active_with_date', NULL),
        if(status = 'retired' AND later, 'mounted_after_retirement', NULL)
    ]) AS rule, status, open_installations FROM checked)
WHERE rule IS NOT NULL
"""

EMBEDDED_MISMATCHES_SQL = f"""
WITH {LISTS_SQL}, copies AS (
    SELECT *, {number_at("usage", "distance")} AS distance,
           count(DISTINCT bike_id) OVER (PARTITION BY id) AS bikes
    FROM embedded WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_pos, pos) = 1
)
SELECT * FROM (
    SELECT c.id AS component_id, unnest([
        if(l.id IS NULL, 'not_listed', NULL),
        if(l.id IS NOT NULL AND c.name IS DISTINCT FROM l.name, 'name', NULL),
        if(l.id IS NOT NULL AND c.type IS DISTINCT FROM l.type, 'type', NULL),
        if(c.distance <> l.distance, 'distance', NULL),
        if(bikes > 1, 'several_bikes', NULL)
    ]) AS issue, bike_id, c.distance AS embedded_distance, l.distance AS listed_distance
    FROM copies c LEFT JOIN listed l ON l.id = c.id AND l.status = 'installed')
WHERE issue IS NOT NULL
"""

FIRST_INSTALL_AUDIT_SQL = f"""
WITH {HISTORY_SQL}
SELECT component_id, min(added_at) AS first_text, min(start_at) AS first_instant,
       {count_where("start_at IS NULL")} AS junk_times,
       coalesce(first(start_at ORDER BY added_at) = min(start_at), false) AS agrees
FROM history WHERE component_id IS NOT NULL AND added_at <> {UNSET_TIME_SQL} GROUP BY component_id
"""

OVERLAPPING_INSTALLATIONS_SQL = f"""
WITH {HISTORY_SQL}
SELECT a.id AS first_id, b.id AS second_id, component_id,
       greatest(a.start_at, b.start_at) AS overlap_from, least(a.end_at, b.end_at) AS overlap_to,
       a.target_type IS NOT DISTINCT FROM b.target_type
           AND a.target_id IS NOT DISTINCT FROM b.target_id AS same_target
FROM periods a JOIN periods b USING (component_id)
WHERE a.id < b.id AND a.start_at < b.until AND b.start_at < a.until
"""
