"""DuckDB SQL queries for the installation timeline reports."""

from partlife.functions.expressions_sql import count_where, days
from partlife.plans.terms_sql import HISTORY_SQL, LISTED_SQL

TIME_IN_SERVICE_SQL = f"""
WITH {HISTORY_SQL}, cut AS (
    SELECT DISTINCT component_id, start_at, least(until, TIMESTAMP '2025-07-01') AS until
    FROM periods WHERE start_at < TIMESTAMP '2025-07-01'
), flagged AS (
    SELECT *, coalesce(start_at > max(until) OVER (
        PARTITION BY component_id ORDER BY start_at, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS follows_gap
    FROM cut
), spells AS (
    SELECT component_id, on_at, max(until) AS off_at,
           lead(on_at) OVER (PARTITION BY component_id ORDER BY on_at) AS next_at
    FROM (SELECT *, max(start_at) FILTER (follows_gap) OVER (
              PARTITION BY component_id ORDER BY start_at) AS on_at FROM flagged)
    GROUP BY component_id, on_at
)
SELECT component_id, count(*) AS spells, min(on_at) AS first_on, max(off_at) AS last_off,
       sum(epoch_us(off_at) - epoch_us(on_at)) / 86400e6 AS service_days,
       max({days("on_at", "off_at")}) AS longest_days,
       coalesce(sum(epoch_us(next_at) - epoch_us(off_at)), 0) / 86400e6 AS idle_days
FROM spells GROUP BY component_id
"""

MONTHLY_INSTALLED_BASE_SQL = f"""
WITH {LISTED_SQL}, {HISTORY_SQL}
SELECT type, month::DATE AS month,
       count(DISTINCT component_id) FILTER (start_at <= month AND month < until)
           AS mounted_components,
       {count_where("date_trunc('month', start_at) = month")} AS added,
       {count_where("date_trunc('month', end_at) = month")} AS removed
FROM (SELECT type, component_id, start_at, end_at, until,
             unnest(range(TIMESTAMP '2018-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH))
                 AS month
      FROM periods LEFT JOIN listed l ON l.id = component_id)
GROUP BY 1, 2
"""

COMPONENT_MOVES_SQL = f"""
WITH {HISTORY_SQL}
SELECT from_bike_id, on_bike AS to_bike_id, count(*) AS moves,
       count(DISTINCT component_id) AS components, max(start_at) AS last_move_at,
       avg(if(left_at < start_at, {days("left_at", "start_at")}, 0)) AS mean_shelf_days
FROM (SELECT *, lag(on_bike) OVER own AS from_bike_id, lag(end_at) OVER own AS left_at
      FROM periods WHERE on_bike IS NOT NULL
      WINDOW own AS (PARTITION BY component_id ORDER BY start_at, id))
WHERE from_bike_id <> on_bike GROUP BY 1, 2
"""

SERVICE_VISITS_SQL = f"""
WITH {HISTORY_SQL}, happenings AS (
    SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY bike_id ORDER BY moment)
                                + INTERVAL 24 HOUR, true) AS follows_pause
    FROM (SELECT on_bike AS bike_id, component_id, unnest([start_at, end_at]) AS moment,
                 unnest([true, false]) AS is_mount FROM history)
    WHERE bike_id IS NOT NULL AND moment IS NOT NULL
)
SELECT bike_id, visit_no, min(moment) AS started_at, max(moment) AS ended_at,
       {count_where("is_mount")} AS mounts, {count_where("NOT is_mount")} AS removals,
       count(DISTINCT component_id) AS components
FROM (SELECT *, {count_where("follows_pause")} OVER (PARTITION BY bike_id ORDER BY moment)
                    AS visit_no FROM happenings)
GROUP BY bike_id, visit_no
"""
