"""DuckDB SQL queries for the sync run reports."""

from partlife.functions.expressions_sql import count_where, days, number_at, to_utc
from partlife.plans.terms_sql import LISTED_SQL, PLAN_SQL, REFRESH_SQL
from partlife.sources.terms_sql import RUNS_SQL

SNAPSHOT_COMPLETENESS_SQL = f"WITH {RUNS_SQL} SELECT * FROM runs"

REFRESH_PLAN_SQL = f"WITH {LISTED_SQL}, {PLAN_SQL} SELECT * FROM plan"

REFRESH_REPORT_SQL = f"""
WITH {LISTED_SQL}, {REFRESH_SQL}
SELECT run_id, count(paired_at) FILTER (action <> 'skip') AS downloaded,
       {count_where("action = 'update'")} AS updated, {count_where("action = 'skip'")} AS skipped,
       count(*) - downloaded - skipped AS failed, count(superseded_file) AS removed_files
FROM outcomes GROUP BY run_id
"""

OUTDATED_RETIRED_DETAILS_SQL = f"""
WITH {LISTED_SQL}, deciding AS (
    SELECT *, id || '--' || translate(coalesce(type, 'unknown'), '/ ', '--') AS stem FROM listings
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY feed = 'retired', list_pos DESC) = 1
)
SELECT file_name, id AS component_id, {to_utc("saved_at")} AS saved_at,
       concat_ws(',',
           if(name IS DISTINCT FROM component.name, 'name', NULL),
           if(retired_at IS DISTINCT FROM component.retired_at, 'retired_at', NULL),
           if({number_at("usage", "distance")}
              IS DISTINCT FROM {number_at("component.usage", "distance")}, 'distance', NULL)
       ) AS fields
FROM deciding JOIN component_details ON file_name = stem || '--RETIRED.json'
WHERE feed = 'retired' AND fields <> ''
"""

SYNC_FRESHNESS_SQL = f"""
WITH {RUNS_SQL}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY started_at, run_id) AS n FROM runs
), streaks AS (
    SELECT *, n - max(if(is_complete, n, 0)) OVER (PARTITION BY user_id ORDER BY n) AS streak
    FROM numbered
)
SELECT *, {days("last_complete_at", "(SELECT max(requested_at) FROM requests)")} AS age_days
FROM (SELECT user_id, count(*) AS runs, {count_where("is_complete")} AS complete_runs,
             max(started_at) FILTER (is_complete) AS last_complete_at,
             arg_max(streak, n) AS runs_since, max(streak) AS longest_failure_streak
      FROM streaks GROUP BY user_id)
"""
