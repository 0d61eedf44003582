"""DuckDB SQL for the expected results of the conversion, restart and restore jobs."""

from partlife.functions.expressions_sql import (
    UNSET_TIME_SQL,
    select_posexplode,
    json_at,
    string_or_default,
    select_strings,
)
from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import HISTORY_SQL, PAYLOADS_SQL, PLACEMENTS_SQL
from partlife.sources.terms_sql import BACKUPS_SQL, COMPONENT_FEEDS_SQL

CONVERSION_REPORT_SQL = f"""{WITH_RELATIONS}
SELECT 'bikes' AS relation, count(*) AS row_count,
       (SELECT count(*) FROM bike_list) - count(*) AS rejected FROM bikes
UNION ALL SELECT 'bike_usage', count(*), 0 FROM bike_usage
UNION ALL SELECT 'bike_strava', count(*), 0 FROM bike_strava
UNION ALL SELECT 'components', count(*),
       (SELECT count(*) FROM embedded WHERE id IS NULL)
       + (SELECT count(*) FROM component_list WHERE id IS NULL AND feed IN {COMPONENT_FEEDS_SQL})
       + (SELECT count(*) FROM listings WHERE feed <> 'installed')
       - count(*) FILTER (status <> 'installed')
    FROM components
UNION ALL SELECT 'component_usage', count(*), 0 FROM component_usage
UNION ALL SELECT 'installations', count(*), (SELECT count(*) FROM stored_entries) - count(*)
    FROM installations
UNION ALL SELECT 'component_summary', count(*), 0 FROM summary
UNION ALL SELECT 'component_lifetime_analysis', count(*), 0 FROM lifetimes
"""

ROWS_SEEN_AROUND_A_STOP_SQL = f"""
SELECT 'stopped' AS stage, relation, row_count FROM (
    WITH no_listings AS (SELECT * FROM component_list WHERE false),
         no_details AS (SELECT * FROM component_details WHERE false)
    SELECT * FROM (
        WITH component_list AS (FROM no_listings), component_details AS (FROM no_details)
        SELECT * FROM ({CONVERSION_REPORT_SQL})))
UNION ALL SELECT 'restarted', relation, row_count FROM ({CONVERSION_REPORT_SQL})
"""

RESTORED_COMPONENTS_SQL = f"""
WITH RECURSIVE {BACKUPS_SQL}, {HISTORY_SQL}, {PLACEMENTS_SQL},
newest AS (
    SELECT r.* FROM backup_records r
    JOIN (SELECT user_id, feed, max(taken_at) AS taken_at FROM backup_files WHERE readable
          GROUP BY user_id, feed) USING (user_id, feed, taken_at)
), candidates AS (
    SELECT feed, feed_rank, list_pos, pos, bike_id,
           {select_strings("record", "id", "name", "type", "user_id", "retired_at")},
           {string_or_default("record", "notes", "''")} AS notes,
           {json_at("record", "usage")} AS usage,
           {json_at("record", "initial_usage")} AS initial_usage
    FROM (SELECT 'installed' AS feed, 0 AS feed_rank, [file_id, n.pos] AS list_pos, n.id AS bike_id,
                 {select_posexplode(json_at("n.record", "components[*]"), "pos", "record")}
          FROM newest n WHERE n.feed = 'bikes'
          UNION ALL
          SELECT feed, list_position(['installed', 'retired', 'not_installed'], feed),
                 [file_id, pos], NULL, NULL, record
          FROM newest WHERE feed IN {COMPONENT_FEEDS_SQL})
    WHERE id IS NOT NULL
), {PAYLOADS_SQL}
SELECT w.id, name, type, notes, user_id, feed AS status,
       if(feed_rank = 0, w.bike_id, p.bike_id) AS bike_id,
       if(feed_rank = 0, NULL, p.parent_component_id) AS parent_component_id,
       nullif(retired_at, {UNSET_TIME_SQL}) AS retired_at, u.distance
FROM winners w
LEFT JOIN placements p ON p.component_id = w.id
LEFT JOIN payloads u ON u.id = w.id AND u.kind = 'current'
"""
