"""DuckDB SQL queries that parse raw JSON bodies into typed rows."""

from partlife.functions.expressions_sql import (
    UNSET_TIME_SQL,
    json_array_to_list,
    select_posexplode,
    json_at,
    is_non_empty_object,
    number_at,
    string_at,
    string_or_default,
    select_strings,
    type_at,
)
from partlife.sources.schemas import TAG_LISTS
from partlife.sources.terms_sql import BACKUPS_SQL, COMPONENT_FEEDS_SQL, PAIRS_SQL

COMPONENT_BACKUP_ROWS_SQL = f"""
WITH {BACKUPS_SQL}
SELECT file_id, pos, feed, id, {select_strings("record", "name", "type")},
       {string_or_default("record", "notes", "''")} AS notes,
       nullif({string_at("record", "retired_at")}, {UNSET_TIME_SQL}) AS retired_at,
       {is_non_empty_object(json_at("record", "usage"))} AS has_usage,
       {number_at("record", "usage.distance")} AS distance,
       {number_at("record", "initial_usage.distance")} AS initial_distance
FROM backup_records WHERE feed IN {COMPONENT_FEEDS_SQL}
"""

BIKE_BACKUP_ROWS_SQL = f"""
WITH {BACKUPS_SQL}, bikes AS (
    SELECT file_id, pos AS bike_pos, id, record FROM backup_records WHERE feed = 'bikes'
), parts AS (
    SELECT file_id, bike_pos,
           {select_posexplode(json_at("record", "components[*]"), "component_pos", "part")}
    FROM bikes
)
SELECT file_id, bike_pos, component_pos, id AS bike_id, {string_at("record", "name")} AS bike_name,
       CASE coalesce({type_at("record", "default")}, 'absent')
           WHEN 'absent' THEN false
           WHEN 'BOOLEAN' THEN {json_at("record", "default")}::VARCHAR = 'true' END AS is_default,
       {select_strings("record", "retired_at")},
       {string_at("record", "strava_bike.brand_name")} AS brand_name,
       {string_at("part", "id")} AS component_id, {string_at("part", "type")} AS component_type,
       {number_at("part", "usage.distance")} AS component_distance
FROM bikes LEFT JOIN parts USING (file_id, bike_pos)
"""

_TAG_TEXTS = ", ".join(
    f"coalesce({json_at('entry', name)}::VARCHAR, '[]') AS {name}" for name in TAG_LISTS
)

HISTORY_RESPONSE_ROWS_SQL = f"""
WITH {PAIRS_SQL}
SELECT response_id, pos, {select_strings("entry", "id", "component_id", "target_type", "target_id")},
       nullif({string_at("entry", "bike_id")}, '') AS bike_id, {select_strings("entry", "added_at")},
       nullif({string_at("entry", "removed_at")}, {UNSET_TIME_SQL}) AS removed_at, {_TAG_TEXTS}
FROM (SELECT response_id, {select_posexplode(json_array_to_list("body"), "pos", "entry")}
      FROM responses WHERE good AND endpoint = 'installations')
WHERE json_type(entry) = 'OBJECT'
"""
