"""DuckDB common table expressions (CTEs) over the logs and backups."""

from partlife.functions.expressions_sql import (
    count_where,
    json_array_to_list,
    select_posexplode,
    number_at,
    try_parse_json,
    string_at,
    select_strings,
    to_utc,
)

COMPONENT_FEEDS_SQL = "('installed', 'retired', 'not_installed')"
FEEDS_SQL = "('bikes', 'installed', 'retired', 'not_installed')"

BACKUPS_SQL = f"""
backup_files AS (
    SELECT file_id, user_id, feed, {to_utc("taken_at")} AS taken_at, body,
           coalesce(json_type({try_parse_json("body")}) = 'ARRAY', false) AS readable
    FROM list_backups
), backup_records AS (
    SELECT *, {string_at("record", "id")} AS id
    FROM (SELECT file_id, user_id, feed, taken_at, {select_posexplode(json_array_to_list("body"), "pos", "record")}
          FROM backup_files WHERE readable)
    WHERE id IS NOT NULL
), component_records AS (
    SELECT * EXCLUDE (record), {select_strings("record", "name", "type")},
           {number_at("record", "usage.distance")} AS distance
    FROM backup_records WHERE feed IN {COMPONENT_FEEDS_SQL}
), sightings AS (
    SELECT id AS component_id, taken_at, feed AS status, name, type, distance
    FROM component_records
    QUALIFY row_number() OVER (PARTITION BY id, taken_at ORDER BY file_id DESC, pos DESC) = 1
)"""

RUNS_SQL = f"""
requests AS (
    SELECT DISTINCT request_id, run_id, user_id, feed,
           {to_utc("requested_at")} AS requested_at, {to_utc("logged_at")} AS logged_at,
           coalesce(http_status BETWEEN 200 AND 299, false) AND failure IS NULL AS landed
    FROM feed_requests
), runs AS (
    SELECT run_id, min(user_id) AS user_id, min(requested_at) AS started_at,
           (count(DISTINCT feed) FILTER (landed AND feed IN {FEEDS_SQL}))::INT AS feeds_landed,
           concat_ws(',',
               if(bool_or(landed AND feed = 'bikes'), NULL, 'bikes'),
               if(bool_or(landed AND feed = 'installed'), NULL, 'installed'),
               if(bool_or(landed AND feed = 'not_installed'), NULL, 'not_installed'),
               if(bool_or(landed AND feed = 'retired'), NULL, 'retired')) AS missing_feeds,
           feeds_landed = 4 AS is_complete,
           {count_where("NOT landed")} AS failed_requests
    FROM requests GROUP BY run_id
)"""

PAIRS_SQL = f"""
responses AS (
    SELECT DISTINCT response_id, run_id, component_id, endpoint, http_status, body,
           {to_utc("fetched_at")} AS fetched_at, {to_utc("logged_at")} AS logged_at,
           coalesce(http_status BETWEEN 200 AND 299 AND json_type({try_parse_json("body")}) =
               CASE endpoint WHEN 'component' THEN 'OBJECT' WHEN 'installations' THEN 'ARRAY' END,
               false) AS good
    FROM detail_responses
), halves AS (
    SELECT * FROM responses WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY run_id, component_id, endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
), pairs AS (
    SELECT run_id, component_id,
           c.response_id AS component_response_id, h.response_id AS history_response_id,
           greatest(c.fetched_at, h.fetched_at) AS paired_at,
           {select_strings("c.body", "name")}, {number_at("c.body", "usage.distance")} AS distance,
           json_array_length(h.body)::BIGINT AS installation_count, h.body AS history
    FROM halves c JOIN halves h USING (run_id, component_id)
    WHERE c.endpoint = 'component' AND h.endpoint = 'installations'
)"""
