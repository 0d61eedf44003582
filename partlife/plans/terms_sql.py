"""DuckDB common table expressions (CTEs) for the conversion and refresh logic.

`RELATIONS_SQL` depends on the `bike_rows`, `candidates` and `history` CTEs, so it can be composed
with either current or restored lists, and with either stored or refreshed details.
"""

from partlife.functions.expressions_sql import (
    UNSET_TIME_SQL,
    count_where,
    days,
    json_array_to_list,
    select_posexplode,
    parse_timestamp,
    json_at,
    select_measures,
    is_non_empty_object,
    number_at,
    try_parse_json,
    string_at,
    string_or_default,
    select_strings,
    type_at,
)
from partlife.sources.schemas import INSTALLATION_TEXT_FIELDS, TAG_LISTS
from partlife.sources.terms_sql import COMPONENT_FEEDS_SQL, PAIRS_SQL, RUNS_SQL

LISTED_SQL = f"""
listings AS (
    SELECT *, list_position(['installed', 'retired', 'not_installed'], feed) AS feed_rank
    FROM component_list WHERE id IS NOT NULL AND feed IN {COMPONENT_FEEDS_SQL}
), listed AS (
    SELECT *, feed AS status, {number_at("usage", "distance")} AS distance, distance / 1000 AS km,
           {parse_timestamp("retired_at")} AS retired_time
    FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_rank, list_pos) = 1
), worn_out AS (
    SELECT * FROM listed WHERE status = 'retired' AND km > 0
)"""

LISTS_SQL = f"""{LISTED_SQL},
bike_rows AS (
    SELECT * FROM bike_list WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_pos) = 1
), embedded AS (
    SELECT account, bike_id, list_pos, pos, element.*
    FROM (SELECT user_id AS account, id AS bike_id, list_pos,
                 {select_posexplode("components", "pos", "element")} FROM bike_list)
), candidates AS (
    SELECT *, 0 AS feed_rank, 'installed' AS feed FROM embedded WHERE id IS NOT NULL
    UNION ALL BY NAME SELECT * FROM listings
)"""

STORED_ENTRIES_SQL = f"""
stored_entries AS (
    SELECT file_name, account, pos, element.*
    FROM (SELECT file_name, user_id AS account, {select_posexplode("installations", "pos", "element")}
          FROM component_details)
)"""


def build_history_sql(entries_table: str) -> str:
    """Build the `history` (deduplicated installations) and `periods` (valid intervals) CTEs."""
    return f"""
history AS (
    SELECT *, {parse_timestamp("added_at")} AS start_at, {parse_timestamp("removed_at")} AS end_at,
           coalesce(removed_at = {UNSET_TIME_SQL}, true) AS is_open,
           if(component_id IS NOT NULL AND target_type = 'bike', nullif(bike_id, ''), NULL)
               AS on_bike,
           if(component_id IS NOT NULL AND target_type = 'component', nullif(target_id, ''), NULL)
               AS on_carrier
    FROM {entries_table} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, pos) = 1
), periods AS (
    SELECT *, coalesce(end_at, 'infinity'::TIMESTAMP) AS until FROM history
    WHERE component_id IS NOT NULL AND start_at IS NOT NULL AND (is_open OR end_at > start_at)
)"""


HISTORY_SQL = f"{STORED_ENTRIES_SQL}, {build_history_sql('stored_entries')}"

PLACEMENTS_SQL = """
choices AS (
    SELECT component_id,
           list({'bike': on_bike, 'carrier': on_carrier} ORDER BY file_name, pos) AS todo
    FROM history WHERE coalesce(on_bike, on_carrier) IS NOT NULL GROUP BY component_id
), searches AS (
    SELECT component_id, todo, [component_id] AS seen FROM choices
    UNION ALL
    SELECT s.component_id,
           if(list_contains(seen, s.todo[1].carrier), s.todo[2:], list_concat(c.todo, s.todo[2:])),
           list_append(seen, s.todo[1].carrier)
    FROM searches s LEFT JOIN choices c ON c.component_id = s.todo[1].carrier
    WHERE s.todo[1].carrier IS NOT NULL
), placements AS (
    SELECT component_id, bike_id, parent_component_id
    FROM (SELECT component_id,
                 first(target_id ORDER BY file_name, pos) FILTER (target_type = 'component')
                     AS parent_component_id
          FROM history WHERE component_id IS NOT NULL GROUP BY component_id)
    LEFT JOIN (SELECT component_id, todo[1].bike AS bike_id FROM searches
               WHERE todo[1].bike IS NOT NULL) USING (component_id)
)"""

PAYLOADS_SQL = f"""
winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_rank, list_pos, pos) = 1
), payloads AS (
    SELECT id, kind, payload, {select_measures("payload")}
    FROM (SELECT *, unnest(['current', 'initial']) AS kind,
                 unnest([usage, initial_usage]) AS payload
          FROM (SELECT * FROM winners UNION ALL SELECT * FROM candidates WHERE feed_rank = 1))
    WHERE {is_non_empty_object("payload")}
    QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY feed_rank, list_pos, pos) = 1
)"""


def _extra_keys_sql(payload: str, *known_keys: str) -> str:
    return f"""(SELECT coalesce(string_agg(e.key, ',' ORDER BY e.key), '')
        FROM json_each({try_parse_json(payload)}) e WHERE e.type <> 'NULL' AND e.key NOT IN {known_keys})"""


def _mean_sql(value: str, status: str, scale: int) -> str:
    return (
        f"round(avg(round({value} * {scale}e0)) FILTER (status = '{status}')) / {scale}"
    )


LIFETIME_MEASURES_SQL = f"""
    count(*) AS total_components,
    {count_where("status = 'installed'")} AS currently_installed,
    {count_where("status = 'retired'")} AS retired_count,
    {count_where("status = 'not_installed'")} AS inventory_count,
    {_mean_sql("distance_km", "retired", 100)} AS avg_km_at_retirement,
    min(distance_km) FILTER (status = 'retired') AS min_km_at_retirement,
    max(distance_km) FILTER (status = 'retired') AS max_km_at_retirement,
    {_mean_sql("moving_time_hours", "retired", 100)} AS avg_hours_at_retirement,
    {_mean_sql("rides", "retired", 1)} AS avg_rides_at_retirement,
    {_mean_sql("distance_km", "installed", 100)} AS avg_km_currently_installed,
    {_mean_sql("moving_time_hours", "installed", 100)} AS avg_hours_currently_installed,
    {_mean_sql("rides", "installed", 1)} AS avg_rides_currently_installed,
    min({parse_timestamp("retired_at")})::DATE AS earliest_retirement,
    max({parse_timestamp("retired_at")})::DATE AS latest_retirement,
    count(retired_at) AS components_with_retirement_dates,
    CASE WHEN earliest_retirement <> latest_retirement THEN round(
        {days(parse_timestamp("min(retired_at)"), parse_timestamp("max(retired_at)"))}
        / 365.25 / (count(retired_at) - 1), 2) END AS avg_years_between_replacements
"""

_TAGS_AS_TEXT = ", ".join(
    f"coalesce(to_json({name})::VARCHAR, '[]') AS {name}" for name in TAG_LISTS
)

RELATIONS_SQL = f"""{PLACEMENTS_SQL}, {PAYLOADS_SQL},
bikes AS (
    SELECT id, name, user_id, coalesce(is_default, false) AS is_default, picture_attachment_id,
           picture_url, retired_at
    FROM bike_rows
), bike_usage AS (
    SELECT {string_or_default("usage", "bike_id", "id")} AS bike_id, {select_measures("usage")},
           {_extra_keys_sql("usage", "bike_id", "rides", "distance", "moving_time", "elevation_gain")}
               AS extra_keys
    FROM bike_rows WHERE {is_non_empty_object("usage")}
), bike_strava AS (
    SELECT {string_or_default("strava_bike", "bike_id", "id")} AS bike_id,
           {select_strings("strava_bike", "strava_id", "brand_name", "model_name")},
           {_extra_keys_sql("strava_bike", "bike_id", "strava_id", "brand_name", "model_name")}
               AS extra_keys
    FROM bike_rows WHERE {is_non_empty_object("strava_bike")}
), components AS (
    SELECT id, name, type, coalesce(notes, '') AS notes, user_id, feed AS status,
           if(feed_rank = 0, w.bike_id, p.bike_id) AS bike_id,
           if(feed_rank = 0, NULL, p.parent_component_id) AS parent_component_id,
           nullif(retired_at, {UNSET_TIME_SQL}) AS retired_at
    FROM winners w LEFT JOIN placements p ON p.component_id = w.id
), component_usage AS (
    SELECT {string_or_default("payload", "component_id", "id")} AS component_id,
           {string_or_default("payload", "usage_type", "kind")} AS usage_type,
           rides, distance, moving_time, elevation_gain
    FROM payloads
), installations AS (
    SELECT id, user_id, component_id, target_type, target_id, nullif(bike_id, '') AS bike_id,
           added_at, nullif(removed_at, {UNSET_TIME_SQL}) AS removed_at, {_TAGS_AS_TEXT}
    FROM history
), summary AS (
    SELECT c.*, b.name AS bike, i.added_at, u.rides, round(u.distance / 10) / 100 AS distance_km,
           round(u.moving_time / 36) / 100 AS moving_time_hours, u.elevation_gain
    FROM components c
    LEFT JOIN bike_rows b ON b.id = c.bike_id
    LEFT JOIN (SELECT component_id, min(nullif(added_at, {UNSET_TIME_SQL})) AS added_at
               FROM history GROUP BY component_id) i ON i.component_id = c.id
    LEFT JOIN (SELECT * FROM payloads WHERE kind = 'current'
               AND coalesce({string_at("payload", "component_id")}, id) = id) u ON u.id = c.id
), lifetimes AS (
    SELECT bike, type, {LIFETIME_MEASURES_SQL} FROM summary GROUP BY bike, type
)"""


def _tags_sql(name: str) -> str:
    values = json_at("element", f"{name}[*]")
    tags = f"[if(json_type(t) = 'VARCHAR', t ->> '$', NULL) FOR t IN {values}]"
    return f"if({type_at('element', name)} = 'ARRAY', {tags}, NULL) AS {name}"


PLAN_SQL = """
plan AS (
    SELECT stem, id AS component_id, run_id, feed,
           CASE WHEN feed = 'retired'
                THEN if(has_retired, 'skip', if(has_active, 'retire', 'insert'))
                ELSE if(has_active, 'update', if(has_retired, 'reactivate', 'insert'))
           END AS action,
           if(feed = 'retired', retired_file, active_file) AS target_file,
           CASE WHEN feed = 'retired' THEN if(has_active AND NOT has_retired, active_file, NULL)
                ELSE if(has_retired, retired_file, NULL) END AS superseded_file
    FROM (SELECT *, active_file IN (SELECT file_name FROM component_details) AS has_active,
                 retired_file IN (SELECT file_name FROM component_details) AS has_retired
          FROM (SELECT *, id || '--' || translate(coalesce(type, 'unknown'), '/ ', '--') AS stem,
                       stem || '.json' AS active_file, stem || '--RETIRED.json' AS retired_file
                FROM listings))
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY
        list_position(['retired', 'installed', 'not_installed'], feed) DESC, list_pos DESC) = 1
)"""

REFRESH_SQL = f"""{PLAN_SQL}, {RUNS_SQL}, {PAIRS_SQL}, {STORED_ENTRIES_SQL},
outcomes AS (
    SELECT * FROM plan LEFT JOIN pairs USING (run_id, component_id)
    WHERE run_id IN (SELECT run_id FROM runs WHERE is_complete)
), fetched AS (
    SELECT *, target_file AS file_name FROM outcomes
    WHERE action <> 'skip' AND paired_at IS NOT NULL
), kept AS (
    SELECT * FROM component_details d
    WHERE file_name NOT IN (SELECT file_name FROM fetched)
      AND NOT EXISTS (SELECT 1 FROM outcomes WHERE superseded_file = d.file_name)
), refreshed_store AS (
    SELECT file_name, 'kept' AS origin, component.name AS component_name,
           {number_at("component.usage", "distance")} AS distance,
           coalesce(len(installations), 0) AS installation_count
    FROM kept
    UNION ALL SELECT file_name, 'fetched', name, distance, installation_count FROM fetched
), refreshed_entries AS (
    SELECT * FROM stored_entries WHERE file_name IN (SELECT file_name FROM kept)
    UNION ALL BY NAME
    SELECT file_name, pos, {select_strings("element", *INSTALLATION_TEXT_FIELDS)},
           {", ".join(_tags_sql(name) for name in TAG_LISTS)}
    FROM (SELECT file_name, {select_posexplode(json_array_to_list("history"), "pos", "element")} FROM fetched)
)"""
