"""DuckDB SQL queries for the raw input data quality reports."""

from partlife.functions.expressions_sql import (
    count_where,
    is_non_empty_object,
    try_parse_json,
)
from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import LISTS_SQL, STORED_ENTRIES_SQL
from partlife.sources.terms_sql import BACKUPS_SQL, FEEDS_SQL

LOAD_REPORT_SQL = f"""
WITH {STORED_ENTRIES_SQL}
SELECT 'bikes' AS metric, count(*) AS n FROM bike_list
UNION ALL SELECT 'components_installed', count(*) FROM component_list WHERE feed = 'installed'
UNION ALL SELECT 'components_retired', count(*) FROM component_list WHERE feed = 'retired'
UNION ALL SELECT 'components_notinstalled', count(*) FROM component_list
    WHERE feed = 'not_installed'
UNION ALL SELECT 'detail_files', count(*) FROM component_details
UNION ALL SELECT 'detailed_components', count(DISTINCT component.id) FROM component_details
UNION ALL SELECT 'installations', count(*) FROM stored_entries
"""

PAYLOAD_KEY_CENSUS_SQL = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total FROM (
        SELECT 'bike_usage' AS source, user_id, usage AS payload FROM bike_list
        UNION ALL SELECT 'bike_profile', user_id, strava_bike FROM bike_list
        UNION ALL SELECT 'component_usage', user_id, usage FROM component_list
        UNION ALL SELECT 'component_initial_usage', user_id, initial_usage FROM component_list)
    WHERE {is_non_empty_object("payload")}
)
SELECT source, key_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS payloads, count(DISTINCT user_id) AS accounts, count(*) / max(total) AS share
FROM (SELECT *, unnest(json_keys({try_parse_json("payload")})) AS key_name,
             unnest(json_type({try_parse_json("payload")}, '$.*')) AS kind FROM objects)
GROUP BY 1, 2, 3
"""

SCHEMA_DRIFT_SQL = f"""
WITH {BACKUPS_SQL}, records AS (
    SELECT if(feed = 'bikes', 'bike', 'component') AS record_kind,
           date_trunc('month', taken_at)::DATE AS month, record
    FROM backup_records WHERE feed IN {FEEDS_SQL}
), seen AS (
    SELECT record_kind, month, unnest(json_keys(record)) AS key_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT record_kind, month, key_name, {count_where("kind <> 'NULL'")} AS with_value,
       {count_where("kind = 'NULL'")} AS explicit_null, max(n) - count(kind) AS absent, first_month
FROM (SELECT record_kind, month, count(*) AS n FROM records GROUP BY ALL)
JOIN (SELECT record_kind, key_name, min(month) AS first_month FROM seen GROUP BY ALL)
    USING (record_kind)
LEFT JOIN seen USING (record_kind, month, key_name)
GROUP BY record_kind, month, key_name, first_month
"""


def _missing_fields_sql(*fields: str) -> str:
    null_checks = (f"if({field} IS NULL, '{field}', NULL)" for field in fields)
    return f"concat_ws(',', {', '.join(null_checks)})"


_WITH_VIOLATIONS = f"""
WITH {LISTS_SQL}, {STORED_ENTRIES_SQL}, checked AS (
    SELECT user_id AS account, 'bike' AS source, list_pos::VARCHAR AS location, NULL::INT AS pos,
           {_missing_fields_sql("id", "name", "user_id")} AS missing_fields FROM bike_list
    UNION ALL SELECT account, 'embedded', list_pos::VARCHAR, pos,
           {_missing_fields_sql("id", "name", "type", "user_id")} FROM embedded
    UNION ALL SELECT user_id, 'listed', list_pos::VARCHAR, NULL,
           {_missing_fields_sql("id", "name", "type", "user_id")} FROM component_list
    UNION ALL SELECT user_id, 'detail', file_name, NULL, if(component.id IS NULL, 'id', '')
        FROM component_details
    UNION ALL SELECT account, 'installation', file_name, pos,
           {_missing_fields_sql("id", "user_id", "component_id", "target_type", "target_id")}
        FROM stored_entries
), claims AS (
    SELECT user_id AS account, 'bikes' AS relation, id, false AS merges FROM bike_list
    UNION ALL SELECT account, 'installations', id, false FROM stored_entries
    UNION ALL SELECT account, 'components', id, true FROM embedded
    UNION ALL SELECT user_id, 'components', id, feed = 'installed' FROM listings
)"""

_OCCURRENCES = f"{count_where('NOT merges')} + max(merges::INT)"

REQUIRED_FIELD_VIOLATIONS_SQL = f"""{_WITH_VIOLATIONS}
SELECT * EXCLUDE (account) FROM checked WHERE missing_fields <> ''
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""{_WITH_VIOLATIONS}
SELECT relation, id, {_OCCURRENCES} AS occurrences
FROM claims WHERE id IS NOT NULL GROUP BY relation, id HAVING occurrences > 1
"""

ACCOUNT_LOAD_VERDICT_SQL = f"""{_WITH_VIOLATIONS}, repeats AS (
    SELECT account FROM claims WHERE id IS NOT NULL
    GROUP BY account, relation, id HAVING {_OCCURRENCES} > 1
)
SELECT *, incomplete_records = 0 AND repeated_ids = 0 AS loadable FROM (
    SELECT account AS user_id, {count_where("missing_fields <> ''")} AS incomplete_records,
           (SELECT count(*) FROM repeats r WHERE r.account IS NOT DISTINCT FROM c.account)
               AS repeated_ids
    FROM checked c GROUP BY account)
"""

FOREIGN_KEY_ORPHANS_SQL = f"""{WITH_RELATIONS}, to_bikes AS (
    SELECT 'bike_usage.bike_id' AS foreign_key, bike_id AS id FROM bike_usage
    UNION ALL SELECT 'bike_strava.bike_id', bike_id FROM bike_strava
    UNION ALL SELECT 'components.bike_id', bike_id FROM components
    UNION ALL SELECT 'installations.bike_id', bike_id FROM installations
), to_components AS (
    SELECT 'components.parent_component_id' AS foreign_key, parent_component_id AS id
        FROM components
    UNION ALL SELECT 'component_usage.component_id', component_id FROM component_usage
    UNION ALL SELECT 'installations.component_id', component_id FROM installations
)
SELECT foreign_key, id AS missing_id, count(*) AS orphan_rows
FROM (FROM to_bikes ANTI JOIN bikes USING (id)
      UNION ALL FROM to_components ANTI JOIN components USING (id))
WHERE id IS NOT NULL GROUP BY ALL
"""
