"""DuckDB SQL for the reports on stored lookups, stored dataset relations and folder repairs."""

from partlife.functions.expressions_sql import try_parse_json
from partlife.jobs.relations_sql import WITH_RELATIONS

LOOKUP_VALUES_SQL = f"""{WITH_RELATIONS}
SELECT lookup, lookup_value, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'bikes.user_id' AS lookup, user_id AS lookup_value, id FROM bikes
    UNION ALL SELECT 'bike_usage.bike_id', bike_id, bike_id FROM bike_usage
    UNION ALL SELECT 'components.user_id', user_id, id FROM components
    UNION ALL SELECT 'components.type', type, id FROM components
    UNION ALL SELECT 'components.bike_id', bike_id, id FROM components
    UNION ALL SELECT 'components.parent_component_id', parent_component_id, id FROM components
    UNION ALL SELECT 'installations.target_id', target_id, id FROM installations
    UNION ALL SELECT 'installations.bike_id', bike_id, id FROM installations
)
WHERE lookup_value IS NOT NULL GROUP BY ALL
"""


def _orphan_condition(column: str, ref_table: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {ref_table}))"


_ORPHAN_BIKE_REF = _orphan_condition("bike_id", "bikes")
_ORPHAN_COMPONENT_REF = _orphan_condition("component_id", "components")
_ORPHAN_PARENT_REF = _orphan_condition("parent_component_id", "components")

DECLARED_RELATIONS_SQL = f"""{WITH_RELATIONS}
SELECT 'bikes' AS relation, 'table' AS kind, 'id' AS primary_key, '' AS foreign_keys,
       count(*) AS row_count, 0::BIGINT AS orphan_rows FROM bikes
UNION ALL SELECT 'bike_usage', 'table', NULL, 'bike_id>bikes',
       count(*), count(*) FILTER ({_ORPHAN_BIKE_REF}) FROM bike_usage
UNION ALL SELECT 'bike_strava', 'table', NULL, 'bike_id>bikes',
       count(*), count(*) FILTER ({_ORPHAN_BIKE_REF}) FROM bike_strava
UNION ALL SELECT 'components', 'table', 'id', 'bike_id>bikes,parent_component_id>components',
       count(*), count(*) FILTER ({_ORPHAN_BIKE_REF} OR {_ORPHAN_PARENT_REF}) FROM components
UNION ALL SELECT 'component_usage', 'table', NULL, 'component_id>components',
       count(*), count(*) FILTER ({_ORPHAN_COMPONENT_REF}) FROM component_usage
UNION ALL SELECT 'installations', 'table', 'id', 'bike_id>bikes,component_id>components',
       count(*), count(*) FILTER ({_ORPHAN_BIKE_REF} OR {_ORPHAN_COMPONENT_REF}) FROM installations
UNION ALL SELECT 'component_summary', 'view', NULL, '', count(*), 0 FROM summary
UNION ALL SELECT 'component_lifetime_analysis', 'table', NULL, '', count(*), 0 FROM lifetimes
"""

FOLDER_REPAIRS_SQL = f"""
WITH lists(path) AS (
    VALUES ('bikes.json'), ('components-installed.json'), ('components-retired.json'),
           ('components-notinstalled.json')
), saves AS (
    SELECT *, NOT contains(path, '/') AS is_list, json_type({try_parse_json("body")}) AS kind,
           CASE WHEN kind = if(is_list, 'ARRAY', 'OBJECT') THEN NULL
                WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN kind IS NULL THEN 'malformed'
                ELSE 'wrong_kind' END AS fault,
           row_number() OVER (PARTITION BY folder, path ORDER BY saved_at DESC, file_id DESC) AS age
    FROM account_files
    WHERE path IN (FROM lists) OR regexp_full_match(path, 'component_details/[^/]*[.]json')
), faults AS (
    SELECT folder, path, fault FROM saves WHERE age = 1 AND fault IS NOT NULL
    UNION ALL
    SELECT folder, path, 'missing'
    FROM (SELECT DISTINCT folder, lists.path FROM account_files, lists)
    ANTI JOIN saves USING (folder, path)
), last_sound AS (
    SELECT folder, path, file_id, if(is_list, json_array_length(body), NULL)::BIGINT AS records
    FROM saves WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY folder, path ORDER BY age) = 1
)
SELECT folder, path, fault, if(file_id IS NULL, 'refetch', 'restored') AS action,
       file_id AS restored_from, records
FROM faults LEFT JOIN last_sound USING (folder, path)
"""
