"""DuckDB SQL for the expected round-trip results of the export jobs."""

from partlife.functions.expressions_sql import number_at
from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import STORED_ENTRIES_SQL
from partlife.sources.terms_sql import COMPONENT_FEEDS_SQL

BACKED_UP_LISTS_SQL = f"""
SELECT 'bikes' AS feed, list_pos, id, name, NULL::VARCHAR AS notes, retired_at,
       len(components) AS embedded_count, {number_at("usage", "distance")} AS distance
FROM bike_list
UNION ALL
SELECT feed, list_pos, id, name, notes, retired_at, NULL, {number_at("usage", "distance")}
FROM component_list WHERE feed IN {COMPONENT_FEEDS_SQL}
"""

EXPORTED_COMPONENTS_SQL = f"""{WITH_RELATIONS}
SELECT unnest(['csv', 'json']) AS file_format, * FROM components
"""

LOADED_HISTORIES_SQL = f"""
WITH {STORED_ENTRIES_SQL}
SELECT file_name, pos, component.id AS document_component_id, e.id AS installation_id,
       target_type, target_id, added_at, removed_at, len(ride_tags)::INT AS tag_count
FROM component_details LEFT JOIN stored_entries e USING (file_name)
"""

ROWS_PER_COMPONENT_SQL = f"""{WITH_RELATIONS}
SELECT id, type, status, bike_id,
       (SELECT count(*) FROM component_usage WHERE component_id = c.id) AS usage_rows,
       (SELECT count(*) FROM history WHERE component_id = c.id) AS installations,
       (SELECT count(*) FROM history WHERE component_id = c.id AND is_open) AS open_installations
FROM components c
"""
