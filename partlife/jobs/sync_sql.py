"""DuckDB SQL for the results of a refresh and its downstream jobs."""

from partlife.plans.terms_sql import (
    LISTED_SQL,
    LISTS_SQL,
    PLAN_SQL,
    REFRESH_SQL,
    RELATIONS_SQL,
    build_history_sql,
)
from partlife.sources.terms_sql import PAIRS_SQL

_WITH_REFRESH = f"WITH {LISTS_SQL}, {REFRESH_SQL}"


def _with_relations_sql(entries_table: str) -> str:
    return f"WITH RECURSIVE {build_history_sql(entries_table)}, {RELATIONS_SQL}"


def _relation_diff_sql(relation: str) -> str:
    return f"""{_WITH_REFRESH},
    old_rows AS ({_with_relations_sql("stored_entries")} SELECT *, r AS whole FROM {relation} r),
    new_rows AS ({_with_relations_sql("refreshed_entries")} SELECT *, r AS whole FROM {relation} r)"""


_CHANGE_TYPE_SQL = (
    "if(b.whole IS NULL, 'insert', if(a.whole IS NULL, 'delete', 'update')) AS change"
)

PAIRED_RESPONSES_SQL = f"WITH {PAIRS_SQL} SELECT * EXCLUDE (history) FROM pairs"

REFRESHED_STORE_SQL = f"{_WITH_REFRESH} SELECT * FROM refreshed_store"

REFRESHED_STORE_TOTALS_SQL = f"""{_WITH_REFRESH}
SELECT ends_with(file_name, '--RETIRED.json') AS is_retired, origin, count(*) AS files,
       sum(installation_count)::BIGINT AS installations, sum(distance) AS distance
FROM refreshed_store GROUP BY ALL
"""

REFRESHED_COMPONENTS_SQL = f"""{_WITH_REFRESH}
SELECT * FROM (
    {_with_relations_sql("refreshed_entries")}
    SELECT id, status, bike_id, parent_component_id, bike, added_at, distance_km,
           (SELECT count(*) FROM history WHERE component_id = s.id) AS installation_count
    FROM summary s)
"""

INSTALLATION_CHANGES_SQL = f"""{_relation_diff_sql("installations")}
SELECT id, change, shown.component_id, shown.target_id, shown.added_at, shown.removed_at,
       previous_removed_at
FROM (SELECT id, {_CHANGE_TYPE_SQL}, coalesce(a.whole, b.whole) AS shown, b.removed_at AS previous_removed_at
      FROM old_rows b FULL JOIN new_rows a USING (id) WHERE a.whole IS DISTINCT FROM b.whole)
"""

LIFETIME_CHANGES_SQL = f"""{_relation_diff_sql("lifetimes")}
SELECT coalesce(a.bike, b.bike) AS bike, coalesce(a.type, b.type) AS type, {_CHANGE_TYPE_SQL},
       b.total_components AS components_before, a.total_components AS components_after,
       b.avg_km_at_retirement AS km_before, a.avg_km_at_retirement AS km_after
FROM old_rows b
FULL JOIN new_rows a ON a.bike IS NOT DISTINCT FROM b.bike AND a.type IS NOT DISTINCT FROM b.type
WHERE a.whole IS DISTINCT FROM b.whole
"""

COMPACTION_VERDICTS_SQL = f"""
WITH {LISTED_SQL}, {PLAN_SQL}, files AS (
    SELECT file_name, saved_at, split_part(file_name, '--', 1) AS component_id,
           file_name IN (SELECT target_file FROM plan) AS wanted
    FROM component_details
)
SELECT file_name, component_id,
       CASE WHEN file_name <> kept_file THEN 'superseded'
            WHEN component_id IN (SELECT id FROM listings) THEN 'current' ELSE 'unlisted' END
           AS verdict,
       kept_file
FROM (SELECT *, first_value(file_name) OVER (
          PARTITION BY component_id ORDER BY wanted DESC, saved_at DESC, file_name) AS kept_file
      FROM files)
"""
