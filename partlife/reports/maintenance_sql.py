"""DuckDB SQL queries for the maintenance reports."""

from partlife.functions.expressions_sql import days, parse_timestamp
from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import LISTED_SQL
from partlife.sources.terms_sql import BACKUPS_SQL

_WITH_WEAR = f"""
WITH {LISTED_SQL}, expected AS (
    SELECT *,
           (SELECT avg(km) FROM worn_out w WHERE w.user_id = l.user_id AND w.type = l.type
            HAVING count(*) >= 3) AS own_km,
           (SELECT avg(km) FROM worn_out w WHERE w.type = l.type) AS type_km
    FROM listed l WHERE status = 'installed' AND km IS NOT NULL
), assessed AS (
    SELECT id AS component_id, user_id, type, km, coalesce(own_km, type_km) AS expected_km,
           CASE WHEN own_km > 0 THEN 'account' WHEN type_km > 0 THEN 'type' ELSE 'none' END
               AS basis,
           km / expected_km AS wear,
           CASE WHEN wear IS NULL THEN 'unknown' WHEN round(wear, 6) >= 1 THEN 'overdue'
                WHEN round(wear, 6) >= 0.8 THEN 'soon' ELSE 'ok' END AS state
    FROM expected WHERE type IS NOT NULL
)"""

REPLACEMENT_DUE_SQL = f"{_WITH_WEAR} SELECT * FROM assessed"

SPARE_ALLOCATION_SQL = f"""{_WITH_WEAR}, needs AS (
    SELECT component_id, user_id, type,
           row_number() OVER (PARTITION BY user_id, type ORDER BY km DESC, component_id) AS priority
    FROM assessed WHERE state IN ('overdue', 'soon') AND user_id IS NOT NULL
), spares AS (
    SELECT user_id, type, id AS spare_id, coalesce(km, 0) AS spare_km,
           row_number() OVER (PARTITION BY user_id, type ORDER BY coalesce(km, 0), id) AS priority
    FROM listed WHERE status = 'not_installed'
)
SELECT *, spare_id IS NULL AS must_buy FROM needs LEFT JOIN spares USING (user_id, type, priority)
"""

WEAR_OUT_FORECAST_SQL = f"""{_WITH_WEAR}, {BACKUPS_SQL}, trends AS (
    SELECT component_id, regr_slope(distance / 1000, epoch_us(taken_at) / 86400e6) AS slope
    FROM sightings WHERE status = 'installed' AND distance IS NOT NULL
    GROUP BY component_id HAVING count(*) >= 3
)
SELECT component_id, type, km, if(slope < 0.01, 0, slope) AS km_per_day, type_km AS expected_km,
       if(type_km IS NULL OR slope < 0.01, NULL, greatest((type_km - km) / slope, 0)) AS days_left
FROM expected JOIN trends ON component_id = id
"""

REPLACEMENT_GAPS_SQL = f"""{WITH_RELATIONS}, gaps AS (
    SELECT id AS component_id, bike_id, type, row_number() OVER slot AS sequence_no, retired_time,
           lag(id) OVER slot AS previous_id,
           {days("lag(retired_time) OVER slot", "retired_time")} AS gap_days
    FROM (SELECT *, {parse_timestamp("retired_at")} AS retired_time FROM components)
    WHERE bike_id IS NOT NULL AND type IS NOT NULL AND retired_time IS NOT NULL
    WINDOW slot AS (PARTITION BY bike_id, type ORDER BY retired_time, id)
)
SELECT *, avg(gap_days) OVER (PARTITION BY bike_id, type ORDER BY sequence_no ROWS 2 PRECEDING)
              AS mean_gap_days
FROM gaps
"""

REPLACED_TOGETHER_SQL = f"""
WITH {LISTED_SQL}, items AS (
    SELECT *, count(*) OVER (PARTITION BY type) AS holding, count(DISTINCT basket) OVER () AS n
    FROM (SELECT DISTINCT (user_id, retired_time::DATE) AS basket, type FROM listed
          WHERE status = 'retired' AND user_id IS NOT NULL AND type IS NOT NULL
            AND retired_time IS NOT NULL)
)
SELECT a.type AS type_a, b.type AS type_b, count(*) AS baskets,
       count(*) / max(a.holding) AS confidence, confidence / max(b.holding / b.n) AS lift
FROM items a JOIN items b USING (basket) WHERE a.type <> b.type GROUP BY 1, 2 HAVING count(*) >= 2
"""
