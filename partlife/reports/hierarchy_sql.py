"""DuckDB SQL for the component hierarchy reports."""

from partlife.functions.expressions_sql import count_where
from partlife.jobs.relations_sql import COMPONENTS_SQL
from partlife.plans.terms_sql import HISTORY_SQL, LISTED_SQL

HIERARCHY_CYCLES_SQL = f"""
WITH RECURSIVE {HISTORY_SQL}, links AS (
    SELECT DISTINCT component_id AS a, on_carrier AS b FROM history WHERE on_carrier IS NOT NULL
), reach AS (
    SELECT * FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
)
SELECT r.a AS component_id, min(r.b) AS group_id, count(*) AS group_size,
       r.a IN (SELECT a FROM links WHERE a = b) AS self_loop,
       r.a IN (SELECT a FROM reach JOIN history h ON h.component_id = b WHERE on_bike IS NOT NULL)
           AS reaches_bike
FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a GROUP BY r.a
"""

CURRENT_BIKES_SQL = f"""
WITH RECURSIVE {HISTORY_SQL}, latest AS (
    SELECT * FROM history WHERE is_open AND coalesce(on_bike, on_carrier) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY component_id ORDER BY start_at DESC NULLS LAST, file_name DESC, pos DESC) = 1
), ends AS (
    SELECT component_id, if(on_bike IS NULL, 'loose', 'bike') AS outcome, on_bike AS bike_id,
           coalesce(on_carrier, component_id) AS top_component_id, 1 AS hops
    FROM latest WHERE on_bike IS NOT NULL OR on_carrier NOT IN (SELECT component_id FROM latest)
    UNION ALL
    SELECT l.component_id, outcome, e.bike_id, top_component_id, hops + 1
    FROM ends e JOIN latest l ON l.on_carrier = e.component_id
)
SELECT component_id, coalesce(outcome, 'cycle') AS outcome, e.bike_id, top_component_id, hops
FROM latest LEFT JOIN ends e USING (component_id)
"""

ASSEMBLY_ROLLUP_SQL = f"""
WITH RECURSIVE {LISTED_SQL}, {HISTORY_SQL}, links AS (
    SELECT DISTINCT on_carrier AS carrier_id, component_id AS member FROM history
    WHERE is_open AND on_carrier <> component_id
), layers AS (
    SELECT DISTINCT carrier_id, 0 AS hops, [carrier_id] AS layer, [carrier_id] AS seen FROM links
    UNION ALL
    SELECT y.carrier_id, hops + 1, list(DISTINCT member), seen || list(DISTINCT member)
    FROM (SELECT *, unnest(layer) AS via FROM layers) y JOIN links l ON l.carrier_id = via
    WHERE NOT list_contains(seen, member) GROUP BY y.carrier_id, hops, seen
)
SELECT carrier_id, c.type AS carrier_type, {count_where("hops = 1")} AS direct_members,
       count(*) AS all_members, max(hops) AS levels,
       {count_where("m.status = 'retired'")} AS retired_members, max(m.km) AS max_member_km
FROM (SELECT carrier_id, hops, unnest(layer) AS member FROM layers WHERE hops > 0)
LEFT JOIN listed m ON m.id = member LEFT JOIN listed c ON c.id = carrier_id
GROUP BY 1, 2
"""

BIKE_BUILDS_SQL = f"""
WITH RECURSIVE {HISTORY_SQL}, active AS (
    SELECT * FROM (SELECT *, make_date(unnest(range(2019, 2026)), 1, 1) AS as_of FROM periods)
    WHERE start_at <= as_of AND as_of < until
), layers AS (
    SELECT as_of, on_bike AS bike_id, 1 AS hops, list(DISTINCT component_id) AS layer,
           list(DISTINCT component_id) AS seen
    FROM active WHERE on_bike IS NOT NULL GROUP BY as_of, on_bike
    UNION ALL
    SELECT y.as_of, y.bike_id, hops + 1, list(DISTINCT component_id),
           seen || list(DISTINCT component_id)
    FROM (SELECT *, unnest(layer) AS via FROM layers) y
    JOIN active a ON a.on_carrier = via AND a.as_of = y.as_of
    WHERE NOT list_contains(seen, component_id) GROUP BY y.as_of, y.bike_id, hops, seen
)
SELECT as_of, bike_id, unnest(layer) AS component_id, hops FROM layers
"""

BIKE_PERIODS_SQL = f"""
WITH RECURSIVE {HISTORY_SQL}, ways AS (
    SELECT component_id, on_bike AS bike_id, start_at, until FROM periods WHERE on_bike IS NOT NULL
    UNION
    SELECT p.component_id, w.bike_id, greatest(p.start_at, w.start_at), least(p.until, w.until)
    FROM ways w JOIN periods p ON p.on_carrier = w.component_id
    WHERE p.start_at < w.until AND w.start_at < p.until
), flagged AS (
    SELECT *, coalesce(start_at > max(until) OVER (
        PARTITION BY component_id, bike_id ORDER BY start_at, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS follows_gap
    FROM ways
)
SELECT component_id, bike_id, on_at, nullif(max(until), 'infinity'::TIMESTAMP) AS off_at
FROM (SELECT *, max(start_at) FILTER (follows_gap) OVER (
          PARTITION BY component_id, bike_id ORDER BY start_at) AS on_at FROM flagged)
GROUP BY 1, 2, 3
"""

BIKE_ATTRIBUTION_AUDIT_SQL = f"""
WITH times AS (
    SELECT component_id, bike_id,
           sum(epoch_us(least(off_at, TIMESTAMP '2025-07-01')) - epoch_us(on_at)) / 86400e6 AS days
    FROM ({BIKE_PERIODS_SQL}) WHERE on_at < TIMESTAMP '2025-07-01' GROUP BY 1, 2
)
SELECT c.id AS component_id, c.bike_id AS credited_bike_id, coalesce(own.days, 0) AS credited_days,
       other.bike_id AS main_bike_id, other.days AS main_days
FROM ({COMPONENTS_SQL}) c
JOIN times other ON other.component_id = c.id
LEFT JOIN times own ON own.component_id = c.id AND own.bike_id = c.bike_id
WHERE c.bike_id IS NOT NULL AND other.days > credited_days
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY other.days DESC, other.bike_id) = 1
"""

SHARING_GROUPS_SQL = f"""
WITH RECURSIVE {HISTORY_SQL}, mounted AS (
    SELECT *, count(*) OVER (PARTITION BY component_id) > 1 AS is_shared
    FROM (SELECT DISTINCT component_id, on_bike AS bike_id FROM history WHERE on_bike IS NOT NULL)
), links AS (
    SELECT DISTINCT x.bike_id AS a, y.bike_id AS b
    FROM mounted x JOIN mounted y USING (component_id)
), reach AS (
    SELECT a AS bike_id, a AS origin FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reach JOIN links ON a = bike_id
), members AS (
    SELECT * FROM mounted
    JOIN (SELECT bike_id, min(origin) AS group_id FROM reach GROUP BY bike_id) USING (bike_id)
)
SELECT bike_id, group_id, group_bikes, group_components,
       {count_where("is_shared")} AS shared_components
FROM members
JOIN (SELECT group_id, count(DISTINCT bike_id) AS group_bikes,
             count(DISTINCT component_id) AS group_components
      FROM members GROUP BY group_id) USING (group_id)
GROUP BY 1, 2, 3, 4
"""
