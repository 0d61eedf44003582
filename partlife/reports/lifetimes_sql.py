"""DuckDB SQL queries for the component lifetime reports."""

from partlife.functions.expressions_sql import (
    count_where,
    days,
    normalize_label,
    product,
    string_at,
)
from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.plans.terms_sql import HISTORY_SQL, LISTED_SQL

LIFETIME_PERCENTILES_SQL = f"""
WITH {LISTED_SQL}
SELECT type, count(*) AS retired, quantile_cont(km, 0.1) AS p10_km,
       quantile_cont(km, 0.25) AS p25_km, quantile_cont(km, 0.5) AS p50_km,
       quantile_cont(km, 0.75) AS p75_km, quantile_cont(km, 0.9) AS p90_km
FROM worn_out GROUP BY type
"""

LIFETIME_OUTLIERS_SQL = f"""
WITH {LISTED_SQL}, centred AS (
    SELECT *, ln(km) - median(ln(km)) OVER (PARTITION BY type) AS deviation
    FROM worn_out WHERE type IS NOT NULL QUALIFY count(*) OVER (PARTITION BY type) >= 20
)
SELECT id AS component_id, type, km,
       0.6745 * deviation / nullif(median(abs(deviation)) OVER (PARTITION BY type), 0) AS score,
       if(deviation < 0, 'early', 'long') AS kind
FROM centred QUALIFY abs(score) > 3.5
"""

LONGEST_LASTING_PRODUCTS_SQL = f"""
WITH {LISTED_SQL}, products AS (
    SELECT type, {product("name")} AS product, count(*) AS retired,
           count(DISTINCT user_id) AS accounts, floor(median(distance) / 1000)::BIGINT AS median_km
    FROM worn_out GROUP BY 1, 2
)
SELECT type, (row_number() OVER (PARTITION BY type ORDER BY median_km DESC, product))::INT AS place,
       product, retired, accounts, median_km
FROM products WHERE type IS NOT NULL AND product IS NOT NULL AND retired >= 3 QUALIFY place <= 10
"""

BIKE_MODEL_LIFETIMES_SQL = f"""{WITH_RELATIONS}, lives AS (
    SELECT *, avg(distance_km) OVER (PARTITION BY type) AS type_km
    FROM summary WHERE status = 'retired' AND type IS NOT NULL AND distance_km > 0
)
SELECT {normalize_label(string_at("strava_bike", "brand_name"))} AS brand,
       {normalize_label(string_at("strava_bike", "model_name"))} AS model, type,
       count(*) AS retired, count(DISTINCT bike_id) AS bikes, avg(distance_km) AS mean_km,
       avg(distance_km) / max(type_km) AS relative_life
FROM lives JOIN bike_rows b ON b.id = bike_id WHERE brand IS NOT NULL GROUP BY 1, 2, 3
"""

SURVIVAL_CURVE_SQL = f"""
WITH {LISTED_SQL}, steps AS (
    SELECT type, ceil(km / 100)::BIGINT * 100 AS step_km, count(*) AS leaving,
           {count_where("status = 'retired'")} AS failures
    FROM listed WHERE type IS NOT NULL AND km > 0 GROUP BY 1, 2
)
SELECT type, step_km, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY type ORDER BY step_km) AS survival
FROM (SELECT *, (sum(leaving) OVER (PARTITION BY type ORDER BY step_km DESC))::BIGINT AS at_risk
      FROM steps)
WHERE failures > 0
"""

INSTALL_COHORTS_SQL = f"""
WITH {LISTED_SQL}, {HISTORY_SQL}, lives AS (
    SELECT type, first_install, status = 'retired' AS retired,
           {days("first_install", "retired_time")} AS life
    FROM listed JOIN (SELECT component_id AS id, min(start_at) AS first_install
                      FROM history GROUP BY 1) USING (id)
    WHERE first_install IS NOT NULL
)
SELECT type, date_trunc('quarter', first_install)::DATE AS cohort, count(*) AS components,
       {count_where("retired AND life BETWEEN 0 AND 90")} AS retired_90d,
       {count_where("retired AND life BETWEEN 0 AND 365")} AS retired_365d,
       {count_where("retired AND life BETWEEN 0 AND 730")} AS retired_730d,
       {count_where("retired AND coalesce(life < 0, true)")} AS undated,
       {count_where("NOT retired")} AS still_active
FROM lives GROUP BY 1, 2
"""
