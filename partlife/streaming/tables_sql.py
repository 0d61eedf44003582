"""DuckDB reference queries for the streaming tables after all input has been processed."""

from partlife.functions.expressions_sql import count_where
from partlife.sources.terms_sql import BACKUPS_SQL, FEEDS_SQL, PAIRS_SQL, RUNS_SQL

NEWEST_DOCUMENTS_SQL = f"""
WITH {PAIRS_SQL}
SELECT component_id, run_id, paired_at, name, distance, installation_count FROM pairs
QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY paired_at DESC, run_id DESC) = 1
"""

FETCH_HEALTH_SQL = f"""
WITH {PAIRS_SQL}
SELECT window_start, endpoint, count(*) AS requests, {count_where("is_good")} AS good,
       {count_where("http_status NOT BETWEEN 200 AND 299")} AS http_errors,
       {count_where("http_status IS NULL")} AS network_errors,
       {count_where("http_status BETWEEN 200 AND 299 AND NOT is_good")} AS bad_bodies,
       {count_where("logged_at > fetched_at + INTERVAL 10 MINUTE")} AS late
FROM (SELECT *, good AS is_good,
             time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
                 AS window_start
      FROM responses)
GROUP BY window_start, endpoint
"""

UNPAIRED_FETCHES_SQL = f"""
WITH {PAIRS_SQL}
SELECT response_id, run_id, component_id, fetched_at,
       if(endpoint = 'component', 'installations', 'component') AS missing_endpoint
FROM responses r
WHERE good AND NOT EXISTS (
    SELECT 1 FROM responses p
    WHERE p.good AND p.run_id = r.run_id AND p.component_id = r.component_id
      AND p.endpoint <> r.endpoint
      AND abs(epoch_us(p.fetched_at) - epoch_us(r.fetched_at)) <= 300e6)
"""

RUN_RELEASES_SQL = f"""
WITH {RUNS_SQL}
SELECT run_id, min(user_id) AS user_id, min(arrival) AS first_landed_at,
       max(arrival) AS released_at, first(feed ORDER BY arrival DESC, feed) AS last_feed
FROM (SELECT run_id, feed, min(user_id) AS user_id, min(logged_at) AS arrival
      FROM requests WHERE landed AND feed IN {FEEDS_SQL} GROUP BY run_id, feed)
GROUP BY run_id HAVING count(*) = 4
"""

UNRETIRE_ALERTS_SQL = f"""
WITH {BACKUPS_SQL}
SELECT id AS component_id, retired_seen_at, taken_at AS back_seen_at, feed AS back_status,
       last_retired > taken_at AS retired_again
FROM component_records
JOIN (SELECT id, min(taken_at) AS retired_seen_at, max(taken_at) AS last_retired
      FROM component_records WHERE feed = 'retired' GROUP BY id) USING (id)
WHERE feed <> 'retired' AND taken_at > retired_seen_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY taken_at, feed) = 1
"""

INVENTORY_SQL = f"""
WITH {BACKUPS_SQL}
SELECT user_id, type, feed AS status, count(*) AS components, sum(distance / 1000) AS total_km
FROM (SELECT * FROM component_records QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY taken_at DESC, file_id DESC, pos DESC) = 1)
GROUP BY 1, 2, 3
"""
