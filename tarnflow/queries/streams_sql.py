"""Expected results of the streaming queries once all input is processed, as DuckDB SQL."""

from tarnflow.queries.shared_sql import (
    FETCHED_RECORDS,
    KEYED_POSTS,
    LINE_RECORDS,
    POSTS,
    OBSERVATIONS,
    latest_per_post,
    current_state_sql,
)

RECORDS_PER_INGESTION_TIME = f"""
SELECT fetched_at AS ingested_at, fetched_at::DATE AS folder_day, count(*) AS records, count(id) AS keyed_records
FROM {FETCHED_RECORDS} GROUP BY fetched_at
"""

CURRENT_STATE = f"SELECT * FROM {current_state_sql(OBSERVATIONS)}"

POSTS_PER_FIRST_AUTHOR = f"""
SELECT user_id, count(*) AS post_count
FROM (SELECT user_id FROM {LINE_RECORDS} WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, object_key, line_no) = 1)
GROUP BY user_id
"""

CHANGE_EVENTS = f"""
WITH so_far AS (
    SELECT p.*, a.arrival FROM (SELECT DISTINCT id, landed_at AS arrival FROM {KEYED_POSTS}) a
    JOIN {KEYED_POSTS} p ON p.id = a.id AND p.landed_at <= a.arrival
), events AS (
    SELECT * FROM {latest_per_post("so_far", "id, arrival")} WINDOW w AS (PARTITION BY id ORDER BY arrival)
    QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
         OR body IS DISTINCT FROM lag(body) OVER w
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY arrival))::INTEGER AS version, arrival AS landed_at,
       if(version = 1, 'insert', 'update') AS change_type, title, body, _ingestion_time
FROM events
"""

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', seen_at) AS hour_start, count(*) AS records, count(*) - count(id) AS null_ids,
       count(*) - count(user_id) AS null_users, count(*) FILTER (landed_at > seen_at + INTERVAL 1 HOUR) AS late_records,
       max(landed_at) AS last_landed_at
FROM {POSTS} GROUP BY hour_start
"""

DISTINCT_RECORDS = "SELECT DISTINCT id, userid AS user_id, title, body, _ingestion_time FROM bronze_posts"
