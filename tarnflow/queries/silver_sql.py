"""Expected results of the silver queries, as DuckDB SQL."""

from tarnflow.queries.shared_sql import (
    RUN_TIME,
    VALID_POSTS,
    KEYED_POSTS,
    LINE_RECORDS,
    MIDWAY,
    POSTS,
    extract_partition_value,
    top_row_per_key,
    latest_per_post,
    merge_silver,
)

SILVER_FROM_LINES = (
    f"SELECT * FROM {merge_silver('silver_stored', latest_per_post(LINE_RECORDS))}"
)

INCREMENTAL_SILVER = f"""
WITH delivered AS (SELECT *, if(landed_at < {MIDWAY}, {MIDWAY}, {RUN_TIME}) AS clock FROM {POSTS}),
per_run AS {latest_per_post("delivered", "id, clock")},
inserted AS (
    SELECT id, arg_min_null(user_id, clock) AS user_id, arg_min_null(_ingestion_time, clock) AS stamp,
           max(clock) AS clock
    FROM per_run GROUP BY id
)
SELECT i.user_id, i.id, l.title, l.body, i.stamp AS _ingestion_time, i.clock AS updated_at
FROM inserted i JOIN {latest_per_post("delivered")} l ON i.id = l.id
UNION ALL
SELECT user_id, id, title, body, _ingestion_time, clock FROM per_run WHERE id IS NULL
"""


def _merge_batch_sql(target: str, batch_number: int) -> str:
    batch = latest_per_post(f"(FROM batched WHERE batch = {batch_number})")
    return merge_silver(target, batch, f"{RUN_TIME} + INTERVAL {batch_number} HOUR")


# The column recording which batch wrote each row's file is excluded because it depends on the file layout.
SILVER_AFTER_THREE_BATCHES = f"""
WITH batched AS (
    SELECT *, CASE WHEN id <= (SELECT max(id) FROM silver_stored) THEN 1
                   WHEN landed_at < TIMESTAMPTZ '2024-02-08 00:00:00+00' THEN 2 ELSE 3 END AS batch
    FROM {KEYED_POSTS}
),
one AS {_merge_batch_sql("silver_stored", 1)},
two AS {_merge_batch_sql("one", 2)}
SELECT * FROM {_merge_batch_sql("two", 3)}
"""


def _merge_changes_sql(target: str, records: str, run_time: str) -> str:
    source = latest_per_post(records)
    return f"""(
    SELECT t.user_id, t.id, if(s.id IS NULL, t.title, s.title) AS title, if(s.id IS NULL, t.body, s.body) AS body,
           t._ingestion_time, if(s.id IS NULL, t.updated_at, {run_time}) AS updated_at
    FROM {target} t LEFT JOIN {source} s
        ON t.id = s.id AND (t.title IS DISTINCT FROM s.title OR t.body IS DISTINCT FROM s.body)
    UNION ALL
    SELECT user_id, id, title, body, _ingestion_time, {run_time} FROM {source} s ANTI JOIN {target} t USING (id))"""


SILVER_WITH_CHANGE_TIMES = f"""
WITH midway AS {_merge_changes_sql("silver_stored", f"(FROM {KEYED_POSTS} WHERE landed_at < {MIDWAY})", MIDWAY)}
SELECT * FROM {_merge_changes_sql("midway", KEYED_POSTS, RUN_TIME)}
"""

CURRENT_STATE_LOOKUPS = """
SELECT lookup_id, post_id AS id, s.user_id, title, updated_at
FROM audit_lookups LEFT JOIN silver_stored s ON post_id = s.id
"""

ONE_RECORD_PER_POST = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM {POSTS})
SELECT id, user_id, title, body, _ingestion_time, copies
FROM {top_row_per_key("counted", "id", "user_id", "title", "body", "_ingestion_time")}
"""

SEQUENCED_SILVER = f"""
WITH source AS {top_row_per_key(VALID_POSTS, "id", "seen_at", "title", "body", "user_id")}
SELECT t.user_id, t.id, if(s.id IS NULL, t.title, s.title) AS title, if(s.id IS NULL, t.body, s.body) AS body,
       t._ingestion_time, coalesce(s.seen_at, t.updated_at) AS updated_at
FROM silver_stored t LEFT JOIN source s ON t.id = s.id AND s.seen_at >= t.updated_at
UNION ALL
SELECT user_id, id, title, body, _ingestion_time, seen_at FROM source ANTI JOIN silver_stored USING (id)
"""

AMBIGUOUS_KEYS = f"""
SELECT _ingestion_time, id, count(*) AS source_rows, count(DISTINCT (user_id, title, body)) AS variants,
       variants > 1 AS conflicting, (SELECT count(*) FROM silver_stored s WHERE s.id = p.id) AS stored_rows
FROM {KEYED_POSTS} p WHERE _ingestion_time IS NOT NULL
GROUP BY _ingestion_time, id HAVING count(*) > 1
"""

# DuckDB sorts null list elements last, so tags are compared as strings with null mapped to '' to sort first.
WIDENED_SILVER = f"""
WITH export AS (
    SELECT *, reactions.likes AS likes, reactions.reports AS reports,
           list_transform(tags, lambda tag: coalesce('+' || tag, '')) AS tag_ranks
    FROM posts_v2 WHERE id IS NOT NULL
), source AS {top_row_per_key("export", "id", "ingested_at", "title", "body", "user_id", "likes", "reports", "tag_ranks")}
SELECT t.user_id, t.id, if(s.id IS NULL, t.title, s.title) AS title, if(s.id IS NULL, t.body, s.body) AS body,
       t._ingestion_time, if(s.id IS NULL, t.updated_at, {RUN_TIME}) AS updated_at, s.tags, s.likes, s.reports
FROM silver_stored t LEFT JOIN source s ON t.id = s.id
UNION ALL
SELECT user_id, id, title, body, NULL, {RUN_TIME}, tags, likes, reports FROM source ANTI JOIN silver_stored USING (id)
"""

BACKFILLED_SILVER = f"""
WITH in_range AS (
    SELECT * FROM {KEYED_POSTS}
    WHERE {extract_partition_value("year")} = 2024 AND {extract_partition_value("month")} = 1 AND {extract_partition_value("day")} BETWEEN 18 AND 24
)
SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_stored
UNION ALL
SELECT user_id, id, title, body, _ingestion_time, {RUN_TIME}
FROM {latest_per_post("in_range")} ANTI JOIN silver_stored USING (id)
"""

CLEANED_SILVER = r"""
SELECT user_id, id, new_title AS title, new_body AS body, _ingestion_time, updated_at,
       new_title IS DISTINCT FROM s.title OR new_body IS DISTINCT FROM s.body AS changed
FROM (SELECT *, nullif(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS new_title,
             nullif(trim(regexp_replace(body, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS new_body
      FROM silver_stored) s
"""

REPAIRED_SILVER = f"""
WITH first_rows AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS merged_rows FROM silver_stored
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingestion_time NULLS LAST, user_id NULLS LAST) = 1
)
SELECT f.user_id, f.id, l.title, l.body, f._ingestion_time, l.updated_at, f.merged_rows
FROM first_rows f JOIN {top_row_per_key("silver_stored", "id", "updated_at", "title", "body")} l ON f.id = l.id
"""

ROLLBACK_REPAIRS = f"""
WITH good AS (SELECT * FROM {KEYED_POSTS} WHERE landed_at::DATE <> DATE '2024-02-05')
SELECT a.id, if(g.id IS NULL, 'delete', 'restore') AS action, a.title AS bad_title, a.body AS bad_body, g.title, g.body
FROM {latest_per_post(KEYED_POSTS)} a LEFT JOIN {latest_per_post("good")} g ON a.id = g.id
WHERE g.id IS NULL OR a.title IS DISTINCT FROM g.title OR a.body IS DISTINCT FROM g.body
"""
