"""DuckDB SQL for the expected results of the history queries."""

from tarnflow.queries.shared_sql import (
    FIRST_OBSERVATIONS,
    KEYED_POSTS,
    MIDWAY,
    OBSERVATIONS,
    OBSERVATIONS_WITH_PREVIOUS,
    top_row_per_key,
    latest_per_post,
    current_state_sql,
)


def _state_as_of_sql(as_of: str) -> str:
    return current_state_sql(f"(SELECT * FROM {OBSERVATIONS} WHERE seen_at <= {as_of})")


STATE_AT_MIDWAY = f"SELECT * FROM {_state_as_of_sql(MIDWAY)}"

CHANGES = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY seen_at))::INTEGER AS version, seen_at AS changed_at,
       if(place = 1, 'insert', 'update') AS change_type, old_title, old_body, title, body
FROM {OBSERVATIONS_WITH_PREVIOUS} WHERE changed
"""

NET_CHANGES = f"""
SELECT n.id, if(o.id IS NULL, 'insert', 'update') AS change_type,
       o.title AS old_title, o.body AS old_body, n.title, n.body
FROM {_state_as_of_sql("TIMESTAMPTZ '2024-02-08 00:00:00+00'")} n
LEFT JOIN {_state_as_of_sql("TIMESTAMPTZ '2024-01-25 00:00:00+00'")} o ON n.id = o.id
WHERE o.id IS NULL OR n.title IS DISTINCT FROM o.title OR n.body IS DISTINCT FROM o.body
"""


def _replay_commits_sql(condition: str) -> str:
    """Build CTEs that replay each commit over the records visible to it, yielding the merged row per commit and id."""
    visible_records = (
        f"(SELECT * FROM commits JOIN {KEYED_POSTS} ON landed_at <= silver_read_at)"
    )
    return f"""commits AS (
    SELECT *, row_number() OVER (ORDER BY silver_read_at, run_id) AS turn FROM job_runs
    WHERE silver_read_at IS NOT NULL AND silver_committed_at IS NOT NULL AND {condition}
), merged AS {latest_per_post(visible_records, "turn, id")}"""


SILVER_AS_OF_COMMIT = f"""
WITH {_replay_commits_sql(f"silver_committed_at <= {MIDWAY}")}
SELECT arg_min_null(user_id, turn) AS user_id, id, arg_max_null(title, turn) AS title, arg_max_null(body, turn) AS body,
       arg_min_null(_ingestion_time, turn) AS _ingestion_time, arg_max(silver_committed_at, turn) AS updated_at,
       arg_min(run_id, turn) AS inserted_run
FROM merged GROUP BY id
"""

COMMIT_METRICS = f"""
WITH {_replay_commits_sql("true")},
effects AS (
    SELECT n.turn, count(*) FILTER (o.id IS NULL) AS inserted, count(*) AS total_posts,
           count(o.id) FILTER (n.title IS DISTINCT FROM o.title OR n.body IS DISTINCT FROM o.body) AS changed
    FROM merged n LEFT JOIN merged o ON n.id = o.id AND n.turn = o.turn + 1 GROUP BY n.turn
), totals AS (
    SELECT *, (SELECT count(*) FROM {KEYED_POSTS} WHERE landed_at <= silver_read_at) AS records FROM commits
)
SELECT run_id, silver_committed_at AS committed_at, records - lag(records, 1, 0) OVER (ORDER BY turn) AS new_records,
       coalesce(inserted, 0) AS inserted, coalesce(changed, 0) AS changed,
       coalesce(total_posts - inserted - changed, 0) AS unchanged, coalesce(total_posts, 0) AS total_posts
FROM totals LEFT JOIN effects USING (turn)
"""

SCD2_HISTORY = f"""
SELECT id, first_user_id AS user_id, title, body, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY id ORDER BY seen_at) AS valid_to, valid_to IS NULL AS is_current
FROM {OBSERVATIONS_WITH_PREVIOUS} WHERE changed
"""

MERGED_SCD2_HISTORY = f"""
WITH keyed AS (SELECT * FROM silver_stored WHERE id IS NOT NULL),
stored AS {top_row_per_key("keyed", "id", "updated_at", "title", "body", "user_id")},
candidates AS (
    SELECT id, user_id, title, body, updated_at AS valid_from FROM stored
    UNION ALL
    SELECT s.id, s.user_id, s.title, s.body, s.seen_at FROM {OBSERVATIONS} s LEFT JOIN stored t ON s.id = t.id
    WHERE t.id IS NULL OR s.seen_at > t.updated_at
), opened AS (
    SELECT * FROM candidates WINDOW w AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
         OR body IS DISTINCT FROM lag(body) OVER w
)
SELECT id, first_value(user_id) OVER w AS user_id, title, body, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""

POST_AS_OF_LOOKUPS = f"""
SELECT lookup_id, count(s.id) > 0 AS found, arg_min_null(s.user_id, seen_at) AS first_user_id,
       arg_max_null(title, seen_at) AS title, arg_max_null(body, seen_at) AS body, max(seen_at) AS seen_at
FROM audit_lookups q LEFT JOIN {OBSERVATIONS} s ON s.id = q.post_id AND s.seen_at <= q.as_of
GROUP BY lookup_id
"""

COUNT_AS_OF_LOOKUPS = f"""
SELECT lookup_id, CASE WHEN q.user_id IS NOT NULL AND q.as_of IS NOT NULL THEN count(s.id) END AS post_count,
       max(seen_at) AS newest_post_at
FROM audit_lookups q LEFT JOIN {FIRST_OBSERVATIONS} s ON s.user_id = q.user_id AND s.seen_at <= q.as_of
GROUP BY lookup_id, q.user_id, q.as_of
"""

COMBINED_EXPORTS = """
SELECT id, user_id, title, body, tags, reactions.likes AS likes, reactions.reports AS reports, ingested_at,
       2 AS schema_version
FROM posts_v2
UNION ALL
SELECT id, author_id, headline, body, NULL, NULL, NULL, ingested_at, 1 FROM posts_v1
"""

STATE_FROM_EXPORTS = f"""
WITH placed AS (SELECT *, ingested_at AS seen_at FROM ({COMBINED_EXPORTS}) WHERE id IS NOT NULL AND seen_at IS NOT NULL),
kept AS {top_row_per_key("placed", "id, seen_at", "schema_version", "title", "body", "user_id")}
SELECT s.*, k.schema_version FROM {current_state_sql("kept")} s JOIN kept k ON s.id = k.id AND s.last_seen = k.seen_at
"""

RANGE_ACROSS_LAYOUTS = f"""
SELECT id, userid AS user_id, title, body, _ingestion_time, landed_at,
       if(landed_at < {MIDWAY}, 'month', 'day') AS layout,
       strftime(landed_at, if(landed_at < {MIDWAY}, '%Y-%m', '%Y-%m-%d')) AS partition_value
FROM bronze_posts
WHERE landed_at >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND landed_at < TIMESTAMPTZ '2024-02-05 00:00:00+00'
"""

EVENTS_ACROSS_SCHEMES = """
SELECT event_id, ts, user_id, event_type, props,
       ['day', 'value', 'hash'][coalesce((event_id % 3 + 3) % 3, 0) + 1] AS layout
FROM events
WHERE (event_type IN ('error', 'purchase') OR event_type IS NULL) AND ts >= '2024-01-03' AND ts < '2024-01-20'
"""

MIGRATED_POSTS = f"""
WITH newer AS (SELECT *, if(ingested_at < {MIDWAY}, 2, 3) AS load_no FROM posts_v2)
SELECT load_no, id, user_id, title, body, if(load_no = 3, tags[1], NULL) AS category, tags,
       reactions IS NOT NULL AS has_reactions, reactions.likes AS upvotes,
       if(load_no = 3, reactions.reports, NULL) AS reports, ingested_at
FROM newer
UNION ALL
SELECT 1, id, author_id, headline, body, NULL, NULL, false, NULL, NULL, ingested_at FROM posts_v1
"""

CONSOLIDATED_POSTS = f"SELECT * EXCLUDE (load_no) FROM ({MIGRATED_POSTS})"
