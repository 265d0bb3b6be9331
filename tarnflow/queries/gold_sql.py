"""DuckDB reference SQL for the expected results of the gold (reporting) queries."""

from tarnflow.queries.shared_sql import (
    RUN_TIME,
    FIRST_OBSERVATIONS,
    MIDWAY,
    POSTS,
    OBSERVATIONS,
    OBSERVATIONS_WITH_PREVIOUS,
    top_row_per_key,
    latest_per_post,
    merge_gold,
    merge_silver,
    posts_per_user,
)

MERGED_GOLD = (
    f"SELECT * FROM {merge_gold('gold_stored', posts_per_user('silver_stored'))}"
)

GOLD_FOR_AFFECTED_USERS = f"""
WITH touched AS (
    SELECT user_id, count(id) AS post_count FROM silver_stored GROUP BY user_id
    HAVING coalesce(max(updated_at) > (SELECT max(calculated_at) FROM gold_stored), true)
)
SELECT * FROM {merge_gold("gold_stored", "touched")}
"""

# These merges never decrease a count, so `calculated_at` is the first refresh that produced the final count.
COUNTS_AFTER_TWO_MERGES = f"""
WITH batched AS (SELECT *, coalesce(landed_at < {MIDWAY}, false) AS early FROM {POSTS}),
one AS {merge_silver("silver_stored", latest_per_post("(FROM batched WHERE early)"))},
two AS {merge_silver("one", latest_per_post("(FROM batched WHERE NOT early)"))},
refreshes AS (
    SELECT *, 0 AS number FROM {posts_per_user("silver_stored")}
    UNION ALL SELECT *, 1 FROM {posts_per_user("one")}
    UNION ALL SELECT *, 2 FROM {posts_per_user("two")}
)
SELECT user_id, post_count, {RUN_TIME} + to_hours(number) AS calculated_at FROM refreshes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY post_count DESC, number) = 1
"""

REBUILT_GOLD = (
    f"SELECT *, {RUN_TIME} AS calculated_at FROM {posts_per_user('silver_stored')}"
)

TOP_AUTHORS = f"""
SELECT (row_number() OVER (ORDER BY a.post_count DESC, a.user_id))::INTEGER AS place, a.user_id, a.post_count,
       a.post_count / nullif((SELECT count(id) FROM silver_stored), 0) AS share, a.last_updated,
       g.post_count AS published_count
FROM (SELECT user_id, count(id) AS post_count, max(updated_at) AS last_updated
      FROM silver_stored WHERE user_id IS NOT NULL GROUP BY user_id) a
LEFT JOIN {top_row_per_key("gold_stored", "user_id", "calculated_at", "post_count")} g ON a.user_id = g.user_id
QUALIFY place <= 100
"""

DAILY_SNAPSHOTS = f"""
SELECT snapshot_day, user_id, count(*) AS post_count, count(*) FILTER (seen_at::DATE = snapshot_day) AS new_posts
FROM (SELECT DATE '2024-01-18' + n::INTEGER AS snapshot_day FROM range(28) days(n))
JOIN {FIRST_OBSERVATIONS} ON seen_at::DATE <= snapshot_day
GROUP BY snapshot_day, user_id
"""

AUTHOR_ACTIVITY = f"""
WITH posts AS (
    SELECT first_user_id AS user_id, count(*) FILTER (changed) - 1 AS edits, min(seen_at) AS first_seen,
           max(seen_at) AS last_seen, length(arg_max_null(body, seen_at)) AS body_chars
    FROM {OBSERVATIONS_WITH_PREVIOUS} GROUP BY id, first_user_id
)
SELECT user_id, count(*) AS post_count, sum(edits)::BIGINT AS edit_count, count(*) FILTER (edits > 0) AS edited_posts,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen, avg(body_chars) AS mean_body_chars
FROM posts GROUP BY user_id
"""

ACTIVITY_ROLLUP = f"""
WITH timed AS (SELECT *, min(seen_at) OVER (PARTITION BY id) AS born FROM {POSTS} WHERE seen_at IS NOT NULL),
grains(grain, format) AS (VALUES ('day', '%Y-%m-%d'), ('month', '%Y-%m'), ('year', '%Y'), ('total', 'all'))
SELECT grain, strftime(seen_at, format) AS period, count(*) AS records, count(DISTINCT id) AS posts,
       count(DISTINCT user_id) AS authors, count(DISTINCT id) FILTER (seen_at = born) AS new_posts
FROM timed, grains GROUP BY grain, period
"""

REASSIGNED_AUTHORS = f"""
WITH owners AS (
    SELECT arg_min(user_id, seen_at) AS first_author, arg_max(user_id, seen_at) AS present_author
    FROM {OBSERVATIONS} WHERE user_id IS NOT NULL GROUP BY id
), losses AS (
    SELECT first_author AS user_id, count(*) AS held, count(*) FILTER (first_author <> present_author) AS moved
    FROM owners GROUP BY 1
), gains AS (
    SELECT present_author AS user_id, count(*) AS held, count(*) FILTER (first_author <> present_author) AS moved
    FROM owners GROUP BY 1
)
SELECT user_id, coalesce(l.held, 0) AS first_count, coalesce(g.held, 0) AS present_count,
       coalesce(l.moved, 0) AS lost, coalesce(g.moved, 0) AS gained
FROM losses l FULL JOIN gains g USING (user_id) WHERE l.moved > 0 OR g.moved > 0
"""

TRANSFER_GROUPS = """
WITH RECURSIVE
holdings AS (SELECT DISTINCT id, userid AS user_id FROM bronze_posts WHERE id IS NOT NULL AND userid IS NOT NULL),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM holdings a JOIN holdings b USING (id)),
reach AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reach r JOIN links l ON r.other = l.user_id
),
members AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT id) AS group_posts
    FROM members JOIN holdings USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_posts FROM members JOIN sizes USING (group_id)
"""
