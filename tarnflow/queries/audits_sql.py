"""DuckDB reference SQL for the audit queries that have exact results."""

from tarnflow.queries.shared_sql import (
    ELEMENTS,
    KEYED_POSTS,
    LINES,
    POSTS,
    top_row_per_key,
    latest_per_post,
    posts_per_user,
    parse_ingestion_time,
)

# Maps a json_each or json_tree row to its JSON type name.
_JSON_TYPE_SQL = """CASE
    WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
    WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN type = 'VARCHAR' THEN 'string'
    ELSE lower(type) END"""

FIELDS_AND_TYPES = f"""
SELECT key AS field_name, {_JSON_TYPE_SQL} AS json_type, count(*) AS line_count,
       min(landed_at::DATE) AS first_day, max(landed_at::DATE) AS last_day,
       CASE WHEN key NOT IN ('userId', 'id', 'title', 'body', '_ingestion_time') THEN 'unknown_field'
            WHEN json_type IN ('null', if(key IN ('userId', 'id'), 'integer', 'string')) THEN 'ok'
            ELSE 'wrong_type' END AS status
FROM {LINES}, json_each(doc) GROUP BY field_name, json_type
"""

INFERRED_PATHS = rf"""
WITH found AS (
    SELECT regexp_replace(substr(fullkey, 3), '\[\d+\]', '[]', 'g') AS full_path, {_JSON_TYPE_SQL} AS kind
    FROM {ELEMENTS}, json_tree(element) WHERE fullkey <> '$'
), paths AS (
    SELECT replace(full_path, '"', '') AS path,
           coalesce(list_sort(list(DISTINCT kind) FILTER (kind <> 'null')), []) AS kinds,
           count(*) FILTER (kind <> 'null') AS value_count, count(*) FILTER (kind = 'null') AS null_count
    FROM found GROUP BY 1
)
SELECT path, CASE
    WHEN kinds = ['integer'] THEN 'bigint'
    WHEN kinds IN (['number'], ['integer', 'number']) THEN 'double'
    WHEN kinds = ['boolean'] THEN 'boolean'
    WHEN kinds = ['array'] THEN 'array'
    WHEN kinds = ['object'] THEN 'struct'
    ELSE 'string' END AS inferred_type, value_count, null_count
FROM paths
"""

FILE_MANIFEST = """
WITH files AS (
    SELECT object_key, min(landed_at) AS landed_at, count(*) AS line_count,
           string_agg(raw_line, chr(10) ORDER BY line_no) AS content
    FROM bronze_lines GROUP BY object_key
)
SELECT object_key, landed_at, line_count, strlen(content) AS size_bytes,
       nullif(first_value(object_key) OVER (PARTITION BY content ORDER BY landed_at, object_key), object_key) AS copy_of
FROM files
"""

CHECK_OUTCOMES = f"""
WITH counted AS (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM silver_stored),
totals AS (
    SELECT count(*) AS total_rows, (count(*) = 0)::BIGINT AS not_empty, count(*) FILTER (id IS NULL) AS id_present,
           count(*) FILTER (copies > 1) AS id_unique, count(*) FILTER (user_id IS NULL) AS user_present,
           count(*) FILTER (coalesce(title, '') = '' OR coalesce(body, '') = '') AS content_present,
           count(*) FILTER ({parse_ingestion_time("_ingestion_time")} IS NULL) AS stamp_valid
    FROM counted
)
SELECT check_name, total_rows, failures, failures = 0 AS passed
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failures)
"""

SILVER_FINDINGS = f"""
WITH logged AS {latest_per_post(f"(SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM {KEYED_POSTS})")},
stored AS (
    SELECT id, count(*) AS copies, min(title) AS title, min(body) AS body FROM silver_stored
    WHERE id IS NOT NULL GROUP BY id
)
SELECT id, CASE
    WHEN s.copies IS NULL THEN 'missing_in_silver'
    WHEN s.copies > 1 THEN 'repeated_in_silver'
    WHEN b.copies IS NULL THEN 'not_in_bronze'
    WHEN s.title IS DISTINCT FROM b.title OR s.body IS DISTINCT FROM b.body THEN 'content_differs' END AS finding,
       coalesce(b.copies, 0) AS bronze_rows, coalesce(s.copies, 0) AS silver_rows
FROM logged b FULL JOIN stored s USING (id) WHERE finding IS NOT NULL
"""

GOLD_FINDINGS = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM gold_stored)
SELECT coalesce(s.user_id, g.user_id) AS user_id, CASE
    WHEN g.copies IS NULL THEN 'missing_in_gold'
    WHEN g.copies > 1 THEN 'repeated_in_gold'
    WHEN s.post_count IS NULL THEN 'not_in_silver'
    WHEN s.post_count <> g.post_count THEN 'count_differs' END AS finding,
       s.post_count AS actual_count, g.post_count AS published_count, coalesce(g.copies, 0) AS gold_rows
FROM {posts_per_user("silver_stored")} s
FULL JOIN {top_row_per_key("counted", "user_id", "calculated_at", "post_count")} g
    ON s.user_id IS NOT DISTINCT FROM g.user_id
WHERE finding IS NOT NULL
"""

MISSING_POSTS = f"""
SELECT id, user_id, last_seen, stored_rows
FROM (SELECT id, min(user_id) AS user_id, count(*) AS stored_rows FROM silver_stored WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (SELECT id, max(seen_at) AS last_seen FROM {POSTS} GROUP BY id) USING (id)
WHERE last_seen IS NULL OR last_seen < (SELECT max(seen_at) - INTERVAL 336 HOUR FROM {POSTS})
"""

INGESTION_GAPS = f"""
WITH schedule AS (
    SELECT unnest(generate_series(date_trunc('hour', min(scheduled_at)), max(scheduled_at), INTERVAL 1 HOUR)) AS hour
    FROM job_runs
), marked AS (
    SELECT hour, hour IN (SELECT date_trunc('hour', seen_at) FROM {POSTS} WHERE seen_at IS NOT NULL) AS covered
    FROM schedule
), gaps AS (
    SELECT min(hour) AS gap_start, count(*) AS gap_hours
    FROM (SELECT *, count(*) FILTER (covered) OVER (ORDER BY hour) AS stretch FROM marked)
    WHERE NOT covered GROUP BY stretch
)
SELECT gap_start, gap_hours, count(run_id) AS runs, count(*) FILTER (outcome = 'INGEST_FAILED') AS failed_ingests
FROM gaps LEFT JOIN job_runs ON scheduled_at >= gap_start AND scheduled_at < gap_start + to_hours(gap_hours)
GROUP BY gap_start, gap_hours
"""

DAILY_FRESHNESS = f"""
WITH delays AS (
    SELECT seen_at, epoch_us(landed_at) - epoch_us(seen_at) > 3600000000 AS late,
           (epoch_us((SELECT min(gold_committed_at) FROM job_runs WHERE silver_read_at >= landed_at))
               - epoch_us(seen_at)) / 1e6 AS delay
    FROM {POSTS} WHERE seen_at IS NOT NULL
)
SELECT seen_at::DATE AS ingestion_day, count(*) AS records, count(*) FILTER (late) AS late_records,
       count(*) - count(delay) AS unpublished, avg(delay) AS mean_delay_s, median(delay) AS median_delay_s,
       max(delay) AS max_delay_s
FROM delays GROUP BY ingestion_day
"""
