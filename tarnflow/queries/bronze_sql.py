"""DuckDB reference SQL for the expected results of the bronze (raw log) queries."""

from tarnflow.queries.shared_sql import (
    FETCHED_RECORDS,
    LINE_RECORDS,
    LINES,
    RESPONSES,
    OBSERVATIONS,
    extract_partition_value,
    top_row_per_key,
    integer_field,
    parse_ingestion_time,
)

RESPONSE_OUTCOMES = f"""
SELECT response_id, url, verdict, CASE WHEN verdict = 'ok' THEN json_array_length(doc)::BIGINT END AS record_count
FROM {RESPONSES}
"""

LANDED_LINES = f"""
SELECT user_id, id, title, body, _ingestion_time,
       array_to_string(list_sort(list_distinct(json_keys(element) || ['_ingestion_time'])), ',') AS field_names,
       year(fetched_at)::INTEGER AS year, month(fetched_at)::INTEGER AS month, day(fetched_at)::INTEGER AS day
FROM {FETCHED_RECORDS}
"""

LOG_RECORDS = f"""
SELECT user_id, id, title, body, _ingestion_time,
       {extract_partition_value("year")} AS year, {extract_partition_value("month")} AS month, {extract_partition_value("day")} AS day
FROM {LINE_RECORDS}
"""

REJECTED_LINES = f"""
SELECT * FROM (
    SELECT object_key, line_no, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN {integer_field("doc", "id")} IS NULL THEN 'bad_id'
        WHEN {integer_field("doc", "userId")} IS NULL THEN 'bad_user'
        WHEN json_type(doc, '$.title') NOT IN ('VARCHAR', 'NULL')
          OR json_type(doc, '$.body') NOT IN ('VARCHAR', 'NULL') THEN 'bad_text'
        WHEN {parse_ingestion_time("json_extract_string(doc, '$._ingestion_time')")} IS NULL THEN 'bad_stamp'
        END AS reason, raw_line
    FROM {LINES} WHERE NOT blank)
WHERE reason IS NOT NULL
"""

RECOVERED_FIELDS = f"""
WITH keyed AS (
    SELECT *, {integer_field("doc", "id")} AS id,
           CASE WHEN json_type(doc, '$._ingestion_time') = 'VARCHAR' THEN doc ->> '$._ingestion_time' END AS stamp
    FROM {LINES} WHERE id IS NOT NULL
)
SELECT id,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
             AND len(list_filter(json_type(doc, '$.tags[*]'), lambda kind: kind NOT IN ('VARCHAR', 'NULL'))) = 0
            THEN json_extract_string(doc, '$.tags[*]') END AS tags,
       {integer_field("doc", "reactions.likes")} AS likes,
       {integer_field("doc", "reactions.reports")} AS reports,
       CASE WHEN json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.score')::DOUBLE END AS score,
       CASE WHEN json_type(doc, '$.draft') = 'BOOLEAN' THEN (doc ->> '$.draft')::BOOLEAN END AS draft
FROM {top_row_per_key("keyed", "id", "stamp", "landed_at", "object_key", "line_no")}
"""

COMPACTED_FOLDERS = """
SELECT regexp_extract(object_key, '^(.*)/', 1) AS folder,
       count(DISTINCT object_key) AS files_before,
       least(count(DISTINCT object_key), 1 + sum(strlen(raw_line)) // (256 * 1024 * 1024))::BIGINT AS files_after,
       count(*) AS line_count, count(DISTINCT raw_line) AS distinct_lines, sum(strlen(raw_line))::BIGINT AS line_bytes
FROM bronze_lines GROUP BY folder
"""

THINNED_OBSERVATIONS = f"""
WITH kept AS (
    SELECT *, row_number() OVER w AS place FROM {OBSERVATIONS}
    WINDOW w AS (PARTITION BY id ORDER BY seen_at)
    QUALIFY place = 1 OR lead(seen_at) OVER w IS NULL OR user_id IS DISTINCT FROM lag(user_id) OVER w
         OR title IS DISTINCT FROM lag(title) OVER w OR body IS DISTINCT FROM lag(body) OVER w
)
SELECT id, seen_at, user_id, title, body,
       coalesce(lead(place) OVER (PARTITION BY id ORDER BY seen_at) - place, 1) AS stands_for
FROM kept
"""
