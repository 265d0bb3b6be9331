"""Expected results of the individual step queries, as DuckDB SQL."""

from tarnflow.queries.shared_sql import (
    RUN_TIME,
    ELEMENTS,
    FETCHED_RECORDS,
    POSTS,
    latest_per_post,
    merge_silver,
    posts_per_user,
    format_ingestion_time,
)

PAYLOAD_RECORDS = f"""
SELECT user_id, id, title, body, response_id,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(element))), ','), '') AS field_names
FROM {FETCHED_RECORDS}
"""

RESPONSE_INGESTION_TIMES = f"SELECT response_id, {format_ingestion_time('fetched_at')} AS _ingestion_time FROM api_responses"

RESPONSE_PARTITIONS = """
SELECT response_id, strftime(fetched_at, '%Y') AS year, strftime(fetched_at, '%m') AS month,
       strftime(fetched_at, '%d') AS day
FROM api_responses
"""

RECORDS_BY_LANDING_DAY = """
SELECT userid AS user_id, id, title, body, _ingestion_time,
       year(landed_at)::INTEGER AS year, month(landed_at)::INTEGER AS month, day(landed_at)::INTEGER AS day
FROM bronze_posts
"""

RENAMED_RECORDS = "SELECT id, userid AS user_id, title, body, _ingestion_time, object_key, landed_at FROM bronze_posts"

AUDITED_RECORDS = f"SELECT *, {RUN_TIME} AS updated_at FROM ({RENAMED_RECORDS})"

INSERTABLE_RECORDS = f"SELECT user_id, id, title, body, _ingestion_time, updated_at FROM ({AUDITED_RECORDS})"

STORED_SILVER = (
    "SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_stored"
)

SILVER_HAS_ROWS = (
    "SELECT count(*) AS row_count, count(*) > 0 AS proceed FROM silver_stored"
)

FETCHED_RECORD_COUNT = f"SELECT count(*) AS row_count FROM {ELEMENTS}"

POSTS_PER_USER = f"SELECT * FROM {posts_per_user('silver_stored')}"

MERGED_SILVER = f"SELECT * FROM {merge_silver('silver_stored', latest_per_post(POSTS))}"
