"""DuckDB SQL for the expected results of end-to-end pipeline runs."""

from tarnflow.queries.shared_sql import (
    RUN_TIME,
    VALID_POSTS,
    FETCHED_RECORDS,
    MIDWAY,
    POSTS,
    top_row_per_key,
    latest_per_post,
    merge_gold,
    merge_silver,
    posts_per_user,
)

GOLD_AFTER_ONE_RUN = f"""
WITH silver AS {merge_silver("silver_stored", latest_per_post(FETCHED_RECORDS))}
SELECT * FROM {merge_gold("gold_stored", posts_per_user("silver"))}
"""


def _run_ctes(run_number: int, run_time: str, source_filter: str) -> str:
    source = latest_per_post(f"(SELECT * FROM {POSTS} WHERE {source_filter})")
    return f"""silver_{run_number} AS MATERIALIZED {merge_silver(f"silver_{run_number - 1}", source, run_time)},
gold_{run_number} AS MATERIALIZED {merge_gold(f"gold_{run_number - 1}", posts_per_user(f"silver_{run_number}"), run_time)}"""


_EARLIER_RUN_TIMES = [
    f"TIMESTAMPTZ '{day} 00:00:00+00'"
    for day in ("2024-01-25", "2024-02-01", "2024-02-08")
]

GOLD_AFTER_FOUR_RUNS = f"""
WITH silver_0 AS (SELECT * FROM silver_stored WHERE false), gold_0 AS (SELECT * FROM gold_stored WHERE false),
{", ".join(_run_ctes(run_number, run_time, f"landed_at < {run_time}") for run_number, run_time in enumerate(_EARLIER_RUN_TIMES, 1))},
{_run_ctes(4, RUN_TIME, "true")}
SELECT * FROM gold_4
"""

LATEST_EVENTS = f"""
WITH keyed AS (SELECT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
early AS (SELECT * FROM keyed WHERE ts < TIMESTAMP '2024-01-03')
SELECT user_id, event_type, if(e.ts IS NULL, l.event_id, e.event_id) AS event_id, l.ts, l.props,
       count(*) OVER (PARTITION BY event_type) AS user_count
FROM {top_row_per_key("keyed", "user_id, event_type", "ts", "event_id", "props")} l
LEFT JOIN {top_row_per_key("early", "user_id, event_type", "ts", "event_id", "props")} e USING (user_id, event_type)
"""

SILVER_AFTER_CONCURRENT_RUNS = f"""
WITH stored AS (SELECT row_number() OVER () AS stored_row, * FROM silver_stored),
source AS {top_row_per_key(VALID_POSTS, "id", "seen_at", "title", "body")},
candidates AS (
    SELECT stored_row, id, title, body, updated_at FROM stored
    UNION ALL
    SELECT stored_row, s.id, s.title, s.body, s.seen_at FROM source s LEFT JOIN stored t ON s.id = t.id
)
SELECT id, title, body, updated_at, true AS counted_in_gold
FROM {top_row_per_key("candidates", "stored_row, id", "updated_at", "title", "body")}
"""

ROW_COUNTS_AFTER_ERASURE = f"""
WITH requested AS (
    SELECT user_id FROM audit_lookups WHERE as_of >= TIMESTAMPTZ '2024-02-16 00:00:00+00' AND user_id IS NOT NULL
),
shown AS (
    SELECT true AS in_bronze, user_id, id FROM {POSTS} UNION ALL SELECT false, user_id, id FROM silver_stored
),
erased_ids AS (SELECT id FROM shown WHERE id IS NOT NULL AND user_id IN (FROM requested)),
judged AS (SELECT *, coalesce(user_id IN (FROM requested) OR id IN (FROM erased_ids), false) AS erased FROM shown),
counts AS (
    SELECT user_id,
           count(*) FILTER (in_bronze AND erased) AS bronze_removed,
           count(*) FILTER (in_bronze AND NOT erased) AS bronze_kept,
           count(*) FILTER (NOT in_bronze AND erased) AS silver_removed,
           count(*) FILTER (NOT in_bronze AND NOT erased) AS silver_kept,
           count(id) FILTER (NOT in_bronze AND NOT erased) AS remaining
    FROM (FROM judged UNION ALL BY NAME SELECT user_id FROM gold_stored) GROUP BY user_id
),
gold AS (SELECT user_id, max(post_count) AS stored FROM gold_stored GROUP BY user_id)
SELECT c.* EXCLUDE (remaining),
       CASE WHEN stored IS NULL OR c.user_id IN (FROM requested) THEN NULL
            WHEN silver_removed > 0 AND c.user_id IS NOT NULL THEN remaining ELSE stored END AS post_count
FROM counts c LEFT JOIN gold g ON c.user_id IS NOT DISTINCT FROM g.user_id
"""


def _data_dictionary_sql(
    table: str, relation: str, condition: str, **column_types: str
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
            '2' AS format_version, 'true' AS upsert_enabled, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
            FROM {relation} HAVING {condition}"""
        for position, (name, data_type) in enumerate(column_types.items(), 1)
    )


_RECORD_TYPES = {
    "user_id": "bigint",
    "id": "bigint",
    "title": "string",
    "body": "string",
    "_ingestion_time": "string",
}
_GOLD_TYPES = {
    "user_id": "bigint",
    "post_count": "bigint",
    "calculated_at": "timestamp",
}

DATA_DICTIONARY_AFTER_TWO_RUNS = f"""
WITH silver_0 AS (SELECT * FROM silver_stored WHERE false), gold_0 AS (SELECT * FROM gold_stored WHERE false),
{_run_ctes(1, MIDWAY, "true")},
{_run_ctes(2, RUN_TIME, "true")}
{_data_dictionary_sql("posts_silver", "silver_2", "true", **_RECORD_TYPES, updated_at="timestamp")}
UNION ALL
{_data_dictionary_sql("posts_analytics", "gold_2", "count(*) > 0", **_GOLD_TYPES)}
"""

SALES_AFTER_EACH_RUN = """
WITH landed_orders AS (
    SELECT 1 AS round_no, * FROM orders WHERE o_orderdate < '1998-01-01' UNION ALL SELECT 2, * FROM orders
),
landed_customers AS (SELECT 1 AS known_in, * FROM customer WHERE c_custkey % 2 = 0 UNION ALL SELECT 2, * FROM customer)
SELECT round_no, c_custkey IS NOT NULL AS customer_known, c_mktsegment AS segment,
       strftime(o_orderdate, '%Y-%m') AS order_month, count(*) AS order_count,
       count(DISTINCT o_custkey) AS customer_count, sum(o_totalprice) AS revenue
FROM landed_orders LEFT JOIN landed_customers ON c_custkey = o_custkey AND known_in = round_no
GROUP BY ALL
"""
