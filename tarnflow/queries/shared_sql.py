"""DuckDB SQL fragments shared by the expected-result queries. The session time zone is UTC."""

RUN_TIME = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
MIDWAY = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"


def order_by_desc(*columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def top_row_per_key(relation: str, keys: str, *order_by: str) -> str:
    """Build a subquery that keeps the first row per key, sorted by `order_by` descending."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by_desc(*order_by)}) = 1)"


def latest_per_post(relation: str, keys: str = "id") -> str:
    return top_row_per_key(
        relation, keys, "_ingestion_time", "title", "body", "user_id"
    )


def parse_ingestion_time(column: str) -> str:
    """Build an expression that parses an ingestion time string to a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({column} || '+00' AS TIMESTAMPTZ) END"


def format_ingestion_time(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def integer_field(json_column: str, path: str) -> str:
    """Build an expression that extracts a JSON field as BIGINT, or null if it is not a 64-bit integer literal."""
    is_integer = f"json_type({json_column}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({json_column}, '$.{path}') AS BIGINT) END"


def post_fields(json_column: str) -> str:
    return f"""{integer_field(json_column, "userId")} AS user_id, {integer_field(json_column, "id")} AS id,
        json_extract_string({json_column}, '$.title') AS title, json_extract_string({json_column}, '$.body') AS body"""


def merge_silver(target: str, source: str, run_time: str = RUN_TIME) -> str:
    """Build a subquery that upserts `source` into the silver `target`. The source must have one row per id."""
    return f"""(
    SELECT t.user_id, t.id, if(s.id IS NULL, t.title, s.title) AS title, if(s.id IS NULL, t.body, s.body) AS body,
           t._ingestion_time, if(s.id IS NULL, t.updated_at, {run_time}) AS updated_at
    FROM {target} t LEFT JOIN {source} s ON t.id = s.id
    UNION ALL
    SELECT s.user_id, s.id, s.title, s.body, s._ingestion_time, {run_time}
    FROM {source} s ANTI JOIN {target} t ON t.id = s.id)"""


def merge_gold(target: str, counts: str, run_time: str = RUN_TIME) -> str:
    """Build a subquery that upserts per-user post counts into the gold `target`."""
    return f"""(
    SELECT t.user_id, coalesce(s.post_count, t.post_count) AS post_count,
           if(s.user_id IS NULL, t.calculated_at, {run_time}) AS calculated_at
    FROM {target} t LEFT JOIN {counts} s ON t.user_id = s.user_id
    UNION ALL
    SELECT s.user_id, s.post_count, {run_time} FROM {counts} s ANTI JOIN {target} t ON t.user_id = s.user_id)"""


def posts_per_user(silver: str) -> str:
    return f"(SELECT user_id, count(id) AS post_count FROM {silver} GROUP BY user_id)"


POSTS = f"""(SELECT userid AS user_id, id, title, body, _ingestion_time, object_key, landed_at,
    {parse_ingestion_time("_ingestion_time")} AS seen_at FROM bronze_posts)"""

KEYED_POSTS = f"(SELECT * FROM {POSTS} WHERE id IS NOT NULL)"

VALID_POSTS = f"(SELECT * FROM {KEYED_POSTS} WHERE seen_at IS NOT NULL)"

OBSERVATIONS = top_row_per_key(VALID_POSTS, "id, seen_at", "title", "body", "user_id")

FIRST_OBSERVATIONS = f"(SELECT * FROM {OBSERVATIONS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at) = 1)"

# Each observation with its row number in the post's history and the previous title and body.
OBSERVATIONS_WITH_PREVIOUS = f"""(
    SELECT *, row_number() OVER w AS place, lag(title) OVER w AS old_title, lag(body) OVER w AS old_body,
           first_value(user_id) OVER w AS first_user_id,
           row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
               OR body IS DISTINCT FROM lag(body) OVER w AS changed
    FROM {OBSERVATIONS} WINDOW w AS (PARTITION BY id ORDER BY seen_at))"""

# Each raw line with a `doc` column, which is null unless the line is a valid JSON object.
LINES = r"""(
    SELECT *, regexp_full_match(raw_line, '\s*') AS blank,
           CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS doc
    FROM bronze_lines)"""

LINE_RECORDS = f"""(
    SELECT {post_fields("doc")}, json_extract_string(doc, '$._ingestion_time') AS _ingestion_time,
           object_key, line_no, landed_at
    FROM {LINES} WHERE NOT blank)"""

RESPONSES = """(
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'bad_status'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
        WHEN len(list_filter(json_type(doc, '$[*]'), lambda kind: kind <> 'OBJECT')) > 0 THEN 'bad_element'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM api_responses))"""

ELEMENTS = f"""(
    SELECT response_id, fetched_at, unnest(json_extract(doc, '$[*]')) AS element
    FROM {RESPONSES} WHERE verdict = 'ok')"""

FETCHED_RECORDS = f"""(
    SELECT {post_fields("element")}, {format_ingestion_time("fetched_at")} AS _ingestion_time, response_id, fetched_at, element
    FROM {ELEMENTS})"""


def extract_partition_value(partition_column: str) -> str:
    return rf"TRY_CAST(regexp_extract(object_key, '{partition_column}=(\d+)', 1) AS INTEGER)"


def current_state_sql(observations: str) -> str:
    """Build a subquery with one row per post, combining its earliest and latest observations."""
    return f"""(
    SELECT id, arg_min_null(user_id, seen_at) AS user_id, arg_max_null(title, seen_at) AS title,
           arg_max_null(body, seen_at) AS body, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM {observations} GROUP BY id)"""
