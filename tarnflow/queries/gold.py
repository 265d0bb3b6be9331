"""Queries that build the gold (reporting) tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnflow.datasets import POSTS
from tarnflow.functions.clock import utc
from tarnflow.operators.columns import empty_dataframe
from tarnflow.plans import gold, reports
from tarnflow.plans.gold_deltas import advance_gold
from tarnflow.plans.silver import merge_records
from tarnflow.queries.inputs import RUN_TIME, MIDWAY, Workspace, load, load_posts
from tarnflow.sources.captures import LANDED_AT, split_by_time
from tarnflow.sources.raw_log import DayRange
from tarnflow.storage import catalog

# Top 100 authors by post count in silver, joined with their published counts in gold.
TOP_AUTHORS = """
WITH authors AS (
    SELECT user_id, count(id) AS post_count, max(updated_at) AS last_updated
    FROM silver
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    ORDER BY post_count DESC, user_id
    LIMIT 100
), published AS (
    SELECT user_id, max(struct(calculated_at, post_count)).post_count AS published_count
    FROM gold
    WHERE user_id IN (SELECT user_id FROM authors)
    GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY post_count DESC, user_id) AS place,
       user_id,
       post_count,
       try_divide(post_count, (SELECT count(id) FROM silver)) AS share,
       last_updated,
       published_count
FROM authors LEFT JOIN published USING (user_id)
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per author in the stored silver table and upsert the counts into the stored gold table."""
    workspace = Workspace(spark, data_dir)
    gold_table = workspace.stored_gold()
    gold.silver_to_gold(workspace.stored_silver(), gold_table, POSTS, RUN_TIME)
    return gold_table.read()


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored gold table only for authors whose silver rows changed since the last refresh."""
    workspace = Workspace(spark, data_dir)
    gold_table = workspace.stored_gold()
    gold.incremental_gold(workspace.stored_silver(), gold_table, POSTS, RUN_TIME)
    return gold_table.read()


def gold_from_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored silver table once, then update gold from the key ranges rewritten by two merges."""
    layers = Workspace(spark, data_dir).layers
    silver_table = layers.silver.create_from(load(spark, data_dir, "silver_stored"))
    advance_gold(silver_table, layers.gold, POSTS, RUN_TIME)
    for hour, batch in enumerate(
        split_by_time(load_posts(spark, data_dir), LANDED_AT, [MIDWAY]), 1
    ):
        merge_records(silver_table, batch, POSTS, run_time := utc(2024, 3, 1, hour))
        advance_gold(silver_table, layers.gold, POSTS, run_time)
    return layers.gold_rows()


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored gold table with recomputed counts. If silver is empty, skip the rebuild and return no rows."""
    workspace = Workspace(spark, data_dir)
    gold_table = workspace.stored_gold()
    was_rebuilt = gold.rebuild_gold(
        workspace.stored_silver(), gold_table, POSTS, RUN_TIME
    )
    return (
        gold_table.read() if was_rebuilt else empty_dataframe(spark, POSTS.gold_schema)
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, sql: str = TOP_AUTHORS
) -> DataFrame:
    """Run ad hoc SQL against the `silver` and `gold` views. Defaults to the top authors query."""
    views = {
        "silver": load(spark, data_dir, "silver_stored"),
        "gold": load(spark, data_dir, "gold_stored"),
    }
    return catalog.sql_over_views(spark, sql, **views)


def gold_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 18),
    last_day: date = date(2024, 2, 14),
) -> DataFrame:
    """Backfill end-of-day snapshots of post counts per author, partitioned by day."""
    location = Workspace(spark, data_dir).path("daily_snapshots")
    return reports.write_daily_snapshots(
        load_posts(spark, data_dir), location, DayRange(first_day, last_day)
    ).read()


def gold_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each author's post and edit counts, first and last seen times and mean current body length."""
    return Workspace(spark, data_dir).publish(
        "author_activity", reports.author_activity(load_posts(spark, data_dir))
    )


def gold_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts of records, distinct posts, distinct authors and new posts by day, month, year and overall."""
    return Workspace(spark, data_dir).publish(
        "activity_rollup", reports.activity_rollup(load_posts(spark, data_dir))
    )


def author_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold's counts, which attribute each post to its original author, with current ownership."""
    return reports.author_reassignments(load_posts(spark, data_dir))


def author_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors linked by reassigned posts so that their counts can be reviewed together."""
    return reports.author_transfer_groups(load_posts(spark, data_dir))
