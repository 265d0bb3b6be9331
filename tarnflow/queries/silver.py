"""Upsert and repair queries for the silver (current-state) table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.audits.quality import merge_if_unique
from tarnflow.datasets import POSTS, INGESTION_TIME
from tarnflow.functions.clock import utc, utc_date
from tarnflow.operators import aggregates
from tarnflow.operators.columns import all_not_null
from tarnflow.plans import repairs, silver
from tarnflow.queries.inputs import RUN_TIME, MIDWAY, Workspace, load, load_posts
from tarnflow.sources.captures import (
    LANDED_AT,
    split_by_time,
    record_line,
    restore_folders,
)
from tarnflow.sources.raw_log import DayRange
from tarnflow.storage.table import written_by
from tarnflow.streaming import silver as silver_streams


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per post from the raw bronze lines into the stored silver table."""
    workspace = Workspace(spark, data_dir)
    raw_log = workspace.layers.bronze
    table = workspace.stored_silver()
    restore_folders(raw_log, load(spark, data_dir, "bronze_lines"), F.col("raw_line"))
    silver.bronze_to_silver(raw_log, table, RUN_TIME)
    return table.read()


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver incrementally in two runs that read only new files, followed by a run with no new files."""
    workspace = Workspace(spark, data_dir)
    raw_log = workspace.layers.bronze
    table = workspace.layers.silver
    first_batch_df, second_batch_df = split_by_time(
        load_posts(spark, data_dir), LANDED_AT, [MIDWAY]
    )
    for batch_df, run_time in (
        (first_batch_df, MIDWAY),
        (second_batch_df, RUN_TIME),
        (None, RUN_TIME),
    ):
        if batch_df is not None:
            restore_folders(raw_log, batch_df, record_line(POSTS))
        silver_streams.incremental_silver(
            raw_log, table, workspace.path("bookmark"), run_time
        ).awaitTermination()
    return table.read()


def silver_selective_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch of old posts and two of new posts; `written_by` identifies the batch that wrote each row's file."""
    table = Workspace(spark, data_dir).layers.silver.create_from(
        load(spark, data_dir, "silver_stored")
    )
    posts_df = load_posts(spark, data_dir).where(all_not_null(POSTS.keys))
    is_old = (
        F.col("id") <= F.lit(table.read().agg(F.max("id")).first()[0])
    ).eqNullSafe(True)
    batches = [
        posts_df.where(is_old),
        *split_by_time(posts_df.where(~is_old), LANDED_AT, [utc(2024, 2, 8)]),
    ]
    for hour, batch_df in enumerate(batches, 1):
        silver.merge_records(table, batch_df, POSTS, utc(2024, 3, 1, hour))
    return table.read().withColumn("written_by", written_by())


def silver_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a partial and then the full log into silver, updating only rows whose title or body changed."""
    table = Workspace(spark, data_dir).layers.silver.create_from(
        load(spark, data_dir, "silver_stored")
    )
    posts_df = load_posts(spark, data_dir)
    for source_df, run_time in (
        (next(split_by_time(posts_df, LANDED_AT, [MIDWAY])), MIDWAY),
        (posts_df, RUN_TIME),
    ):
        silver.merge_changes(table, source_df, POSTS, run_time)
    return table.read()


def silver_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested posts in silver, scanning only their key ranges; unmatched lookups get nulls."""
    table = Workspace(spark, data_dir).layers.silver.create_from(
        load(spark, data_dir, "silver_stored")
    )
    lookups_df = load(spark, data_dir, "audit_lookups").select(
        "lookup_id", F.col("post_id").alias("id")
    )
    joined_df = lookups_df.join(table.read_around(lookups_df), "id", "left")
    return joined_df.select("lookup_id", "id", "user_id", "title", "updated_at")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by key, keeping one arbitrary whole record and the key's record count in `copies`."""
    posts_df = load_posts(spark, data_dir).select(
        "id", "user_id", "title", "body", INGESTION_TIME
    )
    return aggregates.dedup_by_key(posts_df, POSTS.keys, copies="copies")


def upsert_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the stored silver table without letting stale records overwrite newer rows."""
    table = Workspace(spark, data_dir).stored_silver()
    silver.merge_sequenced(table, load_posts(spark, data_dir), POSTS)
    return table.read()


def upsert_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to upsert the raw batches into the stored silver table and return any duplicate keys that block the merge."""
    return merge_if_unique(
        Workspace(spark, data_dir).stored_silver(),
        load_posts(spark, data_dir),
        POSTS,
        RUN_TIME,
    )


def upsert_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the v2 export into silver, evolving the schema to add tags and reactions."""
    table = Workspace(spark, data_dir).stored_silver()
    export_df = load(spark, data_dir, "posts_v2").where(all_not_null(POSTS.keys))
    flattened_df = export_df.select("*", "reactions.likes", "reactions.reports")
    order_by = ["ingested_at", "title", "body", "user_id", "likes", "reports", "tags"]
    latest_df = aggregates.dedup_by_key(flattened_df, POSTS.keys, order_by).drop(
        "ingested_at", "likes", "reports"
    )
    silver.merge_with_schema_evolution(table, latest_df, POSTS, RUN_TIME)
    return (
        table.read()
        .select("*", "reactions.likes", "reactions.reports")
        .drop("reactions")
    )


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 18),
    last_day: date = date(2024, 1, 24),
) -> DataFrame:
    """Backfill posts missing from the stored silver table from a range of daily bronze partitions."""
    workspace = Workspace(spark, data_dir)
    raw_log = workspace.layers.bronze
    table = workspace.stored_silver()
    restore_folders(raw_log, load_posts(spark, data_dir), record_line(POSTS))
    silver.backfill(raw_log, table, DayRange(first_day, last_day), RUN_TIME)
    return table.read()


def silver_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the stored titles and bodies; `changed` flags the modified rows."""
    return repairs.clean_text(Workspace(spark, data_dir).stored_silver(), POSTS)


def silver_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver to one row per post and quarantine rows with a null id."""
    workspace = Workspace(spark, data_dir)
    return repairs.repair_keys(
        workspace.stored_silver(), workspace.path("quarantine"), POSTS
    )


def silver_rollback(
    spark: SparkSession, data_dir: str, bad_day: date = date(2024, 2, 5)
) -> DataFrame:
    """Build silver from the full log, roll back the records that landed on `bad_day`, and return the repairs made."""
    table = Workspace(spark, data_dir).layers.silver
    posts_df = load_posts(spark, data_dir).where(all_not_null(POSTS.keys))
    silver.merge_records(table, posts_df, POSTS, RUN_TIME)
    return repairs.roll_back(
        table, posts_df, POSTS, utc_date(LANDED_AT) == bad_day, RUN_TIME
    )
