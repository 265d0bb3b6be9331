"""Streaming queries. Each replays a full captured table and is stopped and resumed halfway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.datasets import POSTS, INGESTION_TIME
from tarnflow.functions.clock import parse_timestamp
from tarnflow.operators.columns import DATE_PARTS
from tarnflow.queries.inputs import Workspace, load, load_posts
from tarnflow.sources.captures import LANDED_AT, OBJECT_KEY
from tarnflow.sources.raw_log import LINE, parse_lines
from tarnflow.streaming import bronze, silver
from tarnflow.streaming.changes import ChangeFeed


def stream_ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses into bronze and return record counts per ingestion timestamp."""
    workspace = Workspace(spark, data_dir)
    log = workspace.layers.bronze
    workspace.replay(
        load(spark, data_dir, "api_responses"),
        "fetched_at",
        partial(bronze.land_responses, log=log),
    )
    grouped = log.read().groupBy(
        INGESTION_TIME, F.make_date(*DATE_PARTS).alias("folder_day")
    )
    counts_df = grouped.agg(
        F.count("*").alias("records"), F.count("id").alias("keyed_records")
    )
    return counts_df.select(
        parse_timestamp(INGESTION_TIME).alias("ingested_at"),
        "folder_day",
        "records",
        "keyed_records",
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream with late and duplicate records into the current-state table and return the table."""
    workspace = Workspace(spark, data_dir)
    start_query = partial(
        silver.maintain_state, silver=workspace.layers.silver, dataset=POSTS
    )
    workspace.replay(load_posts(spark, data_dir), LANDED_AT, start_query)
    return workspace.layers.silver.read()


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines through silver into gold and return the post count per author."""
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers

    def start_query(lines_df: DataFrame, checkpoint: str) -> StreamingQuery:
        records_df = parse_lines(lines_df.withColumnRenamed("raw_line", LINE), POSTS)
        arrival_order = [LANDED_AT, OBJECT_KEY, "line_no"]
        return silver.maintain_layers(
            records_df, arrival_order, layers.silver, layers.gold, POSTS, checkpoint
        )

    workspace.replay(load(spark, data_dir, "bronze_lines"), LANDED_AT, start_query)
    return layers.gold.read().select("user_id", "post_count")


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event for each post insert or content change and return the events."""
    workspace = Workspace(spark, data_dir)
    feed = ChangeFeed(spark, workspace.path("change_feed"), POSTS)
    workspace.replay(load_posts(spark, data_dir), LANDED_AT, feed.start)
    return feed.events.read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, null keys and late records for each hourly load and return the metrics table."""
    workspace = Workspace(spark, data_dir)
    metrics_table = workspace.table("hourly_volume")
    workspace.replay(
        load_posts(spark, data_dir),
        LANDED_AT,
        partial(bronze.monitor_volume, monitor=metrics_table),
    )
    return metrics_table.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the stream and return the distinct records."""
    workspace = Workspace(spark, data_dir)
    output = bronze.get_deduplicated_table(spark, workspace.path("first_copies"), POSTS)
    workspace.replay(
        load_posts(spark, data_dir),
        LANDED_AT,
        partial(bronze.drop_redeliveries, output=output),
    )
    return output.read().select("id", "user_id", "title", "body", INGESTION_TIME)
