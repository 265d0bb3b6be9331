"""Data quality checks and monitoring queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnflow.audits import manifest, quality, reconciliation, runs, schemas, traffic
from tarnflow.datasets import POSTS
from tarnflow.functions.clock import utc
from tarnflow.operators.statistics import frequent_values
from tarnflow.queries.inputs import RUN_TIME, Workspace, load, load_posts


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the raw log, including those the read schema drops."""
    return schemas.detect_schema_drift(
        load(spark, data_dir, "bronze_lines"), "raw_line", POSTS
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a read schema, including nested fields, from the feed's payloads."""
    return schemas.infer_schema(load(spark, data_dir, "api_responses"))


def bronze_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bronze file with its size, line count and, for duplicates, the original file."""
    return manifest.build_file_manifest(
        load(spark, data_dir, "bronze_lines"), "raw_line", "line_no"
    )


def silver_quality_gate(
    spark: SparkSession, data_dir: str, mode: str = "warn"
) -> DataFrame:
    """Run quality checks on the stored silver table before publishing gold, and return each check's result."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver()
    gold = workspace.layers.gold
    return quality.publish_with_quality_gate(
        silver, gold, POSTS, RUN_TIME, quality.standard_rules(POSTS), mode
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that differ between the stored silver table and the raw log."""
    return reconciliation.reconcile_silver(
        load_posts(spark, data_dir), load(spark, data_dir, "silver_stored"), POSTS
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors whose published count is missing, duplicated, orphaned or incorrect."""
    silver_df = load(spark, data_dir, "silver_stored")
    gold_df = load(spark, data_dir, "gold_stored")
    return reconciliation.reconcile_gold(silver_df, gold_df, POSTS)


def vanished_posts(
    spark: SparkSession, data_dir: str, silence: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find stale posts that the API no longer returns but that silver and gold still count."""
    silver_df = load(spark, data_dir, "silver_stored")
    return reconciliation.find_stale_keys(
        silver_df, load_posts(spark, data_dir), POSTS, silence
    )


def missed_ingestion_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly schedule where bronze has no data, with the run counts for each gap."""
    return runs.find_ingestion_gaps(
        load_posts(spark, data_dir), load(spark, data_dir, "job_runs")
    )


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-to-end latency from fetch to gold for each day."""
    return runs.freshness_report(
        load_posts(spark, data_dir), load(spark, data_dir, "job_runs")
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts and authors per day and trailing week from stored daily sketches."""
    sketches_df = traffic.build_daily_sketches(
        load_posts(spark, data_dir), {"id": "posts", "user_id": "authors"}
    )
    return traffic.estimate_distinct_counts(
        Workspace(spark, data_dir).publish("daily_sketches", sketches_df)
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily body size quantiles to reveal truncated or oversized payloads."""
    return traffic.size_quantiles(load_posts(spark, data_dir), "body", "bodies")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts and authors that account for at least 0.5% of the raw log."""
    return frequent_values(
        load_posts(spark, data_dir), ["id", "user_id"], min_share=0.005, error=0.0005
    )


def learned_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an hourly volume baseline from three weeks of data and flag anomalies in the fourth."""
    return traffic.detect_volume_anomalies(
        load_posts(spark, data_dir), utc(2024, 1, 18), utc(2024, 2, 8), utc(2024, 2, 15)
    )
