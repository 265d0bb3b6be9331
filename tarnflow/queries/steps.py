"""Individual steps of the bronze, silver and gold jobs, each demonstrated as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.datasets import POSTS, INGESTION_TIME, UPDATED_AT
from tarnflow.functions.json_text import field_names
from tarnflow.operators import aggregates, columns, json_records
from tarnflow.operators.merge import upsert
from tarnflow.plans.gold import compute_gold_counts, upsert_counts
from tarnflow.plans.silver import latest_records
from tarnflow.queries.inputs import RUN_TIME, Workspace, load, load_posts
from tarnflow.sources.captures import LANDED_AT
from tarnflow.sources.responses import filter_valid_responses
from tarnflow.storage import catalog


def explode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one row per record, including the record's field names."""
    records_df = _load_fetched_records(spark, data_dir).select(
        "response_id", F.col(json_records.RECORD).alias("line")
    )
    with_fields_df = records_df.withColumn(
        "field_names", F.array_join(field_names(F.col("line")), ",")
    )
    return columns.rename_columns(
        json_records.parse_records(with_fields_df, "line", POSTS.fields), POSTS.renames
    )


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion timestamp for each response, derived from its fetch time."""
    responses_df = columns.add_ingestion_timestamp(
        load(spark, data_dir, "api_responses"), F.col("fetched_at")
    )
    return responses_df.select("response_id", INGESTION_TIME)


def add_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-padded year, month and day partition values for each response."""
    responses_df = columns.add_date_partitions(
        load(spark, data_dir, "api_responses"), F.col("fetched_at")
    )
    return responses_df.select("response_id", *columns.DATE_PARTS)


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured records as JSON Lines partitioned by landing date, then read them back."""
    log = Workspace(spark, data_dir).layers.bronze
    posts_df = columns.add_date_partitions(
        load(spark, data_dir, "bronze_posts"), F.col(LANDED_AT)
    )
    log.write(
        posts_df.withColumnRenamed("userid", "userId").select(
            *POSTS.bronze_schema.names, *columns.DATE_PARTS
        )
    )
    return log.read()


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename `userid` to `user_id` in the captured records to match the silver schema."""
    return columns.rename_columns(
        load(spark, data_dir, "bronze_posts"), {"userid": "user_id"}
    )


def add_audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to the captured records as `updated_at`."""
    return columns.add_audit_timestamp(
        load_posts(spark, data_dir), UPDATED_AT, RUN_TIME
    )


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the timestamped records onto the silver schema, ready for insertion."""
    return columns.align_to_target(
        add_audit_timestamp(spark, data_dir), POSTS.silver_schema
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the silver table, then call `ensure` again, which must preserve its rows."""
    table = Workspace(spark, data_dir).layers.silver
    table.ensure(POSTS.silver_schema).overwrite(load(spark, data_dir, "silver_stored"))
    return table.ensure(POSTS.silver_schema).read()


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table range-partitioned by key, analyze it and read it by its qualified name."""
    table = Workspace(spark, data_dir).layers.silver.create_from(
        load(spark, data_dir, "silver_stored")
    )
    return catalog.read_table(spark, table.analyze().name)


def guard_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silver table's row count and whether the gold refresh would proceed."""
    silver_df = load(spark, data_dir, "silver_stored")
    return aggregates.row_count(silver_df).withColumn(
        "proceed", F.lit(aggregates.guard_non_empty(silver_df, what="silver"))
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the valid responses. An ingestion run reports this as its landed count."""
    return aggregates.row_count(_load_fetched_records(spark, data_dir))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null ids per author in the stored silver table."""
    return aggregates.count_by(
        load(spark, data_dir, "silver_stored"),
        POSTS.group_by,
        POSTS.counted,
        POSTS.count_name,
    )


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the captured records into the silver table, without writing it."""
    source_df = columns.add_audit_timestamp(
        latest_records(load_posts(spark, data_dir), POSTS), UPDATED_AT, RUN_TIME
    )
    target_df = load(spark, data_dir, "silver_stored")
    return upsert(
        target_df,
        source_df,
        POSTS.keys,
        [*POSTS.content, UPDATED_AT],
        unique_source=True,
    )


def upsert_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the silver table's counts into the gold table, without writing it."""
    counts_df = compute_gold_counts(
        load(spark, data_dir, "silver_stored"), POSTS, RUN_TIME
    )
    return upsert_counts(load(spark, data_dir, "gold_stored"), counts_df, POSTS)


def _load_fetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_records.explode_payload(
        filter_valid_responses(load(spark, data_dir, "api_responses")), "payload"
    )
