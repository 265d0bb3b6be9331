"""Streaming jobs that write to and read from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tarnflow.audits.runs import is_late_arrival
from tarnflow.datasets import Dataset, build_schema
from tarnflow.functions.clock import utc_date, utc_hour
from tarnflow.operators.columns import with_parsed_ingestion_time
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.sources.captures import LANDED_AT
from tarnflow.sources.raw_log import RawLog
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.table import Table
from tarnflow.streaming.batches import MicroBatch, start_batches

EVENT_DAY_COLUMN = "stamp_day"

_VOLUME_COUNTS = dict.fromkeys(
    ["records", "null_ids", "null_users", "late_records"], LongType()
)
_VOLUME_SCHEMA = build_schema(
    hour_start=TimestampType(), **_VOLUME_COUNTS, last_landed_at=TimestampType()
)


def land_responses(
    responses: DataFrame, log: RawLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of responses exactly once. Failed responses are recorded and do not stop the query."""
    return start_batches(
        responses,
        checkpoint,
        lambda batch: ingest_to_bronze(log, batch.rows, batch.load_id),
        every,
    )


def get_deduplicated_table(
    spark: SparkSession, location: str, dataset: Dataset
) -> DayPartitionedTable:
    """Return the output table for `drop_redeliveries`, partitioned by the date of each record's ingestion timestamp."""
    schema = StructType(
        [*dataset.record_schema, StructField(EVENT_DAY_COLUMN, DateType())]
    )
    return DayPartitionedTable(spark, location, schema, EVENT_DAY_COLUMN)


def drop_redeliveries(
    records: DataFrame,
    output: DayPartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct record to the output once, regardless of how late its duplicates arrive.

    Records are deduplicated against the output table, so there is no streaming state to bound with a watermark.
    Duplicates share an ingestion timestamp, so a batch is compared only with the partitions for its own dates.
    """
    columns = [name for name in output.schema.names if name != EVENT_DAY_COLUMN]

    def append_new_records(batch: MicroBatch) -> None:
        incoming_df = with_parsed_ingestion_time(batch.rows, "time").select(
            *columns, utc_date("time").alias(EVENT_DAY_COLUMN)
        )
        days = [
            day for (day,) in incoming_df.select(EVENT_DAY_COLUMN).distinct().collect()
        ]
        partition_filter = F.col(EVENT_DAY_COLUMN).isin([day for day in days if day])
        if None in days:
            partition_filter |= F.col(EVENT_DAY_COLUMN).isNull()
        existing_df = output.read().where(partition_filter)
        # A single aggregation deduplicates both within the batch and against existing records.
        combined_df = incoming_df.withColumn("_new", F.lit(True)).unionByName(
            existing_df.withColumn("_new", F.lit(False))
        )
        deduplicated_df = combined_df.groupBy(*output.schema.names).agg(
            F.every("_new").alias("_new")
        )
        output.append(deduplicated_df.where(F.col("_new")), batch.load_id)

    return start_batches(records, checkpoint, append_new_records, every)


def monitor_volume(
    records: DataFrame, monitor: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of post, null key and late arrival counts for each hourly load.

    Posts without a valid ingestion timestamp are grouped under a null hour. The updated totals are
    committed together with the batch's bookmark, so no post is double-counted or dropped for being late.
    """

    def update_counts(batch: MicroBatch) -> None:
        parsed_df = with_parsed_ingestion_time(batch.rows, "stamp")
        batch_counts_df = parsed_df.groupBy(utc_hour("stamp").alias("hour_start")).agg(
            F.count("*").alias("records"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            F.count_if(F.col("user_id").isNull()).alias("null_users"),
            F.count_if(is_late_arrival("stamp")).alias("late_records"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
        monitor.rewrite(
            lambda existing_df: aggregate_by_hour(
                existing_df.unionByName(batch_counts_df)
            ),
            batch.bookmark,
        )

    def aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _VOLUME_COUNTS]
        return counts_df.groupBy("hour_start").agg(
            *sums, F.max("last_landed_at").alias("last_landed_at")
        )

    monitor.ensure(_VOLUME_SCHEMA)
    return start_batches(records, checkpoint, update_counts, every, [monitor])
