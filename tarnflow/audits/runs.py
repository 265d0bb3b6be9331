"""Reconstruct the history of scheduled runs from the run log and record landing times.

A run lists bronze at `silver_read_at` and reads exactly the records that had landed by then. Each
record is therefore assigned once to the first run that read it, which avoids replaying runs over the log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.datasets import INGESTION_TIME, UPDATED_AT, Dataset
from tarnflow.functions.clock import (
    HOUR,
    SECOND,
    to_timestamp_column,
    micros_between,
    periods_since_epoch,
    utc_date,
)
from tarnflow.operators.aggregates import earliest_first_key, max_struct
from tarnflow.operators.as_of import with_next_event_time
from tarnflow.operators.columns import (
    all_not_null,
    fields_differ,
    extract_struct_fields,
    with_parsed_ingestion_time,
)
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.statistics import weighted_median
from tarnflow.operators.timeline import Timeline, max_before, running_min, running_sum
from tarnflow.sources.captures import LANDED_AT
from tarnflow.storage.scratch import materialize

READ_AT = "silver_read_at"
COMMITTED_AT = "silver_committed_at"
_GOLD_COMMITTED_AT = "gold_committed_at"


def is_late_arrival(ingestion_time: Column | str) -> Column:
    """Return whether a record landed more than one run interval (one hour) after its ingestion time."""
    return micros_between(ingestion_time, LANDED_AT) > HOUR


def silver_as_of(
    records_df: DataFrame, runs_df: DataFrame, dataset: Dataset, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of silver, accounting for failed runs and late-arriving files.

    `inserted_run` is the run that inserted the row. Every run merges all of bronze, so all rows
    share the `updated_at` of the last commit.
    """
    commits_df = _silver_commits(runs_df).where(
        F.col(COMMITTED_AT) <= to_timestamp_column(as_of)
    )
    ranking = dataset.ranking
    first_last_df = (
        _assign_first_read_time(records_df, commits_df, dataset)
        .groupBy(*dataset.keys)
        .agg(
            max_struct(earliest_first_key(READ_AT), *ranking, READ_AT).alias("_first"),
            max_struct(*ranking).alias("_last"),
        )
    )
    snapshot_df = first_last_df.select(
        *dataset.keys,
        *extract_struct_fields("_first", [*dataset.fixed, INGESTION_TIME, READ_AT]),
        *extract_struct_fields("_last", dataset.content),
    )
    last_commit_time = commits_df.agg(
        max_struct(READ_AT, "run_id", COMMITTED_AT)[COMMITTED_AT]
    ).scalar()
    return lookup_join(
        snapshot_df, _deduplicate_by_read_time(commits_df), [READ_AT], "inner"
    ).select(
        *dataset.record_schema.names,
        last_commit_time.alias(UPDATED_AT),
        F.col("run_id").alias("inserted_run"),
    )


def commit_history(
    records_df: DataFrame, runs_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the counts of new records and of inserted, changed and unchanged rows for each silver commit."""
    commits_df = _silver_commits(runs_df)
    candidate_timeline = Timeline.of(
        _assign_first_read_time(records_df, commits_df, dataset),
        dataset.keys,
        [READ_AT],
        [
            max_struct(*dataset.ranking).alias("_offer"),
            F.count("*").alias("new_records"),
        ],
    )
    candidate = F.col("_offer")
    previous = F.col("_before")
    content_changed = fields_differ("_offer", "_before", dataset.content)
    read_metrics_df = (
        candidate_timeline.scan(_before=max_before(candidate))
        .rows.groupBy(READ_AT)
        .agg(
            F.sum("new_records").alias("new_records"),
            F.count_if(previous.isNull()).alias("inserted"),
            F.count_if((candidate > previous) & content_changed).alias("changed"),
        )
    )
    run_metrics_df = read_metrics_df.join(
        _deduplicate_by_read_time(commits_df), READ_AT
    ).drop(READ_AT)
    commit_metrics_df = commits_df.join(run_metrics_df, "run_id", "left").fillna(
        0, ["new_records", "inserted", "changed"]
    )
    commit_timeline = Timeline.of(
        materialize(commit_metrics_df, "commits"), [], [READ_AT, "run_id"]
    )
    totals_df = commit_timeline.scan(total_posts=running_sum(F.col("inserted"))).rows
    return totals_df.select(
        "run_id",
        F.col(COMMITTED_AT).alias("committed_at"),
        "new_records",
        "inserted",
        "changed",
        (F.col("total_posts") - F.col("inserted") - F.col("changed")).alias(
            "unchanged"
        ),
        "total_posts",
    )


def freshness_report(records_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return late and unpublished record counts and the ingestion-to-gold latency per ingestion day.

    A record's publish time is the earliest gold commit of any run that read it.
    """
    gold_commits_df = runs_df.where(all_not_null([READ_AT, _GOLD_COMMITTED_AT]))
    arrival_counts_df = records_df.groupBy(INGESTION_TIME, LANDED_AT).count()
    valid_df = with_parsed_ingestion_time(arrival_counts_df, "stamp").where(
        F.col("stamp").isNotNull()
    )
    read_times_df = with_next_event_time(valid_df, LANDED_AT, gold_commits_df, READ_AT)
    delays_df = lookup_join(
        read_times_df, _gold_publish_times(gold_commits_df), [READ_AT]
    ).select(
        utc_date("stamp").alias("ingestion_day"),
        "count",
        is_late_arrival("stamp").alias("late"),
        micros_between("stamp", "published_at").alias("delay"),
    )
    delays_df = materialize(delays_df, "delays")

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    total_delay = F.sum(
        F.col("delay").cast("decimal(19, 0)") * F.col("count").cast("decimal(18, 0)")
    ).cast("double")
    daily_df = delays_df.groupBy("ingestion_day").agg(
        F.sum("count").alias("records"),
        count_records_if(F.col("late")).alias("late_records"),
        count_records_if(F.col("delay").isNull()).alias("unpublished"),
        F.try_divide(total_delay, count_records_if(F.col("delay").isNotNull())).alias(
            "mean"
        ),
        F.max("delay").alias("max"),
    )
    return daily_df.join(
        weighted_median(delays_df, ["ingestion_day"], "delay", "count"),
        "ingestion_day",
        "left",
    ).select(
        "ingestion_day",
        "records",
        "late_records",
        "unpublished",
        *[
            (F.col(name) / SECOND).alias(f"{name}_delay_s")
            for name in ("mean", "median", "max")
        ],
    )


def find_ingestion_gaps(records_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return ranges of consecutive scheduled hours with no ingested records, along with their run counts."""
    hour = F.col("hour")
    scheduled_runs_df = runs_df.select(
        periods_since_epoch("scheduled_at", HOUR).alias("hour"), "outcome"
    )
    calendar_df = scheduled_runs_df.agg(
        F.sequence(F.min(hour), F.max(hour)).alias("all")
    ).select(F.explode("all").alias("hour"))
    run_counts_df = scheduled_runs_df.groupBy(hour).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("outcome") == "INGEST_FAILED").alias("failed_ingests"),
    )
    ingested_hours_df = (
        with_parsed_ingestion_time(records_df, "time")
        .select(periods_since_epoch("time", HOUR).alias("hour"))
        .distinct()
    )
    missing_hours_df = (
        calendar_df.join(ingested_hours_df, "hour", "left_anti")
        .join(run_counts_df, "hour", "left")
        .fillna(0)
    )
    # Gaps and islands: consecutive hours share hour - row_number. This unpartitioned window has at most one row per hour.
    islands_df = missing_hours_df.withColumn(
        "stretch", hour - F.row_number().over(Window.orderBy(hour))
    )
    gaps_df = islands_df.groupBy("stretch").agg(
        F.timestamp_micros(F.min(hour) * HOUR).alias("gap_start"),
        F.count("*").alias("gap_hours"),
        F.sum("runs").alias("runs"),
        F.sum("failed_ingests").alias("failed_ingests"),
    )
    return gaps_df.drop("stretch")


def _silver_commits(runs_df: DataFrame) -> DataFrame:
    return runs_df.select("run_id", READ_AT, COMMITTED_AT).where(
        all_not_null([READ_AT, COMMITTED_AT])
    )


def _deduplicate_by_read_time(commits_df: DataFrame) -> DataFrame:
    """Keep the lowest `run_id` per read time, since only the first of those runs finds new records."""
    return commits_df.groupBy(READ_AT).agg(F.min("run_id").alias("run_id"))


def _gold_publish_times(gold_commits_df: DataFrame) -> DataFrame:
    """For each bronze read time, return the earliest gold commit among runs that read at or after that time."""
    reverse_timeline = Timeline.of(
        gold_commits_df.select(
            READ_AT, _GOLD_COMMITTED_AT, earliest_first_key(READ_AT)
        ),
        keys=[],
        order=["earliness"],
        merge_ties=[
            F.max(READ_AT).alias(READ_AT),
            F.min(_GOLD_COMMITTED_AT).alias(_GOLD_COMMITTED_AT),
        ],
    )
    return reverse_timeline.scan(
        published_at=running_min(F.col(_GOLD_COMMITTED_AT))
    ).rows.select(READ_AT, "published_at")


def _assign_first_read_time(
    records_df: DataFrame, commits_df: DataFrame, dataset: Dataset
) -> DataFrame:
    keyed_df = records_df.select(*dataset.record_schema.names, LANDED_AT).where(
        all_not_null(dataset.keys)
    )
    return with_next_event_time(keyed_df, LANDED_AT, commits_df, READ_AT, "inner").drop(
        LANDED_AT
    )
