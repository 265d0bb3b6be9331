"""Additional reporting tables on posts and their authors, computed from the raw log."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.datasets import POSTS, INGESTION_TIME
from tarnflow.functions.clock import is_at_or_before, utc_date
from tarnflow.operators.aggregates import max_struct
from tarnflow.operators.columns import all_not_null, with_parsed_ingestion_time
from tarnflow.operators.components import connected_components
from tarnflow.operators.history import (
    SEEN_AT,
    filter_valid_records,
    first_observations,
    flag_changes,
    build_observation_timeline,
)
from tarnflow.operators.joins import lookup_join
from tarnflow.sources.raw_log import DayRange
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.scratch import materialize

SNAPSHOT_DAY = "snapshot_day"

# Length of the yyyy-MM-dd prefix that labels a period at each grain.
_PERIOD_LENGTH = {"day": 10, "month": 7, "year": 4}


def daily_snapshots(records: DataFrame, days: DayRange) -> DataFrame:
    """Compute each author's cumulative post count and number of new posts at the end of each day.

    A post is attributed to the author of its earliest observation. Only days with new posts are
    shuffled; the days in between are forward-filled afterwards.
    """
    first_day = F.lit(days.first)
    last_day = F.lit(days.last)
    as_of_df = records.where(
        is_at_or_before(INGESTION_TIME, datetime.combine(days.last, time.max))
    )
    first_seen_df = first_observations(as_of_df, POSTS).select(
        "user_id", utc_date(SEEN_AT).alias("day")
    )
    increments_df = first_seen_df.groupBy(
        "user_id", F.greatest("day", first_day).alias("since")
    ).agg(
        F.count("*").alias("gained"), F.count_if(F.col("day") >= first_day).alias("new")
    )
    # Each window partition has at most one row per snapshot day.
    author_window = Window.partitionBy("user_id").orderBy("since")
    intervals_df = increments_df.withColumns(
        {
            "post_count": F.sum("gained").over(author_window),
            "until": F.coalesce(
                F.date_sub(F.lead("since").over(author_window), 1), last_day
            ),
        }
    )
    return intervals_df.withColumn(
        SNAPSHOT_DAY, F.explode(F.sequence("since", "until"))
    ).select(
        SNAPSHOT_DAY,
        "user_id",
        "post_count",
        F.when(F.col(SNAPSHOT_DAY) == F.col("since"), F.col("new"))
        .otherwise(0)
        .alias("new_posts"),
    )


def write_daily_snapshots(
    records: DataFrame, location: str, days: DayRange
) -> DayPartitionedTable:
    """Write `daily_snapshots` partitioned by day. Rerunning a day overwrites only that partition."""
    snapshots_df = daily_snapshots(records, days)
    table = DayPartitionedTable(
        records.sparkSession, location, snapshots_df.schema, SNAPSHOT_DAY
    )
    table.replace_days(snapshots_df, days.days())
    return table


def author_activity(records: DataFrame) -> DataFrame:
    """Summarize posts, edits, first and last seen times and mean current body length per original author."""
    timeline_df = flag_changes(
        build_observation_timeline(records, POSTS), POSTS.content
    ).rows
    is_first = F.col("_before").isNull()
    post_stats_df = timeline_df.groupBy("id").agg(
        F.max(F.when(is_first, F.col("user_id"))).alias("user_id"),
        F.count_if(F.col("_changed") & ~is_first).alias("edits"),
        F.min(SEEN_AT).alias("first_seen"),
        F.max(SEEN_AT).alias("last_seen"),
        F.max_by(F.length("body"), SEEN_AT).alias("body_chars"),
    )
    return post_stats_df.groupBy("user_id").agg(
        F.count("*").alias("post_count"),
        F.sum("edits").alias("edit_count"),
        F.count_if(F.col("edits") > 0).alias("edited_posts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.avg("body_chars").alias("mean_body_chars"),
    )


def activity_rollup(records: DataFrame) -> DataFrame:
    """Count records, distinct posts, distinct authors and new posts per UTC day, month, year and overall.

    The log is aggregated once to one row per day for each post and author. A row is the first of
    its month or year if the previous row falls in an earlier one, so exact distinct counts at
    every grain reduce to simple sums.
    """
    timestamped_df = with_parsed_ingestion_time(records, "time").where(
        F.col("time").isNotNull()
    )
    unpivoted_df = timestamped_df.withColumn("day", utc_date("time")).unpivot(
        "day", ["id", "user_id"], "kind", "value"
    )
    daily_counts_df = unpivoted_df.groupBy("kind", "value", "day").agg(
        F.count("*").alias("rows")
    )
    # Each window partition (a post or an author) has at most one row per calendar day.
    lagged_df = daily_counts_df.withColumn(
        "before", F.lag("day").over(Window.partitionBy("kind", "value").orderBy("day"))
    )
    day, prev_day = F.col("day"), F.col("before")
    is_first_in_period = {
        "day": F.lit(True),
        "month": prev_day.isNull() | (prev_day < F.trunc(day, "month")),
        "year": prev_day.isNull() | (prev_day < F.trunc(day, "year")),
        "total": prev_day.isNull(),
    }

    def count_first_occurrences(kind: str, grain: str) -> Column:
        return F.count_if(
            (F.col("kind") == kind)
            & F.col("value").isNotNull()
            & is_first_in_period[grain]
        )

    def build_partial_counts(grain: str) -> Column:
        period = (
            F.lit("all")
            if grain == "total"
            else F.substring(day.cast("string"), 1, _PERIOD_LENGTH[grain])
        )
        return F.struct(
            F.lit(grain).alias("grain"),
            period.alias("period"),
            F.sum(F.when(F.col("kind") == "id", F.col("rows"))).alias("records"),
            count_first_occurrences("id", grain).alias("posts"),
            count_first_occurrences("user_id", grain).alias("authors"),
            count_first_occurrences("id", "total").alias("new_posts"),
        )

    partial_counts_df = (
        lagged_df.groupBy("day")
        .agg(F.array(*map(build_partial_counts, is_first_in_period)).alias("shares"))
        .select(F.inline("shares"))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("records", "posts", "authors", "new_posts")
    ]
    return partial_counts_df.groupBy("grain", "period").agg(*sum_exprs)


def author_reassignments(records: DataFrame) -> DataFrame:
    """Compare post counts by original and current authorship for authors who lost or gained a post."""
    author = max_struct("title", "body", "user_id")["user_id"]
    observations_df = (
        filter_valid_records(records, POSTS)
        .groupBy("id", SEEN_AT)
        .agg(author.alias("user_id"))
    )
    owners_df = (
        observations_df.where(F.col("user_id").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by("user_id", SEEN_AT).alias("first"),
            F.max_by("user_id", SEEN_AT).alias("present"),
        )
    )
    flagged_df = owners_df.withColumn("moved", F.col("first") != F.col("present"))
    roles_df = flagged_df.unpivot("moved", ["first", "present"], "role", "user_id")
    is_original = F.col("role") == "first"
    is_reassigned = F.col("moved")
    counts_df = roles_df.groupBy("user_id").agg(
        F.count_if(is_original).alias("first_count"),
        F.count_if(~is_original).alias("present_count"),
        F.count_if(is_original & is_reassigned).alias("lost"),
        F.count_if(~is_original & is_reassigned).alias("gained"),
    )
    return counts_df.where(F.col("lost") + F.col("gained") > 0)


def author_transfer_groups(records: DataFrame) -> DataFrame:
    """Group authors into connected components, linking those who have owned the same post.

    Each owner of a post is linked only to the post's anchor, the owner with the lowest `user_id`.
    This yields the same components as linking all pairs. Each post is counted toward its group
    once, through its anchor.
    """
    ownership_df = (
        records.select("id", "user_id")
        .where(all_not_null(["id", "user_id"]))
        .distinct()
    )
    anchors_df = ownership_df.groupBy("id").agg(F.min("user_id").alias("anchor"))
    with_anchor_df = lookup_join(ownership_df, anchors_df, ["id"], "inner")
    edges_df = materialize(
        with_anchor_df.groupBy("user_id", "anchor").count(), "author-links"
    )
    anchor_post_count = F.when(F.col("user_id") == F.col("anchor"), F.col("count"))
    authors_df = edges_df.groupBy("user_id").agg(
        F.sum(anchor_post_count).alias("posts")
    )
    components_df = connected_components(
        edges_df, "user_id", "anchor"
    ).withColumnRenamed("node", "user_id")
    members_df = authors_df.join(components_df, "user_id", "left").withColumn(
        "group_id", F.coalesce("component", "user_id")
    )
    groups_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_users"), F.sum("posts").alias("group_posts")
    )
    return lookup_join(
        members_df.select("user_id", "group_id"), groups_df, ["group_id"], "inner"
    )
