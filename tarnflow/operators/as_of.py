"""Forward as-of join: match each row to the next event time, such as that of the run that first read it."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.joins import lookup_join
from tarnflow.operators.timeline import Timeline, latest
from tarnflow.storage.scratch import materialize


def with_next_event_time(
    df: DataFrame,
    time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Add `event_time_col` with the earliest time in `events_df` at or after each row's `time_col`.

    Unmatched rows get null, or are dropped if `how` is 'inner'. Only the distinct row timestamps
    are sorted together with the events; the matches are then joined back to the rows.
    """
    events_df = events_df.select(event_time_col).where(
        F.col(event_time_col).isNotNull()
    )
    if how == "inner":
        # Compare against a literal so that predicate pushdown can skip data after the last event.
        max_event_micros = events_df.agg(F.unix_micros(F.max(event_time_col))).first()[
            0
        ]
        df = df.where(F.col(time_col) <= F.timestamp_micros(F.lit(max_event_micros)))
    row_times_df = df.select(time_col).where(F.col(time_col).isNotNull())
    times_df = row_times_df.unionByName(
        events_df.withColumn(time_col, F.col(event_time_col)), allowMissingColumns=True
    )
    times_df = materialize(
        times_df.groupBy(time_col).agg(F.max(event_time_col).alias("_event")), "times"
    )
    reversed_timeline = Timeline.of(
        times_df.withColumn("_place", -F.unix_micros(time_col)), [], ["_place"]
    )
    matches_df = reversed_timeline.scan(
        **{event_time_col: latest(F.col("_event"))}
    ).rows.where(F.col(event_time_col).isNotNull())
    return lookup_join(df, matches_df.select(time_col, event_time_col), [time_col], how)
