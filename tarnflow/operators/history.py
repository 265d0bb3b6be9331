"""Reconstruct the history of a current-state table from the raw log.

The log contains every fetch of every record, so it can replace table snapshots. An *observation*
is the state of one key at one ingestion time. Records with a null key column or an invalid
timestamp are excluded. Records that share a key and timestamp are deduplicated to the greatest
by content columns and then fixed columns, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.datasets import INGESTION_TIME, UPDATED_AT, Dataset
from tarnflow.functions.clock import (
    to_timestamp_column,
    parse_timestamp,
    is_at_or_before,
)
from tarnflow.operators.aggregates import (
    dedup_by_key,
    earliest_first_key,
    max_struct,
    max_struct_where,
)
from tarnflow.operators.columns import (
    all_not_null,
    extract_struct_fields,
    with_parsed_ingestion_time,
)
from tarnflow.operators.timeline import (
    SlicedWindowFunction,
    Timeline,
    earliest,
    following,
    latest,
    max_before,
    previous,
    running_sum,
)
from tarnflow.storage.scratch import materialize

SEEN_AT = "seen_at"

_RECORD = "_record"


def filter_valid_records(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep records with non-null keys and a valid ingestion timestamp, parsed into `seen_at`."""
    return with_parsed_ingestion_time(log, SEEN_AT).where(
        all_not_null([*dataset.keys, SEEN_AT])
    )


def build_observation_timeline(log: DataFrame, dataset: Dataset) -> Timeline:
    """Build a timeline of each key's observations in time order."""
    return _unpack_records(
        Timeline.of(
            _pack_records(log, dataset), dataset.keys, [SEEN_AT], [_max_record()]
        ),
        dataset,
    )


def first_and_last(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_break: Sequence[str]
) -> DataFrame:
    """Return each key's earliest and latest rows as the structs `first` and `last`.

    Both contain `time_col` and the `tie_break` columns. The greatest `tie_break` values win timestamp ties.
    """
    return df.groupBy(*keys).agg(
        max_struct(earliest_first_key(time_col), *tie_break, time_col).alias("first"),
        max_struct(time_col, *tie_break).alias("last"),
    )


def first_observations(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the fixed columns and timestamp of each key's earliest observation."""
    first_last_df = first_and_last(
        filter_valid_records(log, dataset),
        dataset.keys,
        SEEN_AT,
        _value_columns(dataset),
    )
    return first_last_df.select(
        *dataset.keys, *extract_struct_fields("first", [*dataset.fixed, SEEN_AT])
    )


def state_columns(dataset: Dataset, time_col: str = SEEN_AT) -> list[Column]:
    """Return the columns that project the output of `first_and_last` to a current-state row."""
    return [
        *map(F.col, dataset.keys),
        *extract_struct_fields("first", dataset.fixed),
        *extract_struct_fields("last", dataset.content),
        F.col("first")[time_col].alias("first_seen"),
        F.col("last")[time_col].alias("last_seen"),
    ]


def state_as_of(log: DataFrame, dataset: Dataset, as_of: datetime) -> DataFrame:
    """Return the table state at `as_of` (inclusive), as if it had been merged after every batch."""
    valid_df = filter_valid_records(
        log.where(is_at_or_before(INGESTION_TIME, as_of)), dataset
    )
    return first_and_last(
        valid_df, dataset.keys, SEEN_AT, _value_columns(dataset)
    ).select(*state_columns(dataset))


def snapshot_diff(
    log: DataFrame, dataset: Dataset, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the net inserts and updates between the snapshots at `start_time` and `end_time`."""
    valid_df = filter_valid_records(
        log.where(is_at_or_before(INGESTION_TIME, end_time)), dataset
    )
    content = F.struct(*dataset.content).alias("content")
    states_df = valid_df.groupBy(*dataset.keys).agg(
        max_struct_where(
            F.col(SEEN_AT) <= to_timestamp_column(start_time), SEEN_AT, content
        )["content"].alias("_before"),
        max_struct(SEEN_AT, content)["content"].alias("_after"),
    )
    return states_df.where(~F.col("_after").eqNullSafe(F.col("_before"))).select(
        *dataset.keys,
        change_type(F.col("_before")),
        *extract_struct_fields("_before", dataset.content, "old_"),
        *extract_struct_fields("_after", dataset.content),
    )


def change_type(previous_state: Column) -> Column:
    """Return 'insert' where the previous state is null, otherwise 'update'."""
    return (
        F.when(previous_state.isNull(), "insert")
        .otherwise("update")
        .alias("change_type")
    )


def flag_changes(
    timeline: Timeline, tracked_cols: Sequence[str], **extra_scans: SlicedWindowFunction
) -> Timeline:
    """Add `_before` (the previous row's tracked columns) and `_changed` (also true for each key's first row)."""
    tracked_values = F.struct(*tracked_cols)
    with_previous = timeline.scan(_before=previous(tracked_values), **extra_scans)
    return with_previous.with_columns(
        _changed=~tracked_values.eqNullSafe(F.col("_before"))
    )


def change_history(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one versioned row per insert or content change, with old and new values."""
    changes = flag_changes(
        build_observation_timeline(log, dataset), dataset.content
    ).where(F.col("_changed"))
    return changes.scan(version=running_sum(F.lit(1))).rows.select(
        *dataset.keys,
        F.col("version").cast("int").alias("version"),
        F.col(SEEN_AT).alias("changed_at"),
        change_type(F.col("_before")),
        *extract_struct_fields("_before", dataset.content, "old_"),
        *dataset.content,
    )


def drop_unchanged_observations(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep each key's first and last observations and any that differ from the previous one.

    `stands_for` counts the observation itself plus the consecutive duplicates dropped after it.
    """
    timeline = flag_changes(
        build_observation_timeline(log, dataset),
        _value_columns(dataset),
        _number=running_sum(F.lit(1)),
        _next_seen=following(F.col(SEEN_AT)),
    )
    compacted = timeline.where(F.col("_changed") | F.col("_next_seen").isNull()).drop(
        "_before"
    )
    return compacted.scan(_next_kept=following(F.col("_number"))).rows.select(
        *dataset.keys,
        SEEN_AT,
        *dataset.fixed,
        *dataset.content,
        F.coalesce(F.col("_next_kept") - F.col("_number"), F.lit(1)).alias(
            "stands_for"
        ),
    )


def build_scd2_history(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history with one row per content version, valid until the next version starts."""
    return _timeline_to_scd2(build_observation_timeline(log, dataset), dataset)


def build_initial_scd2_history(
    current_state_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Bootstrap an SCD Type 2 history with one open version per key, valid from its last merge."""
    valid_df = current_state_df.where(all_not_null(dataset.keys)).select(
        *dataset.keys, UPDATED_AT, *_value_columns(dataset)
    )
    return dedup_by_key(
        valid_df, dataset.keys, [UPDATED_AT, *_value_columns(dataset)]
    ).select(
        *dataset.keys,
        *dataset.fixed,
        *dataset.content,
        F.col(UPDATED_AT).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def merge_scd2_history(
    history_df: DataFrame, log: DataFrame, dataset: Dataset
) -> DataFrame:
    """Merge the log into an SCD Type 2 history. Closed versions pass through without a shuffle.

    Records at or before the start of their key's current version are treated as already applied.
    """
    is_current = F.col("is_current")
    # The current version sorts before all log records for its key, regardless of their timestamps.
    current_df = history_df.where(is_current).select(
        *dataset.keys,
        F.col("valid_from").alias(SEEN_AT),
        F.struct(*_value_columns(dataset)).alias(_RECORD),
    )
    candidates_df = current_df.withColumn("_turn", F.lit(0)).unionByName(
        _pack_records(log, dataset).withColumn("_turn", F.lit(1))
    )
    timeline = Timeline.of(
        candidates_df, dataset.keys, ["_turn", SEEN_AT], [_max_record()]
    )
    with_start = timeline.scan(
        _start=max_before(F.when(F.col("_turn") == 0, F.col(SEEN_AT)))
    )
    current_and_newer = with_start.where(
        F.col("_start").isNull() | (F.col(SEEN_AT) > F.col("_start"))
    )
    return history_df.where(~is_current).unionByName(
        _timeline_to_scd2(_unpack_records(current_and_newer, dataset), dataset)
    )


def lookup_as_of(
    log: DataFrame,
    dataset: Dataset,
    lookups_df: DataFrame,
    lookup_id_col: str,
    as_of_col: str,
) -> DataFrame:
    """Run an as-of join that returns the state of each requested key at the requested time.

    The log is filtered to the requested keys. Lookups and observations are then sorted into one
    timeline per key, and each lookup takes the preceding observation. This avoids joining each
    lookup to every observation of its key.

    Args:
        lookups_df: Contains the key columns, `as_of_col` and a unique integer `lookup_id_col`.
    """
    requests_df = lookups_df.select(
        *dataset.keys, F.col(as_of_col).alias(SEEN_AT), lookup_id_col
    )
    filtered_log = log.join(
        lookups_df.select(*dataset.keys).distinct(), list(dataset.keys), "left_semi"
    )
    timeline = _interleave_lookups(
        _pack_records(filtered_log, dataset),
        requests_df,
        dataset.keys,
        lookup_id_col,
        _max_record(),
    )

    def observation_struct(*columns: str) -> Column:
        return F.when(
            F.col(_RECORD).isNotNull(),
            F.struct(SEEN_AT, *extract_struct_fields(_RECORD, columns)),
        )

    results_df = timeline.scan(
        _first=earliest(observation_struct(*dataset.fixed)),
        _last=latest(observation_struct(*dataset.content)),
    ).rows
    return results_df.where(F.col(lookup_id_col).isNotNull()).select(
        lookup_id_col,
        F.col("_last").isNotNull().alias("found"),
        *extract_struct_fields("_first", dataset.fixed, "first_"),
        *extract_struct_fields("_last", [*dataset.content, SEEN_AT]),
    )


def count_as_of(
    log: DataFrame,
    dataset: Dataset,
    lookups_df: DataFrame,
    lookup_id_col: str,
    as_of_col: str,
) -> DataFrame:
    """Return the number of keys in each requested group at the requested time.

    A key counts toward the group of its earliest observation, from that time on. `newest_at` is when
    the count last increased. Both outputs are null for a lookup with a null group or timestamp.
    """
    group_cols = dataset.group_by
    first_seen_df = first_observations(log, dataset).where(all_not_null(group_cols))
    increments_df = materialize(
        first_seen_df.select(*group_cols, SEEN_AT, F.lit(1).alias("_gained")), "credits"
    )
    requests_df = lookups_df.select(
        *group_cols, F.col(as_of_col).alias(SEEN_AT), lookup_id_col
    )
    timeline = _interleave_lookups(
        increments_df,
        requests_df,
        group_cols,
        lookup_id_col,
        F.sum("_gained").alias("_gained"),
    )
    incremented_at = F.when(F.col("_gained").isNotNull(), F.col(SEEN_AT))
    results_df = timeline.scan(
        _count=running_sum(F.col("_gained")), newest_at=latest(incremented_at)
    ).rows
    count = F.when(
        all_not_null([*group_cols, SEEN_AT]), F.coalesce("_count", F.lit(0))
    ).alias(dataset.count_name)
    return results_df.where(F.col(lookup_id_col).isNotNull()).select(
        lookup_id_col, count, "newest_at"
    )


def _value_columns(dataset: Dataset) -> tuple[str, ...]:
    return (*dataset.content, *dataset.fixed)


def _pack_records(log: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the keys, the timestamp and a struct of the value columns, null if the timestamp is invalid.

    Invalid records are nulled rather than filtered out so that sampling the keys does not parse timestamps.
    """
    timestamped_df = log.where(all_not_null(dataset.keys)).withColumn(
        SEEN_AT, parse_timestamp(INGESTION_TIME)
    )
    record = F.when(F.col(SEEN_AT).isNotNull(), F.struct(*_value_columns(dataset)))
    return timestamped_df.select(*dataset.keys, SEEN_AT, record.alias(_RECORD))


def _max_record() -> Column:
    return F.max(_RECORD).alias(_RECORD)


def _unpack_records(timeline: Timeline, dataset: Dataset) -> Timeline:
    values = {name: F.col(_RECORD)[name] for name in _value_columns(dataset)}
    return (
        timeline.where(F.col(_RECORD).isNotNull()).with_columns(**values).drop(_RECORD)
    )


def _timeline_to_scd2(timeline: Timeline, dataset: Dataset) -> DataFrame:
    changes = (
        flag_changes(timeline, dataset.content).where(F.col("_changed")).drop("_before")
    )
    versions = changes.scan(
        _first=earliest(F.struct(SEEN_AT, *dataset.fixed)),
        valid_to=following(F.col(SEEN_AT)),
    )
    return versions.rows.select(
        *dataset.keys,
        *extract_struct_fields("_first", dataset.fixed),
        *dataset.content,
        F.col(SEEN_AT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _interleave_lookups(
    facts_df: DataFrame,
    lookups_df: DataFrame,
    keys: Sequence[str],
    lookup_id_col: str,
    agg_expr: Column,
) -> Timeline:
    # Facts have a null lookup ID and nulls sort first, so a lookup includes facts with the same timestamp.
    return Timeline.of(
        facts_df.unionByName(lookups_df, allowMissingColumns=True),
        keys,
        [SEEN_AT, lookup_id_col],
        [agg_expr],
    )
