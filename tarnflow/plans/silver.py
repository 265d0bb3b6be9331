"""Merges into the silver (current-state) table. Each commits atomically, so a failed merge changes nothing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tarnflow.datasets import UPDATED_AT, Dataset
from tarnflow.operators.aggregates import dedup_by_key
from tarnflow.operators.columns import add_audit_timestamp, all_not_null
from tarnflow.operators.history import (
    SEEN_AT,
    filter_valid_records,
    build_initial_scd2_history,
    merge_scd2_history,
)
from tarnflow.operators.merge import update_if_different, update_if_not_older
from tarnflow.sources.raw_log import DayRange, RawLog
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.table import Table

# Key of the silver bookmark that changes on every merge whose `updated_at` is not the merge time.
BACKDATED = "backdated"


def latest_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest record per key, projected to the record schema. Null keys form a single group."""
    return dedup_by_key(
        records.select(*dataset.record_schema.names), dataset.keys, dataset.recency
    )


def bronze_to_silver(
    log: RawLog, silver: KeyedTable, at: datetime, run_id: str | None = None
) -> None:
    """Read the whole raw log and merge it into silver; see `merge_records`."""
    merge_records(silver, log.read(), log.dataset, at, run_id)


def merge_records(
    silver: KeyedTable,
    records: DataFrame,
    dataset: Dataset,
    at: datetime,
    run_id: str | None = None,
) -> None:
    """Upsert the latest record per key, creating the table if it does not exist.

    Matched rows get the record's content and `at` as `updated_at`, even if the content is unchanged.
    Other columns are preserved, so a post keeps its original author. Null keys never match and are
    inserted on every run; pass a `run_id` so that a retried run does not insert them twice.
    """
    source_df = add_audit_timestamp(latest_records(records, dataset), UPDATED_AT, at)
    silver.ensure(dataset.silver_schema).upsert(
        source_df, [*dataset.content, UPDATED_AT], run_id=run_id
    )


def merge_changes(
    silver: KeyedTable,
    records: DataFrame,
    dataset: Dataset,
    at: datetime,
    run_id: str | None = None,
) -> None:
    """Like `merge_records`, but update only rows whose content differs, so `updated_at` tracks the last change.

    This suits feeds that return the same records on every fetch: write volume scales with edits and
    new keys rather than input size. Records with a null key are dropped, so a rerun writes no rows.
    """
    source_df = add_audit_timestamp(
        latest_records(records.where(all_not_null(dataset.keys)), dataset),
        UPDATED_AT,
        at,
    )
    update_rules = update_if_different(
        [*dataset.content, UPDATED_AT], by=dataset.content
    )
    silver.ensure(dataset.silver_schema).upsert_changes(source_df, update_rules, run_id)


def merge_sequenced(
    silver: KeyedTable,
    records: DataFrame,
    dataset: Dataset,
    tie_break: Sequence[str] = (),
) -> None:
    """Upsert so that a late or replayed record never overwrites newer content.

    `updated_at` holds the record's own timestamp instead of the merge time, and a stored row is
    updated only by a record that is at least as recent.

    Args:
        tie_break: Content columns that break ties between a stored row and a record with the same
            timestamp, making the content independent of merge order. If empty, the incoming
            record takes precedence.
    """
    valid_df = (
        filter_valid_records(records, dataset)
        .withColumnRenamed(SEEN_AT, UPDATED_AT)
        .select(*dataset.silver_schema.names)
    )
    source_df = dedup_by_key(
        valid_df, dataset.keys, [UPDATED_AT, *dataset.content, *dataset.fixed]
    )
    update_rules = update_if_not_older(
        [*dataset.content, UPDATED_AT], by=[UPDATED_AT, *tie_break]
    )
    silver.ensure(dataset.silver_schema).upsert(
        source_df, update_rules, {BACKDATED: uuid4().hex}
    )


def merge_with_schema_evolution(
    silver: KeyedTable, source_df: DataFrame, dataset: Dataset, at: datetime
) -> None:
    """Upsert a source with one row per key, first adding any new columns to silver's schema.

    Matched rows get the source's content and every column outside the dataset's schema. Unmatched
    stored rows are null in the new columns, and inserted rows are null in columns the source lacks.
    """
    extra_cols = [
        name for name in source_df.columns if name not in dataset.silver_schema.names
    ]
    timestamped_df = add_audit_timestamp(source_df, UPDATED_AT, at)
    silver.ensure(dataset.silver_schema).upsert(
        timestamped_df, [*dataset.content, *extra_cols, UPDATED_AT]
    )


def backfill(log: RawLog, silver: KeyedTable, days: DayRange, at: datetime) -> None:
    """Insert keys missing from silver from a range of day partitions, leaving existing rows unchanged."""
    dataset = log.dataset
    records = log.read(days).where(all_not_null(dataset.keys))
    source_df = add_audit_timestamp(latest_records(records, dataset), UPDATED_AT, at)
    silver.ensure(dataset.silver_schema).insert_missing(source_df)


def merge_history(
    history: Table, silver: Table, records: DataFrame, dataset: Dataset
) -> None:
    """Merge records into an SCD Type 2 history table, initializing it from silver if it does not exist."""
    if not history.exists():
        history.create_from(build_initial_scd2_history(silver.read(), dataset))
    history.rewrite(lambda history_df: merge_scd2_history(history_df, records, dataset))
