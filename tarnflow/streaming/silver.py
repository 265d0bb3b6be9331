"""Streaming queries that maintain a current-state table and its downstream tables.

State is kept in the target table. Each micro-batch is first reduced to one row per key, so hot
keys and late records need no special handling, and no watermark is needed to evict state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.datasets import INGESTION_TIME, UPDATED_AT, Dataset
from tarnflow.functions.clock import now
from tarnflow.operators.aggregates import dedup_by_key, max_struct
from tarnflow.operators.columns import (
    add_audit_timestamp,
    all_not_null,
    extract_struct_fields,
    empty_dataframe,
)
from tarnflow.operators.history import (
    SEEN_AT,
    filter_valid_records,
    first_and_last,
    state_columns,
)
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.merge import (
    UpdateRules,
    update_always,
    update_if_earlier,
    update_if_not_older,
)
from tarnflow.plans.gold_deltas import advance_gold
from tarnflow.sources.raw_log import RawLog
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.table import HIDDEN_PREFIX, Table
from tarnflow.streaming.batches import MicroBatch, start_batches

# Hidden columns, stored only so that later batches can be merged in the correct order.
CONTENT_COLUMN_PREFIX = f"{HIDDEN_PREFIX}content_of_"
FIRST_CONTENT = f"{HIDDEN_PREFIX}first_content"
FIRST_ARRIVAL = f"{HIDDEN_PREFIX}first_arrival"
LAST_ARRIVAL = f"{HIDDEN_PREFIX}last_arrival"


def incremental_silver(
    log: RawLog,
    silver: KeyedTable,
    checkpoint: str,
    run_time: datetime | None = None,
    every: str | None = None,
    external_files_glob: str | None = "*.json*",
) -> StreamingQuery:
    """Merge unprocessed loads and files into silver, tracking progress in the checkpoint.

    The result matches reprocessing the whole log, except that `updated_at` changes only for the
    keys in the new files. The table stores the recency of its content, so a late-arriving older
    file cannot overwrite it. Compacted files contain old lines, so their records are applied
    only if they are newer than the stored rows. A run reads and writes only the key ranges of
    its records, regardless of table size.

    Args:
        run_time: Timestamp for `updated_at`. Defaults to the processing time of each batch.
        external_files_glob: Pattern for files that other writers add to the log; see `RawLog.arrivals`.
    """
    dataset = log.dataset
    # A match does not update non-content recency columns, so hidden copies track the record that supplied the content.
    hidden_names = {
        name: f"{CONTENT_COLUMN_PREFIX}{name}"
        for name in dataset.recency
        if name not in dataset.content
    }
    recency_columns = [hidden_names.get(name, name) for name in dataset.recency]
    rules = {
        **update_if_not_older(
            [*dataset.content, *hidden_names.values()], by=recency_columns
        ),
        **update_always([UPDATED_AT]),
    }

    def build_updates(records: DataFrame) -> DataFrame:
        latest_df = add_audit_timestamp(
            dedup_by_key(records, dataset.keys, dataset.recency),
            UPDATED_AT,
            run_time or now(),
        )
        hidden_columns = [
            F.col(name).alias(hidden_name) for name, hidden_name in hidden_names.items()
        ]
        return latest_df.select(*dataset.silver_schema.names, *hidden_columns)

    def filter_newer_than_stored(records: DataFrame) -> DataFrame:
        stored_df = silver.read_around(records, hidden=True).to(schema)
        stored_recency_df = stored_df.groupBy(*dataset.keys).agg(
            max_struct(*recency_columns).alias("_known")
        )
        latest_df = dedup_by_key(records, dataset.keys, dataset.recency)
        incoming_recency = F.struct(
            *(
                F.col(name).alias(stored_name)
                for name, stored_name in zip(dataset.recency, recency_columns)
            )
        )
        is_newer = F.col("_known").isNull() | (incoming_recency > F.col("_known"))
        return (
            lookup_join(latest_df, stored_recency_df, dataset.keys, nulls_match=True)
            .where(is_newer)
            .drop("_known")
        )

    def merge_batch(batch: MicroBatch) -> None:
        new_files = batch.rows.collect()
        records = log.read_arrived(
            [path for path, is_replacement in new_files if not is_replacement]
        )
        if replacement_paths := [
            path for path, is_replacement in new_files if is_replacement
        ]:
            records = records.unionByName(
                filter_newer_than_stored(log.read_arrived(replacement_paths))
            )
        silver.upsert(build_updates(records), rules, batch.bookmark)

    schema = build_updates(
        empty_dataframe(log.spark, dataset.record_schema)
    ).schema.toNullable()
    silver.ensure(schema)
    return start_batches(
        log.arrivals(external_files_glob), checkpoint, merge_batch, every, [silver]
    )


def maintain_state(
    records: DataFrame,
    silver: KeyedTable,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track the earliest and latest record for each key, regardless of arrival order.

    An older record never overwrites newer content, but it does correct the fixed columns and
    `first_seen`. The table converges to `state_as_of` over all the records.
    """
    rules = {
        **update_if_earlier(
            [*dataset.fixed, "first_seen", FIRST_CONTENT],
            ["first_seen"],
            [FIRST_CONTENT, *dataset.fixed],
        ),
        **update_if_not_older(
            [*dataset.content, "last_seen"], by=["last_seen", *dataset.content]
        ),
    }

    def build_updates(df: DataFrame) -> DataFrame:
        first_last_df = first_and_last(
            filter_valid_records(df, dataset),
            dataset.keys,
            SEEN_AT,
            [*dataset.content, *dataset.fixed],
        )
        return first_last_df.select(
            *state_columns(dataset),
            F.struct(*extract_struct_fields("first", dataset.content)).alias(
                FIRST_CONTENT
            ),
        )

    return _start_merge_query(
        records, build_updates, silver, dataset, rules, checkpoint, every
    )


def maintain_layers(
    records: DataFrame,
    arrival_columns: Sequence[str],
    silver: KeyedTable,
    gold: Table,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streaming records into silver and incrementally update the gold counts.

    Each key keeps the fixed columns of its first record and the content of its last, in arrival
    order. After each merge, the deltas of the rewritten key ranges are applied to gold; see
    `advance_gold`. Gold tracks which silver version it has processed, so a replayed batch cannot
    double-count a key.

    Args:
        arrival_columns: Columns of `records` that define the arrival order.
    """
    arrival_order = F.struct(*arrival_columns).alias("place")
    rules = {
        **update_if_earlier(
            [*dataset.fixed, INGESTION_TIME, FIRST_ARRIVAL], by=[FIRST_ARRIVAL]
        ),
        **update_if_not_older([*dataset.content, LAST_ARRIVAL], by=[LAST_ARRIVAL]),
    }

    def build_updates(df: DataFrame) -> DataFrame:
        first_last_df = (
            df.where(all_not_null(dataset.keys))
            .groupBy(*dataset.keys)
            .agg(
                F.min(F.struct(arrival_order, *dataset.fixed, INGESTION_TIME)).alias(
                    "first"
                ),
                max_struct(arrival_order, *dataset.content).alias("last"),
            )
        )
        return first_last_df.select(
            *dataset.keys,
            *extract_struct_fields("first", [*dataset.fixed, INGESTION_TIME]),
            *extract_struct_fields("last", dataset.content),
            F.col("first")["place"].alias(FIRST_ARRIVAL),
            F.col("last")["place"].alias(LAST_ARRIVAL),
        )

    def update_gold() -> None:
        advance_gold(silver, gold, dataset, now())

    gold.ensure(dataset.gold_schema)
    return _start_merge_query(
        records,
        build_updates,
        silver,
        dataset,
        rules,
        checkpoint,
        every,
        update_gold,
        [gold],
    )


def _start_merge_query(
    records: DataFrame,
    build_updates: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    dataset: Dataset,
    rules: UpdateRules,
    checkpoint: str,
    every: str | None,
    after_merge: Callable[[], None] | None = None,
    downstream_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Upsert each micro-batch. `after_merge` also runs on replays, in case the query stopped between the two steps."""

    def merge_batch(batch: MicroBatch) -> None:
        table.upsert(build_updates(batch.rows), rules, batch.bookmark)
        if after_merge:
            after_merge()

    table.ensure(build_updates(records).schema)
    return start_batches(
        records, checkpoint, merge_batch, every, [table, *downstream_tables]
    )
