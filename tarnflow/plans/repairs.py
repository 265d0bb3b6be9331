"""One-off repairs of the silver table. Each atomically rewrites only the affected key ranges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.datasets import INGESTION_TIME, UPDATED_AT, Dataset
from tarnflow.functions.clock import to_timestamp_column
from tarnflow.functions.text import normalize_whitespace
from tarnflow.operators.aggregates import max_struct, max_struct_where
from tarnflow.operators.columns import (
    all_not_null,
    fields_differ,
    extract_struct_fields,
)
from tarnflow.operators.joins import lookup_join
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.scratch import materialize


def clean_text(silver: KeyedTable, dataset: Dataset) -> DataFrame:
    """Normalize whitespace in the string content columns of every row.

    Returns:
        The cleaned rows, with a `changed` flag.
    """
    text_cols = [
        name
        for name in dataset.content
        if isinstance(dataset.record_schema[name].dataType, StringType)
    ]
    normalized = {name: normalize_whitespace(name) for name in text_cols}
    is_changed = F.struct(
        *[value.alias(name) for name, value in normalized.items()]
    ) != F.struct(*text_cols)
    updates = {**normalized, "changed": is_changed}
    return silver.rewrite_around(
        lambda df: df.where(is_changed), lambda df: df.withColumns(updates)
    )


def repair_keys(silver: KeyedTable, quarantine: str, dataset: Dataset) -> DataFrame:
    """Deduplicate silver by key and move rows with a null key to a quarantine table.

    Each key takes its content from the most recently merged row and its insert-only columns from
    the earliest inserted row. The quarantine is written first, and only once per silver version,
    so retrying an interrupted repair neither loses nor duplicates rows.

    Returns:
        The repaired rows, with the number of rows each one replaces in `merged_rows`.
    """
    state = silver.state()
    has_key = all_not_null(dataset.keys)
    null_key_df = silver.read(state).where(~has_key)
    DayPartitionedTable(silver.spark, quarantine, state.visible).append(
        null_key_df, f"version-{state.version}"
    )

    insert_only_cols = [INGESTION_TIME, *dataset.fixed]
    ordered_cols = dict.fromkeys([UPDATED_AT, *dataset.content, *state.schema.names])
    mutable_cols = [
        name for name in ordered_cols if name not in (*dataset.keys, *insert_only_cols)
    ]
    nulls_last_order = [
        expr for name in insert_only_cols for expr in (F.isnull(name), F.col(name))
    ]

    def find_invalid_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*dataset.keys)
            .agg(F.count("*").alias("_rows"))
            .where((F.col("_rows") > 1) | ~has_key)
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        merged_df = (
            df.where(has_key)
            .groupBy(*dataset.keys)
            .agg(
                max_struct(*mutable_cols).alias("_last"),
                F.min(F.struct(*nulls_last_order)).alias("_first"),
                F.count("*").alias("merged_rows"),
            )
        )
        flattened_df = merged_df.select(
            "*",
            *extract_struct_fields("_first", insert_only_cols),
            *extract_struct_fields("_last", mutable_cols),
        )
        return flattened_df.select(*df.columns, "merged_rows")

    return silver.rewrite_around(find_invalid_keys, deduplicate, state)


def build_rollback_plan(
    records: DataFrame, dataset: Dataset, is_bad: Column
) -> DataFrame:
    """Compute the changes that restore silver to the content it would have without the bad records.

    Returns one row per affected key. `action` is 'delete' if the key has no good record and
    'restore' otherwise. Each row has the latest content across all records (`bad_...` columns)
    and the latest content across only the good records.
    """
    latest_df = (
        records.where(all_not_null(dataset.keys))
        .groupBy(*dataset.keys)
        .agg(
            max_struct(*dataset.ranking).alias("_all"),
            max_struct_where(~is_bad.eqNullSafe(True), *dataset.ranking).alias("_good"),
        )
    )
    content_differs = fields_differ("_all", "_good", dataset.content)
    action = F.when(F.col("_good").isNull(), "delete").when(content_differs, "restore")
    return latest_df.select(
        *dataset.keys,
        action.alias("action"),
        *extract_struct_fields("_all", dataset.content, "bad_"),
        *extract_struct_fields("_good", dataset.content),
    ).where(F.col("action").isNotNull())


def roll_back(
    silver: KeyedTable,
    records: DataFrame,
    dataset: Dataset,
    is_bad: Column,
    at: datetime,
) -> DataFrame:
    """Roll back bad records while preserving earlier and later good ones; see `build_rollback_plan`.

    The bad records remain in bronze, so exclude them from later full merges.

    Returns:
        The plan that was applied.
    """
    plan_df = materialize(build_rollback_plan(records, dataset, is_bad), "rollback")
    fixes_df = plan_df.select(
        *dataset.keys, F.struct("action", *dataset.content).alias("_fix")
    )
    action = F.col("_fix")["action"]
    updates = {
        **{name: F.col("_fix")[name] for name in dataset.content},
        UPDATED_AT: to_timestamp_column(at),
    }

    def apply_fixes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        retained_df = lookup_join(target_df, source_df, dataset.keys).where(
            ~action.eqNullSafe("delete")
        )
        return retained_df.withColumns(
            {
                name: F.when(action == "restore", value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )

    silver.merge(fixes_df, apply_fixes)
    return plan_df
