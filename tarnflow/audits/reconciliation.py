"""Reconcile each layer against its upstream layer.

The raw log is always aggregated to one row per key first, so a hot key cannot skew a comparison.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.datasets import CALCULATED_AT, INGESTION_TIME, Dataset
from tarnflow.functions.clock import parse_timestamp
from tarnflow.operators.aggregates import count_by, max_struct
from tarnflow.operators.columns import all_not_null, fields_differ
from tarnflow.operators.joins import lookup_join
from tarnflow.storage.scratch import materialize


def reconcile_silver(
    records_df: DataFrame, silver_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the keys where silver does not match the latest bronze record, with the reason in `finding`."""
    keys = list(dataset.keys)
    has_key = all_not_null(dataset.keys)
    bronze_by_key_df = (
        records_df.where(has_key)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("bronze_rows"),
            max_struct(*dataset.ranking).alias("_latest"),
        )
    )
    silver_by_key_df = (
        silver_df.where(has_key)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("silver_rows"),
            max_struct(*dataset.content).alias("_stored"),
        )
    )
    joined_df = bronze_by_key_df.join(silver_by_key_df, keys, "full").fillna(
        0, ["bronze_rows", "silver_rows"]
    )
    finding = (
        F.when(F.col("silver_rows") == 0, "missing_in_silver")
        .when(F.col("silver_rows") > 1, "repeated_in_silver")
        .when(F.col("bronze_rows") == 0, "not_in_bronze")
        .when(fields_differ("_latest", "_stored", dataset.content), "content_differs")
    )
    findings_df = joined_df.select(
        *keys, finding.alias("finding"), "bronze_rows", "silver_rows"
    )
    return findings_df.where(F.col("finding").isNotNull())


def reconcile_gold(
    silver_df: DataFrame, gold_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the groups whose gold count is missing, duplicated, orphaned or wrong. Null keys form a group."""
    group_cols = list(dataset.group_by)
    actual_df = count_by(silver_df, group_cols, dataset.counted, "actual_count")
    published_df = gold_df.select(
        *group_cols, F.struct(CALCULATED_AT, dataset.count_name).alias("_published")
    )
    combined_df = (
        actual_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.max("actual_count").alias("actual_count"),
            F.max("_published")[dataset.count_name].alias("published_count"),
            F.count("_published").alias("gold_rows"),
        )
    )
    finding = (
        F.when(F.col("gold_rows") == 0, "missing_in_gold")
        .when(F.col("gold_rows") > 1, "repeated_in_gold")
        .when(F.col("actual_count").isNull(), "not_in_silver")
        .when(
            ~F.col("actual_count").eqNullSafe(F.col("published_count")), "count_differs"
        )
    )
    findings_df = combined_df.select(
        *group_cols,
        finding.alias("finding"),
        "actual_count",
        "published_count",
        "gold_rows",
    )
    return findings_df.where(F.col("finding").isNotNull())


def trace_key_lineage(
    records_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Trace each key through the layers to verify that a recovered run did not lose or duplicate data.

    Each silver row with a non-null key is joined with its bronze record count (`landed_records`)
    and its group's count in gold, which is null if the grouping key is null.
    """
    bronze_counts_df = records_df.groupBy(*dataset.keys).agg(
        F.count("*").alias("landed_records")
    )
    lineage_df = lookup_join(
        silver_df.where(all_not_null(dataset.keys)), bronze_counts_df, dataset.keys
    )
    gold_counts_df = gold_df.select(*dataset.group_by, dataset.count_name)
    return lookup_join(
        lineage_df.fillna(0, ["landed_records"]), gold_counts_df, dataset.group_by
    )


def find_stale_keys(
    silver_df: DataFrame,
    records_df: DataFrame,
    dataset: Dataset,
    stale_after: timedelta,
) -> DataFrame:
    """Return silver keys that the feed no longer sends. Merges never delete, so these are still counted.

    A key is stale if the raw log has no record of it with a valid ingestion time within
    `stale_after` of the log's latest ingestion time.
    """
    keys = list(dataset.keys)
    last_seen_df = materialize(
        records_df.groupBy(*keys).agg(
            F.max(parse_timestamp(INGESTION_TIME)).alias("last_seen")
        ),
        "last-seen",
    )
    cutoff_micros = last_seen_df.agg(
        F.unix_micros(F.max("last_seen"))
    ).scalar() - stale_after // timedelta(microseconds=1)
    silver_by_key_df = (
        silver_df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            *[F.min(name).alias(name) for name in dataset.fixed],
            F.count("*").alias("stored_rows"),
        )
    )
    stale_df = silver_by_key_df.join(last_seen_df, keys, "left").where(
        F.col("last_seen").isNull() | (F.unix_micros("last_seen") < cutoff_micros)
    )
    return stale_df.select(*keys, *dataset.fixed, "last_seen", "stored_rows")
