"""Erase authors and their posts from every layer so that reprocessing cannot restore them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.datasets import Dataset
from tarnflow.operators.columns import all_not_null, repartition_by_folder
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.medallion import Layers
from tarnflow.sources.raw_log import (
    FOLDER,
    FOLDERS_PER_BATCH,
    LINE,
    RawLog,
    parse_fields,
)
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def erase_groups(
    layers: Layers, requests_df: DataFrame, erased_keys_path: str
) -> list[str]:
    """Delete the requested groups, such as authors, and every key ever associated with them.

    All rows for those groups and keys are deleted from bronze and silver. The groups are deleted from
    gold, and other groups that lost silver rows are recounted. Nothing else changes: retained lines stay
    verbatim in their partitions, and only the loads and key ranges with a deleted row are rewritten.
    The job is idempotent, and rerunning it completes an interrupted run.

    Args:
        requests_df: The dataset's `group_by` columns. Nulls and duplicates are ignored.
        erased_keys_path: Directory for the erased keys. They are persisted first, because the rows
            linking a key to a requested group may already be deleted when an interrupted job is retried.

    Returns:
        Superseded directories and unpublished loads that may still contain erased rows. The job deletes
        what this process wrote and replaced; the returned paths must be deleted by their owner.
    """
    dataset = layers.dataset
    log = layers.bronze
    silver = layers.silver
    gold = layers.gold
    key_cols = list(dataset.keys)
    group_cols = list(dataset.group_by)
    erased_keys = DayPartitionedTable(
        log.spark,
        erased_keys_path,
        StructType([dataset.record_schema[key] for key in key_cols]),
    )
    with scratch_scope(log.spark):
        requested = materialize(
            requests_df.where(all_not_null(group_cols)).select(*group_cols).distinct(),
            "requests",
        )
        key_groups_df = (
            log.read()
            .select(*key_cols, *group_cols)
            .unionByName(silver.read().select(*key_cols, *group_cols))
        )
        matched_keys_df = (
            key_groups_df.where(all_not_null(key_cols))
            .join(requested, group_cols, "left_semi")
            .select(*key_cols)
            .distinct()
        )
        erased_keys.append(
            matched_keys_df.join(erased_keys.read(), key_cols, "left_anti")
        )
        flag_erased = partial(
            _flag_erased_rows,
            dataset=dataset,
            requested=requested,
            listed=erased_keys.read().distinct(),
        )

        # Update gold first, while the affected groups can still be derived from silver.
        affected_groups_df = (
            flag_erased(silver.read())
            .groupBy(*group_cols)
            .agg(
                F.count(F.when(~F.col("_erased"), F.col(dataset.counted))).alias(
                    "_remaining"
                ),
                F.bool_or("_erased").alias("_lost"),
            )
        )
        affected_groups_df = materialize(
            affected_groups_df.where("_lost").drop("_lost"), "losses"
        )
        if gold.exists():
            _apply_erasure_to_gold(layers, requested, affected_groups_df)
        if not affected_groups_df.isEmpty():
            silver.rewrite_around(
                lambda df: flag_erased(df).where("_erased"),
                lambda df: flag_erased(df).where("NOT _erased"),
            )
        _rewrite_log(log, flag_erased)
    tables = [table for table in (silver, gold) if table.exists()]
    stale_paths = [
        *log.superseded(),
        *log.unpublished(),
        *(path for table in tables for path in table.discard_replaced()),
    ]
    if stale_paths:
        logger.warning(
            "%d superseded folders may still hold erased rows, such as %s",
            len(stale_paths),
            stale_paths[0],
        )
    return stale_paths


def count_rows_per_group(layers: Layers, bronze: str, silver: str) -> DataFrame:
    """Return the bronze and silver row counts and the maximum gold count for each group in any layer.

    `bronze` and `silver` are the output column names for the two row counts.
    """
    group_cols = layers.dataset.group_by
    count_col = layers.dataset.count_name
    combined_df = (
        layers.bronze.read()
        .select(*group_cols, F.lit(1).alias(bronze))
        .unionByName(
            layers.silver.read().select(*group_cols, F.lit(1).alias(silver)),
            allowMissingColumns=True,
        )
        .unionByName(
            layers.gold_rows().select(*group_cols, count_col), allowMissingColumns=True
        )
    )
    agg_exprs = (
        F.count(bronze).alias(bronze),
        F.count(silver).alias(silver),
        F.max(count_col).alias(count_col),
    )
    return combined_df.groupBy(*group_cols).agg(*agg_exprs)


def _flag_erased_rows(
    rows: DataFrame, dataset: Dataset, requested: DataFrame, listed: DataFrame
) -> DataFrame:
    """Add an `_erased` flag that is true if the row's group is in `requested` or its key is in `listed`."""
    rows = lookup_join(
        rows, requested.withColumn("_requested", F.lit(True)), dataset.group_by
    )
    rows = lookup_join(rows, listed.withColumn("_listed", F.lit(True)), dataset.keys)
    return rows.withColumn("_erased", F.coalesce("_requested", "_listed", F.lit(False)))


def _apply_erasure_to_gold(
    layers: Layers, requested: DataFrame, affected_groups_df: DataFrame
) -> None:
    group_cols = layers.dataset.group_by
    count_col = layers.dataset.count_name

    def join_erasures(gold_df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(
                gold_df, requested.withColumn("_requested", F.lit(True)), group_cols
            ),
            affected_groups_df,
            group_cols,
        )

    is_erased = F.col("_requested").isNotNull()
    new_count = F.coalesce("_remaining", count_col)
    if (
        not join_erasures(layers.gold.read())
        .where(is_erased | ~new_count.eqNullSafe(F.col(count_col)))
        .isEmpty()
    ):
        layers.gold.rewrite(
            lambda gold_df: join_erasures(gold_df)
            .where(~is_erased)
            .withColumn(count_col, new_count)
        )


def _rewrite_log(log: RawLog, flag_erased: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite only the loads that contain a line to erase."""
    published = log.loads.published()
    source_lines_df = log.located_lines(published=published).select(
        LINE, FOLDER, F.col("source").alias("_source")
    )
    affected_df = flag_erased(parse_fields(source_lines_df, log.dataset)).where(
        "_erased"
    )
    affected_df = materialize(affected_df.select(FOLDER, "_source").distinct(), "loads")
    folders = sorted(
        folder for (folder,) in affected_df.select(FOLDER).distinct().collect()
    )
    for batch_index, batch in enumerate(batched(folders, FOLDERS_PER_BATCH)):
        sources = [
            source
            for _, source in affected_df.where(F.col(FOLDER).isin(*batch)).collect()
        ]
        lines_df = log.lines_of(sources).select(
            LINE, FOLDER, F.col(LINE).alias("_original")
        )
        retained_df = flag_erased(parse_fields(lines_df, log.dataset)).where(
            "NOT _erased"
        )
        retained_df = retained_df.select(FOLDER, F.col("_original").alias(LINE))
        log.replace(
            sources,
            repartition_by_folder(retained_df, FOLDER, LINE),
            published.replacements + batch_index,
        )
