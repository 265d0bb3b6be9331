"""Maintain exact gold counts incrementally, at a cost that scales with the merges rather than with silver.

A merge replaces whole key ranges. Each group's delta is therefore its count in the new partitions
minus its count in the replaced ones, and no other silver files need to be read.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.datasets import CALCULATED_AT, Dataset
from tarnflow.functions.clock import to_timestamp_column
from tarnflow.operators.aggregates import OnEmpty, count_by, guard_non_empty
from tarnflow.operators.columns import quoted
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.gold import filter_by_groups
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.scratch import cached
from tarnflow.storage.table import Table

logger = logging.getLogger(__name__)

# Gold bookmark keys: a gold version, and the marker of the silver snapshot for which its counts are exact.
EXACT_VERSION = "exact_version"
EXACT_FOR = "exact_for"

_GAIN, _ROWS_GAINED = "_gain", "_rows_gained"


def advance_gold(
    silver: KeyedTable,
    gold: Table,
    dataset: Dataset,
    at: datetime,
    on_empty: OnEmpty = "skip",
) -> bool:
    """Update gold to hold one row with the current count for each silver group, including the null group.

    Groups no longer in silver are deleted. `calculated_at` is set to `at` only for new or changed counts.
    Falls back to a full recount on the first run, after another job has written to gold, or if replaced
    partitions have been deleted since the last count. Both paths produce the same result.

    Returns:
        False if gold was up to date or silver is empty, in which case gold is neither created nor modified.
    """
    # Take gold's snapshot first, so that a slow run cannot commit stale counts.
    gold_state = gold.state() if gold.exists() else None
    silver_state = silver.state()
    current_marker = silver.mark(silver_state)
    last_marker = (
        gold_state.bookmarks[EXACT_FOR]
        if gold_state and gold_state.bookmarks.get(EXACT_VERSION) == gold_state.version
        else None
    )
    if last_marker == current_marker:
        logger.info("%s is up to date; nothing to do", gold.location)
        return False
    changes = last_marker and silver.rewritten_since(last_marker, silver_state)
    has_new_rows = changes and not changes.after.isEmpty()
    if not has_new_rows and not guard_non_empty(
        silver.read(silver_state), on_empty, silver.location
    ):
        return False
    if gold_state is None:
        return advance_gold(
            silver, gold.ensure(dataset.gold_schema), dataset, at, on_empty
        )

    commit = partial(
        gold.rewrite,
        bookmark={EXACT_VERSION: gold_state.version + 1, EXACT_FOR: current_marker},
        base=gold_state,
    )
    if not changes:
        logger.info("counting all of %s", silver.location)
        commit(
            lambda gold_df: recounted(gold_df, silver.read(silver_state), dataset, at)
        )
        return True
    with cached(
        compute_group_deltas(changes.before, changes.after, dataset)
    ) as deltas_df:
        has_removals = not deltas_df.where(F.col(_ROWS_GAINED) < 0).isEmpty()
        commit(
            lambda gold_df: apply_group_deltas(
                gold_df,
                deltas_df,
                dataset,
                at,
                silver.read(silver_state) if has_removals else None,
            )
        )
    return True


def compute_group_deltas(
    before: DataFrame, after: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return each group's change in counted values and in rows from `before` to `after`, omitting unchanged groups."""

    def to_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        delta_expr = f"if({quoted(dataset.counted)} IS NULL, 0, {sign}) AS {_GAIN}"
        return df.selectExpr(
            *map(quoted, dataset.group_by), delta_expr, f"{sign} AS {_ROWS_GAINED}"
        )

    agg_exprs = [F.sum(name).alias(name) for name in (_GAIN, _ROWS_GAINED)]
    deltas_df = (
        to_signed_counts(after, 1)
        .union(to_signed_counts(before, -1))
        .groupBy(*dataset.group_by)
        .agg(*agg_exprs)
    )
    return deltas_df.where(f"{_GAIN} <> 0 OR {_ROWS_GAINED} <> 0")


def apply_group_deltas(
    gold_df: DataFrame,
    deltas_df: DataFrame,
    dataset: Dataset,
    at: datetime,
    silver_df: DataFrame | None,
) -> DataFrame:
    """Add the deltas from `compute_group_deltas` to the gold counts and return the updated rows.

    Args:
        silver_df: Required only if a group lost rows. A count of 0 can mean that the group was deleted
            or that its remaining rows are not counted, so such groups are looked up in silver.
    """
    count = F.coalesce(F.max(dataset.count_name), F.lit(0))
    delta = F.coalesce(F.max(_GAIN), F.lit(0))
    combined_df = gold_df.unionByName(deltas_df, allowMissingColumns=True)
    updated_df = combined_df.groupBy(*dataset.group_by).agg(
        (count + delta).alias(dataset.count_name),
        F.coalesce(
            F.when(delta == 0, F.max(CALCULATED_AT)), to_timestamp_column(at)
        ).alias(CALCULATED_AT),
        ((count + delta == 0) & (F.max(_ROWS_GAINED) < 0))
        .eqNullSafe(True)
        .alias("_in_doubt"),
    )
    if silver_df is not None:
        updated_df = updated_df.where("NOT _in_doubt").union(
            filter_by_groups(updated_df.where("_in_doubt"), silver_df, dataset)
        )
    return updated_df.drop("_in_doubt")


def recounted(
    gold_df: DataFrame, silver_df: DataFrame, dataset: Dataset, at: datetime
) -> DataFrame:
    """Recompute gold from silver, fixing incorrect or duplicate rows. Unchanged counts keep their `calculated_at`."""
    join_keys = [*dataset.group_by, dataset.count_name]
    counts_df = count_by(
        silver_df, dataset.group_by, dataset.counted, dataset.count_name
    )
    timestamps_df = gold_df.groupBy(*join_keys).agg(
        F.max(CALCULATED_AT).alias(CALCULATED_AT)
    )
    joined_df = lookup_join(counts_df, timestamps_df, join_keys, nulls_match=True)
    return joined_df.withColumn(
        CALCULATED_AT, F.coalesce(CALCULATED_AT, to_timestamp_column(at))
    )
