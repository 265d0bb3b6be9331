"""Keep the counts in the gold reporting table in sync with silver."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.datasets import CALCULATED_AT, UPDATED_AT, Dataset
from tarnflow.operators.aggregates import OnEmpty, count_by, guard_non_empty
from tarnflow.operators.columns import add_audit_timestamp
from tarnflow.operators.merge import upsert
from tarnflow.plans.silver import BACKDATED
from tarnflow.storage.table import Table

logger = logging.getLogger(__name__)

# Gold bookmark keys: the last processed silver version and its watermark (max updated_at, in microseconds).
COUNTED_VERSION = "counted_version"
COUNTED_UP_TO = "counted_up_to"


def compute_gold_counts(
    silver_df: DataFrame, dataset: Dataset, at: datetime
) -> DataFrame:
    """Aggregate silver into gold rows. Null is a valid group, and a group with no counted values gets 0."""
    counts_df = count_by(
        silver_df, dataset.group_by, dataset.counted, dataset.count_name
    )
    return add_audit_timestamp(counts_df, CALCULATED_AT, at)


def filter_by_groups(
    df: DataFrame, groups_df: DataFrame, dataset: Dataset, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose group is in `groups_df`, or the rest with 'left_anti'. The join is null-safe."""
    join_key = F.struct(*dataset.group_by)
    return df.join(
        groups_df.select(join_key.alias("_group")).distinct(),
        join_key == F.col("_group"),
        how,
    )


def upsert_counts(
    gold_df: DataFrame, counts_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Upsert counts into gold. Matching groups are overwritten, not incremented, and new groups are inserted."""
    return upsert(
        gold_df,
        counts_df,
        dataset.group_by,
        [dataset.count_name, CALCULATED_AT],
        unique_source=True,
    )


def silver_to_gold(
    silver: Table,
    gold: Table,
    dataset: Dataset,
    at: datetime,
    on_empty: OnEmpty = "skip",
    run_id: str | None = None,
) -> bool:
    """Aggregate silver and upsert into gold, creating it if needed. Groups no longer in silver remain in gold.

    Returns:
        False if silver is empty, in which case gold is neither created nor modified.
    """
    if not guard_non_empty(silver.read(), on_empty, silver.location):
        return False

    def merge_counts(gold_df: DataFrame) -> DataFrame:
        # Read silver after taking gold's snapshot, so that a slow run cannot commit stale counts.
        return upsert_counts(
            gold_df, compute_gold_counts(silver.read_by_name(), dataset, at), dataset
        )

    gold.ensure(dataset.gold_schema).rewrite(merge_counts, run_id=run_id)
    return True


def rebuild_gold(
    silver: Table,
    gold: Table,
    dataset: Dataset,
    at: datetime,
    on_empty: OnEmpty = "skip",
) -> bool:
    """Overwrite gold with recomputed counts in one commit, removing stale rows left by upserts.

    Returns:
        False if silver is empty, in which case gold is neither created nor modified.
    """
    if not guard_non_empty(silver.read(), on_empty, silver.location):
        return False
    gold.ensure(dataset.gold_schema).rewrite(
        lambda _: compute_gold_counts(silver.read(), dataset, at)
    )
    return True


def incremental_gold(
    silver: Table, gold: Table, dataset: Dataset, at: datetime
) -> bool:
    """Recount only the groups with a silver row merged after gold's bookmark.

    The bookmark is committed atomically with gold, so it advances only when the merge succeeds. If
    gold has no bookmark yet, its maximum `calculated_at` is the watermark. Only key ranges written
    since the bookmark are scanned for new rows. After a sequenced merge, whose timestamps do not
    reflect processing time, all rows in those key ranges are treated as new.

    Returns:
        False if silver has no new rows, in which case gold is unchanged.
    """
    gold_state = gold.ensure(dataset.gold_schema).state()
    silver_state = silver.state()
    bookmarks = gold_state.bookmarks
    watermark = bookmarks.get(COUNTED_UP_TO) or _max_timestamp_micros(
        gold.read(), CALCULATED_AT
    )
    changed_df = silver.read(
        silver_state, written_after=bookmarks.get(COUNTED_VERSION, -1)
    )
    if watermark is not None and silver_state.bookmarks.get(BACKDATED) == bookmarks.get(
        BACKDATED
    ):
        changed_df = changed_df.where(
            F.col(UPDATED_AT) > F.timestamp_micros(F.lit(watermark))
        )
    new_watermark = _max_timestamp_micros(changed_df, UPDATED_AT)
    if new_watermark is None:
        logger.info("%s has no new rows; nothing to do", silver.location)
        return False
    counts_df = compute_gold_counts(
        filter_by_groups(silver.read(silver_state), changed_df, dataset), dataset, at
    )
    new_bookmarks = {
        COUNTED_VERSION: silver_state.version,
        COUNTED_UP_TO: new_watermark,
        BACKDATED: silver_state.bookmarks.get(BACKDATED),
    }
    gold.rewrite(
        lambda gold_df: upsert_counts(gold_df, counts_df, dataset),
        new_bookmarks,
        base=gold_state,
    )
    return True


def _max_timestamp_micros(df: DataFrame, timestamp_col: str) -> int | None:
    return df.agg(F.unix_micros(F.max(timestamp_col))).collect()[0][0]
