"""Medians, frequent values and key sampling, computed without loading a whole group into one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import all_not_null
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.timeline import Timeline, running_sum

# Sketches are pre-merged into this many groups so that no single task receives one from every partition.
_MERGE_GROUPS = 256


def weighted_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` of an integer column per key, using `weight_col` as each row's frequency.

    For an even total weight, the median is the mean of the two middle values. Null values are ignored.
    """
    non_null_df = df.select(*keys, value_col, weight_col).where(
        F.col(value_col).isNotNull()
    )
    timeline = Timeline.of(
        non_null_df, keys, [value_col], [F.sum(weight_col).alias(weight_col)]
    )
    totals_df = non_null_df.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    ranked_df = lookup_join(
        timeline.scan(_rank=running_sum(F.col(weight_col))).rows,
        totals_df,
        keys,
        nulls_match=True,
    )
    lower_median = F.min(
        F.when(2 * F.col("_rank") >= F.col("_total"), F.col(value_col))
    )
    upper_median = F.min(F.when(2 * F.col("_rank") > F.col("_total"), F.col(value_col)))
    return ranked_df.groupBy(*keys).agg(
        ((lower_median.cast("double") + upper_median) / 2).alias("median")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, error: float
) -> DataFrame:
    """Find the non-null values that occur in at least `min_share` of all rows, in a single pass.

    Counts come from frequent-items sketches and are accurate to within `error` times the row count.
    There are no false negatives, but values up to twice the error below `min_share` may be included.
    The `columns` must all have the same type and are analyzed independently.
    """
    if not 0 < error < min_share / 2:
        raise ValueError("error must be positive and less than half of min_share")
    # A sketch that tracks n items has an error below 3.5 / n of its input row count.
    max_items_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (min_share - 2 * error)) + 1
    sketches_df = df.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("_group")
    ).agg(
        F.count("*").alias("_rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ],
    )
    merged_df = (
        sketches_df.unpivot("_rows", list(columns), "key_name", "_sketch")
        .groupBy("key_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("_sketch"), F.lit(max_items_tracked)
            ).alias("_sketch"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(top_k))
    top_k_df = merged_df.select(
        "key_name",
        F.inline(estimates).alias("key_value", "estimated_rows"),
        "total_rows",
    )
    is_frequent = F.col("estimated_rows") >= (min_share - error) * F.col("total_rows")
    return top_k_df.where(F.col("key_value").isNotNull() & is_frequent)


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Return all rows for a hash-based sample of the keys, without a shuffle.

    Selection depends only on the key and the seed, so the sample is stable as the data grows,
    and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11)
    return df.where(all_not_null(keys) & (key_hash < round(fraction * 2**53)))
