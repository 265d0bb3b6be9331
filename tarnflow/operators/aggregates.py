"""Counting and deduplication by key.

These are all grouped aggregations, so each task partially aggregates its rows before the shuffle
and a skewed key costs no more than any other.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import quoted

logger = logging.getLogger(__name__)

OnEmpty = Literal["skip", "fail"]


class EmptySourceError(RuntimeError):
    """Raised when a job requires input rows but its source is empty."""


def max_struct(*columns: str | Column) -> Column:
    """Aggregate function: return the maximum struct of the given columns, with nulls ordered lowest."""
    return F.max(F.struct(*columns))


def max_struct_where(condition: Column, *columns: str | Column) -> Column:
    """Aggregate function: return `max_struct` over the rows matching `condition`, or null if none match."""
    return F.max(F.when(condition, F.struct(*columns)))


def earliest_first_key(time_col: str | Column) -> Column:
    """Return a sort key that is larger for earlier timestamps, so that `max` selects the earliest row."""
    return (-F.unix_micros(time_col)).alias("earliness")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Null keys form one group.

    Ties are broken by the remaining columns, so the result is deterministic across task retries.
    If `copies` is given, add a column of that name with the number of input rows per key.
    """
    sort_cols_sql = ", ".join(
        quoted(name)
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in keys
    )
    aggregates = F.expr(f"max(struct({sort_cols_sql})) AS _kept"), F.expr(
        "count(*) AS _copies"
    )
    select_exprs = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    count_exprs = [f"_copies AS {quoted(copies)}"] if copies else []
    return (
        df.groupBy(*map(quoted, keys))
        .agg(*aggregates)
        .selectExpr(*select_exprs, *count_exprs)
    )


def count_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of `value_col` per key, including duplicates. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(value_col).alias(output_col))


def row_count(df: DataFrame, output_col: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(output_col))


def guard_non_empty(
    df: DataFrame, on_empty: OnEmpty = "skip", what: str = "the source"
) -> bool:
    """Return whether `df` has rows, scanning only until one is found. If empty, warn or raise per `on_empty`."""
    if on_empty not in ("skip", "fail"):
        raise ValueError(f"on_empty must be 'skip' or 'fail', not {on_empty!r}")
    if not df.isEmpty():
        return True
    if on_empty == "fail":
        raise EmptySourceError(f"{what} has no rows")
    logger.warning("%s has no rows; nothing to do", what)
    return False
