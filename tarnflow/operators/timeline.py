"""Skew-resistant window functions that stay parallel when one key holds much of the data.

A window sends all rows of a key to one task. A `Timeline` does that only for non-skewed keys. It
detects hot keys by sampling, splits their rows into consecutive slices and evaluates the window
on each slice independently. Cross-slice state, such as the preceding row or the running total,
comes from a window over one summary row per slice. Sampling affects only how the work is
partitioned; the result is identical to that of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampType

from tarnflow.functions.search import array_literal, search_sorted
from tarnflow.settings import MIN_SLICE_ROWS, shuffle_partitions
from tarnflow.storage.scratch import materialize

_KEY, _SLICE = "_timeline_key", "_timeline_slice"

# Together these cap the sample collected to the driver during planning: 2 * 32 * 8,192 short numeric arrays.
_SAMPLES_PER_SLICE = 32
_MAX_SLICES = 8_192


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into the steps needed to evaluate it per slice."""

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    stitch: Callable[[WindowSpec, Column], Column]


def previous(value: Column) -> SlicedWindowFunction:
    """Return the value from the key's previous row (lag), or null for its first row."""
    return _offset_function(value, F.lag, F.max_by)


def following(value: Column) -> SlicedWindowFunction:
    """Return the value from the key's next row (lead), or null for its last row."""
    return _offset_function(value, F.lead, F.min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return _running_aggregate(
        value, F.sum, lambda _: F.sum(value), lambda a, b: F.coalesce(a + b, a, b)
    )


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum value up to and including the current row."""
    return _running_aggregate(value, F.min, lambda _: F.min(value), F.least)


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over the key's preceding rows, excluding the current row."""
    return _running_aggregate(
        value, F.max, lambda _: F.max(value), F.greatest, up_to=-1
    )


def earliest(value: Column) -> SlicedWindowFunction:
    """Return the first non-null value up to and including the current row."""
    return _running_aggregate(
        value,
        lambda values: F.first(values, ignorenulls=True),
        lambda position: F.min_by(value, F.when(value.isNotNull(), position)),
        F.coalesce,
    )


def latest(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return _running_aggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        lambda carried, current: F.coalesce(current, carried),
    )


def _offset_function(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    def stitch(window: WindowSpec, carried: Column) -> Column:
        is_boundary = offset_fn(F.col(_SLICE)).over(window).isNull()
        return F.when(is_boundary, carried).otherwise(offset_fn(value).over(window))

    return SlicedWindowFunction(
        within=lambda window: offset_fn(value).over(window),
        summarise=lambda position: boundary_agg(value, position),
        carry=lambda summary, window: offset_fn(summary).over(window),
        stitch=stitch,
    )


def _running_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    summarise: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    up_to: int = Window.currentRow,
) -> SlicedWindowFunction:
    def within(window: WindowSpec) -> Column:
        return aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, up_to)
        )

    def carry(summary: Column, window: WindowSpec) -> Column:
        return aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return SlicedWindowFunction(
        within,
        summarise,
        carry,
        lambda window, carried: combine(carried, within(window)),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within it. Create with `Timeline.of`; read the result from `rows`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame | None
    hot: DataFrame | None
    _scanned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        merge_ties: Sequence[Column] = (),
    ) -> Timeline:
        """Partition `df` for window functions. It is sampled eagerly, so it should be cheap to read.

        Args:
            keys: Partition columns. Null is a valid key. If empty, all rows form one sequence.
            order: Integer, date or timestamp columns, sorted ascending with nulls first.
            merge_ties: Aggregates that collapse rows with the same `keys` and `order` values into
                one. If omitted, rows must be unique on those columns.
        """

        def aggregate_ties(subset_df: DataFrame) -> DataFrame:
            return (
                subset_df.groupBy(*keys, *order).agg(*merge_ties)
                if merge_ties
                else subset_df
            )

        key = F.struct(*keys) if keys else F.struct(F.lit(0))
        position = F.array(
            F.xxhash64(key), *[_to_numeric(df.schema[name]) for name in order]
        )
        hot_hashes, rows_per_slice = _find_hot_keys(
            df.select(F.xxhash64(key).alias("hash"))
        )
        ordinary_df, hot_df = df, None
        if hot_hashes:
            is_hot = F.xxhash64(key).isin(hot_hashes)
            ordinary_df = df.where(~is_hot)
            hot_df = materialize(aggregate_ties(df.where(is_hot)), "hot-keys")
            boundaries = _compute_slice_boundaries(
                hot_df.select(position.alias("position")), rows_per_slice
            )
            slice_index = search_sorted(
                array_literal(boundaries, "array<bigint>"), len(boundaries), position
            )
            hot_df = hot_df.withColumns({_KEY: key, _SLICE: slice_index})
        if keys:
            # The remaining keys are not skewed, so the tie aggregation and every window can reuse one shuffle.
            ordinary_df = aggregate_ties(ordinary_df.repartition(*keys))
        else:
            ordinary_df = None if hot_hashes else aggregate_ties(ordinary_df)
        return cls(tuple(keys), tuple(order), ordinary_df, hot_df)

    @property
    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        hot_df = self.hot.drop(_KEY, _SLICE)
        return hot_df if self.ordinary is None else self.ordinary.unionByName(hot_df)

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Subsequent scans see only the matching rows."""
        return self._apply(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns from row-level expressions. They must not modify the key or order columns."""
        return self._apply(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> Timeline:
        return self._apply(lambda df: df.drop(*names))

    def scan(self, **window_fns: SlicedWindowFunction) -> Timeline:
        """Add a column for each window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: fn.within(window) for name, fn in window_fns.items()}
        return replace(
            self,
            ordinary=(
                None if self.ordinary is None else self.ordinary.withColumns(columns)
            ),
            hot=None if self.hot is None else self._scan_slices(window_fns),
            _scanned=True,
        )

    def _scan_slices(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        # The rows are read twice below, so materialize them to avoid recomputing any earlier scan.
        hot_df = materialize(self.hot, "hot-keys") if self._scanned else self.hot
        carry_cols = {name: f"_carried_{name}" for name in window_fns}
        position = F.struct(*self.order)
        summary_df = hot_df.groupBy(_SLICE, _KEY).agg(
            *[
                fn.summarise(position).alias(carry_cols[name])
                for name, fn in window_fns.items()
            ]
        )
        cross_slice_window = Window.partitionBy(_KEY).orderBy(_SLICE)
        carry_df = summary_df.withColumns(
            {
                carry_cols[name]: fn.carry(F.col(carry_cols[name]), cross_slice_window)
                for name, fn in window_fns.items()
            }
        )
        slice_window = Window.partitionBy(_SLICE, _KEY).orderBy(*self.order)
        result_cols = {
            name: fn.stitch(slice_window, F.col(carry_cols[name]))
            for name, fn in window_fns.items()
        }
        return (
            hot_df.join(carry_df, [_SLICE, _KEY], "left")
            .withColumns(result_cols)
            .drop(*carry_cols.values())
        )

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(
            self,
            ordinary=None if self.ordinary is None else transform(self.ordinary),
            hot=None if self.hot is None else transform(self.hot),
        )


def _to_numeric(column: StructField) -> Column:
    if isinstance(column.dataType, TimestampType):
        return F.unix_micros(column.name)
    if isinstance(column.dataType, DateType):
        return F.unix_date(column.name).cast("bigint")
    if isinstance(column.dataType, IntegralType):
        return F.col(column.name).cast("bigint")
    raise TypeError(
        f"cannot order a timeline by {column.name}, a {column.dataType.simpleString()}"
    )


def _max_slice_count(spark: SparkSession) -> int:
    return min(4 * shuffle_partitions(spark), _MAX_SLICES)


def _find_hot_keys(hashes_df: DataFrame) -> tuple[list[int], int]:
    """Return the hashes of keys estimated to exceed one slice, and the target rows per slice."""
    spark = hashes_df.sparkSession
    min_rows = MIN_SLICE_ROWS.of(spark)
    max_slices = _max_slice_count(spark)
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
    counts_df = hashes_df.sample(fraction, seed=1).rollup("hash").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "hash").limit(max_slices + 1).collect()
    )
    estimated_rows = top_counts.pop(None, 0) / fraction
    rows_per_slice = max(min_rows, math.ceil(estimated_rows / max_slices))
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count / fraction > rows_per_slice
    ], rows_per_slice


def _compute_slice_boundaries(
    positions: DataFrame, rows_per_slice: int
) -> list[list[int | None]]:
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    max_samples = 2 * _SAMPLES_PER_SLICE * _max_slice_count(positions.sparkSession)
    # Ordering by hash downsamples an oversized sample uniformly, so all slices grow by the same factor.
    sample_df = (
        positions.sample(fraction, seed=1)
        .orderBy(F.xxhash64("position"))
        .limit(max_samples)
    )
    step = round(fraction * rows_per_slice)
    return [
        row.position
        for row in sample_df.orderBy("position").collect()[step - 1 :: step]
    ]
