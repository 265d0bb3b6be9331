"""Range partitioning of a table's keys, where the number of ranges grows with the table.

Each key maps to a 64-bit position, and on average one key in `keys_per_range` is selected by hash
as a range boundary. Ranges therefore adapt to the key distribution, splitting one requires no count
or sample of the stored rows, and each range's size is independent of the other ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampType

from tarnflow.functions.search import array_literal, search_sorted
from tarnflow.operators.columns import quoted

KEY_FROM, KEY_TO = "key_from", "key_to"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class KeyRange(NamedTuple):
    """A range of key positions from `key_from` to `key_to`, inclusive."""

    key_from: int
    key_to: int

    def cut_after(self, positions: Iterable[int]) -> list[KeyRange]:
        upper_bounds = sorted({*positions, self.key_to})
        return list(
            map(
                KeyRange,
                [self.key_from, *(bound + 1 for bound in upper_bounds)],
                upper_bounds,
            )
        )

    def overlaps(self, other: KeyRange) -> bool:
        return max(self.key_from, other.key_from) <= min(self.key_to, other.key_to)


# The ranges of an empty table. Null keys get a dedicated range so they do not affect the others.
INITIAL_RANGES = (KeyRange(LOWEST, LOWEST), KeyRange(LOWEST + 1, HIGHEST))


def key_position_sql(keys: Sequence[str], schema: StructType) -> str:
    """Build the SQL expression for a key's position.

    If the first key column is an integer, date or timestamp, its order is preserved so that recent
    keys are clustered together. All other keys are hashed.
    """
    first_key = quoted(keys[0])
    data_type = schema[keys[0]].dataType
    ordinal_exprs = {
        IntegralType: first_key,
        DateType: f"unix_date({first_key})",
        TimestampType: f"unix_micros({first_key})",
    }
    for type_class, expr in ordinal_exprs.items():
        if isinstance(data_type, type_class):
            return f"coalesce(bigint({expr}), {LOWEST}L)"
    return f"xxhash64({', '.join(map(quoted, keys))})"


def split_affected_ranges(
    keys: DataFrame,
    ranges: Sequence[KeyRange],
    keys_per_range: int,
    close: bool = False,
) -> dict[KeyRange, list[KeyRange]]:
    """Map each range containing any of the keys to the subranges those keys split it into.

    Args:
        keys: Only the key columns, with the table's column order and types.
        ranges: Sorted ranges that cover all positions.
        close: Also split after the maximum key, so that greater keys written later start a new range.
    """
    position = F.expr(key_position_sql(keys.columns, keys.schema))
    is_boundary = (
        F.pmod(F.xxhash64(position, *map(quoted, keys.columns)), F.lit(keys_per_range))
        == 0
    )
    boundaries_df = keys.groupBy(_range_index(ranges, position).alias("number")).agg(
        F.collect_set(F.when(is_boundary, position)), F.max(position)
    )
    return {
        ranges[index]: ranges[index].cut_after(
            [*boundaries, max_position] if close else boundaries
        )
        for index, boundaries, max_position in sorted(boundaries_df.collect())
    }


def coalesce_ranges(
    range_sizes: Iterable[tuple[KeyRange, int]], limit: int
) -> Iterator[KeyRange]:
    """Merge consecutive ranges up to a total size of `limit`. Ranges larger than `limit` are skipped."""
    merged_range, total_size = None, 0
    for key_range, size in range_sizes:
        if merged_range and total_size + size > limit:
            yield merged_range
            merged_range, total_size = None, 0
        if size <= limit:
            merged_range = KeyRange(
                (merged_range or key_range).key_from, key_range.key_to
            )
            total_size = total_size + size
    if merged_range:
        yield merged_range


def in_ranges(
    keys: Sequence[str], schema: StructType, ranges: Iterable[KeyRange]
) -> Column:
    """Build a predicate for keys within any of a small number of ranges. Key types must match `schema`."""
    position = key_position_sql(keys, schema)
    return F.expr(
        " OR ".join(f"{position} BETWEEN {low}L AND {high}L" for low, high in ranges)
        or "false"
    )


def with_key_range(
    rows: DataFrame, keys: Sequence[str], ranges: Sequence[KeyRange]
) -> DataFrame:
    """Add each row's `key_from` and `key_to`. A key outside the ranges, which are in order, fails the query."""
    position = F.expr(key_position_sql(keys, rows.schema))
    ranges_array = array_literal(
        [key_range._asdict() for key_range in ranges],
        f"struct<{KEY_FROM}: bigint, {KEY_TO}: bigint>",
    )
    with_range_df = rows.withColumn(
        "_range", F.get(ranges_array, _range_index(ranges, position))
    )
    start = F.col("_range")[KEY_FROM]
    validated_start = F.when(start <= position, start).otherwise(
        F.raise_error("a key lies outside the ranges being written")
    )
    return with_range_df.select(
        "*", validated_start.alias(KEY_FROM), F.col("_range")[KEY_TO].alias(KEY_TO)
    ).drop("_range")


def _range_index(ranges: Sequence[KeyRange], position: Column) -> Column:
    return search_sorted(
        array_literal([key_range.key_to for key_range in ranges], "bigint"),
        len(ranges),
        position,
    )
