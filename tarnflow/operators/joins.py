"""A many-to-one join that stays parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import quoted, rename_columns


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which must have one row per join key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed keys across tasks, but only if both sides come directly from a shuffle created
    for this join. With plain equality, Spark would reuse the partitioning of an aggregate that
    produced `lookup_df` and silently skip the skew optimization. Null-safe equality is hashed
    differently and prevents that reuse, so it is used even when nulls must not match. In that
    case, null keys get a different tag on each side to keep them from joining.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    ]
    if not nulls_match:
        conditions.append(
            f"{_tag_if_null(keys, 1)} = {_tag_if_null(key_aliases.values(), 2)}"
        )
    return df.join(
        rename_columns(lookup_df, key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def _tag_if_null(columns: Iterable[str], tag: int) -> str:
    any_null = " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
    return f"if({any_null}, {tag}, 0)"
