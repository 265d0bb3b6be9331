"""MERGE for plain DataFrames: update the matched rows, insert the new ones, keep the rest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import align_to_target, all_not_null, quoted
from tarnflow.operators.joins import lookup_join

_INCOMING = "_incoming"

# Maps each column to update to the SQL condition under which a matched row takes the source value.
UpdateRules = Mapping[str, str]


class AmbiguousMergeError(ValueError):
    """The source has duplicate keys, so the merge result would depend on row order."""


def incoming(name: str) -> str:
    """Reference a source column in an update rule. Unqualified names refer to the target row."""
    return f"{_INCOMING}.{quoted(name)}"


def update_always(columns: Sequence[str]) -> UpdateRules:
    """Update the columns on every match."""
    return dict.fromkeys(columns, "true")


def update_if_not_older(columns: Sequence[str], by: Sequence[str]) -> UpdateRules:
    """Update the columns unless the target row is greater on the `by` columns. Nulls sort first."""
    return dict.fromkeys(columns, _comparison_sql(by, ">="))


def update_if_different(columns: Sequence[str], by: Sequence[str]) -> UpdateRules:
    """Update the columns if source and target differ in any `by` column, using null-safe comparison."""
    return dict.fromkeys(columns, _comparison_sql(by, "<>"))


def update_if_earlier(
    columns: Sequence[str], by: Sequence[str], tie_break: Sequence[str] = ()
) -> UpdateRules:
    """Update the columns if the source is smaller on the `by` columns, or tied and greater on `tie_break`."""
    wins_tie = (
        f"{_comparison_sql(by, '=')} AND {_comparison_sql(tie_break, '>')}"
        if tie_break
        else "false"
    )
    return dict.fromkeys(columns, f"{_comparison_sql(by, '<')} OR {wins_tie}")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | UpdateRules,
    *,
    nulls_match: bool = False,
    unique_source: bool = False,
    co_located: bool = False,
) -> DataFrame:
    """Merge the source into the target and return the result.

    Matched target rows take the `update` columns from the source, including nulls, and keep
    their other columns. Unmatched source rows are inserted. As in SQL, a key containing a null
    never matches unless `nulls_match` is set.

    Updates and inserts use two left joins rather than one full outer join, which Spark can
    neither broadcast nor optimize for skew. A small source therefore avoids shuffling the target
    rows, and a skewed target key is split across several tasks.

    Args:
        update: The columns to overwrite on a match, or conditional update rules.
        unique_source: Skip the duplicate key check, for a source already grouped by the keys.
        co_located: Whether the target is bucketed by the keys. If so, only the source is shuffled, whatever
            its size, and every output row stays in its bucket's task. Incompatible with `nulls_match`.

    Raises:
        AmbiguousMergeError: If the source has a duplicate key that could match.
    """
    if co_located and nulls_match:
        raise ValueError("a join on null-safe equality cannot use the buckets")
    if (
        not unique_source
        and not find_duplicate_keys(source_df, keys, nulls_match).isEmpty()
    ):
        raise AmbiguousMergeError(
            f"the source holds some value of {list(keys)} more than once"
        )
    rules = _resolve_update_rules(target_df, update)
    source_df = align_to_target(source_df, target_df.schema)

    def build_update_expr(name: str) -> str:
        if name not in rules:
            return quoted(name)
        return f"if({_INCOMING} IS NOT NULL AND ({rules[name]}), {incoming(name)}, {quoted(name)}) AS {quoted(name)}"

    joined_df = _join_incoming(
        target_df, source_df, keys, "left", nulls_match, co_located
    )
    inserts_df = find_unmatched_rows(
        source_df, target_df, keys, nulls_match, co_located
    )
    return joined_df.selectExpr(*map(build_update_expr, target_df.columns)).unionByName(
        inserts_df
    )


def effective(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | UpdateRules,
    co_located: bool = False,
) -> DataFrame:
    """Drop no-op source rows, keeping those that `upsert` would insert or that would change a target value.

    The source must have one row per key. Merging the result is equivalent to merging the full source.
    Only the keys and the columns referenced by the update rules are read from the target.
    """
    rules = _resolve_update_rules(target_df, update)
    source_df = align_to_target(source_df, target_df.schema)
    change_condition = " OR ".join(
        f"({rule}) AND NOT ({incoming(name)} <=> {quoted(name)})"
        for name, rule in rules.items()
    )
    matched_df = _join_incoming(target_df, source_df, keys, "inner", False, co_located)
    change_flags_df = matched_df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"bool_or(({change_condition or 'false'}) IS TRUE) AS _alters")
    )
    flagged_df = source_df.join(
        change_flags_df.hint("merge") if co_located else change_flags_df,
        list(keys),
        "left",
    )
    return flagged_df.where("_alters IS NOT FALSE").selectExpr(
        *map(quoted, target_df.columns)
    )


def insert_missing(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append source rows whose key is not in the target. Existing rows are neither modified nor shuffled."""
    return target_df.unionByName(
        find_unmatched_rows(
            align_to_target(source_df, target_df.schema), target_df, keys
        )
    )


def find_duplicate_keys(
    source_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return duplicate keys with their counts in `rows`. Null keys are ignored unless `nulls_match` is set."""
    matchable_df = source_df if nulls_match else source_df.where(all_not_null(keys))
    return (
        matchable_df.groupBy(*keys)
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )


def find_unmatched_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    co_located: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target. Only the target's key columns are read."""
    # Avoid an anti join: Spark may push it below the source's aggregate, which would then be computed twice.
    target_keys_df = (
        target_df.selectExpr(*map(quoted, keys))
        .distinct()
        .selectExpr("*", "true AS _stored")
    )
    if nulls_match:
        joined_df = lookup_join(source_df, target_keys_df, keys, nulls_match=True)
    else:
        joined_df = source_df.join(
            target_keys_df.hint("merge") if co_located else target_keys_df,
            list(keys),
            "left",
        )
    return joined_df.where("_stored IS NULL").drop("_stored")


def _resolve_update_rules(
    target_df: DataFrame, update: Sequence[str] | UpdateRules
) -> UpdateRules:
    if unknown_cols := set(update) - set(target_df.columns):
        raise ValueError(f"the target has no columns {sorted(unknown_cols)} to update")
    return update if isinstance(update, Mapping) else update_always(update)


def _join_incoming(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"],
    nulls_match: bool,
    co_located: bool,
) -> DataFrame:
    incoming_df = source_df.selectExpr(*map(quoted, keys), f"struct(*) AS {_INCOMING}")
    if co_located:
        return target_df.join(incoming_df.hint("merge"), list(keys), how)
    return lookup_join(target_df, incoming_df, keys, how, nulls_match)


def _comparison_sql(columns: Sequence[str], operator: str) -> str:
    return f"struct({', '.join(map(incoming, columns))}) {operator} struct({', '.join(map(quoted, columns))})"
